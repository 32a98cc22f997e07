"""Distributed operators the reports and loads are built from."""
