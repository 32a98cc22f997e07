"""Structured Streaming jobs over the count feed."""
