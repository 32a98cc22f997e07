"""Readers for the source feeds and writers for the loaded tables."""

from stocktake.sources.tables import (
    read_source, read_categories, read_products, read_employees, read_counts,
    table_path,
)
from stocktake.sources.sinks import (
    append_by_name, read_table, write_table, table_exists,
)

__all__ = [
    "read_source", "read_categories", "read_products", "read_employees",
    "read_counts", "table_path", "append_by_name", "read_table",
    "write_table", "table_exists",
]
