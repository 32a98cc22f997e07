"""Source tables, read with their declared schemas.

A source folder holds one Parquet table per feed, named ``<table>.parquet``.
Reading with an explicit schema keeps column types fixed whatever the writer
inferred, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktake import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source feed with its declared schema."""
    schema = schemas.SOURCES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_categories(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "src_categories")


def read_products(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "src_products")


def read_employees(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "src_employees")


def read_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "src_price_changes")


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "inventory_counts")
