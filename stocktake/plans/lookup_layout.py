"""The inventories table laid out for lookups by product and by date.

Rows are cut into strips of equal size by product, and each strip into files of
equal size by date. A lookup of one product then reads a few strips, one of a date a
few files of every strip; the ranges in the files' own statistics rule out the rest.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.operators.joins import deal, task_parts
from stocktake.operators.ordering import sequence_rows

STRIPS = 16
FILE_ROWS = 400_000


def write_for_lookups(rows: DataFrame, path: str) -> None:
    """Write inventories to ``path``, one file in each folder ``file_no``.

    Rows are dealt by their position in a total order, so a product or a date with a
    large share of all rows fills several files like any others.
    """
    n = rows.count()
    parts = task_parts(rows.sparkSession, n)
    strips = max(STRIPS, isqrt(n // FILE_ROWS))

    def part(position: str) -> F.Column:
        return F.expr(f"({position} - 1) * {strips} div {max(n, 1)}")

    by_product = sequence_rows(rows, ["product_id", "inventory_date", "inventory_id"], "_position", parts)
    striped = by_product.withColumn("_strip", part("_position")).drop("_position")
    by_date = sequence_rows(striped, ["_strip", "inventory_date", "product_id", "inventory_id"], "_position", parts)
    files = by_date.withColumn("file_no", F.expr(f"(_position - 1) * {strips * strips} div {max(n, 1)}")).drop("_position", "_strip")
    deal(files.repartition("file_no"), parts, "file_no").sortWithinPartitions("file_no", "product_id", "inventory_date").write.partitionBy("file_no").parquet(path)


def file_ranges(files: DataFrame) -> DataFrame:
    """(file_no, records, first and last product_id and inventory_date) per file."""
    ends = [f(c).alias(f"{name}_{c.removeprefix('inventory_')}") for c in ("product_id", "inventory_date") for name, f in (("first", F.min), ("last", F.max))]
    return files.groupBy(F.col("file_no").cast("bigint").alias("file_no")).agg(F.count(F.lit(1)).alias("records"), *ends)
