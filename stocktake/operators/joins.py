"""Joins to a reference table on keys that may hold a large share of all rows.

A shuffle join sends all rows of a key to one task, so a product with a tenth of all
count records fills that task as the feed grows. Here the rows of such a key are
dealt over several parts, and its reference rows are repeated once for each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows that one task sorts, joins or groups.
TASK_ROWS = 500_000
# A key with more rows than this is dealt over several parts. Parts are far smaller than
# a task, as several of them may meet in one.
PART_ROWS = 100_000
_PART = "_part"


def task_parts(spark: SparkSession, rows: int) -> int | None:
    """Partitions for a shuffle of ``rows`` rows, or None if the session's own number
    leaves no task more than ``TASK_ROWS`` of them."""
    parts = -(-rows // TASK_ROWS)
    return parts if parts > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def deal(rows: DataFrame, parts: int | None, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys`` into ``parts`` partitions, which a join, grouping or
    window on these keys then uses; left to Spark if ``parts`` is None."""
    return rows if parts is None else rows.repartition(parts, *keys)


def busy_keys(rows: DataFrame, key: str) -> dict[int | None, int]:
    """Number of parts for each key with more than ``PART_ROWS`` rows: at most one
    entry for every ``PART_ROWS`` rows reaches the driver."""
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > PART_ROWS)
    return {r[0]: -(-r[1] // PART_ROWS) for r in sizes.collect()}


def _parts(busy: dict[int | None, int], key: str) -> Column:
    known = [x for k, n in busy.items() if k is not None for x in (F.lit(k).cast("long"), F.lit(n))]
    found = F.try_element_at(F.create_map(*known), F.col(key)) if known else F.lit(None).cast("int")
    return F.when(F.col(key).isNull(), busy.get(None, 1)).otherwise(F.coalesce(found, F.lit(1)))


def spread_join(rows: DataFrame, reference: DataFrame, key: str, how: str, busy: dict[int | None, int],
                deal_by: str = "record_id", parts: int | None = None) -> DataFrame:
    """``rows.join(reference, key, how)`` for an inner or left join on ids, with the rows of
    ``busy`` keys dealt over their parts by ``deal_by``.

    A join that shuffles takes the number of partitions from its reference side, so
    ``parts`` (see :func:`task_parts`) costs the rows nothing if Spark broadcasts that side.
    """
    if not busy:
        return rows.join(deal(reference, parts, key), key, how)
    dealt = rows.withColumn(_PART, F.pmod(F.xxhash64(deal_by), _parts(busy, key)).cast("int"))
    repeated = reference.withColumn(_PART, F.explode(F.sequence(F.lit(0), (_parts(busy, key) - 1).cast("int"))))
    return dealt.join(deal(repeated, parts, key, _PART), [key, _PART], how).drop(_PART)
