"""Dense row numbers and previous-row values over a total order.

A window with no ``PARTITION BY`` (``row_number() OVER (ORDER BY ...)`` or
``lag(x) OVER (ORDER BY ...)``) makes Spark move every row into one task.
Partitioning by a business key instead puts a hot key -- one product may hold
a third of all count records -- into one task as well. Both fail at scale.

This module computes the same results with work spread evenly:

1. Range-partition on the full order key, sort inside each partition and tag
   every row with its partition ("bucket"). The order key ends in a
   tiebreaker, so a hot key is split across many buckets. The result is
   checkpointed to the shared checkpoint folder: range boundaries come from a
   sample, and pinning them once keeps every later step consistent even if an
   executor is lost and work is redone.
2. One tiny aggregate per bucket: its row count and its last row's carried
   values. Its size is bounded by the number of buckets, not by the data.
3. One ordered pass over each bucket, on Arrow batches, adds the row number
   (rows in earlier buckets + position) and the previous row's value; the
   first row of a bucket takes the last row of the nearest non-empty bucket
   before it.

Output rows stay in bucket order, so the result is also globally sorted.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocktake.session import shared_root

# The per-bucket scan runs in Python workers; ship this module's code with
# the task so executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKET = "_order_bucket"
_POS = "_order_pos"

OrderKey = Sequence[Column | str]


def bucket_count(df: DataFrame, buckets: int | None = None) -> int:
    if buckets:
        return int(buckets)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_sorted(df: DataFrame, order_by: OrderKey,
                 buckets: int | None = None) -> DataFrame:
    """Range-partitioned, locally sorted and checkpointed copy of ``df``.

    Adds the bucket column. Partition ``i`` holds bucket ``i`` and every row
    of bucket ``i`` sorts before every row of bucket ``i + 1``.
    """
    shared_root(df.sparkSession)
    n = bucket_count(df, buckets)
    ranged = (df.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn(BUCKET, F.spark_partition_id()))
    return ranged.checkpoint(eager=True)


def _bucket_summaries(ranged: DataFrame, carry: list[str]) -> dict[int, tuple]:
    """Per bucket: (rows before it, last carried row before it or None)."""
    with_pos = ranged.withColumn(_POS, F.monotonically_increasing_id())
    aggs = [F.count(F.lit(1)).alias("n")]
    if carry:
        aggs.append(F.max_by(F.struct(*carry), F.col(_POS)).alias("last"))
    # One row per non-empty bucket: bounded by the bucket count.
    rows = sorted(with_pos.groupBy(BUCKET).agg(*aggs).collect(),
                  key=lambda r: r[BUCKET])
    summaries: dict[int, tuple] = {}
    offset, last = 0, None
    for r in rows:
        summaries[r[BUCKET]] = (offset, last)
        offset += r["n"]
        if carry:
            last = tuple(r["last"])
    return summaries


def _same_group(prev: pa.Array, cur: pa.Array) -> pa.Array:
    both_null = pc.and_(pc.is_null(prev), pc.is_null(cur))
    equal = pc.fill_null(pc.equal(prev, cur), False)
    return pc.or_(both_null, equal)


def _make_scanner(summaries_bc, out_names, row_number, value, value_name,
                  partition_by):
    def scan(batches):
        summaries = summaries_bc.value
        started = False
        position = 0
        offset = 0
        prev = None  # (value, *partition values) of the row before
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            if not started:
                bucket = batch.column(BUCKET)[0].as_py()
                offset, prev = summaries.get(bucket, (0, None))
                started = True
            cols = {name: batch.column(name) for name in batch.schema.names}
            if row_number:
                start = offset + position + 1
                cols[row_number] = pa.array(np.arange(start, start + n))
            if value:
                vals = batch.column(value)
                head = pa.array([prev[0] if prev else None], type=vals.type)
                shifted = pa.concat_arrays([head, vals.slice(0, n - 1)])
                if partition_by:
                    keep = None
                    for i, key in enumerate(partition_by):
                        cur = batch.column(key)
                        khead = pa.array([prev[i + 1] if prev else None],
                                         type=cur.type)
                        same = _same_group(
                            pa.concat_arrays([khead, cur.slice(0, n - 1)]), cur)
                        keep = same if keep is None else pc.and_(keep, same)
                    if prev is None:
                        keep = pc.if_else(
                            pa.array([i == 0 for i in range(n)]), False, keep)
                    shifted = pc.if_else(keep, shifted,
                                         pa.nulls(n, type=vals.type))
                cols[value_name] = shifted
                prev = (vals[n - 1].as_py(),
                        *[batch.column(k)[n - 1].as_py() for k in partition_by])
            position += n
            yield pa.RecordBatch.from_arrays([cols[c] for c in out_names],
                                             names=out_names)
    return scan


def scan_in_order(df: DataFrame, order_by: OrderKey, *,
                  row_number: str | None = None,
                  previous: str | None = None,
                  previous_name: str | None = None,
                  partition_by: Sequence[str] = (),
                  buckets: int | None = None) -> DataFrame:
    """Add a dense row number and/or the previous row's value.

    ``order_by`` must give a total order up to rows that are interchangeable
    (exact copies). ``previous`` names the column whose preceding value is
    wanted; with ``partition_by`` the preceding row must share those
    columns' values, otherwise the value is NULL. The first row gets NULL.
    """
    if not row_number and not previous:
        raise ValueError("ask for a row number, a previous value or both")
    partition_by = list(partition_by)
    previous_name = previous_name or (f"previous_{previous}" if previous else None)
    ranged = range_sorted(df, order_by, buckets)
    carry = [previous, *partition_by] if previous else []
    summaries = _bucket_summaries(ranged, carry)
    fields = [f for f in ranged.schema.fields]
    if row_number:
        fields.append(T.StructField(row_number, T.LongType(), False))
    if previous:
        fields.append(T.StructField(previous_name,
                                    ranged.schema[previous].dataType, True))
    out_schema = T.StructType(fields)
    # Shipped once per executor rather than with every task: one entry per
    # bucket, and there may be tens of thousands of buckets.
    summaries_bc = df.sparkSession.sparkContext.broadcast(summaries)
    scanner = _make_scanner(summaries_bc, out_schema.names, row_number, previous,
                            previous_name, partition_by)
    return ranged.mapInArrow(scanner, out_schema).drop(BUCKET)


def sequence_rows(df: DataFrame, order_by: OrderKey, name: str = "row_number",
                  buckets: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order_by`` order with no gaps (an identity key).

    Runs entirely in the JVM: a row's position inside its checkpointed
    bucket comes from ``monotonically_increasing_id`` (partition index in
    the high bits, position in the low bits), and the rows of all earlier
    buckets come from a broadcast table with one row per bucket.
    """
    ranged = range_sorted(df, order_by, buckets)
    summaries = _bucket_summaries(ranged, [])
    spark = df.sparkSession
    offsets = spark.createDataFrame(
        [(b, off) for b, (off, _) in summaries.items()],
        f"{BUCKET} int, _order_offset long")
    with_pos = ranged.withColumn(_POS, F.monotonically_increasing_id())
    position = F.col(_POS) - F.shiftleft(F.col(BUCKET).cast("long"), 33)
    numbered = with_pos.join(F.broadcast(offsets), BUCKET, "inner").withColumn(
        name, F.col("_order_offset") + position + F.lit(1))
    return numbered.drop(BUCKET, _POS, "_order_offset")


def previous_value(df: DataFrame, order_by: OrderKey, value: str, name: str,
                   partition_by: Sequence[str] = (),
                   row_number: str | None = None,
                   buckets: int | None = None) -> DataFrame:
    """Value of ``value`` on the row before, in ``order_by`` order."""
    return scan_in_order(df, order_by, row_number=row_number, previous=value,
                         previous_name=name, partition_by=partition_by,
                         buckets=buckets)


def running_total(df: DataFrame, order_by: OrderKey, value: str, name: str,
                  buckets: int | None = None) -> DataFrame:
    """Sum of ``value`` over all rows before, in ``order_by`` order; 0 at first.

    Buckets are summed first, so only the table of bucket sums, one row per
    bucket, goes through one task.
    """
    ranged = range_sorted(df, order_by, buckets)
    start = (Window.unboundedPreceding, -1)
    before = F.sum("_sum").over(Window.orderBy(BUCKET).rowsBetween(*start))
    sums = ranged.groupBy(BUCKET).agg(F.sum(value).alias("_sum")).select(BUCKET, F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.sum(value).over(Window.partitionBy(BUCKET).orderBy(*order_by).rowsBetween(*start))
    totals = ranged.withColumn(name, F.coalesce(within, F.lit(0))).join(sums, BUCKET)
    return totals.withColumn(name, F.col(name) + F.col("_before")).drop(BUCKET, "_before")


def _steps(keys: list[pa.Array], before: tuple | None) -> tuple[np.ndarray, bool]:
    """Where each row's group begins in a batch, and whether the first group goes on
    from ``before``, the keys of an earlier row."""
    n = len(keys[0]) if keys else 0
    begins = np.zeros(n, dtype=bool)
    same_as_before = before is not None
    for position, key in enumerate(keys):
        begins[1:] |= ~_same_group(key.slice(0, n - 1), key.slice(1)).to_numpy(zero_copy_only=False)
        if same_as_before:
            same_as_before = before[position] == key[0].as_py()
    return np.maximum.accumulate(np.where(begins, np.arange(n), 0)), same_as_before


def _make_carrier(last_before_bc, carries, partition_by, out_names):
    def carry(batches):
        last = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            if last is None:
                last = dict(last_before_bc.value.get(batch.column(BUCKET)[0].as_py(), {}))
            keys = [batch.column(k) for k in partition_by]
            cols = {name: batch.column(name) for name in batch.schema.names}
            for name, (flag, value) in carries.items():
                values, flags = batch.column(value), pc.fill_null(batch.column(flag), False).to_numpy(zero_copy_only=False)
                before = last.get(name)
                starts, goes_on = _steps(keys, before and before[1:])
                seen = np.maximum.accumulate(np.where(flags, np.arange(n), -1))
                place = np.concatenate([[-1], seen[:-1]])
                # One value more stands behind the batch's own: that of the rows before it.
                pool = pa.concat_arrays([values, pa.array([before[0] if before else None], type=values.type)])
                taken = np.where(place >= starts, place, np.where((starts == 0) & goes_on, n, -1))
                cols[name] = pool.take(pa.array(taken, mask=taken < 0))
                if seen[-1] >= 0:
                    at = int(seen[-1])
                    last[name] = (values[at].as_py(), *(k[at].as_py() for k in keys))
            yield pa.RecordBatch.from_arrays([cols[c] for c in out_names], names=out_names)
    return carry


def carry_forward(df: DataFrame, order_by: OrderKey, partition_by: Sequence[str],
                  carries: dict[str, tuple[str, str]], buckets: int | None = None) -> DataFrame:
    """Add, for each name of ``carries``, the value that the last earlier row had.

    A carry names a boolean column and a value column: its result is the value on the
    nearest row before this one, in ``order_by`` order and in the same group, whose
    boolean is true; NULL if there is none. With facts of two kinds in one table this
    is an as-of join that compares nothing: a group's rows may span any number of
    buckets, whose last values are handed on.
    """
    ranged = range_sorted(df, order_by, buckets)
    position = F.monotonically_increasing_id()
    latest = [F.max_by(F.struct(value, *partition_by), F.when(F.col(flag), F.col(_POS))).alias(f"_last_{k}")
              for k, (flag, value) in enumerate(carries.values())]
    rows = ranged.withColumn(_POS, position).groupBy(BUCKET).agg(*latest).collect()
    handed, last = {}, {}
    for row in sorted(rows, key=lambda r: r[BUCKET]):
        handed[row[BUCKET]] = dict(last)
        last |= {name: tuple(found) for name, found in zip(carries, row[1:], strict=True) if found is not None}
    fields = [*ranged.schema.fields, *(T.StructField(name, ranged.schema[value].dataType) for name, (_, value) in carries.items())]
    schema = T.StructType(fields)
    carrier = _make_carrier(df.sparkSession.sparkContext.broadcast(handed), carries, list(partition_by), schema.names)
    return ranged.mapInArrow(carrier, schema).drop(BUCKET)
