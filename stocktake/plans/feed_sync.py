"""Keeping a stored feed equal to corrected deliveries of it, record by record.

Records are stored in buckets by a hash of their key, beside a fingerprint of each
bucket. A new delivery is fingerprinted in one aggregate; only buckets whose
fingerprints differ are read, compared and written anew.

A list of buckets, written last, says which folder holds each bucket's records, so
a run that stops halfway leaves the table as it was. Folders that a later list no
longer names are left for their owner to retire.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.plans.batches import committed_waves

BUCKETS = 256
_LIST = "bucket int, run int, records long, print_a long, print_b long"


def _bucketed(records: DataFrame, key: str, buckets: int) -> DataFrame:
    """Records with their bucket, copies dropped; one shuffle brings each bucket together."""
    bucketed = records.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    return bucketed.repartition("bucket").dropDuplicates(["bucket", key])


def _prints(bucketed: DataFrame) -> DataFrame:
    """(bucket, records, print_a, print_b). Hashes skip nulls, so each row's nulls are
    hashed as a text of their own."""
    columns = sorted(c for c in bucketed.columns if c not in ("bucket", "run"))
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])
    row = F.xxhash64(nulls, *columns)
    return bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("records"), F.bit_xor(row).alias("print_a"), F.bit_xor(F.xxhash64(row, F.lit(1))).alias("print_b"))


def _runs(spark: SparkSession, path: str) -> list[str]:
    return committed_waves(spark, f"{path}/buckets")


def _write(records: DataFrame, path: str, run: int) -> DataFrame:
    """Store bucketed records under ``run``; returns them as stored."""
    stored = f"{path}/records/run={run}"
    records.write.mode("overwrite").partitionBy("bucket").parquet(stored)
    return records.sparkSession.read.schema(records.schema).parquet(stored)


def _list(stored: DataFrame, kept: DataFrame | None, path: str, run: int) -> None:
    """Write the list of buckets: those stored under ``run``, and ``kept``."""
    listed = _prints(stored).withColumn("run", F.lit(run))
    listed = listed if kept is None else listed.unionByName(kept)
    listed.coalesce(1).write.mode("overwrite").parquet(f"{path}/buckets/run-{run:09d}")


def store_feed(records: DataFrame, path: str, key: str = "record_id", buckets: int = BUCKETS) -> None:
    """Store a feed in the new folder ``path``; rows that share a key are copies."""
    _list(_write(_bucketed(records, key, buckets), path, 0), None, path, 0)


def _bucket_list(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_LIST).parquet(_runs(spark, path)[-1])


def read_feed(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame:
    """The stored feed, or its records in some buckets; only their folders are read."""
    listed = _bucket_list(spark, path)
    records = spark.read.option("basePath", f"{path}/records").parquet(f"{path}/records")
    if only is not None:
        listed, records = listed.filter(F.col("bucket").isin(only)), records.filter(F.col("bucket").isin(only))
    return records.join(F.broadcast(listed.select("bucket", "run")), ["bucket", "run"]).drop("bucket", "run")


def _differs(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in columns])


def sync_feed(delivery: DataFrame, path: str, key: str = "record_id", buckets: int = BUCKETS) -> DataFrame:
    """Make the stored feed equal ``delivery``; returns (key, change) for each record
    that was 'added', 'removed' or 'changed'. Two nulls are equal.

    ``buckets`` must be what the feed was stored with. At most one row per bucket
    reaches the driver.
    """
    spark = delivery.sparkSession
    run, changes_path = len(_runs(spark, path)), f"{path}/changes/run={len(_runs(spark, path))}"
    new = _bucketed(delivery, key, buckets)
    listed, same = _bucket_list(spark, path), ("records", "print_a", "print_b")
    found = listed.alias("old").join(_prints(new).alias("new"), "bucket", "full").filter(_differs(list(same)))
    touched = [r[0] for r in found.select("bucket").collect()]
    old = read_feed(spark, path, touched)
    new = _write(new.filter(F.col("bucket").isin(touched)), path, run)
    change = (F.when(F.col(f"old.{key}").isNull(), "added").when(F.col(f"new.{key}").isNull(), "removed")
              .when(_differs(old.columns), "changed"))
    compared = old.alias("old").join(new.alias("new"), F.col(f"old.{key}") == F.col(f"new.{key}"), "full")
    changes = compared.select(F.coalesce(f"old.{key}", f"new.{key}").alias(key), change.alias("change")).filter("change is not null")
    changes.write.mode("overwrite").parquet(changes_path)
    if touched:
        _list(new, listed.filter(~F.col("bucket").isin(touched)), path, run)
    return spark.read.schema(changes.schema).parquet(changes_path)
