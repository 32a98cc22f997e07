"""All-or-nothing appends of count batches, resumable after a stop.

A batch is the count records of one batch_id (re-sent copies kept once).
Batches are applied in ascending batch_id. A batch is appended only when
none of its records breaks a rule -- bad date, missing or unknown employee,
unknown product, missing or negative count, or a record_id already in the
target -- and is otherwise rejected whole, leaving the target unchanged.
Accepted records get inventory ids after the largest existing one, ordered
by batch, date, employee, product and record.

The feed is read once: every record is checked against the rules and stored in
batch order, and records that several batches hold are also stored apart. Batches
are then decided in waves of consecutive batch ids, which read only their own
records. Batches depend on each other only through the records they share, which
the earliest accepted batch keeps. Each wave:

1. decides its batches in order,
2. writes the accepted records into the target as one partition folder
   per wave, replacing only that folder (so a wave redone after a stop
   writes an identical folder and never appends twice),
3. commits a ledger entry: the wave's per-batch decisions and the largest
   inventory id so far, in its own folder whose ``_SUCCESS`` marker makes
   it durable.

On restart, committed waves are skipped and keys continue from the ledger.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocktake.functions.dates import compact_to_date
from stocktake.operators.joins import deal, task_parts
from stocktake.operators.ordering import sequence_rows
from stocktake.plans.quality import flag_parsed_records
from stocktake.session import fresh_dir

TARGET_SCHEMA = T.StructType([
    T.StructField("inventory_id", T.LongType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("inventory_date", T.DateType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("reorder_level", T.IntegerType()),
    T.StructField("inventory_count", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("batch_rows", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("violating_rows", T.LongType()),
    T.StructField("max_inventory_id", T.LongType()),
])

APPEND_ORDER = ["batch_id", "inventory_date", "employee_id", "product_id",
                "record_id"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_waves(spark: SparkSession, ledger: str) -> list[str]:
    """Ledger folders whose write finished (they hold ``_SUCCESS``)."""
    root, fs = _fs(spark, ledger)
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        path = status.getPath()
        if status.isDirectory() and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            done.append(path.toString())
    return sorted(done)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    waves = committed_waves(spark, ledger)
    if not waves:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(*waves)


def read_target(spark: SparkSession, target: str) -> DataFrame:
    root, fs = _fs(spark, target)
    if not fs.exists(root):
        return spark.createDataFrame([], TARGET_SCHEMA)
    # Declared, not inferred: a wave that accepted nothing leaves no file to infer from.
    return spark.read.schema(TARGET_SCHEMA).parquet(target)


def decide_batches(clean: dict[int, bool], edges: list[tuple[int, int]]) -> set[int]:
    """Accepted batches, deciding in batch order.

    ``clean``: batch -> no record breaks a row rule. ``edges``: (batch,
    earlier batch) pairs sharing a record id. A clean batch is accepted
    unless it shares a record with an earlier accepted batch, whose records
    are then already in the target.
    """
    earlier: dict[int, set] = {}
    for later, first in edges:
        earlier.setdefault(later, set()).add(first)
    accepted: set[int] = set()
    for batch in sorted(clean):
        if clean[batch] and not (earlier.get(batch, set()) & accepted):
            accepted.add(batch)
    return accepted


class CheckedFeed(NamedTuple):
    """Stored results of checking the feed, both in batch order.

    ``records``: one row per batch and record, ``broken`` if it breaks a rule.
    ``shared``: batch_id, record_id and ``broken`` of those that several batches hold.
    """

    records: DataFrame
    shared: DataFrame


def check_feed(counts: DataFrame, products: DataFrame, employees: DataFrame,
               target: str, after: int | None = None) -> CheckedFeed:
    """Check the records of every batch above ``after``, the last committed one.

    Records that the target holds from committed batches break a rule. Rows that a
    stopped wave left there belong to later batches and do not count.
    """
    spark = counts.sparkSession
    waiting = F.col("batch_id").isNotNull() if after is None else F.col("batch_id") > after
    # One shuffle on record_id serves the de-duplication within batches and the
    # search for records that several batches hold.
    parts = task_parts(spark, counts.count())
    waiting_records = (counts.filter(waiting)
                       .withColumn("valid_date", compact_to_date("inventory_date"))
                       .drop("inventory_date", "received_at"))
    records = (deal(waiting_records.repartition("record_id"), parts, "record_id")
               .dropDuplicates(["batch_id", "record_id"])
               .withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("record_id"))))
    flagged = flag_parsed_records(records, products, employees, counts)
    broken = F.size("failed_rules") > 0
    if after is not None:
        existing = (read_target(spark, target).filter(F.col("batch_id") <= after)
                    .select("record_id", F.lit(True).alias("existing")))
        flagged = flagged.join(existing, "record_id", "left")
        broken = broken | F.col("existing").isNotNull()
    path = fresh_dir(spark, "checked-batches")
    (flagged.select("batch_id", "record_id", F.col("valid_date").alias("inventory_date"), "employee_id",
                    "product_id", "reorder_level", "inventory_count", broken.alias("broken"), "holders")
     .repartitionByRange(*([parts] if parts else []), "batch_id", "record_id").sortWithinPartitions("batch_id")
     .write.parquet(f"{path}/records"))
    stored = spark.read.parquet(f"{path}/records")
    (stored.filter("holders > 1").select("batch_id", "record_id", "broken")
     .write.parquet(f"{path}/shared"))
    return CheckedFeed(stored, spark.read.schema("batch_id long, record_id long, broken boolean")
                       .parquet(f"{path}/shared"))


def _batch_list(spark: SparkSession, ids: list[int]) -> DataFrame:
    """Batch ids of one wave as a table small enough for every task."""
    return F.broadcast(spark.createDataFrame([(b,) for b in ids], "batch_id long"))


def apply_wave(feed: CheckedFeed, target: str, ledger: str, batch_ids: list[int],
               commit: bool = True) -> None:
    """Decide, write and commit one wave of batches.

    What reaches the driver has at most one row per batch of the wave, or per
    pair of its batches.
    """
    spark = feed.records.sparkSession
    lo, hi = min(batch_ids), max(batch_ids)
    in_wave = F.col("batch_id").between(lo, hi)
    prior = read_ledger(spark, ledger)
    offset = prior.agg(F.max("max_inventory_id")).first()[0] or 0
    records = feed.records.filter(in_wave)
    sizes = {r[0]: (r[1], r[2]) for r in records.groupBy("batch_id").agg(
        F.count(F.lit(1)), F.count_if("broken")).collect()}

    # Accepted batches share no records, so at most one earlier batch keeps each.
    kept = (feed.shared.filter(F.col("batch_id") < lo)
            .join(prior.filter("accepted"), "batch_id", "left_semi")
            .select("record_id", F.lit(True).alias("kept")))
    shared = (feed.shared.filter(in_wave & ~F.col("broken")).join(kept, "record_id", "left")
              .select("batch_id", "record_id", F.col("kept").isNotNull().alias("kept")).checkpoint())
    repeats = {r[0]: r[1] for r in shared.filter("kept").groupBy("batch_id").count().collect()}
    clean = {b: not broken and b not in repeats for b, (_, broken) in sizes.items()}
    rivals = shared.filter("not kept").join(
        _batch_list(spark, [b for b, ok in clean.items() if ok]), "batch_id")
    pairs = rivals.alias("x").join(rivals.alias("y"), "record_id").filter("y.batch_id < x.batch_id")
    accepted = decide_batches(clean, [tuple(r) for r in pairs.select("x.batch_id", "y.batch_id").distinct().collect()])

    chosen = _batch_list(spark, sorted(accepted))
    winners = shared.join(chosen, "batch_id").select("record_id", F.col("batch_id").alias("winner"))
    for r in (shared.filter("not kept").join(winners, "record_id").filter("winner < batch_id")
              .groupBy("batch_id").count().collect()):
        repeats[r[0]] = repeats.get(r[0], 0) + r[1]

    keyed = sequence_rows(records.join(chosen, "batch_id", "left_semi"), APPEND_ORDER, "_rank",
                          task_parts(spark, sum(sizes[b][0] for b in accepted))).withColumn(
        "inventory_id", F.col("_rank") + F.lit(offset))
    (keyed.select(*TARGET_SCHEMA.names).withColumn("wave", F.lit(lo)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("wave").parquet(target))
    if not commit:
        return
    largest = offset + sum(sizes[b][0] for b in accepted)
    entries = [(b, n, b in accepted, broken + repeats.get(b, 0), largest)
               for b, (n, broken) in sorted(sizes.items())]
    (spark.createDataFrame(entries, LEDGER_SCHEMA).coalesce(1).write.mode("overwrite")
     .parquet(f"{ledger}/wave-{lo:020d}-{hi:020d}"))


def next_wave(records: DataFrame, after: int | None, batches_per_wave: int) -> list[int]:
    """The next ``batches_per_wave`` batch ids above ``after``, ascending.

    A top-k over the distinct batch ids: no more than the wave size ever
    reaches the driver, however many batches the feed holds.
    """
    ids = records.select("batch_id")
    if after is not None:
        ids = ids.filter(F.col("batch_id") > after)
    return [r[0] for r in ids.distinct().orderBy("batch_id")
            .limit(batches_per_wave).collect()]


def apply_batches(counts: DataFrame, products: DataFrame, employees: DataFrame,
                  target: str, ledger: str, batches_per_wave: int = 400,
                  max_waves: int | None = None) -> int:
    """Apply every uncommitted wave in order; returns waves applied.

    A wave is the next run of consecutive batch ids after the last
    committed one, so a restart rebuilds exactly the wave that was cut
    short. ``max_waves`` stops early, as a crash would, leaving a
    resumable state.
    """
    last = read_ledger(counts.sparkSession, ledger).agg(F.max("batch_id")).first()[0]
    feed = check_feed(counts, products, employees, target, last)
    applied = 0
    while max_waves is None or applied < max_waves:
        wave = next_wave(feed.records, last, batches_per_wave)
        if not wave:
            break
        apply_wave(feed, target, ledger, wave)
        last = wave[-1]
        applied += 1
    return applied
