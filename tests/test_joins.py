"""Joins on keys with many rows, and dropping copies, in tasks of limited size."""

import pytest
from pyspark.sql import functions as F

from stocktake import jobs
from stocktake.operators import joins
from stocktake.plans import facts, feed_sync, quality


@pytest.mark.parametrize("how", ["inner", "left"])
def test_rows_of_a_busy_key_are_dealt_over_tasks(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "PART_ROWS", 100)
    key = F.when(F.col("id") < 900, 7).when(F.col("id") < 1300, None).otherwise(F.col("id")).cast("long")
    rows = spark.range(1400).select(F.col("id").alias("record_id"), key.alias("product_id"))
    reference = spark.createDataFrame([(7, "a"), (7, "b"), (1350, "c")], "product_id long, name string").hint("merge")
    busy = joins.busy_keys(rows, "product_id")
    assert busy == {7: 9, None: 4}
    joined = joins.spread_join(rows, reference, "product_id", how, busy)
    plain = rows.join(reference, "product_id", how)
    assert joined.columns == plain.columns
    assert sorted(map(str, joined.collect())) == sorted(map(str, plain.collect()))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = joined.filter("product_id = 7").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(tasks) > 1


def test_parts_of_busy_keys_that_meet_in_a_task_do_not_fill_it(spark, monkeypatch):
    scale = joins.TASK_ROWS // 1000
    monkeypatch.setattr(joins, "PART_ROWS", joins.PART_ROWS // scale)
    monkeypatch.setattr(joins, "TASK_ROWS", 1000)
    key = F.when(F.col("id") < 10000, F.col("id") % 2).otherwise(F.col("id"))
    rows = spark.range(20000).select(F.col("id").alias("record_id"), key.alias("product_id"))
    reference = spark.range(20000).select(F.col("id").alias("product_id"), F.lit("a").alias("name")).hint("merge")
    joined = joins.spread_join(rows, reference, "product_id", "left", joins.busy_keys(rows, "product_id"), parts=joins.task_parts(spark, 20000))
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20000
    assert max(sizes) < 2 * joins.TASK_ROWS


def test_copies_are_dropped_in_tasks_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(facts, "TASK_RECORDS", 50)
    feed = spark.range(1000).select((F.col("id") % 900).alias("record_id"))
    unique = facts.distinct_records(feed, feed)
    sizes = [r["count"] for r in unique.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 900
    assert max(sizes) < 100


def _above_count_scans(df, capsys):
    """For each scan of count records in the plan, the nearest join or aggregate above it."""
    df.explain(extended=True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].splitlines()
    depth = [next((i for i, c in enumerate(line) if c.isalpha()), 0) for line in plan]
    found = []
    for at, line in enumerate(plan):
        if "Relation" in line and "received_at" in line:
            level = depth[at]
            for up in range(at - 1, -1, -1):
                if depth[up] < level and plan[up].strip():
                    level = depth[up]
                    if plan[up][level:].startswith(("Join", "Aggregate")):
                        found.append(plan[up][level:].split()[0])
                        break
    return found


@pytest.mark.parametrize("job", ["approx_products_counted", "employee_count_activity", "validate_load"])
def test_busy_keys_are_added_up_before_they_are_looked_up(spark, small_dir, capsys, job):
    src = jobs.sources(spark, small_dir)
    plans = {"approx_products_counted": lambda: jobs.approx_products_counted(spark, small_dir),
             "employee_count_activity": lambda: jobs.employee_count_activity(spark, small_dir),
             "validate_load": lambda: quality.validate_load(src)}
    found = _above_count_scans(plans[job](), capsys)
    assert found and set(found) == {"Aggregate"}


def test_category_totals_are_the_same_with_busy_products(spark, small_dir, monkeypatch):
    plain = sorted(map(str, jobs.category_inventory(spark, small_dir).collect()))
    monkeypatch.setattr(joins, "PART_ROWS", 50)
    assert joins.busy_keys(jobs.read_counts(spark, small_dir), "product_id")
    assert sorted(map(str, jobs.category_inventory(spark, small_dir).collect())) == plain


def test_a_feed_is_fingerprinted_with_one_shuffle(spark, capsys):
    feed = spark.range(100).select(F.col("id").alias("record_id"))
    feed_sync._prints(feed_sync._bucketed(feed, "record_id", 16)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_a_join_of_many_rows_takes_more_tasks_than_the_session_sets(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 50)
    rows = spark.range(1000).select(F.col("id").alias("record_id"), (F.col("id") % 500).alias("product_id"))
    reference = spark.range(500).select(F.col("id").alias("product_id"), F.lit("a").alias("name")).hint("merge")
    assert joins.task_parts(spark, 100) is None
    joined = joins.spread_join(rows, reference, "product_id", "left", {}, parts=joins.task_parts(spark, 1000))
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000
    assert max(sizes) < 100


@pytest.mark.parametrize("job", ["stockout_periods", "inventory_by_kpi_per_product", "ingest_inventory_counts",
                                 "resume_count_batches", "stream_inventory_kpi"])
def test_jobs_over_many_records_use_more_tasks_for_the_same_rows(spark, small_dir, monkeypatch, job):
    run = getattr(jobs, job)
    plain = sorted(map(str, run(spark, small_dir).collect()))
    monkeypatch.setattr(joins, "TASK_ROWS", 400)
    monkeypatch.setattr(joins, "PART_ROWS", 300)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = run(spark, small_dir)
        tasks = result.select(F.spark_partition_id()).distinct().count() if "ingest" not in job and "resume" not in job else len(result.inputFiles())
        assert sorted(map(str, result.collect())) == plain
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
