"""Declared-schema reads and by-name appends."""

import pytest
from pyspark.sql import types as T

from stocktake import schemas
from stocktake.sources.sinks import append_by_name, conform, create_empty
from stocktake.sources.tables import read_counts, table_path


def test_reads_with_declared_schema(spark, small_dir):
    counts = read_counts(spark, small_dir)
    assert counts.schema == schemas.INVENTORY_COUNTS
    plan = counts.select("record_id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<record_id:bigint>" in plan


def test_table_path_ignores_trailing_slash():
    assert table_path("/data/x/", "src_products") == "/data/x/src_products.parquet"


def test_conform_orders_and_casts_by_name(spark):
    df = spark.createDataFrame([(7, 3, 1)], "inventory_count int, reorder_level int, record_id int")
    target = T.StructType([T.StructField("record_id", T.LongType()),
                           T.StructField("reorder_level", T.IntegerType()),
                           T.StructField("inventory_count", T.IntegerType())])
    row = conform(df, target).first()
    assert tuple(row) == (1, 3, 7)
    assert conform(df, target).schema == target


def test_append_needs_every_target_column(spark, scratch):
    target = T.StructType([T.StructField("record_id", T.LongType()),
                           T.StructField("batch_id", T.LongType())])
    create_empty(spark, scratch + "/t", target)
    with pytest.raises(ValueError):
        append_by_name(spark.createDataFrame([(1,)], "record_id long"), scratch + "/t", target)
    append_by_name(spark.createDataFrame([(5, 1)], "batch_id long, record_id long"),
                   scratch + "/t", target)
    assert [tuple(r) for r in spark.read.parquet(scratch + "/t").collect()] == [(1, 5)]


def test_partition_count_follows_input_size():
    from stocktake.session import shuffle_partitions_for
    assert shuffle_partitions_for(0) == 1
    assert shuffle_partitions_for(256 * 1024 * 1024) == 1
    assert shuffle_partitions_for(256 * 1024 * 1024 + 1) == 2
    assert shuffle_partitions_for(100 * 1024 ** 4) == 409600
