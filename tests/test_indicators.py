"""Previous counts and indicators against plain single-task windows."""

import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stocktake import jobs
from stocktake.functions.names import name_key
from stocktake.sources.tables import read_counts, read_products
from tests.helpers import count_row, write_sources


def _feed(spark, scratch):
    products = [(1, "Foo", 1, None, 1, 5), (2, "foo ", 1, None, 1, 5),
                (3, "Bar", 1, None, 1, 5)]
    counts = [
        count_row(1, 1, "20170101", 5, 1, 10),
        count_row(2, 1, "20170101", 5, 2, 20),
        count_row(3, 1, "20170301", 5, 1, 10),   # February missing: skipped
        count_row(4, 1, "20170201", 5, 2, None),  # null count
        count_row(5, 1, "20170301", 5, 2, 7),
        count_row(5, 1, "20170301", 5, 2, 7),     # re-sent copy stays a row
        count_row(6, 1, "2017-03-01", 5, 1, 99),  # no valid date
        count_row(7, 1, "20170101", 5, 42, 99),   # unknown product
        count_row(8, 1, "20170115", 5, 3, 4),
    ]
    return write_sources(spark, scratch, [(1, "C")], products,
                         [(5, "A", "B", None)], counts)


def test_global_reading_crosses_products(spark, scratch):
    root = _feed(spark, scratch)
    rows = [tuple(r) for r in jobs.inventory_kpi(spark, root).collect()]
    assert rows == [
        ("Bar", "January, 2017", 4, 0, 1),
        ("Foo", "January, 2017", 10, 4, 1),
        ("foo ", "January, 2017", 20, 10, 1),
        ("foo ", "February, 2017", None, 20, None),
        ("Foo", "March, 2017", 10, 0, 1),
        ("foo ", "March, 2017", 7, 10, -1),
        ("foo ", "March, 2017", 7, 7, 0),
    ]


def test_per_product_reading(spark, scratch):
    root = _feed(spark, scratch)
    got = Counter(tuple(r) for r in jobs.inventory_kpi_per_product(spark, root).collect())
    assert got == Counter([
        ("Bar", "January, 2017", 4, 0, 1),
        ("Foo", "January, 2017", 10, 0, 1), ("Foo", "March, 2017", 10, 10, 0),
        ("foo ", "January, 2017", 20, 0, 1), ("foo ", "February, 2017", None, 20, None),
        ("foo ", "March, 2017", 7, 0, 1), ("foo ", "March, 2017", 7, 7, 0),
    ])


def test_filters_partition_the_report(spark, scratch):
    root = _feed(spark, scratch)
    report = jobs.inventory_kpi(spark, root).collect()
    parts = [jobs.inventory_by_kpi(spark, root, k).collect() for k in (1, 0, -1)]
    assert sum(len(p) for p in parts) == sum(1 for r in report if r.count_kpi is not None)
    assert jobs.inventory_by_kpi(spark, root, 2).count() == 0
    assert jobs.inventory_by_kpi(spark, root, None).count() == 0
    table_fn = Counter(map(tuple, jobs.kpi_table_function(spark, root).collect()))
    assert table_fn == Counter(tuple(r) for p in parts for r in p)


def test_cap_keeps_first_rows_after_the_lag(spark, scratch):
    root = _feed(spark, scratch)
    full = [tuple(r) for r in jobs.inventory_kpi(spark, root).collect()]
    capped = [tuple(r) for r in jobs.inventory_kpi_capped(spark, root, cap=3).collect()]
    assert capped == full[:3]


def test_distribution_sums_to_fact_rows(spark, scratch):
    root = _feed(spark, scratch)
    dist = jobs.kpi_distribution(spark, root).collect()
    for mode in ("global", "per_product"):
        assert sum(r.row_count for r in dist if r.lag_mode == mode) == 7


def test_name_ranks_match_dense_rank(spark, small_dir):
    products = read_products(spark, small_dir)
    exp = products.select("product_id", F.dense_rank().over(
        Window.orderBy(name_key("product_name"))).alias("name_rank"))
    got = jobs.product_name_ranks(spark, small_dir)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, exp.collect()))
