"""Approximate answers within their stated error, and cross-job laws."""

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from stocktake import jobs
from stocktake.functions.dates import month_start
from stocktake.plans.facts import dated_counts
from stocktake.sources.tables import (read_categories, read_counts, read_employees,
                                      read_products)
from tests.test_hierarchy import _walk


def _category_facts(spark, root):
    facts = dated_counts(read_counts(spark, root)).join(
        read_products(spark, root).select("product_id", "category_id"), "product_id")
    return facts.join(read_categories(spark, root).select("category_id"),
                      "category_id", "left_semi")


def test_distinct_products_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = {(r[0], r[1]): r[2] for r in _category_facts(spark, root).groupBy(
        "category_id", month_start("inventory_date")).agg(
        F.countDistinct("product_id")).collect()}
    got = {(r[0], r[1]): r[2] for r in jobs.approx_products_counted(spark, root).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_quantiles_within_one_percent_rank(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    values = defaultdict(list)
    for r in _category_facts(spark, root).filter(
            F.col("inventory_count").isNotNull()).select(
            "category_id", "inventory_count").collect():
        values[r[0]].append(r[1])
    got = {r.category_id: r for r in jobs.approx_count_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cat].n_counts == n
        tol = math.ceil(0.01 * n)
        for q, answer in ((0.5, got[cat].median_count), (0.9, got[cat].p90_count)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == answer]
            assert any(abs(r - target) <= tol for r in ranks)


def test_validate_load_counts_equal_check_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {(r.table_name, r.rule_name): r.violations
           for r in jobs.validate_load(spark, root).collect()}
    assert got[("inventories", "primary_key")] == jobs.check_primary_key(spark, root).filter(
        "table_name = 'inventory_counts'").count()
    assert got[("products", "unique_name")] == jobs.check_unique_names(spark, root).filter(
        "table_name = 'src_products'").count()
    assert got[("inventories", "foreign_key")] == jobs.check_foreign_keys(spark, root).filter(
        "relation != 'product_category'").count()
    not_null = jobs.check_not_null(spark, root).filter("table_name = 'inventory_counts'")
    assert got[("inventories", "not_null")] == not_null.agg(F.sum("null_rows")).first()[0]


def test_quarantine_and_ingest_split_the_records(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    held = {r.record_id for r in jobs.quarantine_inventory_counts(spark, root).collect()}
    loaded = [r.record_id for r in jobs.ingest_inventory_counts(
        spark, root, target=scratch).collect()]
    distinct = {r[0] for r in read_counts(spark, root).select("record_id").distinct().collect()}
    assert len(loaded) == len(set(loaded))
    assert held.isdisjoint(loaded) and held | set(loaded) == distinct


def test_hierarchy_on_feed_matches_walk(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    parents = {r.employee_id: r.reports_to for r in read_employees(spark, root).collect()}
    got = {r.employee_id: (r.status, r.top_manager_id, r.depth)
           for r in jobs.manager_hierarchy(spark, root).collect()}
    assert got == _walk(parents)
