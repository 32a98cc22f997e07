"""Refused loads, rejected batches and capped views. All rows are made up."""

from decimal import Decimal

import pytest

from stocktake import __main__ as command_line
from stocktake import jobs
from stocktake.sources.sinks import table_exists
from tests.helpers import GOLDEN_CATEGORIES, GOLDEN_EMPLOYEES, GOLDEN_PRODUCTS, count_row, write_sources


def test_refused_loads_name_their_broken_rules(spark, scratch):
    products = [(1, "Saw", 1, Decimal("-1"), 3, 5), (2, "saw ", 9, None, None, 5), (3, "x" * 101, None, Decimal("1"), 1, 5)]
    employees = [(1, "A", "B", 8), (5, "A", "y" * 101, None), (7, "A", "B", None)]
    root = write_sources(spark, scratch + "/src", [(1, "Fruit"), (2, "fruit "), (3, "FRUIT")], products, employees)
    got = {tuple(r) for r in jobs.load_refusal_reasons(spark, root, target=scratch + "/out").collect()}
    # Loaded employees are numbered 1 to 3, so the managers 5, 7 and 8 are not among them.
    assert got == {
        ("categories", "category_name", "ukCategories", 1),
        ("products", "product_name", "ukProducts", 1), ("products", "product_name", "max length", 1),
        ("products", "unit_price", "not null", 1), ("products", "unit_price", "ckProductUnitPriceZeroOrHigher", 1),
        ("products", "category_id", "fkProductsToCategories", 1),
        ("employees", "last_name", "max length", 1), ("employees", "manager_id", "fkEmployeesToEmployeesManager", 3),
        ("inventories", "inventory_count", "not null", 3), ("inventories", "employee_id", "fkInventoriesToEmployees", 3)}
    assert not any(table_exists(spark, f"{scratch}/out/{t}") for t in ("categories", "products", "employees", "inventories"))


def test_clean_loads_leave_no_reasons(spark, scratch):
    root = write_sources(spark, scratch + "/src", GOLDEN_CATEGORIES, GOLDEN_PRODUCTS, GOLDEN_EMPLOYEES)
    assert jobs.load_refusal_reasons(spark, root, target=scratch + "/out").count() == 0
    assert table_exists(spark, scratch + "/out/products")


@pytest.mark.parametrize("good", [True, False])
def test_batches_after_rejected_ones(spark, scratch, good):
    counts = [count_row(1, 1, "bad", 5, 1, 10), count_row(2, 2, "20170101", 5, 1, 20 if good else -1)]
    root = write_sources(spark, scratch + "/src", GOLDEN_CATEGORIES, GOLDEN_PRODUCTS, GOLDEN_EMPLOYEES, counts)
    decisions = {r.batch_id: r.accepted for r in jobs.validated_append(spark, root, scratch + "/a", batches_per_wave=1).collect()}
    assert decisions == {1: False, 2: good}
    rows = jobs.resume_count_batches(spark, root, scratch + "/b", batches_per_wave=1).collect()
    assert [r.record_id for r in rows] == ([2] if good else [])


def test_only_the_capped_views_are_cut(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "PRODUCT_VIEW_CAP", 3)
    counts = [count_row(i, 1, f"201701{i:02d}", 5, 3, i) for i in range(1, 9)]
    root = write_sources(spark, scratch + "/src", GOLDEN_CATEGORIES, GOLDEN_PRODUCTS, GOLDEN_EMPLOYEES, counts)
    assert jobs.category_inventory(spark, root).count() == 8
    assert [r.category_count for r in spark.table("vCategoryByInventories").collect()] == [1, 2, 3]
    assert jobs.product_inventory_view(spark, root).count() == 3
    jobs.publish_catalog(spark, root, scratch + "/out")
    assert spark.table("vProductInventories").count() == 8
    assert spark.table("vCategoryByInventories").count() == 8


def test_a_stopped_job_goes_on_from_the_command_line(spark, scratch):
    counts = [count_row(i, i, "20170101", 5, 3, i) for i in range(1, 5)]
    root = write_sources(spark, scratch + "/src", GOLDEN_CATEGORIES, GOLDEN_PRODUCTS, GOLDEN_EMPLOYEES, counts)
    jobs.resume_count_batches(spark, root, scratch + "/t", batches_per_wave=1, max_waves=1)
    command_line.main(["resume_count_batches", root, "--target", scratch + "/t", "--out", scratch + "/o"])
    rows = spark.read.parquet(scratch + "/o").orderBy("inventory_id").collect()
    assert [(r.inventory_id, r.record_id) for r in rows] == [(i, i) for i in range(1, 5)]
