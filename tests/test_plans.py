"""Physical plans: no single-task window, no row-at-a-time Python, pruned scans."""

from stocktake import jobs
from stocktake.plans.facts import dated_counts
from stocktake.plans.reports import category_totals
from stocktake.sources.tables import read_categories, read_counts, read_products


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_plan_has_no_single_partition_window(spark, small_dir):
    for job in (jobs.inventory_kpi, jobs.inventory_kpi_per_product,
                jobs.product_inventory_view, jobs.assign_identity):
        plan = _plan(job(spark, small_dir))
        assert "SinglePartition" not in plan
        assert "BatchEvalPython" not in plan
        assert "Window" not in plan


def _totals(spark, root):
    return category_totals(dated_counts(read_counts(spark, root)), read_products(spark, root), read_categories(spark, root))


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(_totals(spark, small_dir))
    assert "received_at" not in plan and "batch_id" not in plan


def test_category_totals_group_once(spark, small_dir):
    plan = _totals(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1 and "Limit" not in plan


def test_category_report_and_its_view_share_one_sum_of_the_feed(spark, small_dir):
    report = jobs.category_inventory(spark, small_dir)
    for df in (report, spark.table("vCategoryByInventories")):
        assert "Aggregate" not in _plan(df) and "FileScan" not in _plan(df)


def test_latest_inventory_needs_no_sort_before_its_shuffle(spark, small_dir):
    assert "SortAggregate" not in _plan(jobs.latest_inventory(spark, small_dir))
