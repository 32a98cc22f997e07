"""Published SQL objects return exactly what the jobs return."""

from collections import Counter

from stocktake import jobs


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_views_functions_and_table_function(spark, small_dir, scratch):
    published = {r.object_name: r.object_kind
                 for r in jobs.publish_catalog(spark, small_dir, target=scratch).collect()}
    assert len(published) == 11
    assert published["fProductInventoriesWithPreviousMonthCountsWithKPIs"] == "table function"
    assert _rows(spark.table("vProductInventories")) == _rows(jobs.product_inventory(spark, small_dir))
    assert _rows(spark.table("vCategoryByInventories")) == _rows(jobs.category_inventory(spark, small_dir))
    assert _rows(spark.table("vProductInventoriesWithPreviousMonthCountsWithKPIs")) == \
        _rows(jobs.inventory_kpi(spark, small_dir))
    assert _rows(spark.table("vproductinventorieswithpreviousmonthcounts")) == \
        _rows(jobs.inventory_previous_count(spark, small_dir))
    assert _rows(spark.table("vCategories")) == _rows(jobs.load_categories(spark, small_dir, target=scratch + "/c"))
    assert spark.table("vInventories").count() == jobs.ingest_inventory_counts(
        spark, small_dir, target=scratch + "/i").count()
    called = spark.sql(
        "SELECT * FROM fproductinventorieswithpreviousmonthcountswithkpis(-1)")
    assert _rows(called) == _rows(jobs.inventory_by_kpi(spark, small_dir, -1))
    dollars = spark.sql("SELECT product_id, toDollars(unit_price) AS us_dollars FROM vProducts")
    assert _rows(dollars) == _rows(jobs.format_dollars(spark, small_dir))
