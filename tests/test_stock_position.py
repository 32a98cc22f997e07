"""Stock value, stockouts, usage classes and other stock jobs with rows written by hand.

All rows are made up.
"""

import datetime as dt
import re
from decimal import Decimal

from stocktake import jobs, schemas
from stocktake.sources.tables import table_path
from tests.helpers import count_row, write_sources

PRODUCTS = [(1, "Apple", 1, Decimal("5"), 1, 5), (2, "Pear", 2, Decimal("2.5"), 1, 5), (3, "Nut", 3, None, 1, 5)]
CATEGORIES = [(1, "fruit"), (2, "Fruit "), (3, "Nuts")]


def _write(spark, root, counts, changes=()):
    write_sources(spark, root, CATEGORIES, PRODUCTS, [(5, "A", "B", None)], counts)
    spark.createDataFrame(list(changes), schemas.PRICE_CHANGES).write.parquet(table_path(root, "src_price_changes"))
    return root


def test_stock_value_uses_the_price_of_the_day(spark, scratch):
    counts = [count_row(1, 1, "20170105", 5, 1, 99), count_row(2, 1, "20170110", 5, 1, 10), count_row(2, 1, "20170110", 5, 1, 10),
              count_row(3, 1, "20170110", 5, 2, 4), count_row(4, 1, "20170201", 5, 1, 10), count_row(5, 1, "20170301", 5, 1, 10),
              count_row(6, 1, "20170101", 5, 3, 7)]
    changes = [(1, 1, dt.date(2017, 1, 10), Decimal("1")), (3, 1, dt.date(2017, 1, 20), Decimal("8")),
               (2, 1, dt.date(2017, 1, 20), Decimal("3")), (4, 1, dt.date(2017, 2, 2), None)]
    got = {(r.category_name, r.month_label): r.stock_value for r in jobs.stock_value_by_category(spark, _write(spark, scratch, counts, changes)).collect()}
    assert got == {("Fruit ", "January, 2017"): Decimal("40"), ("Fruit ", "February, 2017"): None,
                   ("Fruit ", "March, 2017"): Decimal("50"), ("Nuts", "January, 2017"): None}


def test_month_end_stock_carries_counts_forward(spark, scratch):
    counts = [count_row(1, 1, "20170131", 5, 1, 9), count_row(2, 1, "20170131", 5, 1, 8), count_row(3, 1, "20170405", 5, 1, None),
              count_row(4, 1, "20170310", 5, 2, 4), count_row(5, 1, "20170501", 5, 2, 6)]
    got = sorted((r.product_id, r.month_start.month, r.inventory_count, str(r.counted_on)) for r in
                 jobs.month_end_stock(spark, _write(spark, scratch, counts)).collect())
    assert got == [(1, 1, 8, "2017-01-31"), (1, 2, 8, "2017-01-31"), (1, 3, 8, "2017-01-31"), (1, 4, None, "2017-04-05"),
                   (1, 5, None, "2017-04-05"), (2, 3, 4, "2017-03-10"), (2, 4, 4, "2017-03-10"), (2, 5, 6, "2017-05-01")]


def test_suspect_counts_lie_outside_exact_quartiles(spark, scratch):
    values = [10, 10, 11, 12, 13, 13, 14, 22, 23, 0, 4]
    counts = [count_row(i, 1, "20170101", 5, 1, v) for i, v in enumerate(values)] + [count_row(50 + i, 1, "20170101", 5, 2, v) for i, v in enumerate([1, 1, 900])]
    got = {(r.inventory_count, r.low_limit, r.high_limit) for r in jobs.suspect_counts(spark, _write(spark, scratch, counts)).collect()}
    # Sorted: 0 4 10 10 11 12 13 13 14 22 23; positions 3 and 9 give 10 and 14.
    assert got == set()
    wild = [*counts, count_row(99, 1, "20170101", 5, 1, 27)]
    # With 12 counts, positions 3 and 9 still give 10 and 14.
    assert [(r.record_id, r.low_limit, r.high_limit) for r in jobs.suspect_counts(spark, _write(spark, scratch + "/2", wild)).collect()] == [(99, -2, 26)]


def test_suspect_records_do_not_meet_by_product_alone(spark, scratch):
    df = jobs.suspect_counts(spark, _write(spark, scratch, [count_row(1, 1, "20170101", 1, 1, 5)]))
    joins = re.findall(r"Join Inner, .*", df._jdf.queryExecution().optimizedPlan().toString())
    assert re.search(r"inventory_count#\d+ = inventory_count#\d+", joins[0])


def test_reconciliation_compares_books_with_the_latest_count(spark, scratch):
    counts = [count_row(1, 1, "20170131", 5, 1, 9), count_row(2, 1, "20170131", 5, 1, 3), count_row(2, 1, "20170131", 5, 1, 3),
              count_row(3, 1, "2017-02-01", 5, 1, 7), count_row(4, 1, "20170105", 5, 2, 6), count_row(5, 1, "20170106", 5, 2, None)]
    got = {r.product_id: tuple(r)[2:] for r in jobs.stock_reconciliation(spark, _write(spark, scratch, counts)).collect()}
    assert got == {1: (1, dt.date(2017, 1, 31), 3, 2, Decimal("10")), 2: (1, dt.date(2017, 1, 6), None, None, None), 3: (1, None, None, None, None)}


def test_stockouts_run_from_the_first_zero_to_the_next_stock(spark, scratch):
    days = [("20170101", 0), ("20170102", 0), ("20170105", 4), ("20170107", 0), ("20170107", 2), ("20170109", 0), ("20170110", -1), ("20170111", 0)]
    counts = [count_row(i, 1, day, 5, 1, n) for i, (day, n) in enumerate(days)] + [count_row(90, 1, "20170101", 5, 2, 3)]
    got = sorted((r.product_id, r.out_from.day, r.back_on and r.back_on.day) for r in jobs.stockout_periods(spark, _write(spark, scratch, counts)).collect())
    assert got == [(1, 1, 5), (1, 9, None)]


def test_usage_classes_split_at_80_and_95_percent(spark, scratch):
    # Units used: 16 at 5 dollars are 80, 8 at 2.5 dollars are 20; the nut has no price.
    counts = [count_row(i, 1, "20170101", 5, 1, n) for i, n in enumerate([10, 4, 9, 12, 2])]
    counts += [count_row(10 + i, 1, f"2017010{i + 1}", 5, 2, n) for i, n in enumerate([8, 0])] + [count_row(20, 1, "20170101", 5, 3, 7)]
    got = {r.product_id: (r.units_used, r.usage_value, r.abc_class) for r in jobs.product_abc_classes(spark, _write(spark, scratch, counts)).collect()}
    assert got == {1: (16, Decimal("80"), "A"), 2: (8, Decimal("20"), "B")}
    idle = [count_row(1, 1, "20170101", 5, 1, 1), count_row(2, 1, "20170101", 5, 2, 1)]
    assert {r.abc_class for r in jobs.product_abc_classes(spark, _write(spark, scratch + "/2", idle)).collect()} == {"C"}
