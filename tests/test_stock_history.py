"""Ledger, price history, similar names and other history jobs. All rows are made up."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stocktake import jobs, schemas
from stocktake.operators.ordering import carry_forward
from stocktake.plans.feed_sync import read_feed, store_feed, sync_feed
from stocktake.plans.lookup_layout import file_ranges, write_for_lookups
from stocktake.plans.stock_history import stock_level_shifts
from stocktake.sources.tables import read_counts, table_path
from tests.helpers import count_row, write_sources

PRODUCTS = [(1, "Apple", 1, Decimal("5"), 1, 5), (2, "Pear", 2, Decimal("2.5"), 1, 5), (3, "Nut", None, None, 1, 5)]
EMPLOYEES = [(5, "A", "B", None)]
DAY = dt.date(2017, 1, 10)


def _write(spark, root, counts, changes=(), employees=EMPLOYEES):
    write_sources(spark, root, [(1, "Fruit"), (2, "Trees")], PRODUCTS, employees, counts)
    spark.createDataFrame(list(changes), schemas.PRICE_CHANGES).write.parquet(table_path(root, "src_price_changes"))
    return root


@pytest.mark.parametrize("buckets", [1, 3, 20])
def test_carried_values_equal_a_plain_window(spark, buckets):
    rand = random.Random(buckets)
    rows = [(rand.choice([None, 1, 1, 1, 2, 3]), k, rand.choice([None, False, True]), rand.choice([None, k])) for k in range(200)]
    df = spark.createDataFrame(rows, "g int, k int, flag boolean, v int")
    before = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("last", F.last(F.when(F.col("flag"), F.struct("v")), ignorenulls=True).over(before)["v"])
    got = carry_forward(df, ["g", "k"], ["g"], {"last": ("flag", "v")}, buckets=buckets)
    assert Counter(got.collect()) == Counter(expected.collect())


def test_ledger_values_counts_at_the_price_of_the_day(spark, scratch):
    counts = [count_row(4, 1, "20170110", 5, 1, 7), count_row(2, 1, "20170110", 5, 1, 10), count_row(2, 1, "20170110", 5, 1, 10), count_row(1, 1, "20170109", 5, 1, 4),
              count_row(5, 1, "20170301", 5, 1, 0), count_row(6, 1, "20170101", 5, 2, 3), count_row(7, 1, "20170101", 5, 3, 9), count_row(8, 1, "20170102", 5, 1, -1)]
    changes = [(2, 1, DAY, Decimal("1")), (1, 1, DAY, Decimal("2")), (3, 1, dt.date(2017, 2, 1), None), (4, 99, DAY, Decimal("9"))]
    root = _write(spark, scratch, counts, changes)
    assert {r.record_id: (r.units_change, r.unit_price, r.stock_value) for r in jobs.stock_ledger(spark, root).collect()} == {
        1: (4, Decimal("2"), Decimal("8")), 2: (6, None, None), 4: (-3, None, None), 5: (-7, Decimal("5"), Decimal("0")),
        6: (3, Decimal("2.5"), Decimal("7.5")), 7: (9, None, None)}
    assert {tuple(r)[1:] for r in jobs.price_history(spark, root).collect() if r.product_id == 1} == {
        (None, DAY, Decimal("2")), (DAY, dt.date(2017, 2, 1), None), (dt.date(2017, 2, 1), None, Decimal("5"))}


def _errors(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_a_corrected_feed_is_taken_over_record_by_record(spark, scratch):
    counts = [count_row(k, 1, None if k % 7 == 0 else "20170101", 5, 1, k) for k in range(60)]
    root = _write(spark, scratch, [*counts, counts[3]])
    old = read_counts(spark, root)
    store_feed(old.filter("record_id <> 5"), f"{scratch}/feed", buckets=16)
    swapped = F.when(F.col("record_id") == 14, F.lit(None)).otherwise(F.col("employee_id"))
    new = old.filter("record_id not in (8, 9)").withColumn("employee_id", swapped)
    assert {tuple(r) for r in sync_feed(new, f"{scratch}/feed", buckets=16).collect()} == {(5, "added"), (8, "removed"), (9, "removed"), (14, "changed")}
    stored = read_feed(spark, f"{scratch}/feed").select(*new.columns)
    assert Counter(stored.collect()) == Counter(new.distinct().collect())
    touched = {r.run for r in spark.read.parquet(f"{scratch}/feed/records").select("run", "record_id").filter("record_id = 20").collect()}
    assert 0 in touched and sync_feed(new, f"{scratch}/feed", buckets=16).count() == 0
    # Nothing is left: every bucket goes.
    assert sync_feed(new.limit(0), f"{scratch}/feed", buckets=16).count() == 58 and read_feed(spark, f"{scratch}/feed").count() == 0


def test_level_shift_is_the_best_of_all_splits(spark):
    rand = random.Random(1)
    rows = [(p, DAY + dt.timedelta(rand.randrange(9)), rand.randrange(5) + 2_000_000_000 * (p == 3)) for p in range(12) for _ in range(rand.randrange(1, 15))]
    rows += [(50, DAY, 4), (51, DAY, 4), (51, DAY + dt.timedelta(1), 4)]
    found = {r.product_id: r for r in stock_level_shifts(spark.createDataFrame(rows, "product_id long, inventory_date date, inventory_count int")).collect()}
    for product in {p for p, *_ in rows}:
        own = [(d, n) for p, d, n in rows if p == product]
        splits = {}
        for day in sorted({d for d, _ in own})[1:]:
            a, b = [n for d, n in own if d < day], [n for d, n in own if d >= day]
            splits[day] = len(a) * len(b) / len(own) * (sum(a) / len(a) - sum(b) / len(b)) ** 2, sum(a) / len(a), sum(b) / len(b)
        assert (product in found) == bool(splits)
        if splits:
            row, mean = found[product], sum(n for _, n in own) / len(own)
            gain, before, after = splits[row.shift_on]
            assert gain >= max(g for g, *_ in splits.values()) * (1 - 1e-6) and (row.level_before, row.level_after) == pytest.approx((before, after))
            spread = sum((n - mean) ** 2 for _, n in own)
            assert row.shift_share == (pytest.approx(gain / spread, rel=1e-4) if spread else None)


def test_peak_is_the_first_day_with_most_products_out(spark, scratch):
    days = {1: [("20170101", 0), ("20170105", 3)], 2: [("20170103", 0), ("20170104", 2), ("20170107", 0)]}
    root = write_sources(spark, scratch, [(1, "Fruit"), (2, "None")], [(p, f"P{p}", 1, None, 1, 5) for p in (1, 2, 3)], EMPLOYEES,
                         [count_row(10 * p + k, 1, day, 5, p, n) for p, own in days.items() for k, (day, n) in enumerate(own)])
    assert [tuple(r) for r in jobs.peak_stockouts(spark, root).collect()] == [(1, 2, dt.date(2017, 1, 3), dt.date(2017, 1, 3))]


def test_value_changes_are_split_into_units_and_prices(spark, scratch):
    counts = [count_row(1, 1, "20170105", 5, 1, 10), count_row(2, 1, "20170320", 5, 1, 4), count_row(3, 1, "20170301", 5, 3, 4)]
    changes = [(1, 1, DAY, Decimal("1")), (2, 1, dt.date(2017, 2, 28), Decimal("3"))]
    got = {r.month_start.month: tuple(map(int, tuple(r)[2:])) for r in jobs.stock_value_changes(spark, _write(spark, scratch, counts, changes)).collect()}
    assert got == {1: (0, 10, 20, 30), 2: (30, 0, 20, 50), 3: (50, -30, 0, 20)}


def test_late_records_correct_closed_months(spark, scratch):
    late = dt.datetime(2017, 3, 1, tzinfo=dt.timezone.utc)
    counts = [count_row(1, 1, "20170105", 5, 1, 10), count_row(2, 1, "20170120", 5, 1, 4, received=late), count_row(3, 1, "20170301", 5, 1, 4, received=late),
              count_row(4, 1, "20170201", 5, 2, None, received=late), count_row(5, 1, "20170215", 5, 3, 6, received=late - dt.timedelta(microseconds=1))]
    assert {tuple(r) for r in jobs.month_end_corrections(spark, _write(spark, scratch, counts)).collect()} == {
        (1, dt.date(2017, 1, 1), 10, 4), (1, dt.date(2017, 2, 1), 10, 4)}


def test_lookups_read_few_files(spark, scratch):
    rand = random.Random(3)
    rows = [(k, 1 if k % 3 == 0 else rand.randrange(2, 90), DAY + dt.timedelta(0 if k % 4 == 0 else rand.randrange(300))) for k in range(4000)]
    df = spark.createDataFrame(rows, "inventory_id long, product_id long, inventory_date date")
    write_for_lookups(df, f"{scratch}/layout")
    stored = spark.read.parquet(f"{scratch}/layout")
    assert Counter(stored.select(*df.columns).collect()) == Counter(df.collect())
    files = file_ranges(stored).collect()
    assert len(files) <= 1000 and sum(f.records for f in files) == 4000
    for column, first, last in ((1, "first_product_id", "last_product_id"), (2, "first_date", "last_date")):
        for value, own in Counter(r[column] for r in rows).items():
            assert sum(f.records for f in files if f[first] <= value <= f[last]) <= own + 1000
