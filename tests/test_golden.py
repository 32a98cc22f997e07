"""Golden case: monthly snapshots of five products, both previous-count
readings, category totals and the indicator filter."""

from collections import Counter

from stocktake import jobs
from tests.helpers import (GOLDEN_CATEGORIES, GOLDEN_EMPLOYEES, GOLDEN_PRODUCTS,
                           write_sources)

J, F_, M = "January, 2017", "February, 2017", "March, 2017"
# (name, label, count, previous global, kpi global, previous per product, kpi per product)
EXPECTED = [
    ("apple", J, 0, 0, 0, 0, 0), ("apple", F_, 10, 0, 1, 0, 1), ("apple", M, 10, 10, 0, 10, 0),
    ("Banana", J, 10, 10, 0, 0, 1), ("Banana", F_, 20, 10, 1, 10, 1), ("Banana", M, 0, 20, -1, 20, -1),
    ("Cherry", J, 4, 0, 1, 0, 1), ("Cherry", F_, 14, 4, 1, 4, 1), ("Cherry", M, 6, 14, -1, 14, -1),
    ("Hammer", J, 39, 6, 1, 0, 1), ("Hammer", F_, 49, 39, 1, 39, 1), ("Hammer", M, 29, 49, -1, 49, -1),
    ("Wrench", J, 3, 29, -1, 0, 1), ("Wrench", F_, 13, 3, 1, 3, 1), ("Wrench", M, 7, 13, -1, 13, -1),
]


def _golden(spark, scratch):
    return write_sources(spark, scratch, GOLDEN_CATEGORIES, GOLDEN_PRODUCTS,
                         GOLDEN_EMPLOYEES, [])


def test_snapshot_indicator_in_report_order(spark, scratch):
    root = _golden(spark, scratch)
    rows = [tuple(r) for r in jobs.snapshot_inventory_kpi(spark, root).collect()]
    assert rows == [(n, l, c, pg, kg) for n, l, c, pg, kg, _, _ in EXPECTED]


def test_snapshot_category_totals(spark, scratch):
    root = _golden(spark, scratch)
    got = Counter(tuple(r) for r in jobs.snapshot_category_inventory(spark, root).collect())
    assert got == Counter([("Fruit", J, 10), ("Fruit", F_, 30), ("Fruit", M, 10),
                           ("Tools", J, 42), ("Tools", F_, 62), ("Tools", M, 36)])


def test_snapshot_table_loads_with_dense_ids(spark, scratch):
    root = _golden(spark, scratch)
    rows = jobs.load_inventory_snapshots(spark, root, target=scratch + "/out").collect()
    assert sorted(r.inventory_id for r in rows) == list(range(1, 16))
    first = min(rows, key=lambda r: r.inventory_id)
    assert (first.employee_id, first.product_id, first.inventory_count) == (5, 1, 3)


def test_price_lists(spark, scratch):
    root = _golden(spark, scratch)
    prices = [tuple(r) for r in jobs.product_prices(spark, root).collect()]
    assert prices == [("apple", "$0.00"), ("Banana", "$2.68"), ("Cherry", "$18.00"),
                      ("Hammer", "$18.00"), ("Wrench", "$1234.50")]
    by_cat = [tuple(r) for r in jobs.category_product_prices(spark, root).collect()]
    assert by_cat == [("Fruit", "apple", "$0.00"), ("Fruit", "Banana", "$2.68"),
                      ("Tools", "Hammer", "$18.00"), ("Tools", "Wrench", "$1234.50")]
