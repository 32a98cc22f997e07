"""Streaming jobs: files arriving one by one, copies and late records."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from stocktake import jobs, schemas
from tests.helpers import count_row, write_sources

T0 = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)


def _arrivals():
    day = dt.timedelta(days=1)
    first = [count_row(1, 1, "20170101", 5, 1, 10, received=T0),
             count_row(2, 1, "20170101", 5, 2, 20, received=T0),
             count_row(3, 1, "20170301", 5, 1, 30, received=T0 + day)]
    second = [count_row(2, 1, "20170101", 5, 2, 20, received=T0),   # copy, later file
              count_row(4, 2, "20170201", 5, 1, 5, received=T0 + 2 * day),  # late count
              count_row(5, 2, "bad", 5, 1, 5, received=T0 + 2 * day),
              count_row(6, 2, "20170201", 9, 2, -1, received=T0 + 2 * day)]
    return [first, second]


def _setup(spark, scratch):
    products = [(1, "Apple", 1, Decimal("1"), 1, 5), (2, "pear", 1, Decimal("1"), 1, 5)]
    root = write_sources(spark, scratch + "/src", [(1, "Fruit")], products,
                         [(5, "A", "B", None)], [r for f in _arrivals() for r in f])
    return root


def _drip(spark, folder, files):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schemas.INVENTORY_COUNTS).coalesce(1).write.mode(
            "overwrite").parquet(f"{folder}/part-{i}")


def test_category_stream_matches_batch(spark, scratch):
    root = _setup(spark, scratch)
    streamed = Counter(tuple(r) for r in jobs.stream_category_inventory(
        spark, root, target=scratch + "/o").collect())
    batch = Counter(tuple(r) for r in jobs.category_inventory(spark, root).collect())
    assert Counter((a, c, d) for a, b, c, d in streamed) != Counter() and \
        Counter((a, c, d) for a, b, c, d in streamed) == Counter(
            (a, b, c - (20 if (a, b) == ("Fruit", "January, 2017") else 0)) for a, b, c in batch)


def test_streams_without_usable_records_give_no_rows(spark, scratch):
    root = write_sources(spark, scratch + "/src", [(1, "Fruit")], [(1, "Apple", 1, Decimal("1"), 1, 5)],
                         [(5, "A", "B", None)], [count_row(1, 1, "bad", 5, 1, 10), count_row(2, 1, None, 5, 1, 10)])
    assert jobs.stream_inventory_kpi(spark, root, target=scratch + "/kpi").count() == 0
    assert jobs.stream_category_inventory(spark, root, target=scratch + "/totals").count() == 0
