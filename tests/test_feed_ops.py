"""Feed handling jobs on the small tables."""

import datetime as dt

from pyspark.sql import functions as F

from stocktake import jobs
from stocktake.sources.tables import read_counts


def test_identity_is_dense_and_follows_arrival(spark, small_dir):
    rows = jobs.assign_identity(spark, small_dir).collect()
    assert sorted(r.row_key for r in rows) == list(range(1, len(rows) + 1))
    arrival = {r.record_id: r.received_at for r in
               read_counts(spark, small_dir).select("record_id", "received_at").collect()}
    ordered = sorted(rows, key=lambda r: r.row_key)
    keys = [(arrival[r.record_id], r.record_id) for r in ordered]
    assert keys == sorted(keys)


def test_dedupe_keeps_one_row_per_record(spark, small_dir):
    out = jobs.dedupe_count_records(spark, small_dir)
    assert out.count() == out.select("record_id").distinct().count() == \
        read_counts(spark, small_dir).select("record_id").distinct().count()


def test_default_date_only_where_the_column_is_missing(spark, small_dir):
    as_of = dt.date(2021, 6, 30)
    out = jobs.fill_default_date(spark, small_dir, as_of=as_of)
    a = out.filter("source = 'A'")
    b = out.filter("source = 'B'")
    assert a.filter(F.col("inventory_date") != F.lit(as_of)).count() == 0
    assert b.filter(F.col("inventory_date").isNull()).count() > 0
    assert a.count() == b.count() == read_counts(spark, small_dir).count()


def test_append_by_name_never_swaps_counts_and_levels(spark, small_dir, scratch):
    got = jobs.append_by_name(spark, small_dir, target=scratch)
    assert got.columns[-2:] == ["reorder_level", "inventory_count"]
    feed = read_counts(spark, small_dir).select("record_id", "inventory_count", "reorder_level")
    joined = got.join(feed.distinct(), "record_id")
    assert joined.filter(~got.inventory_count.eqNullSafe(feed.inventory_count)
                         | ~got.reorder_level.eqNullSafe(feed.reorder_level)).count() == 0


def test_month_labels_parse_back(spark, small_dir):
    rows = jobs.parse_month_label(spark, small_dir).collect()
    for r in rows:
        assert r.month_start.day == 1 and r.month_start.hour == 0
        assert r.month_label.lower() == (r.month_start.strftime("%B, ") + str(r.month_start.year)).lower()
    assert len({r.month_label.lower() for r in rows}) * 2 == len(rows)
