"""Loads write only when every rule passes; batch appends resume exactly."""

import datetime as dt
from decimal import Decimal

import pytest

from stocktake import jobs
from stocktake.sources.sinks import table_exists
from tests.helpers import (GOLDEN_CATEGORIES, GOLDEN_EMPLOYEES, GOLDEN_PRODUCTS,
                           count_row, write_sources)


def test_clean_load_writes_dense_keys(spark, scratch):
    root = write_sources(spark, scratch + "/src", [(10, "B"), (20, "A")], [], [], [])
    rows = jobs.load_categories(spark, root, target=scratch + "/out").collect()
    assert [tuple(r) for r in rows] == [(1, "B"), (2, "A")]
    assert spark.read.parquet(scratch + "/out/categories").count() == 2


def test_broken_rule_writes_nothing(spark, scratch):
    root = write_sources(spark, scratch + "/src", [(1, "A"), (2, "a ")], [], [], [])
    rows = jobs.load_categories(spark, root, target=scratch + "/out").collect()
    assert len(rows) == 2
    assert not table_exists(spark, scratch + "/out/categories")


def test_employee_without_manager_manages_themself(spark, scratch):
    root = write_sources(spark, scratch + "/src", [], [], GOLDEN_EMPLOYEES, [])
    rows = jobs.load_employees(spark, root, target=scratch + "/out").collect()
    assert {r.manager_id for r in rows} == {1}


def test_full_reload_summary(spark, scratch):
    counts = [count_row(1, 1, "20170101", 5, 1, 3), count_row(2, 1, "bad", 5, 1, 3)]
    root = write_sources(spark, scratch + "/src", GOLDEN_CATEGORIES, GOLDEN_PRODUCTS,
                         GOLDEN_EMPLOYEES, counts)
    got = {r.table_name: tuple(r)[1:] for r in
           jobs.full_reload(spark, root, target=scratch + "/out").collect()}
    assert got == {"categories": (3, 3, 0), "products": (5, 5, 0),
                   "employees": (9, 9, 0), "inventories": (2, 1, 0)}
    again = {r.table_name: tuple(r)[1:] for r in
             jobs.full_reload(spark, root, target=scratch + "/out").collect()}
    assert again == got


def _batch_feed(spark, scratch):
    t = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)
    counts = []
    rid = 0
    for batch in range(1, 8):
        for k in range(3):
            rid += 1
            counts.append(count_row(rid, batch, f"2017010{batch}", 5, 1 + k % 3,
                                    10 + k, received=t))
    counts.append(count_row(99, 4, "20170104", 5, 2, -3, received=t))  # rejects batch 4
    counts.append(counts[0])                                           # copy in batch 1
    products = [(i, f"P{i}", None, Decimal("1"), 1, 5) for i in (1, 2, 3)]
    return write_sources(spark, scratch + "/src", [], products,
                         [(5, "A", "B", None)], counts)


def test_validated_append_decisions(spark, scratch):
    root = _batch_feed(spark, scratch)
    got = {r.batch_id: (r.batch_rows, r.accepted, r.violating_rows)
           for r in jobs.validated_append(spark, root, target=scratch + "/t").collect()}
    assert got[4] == (4, False, 1)
    assert got[1] == (3, True, 0)
    assert len(got) == 7


def test_resume_after_stop_equals_uninterrupted_run(spark, scratch):
    root = _batch_feed(spark, scratch)
    whole = sorted(tuple(r) for r in jobs.resume_count_batches(
        spark, root, target=scratch + "/a", batches_per_wave=2).collect())
    jobs.resume_count_batches(spark, root, target=scratch + "/b",
                              batches_per_wave=2, max_waves=1)
    jobs.resume_count_batches(spark, root, target=scratch + "/b",
                              batches_per_wave=2, max_waves=1)
    resumed = sorted(tuple(r) for r in jobs.resume_count_batches(
        spark, root, target=scratch + "/b", batches_per_wave=2).collect())
    assert resumed == whole
    assert [r[0] for r in whole] == list(range(1, 19))
    assert 4 not in {r[2] for r in whole}


def test_wave_redone_after_crash_before_commit(spark, scratch):
    from stocktake.plans import batches
    from stocktake.sources.tables import read_counts, read_employees, read_products
    root = _batch_feed(spark, scratch)
    counts, prods, emps = (read_counts(spark, root), read_products(spark, root),
                           read_employees(spark, root))
    target = scratch + "/c"
    # data written, ledger entry missing: as if stopped between the two
    feed = batches.check_feed(counts, prods, emps, target + "/inventories")
    batches.apply_wave(feed, target + "/inventories", target + "/ledger", [1, 2], commit=False)
    resumed = sorted(tuple(r) for r in jobs.resume_count_batches(
        spark, root, target=target, batches_per_wave=2).collect())
    whole = sorted(tuple(r) for r in jobs.resume_count_batches(
        spark, root, target=scratch + "/d", batches_per_wave=2).collect())
    assert resumed == whole


def test_record_id_reused_by_a_later_batch(spark, scratch):
    # made-up feed: record 1 is sent again, with other values, in batch 2
    t = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)
    counts = [count_row(1, 1, "20170101", 5, 1, 10, received=t),
              count_row(1, 2, "20170102", 5, 1, 11, received=t),
              count_row(2, 2, "20170102", 5, 1, 12, received=t),
              count_row(3, 3, "20170103", 5, 1, -1, received=t),
              count_row(3, 4, "20170104", 5, 1, 13, received=t)]
    products = [(1, "P1", None, Decimal("1"), 1, 5)]
    root = write_sources(spark, scratch + "/src", [], products, [(5, "A", "B", None)], counts)
    got = {r.batch_id: (r.batch_rows, r.accepted, r.violating_rows)
           for r in jobs.validated_append(spark, root, target=scratch + "/t").collect()}
    # batch 2 repeats a record of accepted batch 1; batch 4 repeats one of
    # rejected batch 3, which never reached the table
    assert got == {1: (1, True, 0), 2: (2, False, 1), 3: (1, False, 1), 4: (1, True, 0)}


def _shared_records(spark, scratch):
    """Made-up feed in which six batches repeat each other's records."""
    held = {1: [1, 2], 2: [2, 3], 3: [3, 4], 4: [4, 5, 1], 5: [6, -7], 6: [6, 7], 7: [7, 3, 8]}
    counts = [count_row(abs(r), b, "20170101", 5, 1, 1 if r > 0 else -1) for b, rs in held.items() for r in rs]
    return write_sources(spark, scratch + "/shared", [], [(1, "P1", None, Decimal("1"), 1, 5)],
                         [(5, "A", "B", None)], counts)


@pytest.mark.parametrize("per_wave", [1, 3, 10])
def test_shared_records_stay_with_the_first_accepted_batch(spark, scratch, per_wave):
    root = _shared_records(spark, scratch)
    got = {r.batch_id: (r.batch_rows, r.accepted, r.violating_rows) for r in jobs.validated_append(
        spark, root, target=scratch + "/t", batches_per_wave=per_wave).collect()}
    assert got == {1: (2, True, 0), 2: (2, False, 1), 3: (2, True, 0), 4: (3, False, 2),
                   5: (2, False, 1), 6: (2, True, 0), 7: (3, False, 2)}


def test_feed_is_read_once_however_many_waves(spark, scratch, monkeypatch):
    from stocktake.plans import batches
    root, checks = _shared_records(spark, scratch), []
    check = batches.check_feed
    monkeypatch.setattr(batches, "check_feed", lambda *args: checks.append(args) or check(*args))
    wave = batches.apply_wave
    seen = []

    def watched(feed, *args, **options):
        seen.extend(feed.records.inputFiles())
        wave(feed, *args, **options)

    monkeypatch.setattr(batches, "apply_wave", watched)
    jobs.validated_append(spark, root, target=scratch + "/t", batches_per_wave=2)
    assert len(checks) == 1 and seen and not any("inventory_counts" in path for path in seen)


def test_validate_load_gates_the_full_load(spark, scratch):
    clean = write_sources(spark, scratch + "/clean", GOLDEN_CATEGORIES, GOLDEN_PRODUCTS,
                          GOLDEN_EMPLOYEES, [count_row(1, 1, "20170101", 5, 1, 3)])
    report = jobs.validate_load(spark, clean, target=scratch + "/a").collect()
    assert all(r.ok for r in report)
    assert spark.read.parquet(scratch + "/a/products").count() == 5
    dirty = write_sources(spark, scratch + "/dirty", GOLDEN_CATEGORIES + [(4, "fruit")],
                          GOLDEN_PRODUCTS, GOLDEN_EMPLOYEES, [])
    report = jobs.validate_load(spark, dirty, target=scratch + "/b").collect()
    assert not all(r.ok for r in report)
    assert not table_exists(spark, scratch + "/b")
