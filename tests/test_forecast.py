"""Median forecast against known series."""

import datetime as dt
import random
import statistics
from decimal import Decimal

from stocktake import jobs
from stocktake.plans.forecast import holdout_error, monthly_series
from stocktake.sources.tables import read_counts, read_products
from tests.helpers import count_row, write_sources


def _feed(spark, scratch):
    rnd = random.Random(5)
    counts, rid = [], 0
    for product in range(1, 7):
        base, slope = rnd.randint(20, 200), rnd.uniform(-3, 3)
        months = sorted(rnd.sample(range(24), rnd.randint(1, 12)))
        for m in months:
            y, mo = 2017 + m // 12, m % 12 + 1
            for day in (1, 15):
                rid += 1
                value = max(0, int(base + slope * m + rnd.randint(-4, 4)))
                counts.append(count_row(rid, 1, f"{y}{mo:02d}{day:02d}", 5, product, value))
    products = [(p, f"P{p}", None, Decimal("1"), 1, 5) for p in range(1, 7)]
    return write_sources(spark, scratch, [], products, [(5, "A", "B", None)], counts), counts


def test_forecast_is_the_median_month(spark, scratch):
    root, counts = _feed(spark, scratch)
    series = {}
    for rec in counts:
        d = dt.datetime.strptime(rec[2], "%Y%m%d").date()
        # latest count of the month wins (the 15th, larger record id)
        series[rec[4], d.year * 12 + d.month - 1] = rec[5]
    got = {r.product_id: r for r in jobs.stock_count_forecast(spark, root).collect()}
    for product in {k[0] for k in series}:
        values = [v for (p, _), v in series.items() if p == product]
        assert got[product].forecast_count == round(statistics.median(values), 2)
        assert got[product].months_counted == len(values)


def test_holdout_error_of_known_series(spark, scratch):
    # Made up: product 1 has a wild and a negative count, product 2 too few months.
    values = {1: [10, 12, 2_147_483_647, 14, -5, 13], 2: [1, 2]}
    counts = [count_row(10 * p + m, 1, f"2017{m + 1:02d}01", 5, p, v) for p, vs in values.items() for m, v in enumerate(vs)]
    products = [(p, f"P{p}", None, Decimal("1"), 1, 5) for p in values]
    root = write_sources(spark, scratch, [], products, [(5, "A", "B", None)], counts)
    row = holdout_error(monthly_series(read_counts(spark, root), read_products(spark, root))).first()
    # History 10, 12, 2147483647, 14: median 13, last 14; the last month has 13.
    assert tuple(row) == (1, 0.0, 1.0, 0.0, 1.0)


def test_forecast_beats_repeating_the_last_count(spark, data_dir):
    row = jobs.stock_count_forecast_accuracy(spark, f"{data_dir}/sf0.01").first()
    assert row.forecast_mae < row.last_value_mae
    assert row.forecast_median_error < row.last_value_median_error


def test_reorder_forecast_alerts_follow_the_two_jobs(spark, small_dir):
    latest = {r.product_id: r.reorder_level for r in
              jobs.latest_inventory(spark, small_dir).collect()}
    ahead = {r.product_id: r.forecast_count for r in
             jobs.stock_count_forecast(spark, small_dir).collect()}
    expected = {p for p in ahead if p in latest and latest[p] is not None
                and ahead[p] <= latest[p]}
    got = {r.product_id for r in jobs.reorder_forecast_alerts(spark, small_dir).collect()}
    assert got == expected
