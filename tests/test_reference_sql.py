"""Every job that has reference SQL returns exactly the reference rows."""

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pytest

from stocktake import jobs
from stocktake.plans import sql as reference_sql

TABLES = ["src_categories", "src_products", "src_employees", "inventory_counts", "src_price_changes"]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    root = os.path.join(data_dir, "sf0.001")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference(spark, duck, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    res = duck.execute(reference_sql.load(name))
    assert [d[0] for d in res.description] == df.columns
    exp = Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert got == exp
