"""Every job that has a SQL statement of its result matches DuckDB over the same tables."""

import datetime
import math
import os

import duckdb
import pytest

from newsmarket.plans import batch, streams
from newsmarket.plans.result_sql import RESULT_SQL

JOBS = {
    name: getattr(batch, f"{name}_job", None) or getattr(batch, name, None) or getattr(streams, name)
    for name in RESULT_SQL
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{folder}/{f}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(RESULT_SQL))
def test_job_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    got = sorted((tuple(_norm(v) for v in r) for r in JOBS[name](spark, root).collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in _duck(root).execute(RESULT_SQL[name]).fetchall()), key=_key)
    assert got == want
