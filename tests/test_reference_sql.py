"""Each query that has reference SQL returns the same rows as that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from riskloom.plans import claims, claims_audits, claims_marts, filings, filings_marts, filings_ops
from riskloom.plans.oracle import oracle_statements

MODULES = [claims, claims_audits, claims_marts, filings, filings_marts, filings_ops]
SQL = oracle_statements()


def _query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(records, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in records), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_dir, folder_name, name):
    folder = os.path.join(data_dir, folder_name)
    cur = _duck(folder).execute(SQL[name])
    cols = [c[0] for c in cur.description]
    expected = [dict(zip(cols, row)) for row in cur.fetchall()]
    got = _query(name)(spark, folder).select(*cols).collect()
    assert _rows([r.asDict() for r in got], cols) == _rows(expected, cols)
