"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "source_manifest raw_objects dim_products stg_products dim_users stg_users "
    "fact_sales stg_sales"
).split()


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, source_dir: str, rel: float = 1e-9) -> int:
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in duck(source_dir).execute(sql).fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w), f"column count {g} vs {w}"
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"\n spark {g}\n  sql  {w}"
    return len(got)
