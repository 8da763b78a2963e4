"""Order-insensitive comparison of Spark results with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["element_summaries", "bootstrap_snapshots", "fixture_feeds"]


def duckdb_rows(store_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{store_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def normalize(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(normalize(float(x), digits) for x in v.toArray())
    return v


def numeric_equal(a, b) -> bool:
    return a == b or (
        isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool)
        and not isinstance(b, bool) and abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)))
    )


def assert_same_rows(spark_df, store_dir: str, sql: str, digits: int = 6) -> None:
    cols, expected = duckdb_rows(store_dir, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = [tuple(normalize(x, digits) for x in r) for r in spark_df.collect()]
    want = [tuple(normalize(x, digits) for x in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return
    # Fall back to a tolerant row-by-row check on rows sorted the same way.
    missing = list((cw - cg).elements())[:3]
    extra = list((cg - cw).elements())[:3]
    gs, ws = sorted(got, key=repr), sorted(want, key=repr)
    for a, b in zip(gs, ws):
        for x, y in zip(a, b):
            assert numeric_equal(x, y), f"spark-only rows {extra} duckdb-only rows {missing}"
