"""Comparing a Spark result with a DuckDB statement of the same result."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("bank_txn", "statement_lines", "fetch_requests", "fx_responses", "stored_rates")


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def spark_rows(df):
    """Rows of a Spark result, fetched through Arrow."""
    table = df.toArrow()
    return list(zip(*[table.column(i).to_pylist() for i in range(table.num_columns)]))


def norm_rows(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _key(row):
    """The row with its floating-point values blanked, for bucketing."""
    return tuple(None if isinstance(v, float) else v for v in row)


def _floats(row):
    return tuple(v for v in row if isinstance(v, float))


def _close(a, b, rel=1e-9):
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) for x, y in zip(a, b))


def same_rows(got, want):
    """Multisets equal, floating-point values within a relative 1e-9 (sums may
    differ in their last bits with the order of addition)."""
    buckets = {}
    for r in want:
        buckets.setdefault(_key(r), []).append(_floats(r))
    for r in got:
        k = _key(r)
        if k not in buckets or not buckets[k]:
            return False, ("extra", r)
        cands = buckets[k]
        f = _floats(r)
        for i, c in enumerate(cands):
            if _close(f, c):
                cands.pop(i)
                break
        else:
            return False, ("extra", r)
    left = [(k, v) for k, vs in buckets.items() for v in vs]
    if left:
        return False, ("missing", left[:5])
    return True, None


def assert_same(df, sql: str, tables_dir: str):
    names, expected = duck_rows(sql, tables_dir)
    assert df.columns == names, (df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in spark_rows(df)]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    ok, detail = same_rows(got, want)
    assert ok, detail
