"""Multiset comparison of Spark results with DuckDB results of reference SQL."""

from __future__ import annotations

import collections
import datetime
import math

import duckdb

TABLES = ("trajectories", "messages", "road_links", "road_nodes", "demands")


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0:
            return 0.0
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value) if abs(value) < 2 ** 53 else value
    return value


def bag(rows):
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def _key(value):
    """Sort key: floats coarsened so near-equal values sort alike."""
    v = _norm(value)
    if isinstance(v, float):
        return (1, float(f"{v:.5g}"), "")
    if v is None:
        return (0, 0.0, "")
    if isinstance(v, tuple):
        return (2, 0.0, repr(tuple(_key(x) for x in v)))
    return (3, 0.0, repr(v))


def _close(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def close_rows(got, expected) -> bool:
    """Row lists equal as multisets, floats within a relative 1e-6."""
    if len(got) != len(expected):
        return False
    g = sorted(got, key=lambda r: tuple(_key(v) for v in r))
    e = sorted(expected, key=lambda r: tuple(_key(v) for v in r))
    return all(len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y)) for x, y in zip(g, e))


def assert_same(spark_df, folder: str, sql: str):
    cols, expected = duck_rows(folder, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    got = [tuple(r) for r in spark_df.collect()]
    b_got, b_exp = bag(got), bag(expected)
    if b_got != b_exp and not close_rows(got, expected):
        missing = list((b_exp - b_got).items())[:5]
        extra = list((b_got - b_exp).items())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} duckdb {len(expected)}; missing {missing}; extra {extra}"
        )
