"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

from loom.session import fresh_dir

TABLES = ["follows", "graph_lines", "m_entries", "n_entries", "points", "centroids",
          "keyed_values", "employees", "departments", "dense_m", "dense_n", "staff_changes"]


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, v)
                 for v in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9, sort: bool = True):
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    if sort:
        left.sort(key=_key)
        right.sort(key=_key)
    for a, b in zip(left, right):
        assert len(a) == len(b), (a, b)
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"{a} != {b}"


def check_query(spark, query, sql: str, data_dir: str, rel: float = 1e-9):
    df = query(spark, data_dir)
    rows = df.collect()
    assert_same_rows(rows, duck(data_dir, sql), rel)
    return df


def local_dir(spark, purpose: str) -> str:
    """A new scratch folder as a path for Python's own file functions; the tests run on one machine."""
    return fresh_dir(spark, purpose).removeprefix("file:")
