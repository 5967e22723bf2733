"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import duckdb

TABLES = ["smart_readings", "disk_messages", "clean_messages", "report_messages", "metric_samples"]


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _split(value, floats: list):
    """Exact part of a value, with floats moved to ``floats`` in order."""
    if isinstance(value, float):
        floats.append(value)
        return "<float>"
    if isinstance(value, dict):
        return tuple(_split(v, floats) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_split(v, floats) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(_split(v, floats) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _grouped(rows) -> dict:
    groups: dict = defaultdict(list)
    for row in rows:
        floats: list = []
        key = _split(tuple(row), floats)
        groups[key].append(tuple(floats))
    return groups


def _close(a: float, b: float, rel: float) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)


def same_rows(got_rows, want_rows, rel: float = 1e-9) -> list[str]:
    """Differences between two row multisets (floats within ``rel``)."""
    got, want = _grouped(got_rows), _grouped(want_rows)
    problems = []
    for key in set(got) | set(want):
        g, w = sorted(got.get(key, []), key=repr), sorted(want.get(key, []), key=repr)
        if len(g) != len(w):
            problems.append(f"{key}: {len(g)} rows, expected {len(w)}")
            continue
        for fg, fw in zip(g, w):
            if not all(_close(x, y, rel) for x, y in zip(fg, fw)):
                problems.append(f"{key}: {fg} != {fw}")
    return problems


def assert_same_rows(spark_df, sql: str, base_dir: str, rel: float = 1e-9) -> int:
    """Multiset equality of a Spark DataFrame and a DuckDB statement."""
    cols, expected = duckdb_rows(sql, base_dir)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (
        spark_df.columns,
        cols,
    )
    problems = same_rows(spark_df.collect(), expected, rel)
    assert not problems, f"{len(problems)} differences, e.g. {problems[:3]}"
    return len(expected)
