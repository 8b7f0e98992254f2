"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _split(row: tuple) -> tuple[tuple, tuple]:
    """Exact part (every non-float value, plus the position of each float) and the floats."""
    exact = tuple("<float>" if isinstance(v, float) else v for v in row)
    return exact, tuple(v for v in row if isinstance(v, float))


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def assert_same_rows(df, sql: str, tables_dir: str) -> None:
    """The Spark DataFrame holds exactly the rows (as a multiset) that the SQL returns; doubles
    may differ in the last bits, as summation order is not fixed."""
    actual = [tuple(_norm(v) for v in row) for row in df.collect()]
    expected = [tuple(_norm(v) for v in row) for row in duckdb_rows(sql, tables_dir)]
    groups: dict[tuple, list[list[tuple]]] = {}
    for side, rows in enumerate((actual, expected)):
        for row in rows:
            exact, floats = _split(row)
            groups.setdefault(exact, [[], []])[side].append(floats)
    problems = []
    for exact, (got, want) in groups.items():
        got.sort()
        want.sort()
        if len(got) != len(want) or not all(_close(a, b) for a, b in zip(got, want)):
            problems.append((exact, len(got), len(want), got[:2], want[:2]))
    assert not problems, (
        f"{len(actual)} rows vs {len(expected)} expected; {len(problems)} mismatching groups, e.g. {problems[:3]}"
    )
