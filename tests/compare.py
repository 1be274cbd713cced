"""Compare a Spark result with the rows of a DuckDB query over the same files."""

from __future__ import annotations

import datetime
import math

import duckdb
from pyspark.sql import DataFrame

TABLES = ("polls", "contests", "outcomes", "pollsters", "units", "funding_rounds")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((1, v))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(
    result: DataFrame, data_dir: str, sql: str, rel: float = 1e-9, abs_: float = 1e-9
) -> int:
    """Assert that ``result`` and ``sql`` give the same multiset of rows; return the count."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert result.columns == cols, f"columns {result.columns} != {cols}"
    got = [tuple(_norm(v) for v in r) for r in result.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        ok = all(_close(a, b, rel, abs_) for a, b in zip(g, e))
        assert ok, f"row differs:\n got      {g}\n expected {e}"
    return len(got)
