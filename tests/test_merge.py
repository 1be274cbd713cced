"""Merging releases into a published table: moved and withdrawn polls, replays, crashes, empty tables."""

from __future__ import annotations

import datetime
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkinfer.operators import relational
from sparkinfer.sources.tables import POLLS_SCHEMA

# Made-up releases for the test: (poll_id, version, contest_id, share_a, published day).
BASE = datetime.datetime(2024, 1, 1)


def _releases(spark, rows):
    full = []
    for poll_id, version, contest_id, share_a, day in rows:
        full.append(
            (
                poll_id, version, contest_id, 1, "Pollster", "A", "Aldbar",
                datetime.date(2023, 12, 1), datetime.date(2023, 12, 2),
                BASE + datetime.timedelta(days=day), "lv", 800, share_a, 45.0, None, None, None,
                None, None,
            )
        )
    return spark.createDataFrame(full, POLLS_SCHEMA)


def _spoil(folder, keep):
    """Make the files of all other buckets unreadable."""
    for path in folder.rglob("*.parquet"):
        if int(path.parent.name.removeprefix("bucket=")) not in keep:
            path.write_bytes(b"not a table")


def _national(spark, rows):
    """Made-up national releases: (poll_id, version, contest_id, pollster, share_a, day)."""
    full = [
        (
            poll_id, version, contest_id, int(pollster[1:]), pollster, "A", "U.S.",
            datetime.date(2023, 12, 1), datetime.date(2023, 12, 2),
            BASE + datetime.timedelta(days=day), "lv", 900, share_a, 46.0, None, None, None,
            None, None,
        )
        for poll_id, version, contest_id, pollster, share_a, day in rows
    ]
    return spark.createDataFrame(full, POLLS_SCHEMA)


@pytest.fixture
def shuffles(monkeypatch):
    """Per folder written, how often its rows were shuffled on the way."""
    found, write = {}, DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        found[path] = self._df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return found


@pytest.fixture
def plans(monkeypatch):
    """Per folder written, the plan of its rows."""
    found, write = {}, DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        found[path] = self._df._jdf.queryExecution().executedPlan().toString()
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return found


def test_latest_rows_of_stored_keys(spark):
    rows = [(k % 50 if k % 7 else None, k % 3, k) for k in range(90)]
    table = spark.createDataFrame(rows, "a long, b long, v long")
    want = {}
    for a, b, v in rows:
        want[a, b] = max(v, want.get((a, b), v))
    found = relational.latest_row_per_stored_key(table, ("a", "b"), [F.col("v").desc()]).collect()
    assert len(found) == len(want) and {(r.a, r.b): r.v for r in found} == want
