"""The odds-ratio interval against numbers worked out by hand."""

from __future__ import annotations

import math

import pytest

from sparkinfer.operators import association
from sparkinfer.plans import funding


def test_interval_of_a_known_table(spark):
    rows = [("x", 10, 90, 20, 80), ("swapped", 20, 80, 10, 90), ("zero", 0, 5, 3, 4), ("null", None, 5, 3, 4)]
    totals = spark.createDataFrame(rows, "funder string, yes_a long, no_a long, yes_b long, no_b long")
    got = {r.funder: r for r in association.odds_ratio_interval(totals).collect()}
    log_se = math.sqrt(1 / 10 + 1 / 90 + 1 / 20 + 1 / 80)
    assert got["x"].odds_ratio == pytest.approx(4 / 9)
    assert got["x"].log_se == pytest.approx(log_se)
    assert got["x"].lower == pytest.approx(4 / 9 * math.exp(-1.959963984540054 * log_se))
    assert got["swapped"].upper == pytest.approx(1 / got["x"].lower)
    assert all(got[f][c] is None for f in ("zero", "null") for c in ("log_se", "lower", "upper"))


def test_job_returns_a_row_for_each_funder(spark, odd_dir):
    found = funding.funding_odds_ratio_interval(spark, odd_dir)
    assert found.count() == funding.funding_odds_ratio(spark, odd_dir).count()
