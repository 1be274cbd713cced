"""Exact quantiles against a plain sort, for groups that fit in one place and larger ones."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sparkinfer.operators import selection

PROBS = {"least": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "most": 1.0}


@pytest.mark.parametrize(("at_once", "parts"), [(10_000, 1_000), (7, 5), (1, 2)])
def test_quantiles(spark, monkeypatch, at_once, parts):
    monkeypatch.setattr(selection, "VALUES_AT_ONCE", at_once)
    monkeypatch.setattr(selection, "PARTS", parts)
    rng = random.Random(2)
    groups = {
        "spread": [rng.gauss(0, 1) for _ in range(501)],
        "few values": [rng.choice([0.1, 0.2, 0.2, 5.0]) for _ in range(300)],
        "far apart": [10.0**k for k in range(-20, 20)],
        "one": [3.0],
        "same": [2.5] * 40,
        "two": [1.0, 2.0],
    }
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]] + [("none", None), (None, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    found = selection.quantiles_of_counts(selection.value_counts(df, "v", ["g"]), ["g"], PROBS).collect()
    assert {r.g for r in found} == set(groups)
    for r in found:
        assert r.n == len(groups[r.g])
        assert [r[name] for name in PROBS] == pytest.approx(np.quantile(groups[r.g], list(PROBS.values())).tolist())
