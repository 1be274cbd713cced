"""Rolling-origin regression against a NumPy refit per origin, and held-out accuracy."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkinfer.operators.regression import rolling_origin_predict
from sparkinfer.plans.learning import learned_state_outcome_forecast


def _bruteforce(train, rows, ridge, min_train):
    """Refit on the complete training rows of strictly earlier origins for every row."""
    out = []
    for origin, x1, x2, _ in rows:
        past = [r for r in train if r[0] < origin and None not in r and not any(map(math.isnan, r[1:]))]
        if len(past) < min_train or x1 is None or x2 is None:
            out.append(None)
            continue
        x = np.array([[1.0, r[1], r[2]] for r in past])
        y = np.array([r[3] for r in past])
        a = x.T @ x + ridge * len(past) * np.diag([0.0, 1.0, 1.0])
        beta = np.linalg.solve(a, x.T @ y)
        out.append(float(beta @ np.array([1.0, x1, x2])))
    return out


def test_rolling_origin_matches_a_refit_per_origin(spark):
    rnd = random.Random(7)
    rows = []
    for day in range(12):
        for _ in range(rnd.randrange(1, 9)):
            x1, x2 = rnd.gauss(0, 0.1), rnd.gauss(0, 0.1)
            rows.append((day, x1, x2, 0.01 + 0.8 * x1 + 0.3 * x2 + rnd.gauss(0, 0.02)))
    # Odd rows: a missing label (predicted, never trained on), a missing
    # feature, a NaN label, a repeated row and a lone origin at the end.
    rows += [(5, 0.05, 0.02, None), (6, None, 0.1, 0.3), (7, 0.1, 0.1, float("nan"))]
    rows += [rows[0], (40, 0.2, -0.1, None)]
    df = spark.createDataFrame(rows, "day int, x1 double, x2 double, y double")
    got = rolling_origin_predict(df, "day", ["x1", "x2"], "y", ridge=1e-3, min_train=5)
    got = got.select("day", "x1", "x2", "y", "prediction").collect()
    assert len(got) == len(rows)
    expected = _bruteforce(rows, [tuple(r[:4]) for r in got], 1e-3, 5)
    for r, e in zip(got, expected):
        if e is None:
            assert r["prediction"] is None, r
        else:
            assert r["prediction"] == pytest.approx(e, abs=1e-9), r


def test_first_origin_has_no_model_and_counts_grow(spark):
    rows = [(d, float(d), float(-d), 2.0 * d) for d in range(6) for _ in range(3)]
    df = spark.createDataFrame(rows, "day int, x1 double, x2 double, y double")
    got = rolling_origin_predict(df, "day", ["x1", "x2"], "y", min_train=3)
    by_day = {r["day"]: r for r in got.collect()}
    assert by_day[0]["prediction"] is None and by_day[0]["n_train"] == 0
    assert [by_day[d]["n_train"] for d in range(6)] == [0, 3, 6, 9, 12, 15]


def test_learned_forecast_is_held_out_and_beats_a_constant(spark, medium_dir):
    df = learned_state_outcome_forecast(spark, medium_dir).cache()
    rows = df.collect()
    keys = {(r["contest_id"], r["state"]) for r in rows}
    assert len(keys) == len(rows)
    earliest = min(r["election_date"] for r in rows)
    assert all(r["predicted_spread"] is None for r in rows if r["election_date"] == earliest)
    scored = df.filter("predicted_spread IS NOT NULL AND actual_spread IS NOT NULL")
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
        F.sqrt(F.avg(F.col("poll_error") ** 2)).alias("poll_rmse"),
        F.stddev_pop("actual_spread").alias("spread_sd"),
    ).first()
    assert stats["n"] > 0.8 * len(rows)
    # Out of sample, the learned map must be far better than predicting a
    # constant and close to the raw poll average it starts from.
    assert stats["rmse"] < 0.5 * stats["spread_sd"]
    assert stats["rmse"] < 1.1 * stats["poll_rmse"]


def test_learned_forecast_on_odd_rows(spark, odd_dir):
    df = learned_state_outcome_forecast(spark, odd_dir)
    rows = df.collect()
    assert len({(r["contest_id"], r["state"]) for r in rows}) == len(rows)
    for r in rows:
        if r["predicted_spread"] is not None and r["actual_spread"] is not None:
            assert r["error"] == pytest.approx(r["predicted_spread"] - r["actual_spread"])
        assert isinstance(r["election_date"], datetime.date)
