"""Decisive states, results night, joint judgement of tests and release history, against plain Python."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from sparkinfer.operators.discoveries import with_q_values
from sparkinfer.plans import outlook
from sparkinfer.sources.tables import CONTESTS_SCHEMA, OUTCOMES_SCHEMA

START = datetime(2020, 11, 4)


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def chance(units, above):
    """The chance that independent (weight, p) units add up to more than ``above``, over all their results."""
    total = 0.0
    for results in product((0, 1), repeat=len(units)):
        if sum(r * w for r, (w, _) in zip(results, units)) > above:
            part = 1.0
            for r, (_, p) in zip(results, units):
                part *= p if r else 1 - p
            total += part
    return total


@pytest.fixture(scope="module")
def contests(spark):
    return table(spark, CONTESTS_SCHEMA, [
        {"contest_id": c, "election_date": date(2020, 11, 3), "votes_to_win": v} for c, v in ((1, 30), (2, 9), (3, 500))
    ])


@pytest.fixture(scope="module")
def states():
    rng = random.Random(5)
    return {(c, f"S{k}"): (rng.randint(1, 12), rng.choice([0.0, 1.0, rng.random(), rng.random()])) for c in (1, 2, 3) for k in range(8)}


def posteriors(spark, states):
    rows = [(c, s, w, p) for (c, s), (w, p) in states.items()]
    return spark.createDataFrame(rows, "contest_id long, state string, weight long, p_carry double")


def test_decisive_states(spark, contests, states):
    incomplete = {(1, "no chance"): (5, None), (1, "no weight"): (None, 0.5)}
    got = {(r.contest_id, r.state): r for r in outlook.decisive_states_from(posteriors(spark, states | incomplete), contests).collect()}
    assert got.keys() == states.keys()
    for (c, s), (w, p) in states.items():
        others = [unit for (c2, s2), unit in states.items() if c2 == c and s2 != s]
        line = {1: 30, 2: 9, 3: 500}[c] - 1 - 7
        row = got[c, s]
        assert row.win_if_carried == pytest.approx(chance(others, line - w), abs=1e-12)
        assert row.win_if_lost == pytest.approx(chance(others, line), abs=1e-12)
        assert row.decisive == row.win_if_carried - row.win_if_lost


def test_results_night(spark, contests, states):
    rng = random.Random(6)
    certified = []
    for c, s in states:
        hours = rng.sample(range(6), 2 if s in ("S1", "S2") else 1)
        certified += [(c, s, START + timedelta(hours=h), rng.choice([40.0, 50.0]), 45.0) for h in hours]
    outcomes = table(spark, OUTCOMES_SCHEMA, [
        {"contest_id": c, "state": s, "certified_at": t, "actual_a": a, "actual_b": b, "weight": states[c, s][0]}
        for c, s, t, a, b in certified + certified[:3]  # some rows come twice
    ])
    known = {key: unit for key, unit in states.items() if key[1] != "S3"}
    got = {
        (r.contest_id, r.t): r
        for r in outlook.results_night_forecast_from(posteriors(spark, known), contests, outcomes)
        .withColumn("t", F.unix_micros("certified_at")).collect()
    }
    moments = {(c, int(t.astimezone().timestamp() * 1e6)): t for c, _, t, _, _ in certified}
    assert got.keys() == moments.keys()
    for (c, micros), moment in moments.items():
        latest = {s: a > b for _, s, _, a, b in sorted((r for r in certified if r[0] == c and r[2] <= moment), key=lambda r: r[2])}
        won = sum(states[c, s][0] for s, adds in latest.items() if adds)
        still_open = [(w, 0.5 if s == "S3" else p) for (c2, s), (w, p) in states.items() if c2 == c and s not in latest]
        row = got[c, micros]
        assert (row.n_decided, row.weight_a) == (len(latest), won)
        assert row.win_probability == pytest.approx(chance(still_open, {1: 30, 2: 9, 3: 500}[c] - 1 - won), abs=1e-12)
        if not still_open:
            assert row.win_probability in (0.0, 1.0)


def test_q_values(spark):
    rng = random.Random(7)
    ps = [rng.random() ** 4 for _ in range(700)] + [1.0] * 200 + [0.001] * 50 + [None] * 5
    tests = spark.createDataFrame(list(enumerate(ps)), "id int, p double")
    got = {r.id: r.q_value for r in with_q_values(tests, "p").collect()}
    ranked = sorted((p, i) for i, p in enumerate(ps) if p is not None)
    want, least = {}, 1.0
    for k in range(len(ranked), 0, -1):
        p, i = ranked[k - 1]
        least = min(least, len(ranked) * p / k)
        want[i] = least
    assert got == pytest.approx(want, abs=1e-12)
    assert with_q_values(tests.filter("p > 2"), "p").count() == 0
