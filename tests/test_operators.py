"""Operators on small tables built here, against brute-force versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkinfer.functions.stats import Z_975
from sparkinfer.operators import distribution, estimate, forecast, relational
from tests import bruteforce


def _close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def _series_df(spark, rows):
    return spark.createDataFrame(rows, "g string, x double, y double")


def _noisy_series(seed: int, n: int, days: int):
    rnd = random.Random(seed)
    return [(float(rnd.randrange(days)), rnd.gauss(0.02, 0.05)) for _ in range(n)]


def test_fixed_width_histogram_matches_bruteforce(spark):
    rnd = random.Random(11)
    groups = {"a": [round(rnd.gauss(0, 0.04), 2) for _ in range(500)], "b": [0.005, 0.015, 0.025, 0.1]}
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    got = distribution.fixed_width_histogram(df, "v", ["g"], width=0.01).collect()
    for g, vs in groups.items():
        mine = {r["bin"]: r["count"] for r in got if r["g"] == g}
        assert mine == bruteforce.fixed_bins(vs, 0.01)
        assert sum(mine.values()) == len(vs)
    edge = {r["bin"]: r["count"] for r in got if r["g"] == "b"}
    assert edge[0] == 1 and edge[1] == 1 and edge[2] == 1


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sturges_histogram_matches_bruteforce(spark, seed):
    rnd = random.Random(seed)
    groups = {
        "wide": [round(rnd.uniform(-0.3, 0.25), 4) for _ in range(700)],
        "edge": [0.0, 0.1, 0.2, 0.2, 0.35, 0.5],
        "const": [0.04, 0.04, 0.04],
        "pair": [-0.02, 0.03],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    got = distribution.sturges_histogram(df, "v", ["g"]).collect()
    for g, vs in groups.items():
        mine = sorted((r["bin_lower"], r["bin_upper"], r["count"]) for r in got if r["g"] == g)
        want = bruteforce.sturges_bins(vs)
        assert len(mine) == len(want), g
        for m, w in zip(mine, want):
            assert _close(m[0], w[0]) and _close(m[1], w[1]) and m[2] == w[2], (g, m, w)
        assert sum(m[2] for m in mine) == len(vs)


def test_box_stats_match_numpy(spark):
    rnd = random.Random(4)
    groups = {
        "a": [rnd.gauss(0, 1) for _ in range(200)] + [9.0, -8.5],
        "b": [1.0, 2.0, 3.0, 4.0],
        "one": [0.7],
        "ties": [1.0, 1.0, 1.0, 1.0, 5.0],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r.asDict() for r in distribution.box_stats(df, "v", ["g"]).collect()}
    for g, vs in groups.items():
        for k, v in bruteforce.box(vs).items():
            assert _close(got[g][k], v), (g, k, got[g][k], v)


def test_approx_quartiles_rank_error(spark):
    rnd = random.Random(8)
    vals = [rnd.random() for _ in range(20_000)]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    got = distribution.approx_quartiles(df, "v", ["g"]).first()
    ordered = sorted(vals)
    n = len(vals)
    for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        rank = ordered.index(got[name]) + 1
        assert abs(rank - p * n) <= 0.01 * n + 1
    assert got["n"] == n


def test_one_sample_t_test_small_group(spark):
    df = spark.createDataFrame([("g", v) for v in (1.0, 1.0, 1.0, 5.0)] + [("z", 2.0), ("z", 2.0)], "g string, v double")
    out = {r["g"]: r for r in distribution.one_sample_t_test(df, "v", ["g"]).collect()}
    assert out["g"]["t"] == pytest.approx(2.0) and out["g"]["dof"] == 3
    assert out["g"]["p_value"] == pytest.approx(0.139325968559, abs=1e-11)
    assert out["z"]["t"] is None and out["z"]["p_value"] is None


def test_posterior_mean_lies_between_prior_and_estimate(spark):
    rnd = random.Random(9)
    rows = [(rnd.uniform(-0.3, 0.3), rnd.uniform(0.0, 0.1)) for _ in range(300)] + [(0.1, 0.0), (0.2, None)]
    df = spark.createDataFrame(rows, "est double, se double")
    out = estimate.normal_posterior(df, "est", "se", mu=0.0, tau=0.035).collect()
    for r in out:
        if r["se"] is None:
            assert r["posterior_mean"] is None and r["posterior_se"] is None
            continue
        lo, hi = sorted((0.0, r["est"]))
        assert lo - 1e-15 <= r["posterior_mean"] <= hi + 1e-15
        assert r["posterior_se"] <= min(r["se"], 0.035) + 1e-15


def test_rows_at_group_max_keeps_ties(spark):
    df = spark.createDataFrame(
        [("a", 1, 5), ("a", 2, 5), ("a", 3, 4), ("b", 4, None), ("b", 5, 1), (None, 6, 9)],
        "k string, id int, t int",
    )
    got = sorted(r["id"] for r in relational.rows_at_group_max(df, "k", "t").collect())
    assert got == [1, 2, 5]


def test_simulated_totals_match_exact_distribution(spark):
    rnd = random.Random(21)
    units = []
    for contest in range(3):
        for s in range(12):
            units.append((contest, f"s{s}", rnd.uniform(-0.05, 0.05), rnd.uniform(0.005, 0.03), rnd.randint(3, 30)))
    units.append((0, "nullse", 0.1, None, 10))
    df = spark.createDataFrame(units, "contest long, unit string, m double, se double, w long")
    totals = forecast.simulate_totals(df, ["contest"], "unit", "m", "se", "w", trials=2000, offset=7, seed=5)
    again = forecast.simulate_totals(
        df.repartition(5), ["contest"], "unit", "m", "se", "w", trials=2000, offset=7, seed=5
    )
    assert totals.exceptAll(again).count() == 0 and again.exceptAll(totals).count() == 0
    rows = totals.collect()
    for contest in range(3):
        us = [u for u in units if u[0] == contest and u[3] is not None]
        probs = [0.5 * math.erfc(-(m / se) / math.sqrt(2)) for _, _, m, se, _ in us]
        exact = bruteforce.total_distribution(probs, [u[4] for u in us], 7)
        sims = [r["total"] for r in rows if r["contest"] == contest]
        assert len(sims) == 2000
        mean = sum(t * p for t, p in exact.items())
        var = sum((t - mean) ** 2 * p for t, p in exact.items())
        assert abs(sum(sims) / len(sims) - mean) <= 4 * math.sqrt(var / len(sims))
        for line in (mean - 20, mean, mean + 20):
            p_exact = sum(p for t, p in exact.items() if t > line)
            p_sim = sum(1 for t in sims if t > line) / len(sims)
            assert abs(p_sim - p_exact) <= 0.06


def test_shared_error_totals_match_the_exact_mixture(spark):
    rnd = random.Random(23)
    units = [
        (c, f"s{s}", rnd.uniform(-0.04, 0.04), rnd.uniform(0.005, 0.02), rnd.randint(3, 30))
        for c in range(2)
        for s in range(10)
    ]
    df = spark.createDataFrame(units, "contest long, unit string, m double, se double, w long")
    shared = 0.03
    totals = forecast.simulate_totals(
        df, ["contest"], "unit", "m", "se", "w", trials=3000, offset=7, seed=9, shared_sd=shared
    )
    again = forecast.simulate_totals(
        df.repartition(4), ["contest"], "unit", "m", "se", "w", trials=3000, offset=7, seed=9,
        shared_sd=shared,
    )
    assert totals.exceptAll(again).count() == 0
    independent = forecast.simulate_totals(
        df, ["contest"], "unit", "m", "se", "w", trials=3000, offset=7, seed=9
    )
    rows, rows_ind = totals.collect(), independent.collect()
    nodes, node_weights = np.polynomial.hermite_e.hermegauss(60)
    node_weights = node_weights / node_weights.sum()
    for contest in range(2):
        us = [u for u in units if u[0] == contest]
        exact = {}
        for e, q in zip(nodes * shared, node_weights):
            probs = [0.5 * math.erfc(-((m + e) / se) / math.sqrt(2)) for _, _, m, se, _ in us]
            for t, p in bruteforce.total_distribution(probs, [u[4] for u in us], 7).items():
                exact[t] = exact.get(t, 0.0) + q * p
        sims = [r["total"] for r in rows if r["contest"] == contest]
        mean = sum(t * p for t, p in exact.items())
        var = sum((t - mean) ** 2 * p for t, p in exact.items())
        assert abs(sum(sims) / len(sims) - mean) <= 4 * math.sqrt(var / len(sims))
        for line in (mean - 20, mean, mean + 20):
            p_exact = sum(p for t, p in exact.items() if t > line)
            assert abs(sum(1 for t in sims if t > line) / len(sims) - p_exact) <= 0.06
        # States that miss together spread the total more than independent ones.
        ind = [r["total"] for r in rows_ind if r["contest"] == contest]
        assert np.var(sims) > 1.5 * np.var(ind)


def _house_effects_bruteforce(rows):
    """(group, source) -> (n_cells, n_rows, effect, se) by looping over cells."""
    cells = {}
    for g, cell, src, v in rows:
        if v is None or src is None or cell is None:
            continue
        cells.setdefault((g, cell), {}).setdefault(src, []).append(v)
    diffs = {}
    for (g, _), by_src in cells.items():
        for src, vals in by_src.items():
            other = [x for s, xs in by_src.items() if s != src for x in xs]
            if other:
                d = sum(vals) / len(vals) - sum(other) / len(other)
                diffs.setdefault((g, src), []).append((len(vals), d))
    out = {}
    for key, wd in diffs.items():
        sw = sum(w for w, _ in wd)
        mean = sum(w * d for w, d in wd) / sw
        var = max(sum(w * d * d for w, d in wd) / sw - mean * mean, 0.0)
        k = len(wd)
        out[key] = (k, int(sw), mean, math.sqrt(var / (k - 1)) if k > 1 else None)
    return out


def test_house_effects_match_bruteforce_and_find_a_planted_lean(spark):
    rnd = random.Random(11)
    rows = []
    for g in ("c1", "c2"):
        for cell in range(30):
            truth = rnd.gauss(0, 0.05)
            for src, lean in (("even", 0.0), ("leans_a", 0.04), ("other", 0.0)):
                for _ in range(rnd.randrange(0, 4)):
                    rows.append((g, cell, src, truth + lean + rnd.gauss(0, 0.01)))
    # Odd rows: a cell only one source measured, NULL value, NULL source, NULL cell.
    rows += [("c1", 99, "even", 0.3), ("c1", 1, "even", None), ("c1", 1, None, 0.2), ("c2", None, "other", 0.1)]
    df = spark.createDataFrame(rows, "g string, cell int, src string, v double")
    got = {(r["g"], r["src"]): r for r in estimate.house_effects(df, "v", ["g", "cell"], "src", ["g"]).collect()}
    expected = _house_effects_bruteforce(rows)
    assert set(got) == set(expected)
    for key, (k, n, mean, se) in expected.items():
        r = got[key]
        assert (r["n_cells"], r["n_rows"]) == (k, n)
        assert r["house_effect"] == pytest.approx(mean, abs=1e-12)
        assert _close(r["se"], se)
    for g in ("c1", "c2"):
        assert got[(g, "leans_a")]["house_effect"] == pytest.approx(0.04, abs=0.01)


def test_bounded_broadcast_marks_only_small_sides(spark):
    big = spark.range(0, 10_000).withColumnRenamed("id", "k")
    # Adaptive execution would broadcast either side at run time anyway; the
    # static planner with its own threshold off shows only the explicit hints.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small_plan = big.join(relational.bounded_broadcast(spark.range(0, 10).withColumnRenamed("id", "k"), 10), "k")
        large_plan = big.join(relational.bounded_broadcast(spark.range(0, 11).withColumnRenamed("id", "k"), 10), "k")
        assert "BroadcastHashJoin" in small_plan._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" not in large_plan._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
