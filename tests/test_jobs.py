"""Jobs whose result SQL cannot state, checked on the test tables by brute force.

Inputs are taken from the reference SQL of the upstream jobs (checked against
Spark in test_reference_sql), so each test checks only its own job's step.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from sparkinfer.plans import elections
from sparkinfer.plans.reference_sql import (
    ACTIVE_NATIONAL_POLLSTERS,
    CANDIDATE_SHARES_LONG,
    NATIONAL_POLL_SUMMARY_BY_POLLSTER,
    POLL_OUTCOME_ERRORS,
    STATE_POSTERIORS,
    STATE_POSTERIORS_WITH_BIAS,
)
from tests import bruteforce
from tests.compare import duckdb_rows
from tests.test_stats import _t_tail_by_integration


def _rows(data_dir, sql):
    cols, rows = duckdb_rows(data_dir, sql)
    return [dict(zip(cols, r)) for r in rows]


def _days(d):
    return float((d - d.__class__(1970, 1, 1)).days)


def test_error_histogram_auto(spark, medium_dir):
    errors = defaultdict(list)
    for r in _rows(medium_dir, POLL_OUTCOME_ERRORS):
        if r["error"] is not None:
            errors[r["contest_id"]].append(r["error"])
    got = defaultdict(list)
    for r in elections.error_histogram_auto(spark, medium_dir).collect():
        got[r["contest_id"]].append((r["bin_lower"], r["bin_upper"], r["count"]))
    assert set(got) == set(errors)
    for c, vs in errors.items():
        mine, want = sorted(got[c]), bruteforce.sturges_bins(vs)
        assert [m[2] for m in mine] == [w[2] for w in want], c
        for m, w in zip(mine, want):
            assert m[0] == pytest.approx(w[0], abs=1e-12) and m[1] == pytest.approx(w[1], abs=1e-12)


def test_national_spread_trend(spark, medium_dir):
    series = defaultdict(list)
    for r in _rows(medium_dir, ACTIVE_NATIONAL_POLLSTERS):
        if r["spread"] is not None:
            series[r["contest_id"]].append((_days(r["enddate"]), r["spread"]))
    got = {(r["contest_id"], r["point"]): r for r in elections.national_spread_trend(spark, medium_dir).collect()}
    assert len(got) == 80 * len(series)
    for c, pts in series.items():
        xs, ys = zip(*pts)
        for i, (x0, fit) in enumerate(bruteforce.loess(xs, ys, 0.1)):
            r = got[(c, i)]
            assert r["x0"] == pytest.approx(x0, abs=1e-9)
            if fit is None:
                assert r["fit"] is None
            else:
                assert r["fit"] == pytest.approx(fit, abs=1e-9)


def test_national_spread_trend_band(spark, medium_dir):
    series = defaultdict(list)
    for r in _rows(medium_dir, ACTIVE_NATIONAL_POLLSTERS):
        if r["spread"] is not None:
            series[r["contest_id"]].append((_days(r["enddate"]), r["spread"]))
    got = {
        (r["contest_id"], r["point"]): r
        for r in elections.national_spread_trend_band(spark, medium_dir).collect()
    }
    for c, pts in list(series.items())[:6]:
        xs, ys = zip(*pts)
        for i, (_, fit, se) in enumerate(bruteforce.loess_band(xs, ys, 0.1, 1.959963984540054)):
            r = got[(c, i)]
            if se is None:
                assert r["band_se"] is None
            else:
                assert r["band_se"] == pytest.approx(se, rel=1e-6, abs=1e-12)


def test_candidate_share_trends(spark, medium_dir):
    long_rows = _rows(medium_dir, CANDIDATE_SHARES_LONG)
    sizes = defaultdict(int)
    for r in long_rows:
        sizes[(r["contest_id"], r["pollster"])] += 1
    series = defaultdict(list)
    for r in long_rows:
        p = r["percentage"]
        if sizes[(r["contest_id"], r["pollster"])] >= 10 and p is not None and 30.0 <= p <= 50.0:
            series[(r["contest_id"], r["candidate"])].append((_days(r["enddate"]), p))
    got = {
        (r["contest_id"], r["candidate"], r["point"]): r
        for r in elections.candidate_share_trends(spark, medium_dir).collect()
    }
    assert len(got) == 80 * len(series)
    for (c, cand), pts in series.items():
        xs, ys = zip(*pts)
        for i, (_, fit) in enumerate(bruteforce.loess(xs, ys, 0.15)):
            r = got[(c, cand, i)]
            assert (r["fit"] is None) == (fit is None)
            if fit is not None:
                assert r["fit"] == pytest.approx(fit, abs=1e-8)
            assert r["level"] == (1 if cand == "b" else 2)


def test_spread_t_test_by_pollster(spark, medium_dir):
    summary = {
        (r["contest_id"], r["pollster_id"]): r
        for r in _rows(medium_dir, NATIONAL_POLL_SUMMARY_BY_POLLSTER)
    }
    got = elections.spread_t_test_by_pollster(spark, medium_dir).collect()
    assert len(got) == sum(1 for s in summary.values() if s["n"] >= 2)
    checked = 0
    for r in got:
        s = summary[(r["contest_id"], r["pollster_id"])]
        assert r["n"] == s["n"] and r["mean"] == pytest.approx(s["mean_spread"], abs=1e-12)
        if r["t"] is None:
            assert r["p_value"] is None
            continue
        assert r["t"] == pytest.approx(r["mean"] / (r["sd"] / math.sqrt(r["n"])), rel=1e-12)
        if checked < 40:
            want = _t_tail_by_integration(r["t"], r["dof"])
            assert r["p_value"] == pytest.approx(want, abs=1e-9)
            checked += 1


def _win_check(spark, medium_dir, job, posterior_sql):
    states = defaultdict(list)
    for r in _rows(medium_dir, posterior_sql):
        if r["posterior_se"] is not None and r["weight"] is not None:
            states[r["contest_id"]].append(r)
    line = {r["contest_id"]: r["votes_to_win"] for r in _rows(medium_dir, "SELECT * FROM contests")}
    got = {r["contest_id"]: r for r in job(spark, medium_dir).collect()}
    assert set(got) == set(states)
    for c, us in states.items():
        expected = 7 + sum(u["weight"] * u["p_carry"] for u in us)
        assert got[c]["n_states"] == len(us)
        assert got[c]["expected_total"] == pytest.approx(expected, rel=1e-9)
        dist = bruteforce.total_distribution([u["p_carry"] for u in us], [u["weight"] for u in us], 7)
        exact = sum(p for t, p in dist.items() if t > line[c] - 1)
        assert abs(got[c]["win_probability"] - exact) <= 0.05


def test_state_win_probability(spark, medium_dir):
    _win_check(spark, medium_dir, elections.state_win_probability, STATE_POSTERIORS)


def test_state_win_probability_with_bias(spark, medium_dir):
    _win_check(spark, medium_dir, elections.state_win_probability_with_bias, STATE_POSTERIORS_WITH_BIAS)


def test_state_win_probability_shared_error(spark, medium_dir):
    states = defaultdict(list)
    for r in _rows(medium_dir, STATE_POSTERIORS):
        if r["posterior_se"] is not None and r["weight"] is not None:
            states[r["contest_id"]].append(r)
    line = {r["contest_id"]: r["votes_to_win"] for r in _rows(medium_dir, "SELECT * FROM contests")}
    got = {r["contest_id"]: r for r in elections.state_win_probability_shared_error(spark, medium_dir).collect()}
    assert set(got) == set(states)
    shared = elections.SHARED_ERROR_SD
    nodes, node_weights = np.polynomial.hermite_e.hermegauss(40)
    node_weights = node_weights / node_weights.sum()
    for c, us in states.items():
        def p_won(u, e=0.0, widen=0.0):
            sd = math.sqrt(u["posterior_se"] ** 2 + widen**2)
            if sd == 0:
                return 1.0 if u["posterior_mean"] + e > 0 else 0.0
            return 0.5 * math.erfc(-((u["posterior_mean"] + e) / sd) / math.sqrt(2))

        expected = 7 + sum(u["weight"] * p_won(u, widen=shared) for u in us)
        assert got[c]["n_states"] == len(us)
        assert got[c]["expected_total"] == pytest.approx(expected, rel=1e-9)
        exact = 0.0
        for e, q in zip(nodes * shared, node_weights):
            dist = bruteforce.total_distribution([p_won(u, e) for u in us], [u["weight"] for u in us], 7)
            exact += q * sum(p for t, p in dist.items() if t > line[c] - 1)
        assert abs(got[c]["win_probability"] - exact) <= 0.05


def test_win_probabilities_on_odd_rows(spark, odd_dir):
    for job in (
        elections.state_win_probability,
        elections.state_win_probability_with_bias,
        elections.state_win_probability_shared_error,
    ):
        rows = job(spark, odd_dir).collect()
        assert len({r["contest_id"] for r in rows}) == len(rows)
        for r in rows:
            assert r["n_states"] >= 1 and 0.0 <= r["win_probability"] <= 1.0
            assert r["expected_total"] >= 7


def test_electoral_total_distribution(spark, medium_dir):
    states = defaultdict(list)
    for r in _rows(medium_dir, STATE_POSTERIORS):
        if r["posterior_se"] is not None and r["weight"] is not None:
            states[r["contest_id"]].append(r)
    first = elections.electoral_total_distribution(spark, medium_dir)
    rows = first.collect()
    again = elections.electoral_total_distribution(spark, medium_dir).repartition(3)
    assert first.exceptAll(again).count() == 0
    totals = defaultdict(list)
    for r in rows:
        totals[r["contest_id"]].append(r["total"])
    for c, us in states.items():
        ts = totals[c]
        assert sorted(r["trial"] for r in rows if r["contest_id"] == c) == list(range(1000))
        dist = bruteforce.total_distribution([u["p_carry"] for u in us], [u["weight"] for u in us], 7)
        mean = sum(t * p for t, p in dist.items())
        var = sum((t - mean) ** 2 * p for t, p in dist.items())
        assert abs(sum(ts) / len(ts) - mean) <= 4 * math.sqrt(var / len(ts)) + 1e-9
        assert min(ts) >= 7 and max(ts) <= 7 + sum(u["weight"] for u in us)


def _rank_ok(values, got, p):
    ordered = sorted(values)
    n = len(ordered)
    lo = ordered.index(got) + 1
    hi = n - ordered[::-1].index(got)
    target = p * n
    return min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1 or lo <= target <= hi


def test_approx_error_quartiles_by_state(spark, medium_dir):
    groups = defaultdict(list)
    for r in _rows(medium_dir, POLL_OUTCOME_ERRORS):
        if r["error"] is not None:
            groups[(r["contest_id"], r["state"])].append(r["error"])
    got = elections.approx_error_quartiles_by_state(spark, medium_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        vs = groups[(r["contest_id"], r["state"])]
        assert r["n"] == len(vs)
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _rank_ok(vs, r[name], p)


def test_approx_median_error_by_contest(spark, medium_dir):
    groups = defaultdict(list)
    for r in _rows(medium_dir, POLL_OUTCOME_ERRORS):
        if r["error"] is not None:
            groups[r["contest_id"]].append(r["error"])
    got = elections.approx_median_error_by_contest(spark, medium_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        assert r["n"] == len(groups[r["contest_id"]])
        assert _rank_ok(groups[r["contest_id"]], r["median_error"], 0.5)


def test_missing_column_fails_the_read(spark, tmp_path):
    from sparkinfer.sources.tables import SchemaMismatch, read_table

    spark.createDataFrame([(1, "x")], "round_id long, funder string").write.parquet(
        str(tmp_path / "funding_rounds.parquet")
    )
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "funding_rounds")
