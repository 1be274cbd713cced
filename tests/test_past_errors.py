"""Jobs over campaigns and past errors, on small made-up tables and against plain Python."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkinfer.operators.history import latest_disjoint, totals_before, utc_day, with_validity
from sparkinfer.operators.stratified import common_odds_ratio
from sparkinfer.operators.variance import nested_variance, pairwise_correlation
from sparkinfer.plans import calibration, campaign, funding
from sparkinfer.sources.tables import CONTESTS_SCHEMA, FUNDING_ROUNDS_SCHEMA, OUTCOMES_SCHEMA, POLLS_SCHEMA

ELECTION = date(2020, 11, 3)


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def poll(poll_id, share_a, ended, published, version=1, **other):
    base = {
        "poll_id": poll_id, "version": version, "contest_id": 1, "pollster": f"P{poll_id}", "pollster_id": poll_id,
        "state": "U.S.", "grade": "A", "startdate": ended, "enddate": ended, "samplesize": 500,
        "published_at": datetime(published.year, published.month, published.day, 23, 59), "share_a": share_a, "share_b": 45.0,
    }
    return base | other


@pytest.fixture(scope="module")
def contests(spark):
    return table(spark, CONTESTS_SCHEMA, [{"contest_id": 1, "election_date": ELECTION, "votes_to_win": 12}])


def test_history_uses_what_was_known_each_day(spark, contests):
    start = date(2020, 9, 1)
    day = [start + timedelta(days=k) for k in range(20)]
    polls = table(spark, POLLS_SCHEMA, [
        poll(1, 50.0, day[0], day[2]),
        poll(1, 46.0, day[0], day[5], version=2),
        poll(1, 46.0, day[0], day[5], version=2),  # the same release again
        poll(2, 47.0, day[1], day[3]),
        poll(3, 60.0, day[1], day[4], grade="D"),
    ])
    got = {r.day: (r.n, r.avg) for r in campaign.national_forecast_history_from(polls, contests).collect()}
    want = {day[2]: (1, 0.05), **{d: (2, 0.035) for d in day[3:5]}, **{d: (2, 0.015) for d in day[5:9]}, day[9]: (1, 0.02)}
    assert got.keys() == want.keys()
    for d, (n, avg) in want.items():
        assert got[d] == (n, pytest.approx(avg))


def test_versions_that_appear_out_of_order(spark):
    rows = [("a", 1, 5), ("a", 2, 3), ("a", 3, 9), ("b", 1, 4), ("b", 1, 4)]
    df = spark.createDataFrame(rows, "k string, v int, d int")
    spans = with_validity(df, "k", "v", F.date_from_unix_date("d"))
    got = {(r.k, r.v): (r.f, r.u) for r in spans.select("k", "v", F.unix_date("known_from").alias("f"), F.unix_date("known_until").alias("u")).collect()}
    assert got == {("a", 1): (5, 3), ("a", 2): (3, 9), ("a", 3): (9, None), ("b", 1): (4, None)}


def test_day_of_a_timestamp_is_in_utc(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        micros = [-1, 0, 86_399_999_999, 86_400_000_000, 1_700_000_000_000_000]
        df = spark.createDataFrame([(m,) for m in micros], "m long").select("m", F.unix_date(utc_day(F.timestamp_micros("m"))).alias("d"))
        assert {r.m: r.d for r in df.collect()} == {m: m // 86_400_000_000 for m in micros}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_disjoint_periods_against_the_plain_walk(spark):
    rng = random.Random(3)
    rows = []
    for key in range(600):
        end = rng.randint(0, 150)
        rows.append((rng.choice(["x", "x", "x", "y", None]), end - rng.randint(0, 12), end, key))
    want, free = set(), {}
    for by, start, end, key in sorted(rows, key=lambda r: (-r[2], -r[1], -r[3])):
        if end < free.get(by, 10**6):
            want.add(key)
            free[by] = start
    df = spark.createDataFrame(rows, "by string, s int, e int, key long").withColumns({c: F.date_from_unix_date(c) for c in ("s", "e")})
    assert {r.key for r in latest_disjoint(df, ["by"], "s", "e", "key").collect()} == want


def test_totals_before_a_day(spark):
    rng = random.Random(4)
    events = [(rng.choice("ab"), rng.randint(0, 20), rng.randint(1, 9)) for _ in range(100)]
    points = [(k, d) for k in "abc" for d in (0, 5, 20, 30)]

    def dated(rows, schema):
        return spark.createDataFrame(rows, schema).withColumn("d", F.date_from_unix_date("d"))

    got = totals_before(dated(events, "k string, d int, n long"), dated(points, "k string, d int"), "k", "d", ["n"])
    want = {(k, d): sum(n for e, at, n in events if e == k and at < d) or None for k, d in points}
    assert {(r.k, r.u): r.n for r in got.select("k", F.unix_date("d").alias("u"), "n").collect()} == want


def test_later_results_never_change_a_correction(spark):
    contests = table(spark, CONTESTS_SCHEMA, [
        {"contest_id": c, "election_date": ELECTION + timedelta(days=100 * c), "office": "Senate"} for c in (1, 2, 3)
    ])
    polls = table(spark, POLLS_SCHEMA, [
        poll(10 * c + k, 50.0 + c, ELECTION + timedelta(days=100 * c - 1), ELECTION, contest_id=c, state=f"S{k}", pollster_id=7)
        for c in (1, 2, 3) for k in range(5)
    ])

    def averages(certified_after):
        outcomes = table(spark, OUTCOMES_SCHEMA, [
            {"contest_id": c, "state": f"S{k}", "actual_a": 50.0, "actual_b": 46.0,
             "certified_at": datetime.combine(ELECTION, datetime.min.time()) + timedelta(days=100 * c + certified_after)}
            for c in (1, 2, 3) for k in range(5)
        ])
        rows = calibration.house_corrected_state_averages_from(polls, contests, outcomes).collect()
        return {(r.contest_id, r.n_corrected, round(r.corrected_avg, 9)) for r in rows}

    # Errors are 0.02, 0.03 and 0.04. Contest 3 sees the mean error of 1 and 2, or only of 1.
    assert averages(20) == {(1, 0, 0.06), (2, 1, 0.05), (3, 1, 0.055)}
    assert averages(100) == {(1, 0, 0.06), (2, 0, 0.07), (3, 1, 0.06)}
    assert averages(200) == {(1, 0, 0.06), (2, 0, 0.07), (3, 0, 0.08)}


def test_components_find_the_parts_an_error_is_made_of(spark):
    rng = random.Random(5)
    rows = []
    for contest in range(300):
        shared = rng.gauss(0, 0.03)
        for state in range(rng.randint(2, 12)):
            local = rng.gauss(0, 0.02)
            rows += [("o", contest, state, shared + local + rng.gauss(0, 0.04)) for _ in range(rng.randint(1, 6))]
    df = spark.createDataFrame(rows, "o string, c int, s int, e double")
    r = nested_variance(df, "e", "o", "c", "s").first()
    assert math.sqrt(r.v_row) == pytest.approx(0.04, rel=0.05)
    assert math.sqrt(r.v_inner) == pytest.approx(0.02, rel=0.2)
    assert math.sqrt(r.v_outer) == pytest.approx(0.03, rel=0.2)


def test_components_need_groups_to_compare(spark):
    df = spark.createDataFrame([("one", 1, 1, 0.5), ("two", 1, 1, 0.1), ("two", 1, 1, 0.3), ("none", 1, 1, None)], "o string, c int, s int, e double")
    got = {r.o: (r.n_rows, r.v_row, r.v_inner, r.v_outer) for r in nested_variance(df, "e", "o", "c", "s").collect()}
    assert got == {"one": (1, None, None, None), "two": (2, pytest.approx(0.02), None, None)}


def test_constant_errors_have_no_correlation(spark):
    rows = [("a", k, 0.1) for k in range(3)] + [("b", k, 0.1 * k) for k in range(3)] + [("c", k, -0.3 * k) for k in (1, 2)]
    got = {(r.unit_1, r.unit_2): (r.n_common, r.correlation) for r in pairwise_correlation(spark.createDataFrame(rows, "u string, c int, e double"), "e", "u", "c").collect()}
    assert got == {("a", "b"): (3, None), ("a", "c"): (2, None), ("b", "c"): (2, pytest.approx(-1))}


def test_settings_keep_their_rows_without_polls(spark, contests):
    none = table(spark, POLLS_SCHEMA, [])
    rows = calibration.backtest_forecast_settings_from(none, contests, table(spark, OUTCOMES_SCHEMA, [])).collect()
    assert [r["rank"] for r in rows] == list(range(1, 25))
    assert {(r.n_scored, r.brier, r.coverage) for r in rows} == {(0, None, None)}


def full_logistic_fit(cells):
    """beta and its se from all parameters at once: Newton's method on the full information matrix."""
    cells = [c for c in cells if c[0] + c[2] > 0 and c[1] + c[3] > 0]
    design, yes, size = [], [], []
    for k, (ya, na, yb, nb) in enumerate(cells):
        for group, (y, n) in enumerate(((yb, nb), (ya, na))):
            design.append([float(j == k) for j in range(len(cells))] + [float(group)])
            yes.append(y)
            size.append(y + n)
    x, yes, size = np.array(design), np.array(yes, float), np.array(size, float)
    theta = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ theta))
        information = x.T @ (x * (size * p * (1 - p))[:, None])
        theta += np.linalg.solve(information, x.T @ (yes - size * p))
    return theta[-1], math.sqrt(np.linalg.inv(information)[-1, -1])


def test_common_odds_ratio_against_the_full_fit(spark):
    rng = random.Random(6)
    segments = {f"f{i}": [tuple(rng.randint(0, m) for _ in range(4)) for _ in range(rng.randint(1, 8))] for i, m in enumerate([3, 9, 50, 4000] * 5)}
    # Made so that the best beta lies far out, and one segment with a single stratum.
    segments |= {"far": [(5000, 1, 1, 5000), (3, 0, 0, 7)], "single": [(4, 6, 3, 9)]}
    never = {"never": [(5, 0, 2, 3), (1, 0, 0, 4)], "one group": [(3, 4, 0, 0)], "all": [(3, 0, 2, 0)]}
    rows = [(f, *cell) for f, cells in (segments | never).items() for cell in cells]
    got = {r.f: (r.beta, r.se) for r in common_odds_ratio(spark.createDataFrame(rows, "f string, yes_a long, no_a long, yes_b long, no_b long"), "f").collect()}
    for f, cells in segments.items():
        finite = any(c[0] * c[3] for c in cells) and any(c[1] * c[2] for c in cells)
        assert (f in got) == finite
        if finite:
            assert got[f] == pytest.approx(full_logistic_fit(cells), rel=1e-7, abs=1e-8)
    assert not got.keys() & never.keys()


def test_swapping_the_groups_negates_beta(spark, small_dir):
    rounds = spark.read.schema(FUNDING_ROUNDS_SCHEMA).parquet(f"{small_dir}/funding_rounds.parquet")
    other = {"a": "b", "b": "a"}
    swapped = rounds.toDF(*[f"{c[:-1]}{other[c[-1]]}" if c[-2:] in ("_a", "_b") else c for c in rounds.columns])
    swapped = swapped.withColumn("discipline", F.concat(F.lit(" "), F.upper("discipline")))
    one, two = ({r.funder: r for r in funding.funding_adjusted_odds_ratio_from(t).collect()} for t in (rounds, swapped))
    assert one.keys() == two.keys() and len(one) > 3
    for f, r in one.items():
        assert two[f].n_disciplines == r.n_disciplines
        assert r.beta is None and two[f].beta is None or two[f].beta == pytest.approx(-r.beta, abs=1e-9)
