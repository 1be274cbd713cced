"""Forecast jobs on a few polls made up for the test, with answers worked out by hand."""

from __future__ import annotations

from datetime import date, timedelta
from math import sqrt

import pytest

from sparkinfer.__main__ import setting
from sparkinfer.plans import elections
from sparkinfer.sources.tables import CONTESTS_SCHEMA, OUTCOMES_SCHEMA, POLLS_SCHEMA

ELECTION = date(2020, 11, 3)


def _table(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def _poll(poll_id, pollster, state, share_a, days_before, grade="A"):
    return {
        "poll_id": poll_id, "version": 1, "contest_id": 1, "pollster": pollster, "state": state, "grade": grade,
        "enddate": ELECTION - timedelta(days=days_before), "samplesize": 1000, "share_a": share_a, "share_b": 45.0,
    }


@pytest.fixture(scope="module")
def contests(spark):
    return _table(spark, CONTESTS_SCHEMA, [{"contest_id": 1, "election_date": ELECTION, "votes_to_win": 12}])


@pytest.fixture(scope="module")
def national(spark):
    return _table(spark, POLLS_SCHEMA, [
        _poll(1, "North", "U.S.", 49.0, 3),
        _poll(2, "South", "U.S.", 47.0, 2),
        _poll(3, "Early", "U.S.", 54.0, 20),
        _poll(4, "Rough", "U.S.", 54.0, 2, grade="C"),
    ])


@pytest.fixture(scope="module")
def states(spark):
    """Spreads of 0.04 and 0.02 in Ohio and 0.01 in Iowa."""
    return _table(spark, POLLS_SCHEMA, [
        _poll(1, "North", "Ohio", 49.0, 3),
        _poll(2, "South", "Ohio", 47.0, 2),
        _poll(3, "North", "Iowa", 46.0, 2),
    ])


@pytest.fixture(scope="module")
def outcomes(spark):
    return _table(spark, OUTCOMES_SCHEMA, [
        {"contest_id": 1, "state": "Ohio", "weight": 18, "actual_a": 52.0, "actual_b": 47.0},
        {"contest_id": 1, "state": "Iowa", "weight": 6, "actual_a": 35.0, "actual_b": 65.0},
    ])


# Both spreads, 0.04 and 0.02, have a mean of 0.03 with a standard error of 0.01.
@pytest.mark.parametrize(
    ("settings", "n", "mean"),
    [
        ({}, 2, 0.03 * 0.035**2 / (0.01**2 + 0.035**2)),
        ({"prior_sd": 0.01}, 2, 0.015),
        ({"prior_sd": 0.01, "prior_mean": 0.01}, 2, 0.02),
        ({"days": 30, "prior_sd": 1e3}, 3, 0.05),
        ({"grades": ["A", "C"], "prior_sd": 1e3}, 3, 0.05),
        ({"grades": ["C"]}, 1, None),
    ],
)
def test_national_posterior(national, contests, settings, n, mean):
    (row,) = elections.national_lead_probability_from(national, contests, **settings).collect()
    assert row["n"] == n
    assert row["posterior_mean"] == (None if mean is None else pytest.approx(mean, abs=1e-9))


def test_national_bias(national, contests):
    (row,) = elections.national_posterior_with_bias_from(national, contests, bias_sd=0.0, prior_sd=0.01).collect()
    assert (row["sigma"], row["posterior_mean"]) == pytest.approx((0.01, 0.015))
    (row,) = elections.national_posterior_with_bias_from(national, contests).collect()
    assert row["sigma"] == pytest.approx(sqrt(0.01**2 + 0.025**2))


def test_state_posteriors(states, contests, outcomes):
    estimates = elections.state_estimates_from(states, contests, outcomes)
    found = {r["state"]: r for r in estimates.collect()}
    assert (found["Ohio"]["avg"], found["Ohio"]["sd"], found["Ohio"]["n"]) == pytest.approx((0.03, sqrt(2e-4), 2))
    # Iowa has one poll, so its spread of polls is Ohio's.
    assert found["Iowa"]["sd"] is None and found["Iowa"]["sd_filled"] == pytest.approx(sqrt(2e-4))

    def ohio(posteriors):
        (row,) = posteriors.where("state = 'Ohio'").collect()
        return row["posterior_mean"]

    assert ohio(elections.state_posteriors_from(estimates)) == pytest.approx(0.03 * 4 / 5)
    assert ohio(elections.state_posteriors_from(estimates, prior_sd=0.01)) == pytest.approx(0.015)
    assert ohio(elections.state_posteriors_with_bias_from(estimates)) == pytest.approx(0.03 * 4 / 14)
    assert ohio(elections.state_posteriors_with_bias_from(estimates, bias_sd=0.0)) == pytest.approx(0.024)
    assert ohio(elections.state_posteriors_sd_weight_from(estimates)) == pytest.approx(0.025)


def test_backtest(states, contests, outcomes):
    # The intervals reach about 0.062 to each side: Ohio's result of 0.05 is inside, Iowa's of -0.3 is not.
    scored = elections._scored_polls(states, contests, outcomes)
    (row,) = elections.interval_coverage_from(scored).collect()
    assert (row["n"], row["n_missing"], row["coverage"]) == pytest.approx((3, 0, 2 / 3))
    (row,) = elections.median_error_from(scored).collect()
    assert row["median_error"] == pytest.approx(-0.01)


def test_trials(states, contests, outcomes):
    posteriors = elections.state_posteriors_from(elections.state_estimates_from(states, contests, outcomes))
    assert elections.electoral_total_distribution_from(posteriors, trials=150).count() == 150


def test_settings_of_folder_jobs(spark, small_dir):
    posteriors = elections.state_posteriors(spark, small_dir, days=30, prior_sd=1e3)
    assert posteriors.count() >= elections.state_posteriors(spark, small_dir).count()
    assert elections.electoral_total_distribution(spark, small_dir, trials=7, days=30).agg({"trial": "max"}).first()[0] == 6
    narrow, wide = (
        {tuple(r) for r in elections.national_spread_trend(spark, small_dir, span=span).collect()} for span in (0.1, 0.9)
    )
    assert len(narrow) == len(wide) and narrow != wide


def test_setting_on_the_command_line():
    assert setting("days=14") == ("days", 14)
    assert setting('grades=["A", "B"]') == ("grades", ["A", "B"])
