"""Election poll aggregation, forecasting and backtesting jobs.

Every job runs for all contests at once: results are keyed by ``contest_id``
and no contest is handled in a driver-side loop. Each public job comes in two
forms: ``<name>_from(...)`` takes DataFrames (so streaming and tests can feed
it), and ``<name>(spark, data_dir)`` reads the Parquet tables of a folder.

Shared conventions:

* *current polls*: per ``poll_id`` the row with the highest ``version``;
  exact repeats count once.
* *final week*: ``enddate >= election_date - 8 days`` of the poll's contest.
* *good grade*: A+, A, A- or B+, or no grade at all.
* *spread*: share_a/100 - share_b/100, NULL if a share is NULL.
* *current outcomes*: per (contest_id, state) the latest certification.

Texts (pollster, state, grade) are compared exactly as stored.

The forecasts take settings as keyword arguments: ``days`` before the election
that count as the final week, accepted ``grades``, ``prior_mean`` and
``prior_sd`` of the spread, ``bias_sd`` of an error common to all polls,
simulated ``trials`` and the ``span`` of trends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkinfer.functions.stats import Z_975
from sparkinfer.operators import distribution, estimate, forecast, trend
from sparkinfer.operators.relational import (
    bounded_broadcast,
    fill_with_group_median,
    in_or_null,
    last_rows_per_group,
    latest_row_per_key,
    rank_within,
    rows_at_group_max,
    rows_of_large_groups,
    share,
)
from sparkinfer.operators.selection import quantiles_of_counts, value_counts
from sparkinfer.sources.tables import read_table

NATIONAL = "U.S."
GOOD_GRADES = ("A+", "A", "A-", "B+")
FINAL_WEEK_DAYS = 8
SUMMER_DAYS = 130
DISTRICT_MARK = "CD"
# Weight of units never polled that the forecasts add to candidate a's total.
UNPOLLED_OFFSET = 7
SIM_TRIALS = 1000
# Sd of the polling error all states of a contest share in one trial.
SHARED_ERROR_SD = 0.03
SIM_SEED = 3
MIN_SCORED = 5
MIN_ACTIVE = 10
# Largest dimension tables that are broadcast; larger ones are shuffle-joined.
MAX_BROADCAST_ROWS = 1_000_000


# --------------------------------------------------------------------------
# Shared inputs


def spread_col() -> Column:
    return estimate.spread(F.col("share_a"), F.col("share_b"))


def current_polls(polls: DataFrame) -> DataFrame:
    """The latest release of every poll: highest version per poll_id, one row."""
    return latest_row_per_key(polls, "poll_id", [F.col("version").desc()])


def current_outcome_rows(outcomes: DataFrame) -> DataFrame:
    """The latest certification per (contest_id, state), with ``actual_spread``."""
    latest = latest_row_per_key(outcomes, ["contest_id", "state"], [F.col("certified_at").desc()])
    return latest.withColumn(
        "actual_spread", estimate.spread(F.col("actual_a"), F.col("actual_b"))
    )


def with_contest(polls: DataFrame, contests: DataFrame, *columns: str) -> DataFrame:
    """Attach contest columns (``election_date`` by default) to each poll."""
    cols = list(columns) or ["election_date"]
    dim = bounded_broadcast(contests.select("contest_id", *cols), MAX_BROADCAST_ROWS)
    return polls.join(dim, on="contest_id", how="inner")


def _final_week(days: int = FINAL_WEEK_DAYS) -> Column:
    return F.col("enddate") >= F.date_sub(F.col("election_date"), days)


def _since_summer() -> Column:
    return F.col("enddate") >= F.date_sub(F.col("election_date"), SUMMER_DAYS)


def _good_grade(grades: Sequence[str] = GOOD_GRADES) -> Column:
    return in_or_null(F.col("grade"), grades)


def _national() -> Column:
    return F.col("state") == F.lit(NATIONAL)


def state_level() -> Column:
    """True for polls of a whole state that have a spread."""
    return (
        F.col("spread").isNotNull()
        & (F.col("state") != F.lit(NATIONAL))
        & ~F.col("state").contains(DISTRICT_MARK)
    )


def scorable(days: int = FINAL_WEEK_DAYS) -> Column:
    """True for final-week polls of a state or district whose sampling error is known."""
    return (
        (F.col("state") != F.lit(NATIONAL))
        & F.col("state").isNotNull()
        & F.col("spread").isNotNull()
        & (F.col("samplesize") > 0)
        & _final_week(days)
    )


def _current_with_contest(polls: DataFrame, contests: DataFrame, revised: bool = True) -> DataFrame:
    current = current_polls(polls) if revised else polls
    return with_contest(current, contests).withColumn("spread", spread_col())


# --------------------------------------------------------------------------
# National estimate and posterior


def latest_polls_per_pollster_from(
    polls: DataFrame,
    contests: DataFrame,
    *,
    days: int = FINAL_WEEK_DAYS,
    grades: Sequence[str] = GOOD_GRADES,
    revised: bool = True,
) -> DataFrame:
    """Each source's latest good national poll(s) of the final week, ties kept.

    ``revised`` is False for polls that hold one release each, which need no search for the latest.
    """
    base = _current_with_contest(polls, contests, revised).filter(
        _national() & _good_grade(grades) & _final_week(days)
    )
    latest = rows_at_group_max(base, ["contest_id", "pollster"], "enddate")
    return latest.select("contest_id", "pollster", "poll_id", "enddate", "grade", "spread")


def _posterior_columns(df: DataFrame, estimate_col: str, sigma: str, mu: float, tau: float) -> DataFrame:
    post = estimate.normal_posterior(df, estimate_col, sigma, mu=mu, tau=tau)
    post = estimate.credible_interval(post, z=1.96)
    return estimate.with_probability_above(post, "p_lead")


def national_lead_probability_from(
    polls: DataFrame,
    contests: DataFrame,
    *,
    prior_mean: float = 0.0,
    prior_sd: float = 0.035,
    days: int = FINAL_WEEK_DAYS,
    grades: Sequence[str] = GOOD_GRADES,
    revised: bool = True,
) -> DataFrame:
    """Per contest: pooled latest good national polls, the posterior and P(a leads).

    Polls with a NULL spread are dropped before each source's latest poll is
    chosen. The prior is normal(prior_mean, prior_sd^2). ``revised`` is False for polls that
    hold one release each, which need no search for the latest.
    """
    base = _current_with_contest(polls, contests, revised).filter(
        _national() & _good_grade(grades) & _final_week(days) & F.col("spread").isNotNull()
    )
    latest = rows_at_group_max(base, ["contest_id", "pollster"], "enddate")
    pooled = estimate.pooled_estimate(latest, "spread", ["contest_id"], z=1.96)
    post = _posterior_columns(pooled, "avg", "se", prior_mean, prior_sd)
    return post.select(
        "contest_id", "n", "avg", "se", "lower", "upper", "posterior_mean", "posterior_se",
        "credible_lower", "credible_upper", "p_lead",
    )


def pooled_national_estimate_from(polls: DataFrame, contests: DataFrame, **settings) -> DataFrame:
    """Per contest: mean spread of the sources' latest good national polls, se and 95% interval.

    ``settings`` (days, grades) choose the polls.
    """
    latest = latest_polls_per_pollster_from(polls, contests, **settings).filter(F.col("spread").isNotNull())
    pooled = estimate.pooled_estimate(latest, "spread", ["contest_id"], z=1.96)
    return pooled.select("contest_id", "n", "avg", "se", "lower", "upper")


def national_posterior_with_bias_from(
    polls: DataFrame,
    contests: DataFrame,
    *,
    bias_sd: float = 0.025,
    prior_mean: float = 0.0,
    prior_sd: float = 0.035,
    **settings,
) -> DataFrame:
    """The national posterior when a general bias of sd ``bias_sd`` widens the sampling error."""
    pooled = pooled_national_estimate_from(polls, contests, **settings).filter(F.col("se").isNotNull())
    widened = pooled.withColumn(
        "sigma", F.sqrt(F.col("se") * F.col("se") + F.lit(bias_sd * bias_sd))
    )
    post = _posterior_columns(widened, "avg", "sigma", prior_mean, prior_sd)
    return post.select(
        "contest_id", "avg", "sigma", "b", "posterior_mean", "posterior_se",
        "credible_lower", "credible_upper", "p_lead",
    )


# --------------------------------------------------------------------------
# State estimates and posteriors


def state_estimates_from(
    polls: DataFrame,
    contests: DataFrame,
    outcomes: DataFrame,
    *,
    days: int = FINAL_WEEK_DAYS,
    grades: Sequence[str] = GOOD_GRADES,
) -> DataFrame:
    """Per contest and state: mean, sd and count of good final-week state polls.

    Districts and national polls are left out. ``sd_filled`` replaces a
    missing sd (single-poll states) by the exact median sd of the contest's
    other states; ``weight`` comes from the current outcome of the state.
    """
    base = _current_with_contest(polls, contests).filter(
        state_level() & _good_grade(grades) & _final_week(days)
    )
    per_state = base.groupBy("contest_id", "state").agg(
        F.avg("spread").alias("avg"),
        F.stddev_samp("spread").alias("sd"),
        F.count(F.lit(1)).alias("n"),
    )
    filled = fill_with_group_median(per_state, "sd", "contest_id", "sd_filled")
    weights = current_outcome_rows(outcomes).select("contest_id", "state", "weight")
    return filled.join(weights, on=["contest_id", "state"], how="left").select(
        "contest_id", "state", "avg", "sd", "n", "sd_filled", "weight"
    )


def _state_posterior(
    est: DataFrame,
    sigma: Column,
    shrink_scale: str | None = None,
    prior_mean: float = 0.0,
    prior_sd: float = 0.02,
) -> DataFrame:
    with_sigma = est.withColumn("sigma", sigma)
    post = estimate.normal_posterior(
        with_sigma, "avg", "sigma", mu=prior_mean, tau=prior_sd, shrink_scale=shrink_scale
    )
    return estimate.with_probability_above(post, "p_carry")


_STATE_POSTERIOR_COLUMNS = (
    "contest_id", "state", "avg", "n", "weight", "sigma", "b", "posterior_mean", "posterior_se",
    "p_carry",
)


def state_posteriors_from(est: DataFrame, **prior: float) -> DataFrame:
    """Shrink each state's average toward the prior; ``p_carry`` = P(a carries it).

    ``prior`` is normal with ``prior_mean`` 0 and ``prior_sd`` 0.02 unless given.
    """
    sigma = F.col("sd_filled") / F.sqrt(F.col("n").cast("double"))
    return _state_posterior(est, sigma, **prior).select(*_STATE_POSTERIOR_COLUMNS)


def state_posteriors_with_bias_from(est: DataFrame, *, bias_sd: float = 0.03, **prior: float) -> DataFrame:
    """As ``state_posteriors_from`` with sigma = sqrt(sd^2/n + bias_sd^2).

    The bias only widens each state's own variance; draws made from these
    posteriors stay independent across states, so no error is shared.
    """
    sigma = F.sqrt(
        F.col("sd_filled") * F.col("sd_filled") / F.col("n").cast("double") + F.lit(bias_sd * bias_sd)
    )
    return _state_posterior(est, sigma, **prior).select(*_STATE_POSTERIOR_COLUMNS)


def state_posteriors_sd_weight_from(est: DataFrame) -> DataFrame:
    """The variant whose shrinkage weight divides by sd^2 + tau^2, ranked by |posterior_mean|."""
    sigma = F.col("sd_filled") / F.sqrt(F.col("n").cast("double"))
    post = _state_posterior(est, sigma, shrink_scale="sd_filled")
    ranked = rank_within(
        post, "contest_id",
        [F.abs(F.col("posterior_mean")).asc_nulls_last(), F.col("state").asc()], "rank",
    )
    return ranked.select(
        "contest_id", "state", "avg", "n", "b", "posterior_mean", "posterior_se", "rank"
    )


def unpolled_states_from(est: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Current outcome states of each contest without a state estimate, with their weight."""
    cur = current_outcome_rows(outcomes).select("contest_id", "state", "weight")
    return cur.join(est.select("contest_id", "state"), on=["contest_id", "state"], how="left_anti")


def closest_states_from(est: DataFrame) -> DataFrame:
    """States of each contest ordered from the closest poll average (rank 1) outward."""
    ranked = rank_within(
        est, "contest_id", [F.abs(F.col("avg")).asc_nulls_last(), F.col("state").asc()], "rank"
    )
    return ranked.select("contest_id", "state", "avg", "sd", "n", "rank")


# --------------------------------------------------------------------------
# Electoral totals


def _simulated_states(post: DataFrame) -> DataFrame:
    # A NULL posterior follows from a NULL sigma; testing sigma keeps the
    # pushed-down filter small.
    return post.filter(F.col("sigma").isNotNull() & F.col("weight").isNotNull())


def electoral_total_distribution_from(post: DataFrame, trials: int = SIM_TRIALS) -> DataFrame:
    """Simulated totals (1,000 unless ``trials`` is given) of candidate a's weight per contest (offset 7 added)."""
    return forecast.simulate_totals(
        _simulated_states(post), ["contest_id"], "state", "posterior_mean", "posterior_se", "weight",
        trials=trials, offset=UNPOLLED_OFFSET, seed=SIM_SEED,
    )


def win_probability_from(
    post: DataFrame, contests: DataFrame, shared_sd: float = 0.0, trials: int = SIM_TRIALS
) -> DataFrame:
    """Per contest: states used, exact expected total and simulated P(total >= votes_to_win).

    With ``shared_sd`` each trial adds one normal(0, shared_sd^2) error to
    every state of the contest, so states miss together; the exact expected
    total then uses each state's probability under the widened sd.
    """
    usable = _simulated_states(post)
    prob = "p_carry"
    if shared_sd > 0:
        widened = F.sqrt(
            F.col("posterior_se") * F.col("posterior_se") + F.lit(shared_sd * shared_sd)
        )
        usable = estimate.with_probability_above(
            usable.withColumn("_se_shared", widened), "_p_shared", se="_se_shared"
        )
        prob = "_p_shared"
    # One pass over the states: the exact expected total and the state count
    # ride along in the per-trial aggregate of the simulation.
    totals = forecast.simulate_totals(
        usable, ["contest_id"], "state", "posterior_mean", "posterior_se",
        "weight", trials=trials, offset=UNPOLLED_OFFSET, seed=SIM_SEED, prob=prob,
        shared_sd=shared_sd,
    )
    line = bounded_broadcast(
        contests.select("contest_id", (F.col("votes_to_win") - F.lit(1)).alias("_line")),
        MAX_BROADCAST_ROWS,
    )
    return (
        totals.join(line, on="contest_id")
        .groupBy("contest_id")
        .agg(
            F.max("n_units").alias("n_states"),
            F.avg("expected_total").alias("expected_total"),
            F.avg((F.col("total") > F.col("_line")).cast("double")).alias("win_probability"),
        )
    )


# --------------------------------------------------------------------------
# Poll intervals and backtests


def _scored_polls(polls: DataFrame, contests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Final-week state polls with their sampling interval and certified result."""
    base = _current_with_contest(polls, contests).filter(scorable())
    se = estimate.spread_sampling_se(F.col("spread"), F.col("samplesize"))
    intervals = (
        base.withColumn("se", se)
        .withColumn("lower", F.col("spread") - F.lit(Z_975) * F.col("se"))
        .withColumn("upper", F.col("spread") + F.lit(Z_975) * F.col("se"))
    )
    actual = current_outcome_rows(outcomes).select("contest_id", "state", "actual_spread")
    return (
        intervals.join(actual, on=["contest_id", "state"], how="left")
        .withColumn("error", F.col("spread") - F.col("actual_spread"))
        .withColumn(
            "hit", (F.col("lower") <= F.col("actual_spread")) & (F.col("actual_spread") <= F.col("upper"))
        )
        .withColumn("sign_hit", F.signum(F.col("spread")) == F.signum(F.col("actual_spread")))
    )


def poll_intervals_from(polls: DataFrame, contests: DataFrame) -> DataFrame:
    """A 95% interval for every final-week state poll from its sample size alone."""
    base = _current_with_contest(polls, contests).filter(scorable())
    out = (
        base.withColumn("se", estimate.spread_sampling_se(F.col("spread"), F.col("samplesize")))
        .withColumn("lower", F.col("spread") - F.lit(Z_975) * F.col("se"))
        .withColumn("upper", F.col("spread") + F.lit(Z_975) * F.col("se"))
    )
    return out.select(
        "poll_id", "contest_id", "state", "startdate", "enddate", "pollster", "grade",
        "spread", "se", "lower", "upper",
    )


POLL_ERROR_COLUMNS = (
    "poll_id", "contest_id", "state", "pollster", "grade", "spread", "lower", "upper",
    "actual_spread", "error", "hit", "sign_hit",
)


def poll_outcome_errors_from(scored: DataFrame) -> DataFrame:
    """Each scored poll with its certified spread, error, interval hit and winner call."""
    return scored.select(*POLL_ERROR_COLUMNS)


def interval_coverage_from(scored: DataFrame) -> DataFrame:
    """Per contest: polls with a decided hit, polls lacking an outcome, and coverage."""
    return scored.groupBy("contest_id").agg(
        F.count("hit").alias("n"),
        (F.count(F.lit(1)) - F.count("hit")).alias("n_missing"),
        share(F.col("hit")).alias("coverage"),
    )


def poll_backtest_from(scored: DataFrame) -> DataFrame:
    """Per contest: polls, polls without an outcome, coverage, winner-call rate, median error."""
    matched = F.col("actual_spread").isNotNull()
    rates = scored.groupBy("contest_id").agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.count(F.when(~matched, F.lit(1))).alias("n_missing"),
        share(F.when(matched, F.coalesce(F.col("hit"), F.lit(False)))).alias("coverage"),
        share(F.when(matched, F.coalesce(F.col("sign_hit"), F.lit(False)))).alias("sign_hit_rate"),
    )
    return _with_median_error(rates, value_counts(scored, "error", ["contest_id"]), ["contest_id"])


def _ranked_share(
    scored: DataFrame, flag: str, group: str, name: str, rank_name: str, descending: bool
) -> DataFrame:
    rows = scored.filter(F.col(flag).isNotNull())
    agg = rows.groupBy("contest_id", group).agg(
        F.count(F.lit(1)).alias("n"), share(F.col(flag)).alias(name)
    ).filter(F.col("n") >= MIN_SCORED)
    order = F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_last()
    return rank_within(agg, "contest_id", [order, F.col(group).asc()], rank_name)


def coverage_by_pollster_from(scored: DataFrame) -> DataFrame:
    """Per contest and source (exact text) with >= 5 scored polls: coverage and grade, best first.

    The grade is that of the source's poll with the smallest poll_id.
    """
    rows = scored.filter(F.col("hit").isNotNull())
    agg = rows.groupBy("contest_id", "pollster").agg(
        F.count(F.lit(1)).alias("n"),
        share(F.col("hit")).alias("coverage"),
        F.min_by("grade", "poll_id").alias("grade"),
    ).filter(F.col("n") >= MIN_SCORED)
    ranked = rank_within(
        agg, "contest_id", [F.col("coverage").desc_nulls_last(), F.col("pollster").asc()], "rank"
    )
    return ranked.select("contest_id", "pollster", "n", "coverage", "grade", "rank")


def coverage_by_state_from(scored: DataFrame) -> DataFrame:
    """Per contest and state with >= 5 scored polls: coverage, best first."""
    return _ranked_share(scored, "hit", "state", "coverage", "rank", descending=True).select(
        "contest_id", "state", "n", "coverage", "rank"
    )


def sign_hit_rate_by_state_from(scored: DataFrame) -> DataFrame:
    """Per contest and state with >= 5 scored polls: share naming the winner, lowest first."""
    return _ranked_share(
        scored, "sign_hit", "state", "sign_hit_rate", "position", descending=False
    ).select("contest_id", "state", "n", "sign_hit_rate", "position")


def top_pollsters_by_coverage_from(scored: DataFrame) -> DataFrame:
    """The six best-covering sources of each contest."""
    return coverage_by_pollster_from(scored).filter(F.col("rank") <= 6)


def _with_median_error(groups: DataFrame, counts: DataFrame, by: list[str]) -> DataFrame:
    """Add the exact median of the counted errors; NULL for groups without any."""
    medians = quantiles_of_counts(counts, by, {"median_error": 0.5}).drop("n")
    return groups.join(medians, on=by, how="left")


def median_error_from(scored: DataFrame) -> DataFrame:
    """Per contest: exact median signed error over polls with an outcome."""
    counts = value_counts(scored, "error", ["contest_id"])
    known = F.col("_v").isNotNull()
    groups = counts.groupBy("contest_id").agg(
        F.sum(F.when(known, F.col("_c")).otherwise(0)).alias("n"),
        F.sum(F.when(~known, F.col("_c")).otherwise(0)).alias("n_missing"),
    )
    return _with_median_error(groups, counts, ["contest_id"])


_BOX_COLUMNS = (
    "contest_id", "state", "n", "mean_error", "q1", "median", "q3", "whisker_low",
    "whisker_high", "n_outliers", "position",
)


def _error_boxes(scored: DataFrame, min_n: int) -> DataFrame:
    rows = scored.filter(F.col("error").isNotNull() & _good_grade())
    boxes = distribution.box_stats(rows, "error", ["contest_id", "state"])
    if min_n > 1:
        boxes = boxes.filter(F.col("n") >= min_n)
    ranked = rank_within(
        boxes, "contest_id", [F.col("mean_error").asc_nulls_last(), F.col("state").asc()], "position"
    )
    return ranked.select(*_BOX_COLUMNS)


def error_box_by_state_from(scored: DataFrame) -> DataFrame:
    """Box statistics of good polls' errors per contest and state, ordered by mean error."""
    return _error_boxes(scored, 1)


def error_box_by_state_min5_from(scored: DataFrame) -> DataFrame:
    """``error_box_by_state_from`` for states with at least five good scored polls."""
    return _error_boxes(scored, MIN_SCORED)


def error_histogram_auto_from(scored: DataFrame) -> DataFrame:
    """Per contest, a Sturges histogram of poll errors with round edges."""
    rows = scored.filter(F.col("error").isNotNull())
    return distribution.sturges_histogram(rows, "error", ["contest_id"])


def approx_error_quartiles_by_state_from(scored: DataFrame) -> DataFrame:
    """Sketch-based quartiles of poll errors per contest and state."""
    rows = scored.filter(F.col("error").isNotNull())
    return distribution.approx_quartiles(rows, "error", ["contest_id", "state"])


def approx_median_error_by_contest_from(scored: DataFrame) -> DataFrame:
    """Sketch-based median poll error per contest (rank error well under 1%)."""
    rows = scored.filter(F.col("error").isNotNull())
    return rows.groupBy("contest_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("error", 0.5, 10000).alias("median_error"),
    )


def latest_scored_polls_from(scored: DataFrame) -> DataFrame:
    """Per contest, the six most recent scored polls, numbered from the earliest kept."""
    last = last_rows_per_group(scored, "contest_id", ["enddate", "poll_id"], 6, "pos")
    return last.select(
        "contest_id", F.col("pos").cast("int").alias("pos"), "poll_id", "enddate", "state",
        "spread", "actual_spread", "error", "sign_hit",
    )


def coverage_by_grade_from(scored: DataFrame) -> DataFrame:
    """Across contests, per source grade (NULL its own group): coverage, calls and errors."""
    rows = scored.filter(F.col("error").isNotNull())
    return rows.groupBy("grade").agg(
        F.count(F.lit(1)).alias("n"),
        share(F.col("hit")).alias("coverage"),
        share(F.col("sign_hit")).alias("sign_hit_rate"),
        F.avg("error").alias("mean_error"),
        F.avg(F.abs(F.col("error"))).alias("mean_abs_error"),
    )


def pollster_scorecard_from(scored: DataFrame, pollsters: DataFrame) -> DataFrame:
    """Per source over all contests (name variants folded by pollster_id), with >= 5 scored polls.

    Aggregated first per (source, contest) and then per source, so the count
    of contests needs no distinct aggregation.
    """
    rows = scored.filter(F.col("error").isNotNull())
    per_contest = rows.groupBy("pollster_id", "contest_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("hit").alias("_hit_n"),
        F.sum(F.col("hit").cast("double")).alias("_hits"),
        F.count("sign_hit").alias("_sign_n"),
        F.sum(F.col("sign_hit").cast("double")).alias("_signs"),
        F.sum("error").alias("_err"),
        F.sum(F.abs(F.col("error"))).alias("_abs"),
    )
    per_source = per_contest.groupBy("pollster_id").agg(
        F.sum("_n").alias("n"),
        F.count(F.lit(1)).alias("n_contests"),
        F.try_divide(F.sum("_hits"), F.sum("_hit_n").cast("double")).alias("coverage"),
        F.try_divide(F.sum("_signs"), F.sum("_sign_n").cast("double")).alias("sign_hit_rate"),
        (F.sum("_err") / F.sum("_n").cast("double")).alias("mean_error"),
        (F.sum("_abs") / F.sum("_n").cast("double")).alias("mean_abs_error"),
    ).filter(F.col("n") >= MIN_SCORED)
    names = bounded_broadcast(pollsters.select("pollster_id", "name", "grade"), MAX_BROADCAST_ROWS)
    card = per_source.join(names, on="pollster_id", how="left")
    ranked = rank_within(
        card, [], [F.col("coverage").desc_nulls_last(), F.col("pollster_id").asc()], "rank"
    )
    return ranked.select(
        "pollster_id", "name", "grade", "n", "n_contests", "coverage", "sign_hit_rate",
        "mean_error", "mean_abs_error", "rank",
    )


def error_by_region_from(scored: DataFrame, units: DataFrame) -> DataFrame:
    """Per contest and region: mean and exact median signed error, and share overrating a."""
    regions = bounded_broadcast(
        units.filter(F.col("region").isNotNull()).select("state", "region"), MAX_BROADCAST_ROWS
    )
    rows = scored.filter(F.col("error").isNotNull()).join(regions, on="state", how="inner")
    by = ["contest_id", "region"]
    counts = value_counts(rows, "error", by)
    n = F.sum("_c")
    groups = counts.groupBy(*by).agg(
        n.alias("n"),
        (F.sum(F.col("_v") * F.col("_c")) / n).alias("mean_error"),
        (F.sum(F.when(F.col("_v") > 0, F.col("_c")).otherwise(0)) / n).alias("share_a_overrated"),
    )
    return _with_median_error(groups, counts, by).select(*by, "n", "mean_error", "median_error", "share_a_overrated")


def forecast_scorecard_from(nlp: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The national lead probability scored (Brier) against the certified popular vote."""
    votes = (
        current_outcome_rows(outcomes)
        .filter(~F.col("state").contains(DISTRICT_MARK))
        .groupBy("contest_id")
        .agg(F.sum("votes_a").alias("votes_a_total"), F.sum("votes_b").alias("votes_b_total"))
    )
    a_won = F.when(F.col("votes_a_total") > F.col("votes_b_total"), F.lit(True)).when(
        F.col("votes_a_total") < F.col("votes_b_total"), F.lit(False)
    )
    scored = (
        nlp.filter(F.col("p_lead").isNotNull())
        .select("contest_id", "p_lead")
        .join(votes, on="contest_id", how="inner")
        .withColumn("a_won", a_won)
    )
    brier = F.when(F.col("a_won"), F.pow(F.col("p_lead") - F.lit(1.0), 2)).when(
        ~F.col("a_won"), F.pow(F.col("p_lead"), 2)
    )
    return scored.withColumn("brier", brier).select(
        "contest_id", "p_lead", "votes_a_total", "votes_b_total", "a_won", "brier"
    )


# --------------------------------------------------------------------------
# Per-source national checks (any date)


def _national_spreads(polls: DataFrame) -> DataFrame:
    return (
        current_polls(polls)
        .withColumn("spread", spread_col())
        .filter(_national() & F.col("spread").isNotNull())
    )


def national_poll_summary_by_pollster_from(polls: DataFrame) -> DataFrame:
    """Per contest and source: n, mean and sd of national spreads, smallest sample."""
    agg = _national_spreads(polls).groupBy("contest_id", "pollster_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("spread").alias("mean_spread"),
        F.stddev_samp("spread").alias("sd_spread"),
        F.min("samplesize").alias("min_samplesize"),
    )
    return agg.withColumn("negative_mean", F.col("mean_spread") < 0)


def pollster_dispersion_check_from(polls: DataFrame) -> DataFrame:
    """Observed spread sd of each source's national polls beside the sampling-only prediction."""
    rows = _national_spreads(polls).filter(F.col("samplesize") > 0)
    out = estimate.dispersion_check(rows, "spread", "samplesize", ["contest_id", "pollster_id"])
    return out.select(
        "contest_id", "pollster_id", "n", "mean_spread", "empirical", "theoretical",
        "theoretical_binomial",
    )


def spread_t_test_by_pollster_from(polls: DataFrame) -> DataFrame:
    """One-sample t test of each source's mean national spread against zero."""
    out = distribution.one_sample_t_test(
        _national_spreads(polls), "spread", ["contest_id", "pollster_id"]
    )
    return out.select("contest_id", "pollster_id", "n", "mean", "sd", "se", "t", "dof", "p_value")


def pollster_spread_histogram_from(polls: DataFrame) -> DataFrame:
    """Counts of each source's national spreads in 0.01-wide bins centred on multiples of 0.01."""
    return distribution.fixed_width_histogram(
        _national_spreads(polls), "spread", ["contest_id", "pollster_id"], width=0.01
    )


# --------------------------------------------------------------------------
# Trends since the summer cut-off


def _summer_national(polls: DataFrame, contests: DataFrame) -> DataFrame:
    return _current_with_contest(polls, contests).filter(_national() & _since_summer())


def active_national_pollsters_from(polls: DataFrame, contests: DataFrame) -> DataFrame:
    """National polls since the summer cut-off of sources with >= 10 such polls."""
    rows = rows_of_large_groups(
        _summer_national(polls, contests), ["contest_id", "pollster"], MIN_ACTIVE, "group_n"
    )
    return rows.select("poll_id", "contest_id", "pollster", "enddate", "spread", "group_n")


def candidate_shares_long_from(polls: DataFrame, contests: DataFrame) -> DataFrame:
    """Summer national polls with one row per candidate: 'b' (level 1) then 'a' (level 2)."""
    base = _summer_national(polls, contests)
    return base.select(
        "poll_id",
        "contest_id",
        "pollster",
        "enddate",
        F.inline(
            F.array(
                F.struct(
                    F.lit("b").alias("candidate"), F.lit(1).alias("level"),
                    F.col("share_b").alias("percentage"),
                ),
                F.struct(
                    F.lit("a").alias("candidate"), F.lit(2).alias("level"),
                    F.col("share_a").alias("percentage"),
                ),
            )
        ),
    )


def _days(c: str) -> Column:
    return F.unix_date(F.col(c)).cast("double")


def national_spread_trend_from(polls: DataFrame, contests: DataFrame, span: float = 0.1) -> DataFrame:
    """LOESS (span 0.1) of active sources' national spread over end date, per contest."""
    rows = active_national_pollsters_from(polls, contests).filter(F.col("spread").isNotNull())
    rows = rows.select("contest_id", _days("enddate").alias("x"), F.col("spread").alias("y"))
    return trend.loess(rows, "x", "y", ["contest_id"], span=span)


def national_spread_trend_band_from(polls: DataFrame, contests: DataFrame, span: float = 0.1) -> DataFrame:
    """``national_spread_trend_from`` with a pointwise 95% band."""
    rows = active_national_pollsters_from(polls, contests).filter(F.col("spread").isNotNull())
    rows = rows.select("contest_id", _days("enddate").alias("x"), F.col("spread").alias("y"))
    return trend.loess_band(rows, "x", "y", ["contest_id"], span=span)


def candidate_share_trends_from(polls: DataFrame, contests: DataFrame, span: float = 0.15) -> DataFrame:
    """LOESS (span 0.15) of each candidate's national share, for shares within 30-50.

    The size test (>= 10 long rows per source, i.e. 5 polls) runs before
    the range filter, and the range filter before the fit.
    """
    long = candidate_shares_long_from(polls, contests)
    active = rows_of_large_groups(long, ["contest_id", "pollster"], MIN_ACTIVE)
    kept = active.filter(F.col("percentage").between(30.0, 50.0))
    rows = kept.select(
        "contest_id", "candidate", "level", _days("enddate").alias("x"),
        F.col("percentage").alias("y"),
    )
    fits = trend.loess(rows, "x", "y", ["contest_id", "candidate", "level"], span=span)
    return fits.select("contest_id", "candidate", "level", "point", "x0", "fit")


# --------------------------------------------------------------------------
# House effects


def pollster_house_effects_from(polls: DataFrame, contests: DataFrame) -> DataFrame:
    """Per contest and source (pollster_id): how far its polls lean from other sources'.

    Current polls with a spread and a unit, any grade and date. A cell is a
    contest, unit (exact state text, national included) and week before the
    election (``floor((election_date - enddate) / 7)``). In each cell the
    source's mean spread is compared with the mean of the other sources'
    polls there; ``house_effect`` is the poll-weighted mean of those
    differences (positive: the source favours candidate a).
    """
    base = _current_with_contest(polls, contests).filter(
        F.col("spread").isNotNull() & F.col("state").isNotNull()
    )
    weeks = F.floor(F.datediff(F.col("election_date"), F.col("enddate")) / F.lit(7)).cast("long")
    return estimate.house_effects(
        base.withColumn("week", weeks), "spread", ["contest_id", "state", "week"], "pollster_id",
        ["contest_id"],
    )


def pollster_house_effects_overall_from(
    polls: DataFrame, contests: DataFrame, pollsters: DataFrame
) -> DataFrame:
    """Per source across all contests: its pooled lean and how much it varies.

    ``house_effect`` pools the per-contest effects weighted by the source's
    rows in compared cells (the same as pooling all its cells at once);
    ``sd_between_contests`` is the sample sd of the per-contest effects
    (NULL for one contest). ``name`` is the canonical source name.
    """
    per_contest = pollster_house_effects_from(polls, contests)
    pooled = per_contest.groupBy("pollster_id").agg(
        F.count(F.lit(1)).alias("n_contests"),
        F.sum("n_rows").alias("n_rows"),
        (
            F.sum(F.col("n_rows").cast("double") * F.col("house_effect"))
            / F.sum("n_rows").cast("double")
        ).alias("house_effect"),
        F.stddev_samp("house_effect").alias("sd_between_contests"),
    )
    names = bounded_broadcast(pollsters.select("pollster_id", "name"), MAX_BROADCAST_ROWS)
    return pooled.join(names, on="pollster_id", how="left").select(
        "pollster_id", "name", "n_contests", "n_rows", "house_effect", "sd_between_contests"
    )


# --------------------------------------------------------------------------
# Coverage of units and feed quality


def unit_poll_coverage_from(polls: DataFrame, contests: DataFrame, units: DataFrame) -> DataFrame:
    """Good final-week polls per contest and unit, including units without any poll.

    The grid is every contest paired with the fixed unit dimension, which is
    broadcast only after its size is checked; poll counts are aggregated
    (per source first, so distinct sources need no distinct aggregation)
    before they are joined to it.
    """
    rows = _current_with_contest(polls, contests).filter(
        F.col("spread").isNotNull() & _good_grade() & _final_week()
    )
    per_source = rows.groupBy("contest_id", "state", "pollster_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    counts = per_source.groupBy("contest_id", "state").agg(
        F.sum("_n").alias("n_polls"), F.count("pollster_id").alias("n_pollsters")
    )
    dim = units.select("state", "kind", "region")
    small = bounded_broadcast(dim, 100_000)
    grid = contests.select("contest_id").crossJoin(small)
    return grid.join(counts, on=["contest_id", "state"], how="left").select(
        "contest_id",
        "state",
        "kind",
        "region",
        F.coalesce(F.col("n_polls"), F.lit(0)).cast("long").alias("n_polls"),
        F.coalesce(F.col("n_pollsters"), F.lit(0)).cast("long").alias("n_pollsters"),
    )


# --------------------------------------------------------------------------
# Registered jobs over a folder of tables


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _pc(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, data_dir, "polls"), _t(spark, data_dir, "contests")


def _pco(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (*_pc(spark, data_dir), _t(spark, data_dir, "outcomes"))


def scored_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-week state polls with their interval, certified spread, error and hits."""
    return _scored_polls(*_pco(spark, data_dir))


def state_estimates_table(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Per contest and state: mean, sd and count of good final-week polls, with weight."""
    return state_estimates_from(*_pco(spark, data_dir), **settings)


def national_lead_probability(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return national_lead_probability_from(*_pc(spark, data_dir), **settings)


def latest_polls_per_pollster(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return latest_polls_per_pollster_from(*_pc(spark, data_dir), **settings)


def pooled_national_estimate(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return pooled_national_estimate_from(*_pc(spark, data_dir), **settings)


def national_posterior_with_bias(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return national_posterior_with_bias_from(*_pc(spark, data_dir), **settings)


def state_estimates(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return state_estimates_table(spark, data_dir, **settings)


def state_posteriors(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = FINAL_WEEK_DAYS,
    grades: Sequence[str] = GOOD_GRADES,
    **prior,
) -> DataFrame:
    estimates = state_estimates_table(spark, data_dir, days=days, grades=grades)
    return state_posteriors_from(estimates, **prior)


def state_posteriors_sd_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_posteriors_sd_weight_from(state_estimates_table(spark, data_dir))


def state_posteriors_with_bias(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = FINAL_WEEK_DAYS,
    grades: Sequence[str] = GOOD_GRADES,
    **prior,
) -> DataFrame:
    estimates = state_estimates_table(spark, data_dir, days=days, grades=grades)
    return state_posteriors_with_bias_from(estimates, **prior)


def unpolled_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpolled_states_from(state_estimates_table(spark, data_dir), _t(spark, data_dir, "outcomes"))


def closest_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return closest_states_from(state_estimates_table(spark, data_dir))


def electoral_total_distribution(
    spark: SparkSession, data_dir: str, *, trials: int = SIM_TRIALS, **settings
) -> DataFrame:
    return electoral_total_distribution_from(state_posteriors(spark, data_dir, **settings), trials)


def state_win_probability(spark: SparkSession, data_dir: str, *, trials: int = SIM_TRIALS, **settings) -> DataFrame:
    """Per contest: P(candidate a's simulated weighted total reaches the winning line)."""
    return win_probability_from(
        state_posteriors(spark, data_dir, **settings), _t(spark, data_dir, "contests"), trials=trials
    )


def state_win_probability_with_bias(
    spark: SparkSession, data_dir: str, *, trials: int = SIM_TRIALS, **settings
) -> DataFrame:
    """The win probability from posteriors widened by a general bias sd of 0.03."""
    return win_probability_from(
        state_posteriors_with_bias(spark, data_dir, **settings), _t(spark, data_dir, "contests"), trials=trials
    )


def poll_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_intervals_from(*_pc(spark, data_dir))


def poll_outcome_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_outcome_errors_from(scored_polls(spark, data_dir))


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return interval_coverage_from(scored_polls(spark, data_dir))


def coverage_by_pollster(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_by_pollster_from(scored_polls(spark, data_dir))


def coverage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_by_state_from(scored_polls(spark, data_dir))


def sign_hit_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return sign_hit_rate_by_state_from(scored_polls(spark, data_dir))


def top_pollsters_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pollsters_by_coverage_from(scored_polls(spark, data_dir))


def median_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_error_from(scored_polls(spark, data_dir))


def error_box_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_box_by_state_from(scored_polls(spark, data_dir))


def error_box_by_state_min5(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_box_by_state_min5_from(scored_polls(spark, data_dir))


def error_histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_histogram_auto_from(scored_polls(spark, data_dir))


def approx_error_quartiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_error_quartiles_by_state_from(scored_polls(spark, data_dir))


def approx_median_error_by_contest(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_median_error_by_contest_from(scored_polls(spark, data_dir))


def latest_scored_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_scored_polls_from(scored_polls(spark, data_dir))


def coverage_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_by_grade_from(scored_polls(spark, data_dir))


def pollster_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return pollster_scorecard_from(scored_polls(spark, data_dir), _t(spark, data_dir, "pollsters"))


def error_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_by_region_from(scored_polls(spark, data_dir), _t(spark, data_dir, "units"))


def forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_scorecard_from(
        national_lead_probability(spark, data_dir), _t(spark, data_dir, "outcomes")
    )


def national_poll_summary_by_pollster(spark: SparkSession, data_dir: str) -> DataFrame:
    return national_poll_summary_by_pollster_from(_t(spark, data_dir, "polls"))


def pollster_dispersion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return pollster_dispersion_check_from(_t(spark, data_dir, "polls"))


def spread_t_test_by_pollster(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_t_test_by_pollster_from(_t(spark, data_dir, "polls"))


def pollster_spread_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return pollster_spread_histogram_from(_t(spark, data_dir, "polls"))


def active_national_pollsters(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_national_pollsters_from(*_pc(spark, data_dir))


def candidate_shares_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidate_shares_long_from(*_pc(spark, data_dir))


def national_spread_trend(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return national_spread_trend_from(*_pc(spark, data_dir), **settings)


def national_spread_trend_band(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return national_spread_trend_band_from(*_pc(spark, data_dir), **settings)


def candidate_share_trends(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return candidate_share_trends_from(*_pc(spark, data_dir), **settings)


def unit_poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_poll_coverage_from(*_pc(spark, data_dir), _t(spark, data_dir, "units"))


def pollster_house_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return pollster_house_effects_from(*_pc(spark, data_dir))


def pollster_house_effects_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return pollster_house_effects_overall_from(*_pc(spark, data_dir), _t(spark, data_dir, "pollsters"))


def state_win_probability_shared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """The win probability when all states of a trial share one polling error (sd 0.03)."""
    return win_probability_from(
        state_posteriors(spark, data_dir), _t(spark, data_dir, "contests"),
        shared_sd=SHARED_ERROR_SD,
    )
