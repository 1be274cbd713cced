"""Jobs that learn from past polling errors: house bias, shared error and forecast settings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkinfer.operators import estimate
from sparkinfer.operators.history import totals_before, utc_day
from sparkinfer.operators.relational import fill_with_group_median, rank_within, share
from sparkinfer.operators.variance import nested_variance, pairwise_correlation
from sparkinfer.plans.elections import (
    FINAL_WEEK_DAYS,
    MIN_SCORED,
    SUMMER_DAYS,
    _current_with_contest,
    _final_week,
    _good_grade,
    current_outcome_rows,
    scorable,
    scored_polls,
    state_level,
    with_contest,
)
from sparkinfer.sources.tables import checkpoint_shared, read_table

# Settings that are compared by default.
PRIOR_SDS = (0.02, 0.035)
BIAS_SDS = (0.0, 0.025, 0.03)
WINDOWS = (FINAL_WEEK_DAYS, SUMMER_DAYS)


def house_corrected_state_averages_from(
    polls: DataFrame, contests: DataFrame, outcomes: DataFrame, *, min_polls: int = MIN_SCORED
) -> DataFrame:
    """Per contest and state, the poll average before and after removing each source's known bias.

    A source's bias in a contest is its mean error over its polls in other contests, as far as
    their results were certified before the contest's election date. It is known from
    ``min_polls`` such polls on; polls of other sources stay as they are. ``actual_spread`` is
    the certified result, if there is one.

    The polls are read once and reduced to sums per contest, state and source, from which both
    the averages and the errors follow. Earlier errors come from running totals by day.
    """
    average, score = state_level() & _good_grade(), scorable()
    per_source = checkpoint_shared(
        _current_with_contest(polls, contests)
        .filter(_final_week() & (average | score))
        .groupBy("contest_id", "election_date", "state", "pollster_id")
        .agg(
            F.count_if(average).alias("n"),
            F.sum(F.when(average, F.col("spread"))).alias("spreads"),
            F.count_if(score).alias("n_scored"),
            F.sum(F.when(score, F.col("spread"))).alias("scored"),
        )
    )
    results = current_outcome_rows(outcomes).select(
        "contest_id", "state", "actual_spread", utc_day(F.col("certified_at")).alias("day")
    )
    errors = (
        per_source.filter("n_scored > 0")
        .join(results.filter(F.col("actual_spread").isNotNull()), on=["contest_id", "state"])
        .withColumn("errors", F.col("scored") - F.col("n_scored") * F.col("actual_spread"))
    )
    used = per_source.filter("n > 0")
    contests_of_source = used.select("pollster_id", "contest_id", F.col("election_date").alias("day")).distinct()
    before = totals_before(errors, contests_of_source, "pollster_id", "day", ["n_scored", "errors"])
    own = (
        errors.filter(F.col("day") < F.col("election_date"))
        .groupBy("pollster_id", "contest_id")
        .agg(F.sum("n_scored").alias("_own_n"), F.sum("errors").alias("_own_errors"))
    )
    n_known = F.col("n_scored") - F.coalesce("_own_n", F.lit(0))
    bias = (
        contests_of_source.join(before, on=["pollster_id", "day"])
        .join(own, on=["pollster_id", "contest_id"], how="left")
        .filter(n_known >= min_polls)
        .select(
            "pollster_id", "contest_id",
            ((F.col("errors") - F.coalesce("_own_errors", F.lit(0.0))) / n_known).alias("bias"),
        )
    )
    n = F.sum("n")
    averages = used.join(bias, on=["pollster_id", "contest_id"], how="left").groupBy("contest_id", "state").agg(
        n.alias("n"),
        F.sum(F.when(F.col("bias").isNotNull(), F.col("n")).otherwise(0)).alias("n_corrected"),
        (F.sum("spreads") / n).alias("avg"),
        (F.sum(F.col("spreads") - F.col("n") * F.coalesce("bias", F.lit(0.0))) / n).alias("corrected_avg"),
    )
    return averages.join(results.drop("day"), on=["contest_id", "state"], how="left").select(
        "contest_id", "state", "n", "n_corrected", "avg", "corrected_avg", "actual_spread"
    )


def polling_error_components_from(scored: DataFrame, contests: DataFrame) -> DataFrame:
    """Per office, how much polling error a whole contest shares, a state shares and each poll adds.

    The three are given as standard deviations of independent parts; a negative variance
    estimate counts as 0.
    """
    errors = with_contest(scored.select("contest_id", "state", "error"), contests, "office")
    parts = nested_variance(errors, "error", "office", "contest_id", "state")

    def sd(variance: str) -> Column:
        return F.when(F.col(variance).isNotNull(), F.sqrt(F.greatest(F.col(variance), F.lit(0.0))))

    return parts.select(
        "office",
        F.col("n_rows").alias("n_polls"),
        F.col("n_inner").alias("n_pairs"),
        F.col("n_outer").alias("n_contests"),
        F.col("mean").alias("mean_error"),
        sd("v_row").alias("sd_poll"),
        sd("v_inner").alias("sd_state"),
        sd("v_outer").alias("sd_contest"),
    )


def state_error_correlations_from(scored: DataFrame) -> DataFrame:
    """For every two states polled in two or more common contests, the correlation of their errors.

    A state's error in a contest is the mean over its polls, so each contest counts once.
    """
    state_errors = scored.groupBy("contest_id", "state").agg(F.avg("error").alias("error"))
    pairs = pairwise_correlation(state_errors, "error", "state", "contest_id")
    return pairs.select(
        F.col("unit_1").alias("state_1"),
        F.col("unit_2").alias("state_2"),
        F.col("n_common").alias("n_contests"),
        F.col("mean_1").alias("mean_error_1"),
        F.col("mean_2").alias("mean_error_2"),
        "correlation",
    )


def backtest_forecast_settings_from(
    polls: DataFrame,
    contests: DataFrame,
    outcomes: DataFrame,
    *,
    prior_sds: Sequence[float] = PRIOR_SDS,
    bias_sds: Sequence[float] = BIAS_SDS,
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Brier score and interval coverage of the state forecast under every combination of settings.

    The settings are the prior's sd (``tau``), the sd of a bias common to all polls, the days
    before the election from which polls count, and whether weakly graded sources are left out.
    All are scored on the same (contest, state) pairs: those with a forecast under every
    setting and a decided result. Rank 1 has the lowest Brier score.

    The polls are read once: each (contest, state) keeps one set of sums per choice of polls.
    """
    choices = [(days, good) for days in windows for good in (False, True)]
    spreads = [
        F.when(_final_week(days) & (_good_grade() if good else F.lit(True)), F.col("spread")) for days, good in choices
    ]
    estimates = (
        _current_with_contest(polls, contests)
        .filter(state_level() & _final_week(max(windows)))
        .groupBy("contest_id", "state")
        .agg(
            *[F.count(s).alias(f"n{i}") for i, s in enumerate(spreads)],
            *[F.avg(s).alias(f"avg{i}") for i, s in enumerate(spreads)],
            *[F.stddev_samp(s).alias(f"sd{i}") for i, s in enumerate(spreads)],
        )
    )
    for i in range(len(choices)):
        estimates = fill_with_group_median(estimates, f"sd{i}", "contest_id", f"filled{i}")
    results = current_outcome_rows(outcomes).filter(F.col("actual_a") != F.col("actual_b")).select(
        "contest_id", "state", "actual_spread", (F.col("actual_a") > F.col("actual_b")).cast("double").alias("won")
    )
    complete = estimates.dropna(subset=[f"{c}{i}" for c in ("avg", "filled") for i in range(len(choices))])
    settings = [
        F.struct(
            F.lit(float(tau)).alias("tau"),
            F.lit(float(bias)).alias("bias_sd"),
            F.lit(days).alias("days"),
            F.lit(good).alias("good_only"),
            F.col(f"avg{i}").alias("avg"),
            F.sqrt(F.col(f"filled{i}") * F.col(f"filled{i}") / F.col(f"n{i}") + F.lit(float(bias * bias))).alias("sigma"),
        )
        for tau, bias, (i, (days, good)) in product(prior_sds, bias_sds, enumerate(choices))
    ]
    cases = complete.join(results, on=["contest_id", "state"]).select("actual_spread", "won", F.inline(F.array(*settings)))
    keys = ["tau", "bias_sd", "days", "good_only"]
    posterior = estimate.normal_posterior(cases, "avg", "sigma", tau=F.col("tau"))
    forecast = estimate.with_probability_above(posterior, "p_carry")
    miss = F.col("p_carry") - F.col("won")
    inside = F.abs(F.col("actual_spread") - F.col("posterior_mean")) <= F.lit(1.96) * F.col("posterior_se")
    scores = forecast.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg(miss * miss).alias("brier"), share(inside).alias("coverage")
    )
    # Settings keep their row when no case can be scored.
    grid = [(float(tau), float(bias), days, good) for tau, bias, (days, good) in product(prior_sds, bias_sds, choices)]
    every = polls.sparkSession.createDataFrame(grid, "tau double, bias_sd double, days int, good_only boolean")
    scores = every.join(scores, on=keys, how="left").withColumn("n_scored", F.coalesce("n_scored", F.lit(0)))
    return rank_within(scores, [], [F.col(c).asc_nulls_last() for c in ("brier", *keys)], "rank").select(
        *keys, "n_scored", "brier", "coverage", "rank"
    )


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def house_corrected_state_averages(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return house_corrected_state_averages_from(*_tables(spark, data_dir, "polls", "contests", "outcomes"), **settings)


def polling_error_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return polling_error_components_from(scored_polls(spark, data_dir), read_table(spark, data_dir, "contests"))


def state_error_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_error_correlations_from(scored_polls(spark, data_dir))


def backtest_forecast_settings(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return backtest_forecast_settings_from(*_tables(spark, data_dir, "polls", "contests", "outcomes"), **settings)
