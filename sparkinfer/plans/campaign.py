"""Jobs that follow a campaign over time: daily forecasts, polls that don't overlap, and sources that copy others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkinfer.operators import estimate
from sparkinfer.operators.history import latest_disjoint, recent_totals_of_others, utc_day, with_validity
from sparkinfer.operators.relational import rows_at_group_max
from sparkinfer.plans.elections import (
    FINAL_WEEK_DAYS,
    GOOD_GRADES,
    SUMMER_DAYS,
    _good_grade,
    _national,
    _posterior_columns,
    current_polls,
    spread_col,
    with_contest,
)
from sparkinfer.sources.releases import current_valid_releases
from sparkinfer.sources.tables import read_table


def national_forecast_history_from(
    polls: DataFrame,
    contests: DataFrame,
    *,
    history_days: int = SUMMER_DAYS,
    days: int = FINAL_WEEK_DAYS,
    grades: Sequence[str] = GOOD_GRADES,
    prior_mean: float = 0.0,
    prior_sd: float = 0.035,
) -> DataFrame:
    """Per contest and day of the campaign, the national forecast from what was known that day.

    Covers the last ``history_days`` before the election. A day sees the releases published
    until its end in UTC, of each poll the highest version among them, and of those the good
    national polls that ended at most ``days`` before. Each source counts with its latest.
    Days without such polls are absent.

    Every release gets the span of days on which it is current and recent enough, usually
    about ``days`` long, and is repeated only for those. One scan therefore serves all days.
    """
    releases = with_validity(polls, "poll_id", "version", utc_day(F.col("published_at")))
    usable = (
        with_contest(releases, contests)
        .withColumn("spread", spread_col())
        .filter(_national() & _good_grade(grades) & F.col("spread").isNotNull())
    )
    first = F.greatest("known_from", F.date_sub("election_date", history_days))
    last = F.least(F.date_sub("known_until", 1), F.date_add("enddate", days), "election_date")
    by_day = (
        usable.withColumn("_first", first)
        .withColumn("_last", last)
        .filter(F.col("_first") <= F.col("_last"))
        .select("contest_id", "pollster", "enddate", "spread", F.explode(F.sequence("_first", "_last")).alias("day"))
    )
    latest = rows_at_group_max(by_day, ["contest_id", "day", "pollster"], "enddate")
    pooled = estimate.pooled_estimate(latest, "spread", ["contest_id", "day"])
    return _posterior_columns(pooled, "avg", "se", prior_mean, prior_sd).select(
        "contest_id", "day", "n", "avg", "se", "posterior_mean", "posterior_se", "p_lead"
    )


def non_overlapping_polls_from(polls: DataFrame) -> DataFrame:
    """Every poll of a source, contest and state, marked ``kept`` if it overlaps no newer kept one.

    Tracking polls report overlapping field periods, so the same interviews would count
    several times. From the latest poll back, one is kept if it shares no field day with a
    poll kept before. Polls without a state or with reversed dates are left out.
    """
    series = ["contest_id", "state", "pollster_id"]
    current = current_polls(polls).select("poll_id", *series, "startdate", "enddate").filter(
        F.col("state").isNotNull() & (F.col("startdate") <= F.col("enddate"))
    )
    kept = latest_disjoint(current, series, "startdate", "enddate", "poll_id").withColumn("_kept", F.lit(True))
    return current.join(kept, on="poll_id", how="left").select(
        "poll_id", *series, "startdate", "enddate", F.col("_kept").isNotNull().alias("kept")
    )


def pollster_herding_from(polls: DataFrame, *, days: int = FINAL_WEEK_DAYS, min_polls: int = 2) -> DataFrame:
    """Per source, whether its polls keep closer to others' recent polls than sampling error allows.

    A poll's deviation is its spread minus the mean of other sources' polls of the same contest and state
    that ended in the ``days`` before. Honest samples deviate at least by their sampling error, so a
    ``ratio`` of the observed to the expected sd clearly below 1 is a sign of adjusted or withheld results. Sources with
    ``min_polls`` such polls are listed.
    """
    place = ["contest_id", "state"]
    current = current_valid_releases(polls).select(*place, "pollster_id", "enddate", "spread", "samplesize")
    current = current.withColumn("v", (F.lit(1.0) - F.col("spread") * F.col("spread")) / F.col("samplesize"))
    others = recent_totals_of_others(current, place, "pollster_id", "enddate", days, ["spread", "v"])
    n = F.col("others")
    others = others.select(
        *place, "pollster_id", "enddate", (F.col("spread") / n).alias("_mean"), (F.greatest("v", F.lit(0.0)) / (n * n)).alias("_v")
    )
    scored = current.join(others, on=[*place, "pollster_id", "enddate"]).select(
        "pollster_id", (F.col("spread") - F.col("_mean")).alias("deviation"), (F.col("v") + F.col("_v")).alias("variance")
    )
    sources = scored.groupBy("pollster_id").agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.avg("deviation").alias("mean_deviation"),
        F.stddev_samp("deviation").alias("observed_sd"),
        F.sqrt(F.avg("variance")).alias("expected_sd"),
    )
    return sources.filter(F.col("n_polls") >= min_polls).withColumn(
        "ratio", F.try_divide(F.col("observed_sd"), F.col("expected_sd"))
    )


def national_forecast_history(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return national_forecast_history_from(
        read_table(spark, data_dir, "polls"), read_table(spark, data_dir, "contests"), **settings
    )


def non_overlapping_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return non_overlapping_polls_from(read_table(spark, data_dir, "polls"))


def pollster_herding(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return pollster_herding_from(read_table(spark, data_dir, "polls"), **settings)
