"""Jobs on what the state forecasts are worth: their calibration, decisive states and results night."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkinfer.operators.relational import bounded_broadcast, share
from sparkinfer.operators.totals import replay_results, with_pivot_chances
from sparkinfer.plans.elections import (
    MAX_BROADCAST_ROWS,
    UNPOLLED_OFFSET,
    current_outcome_rows,
    state_estimates_table,
    state_posteriors,
    state_posteriors_from,
    state_posteriors_with_bias_from,
)
from sparkinfer.sources.tables import checkpoint_shared, read_table


def forecast_calibration_from(estimates: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How often candidate a won the states that were given a certain chance, over all contests.

    Chances are rounded to tenths (``bin`` 0 to 10). ``mean_p`` and ``share_won`` are close in every bin
    of a calibrated forecast; if ``share_won`` lies nearer to one half, the forecast is overconfident. Both the
    plain forecast and the one ``with_bias`` are scored, on the same decided states.
    """
    estimates = checkpoint_shared(estimates)
    models = {False: state_posteriors_from(estimates), True: state_posteriors_with_bias_from(estimates)}
    plain, biased = (
        post.select(F.lit(with_bias).alias("with_bias"), "contest_id", "state", "p_carry")
        for with_bias, post in models.items()
    )
    decided = current_outcome_rows(outcomes).filter(F.col("actual_a") != F.col("actual_b"))
    won = decided.select("contest_id", "state", (F.col("actual_a") > F.col("actual_b")).alias("won"))
    chances = plain.unionByName(biased).filter(F.col("p_carry").isNotNull())
    return (
        chances.join(won, on=["contest_id", "state"])
        .groupBy("with_bias", F.floor(F.col("p_carry") * 10 + F.lit(0.5)).cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("p_carry").alias("mean_p"), share(F.col("won")).alias("share_won"))
    )


def decisive_states_from(posteriors: DataFrame, contests: DataFrame, *, offset: int = UNPOLLED_OFFSET) -> DataFrame:
    """Per contest and state, candidate a's chance to win with the state and without it.

    ``decisive``, the difference, is the chance that the other states leave the contest to this one.
    States are independent, and ``offset`` is the weight a has from units never polled. The chances are
    exact, so even rare pivots are seen.
    """
    line = contests.select("contest_id", (F.col("votes_to_win") - 1 - offset).alias("line"))
    usable = posteriors.filter(F.col("p_carry").isNotNull() & F.col("weight").isNotNull())
    units = usable.join(bounded_broadcast(line, MAX_BROADCAST_ROWS), on="contest_id")
    return with_pivot_chances(units, "contest_id", "state", "weight", "p_carry", "line").select(
        "contest_id", "state", "weight", "p_carry",
        F.col("if_added").alias("win_if_carried"),
        F.col("if_not").alias("win_if_lost"),
        (F.col("if_added") - F.col("if_not")).alias("decisive"),
    )


def results_night_forecast_from(posteriors: DataFrame, contests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per contest and moment of a certification, the chance that candidate a wins from there.

    A certified state counts for its winner, by the latest certification so far. Every other
    state is open, with its forecast chance or an even one if it has no forecast. The chance is exact, and 0 or 1 once
    all states are certified.
    """
    weights = current_outcome_rows(outcomes).select("contest_id", "state", "weight")
    chances = posteriors.select("contest_id", "state", "p_carry")
    states = weights.join(chances, on=["contest_id", "state"], how="left")
    line = contests.select("contest_id", (F.col("votes_to_win") - 1).alias("line"))
    results = (
        outcomes.select("contest_id", "state", "certified_at", (F.col("actual_a") > F.col("actual_b")).alias("adds"))
        .distinct()
        .join(states, on=["contest_id", "state"])
        .join(bounded_broadcast(line, MAX_BROADCAST_ROWS), on="contest_id")
    )
    replayed = replay_results(
        results.select(
            F.col("contest_id").alias("group"), F.unix_micros("certified_at").alias("moment"), F.col("state").alias("unit"),
            F.coalesce("adds", F.lit(False)).alias("adds"), "weight", F.coalesce("p_carry", F.lit(0.5)).alias("p"), "line",
        )
    )
    return replayed.select(
        F.col("group").alias("contest_id"),
        F.timestamp_micros("moment").alias("certified_at"),
        F.col("n_known").alias("n_decided"),
        F.col("total").alias("weight_a"),
        F.col("chance").alias("win_probability"),
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_calibration_from(state_estimates_table(spark, data_dir), read_table(spark, data_dir, "outcomes"))


def decisive_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisive_states_from(state_posteriors(spark, data_dir), read_table(spark, data_dir, "contests"))


def results_night_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return results_night_forecast_from(
        state_posteriors(spark, data_dir), read_table(spark, data_dir, "contests"), read_table(spark, data_dir, "outcomes")
    )
