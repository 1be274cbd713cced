"""Learning how final-week state polls map to certified state results.

A poll average is a biased and noisy reading of the result: sources may lean
one way in a cycle, and adjusted shares may correct part of that. This job
learns, from contests already decided, a linear map from each state's
final-week poll summary to its certified spread, and applies it to every
contest using only contests whose election date is strictly earlier. Each
contest is therefore predicted out of sample, and the errors beside the raw
poll average's errors show whether the learned correction helps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkinfer.operators import estimate
from sparkinfer.operators.regression import rolling_origin_predict
from sparkinfer.plans.elections import (
    DISTRICT_MARK,
    NATIONAL,
    _current_with_contest,
    _final_week,
    _good_grade,
    current_outcome_rows,
)
from sparkinfer.sources.tables import ensure_checkpoint_dir, read_table

FEATURES = ("poll_avg", "adj_avg")
# Smallest number of earlier (contest, state) rows a model is fitted on.
MIN_TRAIN_ROWS = 20
RIDGE = 1e-4


def state_poll_features_from(
    polls: DataFrame, contests: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Per contest and state: final-week good state-poll summary and the certified spread.

    ``poll_avg`` is the mean raw spread, ``adj_avg`` the mean spread of the
    sources' adjusted shares where they exist (the raw mean otherwise);
    ``actual_spread`` is NULL for states without a current outcome.
    """
    base = _current_with_contest(polls, contests).filter(
        F.col("spread").isNotNull()
        & (F.col("state") != F.lit(NATIONAL))
        & ~F.col("state").contains(DISTRICT_MARK)
        & _good_grade()
        & _final_week()
    )
    adj = estimate.spread(F.col("adj_a"), F.col("adj_b"))
    per_state = base.groupBy("contest_id", "election_date", "state").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("spread").alias("poll_avg"),
        F.avg(adj).alias("_adj"),
    )
    actual = current_outcome_rows(outcomes).select("contest_id", "state", "actual_spread")
    return per_state.withColumn("adj_avg", F.coalesce("_adj", "poll_avg")).drop("_adj").join(
        actual, on=["contest_id", "state"], how="left"
    )


def learned_state_outcome_forecast_from(
    polls: DataFrame, contests: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Every contest's state spreads predicted by a model of earlier contests only.

    Columns: contest_id, election_date, state, n (polls), poll_avg, adj_avg,
    n_train (earlier rows the model saw), predicted_spread, actual_spread,
    error = predicted - actual and poll_error = poll_avg - actual.
    ``predicted_spread`` is NULL until ``MIN_TRAIN_ROWS`` earlier rows exist.
    """
    ensure_checkpoint_dir(polls.sparkSession)
    # The features feed both the model statistics and the rows predicted;
    # checkpointing them (one row per contest and state, far fewer than the
    # polls) reads the polls once and cuts the lineage.
    rows = state_poll_features_from(polls, contests, outcomes).checkpoint()
    predicted = rolling_origin_predict(
        rows, "election_date", FEATURES, "actual_spread", out="predicted_spread",
        ridge=RIDGE, min_train=MIN_TRAIN_ROWS,
    )
    return predicted.select(
        "contest_id",
        "election_date",
        "state",
        "n",
        "poll_avg",
        "adj_avg",
        F.col("n_train").cast("long").alias("n_train"),
        "predicted_spread",
        "actual_spread",
        (F.col("predicted_spread") - F.col("actual_spread")).alias("error"),
        (F.col("poll_avg") - F.col("actual_spread")).alias("poll_error"),
    )


def learned_state_outcome_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return learned_state_outcome_forecast_from(
        read_table(spark, data_dir, "polls"),
        read_table(spark, data_dir, "contests"),
        read_table(spark, data_dir, "outcomes"),
    )
