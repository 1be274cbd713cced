"""Feed ingestion and feed-quality jobs.

The ingestion jobs publish tables: each run writes into its own folder under
the session's workspace (``spark.checkpoint.dir``) and returns the published
table read back from storage. The quality jobs report on the raw feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkinfer.operators.relational import bounded_broadcast, trim_fold
from sparkinfer.plans import elections
from sparkinfer.sources import releases
from sparkinfer.sources.batches import read_bucketed, write_bucketed
from sparkinfer.sources.tables import read_table, run_folder

MAX_BROADCAST_ROWS = elections.MAX_BROADCAST_ROWS


def ingest_poll_releases_into(spark: SparkSession, polls: DataFrame, out_dir: str) -> DataFrame:
    """Publish ``out_dir/current`` (bucketed by contest id) and ``out_dir/quarantine``."""
    return releases.publish_current_polls(
        spark, polls, f"{out_dir}/current", f"{out_dir}/quarantine"
    )


def ingest_poll_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw poll feed with its declared schema and publish the current releases."""
    polls = read_table(spark, data_dir, "polls")
    return ingest_poll_releases_into(spark, polls, run_folder(spark, "ingest_poll_releases"))


def current_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest certification of every contest and state."""
    out = run_folder(spark, "current_outcomes")
    return releases.publish_current_outcomes(
        spark, read_table(spark, data_dir, "outcomes"), f"{out}/current"
    )


def validate_funding_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check grant rounds, write clean and quarantined rounds, return every round's verdict."""
    out = run_folder(spark, "validate_funding_rounds")
    return releases.publish_funding_rounds(
        spark, read_table(spark, data_dir, "funding_rounds"), f"{out}/clean", f"{out}/quarantine"
    )


def poll_backtest_into(spark: SparkSession, scored: DataFrame, out_dir: str) -> DataFrame:
    """Write per-poll errors (bucketed by contest id), then per-contest coverage from them.

    The per-contest table is aggregated from the written side table, so the
    join of polls and outcomes runs once.
    """
    errors_path = f"{out_dir}/poll_errors"
    rows = scored.select(*elections.POLL_ERROR_COLUMNS, "enddate", "pollster_id")
    write_bucketed(rows, errors_path, "contest_id")
    errors = read_bucketed(spark, [errors_path], rows.schema)
    summary = elections.poll_backtest_from(errors)
    summary_path = f"{out_dir}/coverage"
    summary.write.mode("overwrite").parquet(summary_path)
    return spark.read.schema(summary.schema).parquet(summary_path).select(
        "contest_id", "n_polls", "n_missing", "coverage", "sign_hit_rate", "median_error"
    )


def poll_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score final-week state polls against certified results and publish coverage."""
    return poll_backtest_into(
        spark, elections.scored_polls(spark, data_dir), run_folder(spark, "poll_backtest")
    )


# --------------------------------------------------------------------------
# Feed quality


def normalize_pollster_names_from(polls: DataFrame, pollsters: DataFrame) -> DataFrame:
    """Reported source names that differ from the canonical name, with their row counts.

    Names are counted per (pollster_id, reported) before the join, so the
    join sees one row per variant rather than one per poll.
    """
    variants = polls.groupBy("pollster_id", F.col("pollster").alias("reported")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    canon = bounded_broadcast(
        pollsters.select("pollster_id", F.col("name").alias("canonical")), MAX_BROADCAST_ROWS
    )
    joined = variants.join(canon, on="pollster_id", how="left").filter(
        ~F.col("reported").eqNullSafe(F.col("canonical"))
    )
    folded = F.when(
        F.col("canonical").isNotNull(),
        trim_fold(F.col("reported")) == trim_fold(F.col("canonical")),
    )
    return joined.select(
        "pollster_id", "reported", "canonical", "n_rows", folded.alias("same_when_folded")
    )


def poll_validation_summary_from(polls: DataFrame) -> DataFrame:
    """Per contest: rows, exact repeats, revisions and rows breaking each validation rule.

    Copies share (poll_id, version), so the rows are first counted per
    (contest_id, poll_id, version): distinct rows need no distinct
    aggregation and the skewed contest is combined map-side.
    """
    rules = releases.release_rules()
    flags = {
        "n_null_state": rules[releases.RULE_NULL_STATE],
        "n_null_share": rules[releases.RULE_NULL_SHARE],
        "n_bad_samplesize": rules[releases.RULE_BAD_SAMPLESIZE],
        "n_bad_dates": rules[releases.RULE_BAD_DATES],
        "n_bad_shares": rules[releases.RULE_SHARE_RANGE] | rules[releases.RULE_SHARE_SUM],
    }
    per_release = polls.groupBy("contest_id", "poll_id", "version").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(c, F.lit(1))).alias(n) for n, c in flags.items()],
    )
    return per_release.groupBy("contest_id").agg(
        F.sum("_rows").alias("n_rows"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("n_exact_repeats"),
        F.sum(F.when(F.col("version") > 1, F.col("_rows")).otherwise(F.lit(0))).alias("n_revisions"),
        *[F.sum(n).alias(n) for n in flags],
    )


def poll_revision_changes_from(polls: DataFrame) -> DataFrame:
    """For every poll with more than one version: the change from first to latest release.

    All steps are keyed by poll_id, so one hash exchange on poll_id serves them. Polls with a
    single row leave first, so that the hash maps of the aggregates hold only polls that may be revised
    (copies collapse in the first level).
    """
    cols = ["contest_id", "share_a", "share_b", "samplesize", "published_at"]
    releases_ = polls.select("poll_id", "version", *cols).repartition("poll_id")
    rows_of_poll = F.count(F.lit(1)).over(Window.partitionBy("poll_id"))
    repeated = releases_.withColumn("_rows", rows_of_poll).filter(F.col("_rows") > 1)
    one_per_version = repeated.groupBy("poll_id", "version").agg(
        *[F.first(c).alias(c) for c in cols]
    )
    spread = F.col("share_a") / F.lit(100.0) - F.col("share_b") / F.lit(100.0)
    per_poll = one_per_version.withColumn("_spread", spread).groupBy("poll_id").agg(
        F.min_by("contest_id", "version").alias("contest_id"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("version").alias("first_version"),
        F.max("version").alias("latest_version"),
        F.min_by("_spread", "version").alias("spread_first"),
        F.max_by("_spread", "version").alias("spread_latest"),
        F.min_by("samplesize", "version").alias("samplesize_first"),
        F.max_by("samplesize", "version").alias("samplesize_latest"),
        F.min_by("published_at", "version").alias("_pub_first"),
        F.max_by("published_at", "version").alias("_pub_latest"),
    ).filter(F.col("n_versions") > 1)
    micros_per_day = F.lit(86_400_000_000)
    days = F.floor(
        (F.unix_micros(F.col("_pub_latest")) - F.unix_micros(F.col("_pub_first"))) / micros_per_day
    ).cast("long")
    return per_poll.select(
        "poll_id", "contest_id", "n_versions", "first_version", "latest_version",
        "spread_first", "spread_latest",
        (F.col("spread_latest") - F.col("spread_first")).alias("spread_change"),
        "samplesize_first", "samplesize_latest", days.alias("days_to_revise"),
    )


def normalize_pollster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_pollster_names_from(
        read_table(spark, data_dir, "polls"), read_table(spark, data_dir, "pollsters")
    )


def poll_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_validation_summary_from(read_table(spark, data_dir, "polls"))


def poll_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_revision_changes_from(read_table(spark, data_dir, "polls"))
