"""Declared schemas of the input tables and a strict Parquet reader.

Reading with a declared schema keeps types stable across files and fails fast
when a feed drops a column, instead of silently producing NULLs downstream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POLLS_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("contest_id", T.LongType()),
        T.StructField("pollster_id", T.LongType()),
        T.StructField("pollster", T.StringType()),
        T.StructField("grade", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("startdate", T.DateType()),
        T.StructField("enddate", T.DateType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("population", T.StringType()),
        T.StructField("samplesize", T.LongType()),
        T.StructField("share_a", T.DoubleType()),
        T.StructField("share_b", T.DoubleType()),
        T.StructField("share_c", T.DoubleType()),
        T.StructField("adj_a", T.DoubleType()),
        T.StructField("adj_b", T.DoubleType()),
        T.StructField("url", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

CONTESTS_SCHEMA = T.StructType(
    [
        T.StructField("contest_id", T.LongType()),
        T.StructField("cycle", T.IntegerType()),
        T.StructField("office", T.StringType()),
        T.StructField("election_date", T.DateType()),
        T.StructField("candidate_a", T.StringType()),
        T.StructField("candidate_b", T.StringType()),
        T.StructField("votes_to_win", T.LongType()),
    ]
)

OUTCOMES_SCHEMA = T.StructType(
    [
        T.StructField("contest_id", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("weight", T.LongType()),
        T.StructField("votes_a", T.LongType()),
        T.StructField("votes_b", T.LongType()),
        T.StructField("votes_other", T.LongType()),
        T.StructField("actual_a", T.DoubleType()),
        T.StructField("actual_b", T.DoubleType()),
        T.StructField("certified_at", T.TimestampType()),
    ]
)

POLLSTERS_SCHEMA = T.StructType(
    [
        T.StructField("pollster_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("grade", T.StringType()),
        T.StructField("method", T.StringType()),
    ]
)

UNITS_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("parent_state", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

FUNDING_ROUNDS_SCHEMA = T.StructType(
    [
        T.StructField("round_id", T.LongType()),
        T.StructField("funder", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("discipline", T.StringType()),
        T.StructField("applications_total", T.LongType()),
        T.StructField("applications_a", T.LongType()),
        T.StructField("applications_b", T.LongType()),
        T.StructField("awards_total", T.LongType()),
        T.StructField("awards_a", T.LongType()),
        T.StructField("awards_b", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "polls": POLLS_SCHEMA,
    "contests": CONTESTS_SCHEMA,
    "outcomes": OUTCOMES_SCHEMA,
    "pollsters": POLLSTERS_SCHEMA,
    "units": UNITS_SCHEMA,
    "funding_rounds": FUNDING_ROUNDS_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, source: str) -> None:
    """Raise SchemaMismatch if ``actual`` lacks a declared column or changes its type."""
    have = {f.name: f.dataType for f in actual.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise SchemaMismatch(f"{source}: missing columns {missing}")
    wrong = [
        f"{f.name}: {have[f.name].simpleString()} (declared {f.dataType.simpleString()})"
        for f in declared.fields
        if have[f.name] != f.dataType
    ]
    if wrong:
        raise SchemaMismatch(f"{source}: columns of another type {wrong}")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    The file footer is checked against the declaration first (a metadata-only
    read), so a missing or retyped column fails here rather than reading as
    NULL. Column pruning and filter pushdown still reach the scan.
    """
    path = table_path(base_dir, name)
    declared = SCHEMAS[name]
    check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def workspace(spark: SparkSession) -> str:
    """The shared folder where jobs keep their tables and checkpoints.

    It is the session's ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh folder of its own; a cluster session
    must name a shared folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    import tempfile

    path = tempfile.mkdtemp(prefix="sparkinfer-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has the shared folder to write to."""
    base = workspace(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the workspace."""
    return f"{workspace(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def checkpoint_shared(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read back.

    For a reduced table that a plan uses more than once (per-value counts,
    per-series points): its inputs are read once instead of once per use,
    and the lineage is cut, so a lost executor recomputes nothing upstream.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
