"""Reading the corpus tables and keeping intermediate tables in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkinfer.sources.tables import run_folder, table_path


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet``: documents, labels or pages."""
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    For a table that later steps use more than once: its input is read and
    computed once, and a lost executor recomputes nothing before it.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
