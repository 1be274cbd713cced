"""Histograms, box-plot statistics, quantiles and one-sample t tests per group.

Only NULL-free values are summarised (callers filter first). Each operator
aggregates before any join, so a hot group is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkinfer.functions.stats import student_t_two_sided
from sparkinfer.operators.selection import quantiles_of_counts, value_counts
from sparkinfer.sources.tables import checkpoint_shared


def fixed_width_histogram(
    df: DataFrame, value: str, by: Sequence[str], width: float = 0.01
) -> DataFrame:
    """Counts in bins of ``width`` centred on multiples of ``width``.

    Bin b covers (b w - w/2, b w + w/2]: a value on an edge goes to the lower
    bin (a tolerance of 1e-8 bin widths absorbs decimal rounding). Every bin
    from a group's lowest to highest occupied one is returned, empty ones with
    count 0. Columns: ``*by, bin, center, count``.
    """
    w = F.lit(float(width))
    binned = df.select(
        *by, F.ceil((F.col(value) - w / F.lit(2.0)) / w - F.lit(1e-8)).cast("long").alias("bin")
    )
    counts = checkpoint_shared(binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count")))
    ranges = counts.groupBy(*by).agg(F.min("bin").alias("_lo"), F.max("bin").alias("_hi"))
    grid = ranges.select(*by, F.explode(F.sequence("_lo", "_hi")).alias("bin"))
    return (
        grid.join(counts, on=[*by, "bin"], how="left")
        .select(
            *by,
            "bin",
            (F.col("bin").cast("double") * w).alias("center"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def sturges_histogram(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Counts in about ceil(log2(n) + 1) bins with round edges, per group.

    The raw width (max - min)/k is written as c 10^e and rounded up to 1, 2, 5
    or 10 times 10^e (at c above 1.4, 2.8 and 7). Edges are the multiples of
    the width from floor(min/w) w to ceil(max/w) w; bins are closed on the
    right, a value within 1e-7 widths of an edge counts as on it, and a
    minimum on an edge goes to the bin above it. A constant group gives one bin [x, x]. Empty interior bins have
    count 0. Columns: ``*by, bin_lower, bin_upper, count``.
    """
    # Bins come from the per-value counts, which are read twice (for the
    # layout and for the counts), so they are reduced and checkpointed once.
    values = checkpoint_shared(df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c")))
    stats = values.groupBy(*by).agg(
        F.sum("_c").alias("_n"), F.min(value).alias("_lo"), F.max(value).alias("_hi")
    )
    k = F.ceil(F.log2(F.col("_n").cast("double")) + F.lit(1.0))
    raw = (F.col("_hi") - F.col("_lo")) / k
    e = F.floor(F.log10(raw))
    c = raw / F.pow(F.lit(10.0), e)
    step = (
        F.when(c <= 1.4, F.lit(1.0)).when(c <= 2.8, F.lit(2.0)).when(c <= 7.0, F.lit(5.0)).otherwise(F.lit(10.0))
    )
    tol = F.lit(1e-7)
    layout = (
        stats.withColumn("_const", F.col("_hi") == F.col("_lo"))
        .withColumn("_w", F.when(~F.col("_const"), step * F.pow(F.lit(10.0), e)))
        .withColumn("_first", F.floor(F.col("_lo") / F.col("_w")).cast("long"))
        .withColumn("_last", F.ceil(F.col("_hi") / F.col("_w")).cast("long"))
        .withColumn("_last", F.greatest(F.col("_last"), F.col("_first") + F.lit(1)))
    )
    layout_cols = layout.select(*by, "_const", "_w", "_first", "_last", "_lo")
    # Closed on the right; the minimum on an edge opens the bin above it.
    idx = F.when(
        F.col(value) == F.col("_lo"), F.floor(F.col("_lo") / F.col("_w") + tol)
    ).otherwise(F.ceil(F.col(value) / F.col("_w") - tol) - F.lit(1)).cast("long")
    binned = (
        values.join(layout_cols, on=list(by), how="inner")
        .select(
            *by,
            F.when(F.col("_const"), F.lit(0).cast("long"))
            .otherwise(F.least(F.greatest(idx, F.col("_first")), F.col("_last") - F.lit(1)))
            .alias("_bin"),
            "_c",
        )
    )
    counts = binned.groupBy(*by, "_bin").agg(F.sum("_c").alias("count"))
    grid = layout_cols.select(
        *by,
        "_const",
        "_w",
        "_lo",
        F.explode(
            F.when(F.col("_const"), F.array(F.lit(0).cast("long"))).otherwise(
                F.sequence(F.col("_first"), F.col("_last") - F.lit(1))
            )
        ).alias("_bin"),
    )
    return grid.join(counts, on=[*by, "_bin"], how="left").select(
        *by,
        F.when(F.col("_const"), F.col("_lo")).otherwise(F.col("_bin") * F.col("_w")).alias("bin_lower"),
        F.when(F.col("_const"), F.col("_lo"))
        .otherwise((F.col("_bin") + F.lit(1)) * F.col("_w"))
        .alias("bin_upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Box-plot statistics per group.

    Exact quartiles (linear interpolation at 1 + p(n-1)), outliers beyond 1.5 IQR from the box, whiskers at the
    furthest non-outlier values (never inside the box), and the mean.
    Columns: ``*by, n, mean_error, q1, median, q3, whisker_low, whisker_high,
    n_outliers`` (the mean keeps the name of the error it usually summarises).

    Everything follows from one count per distinct value, so ``df`` is read once and no
    task holds a whole group.
    """
    counts = value_counts(df, value, by)
    qs = quantiles_of_counts(counts, by, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fenced = counts.join(qs, on=list(by)).withColumn("_margin", F.lit(1.5) * (F.col("q3") - F.col("q1")))
    v = F.col("_v")
    outlier = (v < F.col("q1") - F.col("_margin")) | (v > F.col("q3") + F.col("_margin"))
    boxes = (
        fenced.filter(v.isNotNull())
        .groupBy(*by, "n", "q1", "median", "q3")
        .agg(
            (F.sum(v * F.col("_c")) / F.sum("_c")).alias("mean_error"),
            F.min(F.when(~outlier, v)).alias("_min_in"),
            F.max(F.when(~outlier, v)).alias("_max_in"),
            F.sum(F.when(outlier, F.col("_c")).otherwise(0)).alias("n_outliers"),
        )
    )
    return boxes.select(
        *by,
        "n",
        "mean_error",
        "q1",
        "median",
        "q3",
        F.least(F.coalesce(F.col("_min_in"), F.col("q1")), F.col("q1")).alias("whisker_low"),
        F.greatest(F.coalesce(F.col("_max_in"), F.col("q3")), F.col("q3")).alias("whisker_high"),
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )


def approx_quartiles(
    df: DataFrame, value: str, by: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Approximate q1, median and q3 per group from a mergeable quantile sketch.

    Each result is a value of the group whose rank is within n/accuracy of
    the exact one; memory per group is bounded by the accuracy, not by n.
    """
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        *by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def one_sample_t_test(
    df: DataFrame, value: str, by: Sequence[str], mu: float = 0.0, min_rows: int = 2
) -> DataFrame:
    """Two-sided one-sample t test of mean(value) = mu per group.

    Columns: ``*by, n, mean, sd, se, t, dof, p_value``; groups need
    ``min_rows`` rows and a zero se gives NULL ``t`` and ``p_value``.
    """
    agg = (
        df.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("sd"),
        )
        .filter(F.col("n") >= min_rows)
    )
    out = (
        agg.withColumn("se", F.col("sd") / F.sqrt(F.col("n").cast("double")))
        .withColumn("t", F.when(F.col("se") > 0, (F.col("mean") - F.lit(mu)) / F.col("se")))
        .withColumn("dof", (F.col("n") - F.lit(1)).cast("long"))
    )
    return out.withColumn("p_value", student_t_two_sided(F.col("t"), F.col("dof")))
