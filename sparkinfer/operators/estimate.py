"""Pooling, normal-normal shrinkage and sampling-error operators.

All of them work for any number of groups at once: ``by`` names the grouping
columns and an empty ``by`` gives a single answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkinfer.functions.stats import normal_upper_tail
from sparkinfer.sources.tables import checkpoint_shared


def spread(a: Column, b: Column) -> Column:
    """Difference of two percentages as a fraction: a/100 - b/100 (NULL if either is NULL)."""
    return a / F.lit(100.0) - b / F.lit(100.0)


def pooled_estimate(
    df: DataFrame, value: str, by: Sequence[str], z: float = 1.96
) -> DataFrame:
    """Unweighted mean of ``value`` per group with its standard error and interval.

    Columns: ``n`` rows, ``avg``, ``se`` = sample sd / sqrt(n) (NULL for one
    row), ``lower`` and ``upper`` = avg -/+ z se.
    """
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(value).alias("avg"),
        F.stddev_samp(value).alias("_sd"),
    )
    return (
        agg.withColumn("se", F.col("_sd") / F.sqrt(F.col("n").cast("double")))
        .withColumn("lower", F.col("avg") - F.lit(z) * F.col("se"))
        .withColumn("upper", F.col("avg") + F.lit(z) * F.col("se"))
        .drop("_sd")
    )


def normal_posterior(
    df: DataFrame,
    estimate: str,
    sigma: str,
    mu: float = 0.0,
    tau: float | Column = 0.035,
    shrink_scale: str | None = None,
) -> DataFrame:
    """Normal prior N(mu, tau^2) updated with an estimate of standard error ``sigma``.

    Adds ``b`` = sigma^2 / (s^2 + tau^2), where s is ``shrink_scale`` if
    given and ``sigma`` otherwise, ``posterior_mean`` = b mu + (1 - b) estimate
    and ``posterior_se`` = sqrt(1 / (1/sigma^2 + 1/tau^2)), which is 0 at
    sigma = 0. A NULL sigma gives NULL results. ``tau`` may be a column, for a prior that
    differs by row.
    """
    s = F.col(sigma)
    scale = F.col(shrink_scale) if shrink_scale else s
    tau2 = F.lit(tau * tau)  # a column stays as it is
    return (
        df.withColumn("b", (s * s) / (scale * scale + tau2))
        .withColumn(
            "posterior_mean",
            F.col("b") * F.lit(mu) + (F.lit(1.0) - F.col("b")) * F.col(estimate),
        )
        .withColumn(
            "posterior_se",
            F.when(s * s == 0, F.lit(0.0)).otherwise(
                F.sqrt(F.lit(1.0) / (F.lit(1.0) / (s * s) + F.lit(1.0) / tau2))
            ),
        )
    )


def credible_interval(
    df: DataFrame, mean: str = "posterior_mean", se: str = "posterior_se", z: float = 1.96,
    lower: str = "credible_lower", upper: str = "credible_upper",
) -> DataFrame:
    """``mean`` -/+ z ``se``."""
    return df.withColumn(lower, F.col(mean) - F.lit(z) * F.col(se)).withColumn(
        upper, F.col(mean) + F.lit(z) * F.col(se)
    )


def with_probability_above(
    df: DataFrame, name: str, mean: str = "posterior_mean", se: str = "posterior_se",
    threshold: float = 0.0,
) -> DataFrame:
    """Add ``name`` = P(normal(mean, se) > threshold); a point mass at se = 0.

    The standardised value and its tail are separate projections, so the long
    tail formula refers to one column instead of repeating the whole
    expression (which would overflow the generated code of an aggregate).
    """
    m, s = F.col(mean), F.col(se)
    t = F.lit(float(threshold))
    return (
        df.withColumn("_z", (t - m) / F.when(s > 0, s))
        .withColumn("_tail", normal_upper_tail(F.col("_z")))
        .withColumn(
            name,
            F.when(m.isNull() | s.isNull(), F.lit(None).cast("double"))
            .when(s == 0, F.when(m > t, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.col("_tail")),
        )
        .drop("_z", "_tail")
    )


def spread_sampling_se(spread_col: Column, size: Column) -> Column:
    """Standard error of a two-way spread estimated from ``size`` respondents.

    With p = (spread + 1)/2 it is 2 sqrt(p(1-p)/size); NULL when p(1-p) < 0
    or the size is not positive.
    """
    p = (spread_col + F.lit(1.0)) / F.lit(2.0)
    v = p * (F.lit(1.0) - p)
    return F.when((v >= 0) & (size > 0), F.lit(2.0) * F.sqrt(v / size.cast("double")))


def dispersion_check(
    df: DataFrame, value: str, size: str, by: Sequence[str], min_rows: int = 2
) -> DataFrame:
    """Observed variability of ``value`` beside what the sample sizes predict.

    Per group with at least ``min_rows`` rows: ``n``, ``mean_spread`` (m),
    ``empirical`` (sample sd), ``theoretical`` = 2 sqrt(m(1-m)/min size)
    (NULL when m(1-m) < 0) and ``theoretical_binomial`` = the same with
    q = (m+1)/2 in place of m.
    """
    agg = (
        df.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(value).alias("mean_spread"),
            F.stddev_samp(value).alias("empirical"),
            F.min(size).alias("_min_size"),
        )
        .filter(F.col("n") >= min_rows)
    )
    m = F.col("mean_spread")
    q = (m + F.lit(1.0)) / F.lit(2.0)
    smin = F.col("_min_size").cast("double")
    mm = m * (F.lit(1.0) - m)
    qq = q * (F.lit(1.0) - q)
    return (
        agg.withColumn("theoretical", F.when((mm >= 0) & (smin > 0), F.lit(2.0) * F.sqrt(mm / smin)))
        .withColumn(
            "theoretical_binomial", F.when((qq >= 0) & (smin > 0), F.lit(2.0) * F.sqrt(qq / smin))
        )
        .drop("_min_size")
    )


def house_effects(
    df: DataFrame, value: str, cell: Sequence[str], source: str, by: Sequence[str]
) -> DataFrame:
    """Each source's average lean against the other sources measuring the same cell.

    A *cell* (such as contest, state and week) is a set of readings of the same
    quantity. In every cell a source's mean ``value`` is compared with the
    mean of the *other* sources' rows there (leave-one-source-out, so a source
    that dominates a cell does not set its own baseline); cells without other
    sources are skipped. Per ``by`` group (which must be part of ``cell``)
    and source: ``n_cells``, ``n_rows`` (the source's rows in those cells),
    ``house_effect`` = the row-weighted mean of the differences, and
    ``se`` = sqrt(weighted variance of the differences / (n_cells - 1)),
    NULL for a single cell.
    Rows with a NULL value, cell key or source are skipped.

    Plan shape: two partial aggregates (per cell and source, then per cell)
    joined on the cell key, so no rows are paired and a source or cell
    holding a third of the rows is combined map-side. The per-source sums
    are checkpointed, as both sides of the join read them.
    """
    keys = list(cell)
    rows = df.filter(F.col(value).isNotNull() & F.col(source).isNotNull())
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    per_source = checkpoint_shared(
        rows.groupBy(*keys, source).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    )
    per_cell = per_source.groupBy(*keys).agg(F.sum("_n").alias("_cn"), F.sum("_s").alias("_cs"))
    others = F.col("_cn") - F.col("_n")
    # Guarded in the expression itself, not only by the filter below, so no
    # plan order can divide by zero under ANSI mode.
    diff = F.when(others > 0, F.col("_s") / F.col("_n") - (F.col("_cs") - F.col("_s")) / others)
    scored = (
        per_source.join(per_cell, on=keys, how="inner")
        .filter(others > 0)
        .select(*by, source, F.col("_n").cast("double").alias("_w"), diff.alias("_d"))
    )
    agg = scored.groupBy(*by, source).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("_w").cast("long").alias("n_rows"),
        (F.sum(F.col("_w") * F.col("_d")) / F.sum("_w")).alias("house_effect"),
        F.sum(F.col("_w") * F.col("_d") * F.col("_d")).alias("_sdd"),
        F.sum("_w").alias("_sw"),
    )
    var = F.greatest(
        F.col("_sdd") / F.col("_sw") - F.col("house_effect") * F.col("house_effect"), F.lit(0.0)
    )
    k = F.col("n_cells").cast("double")
    se = F.when(k > 1, F.sqrt(var / (k - F.lit(1.0))))
    return agg.select(*by, source, "n_cells", "n_rows", "house_effect", se.alias("se"))
