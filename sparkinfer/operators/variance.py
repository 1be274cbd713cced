"""How errors vary together: nested variance components and pairwise correlations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkinfer.operators.relational import bounded_broadcast
from sparkinfer.sources.tables import checkpoint_shared

#: Largest table of overall means that is broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def _ratio(a: Column, b: Column) -> Column:
    """a / b, NULL where b is 0."""
    return a / F.when(b != 0, b)


def nested_variance(df: DataFrame, value: str, by: str, outer: str, inner: str) -> DataFrame:
    """Split the variance of ``value`` into the parts of outer groups, inner groups and rows.

    The model is value = mean + outer effect + inner effect + row effect, with independent
    effects; the variances follow from the mean squares at the three levels (analysis of
    variance for groups of unequal size). Per ``by``: ``n_rows``, ``n_inner`` and ``n_outer``
    groups, ``mean``, and the variances ``v_row``, ``v_inner`` and ``v_outer``. The last two
    can come out negative; a variance is NULL if there are too few groups to estimate it.
    NULL values don't count.

    Rows are reduced to one sum per inner group before the shuffle. Squares are taken around
    means computed beforehand, so nothing is lost by subtracting large sums.
    """
    groups = df.filter(F.col(value).isNotNull()).groupBy(by, outer, inner).agg(
        F.count(F.lit(1)).cast("double").alias("_n"),
        F.avg(value).alias("_mean"),
        F.var_pop(value).alias("_var"),
    )
    whole = Window.partitionBy(by, outer)
    outer_rows = checkpoint_shared(
        groups.withColumn("_no", F.sum("_n").over(whole))
        .withColumn("_mo", F.sum(F.col("_n") * F.col("_mean")).over(whole) / F.col("_no"))
        .groupBy(by, outer)
        .agg(
            F.count(F.lit(1)).alias("_inner"),
            F.sum("_n").alias("_no"),
            F.first("_mo").alias("_mo"),
            F.sum(F.col("_n") * F.col("_var")).alias("_ss_row"),
            F.sum(F.col("_n") * (F.col("_mean") - F.col("_mo")) * (F.col("_mean") - F.col("_mo"))).alias("_ss_inner"),
            F.sum(F.col("_n") * F.col("_n")).alias("_n2"),
        )
    )
    means = outer_rows.groupBy(by).agg(
        (F.sum(F.col("_no") * F.col("_mo")) / F.sum("_no")).alias("mean")
    )
    off = F.col("_mo") - F.col("mean")
    levels = (
        outer_rows.join(bounded_broadcast(means, MAX_BROADCAST_ROWS), on=by)
        .groupBy(by, "mean")
        .agg(
            F.sum("_no").alias("_N"),
            F.sum("_inner").alias("_S"),
            F.count(F.lit(1)).alias("_C"),
            F.sum("_ss_row").alias("_ss1"),
            F.sum("_ss_inner").alias("_ss2"),
            F.sum(F.col("_no") * off * off).alias("_ss3"),
            F.sum(F.col("_n2") / F.col("_no")).alias("_q"),
            F.sum("_n2").alias("_inner2"),
            F.sum(F.col("_no") * F.col("_no")).alias("_outer2"),
        )
    )
    n, s, c, q = (F.col(x) for x in ("_N", "_S", "_C", "_q"))
    between = F.col("_ss3") / F.when(c > 1, c - 1)
    v_inner = (F.col("_m2") - F.col("v_row")) * (s - c) / F.when(n != q, n - q)
    v_outer = (
        between - F.col("v_row") - F.col("v_inner") * (q - F.col("_inner2") / n) / F.when(c > 1, c - 1)
    ) * (c - 1) / F.when(c > 1, n - F.col("_outer2") / n)
    return (
        levels.withColumn("v_row", _ratio(F.col("_ss1"), n - s))
        .withColumn("_m2", _ratio(F.col("_ss2"), s - c))
        .withColumn("v_inner", v_inner)
        .withColumn("v_outer", v_outer)
        .select(
            by, n.cast("long").alias("n_rows"), s.alias("n_inner"), c.alias("n_outer"), "mean",
            "v_row", "v_inner", "v_outer",
        )
    )


def pairwise_correlation(df: DataFrame, value: str, unit: str, occasion: str, min_common: int = 2) -> DataFrame:
    """Correlation of every two units over the occasions on which both have a value.

    ``df`` has at most one row per unit and occasion, and units come from a set of fixed size
    (such as the states of a country), which bounds the pairs of one occasion. Pairs are
    added up before the shuffle, so only one partial sum per pair and task moves.

    Columns: ``unit_1`` < ``unit_2`` (byte order), ``n_common``, ``mean_1`` and ``mean_2`` over
    the common occasions, ``correlation`` (NULL if a unit's values are constant).
    """
    rows = df.dropna(subset=[value, unit, occasion]).select(occasion, unit, value)
    one = rows.withColumnsRenamed({unit: "unit_1", value: "_x"})
    two = rows.withColumnsRenamed({unit: "unit_2", value: "_y"})
    common = one.join(two, on=occasion).filter(F.col("unit_1") < F.col("unit_2"))
    moments = common.groupBy("unit_1", "unit_2").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.avg("_x").alias("mean_1"),
        F.avg("_y").alias("mean_2"),
        F.stddev_pop("_x").alias("_sx"),
        F.stddev_pop("_y").alias("_sy"),
        F.covar_pop("_x", "_y").alias("_xy"),
    )
    correlation = F.col("_xy") / F.when(F.col("_sx") * F.col("_sy") > 0, F.col("_sx") * F.col("_sy"))
    return moments.filter(F.col("n_common") >= min_common).select(
        "unit_1", "unit_2", "n_common", "mean_1", "mean_2", correlation.alias("correlation")
    )
