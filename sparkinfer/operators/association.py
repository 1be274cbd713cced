"""2x2 association tests between two groups, for any number of segments at once.

A segment's table has cells ``yes_a, no_a, yes_b, no_b`` (successes and
failures of groups a and b). Products of counts are taken in floating point:
margins of real tables overflow 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkinfer.functions.stats import normal_upper_tail

CELLS = ("yes_a", "no_a", "yes_b", "no_b")

# Standard normal quantile of a two-sided 95% interval.
Z_95 = 1.959963984540054


def outcome_totals(
    df: DataFrame,
    by: Sequence[str],
    successes: tuple[str, str],
    trials: tuple[str, str],
) -> DataFrame:
    """Per segment, the four cells summed over the rows that have all four counts.

    ``successes`` and ``trials`` name the count columns of groups a and b.
    Rows with a NULL among them are left out and counted in ``n_skipped``;
    ``n_rounds`` counts the rows used. A segment whose every row is skipped
    keeps its row with NULL cells.
    """
    sa, sb = successes
    ta, tb = trials
    complete = (
        F.col(sa).isNotNull() & F.col(sb).isNotNull() & F.col(ta).isNotNull() & F.col(tb).isNotNull()
    )

    def used(c: str) -> Column:
        return F.when(complete, F.col(c))

    agg = df.groupBy(*by).agg(
        F.count(F.when(complete, F.lit(1))).alias("n_rounds"),
        F.count(F.when(~complete, F.lit(1))).alias("n_skipped"),
        F.sum(used(sa)).alias("yes_a"),
        F.sum(used(ta)).alias("_trials_a"),
        F.sum(used(sb)).alias("yes_b"),
        F.sum(used(tb)).alias("_trials_b"),
    )
    return (
        agg.withColumn("no_a", F.col("_trials_a") - F.col("yes_a"))
        .withColumn("no_b", F.col("_trials_b") - F.col("yes_b"))
        .select(*by, "n_rounds", "n_skipped", *CELLS)
    )


def _d(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def group_rates(totals: DataFrame) -> DataFrame:
    """``rate_a`` = yes_a/(yes_a+no_a) and ``rate_b`` likewise; NULL on a zero or NULL size."""
    return totals.withColumn(
        "rate_a", F.try_divide(_d("yes_a"), _d("yes_a") + _d("no_a"))
    ).withColumn("rate_b", F.try_divide(_d("yes_b"), _d("yes_b") + _d("no_b")))


def pooled_rate(totals: DataFrame) -> DataFrame:
    """``pooled_rate`` = all successes over all trials of both groups."""
    total = _d("yes_a") + _d("no_a") + _d("yes_b") + _d("no_b")
    return totals.withColumn("pooled_rate", F.try_divide(_d("yes_a") + _d("yes_b"), total))


def contingency_rows(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """The observed table as two rows per segment: awarded 'no' then 'yes', one column per group."""
    return totals.select(
        *by,
        F.inline(
            F.array(
                F.struct(F.lit("no").alias("awarded"), F.col("no_a").alias("group_a"), F.col("no_b").alias("group_b")),
                F.struct(F.lit("yes").alias("awarded"), F.col("yes_a").alias("group_a"), F.col("yes_b").alias("group_b")),
            )
        ),
    )


def expected_rows(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Cells expected under independence, laid out like ``contingency_rows``."""
    rated = pooled_rate(totals)
    size_a = _d("yes_a") + _d("no_a")
    size_b = _d("yes_b") + _d("no_b")
    p = F.col("pooled_rate")
    return rated.select(
        *by,
        F.inline(
            F.array(
                F.struct(
                    F.lit("no").alias("awarded"),
                    (size_a * (F.lit(1.0) - p)).alias("group_a"),
                    (size_b * (F.lit(1.0) - p)).alias("group_b"),
                ),
                F.struct(
                    F.lit("yes").alias("awarded"),
                    (size_a * p).alias("group_a"),
                    (size_b * p).alias("group_b"),
                ),
            )
        ),
    )


def chi_squared(totals: DataFrame, correct: bool = True, scale: float = 1.0) -> DataFrame:
    """Pearson's chi-squared test of the 2x2 table, by default with Yates' correction.

    Adds ``chi2``, ``dof`` (1), ``p_value`` and ``min_expected``. Cells are
    multiplied by ``scale`` first. A zero margin gives NULL ``chi2`` and
    ``p_value``.
    """
    a = _d("yes_a") * F.lit(float(scale))
    b = _d("no_a") * F.lit(float(scale))
    c = _d("yes_b") * F.lit(float(scale))
    d = _d("no_b") * F.lit(float(scale))
    n = a + b + c + d
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    diff = F.abs(a * d - b * c)
    if correct:
        diff = F.greatest(F.lit(0.0), diff - n / F.lit(2.0))
    x2 = F.when(margins > 0, n * diff * diff / margins)
    min_expected = F.when(
        n > 0,
        F.least((a + b) * (a + c), (a + b) * (b + d), (c + d) * (a + c), (c + d) * (b + d)) / n,
    )
    return (
        totals.withColumn("chi2", x2)
        .withColumn("dof", F.lit(1))
        .withColumn("_root", F.sqrt(F.col("chi2")))
        .withColumn("p_value", F.lit(2.0) * normal_upper_tail(F.col("_root")))
        .drop("_root")
        .withColumn("min_expected", min_expected)
    )


def odds_ratio(totals: DataFrame) -> DataFrame:
    """``odds_a`` = yes_a/no_a, ``odds_b`` = yes_b/no_b and ``odds_ratio`` = odds_a/odds_b."""
    return (
        totals.withColumn("odds_a", F.try_divide(_d("yes_a"), _d("no_a")))
        .withColumn("odds_b", F.try_divide(_d("yes_b"), _d("no_b")))
        .withColumn("odds_ratio", F.try_divide(F.col("odds_a"), F.col("odds_b")))
    )


def odds_ratio_interval(totals: DataFrame, z: float = Z_95) -> DataFrame:
    """``odds_ratio`` with its Wald interval: ``log_se``, ``lower`` and ``upper``.

    The interval is NULL unless all four cells are above zero.
    """
    cells = [_d(c) for c in ("yes_a", "no_a", "yes_b", "no_b")]
    usable = cells[0] > 0
    for cell in cells[1:]:
        usable = usable & (cell > 0)
    inverse = F.try_divide(F.lit(1.0), cells[0])
    for cell in cells[1:]:
        inverse = inverse + F.try_divide(F.lit(1.0), cell)
    with_se = odds_ratio(totals).withColumn("log_se", F.when(usable, F.sqrt(F.abs(inverse))))
    half = F.lit(z) * F.col("log_se")
    middle = F.log(F.col("odds_ratio"))
    return with_se.withColumn("lower", F.exp(middle - half)).withColumn("upper", F.exp(middle + half))


def association_test(totals: DataFrame) -> DataFrame:
    """Rates, corrected chi-squared test and odds ratio of each segment's table."""
    return odds_ratio(chi_squared(pooled_rate(group_rates(totals))))
