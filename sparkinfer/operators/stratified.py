"""The odds ratio between two groups when success also depends on a stratum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkinfer.sources.tables import checkpoint_shared

#: A fit ends when no segment's log odds ratio moves by more than this.
TOLERANCE = 1e-9
#: Largest move in one step, and the most steps taken; halving a bracket alone needs fewer.
MAX_MOVE = 4.0
MAX_STEPS = 100


def _expected_yes_a(ratio: Column) -> Column:
    """Successes of group a that the fitted model expects in a stratum, given the odds ratio.

    Each stratum's own term makes the model meet the stratum's total exactly. That leaves
    a quadratic equation with one root in range; the form used avoids cancellation.
    """
    total = F.col("yes_a") + F.col("yes_b")
    a = F.lit(1.0) - ratio
    b = F.col("no_b") - F.col("yes_a") + ratio * (F.col("n_a") + total)
    c = ratio * F.col("n_a") * total
    root = F.sqrt(F.greatest(b * b + F.lit(4.0) * a * c, F.lit(0.0)))
    return F.when(b >= 0, F.lit(2.0) * c / (b + root)).otherwise((root - b) / (F.lit(2.0) * a))


def common_odds_ratio(strata: DataFrame, by: str) -> DataFrame:
    """Per ``by``, the log odds ratio ``beta`` common to all strata and its standard error ``se``.

    ``strata`` has one row per segment and stratum with the counts ``yes_a``, ``no_a``,
    ``yes_b`` and ``no_b``. The model is logistic: log odds = a term of the stratum + beta for
    group a, fitted by maximum likelihood. Segments for which no single finite beta is best are
    absent: there, group a never does better than b in any stratum, or never worse.

    Every step is one aggregate over the strata for all segments together. The strata's own
    terms follow from beta in closed form, so only beta is searched, by Newton's method
    between bounds that close in on the maximum.
    """
    yes_a, no_a, yes_b, no_b = (F.col(c).cast("double") for c in ("yes_a", "no_a", "yes_b", "no_b"))
    mixed = strata.filter((yes_a + no_a > 0) & (yes_b + no_b > 0) & (yes_a + yes_b > 0) & (no_a + no_b > 0)).select(
        by, yes_a.alias("yes_a"), yes_b.alias("yes_b"), no_b.alias("no_b"),
        (yes_a + no_a).alias("n_a"), (yes_b + no_b).alias("n_b"), no_a.alias("no_a"),
    )
    size = F.col("n_a") + F.col("n_b")
    fits = (
        mixed.groupBy(by)
        .agg(
            F.sum(F.col("yes_a") * F.col("no_b") / size).alias("_for_a"),
            F.sum(F.col("yes_b") * F.col("no_a") / size).alias("_for_b"),
        )
        .filter((F.col("_for_a") > 0) & (F.col("_for_b") > 0))
        .select(
            by, F.log(F.col("_for_a") / F.col("_for_b")).alias("beta"), F.lit(None).cast("double").alias("se"),
            F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"),
        )
    )
    expected = F.col("_expected")
    var_a = expected * (F.col("n_a") - expected) / F.col("n_a")
    yes_b_fit = F.col("yes_a") + F.col("yes_b") - expected
    var_b = yes_b_fit * (F.col("n_b") - yes_b_fit) / F.col("n_b")
    beta, score, info = F.col("beta"), F.col("_score"), F.col("_info")
    move = F.when(info > 0, F.greatest(F.least(score / F.when(info > 0, info), F.lit(MAX_MOVE)), F.lit(-MAX_MOVE)))
    move = F.coalesce(move, F.signum(score) * F.lit(MAX_MOVE))
    for _ in range(MAX_STEPS):
        sums = (
            mixed.join(fits, on=by)
            .withColumn("_expected", _expected_yes_a(F.exp("beta")))
            .withColumn("_weight", F.when(var_a + var_b > 0, var_a * var_b / (var_a + var_b)).otherwise(0.0))
            .groupBy(by, "beta", "low", "high")
            .agg(F.sum(F.col("yes_a") - expected).alias("_score"), F.sum("_weight").alias("_info"))
        )
        bounded = sums.withColumn("low", F.when(score > 0, beta).otherwise(F.col("low"))).withColumn(
            "high", F.when(score < 0, beta).otherwise(F.col("high"))
        )
        inside = (beta + move >= F.col("low")) & (beta + move <= F.col("high"))
        fits = checkpoint_shared(
            bounded.select(
                by,
                F.when(inside, beta + move).otherwise((F.col("low") + F.col("high")) / 2).alias("beta"),
                F.when(info > 0, F.lit(1.0) / F.sqrt(F.when(info > 0, info))).alias("se"),
                "low", "high",
                beta.alias("_last"),
            )
        )
        moved = fits.agg(F.max(F.abs(beta - F.col("_last")))).first()[0]
        fits = fits.drop("_last")
        if moved is None or moved <= TOLERANCE:
            break
    return fits.select(by, "beta", "se")
