"""Propagating per-unit uncertainty into the distribution of a weighted total.

Each unit (a state) has a normal posterior for its margin and a weight that
its winner takes. In every trial each unit draws independently; the total is
the weight of the units whose draw is above zero plus a fixed offset. Draws
are keyed by (seed, trial, group, unit) so trials are reproducible and do not
depend on partitioning.

Plan shape: every unit row is copied once for each block of trials, the copies
are hash-partitioned by group and block, and each is then expanded into the
trials of its block with ``explode`` (no join). Because a group's units for a block
sit in one partition, the partial aggregate reduces the expanded rows to one
row per (group, trial) before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkinfer.functions.stats import keyed_standard_normal

#: Trials of a group that one task draws.
TRIAL_BLOCK = 100


def simulate_totals(
    units: DataFrame,
    by: Sequence[str],
    unit: str,
    mean: str,
    se: str,
    weight: str,
    trials: int = 1000,
    offset: int = 0,
    seed: int = 3,
    prob: str | None = None,
    shared_sd: float = 0.0,
) -> DataFrame:
    """One row per group and trial with the simulated ``total``.

    Units with a NULL mean, se or weight take no part. Columns:
    ``*by, trial, total``. With ``prob`` (each unit's probability of being
    won) every row also carries ``n_units`` and the exact ``expected_total``
    = offset + sum(weight * prob) of its group, computed in the same
    aggregate, so a caller needing both reads the units once.

    With ``shared_sd`` > 0 every trial also draws one error per group,
    normal(0, shared_sd^2), that moves all of the group's units together
    (a polling miss common to all states). ``prob`` must then be the
    probability under the widened sd sqrt(se^2 + shared_sd^2).
    """
    extra = [prob] if prob else []
    usable = units.filter(
        F.col(mean).isNotNull() & F.col(se).isNotNull() & F.col(weight).isNotNull()
    ).select(*by, unit, mean, se, weight, *extra)
    # A fixed partition count: AQE would otherwise coalesce the (small) unit
    # table into one task before the expansion multiplies it by ``trials``.
    parts = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = F.explode(F.sequence(F.lit(0), F.lit(trials - 1), F.lit(TRIAL_BLOCK))).alias("_first")
    last = F.least(F.col("_first") + F.lit(TRIAL_BLOCK - 1), F.lit(trials - 1))
    columns = [*by, unit, mean, se, weight, *extra]
    expanded = (
        usable.select(*columns, blocks)
        .repartition(parts, *by, "_first")
        .select(*columns, F.explode(F.sequence(F.col("_first"), last)).alias("trial"))
    )
    draw = F.col(mean) + F.col(se) * keyed_standard_normal(
        F.lit(seed), F.col("trial"), *[F.col(c) for c in by], F.col(unit)
    )
    if shared_sd > 0:
        # Keyed by (seed, -1, trial, group): a different key layout from the
        # units' draws, and the same value for every unit of a group's trial.
        shared = keyed_standard_normal(
            F.lit(seed), F.lit(-1), F.col("trial"), *[F.col(c) for c in by]
        )
        draw = draw + F.lit(float(shared_sd)) * shared
    aggs = [(F.sum("_won") + F.lit(offset)).cast("long").alias("total")]
    if prob:
        aggs += [
            F.count(F.lit(1)).alias("n_units"),
            (F.sum(F.col(weight).cast("double") * F.col(prob)) + F.lit(float(offset))).alias(
                "expected_total"
            ),
        ]
    return (
        expanded.withColumn("_won", F.when(draw > 0, F.col(weight)).otherwise(F.lit(0)))
        .groupBy(*by, "trial")
        .agg(*aggs)
        .select(*by, F.col("trial").cast("int").alias("trial"), "total", *[a for a in ("n_units", "expected_total") if prob])
    )

