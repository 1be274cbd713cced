"""Which of very many tests hold up when all are judged together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkinfer.sources.tables import checkpoint_shared

#: Ranges of p-values that are ordered side by side.
RANGES = 200


def with_q_values(tests: DataFrame, p: str, q: str = "q_value") -> DataFrame:
    """Add the smallest false-discovery rate at which each test counts as a discovery.

    Follows Benjamini and Hochberg (1995): of m tests in ascending order of ``p``, the one at position
    k has the value m p / k, and its ``q`` is the smallest such value from there on. Tests with a NULL
    ``p`` are left out. Equal p-values get one ``q``.

    Positions come from counts per distinct p-value, so a value that very many tests share is one row. The
    values are cut into ranges that are ordered separately; only one row a range is ordered in one place.
    """
    tests = tests.filter(F.col(p).isNotNull())
    counts = checkpoint_shared(tests.groupBy(F.col(p).alias("_p")).agg(F.count(F.lit(1)).alias("_tests")))
    cuts = counts.agg(F.percentile_approx("_p", [i / RANGES for i in range(1, RANGES)], 10_000)).first()[0]
    starts = F.array(*[F.lit(cut) for cut in sorted(set(cuts or [0.0]))])
    placed = counts.withColumn("_range", F.size(F.filter(starts, lambda cut: cut < F.col("_p"))))
    sizes = placed.groupBy("_range").agg(F.sum("_tests").alias("_size"))
    before = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_before"),
        F.sum("_size").over(Window.partitionBy(F.lit(1))).alias("_all"),
    )
    ascending = Window.partitionBy("_range").orderBy("_p")
    position = F.col("_before") + F.sum("_tests").over(ascending)
    valued = checkpoint_shared(
        placed.join(F.broadcast(before), on="_range").select(
            "_range", "_p", (F.col("_all") * F.col("_p") / position).alias("_value")
        )
    )
    later = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    least = valued.groupBy("_range").agg(F.min("_value").alias("_least"))
    least = least.select("_range", F.min("_least").over(later).alias("_later"))
    within = F.min("_value").over(Window.partitionBy("_range").orderBy(F.col("_p").desc()))
    found = valued.join(F.broadcast(least), on="_range").select(
        F.col("_p").alias(p), F.least(within, F.col("_later")).alias(q)
    )
    return tests.join(found, on=p)
