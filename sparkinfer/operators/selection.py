"""Exact quantiles of groups of any size, found by counting.

The rows are first reduced to one count per distinct value, which stay spread over all tasks. A
group with many of them is then narrowed down: its range is cut into equal parts, only the counts of
the parts are gathered, and the part that holds the wanted rank becomes the next range. All groups
narrow at once. What is left of a range is small enough to be sorted in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkinfer.sources.tables import checkpoint_shared

#: Distinct values of a group that are sorted in one place.
VALUES_AT_ONCE = 10_000
#: Equal parts that a larger range is cut into.
PARTS = 1_000


def value_counts(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Rows ``*by, _v, _c``: how often each value, also NULL, occurs in each group. NULL is not a group."""
    counts = df.dropna(subset=list(by)).groupBy(*by, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    return checkpoint_shared(counts)


def _holding_ranks(rows: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Of the pieces of each range, in ``order``, those that hold wanted ranks, with these ranks."""
    through = F.sum("_c").over(Window.partitionBy(*by, "_low").orderBy(order))
    pieces = rows.withColumn("_through", F.col("_below") + through)
    first = F.col("_through") - F.col("_c")
    held = F.filter("_ranks", lambda r: (r >= first) & (r < F.col("_through")))
    return pieces.withColumn("_below", first).withColumn("_ranks", held).filter(F.size("_ranks") > 0)


def _inside(counts: DataFrame, ranges: DataFrame, by: Sequence[str]) -> DataFrame:
    """The distinct values of each range."""
    return counts.join(ranges, on=list(by)).filter((F.col("_v") >= F.col("_low")) & (F.col("_v") <= F.col("_high")))


def _narrowed(counts: DataFrame, ranges: DataFrame, by: Sequence[str]) -> DataFrame:
    width = F.col("_high") - F.col("_low")
    place = F.when(width > 0, F.least(F.floor((F.col("_v") - F.col("_low")) / F.when(width > 0, width) * PARTS), F.lit(PARTS - 1)))
    parts = (
        _inside(counts, ranges, by)
        .groupBy(*by, "n", "_low", "_below", "_ranks", F.coalesce(place, F.lit(0)).alias("_place"))
        .agg(F.sum("_c").alias("_c"), F.min("_v").alias("_from"), F.max("_v").alias("_to"), F.count("*").alias("_values"))
    )
    found = _holding_ranks(parts, by, "_place")
    return found.select(*by, "n", F.col("_from").alias("_low"), F.col("_to").alias("_high"), "_below", "_ranks", "_values")


def quantiles_of_counts(counts: DataFrame, by: Sequence[str], probs: dict[str, float]) -> DataFrame:
    """Per group of ``value_counts``: ``n`` and one exact quantile for each name in ``probs``.

    A quantile lies at 1 + p(n-1) in the sorted values, between two neighbours in proportion. NULL
    values are left out; a group without others is absent.
    """
    counts = counts.filter(F.col("_v").isNotNull())

    def position(p: float) -> Column:
        return F.lit(float(p)) * (F.col("n") - 1)

    ranks = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(position(p)), F.ceil(position(p))) for p in probs.values()])))
    groups = counts.groupBy(*by).agg(
        F.sum("_c").alias("n"), F.min("_v").alias("_low"), F.max("_v").alias("_high"), F.count("*").alias("_values")
    )
    ranges = groups.select(
        *by, "n", "_low", "_high", F.lit(0).cast("long").alias("_below"), ranks.alias("_ranks"), "_values"
    )
    while not ranges.filter((F.col("_values") > VALUES_AT_ONCE) & (F.col("_low") < F.col("_high"))).isEmpty():
        ranges = checkpoint_shared(_narrowed(counts, ranges, by))
    found = _holding_ranks(_inside(counts, ranges, by), by, "_v").select(*by, "n", F.explode("_ranks").alias("_rank"), "_v")
    at_rank = found.groupBy(*by, "n").agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at"))

    def quantile(p: float) -> Column:
        low, high = F.floor(position(p)), F.ceil(position(p))
        between = (high - position(p)) * F.col("_at")[low] + (position(p) - low) * F.col("_at")[high]
        return F.when(low == high, F.col("_at")[low]).otherwise(between)

    return at_rank.select(*by, "n", *[quantile(p).alias(name) for name, p in probs.items()])
