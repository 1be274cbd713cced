"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkinfer.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Per linked node, the smallest node it can reach: columns node and component.

    ``edges`` has the columns a and b (numbers); direction, repeats and loops do not
    matter, and an edge with a null end is none. A component's smallest node has no row, nor has a
    node without an edge.

    Alternates the large-star and small-star steps of Kiveris et al. (2014): every node
    hangs its larger neighbours, then its smaller ones, on the smallest node it knows,
    until nothing moves. The rounds grow with the logarithm of the graph's width. Both
    steps are a grouped minimum joined back to the edges, so a node with very many
    neighbours is combined before the shuffle and its join can be split. No join broadcasts a side:
    Spark would judge edges by the size of their compressed files, and each broadcast stays on the driver for a while.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.distinct(), "components")
    state = None
    while state != (state := _state(edges)):
        edges = stored(_small_star(_large_star(edges)), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges: how many there are and two sums of their hashes."""
    mark = F.xxhash64("a", "b")
    return tuple(
        edges.agg(
            F.count("*"), F.sum(F.shiftright(mark, 32)), F.sum(mark.bitwiseAND(F.lit(0xFFFFFFFF)))
        ).first()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (
        both.join(least.hint("merge"), "a")
        .where("b > a")
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least.hint("merge"), "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()
