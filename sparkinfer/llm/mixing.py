"""Mixing sources to target weights by balanced sampling (the cube method).

Each source gets a share of all words by its weight. A source that must grow or shrink by the
factor r takes every document floor(r) times and one time more with the probability that is
left. Drawing each document for itself would miss the targets by chance. The cube method
(Deville and Tille, 2004) instead moves the probabilities of a few documents at a time so that
the expected number of documents and of words stays as it is, until each is 0 or 1. A block
of documents ends with at most two open probabilities; these are gathered, 2,000 blocks at a
time, and moved on, until a source has at most two left to round.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkinfer.llm.tables import corpus_table, stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK = 4_000
WORD = r"[^\x20\x09-\x0D]+"
NEAR = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per source (null last), its source_size and the words it should hold: target.

    Sources in code-point order take ``weights`` in turn and share the total size. No target
    exceeds ``most`` times its source's size; what is cut off is shared again by weight. In the end
    all sources below their limit get the same amount for each unit of weight, which is found by
    going through the sources in the order in which they reach their limits. One row a source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turns = F.array(*[F.lit(float(w)) for w in weights])
    totals = totals.withColumn("weight", F.get(turns, (place % len(weights)).cast("int")))
    full = F.col("source_size") * most / F.col("weight")
    by_limit = Window.orderBy(full, "source")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.col("left") / F.col("open_weight")
    return (
        totals.withColumn(
            "left",
            F.sum("source_size").over(everything)
            - F.coalesce(F.sum(F.col("source_size") * most).over(earlier), F.lit(0)),
        )
        .withColumn("open_weight", F.sum("weight").over(onwards))
        .withColumn("level", F.first(F.when(level <= full, level), ignorenulls=True).over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.col("source_size") * float(most), F.col("level") * F.col("weight")).alias("target"),
        )
    )


def _step(chances: list[float], active: list[int], move: tuple[int, ...], draw: random.Random) -> None:
    """Move the active chances along ``move`` or against it until one reaches 0 or 1."""
    up = min((1 - chances[i] if m > 0 else chances[i]) / abs(m) for i, m in zip(active, move) if m)
    down = min((chances[i] if m > 0 else 1 - chances[i]) / abs(m) for i, m in zip(active, move) if m)
    step = up if draw.random() * (up + down) < down else -down
    for i, m in zip(active, move):
        chances[i] += step * m


def flight(chances: list[float], sizes: list[int], draw: random.Random, land: bool) -> list[float]:
    """Move chances to 0 or 1 while their sum and their sum weighted by size stay as they are.

    At most two stay open. With ``land``, these keep only the sum weighted by size until one is
    left, which is rounded by its chance.
    """
    chances = list(chances)
    waiting = [i for i, p in enumerate(chances) if NEAR < p < 1 - NEAR]
    active: list[int] = []
    while waiting or len(active) > 2:
        while waiting and len(active) < 3:
            active.append(waiting.pop())
        if len(active) < 3:
            break
        a, b, c = (sizes[i] for i in active)
        move = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
        _step(chances, active, move, draw)
        active = [i for i in active if NEAR < chances[i] < 1 - NEAR]
    if land and len(active) == 2:
        a, b = active
        move = (sizes[b], -sizes[a]) if sizes[a] or sizes[b] else (1, -1)
        _step(chances, active, move, draw)
    if land:
        for i in active:
            if NEAR < chances[i] < 1 - NEAR:
                chances[i] = float(draw.random() < chances[i])
    return chances


def balanced_sample(units: DataFrame) -> DataFrame:
    """Decide each row of ``units`` (key, stratum, chance, size) with its chance: picked 0 or 1.

    In every stratum the picked rows' number and total size stay close to what is expected. Equal
    input gives an equal sample, however it is partitioned.
    """
    counts = units.groupBy("stratum").agg(F.count("*").alias("n"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("n") / BLOCK)).alias("blocks")
    counts = counts.select(F.col("stratum").alias("_stratum"), blocks)
    spread = F.pmod(F.xxhash64("key", "size"), F.col("blocks"))
    state = units.join(counts, F.col("stratum") == F.col("_stratum")).select(
        "key", "stratum", "chance", "size", spread.alias("block"), "blocks"
    )
    schema = "key long, stratum long, chance double, size long, block long, blocks long"

    def move(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("size", "ascending")])
        stratum, block, blocks = (table[c][0].as_py() for c in ("stratum", "block", "blocks"))
        draw = random.Random(f"{stratum} {block} {blocks}")
        order = list(range(len(table)))
        draw.shuffle(order)
        chances, sizes = table["chance"].to_pylist(), table["size"].to_pylist()
        moved = flight([chances[i] for i in order], [sizes[i] for i in order], draw, land=blocks == 1)
        for i, chance in zip(order, moved):
            chances[i] = chance
        return table.set_column(2, "chance", pa.array(chances, pa.float64()))

    decided = []
    while True:
        # One number names stratum and block, so that the blocks of a large stratum are dealt out singly.
        cell = F.xxhash64("stratum", "block").alias("cell")
        state = stored(state.groupBy(cell).applyInArrow(lambda cell, rows: move(rows), schema), "mixing")
        is_open = (F.col("chance") > NEAR) & (F.col("chance") < 1 - NEAR)
        decided.append(state.where(~is_open))
        state = state.where(is_open)
        if state.isEmpty():
            break
        group = BLOCK // 2
        state = state.withColumns(
            {"block": F.floor(F.col("block") / group), "blocks": F.ceil(F.col("blocks") / group)}
        )
    result = decided[0]
    for part in decided[1:]:
        result = result.unionByName(part)
    return result.select("key", "stratum", "size", F.round("chance").cast("long").alias("picked"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each row of ``docs``, from 0 to ``most`` times.

    Returns doc_id, size (words; a null text has none), source_size, target and copies.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            size.alias("size"),
        ),
        "mixing",
    )
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # The hash of the source names its stratum; null is a source of its own.
    targets = source_targets(sizes, weights, most).select(
        F.xxhash64("source", F.col("source").isNull()).alias("stratum"), "source_size", "target", ratio.alias("ratio")
    )
    targets = stored(targets, "mixing")
    sizes = sizes.withColumn("stratum", F.xxhash64("source", F.col("source").isNull()))
    chance = F.col("ratio") - F.floor("ratio")
    units = sizes.join(targets, "stratum").select(F.col("doc_id").alias("key"), "stratum", chance.alias("chance"), "size")
    return balanced_sample(units).join(targets, "stratum").select(
        F.col("key").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.floor("ratio") + F.col("picked")).alias("copies"),
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    mix = mix_sources(corpus_table(spark, base_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    Rows that repeat a doc_id are taken as often as the rarest of them.
    """
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("_mixed")).agg(F.min("copies").alias("_copies"))
    joined = docs.join(copies.where("_copies > 0"), docs["doc_id"].eqNullSafe(copies["_mixed"]))
    again = F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")
    return joined.select(*[docs[c] for c in docs.columns], again).drop("_copy")
