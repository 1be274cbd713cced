"""Draws the documents that most resemble a target collection, with some chance for all.

Words and runs of words are hashed to buckets, and both collections are counted by bucket. A
bucket's gain is the logarithm of how much more often the target has it; a document's weight is
the mean gain of its runs. Gumbel noise added to the weights turns the highest scores into a
sample without replacement that follows the weights (importance resampling).
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkinfer.llm.tables import corpus_table, stored

BUCKETS = 10_000
#: Gains and noise are kept as whole thousandths.
UNITS = 1000
SEED = 2024
MIN_WORDS = 20
PERCENT = 10
#: Different hashes that a task counts before it adds them to the buckets.
HASHES_AT_ONCE = 200_000
#: By byte of UTF-8 text: A to Z become lower case, other ASCII characters but digits and letters blank.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def run_hashes(text: bytes, longest: int) -> tuple[int, list[int]]:
    """The number of words, and the CRC-32 of every run of one to ``longest`` words joined by spaces."""
    words = text.translate(WORD_BYTES).split()
    runs = list(map(zlib.crc32, words))
    hashes = list(runs)
    for n in range(1, longest):
        # The hash of a run is the start value for the run that is one word longer.
        runs = [zlib.crc32(b" " + word, run) for word, run in zip(words[n:], runs)]
        hashes += runs
    return len(words), hashes


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> list[int]:
    """How many runs of all ``text`` values fall in each bucket.

    Tasks add up their own texts; one number per bucket leaves them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, seen = np.zeros(buckets, np.int64), Counter()

        def add_up() -> None:
            hashes = np.fromiter(seen.keys(), np.int64, len(seen))
            np.add.at(totals, hashes % buckets, np.fromiter(seen.values(), np.int64, len(seen)))
            seen.clear()

        for batch in batches:
            for text in batch["text"].cast(pa.large_binary()).to_pylist():
                seen.update(run_hashes(text or b"", longest)[1])
                if len(seen) > HASHES_AT_ONCE:
                    add_up()
        add_up()
        yield pa.RecordBatch.from_arrays([pa.array(range(buckets)), pa.array(totals)], ["bucket", "n"])

    parts = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = dict(parts.groupBy("bucket").agg(F.sum("n")).collect())
    return [counts.get(b, 0) for b in range(buckets)]


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """Per bucket, how much likelier the target has it than the source, as a logarithm in ``UNITS``."""
    n_source, n_target, buckets = sum(source), sum(target), len(source)
    return [
        math.floor(UNITS * math.log((t + 1.0) * (n_source + buckets) / ((s + 1.0) * (n_target + buckets))))
        for s, t in zip(source, target)
    ]


def _noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in ``UNITS`` that depends on the seed and the document's id alone."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-UNITS * math.log(-math.log((h + 0.5) / 2**32)))


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    *,
    longest: int = 1,
    buckets: int = BUCKETS,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_features, weight, score and rank (NULL if not drawn).

    Both tables have a ``text``. Of the documents with ``min_words`` words or more, ``percent``
    in a hundred are drawn, from the highest score down, ties by the smaller doc_id. Reruns
    draw the same.

    A null text counts as empty and has weight 0, like any text without words. Rows without
    doc_id share one noise value. Repeated rows take part one by one. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    gains = np.array(bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary()).to_pylist()):
                n_words, hashes = run_hashes(text or b"", longest)
                total = int(gains[np.array(hashes, np.int64) % buckets].sum())
                weight = total // len(hashes) if hashes else 0
                rows.append((n_words, len(hashes), weight, weight + _noise(doc_id, seed)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight", "score"]
            )

    schema = "doc_id long, n_words long, n_features long, weight long, score long"
    scored = stored(docs.mapInArrow(weigh, schema), "target-sampling").withColumn(
        "_long", F.col("n_words") >= min_words
    )
    # Scores are whole numbers of a limited range, so this table stays small however many documents there are.
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = (
        scored.where("_long")
        .groupBy("score")
        .agg(F.count("*").alias("_n"))
        .withColumn("_ahead", F.coalesce(F.sum("_n").over(higher), F.lit(0)))
    )
    n_drawn = percent * scored.where("_long").count() // 100
    among_equals = F.row_number().over(Window.partitionBy("score", "_long").orderBy("doc_id"))
    ranked = scored.join(places, "score", "left").withColumn("_rank", F.col("_ahead") + among_equals)
    return ranked.select(
        "doc_id", "n_features", "weight", "score",
        F.when(F.col("_long") & (F.col("_rank") <= n_drawn), F.col("_rank")).alias("rank"),
    )


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a sample that resembles the benchmark texts."""
    return draw_like_target(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))
