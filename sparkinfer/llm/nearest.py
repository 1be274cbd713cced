"""Finds the vectors with the largest inner products with each query, exactly.

The components are split into parts, and a score is the sum of its parts. Three phases find the
highest sums without sorting all of them (three-phase uniform threshold):

1. Tasks gather, for every query and part, the rows that lead in that part, and complete their
   scores. The k-th best of these is a safe cutoff: the true k best score no less.
2. The cutoff goes to all tasks. A score that reaches it has a part that reaches an equal share of
   it, so the rows with such a part are sufficient.
3. The scores of these rows are completed from the remaining parts, and the best k are kept.

Queries are taken in blocks of bounded size. Only a block and its cutoffs are ever sent to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkinfer.llm.tables import corpus_table
from sparkinfer.sources.tables import run_folder

TOP = 5
#: Components are multiplied by this and rounded down.
SCALE = 256
PARTS = 2
#: About how many queries are searched together.
QUERIES_AT_ONCE = 4096
#: Scores that a task works out at once.
CELLS_AT_ONCE = 1 << 21


def usable_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Columns vec_id and vector of the rows that have an id and only finite components."""
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")
    ).where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~broken)


def _matrix(column: pa.ListArray, scale: int, width: int | None = None) -> np.ndarray:
    """One scaled vector a row. Shorter ones are filled up with zeros, longer ones cut to ``width``."""
    values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False))
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0)) if width is None else width
    if (lengths == width).all():
        return values.reshape(len(column), width)
    longest = np.zeros((len(column), max(width, int(lengths.max(initial=0)))))
    longest[np.arange(longest.shape[1]) < lengths[:, None]] = values
    return longest[:, :width]


class _Block:
    """Some queries, and what tasks do for them."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, scale: int) -> None:
        self.ids, self.k, self.scale = ids, k, scale
        self.parts = np.array_split(queries.T, PARTS)

    def _scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of some rows, and their partial scores by part, row and query (the query's own row: none)."""
        width = sum(len(p) for p in self.parts)
        step = max(1, CELLS_AT_ONCE // len(self.ids))
        for batch in batches:
            rows = _matrix(batch["vector"], self.scale, width)
            ids = batch["vec_id"].to_numpy()
            for at in range(0, len(ids), step):
                some = np.split(rows[at : at + step], np.cumsum([len(p) for p in self.parts])[:-1], axis=1)
                yield ids[at : at + step], np.stack([a @ b for a, b in zip(some, self.parts)])

    def leading(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phase 1: of the rows that lead in any part, the k best scores of each query."""
        best = np.full((self.k, len(self.ids)), -np.inf)
        for ids, parts in self._scores(batches):
            total = np.where(ids[:, None] == self.ids, -np.inf, parts.sum(0))
            parts[:, np.isneginf(total)] = -np.inf
            k = min(self.k, len(ids))
            rows = np.sort(np.concatenate([np.argpartition(-part, k - 1, axis=0)[:k] for part in parts]), axis=0)
            found = np.take_along_axis(total, rows, axis=0)
            found[1:][rows[1:] == rows[:-1]] = -np.inf  # a row that leads in several parts counts once
            best = -np.sort(-np.concatenate([best, found]), axis=0)[: self.k]
        at, query = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best[at, query])], ["query", "score"])

    def sufficient(self, cutoffs: np.ndarray):
        """Phases 2 and 3: the rows whose scores reach the cutoffs; at most the k best of each task."""
        share = cutoffs / PARTS

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = np.zeros((3, 0), np.int64)  # query, score, vec_id
            for ids, parts in self._scores(batches):
                row, query = np.nonzero((parts >= share).any(0) & (ids[:, None] != self.ids))
                score = parts[:, row, query].sum(0)
                high = score >= cutoffs[query]
                found = np.stack([query[high], score[high].astype(np.int64), ids[row[high]]])
                best = self._best(np.concatenate([best, found], axis=1))
            query, score, vec_id = best
            columns = [query, self.ids[query], vec_id, score]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "query_id", "vec_id", "score"])

        return run

    def _best(self, found: np.ndarray) -> np.ndarray:
        """The k best rows of each query, ties by the smaller vec_id."""
        query, score, vec_id = found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        first = np.searchsorted(query, query)
        return found[:, np.arange(len(query)) - first < self.k]


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = TOP,
    vector: str = "embedding",
    scale: int = SCALE,
) -> DataFrame:
    """Per query its ``k`` best rows of ``vectors``: query_id, rank (from 1), vec_id and score.

    Both tables have ``vec_id`` and ``vector``, an array of numbers that are scaled by ``scale`` and
    rounded down. Scores are the inner products of the results, ties go to the smaller vec_id.
    Rows with the query's own vec_id are left out. All results stay exact while scores are
    below 2^53.

    Vectors that are null or hold null or non-finite components take no part, nor do rows
    without vec_id. Shorter vectors count as filled up with zeros. Repeated rows of ``vectors`` each
    take a place; a repeated query is searched once. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors, queries = usable_vectors(vectors, vector), usable_vectors(queries, vector).distinct()
    blocks = -(-queries.count() // QUERIES_AT_ONCE)
    out = run_folder(spark, "nearest")
    schema = "query_id long, rank int, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(f"{out}/block=-1")
    for number in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)) == number).toArrow()
        if not some.num_rows:
            continue
        some = some.combine_chunks().to_batches()[0]
        block = _Block(some["vec_id"].to_numpy(), _matrix(some["vector"], scale), k, scale)
        by_score = Window.partitionBy("query").orderBy(F.desc("score"))
        leading = vectors.mapInArrow(block.leading, "query long, score double")
        kth = leading.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") == k)
        cutoffs = np.full(some.num_rows, -np.inf)
        for query, score in kth.select("query", "score").collect():
            cutoffs[query] = score
        found = vectors.mapInArrow(block.sufficient(cutoffs), "query long, query_id long, vec_id long, score long")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        ranked.select("query_id", "rank", "vec_id", "score").write.parquet(f"{out}/block={number}")
    return spark.read.schema(schema).parquet(f"{out}/block=*")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, by integer inner product."""
    vectors = corpus_table(spark, base_dir, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
