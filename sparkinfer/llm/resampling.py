"""Selecting documents that resemble good ones, by importance resampling.

Two bag-of-n-gram models over hashed buckets are counted, one of the target (documents labelled good) and
one of all raw text. The ratio of a document's likelihoods under them is its importance weight (Xie et al.,
2023). Adding Gumbel noise to the logarithms and taking the k largest draws k documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkinfer.llm.tables import corpus_table, stored
from sparkinfer.llm.words import chunks, xxh64

BUCKETS = 10_000
NGRAMS = (1, 2)
#: Values that may be sorted in one place to find the k-th largest.
SORTED_AT_ONCE = 10_000
SEED = 7
#: Good documents at most that the target model is counted on, the first by a hash of their id.
TARGET_DOCUMENTS = 100_000


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """By chunk: n-gram buckets, the text that each belongs to, and the number of texts."""
    for chunk in chunks(texts, lower=True):
        buckets, owners = [], []
        for n in NGRAMS:
            starts, lengths, bounds = chunk.spans(n)
            buckets.append((xxh64(chunk.data, starts, lengths, n) % np.uint64(BUCKETS)).astype(np.int64))
            owners.append(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)))
        yield np.concatenate(buckets), np.concatenate(owners), len(chunk.bounds) - 1


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """Counts of every bucket in all texts and in those with is_target, shape (2, buckets).

    Tasks add up their own documents; only one number for each bucket and model leaves them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            target = batch.filter(batch["is_target"])
            for model, texts in enumerate((batch["text"], target["text"])):
                for buckets, _, _ in _features(texts):
                    counts[model] += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(range(2 * BUCKETS)), pa.array(counts.reshape(-1))], ["at", "n"])

    parts = docs.select("text", "is_target").mapInArrow(run, "at long, n long")
    counts = np.zeros(2 * BUCKETS, np.int64)
    for at, n in parts.groupBy("at").agg(F.sum("n")).collect():
        counts[at] = n
    return counts.reshape(2, BUCKETS)


def kth_largest(values: DataFrame, k: int) -> float:
    """The exact k-th largest value of the only column, by counting in ever narrower ranges."""
    (column,) = values.columns
    value = F.col(column)
    low, high = values.agg(F.min(value), F.max(value)).first()
    above = 0
    while low < high:
        width = (high - low) / SORTED_AT_ONCE
        inside = values.where((value >= low) & (value <= high))
        place = F.least(F.floor((value - low) / width), F.lit(SORTED_AT_ONCE - 1)).alias("place")
        counts = inside.groupBy(place).agg(F.count("*"), F.min(value), F.max(value)).collect()
        for _, n, least, most in sorted(counts, reverse=True):
            if above + n >= k:
                break
            above += n
        low, high = least, most
        if n <= SORTED_AT_ONCE:
            rest = values.where((value >= low) & (value <= high)).orderBy(value.desc()).limit(k - above).collect()
            return rest[-1][0]
    return low


def resample(
    docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = SEED, most: int = TARGET_DOCUMENTS
) -> DataFrame:
    """Per row of ``docs``: doc_id, log_weight, sampling_key and kept.

    ``share`` of the rows are kept, those with the largest keys (and any that tie with the last). By default it
    is the share of good documents (quality 1) among the labelled ones. Null labels are ignored; without
    labels everything is kept. A null text has weight 1. The target model is counted on at most ``most`` good
    documents, so their ids go to every task and no text is shuffled; the model of raw text covers all rows.
    """
    good, rated = labels.agg(F.count_if(F.col("quality") == 1), F.count("quality")).first()
    share = good / rated if share is None and rated else 1.0 if share is None else share
    good_ids = labels.where("quality = 1").select(F.col("doc_id").alias("_good")).distinct()
    target = F.broadcast(good_ids.orderBy(F.xxhash64("_good"), "_good").limit(most))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marked = texts.join(target, texts["doc_id"] == target["_good"], "left")
    raw, chosen = ngram_counts(marked.withColumn("is_target", F.col("_good").isNotNull())) + 1.0
    ratios = np.log(chosen / chosen.sum()) - np.log(raw / raw.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [np.zeros(0)]
            for buckets, owners, size in _features(batch["text"]):
                sums.append(np.bincount(owners, ratios[buckets], minlength=size))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(sums))], ["doc_id", "log_weight"])

    # A uniform number from the document's id and weight, so that reruns draw the same sample.
    uniform = (F.pmod(F.xxhash64("doc_id", "log_weight", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = texts.mapInArrow(run, "doc_id long, log_weight double")
    weighed = stored(weighed.withColumn("sampling_key", F.col("log_weight") - F.log(-F.log(uniform))), "resampling")
    k = round(share * weighed.count())
    least = kth_largest(weighed.select("sampling_key"), k) if k else float("inf")
    return weighed.withColumn("kept", F.col("sampling_key") >= least)


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance weight of every document, and whether the resampled corpus keeps it."""
    return resample(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels"))
