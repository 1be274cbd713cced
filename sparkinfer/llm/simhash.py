"""Near-duplicate documents by SimHash fingerprints, found through Golay-code buckets.

A fingerprint holds 64 bits; near copies differ in a few. Comparing all fingerprints is
quadratic, and buckets of equal bits miss pairs that differ inside the bucket's bits. Here
a fingerprint is cut into three segments. If two fingerprints differ in four bits or fewer,
then either a whole segment is equal, or two segments differ in exactly one bit each.
The first case meets on the segment's bits. For the second, each segment is decoded to the
nearest codeword of the Golay code; one bit away there are at most six nearest codewords, so
one side looks under its nearest pair of codewords and the other under all its near pairs.
Each pair that meets is verified by counting the differing bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkinfer.llm.components import connected_components
from sparkinfer.llm.golay import near_codewords
from sparkinfer.llm.tables import corpus_table, stored
from sparkinfer.llm.words import chunks, xxh64

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: First bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
LANES = np.uint64(0x0101010101010101)


def simhash(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the 64 bits that are set in over half of its hashes (none: zero)."""
    sizes = np.diff(bounds)
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    # Blocks of up to 255 hashes, so that eight bit counts fit into one 64-bit sum.
    blocks = -(-sizes[full] // 255)
    first = np.cumsum(blocks) - blocks
    starts = np.repeat(bounds[:-1][full] - 255 * first, blocks) + 255 * np.arange(blocks.sum())
    counts = np.empty((len(full), 8, 8), np.int64)  # text, byte, bit
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, starts)
        counts[:, :, bit] = np.add.reduceat(
            lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first
        )
    over = 2 * counts > sizes[full][:, None, None]
    out[full] = np.packbits(over.reshape(-1, 64), axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit number) of every text.

    A-Z are lower-cased first. Each run of ``shingle_words`` words counts as often as it
    occurs; a shorter text is one run. A null text or one without words has fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros(0, np.uint64)]
            for chunk in chunks(batch["text"], lower=True):
                starts, lengths, bounds = chunk.spans(shingle_words)
                parts.append(simhash(xxh64(chunk.data, starts, lengths, SEED), bounds))
            found = pa.array(np.concatenate(parts).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "fingerprint"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id long, fingerprint long")


def _segments(bits: np.ndarray) -> list[np.ndarray]:
    return [(bits >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]


def _keys(near: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Bucket keys of each fingerprint: its segments, and its nearest (``near``: all near) codeword pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["fingerprint"].to_numpy()
            parts = _segments(bits.view(np.uint64))
            keys = [(i << 24) | part for i, part in enumerate(parts)]
            owners = [bits] * 3
            codes = [near_codewords(part) for part in parts]
            for i, j in ((0, 1), (0, 2), (1, 2)):
                (a, in_a), (b, in_b) = codes[i], codes[j]
                if not near:
                    a, in_a, b, in_b = a[:, :1], in_a[:, :1], b[:, :1], in_b[:, :1]
                used = in_a[:, :, None] & in_b[:, None, :]
                keys.append((((3 + i + j) << 24) | (a[:, :, None] << 12) | b[:, None, :])[used])
                owners.append(np.repeat(bits, used.sum((1, 2))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(np.concatenate(owners))], ["key", "fingerprint"]
            )

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Every pair of different fingerprints that differ in ``max_bits`` (four at most) bits or fewer.

    ``prints`` holds each fingerprint once. Returns the columns low and high.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    keys = "key long, fingerprint long"
    one = prints.select("fingerprint").mapInArrow(_keys(near=False), keys)
    other = prints.select("fingerprint").mapInArrow(_keys(near=True), keys)
    one = one.withColumnRenamed("fingerprint", "low")
    other = other.withColumnRenamed("fingerprint", "high")
    close = (F.col("low") < F.col("high")) & (F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_bits)
    # A fingerprint has dozens of keys, which Spark's size estimate leaves out: it would broadcast far too many rows.
    return one.hint("merge").join(other, (one.key == other.key) & close).select("low", "high").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs``.

    Documents link when their fingerprints differ in ``max_bits`` bits or fewer;
    component_id is the smallest doc_id that links lead to, the document's own included.
    A row without doc_id gets its fingerprint, links to nothing and has no component_id.
    Rows that repeat a doc_id are all returned.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    # Copies share a fingerprint, so only one document of each takes part in the search.
    nodes = stored(
        prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash"
    )
    links = fingerprint_links(nodes, max_bits)
    # Fingerprints grow with the documents, but their files are small: without hints Spark broadcasts millions of them.
    low = nodes.select(F.col("fingerprint").alias("low"), F.col("node").alias("a")).hint("merge")
    high = nodes.select(F.col("fingerprint").alias("high"), F.col("node").alias("b")).hint("merge")
    components = connected_components(links.join(low, "low").join(high, "high").select("a", "b"))
    groups = nodes.join(components.hint("merge"), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups.hint("merge"), "fingerprint", "left").select(
        "doc_id",
        "fingerprint",
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint (16 hex digits) and near-duplicate group."""
    groups = near_duplicate_groups(corpus_table(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of smallest doc_id of each near-duplicate group.

    Rows without doc_id stay; rows that repeat a kept doc_id stay together.
    """
    groups = near_duplicate_groups(docs)
    dropped = groups.where("component_id < doc_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
