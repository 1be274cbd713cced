"""Removal of long passages that earlier documents already hold, by recompression.

Every sequence of 13 words (a window) that also occurs in a document of smaller doc_id is
removed. Recompression names the words of all texts alike, and then, in rounds, pairs of
neighbouring names: a pair joins when the first name is a left one and the second a right one.
A name is a hash of what it stands for, so every task gives equal passages equal names without
asking another, except near the passage's ends. After two rounds every window holds at least
one inner name that does not depend on the text around the window. The least of them leads all
copies of the window to the same bucket, where the windows themselves are compared.

Repeated single words (runs) stay apart: a window does not show how long a run is, so a name for
the whole run would differ between copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkinfer.llm.tables import corpus_table
from sparkinfer.llm.words import Chunk, chunks, xxh64

WINDOW = 13
#: Words before and from a symbol's start that decide whether it starts there.
BEFORE, AFTER = 3, 3
CHUNK_BYTES = 1 << 23
MULTIPLIER = 0x9E3779B97F4A7C15
PACKED = "bucket long, docs binary, texts binary, starts binary, masks binary, windows binary"
#: Windows are compared across tasks by all 64 bits: fewer would match by chance where many share an anchor.
#: Beside its doc_id, a hash of the text says which row a window is from, if several rows have one doc_id.
FIELDS = {"docs": np.int64, "texts": np.int32, "starts": np.int32, "masks": np.uint8, "windows": np.uint64}


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A name for each ordered pair of names."""
    x = (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def join_pairs(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One round: neighbours of a left and a right name become one symbol."""
    right = (names >> np.uint64(17)) & np.uint64(1) == 1
    pair = np.append(~right[:-1] & right[1:], False)
    first = np.append(True, ~pair[:-1])
    joined = _mix(names, np.append(names[1:], names[:1]))
    return np.where(pair, joined, _mix(names, names[:1] * 0))[first], starts[first]


def _anchors(words: np.ndarray) -> np.ndarray:
    """For each window of ``words``, where the least inner symbol of the second round starts."""
    names, starts = words, np.arange(len(words))
    for _ in range(2):
        names, starts = join_pairs(names, starts)
    begins = np.zeros(len(words) + 1, np.int32)
    begins[starts + 1] = 1
    before = np.cumsum(begins)  # symbols that start before a word
    window = np.arange(len(words) - WINDOW + 1)
    best = before[window + BEFORE]
    last = before[window + WINDOW - AFTER + 1] - 2
    low = names[best]
    for step in range(1, int((last - best).max(initial=0)) + 1):
        other = before[window + BEFORE] + step
        name = names[np.minimum(other, last)]
        less = name < low
        best, low = np.where(less, np.minimum(other, last), best), np.where(less, name, low)
    return starts[best]


def _window_hashes(words: np.ndarray) -> np.ndarray:
    out = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for k in range(WINDOW):
        out = out * np.uint64(MULTIPLIER) + words[k : k + len(out)]
    return _mix(out, out)


def _repeated(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which entries share their hash with one of a smaller document."""
    order = np.argsort(hashes, kind="stable")
    sorted_hashes, by = hashes[order], docs[order]
    first = np.flatnonzero(np.append(True, sorted_hashes[1:] != sorted_hashes[:-1]))
    least = np.repeat(np.minimum.reduceat(by, first), np.diff(np.append(first, len(by))))
    out = np.empty(len(by), bool)
    out[order] = by > least
    return out


def _rows(buckets: np.ndarray, columns: dict[str, np.ndarray], used: np.ndarray | None) -> pa.RecordBatch:
    """A row for each bucket, each column of its entries packed into one binary value.

    ``used`` counts the windows of each entry, whose hashes follow each other in ``windows``.
    """
    order = np.argsort(buckets, kind="stable")
    edges = np.flatnonzero(np.append(True, np.diff(buckets[order]) != 0))
    ends = np.append(edges[1:], len(order))
    fields = {"bucket": pa.array(buckets[order][edges].astype(np.int64))}
    for name, kind in FIELDS.items():
        if name not in columns:
            fields[name] = pa.array([b""] * len(edges), pa.binary())
            continue
        values, cuts = columns[name].astype(kind), np.append(edges, len(order))
        if name == "windows":
            counts = used[order]
            total = np.cumsum(counts)
            first = np.cumsum(used) - used
            values = values[np.repeat(first[order] - (total - counts), counts) + np.arange(total[-1])]
            cuts = np.append((total - counts)[edges], total[-1])
        else:
            values = values[order]
        fields[name] = pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
    assert len(ends) == len(edges)
    return pa.RecordBatch.from_pydict(fields)


def _marks(
    docs: np.ndarray, texts: np.ndarray, starts: np.ndarray, masks: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Removed windows, packed by the bucket of their document: -1 - doc_id modulo ``buckets``."""
    return _rows(-1 - docs % buckets, {"docs": docs, "texts": texts, "starts": starts, "masks": masks}, None)


def _entries(
    chunk: Chunk, docs: np.ndarray, texts: np.ndarray, known: np.ndarray, buckets: int
) -> Iterator[pa.RecordBatch]:
    """The windows of a chunk by anchor, and those that repeat inside the chunk as removed.

    ``known`` tells which texts have a doc_id; the others take no part.
    """
    sizes = np.diff(chunk.bounds)
    if len(chunk.starts) < WINDOW:
        return
    words = xxh64(chunk.data, chunk.starts, chunk.lengths)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(words)) - chunk.bounds[owner]
    count = len(words) - WINDOW + 1
    whole = np.flatnonzero((owner[:count] == owner[WINDOW - 1 :]) & known[owner[:count]])
    if not len(whole):
        return
    hashes, anchor = _window_hashes(words)[whole], _anchors(words)[whole]
    owner, place = owner[whole], place[whole]
    repeated = _repeated(hashes, docs[owner])
    group = np.append(True, (np.diff(anchor) != 0) | (np.diff(owner) != 0))
    first = np.flatnonzero(group)
    bit = np.left_shift(1, place - place[first][np.cumsum(group) - 1])
    if repeated.any():
        gone = np.bitwise_or.reduceat(np.where(repeated, bit, 0), first)
        some = gone > 0
        yield _marks(docs[owner[first][some]], texts[owner[first][some]], place[first][some], gone[some], buckets)
    mask = np.bitwise_or.reduceat(np.where(repeated, 0, bit), first)
    some = mask > 0
    at, mask = first[some], mask[some]
    name = np.zeros(len(at), np.uint64)
    for k in range(-BEFORE, AFTER):
        name = _mix(name, words[anchor[at] + k])
    columns = {
        "docs": docs[owner[at]],
        "texts": texts[owner[at]],
        "starts": place[at],
        "masks": mask,
        "windows": hashes[~repeated],
    }
    used = np.bitwise_count(mask.astype(np.uint8)).astype(np.int64)
    yield _rows((name >> np.uint64(8)).astype(np.int64) % buckets, columns, used)


def _unpacked(table: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), FIELDS[name])


def repeated_windows(docs: DataFrame, buckets: int) -> DataFrame:
    """Every window that occurs in a document of smaller doc_id, packed by document bucket."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].fill_null(0).to_numpy()
            known = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            texts = batch["text_hash"].to_numpy()
            for chunk in chunks(batch["text"], size=CHUNK_BYTES):
                part = slice(chunk.first, chunk.first + len(chunk.bounds) - 1)
                yield from _entries(chunk, ids[part], texts[part], known[part], buckets)

    def compare(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return table
        owners, texts, starts, masks, windows = (_unpacked(table, name) for name in FIELDS)
        used = np.bitwise_count(masks).astype(np.int64)
        entry = np.repeat(np.arange(len(masks)), used)
        repeated = _repeated(windows, owners[entry])
        # The k-th window of an entry stands for the k-th set bit of its mask.
        bits = np.unpackbits(masks, bitorder="little").reshape(-1, 8)
        gone = bits.copy()
        gone[bits == 1] = repeated
        gone = np.packbits(gone, axis=1, bitorder="little")[:, 0]
        some = gone > 0
        if not some.any():
            return table.slice(0, 0)
        return pa.Table.from_batches([_marks(owners[some], texts[some], starts[some], gone[some], buckets)]).cast(table.schema)

    packed = docs.select("doc_id", "text", F.hash("text").alias("text_hash")).mapInArrow(split, PACKED)
    return packed.groupBy("bucket").applyInArrow(compare, PACKED)


def _covered(table: pa.Table) -> dict[tuple[int, int], np.ndarray]:
    """By doc_id and text hash, the first words of the removed windows."""
    owners, texts, starts, masks = (_unpacked(table, name) for name in ("docs", "texts", "starts", "masks"))
    entry, bit = np.nonzero(np.unpackbits(masks, bitorder="little").reshape(-1, 8))
    owners, texts, starts = owners[entry], texts[entry], starts[entry] + bit
    order = np.lexsort((texts, owners))
    owners, texts, starts = owners[order], texts[order], starts[order]
    first = np.flatnonzero(np.append(True, (np.diff(owners) != 0) | (np.diff(texts) != 0))[: len(owners)])
    return dict(zip(zip(owners[first].tolist(), texts[first].tolist()), np.split(starts, first[1:])))


def _kept(chunk: Chunk, text: int, windows: np.ndarray | None) -> tuple[int, int, bytes]:
    """Number of words, of removed words, and the kept words with single spaces between them."""
    a, b = int(chunk.bounds[text]), int(chunk.bounds[text + 1])
    if a == b:
        return 0, 0, b""
    starts, ends = chunk.starts[a:b], chunk.starts[a:b] + chunk.lengths[a:b]
    if windows is None:
        return b - a, 0, chunk.data[starts[0] : ends[-1]].tobytes()
    change = np.zeros(b - a + 1, np.int64)
    np.add.at(change, windows, 1)
    np.add.at(change, windows + WINDOW, -1)
    keep = np.cumsum(change)[:-1] == 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], keep, [False]))))
    runs = [chunk.data[starts[i] : ends[j - 1]].tobytes() for i, j in zip(edges[::2], edges[1::2])]
    return b - a, int((~keep).sum()), b" ".join(runs)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, kept_text, n_words and n_removed.

    A word goes when a window that covers it also starts in a document with a smaller doc_id;
    windows are judged on the whole input. kept_text has one space between words. A null text
    has no words. A row without doc_id keeps all its words and removes none elsewhere. Rows
    with the same doc_id are judged one by one and remove nothing from each other.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    buckets = 4 * max(docs.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    marks = repeated_windows(docs, buckets)

    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        windows = _covered(marks)
        texts = texts.combine_chunks()
        ids, hashes, rows = texts["doc_id"].to_pylist(), texts["text_hash"].to_pylist(), []
        if len(ids):
            for chunk in chunks(texts["text"].combine_chunks()):
                for i in range(len(chunk.bounds) - 1):
                    rows.append(_kept(chunk, i, windows.get((ids[chunk.first + i], hashes[chunk.first + i]))))
        total, removed, kept = zip(*rows) if rows else ((), (), ())
        return pa.table(
            {
                "doc_id": pa.array(ids, pa.int64()),
                "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                "n_words": pa.array(total, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
            }
        )

    own = -1 - F.pmod(F.coalesce("doc_id", F.xxhash64("text")), F.lit(buckets))
    texts = docs.withColumns({"bucket": own, "text_hash": F.hash("text")}).groupBy("bucket")
    return texts.cogroup(marks.groupBy("bucket")).applyInArrow(
        cut, "doc_id long, kept_text string, n_words long, n_removed long"
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many words are repeated passages, and the SHA-256 of the words that stay."""
    kept = remove_repeats(corpus_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
