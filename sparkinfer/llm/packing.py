"""Packing tokenised documents into as few fixed-length training sequences as possible.

Best fit needs to see every document at once, but it only looks at lengths. So the plan is made
over the histogram of lengths, at most one count for each possible length: the longest first, each
into the fullest sequence that still has room. The plan is a short list of runs ("the next
1,000 pieces of 700 tokens go to these sequences at this offset"), and each piece takes its place by
joining its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkinfer.llm.tables import corpus_table, stored

MAX_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose ids a worker remembers; later new words are encoded each time they occur.
REMEMBERED_WORDS = 300_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


LETTERS = "".join(c for c in map(chr, range(0x41, 0x100)) if c.isalpha() and c not in "ªµº")
MARKS = "!#$%&*+,-./:;=?"
#: Western European letters with marks behind them, as most words are.
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([{re.escape(MARKS)}]*)")


class WordEncoder:
    """Token ids of texts, encoded word by word, with frequent words remembered.

    Right for tokenizers that split at white space and drop it, so that no token
    spans two words. Ids are packed as little-endian unsigned 32-bit numbers.

    Normalising and splitting a word takes most of the time of encoding it. If the tokenizer replaces
    letter by letter and parts letters from the marks behind them, such words go straight to its model.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = self._replaced_letters()
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}  # letters or marks alone, which more words share

    def _split(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _replaced_letters(self) -> dict[int, str] | None:
        """What the model gets for each letter, or None if that depends on the letters and marks around it."""
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        if not self.tokenizer.pre_tokenizer or any(re.fullmatch(f"[{LETTERS}{re.escape(MARKS)}]+", t) for t in added):
            return None
        letters = {ord(c): "".join(self._split(c)) for c in LETTERS}
        alone = self._split(LETTERS) == [LETTERS.translate(letters)]
        parted = all(self._split(f"{c}{MARKS}") == [letters[ord(c)], MARKS] for c in LETTERS)
        return letters if alone and parted else None

    def _encode_words(self, words: set[bytes]) -> Iterator[tuple[bytes, bytes]]:
        others, parts = [], self.parts
        if len(parts) >= REMEMBERED_WORDS:
            parts.clear()
        for word in words:
            text = word.decode()
            plain = PLAIN_WORD.fullmatch(text) if self.letters else None
            if not plain:
                others.append(text)
                continue
            ids = b""
            for part in plain.groups():
                part = part.translate(self.letters)
                if part not in parts:
                    parts[part] = _packed([token.id for token in self.model.tokenize(part)]) if part else b""
                ids += parts[part]
            yield word, ids
        codes = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        yield from ((text.encode(), _packed(code.ids)) for text, code in zip(others, codes))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.encode().split() for text in texts]
        new = set().union(*split).difference(self.known)
        full = len(self.known) >= REMEMBERED_WORDS
        self.known.update(self._encode_words(new))
        found = [b"".join(map(self.known.__getitem__, words)) for words in split]
        if full:
            for word in new:
                del self.known[word]
        return found


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def _encoder(path: str) -> WordEncoder:
    """One encoder for each worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """The token ids of every text and a closing 0, cut into pieces of ``max_tokens``.

    The last piece of a document may be shorter. Returns doc_id, piece (from 0), start (ids of
    the document before the piece), length and ids_crc32. A null text has only the closing id.
    """
    closing = END_ID.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = []
                texts = [text or "" for text in part["text"].to_pylist()]
                for doc, ids in zip(part["doc_id"].to_pylist(), encoder.encode(texts)):
                    ids += closing
                    for piece, start in enumerate(range(0, len(ids), 4 * max_tokens)):
                        cut = ids[start : start + 4 * max_tokens]
                        rows.append((doc, piece, start // 4, len(cut) // 4, zlib.crc32(cut)))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(run, PIECES)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns runs (length, first, last, sequence, each, offset): the pieces of that length with
    ranks first to last go to consecutive sequences from ``sequence`` on, ``each`` to a
    sequence, one behind the other from ``offset`` on. The work and the number of runs depend on
    the number of lengths, not on the counts.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: ranges of sequences (first, count)
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = min((r for r, ranges in room.items() if r >= length and ranges), default=None)
            if free is None:
                each = capacity // length
                room.setdefault(capacity, []).append((opened, -(-left // each)))
                opened += -(-left // each)
                continue
            first, count = room[free].pop()
            each = free // length
            full = min(count, left // each)
            if full == 0:
                each, full = left, 1
            runs.append((length, rank, rank + full * each - 1, first, each, capacity - free))
            room.setdefault(free - each * length, []).append((first, full))
            if count > full:
                room[free].append((first + full, count - full))
            rank, left = rank + full * each, left - full * each
    return runs


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``token_pieces`` with the sequence_id and offset at which each piece lies.

    Every row of ``docs`` is packed, rows that repeat a doc_id as well.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer_path, max_tokens), "packing")
    # One length may hold most pieces, so ranks are counted within shares of a length.
    shares = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares)))
    counts = stored(pieces.groupBy("length", "share").agg(F.count("*").alias("pieces")), "packing")
    histogram = {length: n for length, n in counts.groupBy("length").agg(F.sum("pieces")).collect()}
    plan = spark.createDataFrame(
        best_fit_plan(histogram, max_tokens),
        "length long, first long, last long, sequence long, each long, shift long",
    )
    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "share", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(before, ["length", "share"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    # The plan has a few runs for each possible length, whatever the number of documents.
    placed = ranked.join(F.broadcast(plan), "length").where("rank between first and last")
    place = F.col("rank") - F.col("first")
    return placed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
        (F.col("shift") + place % F.col("each") * F.col("length")).alias("offset"),
    )


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(corpus_table(spark, base_dir, "documents"), default_tokenizer())
