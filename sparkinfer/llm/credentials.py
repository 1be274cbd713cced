"""Secrets in texts: known forms, and strings that look random rather than like a name.

Known forms are assignments to a telling name, access keys and long hexadecimal numbers. Other
long strings are judged by two first-order Markov models of characters, one of random strings
and one of ordinary identifiers. A string is a secret when the first model explains it
better by a wide margin. Both models count character pairs over all labelled samples. By default the
random ones are drawn in the usual encodings of keys. The ordinary ones are the corpus's own long strings,
without those that look drawn themselves, and names composed of its words.
"""

from __future__ import annotations

import random
import re
from base64 import b64encode, urlsafe_b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkinfer.llm.tables import corpus_table

ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
KINDS = ("assign", "access", "hex", "random")
#: Characters of a long string; the last code stands for its start and any other character.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
PLAIN = ALPHABET.index("+")  # letters and digits come before
START = len(ALPHABET)
CODES = np.full(256, START, np.int64)
CODES[list(ALPHABET.encode())] = range(START)
STATES = START + 1
#: How much likelier, in natural logarithms, a string must be as a random one.
MARGIN = 15.0
#: Pairs that the overall frequency of a character counts for: so many, and a share of those seen.
BACKING = 5.0
LEANING = 0.1
#: Random strings drawn in each encoding, and how many times fewer in hexadecimal: its few characters
#: would otherwise crowd out the others' pairs, and its long runs have a known form anyway.
DRAWN = 16_000
FEWER_HEX = 8
#: Longest word that names are made up of, and characters of short texts that are counted together.
LONGEST_WORD = 12
AT_ONCE = 1 << 18
MASK = "[secret]"

Span = tuple[int, int, int]  # start, kind's place in KINDS, end


def known_spans(text: str) -> list[Span]:
    """Known forms in ``text``; each kind's matches don't overlap, and too short ones are dropped."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    for long in LONG.finditer(text):  # holds every hexadecimal run of that length whole
        for m in HEX.finditer(text, *long.span()):
            if len(m[0]) >= 16:
                found.append((m.start(), 2, m.end()))
    return sorted(found)


def _other_strings(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Long strings that no known form touches."""
    for m in LONG.finditer(text):
        if not any(start < m.end() and m.start() < end for start, _, end in known):
            yield m.span()


def _pairs(strings: list[str]) -> np.ndarray:
    """Counts of each character after each other, over all strings."""
    codes = CODES[np.frombuffer(("\n" + "\n".join(strings)).encode("latin-1", "replace"), np.uint8)]
    pair = codes[:-1] * STATES + codes[1:]
    return np.bincount(pair[codes[1:] != START], minlength=STATES * STATES)


def random_samples() -> list[str]:
    """Random strings in base62, both kinds of base64, and hexadecimal; the same ones on every call."""
    rng = random.Random(0)
    found = []
    for i in range(DRAWN):
        raw = rng.randbytes(rng.randint(12, 36))
        found += [b64encode(raw).decode(), urlsafe_b64encode(raw).decode()]
        found.append("".join(rng.choices(ALPHABET[:62], k=rng.randint(16, 48))))
        if i % FEWER_HEX == 0:
            found += [raw.hex(), raw.hex().upper()]
    return found


def pair_counts(samples: DataFrame) -> np.ndarray:
    """Character pairs of labelled samples (columns sample and secret), shape (2, states, states).

    Each task adds up its own samples first. What reaches the driver is one number for each
    label and pair, whatever the number of samples.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, STATES * STATES), np.int64)
        for batch in batches:
            for label in (0, 1):
                chosen = batch.filter(pc.equal(batch["secret"], bool(label)))
                counts[label] += _pairs([x for x in chosen["sample"].to_pylist() if x])
        yield _sparse(counts)

    return _collected(samples.select("sample", "secret").mapInArrow(run, "pair long, n long"))


def _sparse(counts: np.ndarray) -> pa.RecordBatch:
    at = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.reshape(-1)[at])], ["pair", "n"])


def _collected(parts: DataFrame) -> np.ndarray:
    counts = np.zeros(2 * STATES * STATES, np.int64)
    for pair, n in parts.groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    return counts.reshape(2, STATES, STATES)


def name_pairs(texts: list[str]) -> np.ndarray:
    """Character pairs of the names that can be composed of all words in ``texts``.

    Each run of words without punctuation gives names in the usual styles: like_this, LIKE_THIS, like-this,
    like/this, like.this and LikeThis. They show what names look like in a corpus that has few of them. The names
    themselves aren't built: their pairs follow from the pairs within words, those across the gap between
    two words, and the first characters of runs. Words of over ``LONGEST_WORD`` characters may be random and don't count.
    """
    data = np.frombuffer("\n".join(texts).encode("latin-1", "replace"), np.uint8)
    codes = CODES[data]
    at = np.flatnonzero(codes < PLAIN)
    opens = np.diff(at, prepend=-2) > 1
    lengths = np.diff(np.append(np.flatnonzero(opens), len(at)))
    short = np.repeat(lengths <= LONGEST_WORD, lengths)
    at, opens = at[short], opens[short]
    if not len(at):
        return np.zeros(STATES * STATES, np.int64)
    letters = codes[at]
    pair = letters[:-1] * STATES + letters[1:]
    # Words belong to one name if a single character, which is a space, lies between them.
    joined = (np.diff(at) == 2) & (data[at[1:] - 1] == ord(" "))
    inside = ~opens[1:]

    def counted(chosen: np.ndarray) -> np.ndarray:
        return np.bincount(pair[chosen], minlength=STATES * STATES).reshape(STATES, STATES)

    leading = inside & opens[:-1]
    first, later, across = counted(leading), counted(inside & ~leading), counted(joined)
    begins = np.bincount(letters[np.append(True, ~inside & ~joined)], minlength=STATES)
    return _styled(first, later, across, begins).reshape(-1)


def _styled(first: np.ndarray, later: np.ndarray, across: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Pairs of the names in every style, from those of a word's first two characters, of later ones and across gaps."""
    same = np.arange(STATES)
    lower, upper = same.copy(), same.copy()
    lower[:26], upper[26:52] = same[26:52], same[:26]
    total = np.zeros((STATES, STATES), np.int64)

    def add(pairs: np.ndarray, before: np.ndarray, after: np.ndarray) -> None:
        np.add.at(total, (before[:, None], after[None, :]), pairs)

    for separator, case in (("_", lower), ("_", upper), ("-", same), ("/", same), (".", same)):
        add(first + later, case, case)
        between = ALPHABET.index(separator)
        np.add.at(total[:, between], case, across.sum(1))
        np.add.at(total[between], case, across.sum(0))
        np.add.at(total[START], case, begins)
    add(first, upper, lower)
    add(later, lower, lower)
    add(across, lower, upper)
    np.add.at(total[START], upper, begins)
    return total


def _ordinary_pairs(docs: DataFrame, ratios: np.ndarray | None = None) -> np.ndarray:
    """Character pairs of the long strings without a known form, and of the names that all words make up.

    With ``ratios``, strings that are likelier random are left out, and names aren't counted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, STATES * STATES), np.int64)
        for batch in batches:
            found, waiting, size = [], [], 0
            for text in batch["text"].to_pylist():
                text = text or ""
                strings = (text[start:end] for start, end in _other_strings(text, known_spans(text)))
                found += [x for x in strings if ratios is None or _evidence(x, ratios) <= 0]
                if ratios is None:
                    waiting.append(text)
                    size += len(text)
                if size >= AT_ONCE:
                    counts[1] += name_pairs(waiting)
                    waiting, size = [], 0
            counts[0] += _pairs(found)
            counts[1] += name_pairs(waiting)
        yield _sparse(counts)

    return _collected(docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "pair long, n long"))


def corpus_pair_counts(docs: DataFrame) -> np.ndarray:
    """``pair_counts`` of drawn random strings and of the corpus's ordinary strings.

    Tokens of no known form lie among the latter. A model of all long strings tells them apart, and a second
    count leaves them out: a corpus with many tokens would otherwise take them for ordinary.
    """
    drawn = _pairs(random_samples()).reshape(STATES, STATES)
    strings, names = _ordinary_pairs(docs)
    first = log_ratios(np.stack([strings + names, drawn]))
    return np.stack([_ordinary_pairs(docs, first)[0] + names, drawn])


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """For each pair, how much likelier random strings continue that way (natural logarithm).

    Every chance leans a little on how often the second character occurs at all, and more so after a rare
    first one. A few pairs that the samples lack, as in words of another language, then prove nothing. A character
    that follows itself is no sign of a random string: rulers and padding consist of such pairs.
    """
    counts = counts[:, :, :START]
    alone = counts.sum(1, keepdims=True) + 0.5
    alone = alone / alone.sum(2, keepdims=True)
    seen = counts.sum(2, keepdims=True)
    backing = BACKING + LEANING * seen
    chances = np.log((counts + backing * alone) / (seen + backing))
    ratios = chances[1] - chances[0]
    same = np.arange(START)
    ratios[same, same] = np.minimum(ratios[same, same], 0)
    return ratios


def _evidence(string: str, ratios: np.ndarray) -> float:
    """How much likelier ``string`` is as a random one (natural logarithm)."""
    codes = CODES[np.frombuffer(string.encode(), np.uint8)]
    return float(ratios[np.append(START, codes[:-1]), codes].sum())


def secret_spans(text: str, ratios: np.ndarray, margin: float = MARGIN) -> list[Span]:
    """Known forms and random-looking strings of ``text``, by start and kind."""
    found = known_spans(text)
    extra = []
    for start, end in _other_strings(text, found):
        if _evidence(text[start:end], ratios) > margin:
            extra.append((start, 3, end))
    return sorted(found + extra)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, margin: float = MARGIN) -> DataFrame:
    """Per row of ``docs``: doc_id, the number of spans of each known kind, known_spans and spans.

    Spans read kind:start:end in characters, the end exclusive. A null text has none.
    """
    ratios = log_ratios(corpus_pair_counts(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [secret_spans(text or "", ratios, margin) for text in batch["text"].to_pylist()]
            known = [[span for span in spans if span[1] < 3] for spans in rows]
            numbers = [pa.array([sum(s[1] == kind for s in spans) for spans in known], pa.int64()) for kind in range(3)]
            texts = [pa.array(map(_joined, spans), pa.string()) for spans in (known, rows)]
            names = ["doc_id", "n_assign", "n_access", "n_hex", "known_spans", "spans"]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *numbers, *texts], names)

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, known_spans string, spans string"
    )


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with every run of overlapping spans replaced by one mask."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, margin: float = MARGIN) -> DataFrame:
    """``docs`` with all secrets masked in text, and n_chars counted anew where that column exists.

    No row is dropped, and a text without secrets stays as it is.
    """
    ratios = log_ratios(corpus_pair_counts(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch["text"].to_pylist()
            new = [text and masked(text, secret_spans(text, ratios, margin)) for text in old]
            yield _with_text(batch, old, new)

    return docs.mapInArrow(run, docs.schema)


def _with_text(batch: pa.RecordBatch, old: list[str | None], new: list[str | None]) -> pa.RecordBatch:
    columns = dict(zip(batch.schema.names, batch.columns))
    columns["text"] = pa.array(new, batch["text"].type)
    if "n_chars" in columns:
        sizes = zip(old, new, batch["n_chars"].to_pylist())
        columns["n_chars"] = pa.array([n if a == b else len(b) for a, b, n in sizes], batch["n_chars"].type)
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the known forms, and all spans."""
    found = find_secrets(corpus_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("known_spans", 256).alias("base_sha256"), "spans"
    )
