"""Words and hashes of whole text batches with NumPy, without a Python object per word.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D, so it is
the same run of characters in the decoded text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 21
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

PRIME = [
    np.uint64(p)
    for p in (
        11400714785074694791,
        14029467366897019727,
        1609587929392839161,
        9650029242287828579,
        2870177450012600261,
    )
]


@dataclass
class Chunk:
    """Some consecutive texts of a batch, with single spaces between the words of each."""

    first: int  # the first text's place in its batch
    data: np.ndarray  # bytes, padded with eight zeros
    starts: np.ndarray  # of each word in data
    lengths: np.ndarray  # of each word in bytes
    bounds: np.ndarray  # text i holds the words from bounds[i] to bounds[i + 1]

    def spans(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and byte length of every run of ``size`` words, and each text's bounds among them.

        A text of fewer words gives one run of all its words; one without words gives none.
        """
        count = np.diff(self.bounds)
        runs = np.where(count == 0, 0, np.maximum(count - size + 1, 1))
        bounds = np.concatenate(([0], np.cumsum(runs)))
        first = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], runs)
        last = first + np.repeat(np.minimum(count, size) - 1, runs)
        starts = self.starts[first]
        return starts, self.starts[last] + self.lengths[last] - starts, bounds


def chunks(texts: pa.Array, lower: bool = False, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of an Arrow column (null: empty), about ``size`` bytes at a time."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        at = offsets[first : last + 1]
        yield _chunk(first, data[at[0] : at[-1]], at - at[0], lower)
        first = last


def _chunk(first: int, data: np.ndarray, offsets: np.ndarray, lower: bool) -> Chunk:
    inside = ~SPACES[data]
    edges = np.zeros(len(data) + 1, bool)  # a word begins or ends before this byte
    edges[1:-1] = inside[1:] != inside[:-1]
    if len(data):
        edges[0], edges[-1] = inside[0], inside[-1]
    cut = offsets[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < len(data))])
    touching = cut[inside[cut - 1] & inside[cut]]  # one text's last word meets the next one's first
    edges = np.sort(np.concatenate((np.flatnonzero(edges), touching, touching)))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.searchsorted(starts, offsets)
    keep = inside
    follow = ends[ends < len(data)]
    follow = follow[SPACES[data[follow]]]
    keep[follow] = True
    clean = LOWER[data] if lower else data.copy()
    clean[follow] = 0x20
    clean = np.concatenate((clean[keep], np.zeros(8, np.uint8)))
    lengths = ends - starts
    spaced = np.zeros(len(ends), np.int64)
    spaced[np.searchsorted(ends, follow)] = 1
    step = np.cumsum(lengths + spaced)
    return Chunk(first, clean, step - lengths - spaced, lengths, bounds)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0) -> np.ndarray:
    """XXH64 of many byte spans of ``data``, which needs eight spare bytes at its end.

    Spans of one length are hashed together, one vector operation a step.
    """
    out = np.empty(len(starts), np.uint64)
    if not len(starts):
        return out
    short = int(lengths.max()) < 1 << 16
    order = np.argsort(lengths.astype(np.uint16) if short else lengths, kind="stable")
    by_length = lengths[order]
    ends = np.append(np.flatnonzero(np.diff(by_length)) + 1, len(order))
    begin = 0
    eight = np.ndarray(len(data) - 7, "V8", data, strides=(1,))
    for end in ends.tolist():
        rows, size = order[begin:end], int(by_length[begin])
        if end - begin < 16 or size > 512:
            out[rows] = [
                xxhash.xxh64_intdigest(data[a : a + size].data, seed) for a in starts[rows].tolist()
            ]
        else:
            for a in range(0, len(rows), 1 << 14):
                part = rows[a : a + (1 << 14)]
                out[part] = _xxh64_equal(eight, starts[part], size, np.uint64(seed))
        begin = end
    return out


def _xxh64_equal(eight: np.ndarray, at: np.ndarray, size: int, seed: np.uint64) -> np.ndarray:
    """XXH64 of spans that all have ``size`` bytes."""
    p1, p2, p3, p4, p5 = PRIME

    def load(k: int) -> np.ndarray:
        return eight[at + k].view("<u8")

    done = 0
    with np.errstate(over="ignore"):
        if size >= 32:
            lanes = [np.full(len(at), s) for s in (seed + p1 + p2, seed + p2, seed, seed - p1)]
            while done + 32 <= size:
                for i in range(4):
                    lanes[i] = _turn(lanes[i] + load(done + 8 * i) * p2, 31) * p1
                done += 32
            h = sum(_turn(v, b) for v, b in zip(lanes, (1, 7, 12, 18)))
            for v in lanes:
                h = (h ^ (_turn(v * p2, 31) * p1)) * p1 + p4
        else:
            h = np.full(len(at), seed + p5)
        h += np.uint64(size)
        while done + 8 <= size:
            h = _turn(h ^ (_turn(load(done) * p2, 31) * p1), 27) * p1 + p4
            done += 8
        if done + 4 <= size:
            h = _turn(h ^ ((load(done) & np.uint64(0xFFFFFFFF)) * p1), 23) * p2 + p3
            done += 4
        if done < size:
            rest = load(done)
            for k in range(size - done):
                h = _turn(h ^ ((rest >> np.uint64(8 * k) & np.uint64(255)) * p5), 11) * p1
        h = (h ^ (h >> np.uint64(33))) * p2
        h = (h ^ (h >> np.uint64(29))) * p3
        return h ^ (h >> np.uint64(32))
