"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary documents. Both hold the words
that the classes share, and then those that set the class apart. A short window of text that compresses
better with the toxic dictionary sounds toxic. Windows are single words inside a fixed carrier text: a
document's worst words then count, however long it is, and a word needs compressing only once. Characters
are written with two bytes, so that a match of a short word saves more than it costs. Savings are also added up
over the whole text, so that many mild words or a repeated one count as well.

How much the worst windows and the sums weigh is calibrated by a logistic regression on the training documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from math import log1p

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkinfer.llm.tables import corpus_table, stored

#: Training documents of each class at most, the first by a hash of their id.
TRAINING_DOCUMENTS = 10_000
SHARED_WORDS = 3_000
CLASS_WORDS = 1_500
CLASS_BYTES = 1 << 15
#: Least share of a class's documents with a word, and least evidence (G test) that it marks the class.
LEAST_SHARE = 0.008
LEAST_EVIDENCE = 15.0
LEVEL = 16
CARRIER = " the carrier of a single word 0123456789 "
ENCODING = "utf-16-le"
REMEMBERED_WORDS = 300_000
WORD = r"[^\x00-/:-@\[-`{-\x7F]+"
FOLDS = 5
#: What is measured of a text: its largest saving, the sum of its three largest, and the share of its different words
#: that save two bytes; then over all its words the sums of savings from two and from three bytes on, the
#: shares of such words, and the number of words. Sums and the number are logarithms.
FEATURES = ("top", "top3", "share", "sum2", "sum3", "share2", "share3", "size")


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that never serve as training: a fifth by their id, and those without one."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


@lru_cache(maxsize=1)  # a worker process keeps it from task to task
def word_savings(ordinary: bytes, toxic: bytes) -> Callable[[str], int]:
    """A function giving the bytes that the toxic dictionary saves over the ordinary one on a word."""
    compressors = []
    for content in (ordinary, toxic):
        settings = zstd.ZstdCompressionParameters.from_level(
            LEVEL,
            source_size=128,
            dict_size=len(content),
            write_content_size=0,
            write_dict_id=0,
        )
        words = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=settings)
        compressors.append(zstd.ZstdCompressor(dict_data=words, compression_params=settings))

    @lru_cache(maxsize=REMEMBERED_WORDS)
    def saved(word: str) -> int:
        window = f"{CARRIER}{word} ".encode(ENCODING, "replace")
        with_ordinary, with_toxic = (len(c.compress(window)) for c in compressors)
        return with_ordinary - with_toxic

    return saved


@dataclass
class Distances:
    """Compression lengths of words with an ordinary and a toxic dictionary."""

    ordinary: bytes
    toxic: bytes

    def features(self, text: str) -> tuple[float, ...]:
        """The measures that ``FEATURES`` names."""
        words = re.findall(WORD, text.lower())
        if not words:
            return (0.0,) * len(FEATURES)
        save = word_savings(self.ordinary, self.toxic)
        by_word = {word: save(word) for word in set(words)}
        best = sorted(by_word.values(), reverse=True)
        two = [s for s in map(by_word.__getitem__, words) if s >= 2]
        three = [s for s in two if s >= 3]
        shares = len(two) / len(words), len(three) / len(words)
        worst = float(best[0]), float(sum(best[:3])), sum(s >= 2 for s in best) / len(best)
        return *worst, log1p(sum(two)), log1p(sum(three)), *shares, log1p(len(words))


def _content(shared: list[str], own: list[str]) -> bytes:
    """A dictionary: what stands last is cheapest to refer to.

    The class's own words take up to ``CLASS_BYTES``; the first ones are left out if there are more.
    """
    room = accumulate(len(f"{word} ".encode(ENCODING)) for word in reversed(own))
    fitting = sum(size < CLASS_BYTES - 2 for size in room)
    own_part = f" {' '.join(own[len(own) - fitting :])} ".encode(ENCODING).rjust(CLASS_BYTES, b".")
    return " ".join(shared).encode(ENCODING) + own_part + CARRIER.encode(ENCODING)


def train_distances(training: DataFrame) -> Distances:
    """Dictionaries from the columns text and toxic of the training documents.

    Words are counted by the documents that hold them; only the most telling and the most frequent
    words reach the driver.
    """
    toxic, ordinary = training.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    counts = training.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("o")
    )
    counts = stored(counts.where("t + o >= 3"), "toxicity")

    def part(k: str, n: int) -> str:
        """Log-likelihood of ``k`` hits in ``n`` documents over that at the shared rate."""
        expected = f"({n} * (t + o) / {toxic + ordinary})"
        return f"coalesce({k} * ln({k} / {expected}), 0) + coalesce(({n} - {k}) * ln(({n} - {k}) / nullif({n} - {expected}, 0)), 0)"

    evidence = F.expr(f"2 * ({part('t', toxic)} + {part('o', ordinary)})")
    more_toxic = F.col("t") * ordinary > F.col("o") * toxic
    telling = {}
    for label, seen, size, side in ((1, "t", toxic, more_toxic), (0, "o", ordinary, ~more_toxic)):
        rows = counts.where(side & (evidence > LEAST_EVIDENCE) & (F.col(seen) >= LEAST_SHARE * size))
        rows = rows.orderBy(evidence.desc(), "word").limit(CLASS_WORDS).select("word")
        telling[label] = [word for (word,) in rows.collect()]
    frequent = counts.orderBy(F.expr("t + o").desc(), "word").limit(SHARED_WORDS + 2 * CLASS_WORDS).select("word")
    marked = set(telling[0]) | set(telling[1])
    shared = [word for (word,) in frequent.collect() if word not in marked]
    # Ordinary text has few words of its own: the next frequent ones fill its part.
    filled = telling[0] + shared[SHARED_WORDS:]
    base = shared[:SHARED_WORDS][::-1]
    return Distances(_content(base, filled[::-1]), _content(base, telling[1][::-1]))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, the intercept first, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    penalty = ridge * len(x) * np.diag([0.0] + [1.0] * features.shape[1]) + 1e-9 * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - penalty @ weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _measured(texts: DataFrame, distances: Distances, keep: str, kind: str) -> DataFrame:
    """Features of each text, beside the column ``keep``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([distances.features(text or "") for text in batch["text"].to_pylist()]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch[keep], *map(pa.array, rows.T.copy())], [keep, *FEATURES])

    return texts.select(keep, F.col("text").cast("string").alias("text")).mapInArrow(
        run, ", ".join([f"{keep} {kind}", *(f"{name} double" for name in FEATURES)])
    )


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score (0 to 1) and predicted (score of 0.5 or more).

    Learns from at most ``most`` toxic and as many ordinary rows of ``labels`` (doc_id, toxic), none of them
    held out; null labels are ignored. Without both classes, every score is the share of toxic labels. Null and
    empty texts all get one score, that of a text without any sign of toxicity. Other columns are ignored.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", F.col("toxic").cast("int"))
    order = (F.xxhash64("doc_id"), "doc_id")
    chosen = usable.where("toxic = 1").orderBy(*order).limit(most).unionByName(
        usable.where("toxic = 0").orderBy(*order).limit(most)
    )
    # At most 2 * most short rows.
    texts = docs.where("text is not null").select("doc_id", "text")
    training = stored(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity")
    classes = dict(training.groupBy("toxic").count().collect())
    share = classes.get(1, 0) / max(sum(classes.values()), 1)
    if len(classes) == 2:
        distances = train_distances(training)
        rows = np.array(_measured(training, distances, "toxic", "int").collect(), float)
        weights = fit_logistic(rows[:, 1:], rows[:, 0])
    else:
        distances = Distances(_content([], []), _content([], []))
        weights = np.array([np.log(max(share, 1e-6) / max(1 - share, 1e-6)), *[0] * len(FEATURES)])
    scored = _measured(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), distances, "doc_id", "long")
    level = sum(float(w) * F.col(c) for w, c in zip(weights[1:], FEATURES)) + float(weights[0])
    score = 1 / (1 + F.exp(-level))
    return scored.select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    return score_toxicity(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels"))
