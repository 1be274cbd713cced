"""Nearest vectors, sampling towards a target and the source audit against brute-force versions."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sparkinfer.llm import divergence, nearest


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def vector_rows(seed: int, n: int = 400, width: int = 7):
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(0, 1) for _ in range(width)]) for i in range(-5, n)]
    same = [0.5] * width
    rows += [(n + i, same) for i in range(120)]  # many ties
    rows += [(2000, None), (2050, [0.1, None]), (2100, [float("nan")] * width), (2101, [float("inf")] * width)]
    rows += [(2150, []), (2200, [3.0, -1.0]), (None, same), (2250, [1.0] * (width + 2)), (7, rows[12][1])]
    rng.shuffle(rows)
    return rows


def brute_force_top(rows, queries, k):
    def whole(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v)

    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and whole(v)]
    want = set()
    for q, v in kept:
        if queries(q):
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in kept if i != q)
            want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return want


@pytest.mark.parametrize("at_once", [4096, 5])
def test_nearest_vectors(spark, monkeypatch, at_once):
    monkeypatch.setattr(nearest, "QUERIES_AT_ONCE", at_once)
    rows = vector_rows(1)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({"query": F.lit("x"), "score": F.lit("y")})
    got = nearest.top_inner_products(df.repartition(6), df.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, got.collect())) == sorted(brute_force_top(rows, lambda q: q % 50 == 0, 5))


def test_nearest_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (50, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    got = nearest.top_inner_products(few, few.where("vec_id = 0"))
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 128 * 256), (0, 2, 50, -256 * 256)]
    assert nearest.top_inner_products(few.limit(0), few).count() == 0
    assert nearest.top_inner_products(few, few.limit(0)).count() == 0


def brute_force_sample(docs, target, longest, percent, min_words):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
        return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    def buckets(texts):
        return Counter(zlib.crc32(run.encode()) % 10_000 for text in texts for run in runs(text)[1])

    s, t = buckets(text for _, text in docs), buckets(target)
    n_s, n_t = s.total(), t.total()
    rows = []
    for doc_id, text in docs:
        words, found = runs(text)
        at = [zlib.crc32(run.encode()) % 10_000 for run in found]
        gains = [math.floor(1000 * math.log((t[b] + 1) * (n_s + 10_000) / ((s[b] + 1) * (n_t + 10_000)))) for b in at]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None, len(words)])
    long = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(long[: percent * len(long) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


def brute_force_audit(docs, min_documents, top):
    rows, groups = [(lang or "", source or "", text or "") for lang, source, text in docs], {}
    terms = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text)) for _, _, text in rows]
    found = []
    for lang in {r[0] for r in rows}:
        own = [(source, t) for (at, source, _), t in zip(rows, terms) if at == lang]
        seen = Counter(term for _, t in own for term in set(t))
        kept = [term for term, n in seen.items() if n >= min_documents]
        groups = {source: Counter() for source, _ in own}
        for source, t in own:
            groups[source].update(t)
        whole = sum(groups.values(), Counter())

        def share(counts, kept=kept):
            size = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // size for t in kept}

        q, p = share(whole), {source: share(counts) for source, counts in groups.items()}
        for source in groups:
            pairs = [(-sum(abs(p[source][t] - p[other][t]) for t in kept), other) for other in groups if other != source]
            more = [(q[t] - p[source][t], t) for t in kept if groups[source][t] and p[source][t] > q[t]]
            for part, items in (("pair", sorted(pairs, key=lambda i: (i[0], i[1].encode()))), ("term", sorted(more, key=lambda i: (i[0], i[1].encode()))[:top])):
                found += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


def test_equal_subtrees_are_one_node():
    trees = divergence.SegmentTrees()
    one, two = trees.plant([0] * 64), trees.plant([0] * 63 + [4])
    assert len(trees.parts) == 7 + 7
    assert trees.difference(one, two, 100, 100) == 4 * 10**7
    assert trees.plant([0] * 64) == one
