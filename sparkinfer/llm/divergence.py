"""Audits how the vocabulary of each source differs from the other sources of its language.

Every source has a segment tree over the terms of its language, whose leaves are the term
counts. Equal subtrees are one node (hash-consing), which most are, because rare terms have few
different counts. The difference of two sources is summed by walking both trees at once, and each
pair of nodes is worked out once, wherever it recurs.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkinfer.llm.tables import corpus_table, stored

MIN_DOCUMENTS = 30
TOP_TERMS = 50
#: Added to every count, so that no probability is 0.
SMOOTHING = 5
#: Probabilities are whole billionths.
UNITS = 1_000_000_000
#: About how many terms the trees of one task span.
TERMS_AT_ONCE = 4096
#: Different terms that a task counts before it hands them on.
COUNTED_AT_ONCE = 500_000
#: By byte of UTF-8 text: A to Z become lower case, other ASCII characters but letters blank.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()

COUNTS = "lang string, source string, term string, n long, docs long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, plus a row without term for each source."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def hand_on() -> pa.RecordBatch:
        columns = [[], [], [], [], []]
        for (lang, source), terms in counts.items():
            found = docs[lang, source]
            rows = len(terms) + 1
            values = ([lang] * rows, [source] * rows, [None, *terms], [0, *terms.values()], [0, *(found[t] for t in terms)])
            for column, more in zip(columns, values):
                column.extend(more)
        counts.clear()
        docs.clear()
        types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        lang, source, term, n, n_docs = (pa.array(c, t) for c, t in zip(columns, types))
        return pa.RecordBatch.from_arrays(
            [lang, source, term.cast(pa.string()), n, n_docs], ["lang", "source", "term", "n", "docs"]
        )

    held = 0
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
            terms, group = text.translate(TERM_BYTES).split(), counts[lang, source]
            before = len(group)
            group.update(terms)
            docs[lang, source].update(set(terms))
            held += len(group) - before
            if held > COUNTED_AT_ONCE:
                yield hand_on()
                held = 0
    yield hand_on()


class SegmentTrees:
    """Binary trees over the same positions, in which equal subtrees are one node."""

    def __init__(self) -> None:
        self.parts: list[tuple] = []  # by node: its two halves, or the count of a leaf
        self._known: dict[tuple, int] = {}

    def _node(self, *parts: int | None) -> int:
        node = self._known.setdefault(parts, len(self.parts))
        if node == len(self.parts):
            self.parts.append(parts)
        return node

    def plant(self, counts: list[int]) -> int:
        """The root of the tree with these leaves."""
        level = [self._node(c) for c in counts] or [self._node(None)]
        while len(level) > 1:
            if len(level) % 2:
                level.append(self._node(None))  # an empty place, which no term takes
            level = [self._node(a, b) for a, b in zip(level[::2], level[1::2])]
        return level[0]

    def difference(self, one: int, two: int, size_one: int, size_two: int) -> int:
        """Sum over all positions of how far the two trees' probabilities lie apart.

        A count's probability depends on the size of its group, so each call keeps its own sums.
        """
        sums: dict[tuple[int, int], int] = {}

        def visit(x: int, y: int) -> int:
            if (x, y) not in sums:
                a, b = self.parts[x], self.parts[y]
                if a == (None,) or b == (None,):
                    sums[x, y] = 0
                elif len(a) == 1:
                    sums[x, y] = abs(probability(a[0], size_one) - probability(b[0], size_two))
                else:
                    sums[x, y] = visit(a[0], b[0]) + visit(a[1], b[1])
            return sums[x, y]

        return visit(one, two)


def probability(count: int, size: int) -> int:
    """The smoothed share of a term in ``UNITS``; ``size`` is the group's smoothed total."""
    return 1 + UNITS * (count + SMOOTHING) // size


def _probability(count: str, size: str) -> Column:
    """``probability`` of two columns, exact for all counts."""
    return F.expr(
        f"1 + (CAST({UNITS} AS DECIMAL(10, 0)) * CAST({count} + {SMOOTHING} AS DECIMAL(19, 0)))"
        f" div CAST({size} AS DECIMAL(19, 0))"
    )


def _differences(rows: pd.DataFrame) -> pd.DataFrame:
    """Differences of every two sources of a language over one block of its terms."""
    sources = rows[rows["term"].isna()].drop_duplicates("source")
    counted = rows[rows["term"].notna()].sort_values(["total", "term"], ascending=False)
    # Terms of like frequency lie side by side, so that many subtrees are equal.
    place = {term: i for i, term in enumerate(dict.fromkeys(counted["term"]))}
    leaves = {source: [0] * len(place) for source in sources["source"]}
    for source, term, n in zip(counted["source"], counted["term"], counted["n"].tolist()):
        leaves[source][place[term]] = n
    trees = SegmentTrees()
    groups = [(s, trees.plant(leaves.pop(s)), size) for s, size in zip(sources["source"], sources["size"].tolist())]
    found = []
    for (one, root_one, size_one), (two, root_two, size_two) in combinations(groups, 2):
        value = trees.difference(root_one, root_two, size_one, size_two)
        found += [(one, two, value), (two, one, value)]
    out = pd.DataFrame(found, columns=["source", "item", "value"])
    out.insert(0, "lang", rows["lang"].iloc[0])
    return out


def audit_sources(
    docs: DataFrame, *, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Per source of a language: its distance from each other source, and the terms it overuses most.

    Columns: lang, source, part, item, value and rank. In part ``pair`` the item is another
    source of the language and the value the summed difference of their term probabilities. In
    part ``term`` it is a term more frequent in the source than in the whole language, with the
    ``top_terms`` largest differences. Ranks go by falling value, then by item.

    Terms in fewer than ``min_documents`` documents of a language don't count. A null text, lang
    or source counts as empty; a source without terms is still compared. Repeated rows count
    each. Other columns are ignored. An empty table gives no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    of_term = Window.partitionBy("lang", "term")
    counts = (
        texts.mapInArrow(_count_terms, COUNTS)
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumn("total", F.sum("n").over(of_term))
        .withColumn("docs", F.sum("docs").over(of_term))
        .withColumn("first", F.row_number().over(of_term.orderBy("source")) == 1)
        .where(F.col("term").isNull() | (F.col("docs") >= min_documents))
    )
    counts = stored(counts.drop("docs"), "source-audit")
    by_lang = counts.groupBy("lang").agg(
        F.count_if(F.col("first") & F.col("term").isNotNull()).alias("terms"), F.sum("n").alias("lang_n")
    )
    groups = (
        counts.groupBy("lang", "source").agg(F.sum("n").alias("source_n")).join(by_lang, "lang")
        .withColumn("size", F.greatest(F.col("source_n") + SMOOTHING * F.col("terms"), F.lit(1)))
        .withColumn("lang_size", F.col("lang_n") + SMOOTHING * F.col("terms"))
        .withColumn("blocks", F.greatest(F.ceil(F.col("terms") / TERMS_AT_ONCE), F.lit(1)))
    )
    terms = counts.where("term IS NOT NULL").join(groups, ["lang", "source"])
    columns = ["lang", "block", "source", "term", "n", "total", "size"]
    # Each block of terms needs all sources, also those that have none of its terms.
    in_blocks = terms.withColumn("block", F.pmod(F.xxhash64("term"), "blocks")).select(*columns).unionByName(
        groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"term": F.lit(None).cast("string"), "n": F.lit(0), "total": F.lit(0)})
        .select(*columns)
    )
    pairs = (
        in_blocks.groupBy("lang", "block")
        .applyInPandas(_differences, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    overused = (
        terms.withColumn("value", _probability("n", "size") - _probability("total", "lang_size"))
        .where("n > 0 AND value > 0")
        .select("lang", "source", F.col("term").alias("item"), "value")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top_terms)
    )
    return (
        pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
        .unionByName(overused.withColumn("part", F.lit("term")))
        .select("lang", "source", "part", "item", "value", "rank")
    )


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the vocabulary of every source of the corpus differs from its language's other sources."""
    return audit_sources(corpus_table(spark, base_dir, "documents"))
