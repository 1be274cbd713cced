"""Quality rules for documents and their hosts.

Each text is measured by plain rules. A host whose documents mostly fail them is judged as a
whole: its failure rate is shrunk towards the rate of all hosts, by a beta prior fitted to the
hosts' rates, so that a few bad documents don't condemn a small host. The verdict then
goes back to all documents of the host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkinfer.llm.tables import corpus_table, stored

WORD = r"[^\\x20\\x09-\\x0D]+"
SYMBOL = r"[#*$%&|<>]"
LEAST_WORDS = 10
#: Highest percentage of words in repeated windows, and highest shrunk failure rate of a host.
MOST_REPEATED = 20
MOST_FAILURES = 0.5

#: One hash for each run of five words, with its place.
WINDOWS = """
    transform(
        if(size(hashes) >= 5, sequence(0, size(hashes) - 5), array()),
        i -> struct(xxhash64(hashes[i], hashes[i + 1], hashes[i + 2], hashes[i + 3], hashes[i + 4]) as h, i as i)
    )
"""
#: Places of the windows that have an equal neighbour once all are sorted by hash.
REPEATED = """
    array_sort(transform(
        filter(windows, (w, k) -> w.h <=> get(windows, k - 1).h or w.h <=> get(windows, k + 1).h),
        w -> w.i
    ))
"""
#: Words under the repeated windows: each adds the words up to the next one, five at most.
COVERED = """
    aggregate(
        repeated, named_struct('words', 0L, 'end', 0),
        (a, i) -> named_struct('words', a.words + i + 5 - greatest(a.end, i), 'end', i + 5),
        a -> a.words
    )
"""


def text_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and measures of its column text (null: no words).

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a word that equal
    an earlier line) and n_repeat_words (words in a run of five words that the text holds
    twice or more). ``keep`` must not use these names.
    """
    words = docs.withColumn("text", F.coalesce("text", F.lit(""))).select(
        *keep,
        F.expr(f"regexp_extract_all(text, '{WORD}', 0)").alias("words"),
        F.expr(f"filter(split(text, '\\n'), line -> line rlike '{WORD}')").alias("lines"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
    )
    hashed = words.select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("transform(words, w -> xxhash64(w))").alias("hashes"),
    )
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    windows = hashed.select(*keep, *measures, F.expr(f"sort_array({WINDOWS})").alias("windows"))
    repeated = windows.select(*keep, *measures, F.expr(REPEATED).alias("repeated"))
    return repeated.select(*keep, *measures, F.expr(COVERED).alias("n_repeat_words"))


def host_verdicts(judged: DataFrame, most_failures: float = MOST_FAILURES) -> DataFrame:
    """Per host: documents, failures, failure_rate (shrunk) and host_failed.

    ``judged`` has the columns host and failed. The prior is a beta distribution with the mean of the
    hosts' rates and their variance, less the part that chance alone explains. Documents without a
    host (null) form no host and get no verdict.
    """
    hosts = judged.where("host is not null").groupBy("host").agg(
        F.count("*").alias("documents"), F.count_if("failed").alias("failures")
    )
    hosts = stored(hosts, "quality").withColumn("rate", F.col("failures") / F.col("documents"))
    mean, spread, chance = hosts.agg(F.avg("rate"), F.var_pop("rate"), F.avg(1 / F.col("documents"))).first()
    if mean is None:
        mean, spread, chance = 0.0, 0.0, 0.0
    inside = mean * (1 - mean)
    strength = max(inside / max(spread - inside * chance, 1e-4) - 1, 1.0)
    rate = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return hosts.select("host", "documents", "failures", rate.alias("failure_rate")).withColumn(
        "host_failed", F.col("failure_rate") > most_failures
    )


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per row of ``docs``: doc_id, its measures, base_failed, its host's failure_rate and kept.

    A document fails by itself with fewer than 10 words or more than 20% of its words in repeated
    runs. It is kept if neither it nor its host fails.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col(host).alias("host"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = stored(text_measures(rows, ["doc_id", "host"]).withColumn("base_failed", failed), "quality")
    hosts = host_verdicts(measured.select("host", F.col("base_failed").alias("failed")))
    joined = measured.join(hosts.select("host", "failure_rate", "host_failed"), "host", "left")
    return joined.withColumn("kept", ~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))).drop(
        "host", "host_failed"
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule measures of every document, and whether the rules and its host's record keep it."""
    return judge_documents(corpus_table(spark, base_dir, "documents"))


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps.

    Rows that repeat a doc_id stay only if all of them do. Rows without doc_id stay.
    """
    rejected = judge_documents(docs).where("not kept").select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected, docs["doc_id"] == rejected["_rejected"], "left_anti")
