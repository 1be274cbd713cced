"""SpotSigs document fingerprints and near-duplicate search.

A spot signature is a common word (anchor) with the two content words that follow it, other common
words skipped. Running text has many anchors and navigation or boilerplate has few, so the set of
a document's signatures stands for its prose (Theobald, Siddharth and Paepcke, 2008). Two sets can
only be alike if their sizes are. The search therefore splits documents by set size, looks for shared
rare signatures within a size class and the next one, and compares only pairs that can still reach the
wanted Jaccard similarity.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkinfer.llm.components import connected_components
from sparkinfer.llm.tables import corpus_table, stored

LEAST_LIKENESS = 0.8
#: Common words of English, German, French and Spanish.
ANCHORS = """
    a an and are as at be but by for from has he in is it its of on or that the this to was were will with
    als auf aus bei das dem den der des die ein eine er es für im in ist mit nicht sich sie und von zu
    au aux avec ce dans de des du elle en est et il la le les par pas pour qui que se sur un une
    al como con del el ella en es la las lo los más no para por que se su un una y
""".split()

#: Characters of a word: ASCII letters and digits and everything beyond ASCII.
IN_WORD = r"[^\x00-/:-@\[-`{-\x7F]"
BETWEEN = r"[\x00-/:-@\[-`{-\x7F]+"
#: Put before each anchor, so that later patterns needn't compare with all of them.
MARK = "\x01"
MARKED = rf"{MARK}[^ ]+ "
CONTENT = rf"[^{MARK} ][^ ]* "
ANCHOR_RUN = f"(?:{MARKED})++"
#: Anchors in a row with the next two content words. Matching moves past the row even where these are missing, so
#: every word is read a fixed number of times.
SPOTS = f"(?:(?=({ANCHOR_RUN}{CONTENT}(?:{MARKED})*+{CONTENT}))|(?={MARK})){ANCHOR_RUN}"


def any_of(words: list[str]) -> str:
    """A pattern for any of ``words`` that reads each shared beginning once."""
    rest: dict[str, list[str]] = {}
    for word in sorted(set(words)):
        rest.setdefault(word[:1], []).append(word[1:])
    return "(?:" + "|".join(first + any_of(ends) if first else "" for first, ends in sorted(rest.items(), reverse=True)) + ")"


def spot_signatures(text: Column) -> Column:
    """The distinct signatures of a text as sorted 32-bit hashes.

    Letters are lower-cased and only words count. A text with words but no complete signature has one
    signature, all its words; a text without words has none.
    """
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), BETWEEN, " ")), F.lit(" "))
    marked = F.regexp_replace(words, f"(?<= )(?={any_of(ANCHORS)} )", MARK)
    spots = F.filter(F.regexp_extract_all(marked, F.lit(SPOTS), F.lit(1)), lambda spot: spot != "")
    whole = F.when(F.length(words) > 2, F.array(F.hash(words))).otherwise(F.array().cast("array<int>"))

    def of_row(spot: Column) -> Column:
        """One hash for each different anchor of a row; all of them have the same two content words."""
        anchors = F.array_distinct(F.split(F.trim(F.regexp_extract(spot, ANCHOR_RUN, 0)), " "))
        content = F.array(F.regexp_replace(spot, MARKED, ""))
        return F.flatten(F.transform(content, lambda c: F.transform(anchors, lambda a: F.hash(F.concat(a, F.lit(" "), c)))))

    def hashes(found: Column) -> Column:
        each = F.flatten(F.transform(found, of_row))
        return F.when(F.size(found) > 0, F.array_sort(F.array_distinct(each))).otherwise(whole)

    # An array of one element gives the spots a name, so that they are extracted once.
    return F.get(F.transform(F.array(spots), hashes), F.lit(0))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 without comparing them if it can't reach ``least``.

    The smaller size over the larger one bounds it from above. Two empty sets are alike.
    """
    shared = F.size(F.array_intersect(a, b))
    bound = F.least(F.size(a), F.size(b)) / F.greatest(F.size(a), F.size(b), F.lit(1))
    return (
        F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0))
        .when((bound == 0) | (bound < least), F.lit(0.0))
        .otherwise(shared / (F.size(a) + F.size(b) - shared))
    )


def size_class(size: Column, least: float) -> Column:
    """Sets with a similarity of at least ``least`` lie in one class or in neighbouring ones."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / -math.log(least) + 1e-9)


def near_duplicate_groups(docs: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """Per doc_id, the smallest doc_id that near-duplicate links lead to: component_id.

    Documents link if their signature sets are alike to at least ``least`` (above 0). Equal sets are searched
    once. If two sets are that alike, they share one of their rarest few signatures; only those are
    joined. Rows without doc_id are left out.
    """
    marks = docs.where("doc_id is not null").select("doc_id", spot_signatures(F.coalesce("text", F.lit(""))).alias("spots"))
    marks = stored(marks.withColumn("set_id", F.xxhash64("spots")), "spotsigs")
    sets = stored(marks.groupBy("set_id").agg(F.min("doc_id").alias("node"), F.first("spots").alias("spots")), "spotsigs")
    spots = sets.select("node", F.size("spots").alias("size"), F.explode("spots").alias("spot"))
    rarity = spots.groupBy("spot").agg(F.count("*").alias("sets"))
    by_rarity = Window.partitionBy("node").orderBy("sets", "spot")
    rare = spots.join(rarity, "spot").withColumn("place", F.row_number().over(by_rarity))
    rare = rare.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1)
    rare = stored(rare.select("node", "spot", size_class(F.col("size"), least).alias("class")), "spotsigs")
    other = rare.select(
        F.col("node").alias("other"), "spot", F.explode(F.array("class", F.col("class") + 1)).alias("class")
    )
    pairs = rare.join(other, ["spot", "class"]).where("node <> other").select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")
    )
    left = sets.select(F.col("node").alias("a"), F.col("spots").alias("spots_a"))
    right = sets.select(F.col("node").alias("b"), F.col("spots").alias("spots_b"))
    alike = likeness(F.col("spots_a"), F.col("spots_b"), least) >= least
    links = pairs.distinct().join(left, "a").join(right, "b").where(alike).select("a", "b")
    components = connected_components(links)
    groups = sets.join(components, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    return marks.join(groups, "set_id").select("doc_id", "component_id")


def with_next(docs: DataFrame) -> DataFrame:
    """Columns id, text, spots (its signatures), next_text and next_spots.

    The next text is that of the next larger id, after the largest that of the smallest.

    Null texts are empty; null ids come first, and equal ids follow each other by text. Ids are cut into
    ranges, each ordered by itself. The first row of a range is also added to the end of the range before.
    """
    spark = docs.sparkSession
    smallest = -(2**63)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).withColumn("at", F.coalesce("id", F.lit(smallest)))
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(ranges)]
    least, cuts = rows.agg(F.min("at"), F.percentile_approx("at", steps, 10_000)).first()
    cuts = sorted({least, *(cuts or [])} - {None}) or [0]
    first = F.array(*[F.lit(c).cast("long") for c in cuts])
    own = F.size(F.filter(first, lambda c: c <= F.col("at")))
    before = F.when(F.col("own") > 1, F.col("own") - 1).otherwise(len(cuts))
    is_first = F.array_contains(first, F.col("at"))
    # A guest row carries the range before its own as a negative number.
    places = F.when(is_first, F.array("own", -before)).otherwise(F.array("own"))
    spread = rows.withColumn("own", own).select("id", "text", "at", F.explode(places).alias("place"))
    spread = spread.select("id", "text", "at", F.abs("place").alias("range"), (F.col("place") < 0).alias("guest"))
    spread = spread.repartition("range").withColumn("spots", spot_signatures(F.col("text")))
    order = Window.partitionBy("range").orderBy("guest", "at", "text")
    following = {f"next_{c}": F.lead(c).over(order) for c in ("text", "spots")}
    return spread.withColumns(following).where("not guest").select("id", "text", "spots", *following)


def edit_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document's fingerprint reacts to an edit of half its text.

    The edit replaces the last half of the characters by the beginning of the next document. A fingerprint
    lists the text's signatures. near_edited and near_next compare it with the edited text's and with
    the next document's.
    """
    texts = with_next(corpus_table(spark, base_dir, "documents"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    marked = texts.withColumn("edited", edited).select(
        F.col("id").alias("doc_id"),
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.col("spots").alias("own"),
        spot_signatures(F.col("edited")).alias("edited"),
        F.col("next_spots").alias("next"),
    )
    return marked.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.array_join(F.col("own").cast("array<string>"), " ").alias("fingerprint"),
        F.array_join(F.col("edited").cast("array<string>"), " ").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
