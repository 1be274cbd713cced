"""Main text of web pages, with a template deduced from the other pages of the same host.

Pages of a host come from one template. What belongs to it occurs equally often on each page, so its
tokens (elements by their path, and whole text blocks) have the same occurrence vector over the host's
pages: they form an equivalence class (Arasu and Garcia-Molina, 2003). Vectors are compared by a hash that adds
up over pages, so a host of any size needs no gathering. The fixed texts of the classes that cover nearly all
pages frame the slots, whose text is extracted, wherever it stands: a headline or lead may lie outside the element
with most of the article.

Menus, adverts, comments and the like are recognised by their elements' names, classes and roles. Layout
wrappers often have such a name too ("with-sidebar"), so an element with the article or most of the page's text stays.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkinfer.llm.tables import corpus_table, stored

#: Share of a host's pages that a template class covers, and pages needed before texts count as fixed.
SUPPORT = 0.9
LEAST_PAGES = 3

TOKEN = re.compile(
    r"""(?isx)
    <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b(?:[^<>"']|"[^"]*"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*+)>
    | <[!?][^<>]*+>
    | (?P<text>[^<]+|<)
    """
)
NAMED = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
CONTAINERS = set(
    "html body main article section div nav header footer aside form ul ol dl table menu dialog figure button select "
    "datalist".split()
)
OUTSIDE = {"nav", "footer", "aside", "menu", "dialog", "button", "select", "datalist"}
OUTSIDE_NAMES = re.compile(
    r"""(?ix)(?:^|[\s_-])(?:
    ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|complementary|menu|nav\w*|breadcrumbs?|footer|contentinfo
    |header|masthead|cookies?\w*|consent|notice|pop-?up|modal|dialog|comments?|repl(?:y|ies)|disqus|related|share|social
    |newsletter|subscri\w+|widget|login|search
    )(?:$|[\s_-])"""
)
#: What readers write, and links to other articles: these may hold articles of their own.
OTHERS_NAMES = re.compile(r"(?i)(?:^|[\s_-])(?:comments?|repl(?:y|ies)|disqus|related)(?:$|[\s_-])")
#: Share of a page's text above which an element stays whatever its name; comments can outgrow an article.
MOST = 0.5
MOST_OTHERS = 0.9


@dataclass(slots=True)
class Element:
    """A container of a page. Its parent is its place in the page's list of elements, -1 for none."""

    tag: str
    path: str
    parent: int
    never: bool  # outside the article by its tag, or inside such an element
    named: bool  # outside by its name, unless it holds the article
    others: bool  # by readers or about other articles, or inside such an element
    inner: bool  # an article or main element, or inside one
    size: int = 0
    core: bool = False  # is or holds the article


def _outside(elements: list[Element], texts: list[tuple[int, str]]) -> list[bool]:
    """Which elements lie outside the article."""
    for at, text in texts:
        if at >= 0:
            elements[at].size += len(text)
    total = sum(len(text) for _, text in texts)
    for e in reversed(elements):
        if e.parent >= 0:
            elements[e.parent].size += e.size
    articles = [e for e in elements if e.tag == "article" and not (e.never or e.others)]
    longest = max((e.size for e in articles), default=0)
    for e in articles:  # short ones beside a long one are teasers
        e.core = 2 * e.size >= longest
    for e in elements:
        e.core = e.core or (e.tag == "main" and not e.never)
    for e in reversed(elements):
        if e.core and e.parent >= 0:
            elements[e.parent].core = True
    outside: list[bool] = []
    for e in elements:
        stays = e.core or e.size > (MOST_OTHERS if e.others else MOST) * total
        outside.append(e.never or (e.named and not stays) or (e.parent >= 0 and outside[e.parent]))
    return outside


def blocks(html: str) -> tuple[list[tuple[int, str]], Counter]:
    """The text blocks outside menus and the like, and how often each path of elements occurs.

    A block has the number of its innermost element and its text, with one space for white space.
    """
    found: list[tuple[int, str]] = []  # place of the innermost element, text
    elements: list[Element] = []
    stack: list[int] = []  # places of the open elements
    parts: list[str] = []

    def close() -> None:
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                found.append((stack[-1] if stack else -1, text))
            parts.clear()

    for token in TOKEN.finditer(html):
        if text := token["text"]:
            parts.append(unescape(text))
            continue
        if not (tag := (token["tag"] or "").lower()):
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        close()
        if tag not in CONTAINERS:
            continue
        if token["end"]:
            for i in range(len(stack) - 1, -1, -1):
                if elements[stack[i]].tag == tag:
                    del stack[i:]
                    break
            continue
        names = " ".join(filter(None, (a or b or c for a, b, c in NAMED.findall(token["attributes"]))))
        parent = stack[-1] if stack else -1
        above = elements[parent] if stack else Element("", "", -1, False, False, False, False)
        named = tag == "form" or (tag not in ("html", "body") and bool(OUTSIDE_NAMES.search(names)))
        if tag == "header":
            named = named or not above.inner
        others = above.others or (named and bool(OTHERS_NAMES.search(names)))
        path = xxhash.xxh64_hexdigest(f"{above.path}/{tag}")  # of one length, however deep the element lies
        stack.append(len(elements))
        inner = above.inner or tag in ("article", "main")
        elements.append(Element(tag, path, parent, above.never or tag in OUTSIDE, named, others, inner))
    close()
    outside = _outside(elements, found)
    paths = Counter(e.path for e, out in zip(elements, outside) if not out)
    return [(at, text) for at, text in found if at < 0 or not outside[at]], paths


def _hash(text: str) -> int:
    """A signed 64-bit hash."""
    return int.from_bytes(xxhash.xxh64_digest(text), "big", signed=True)


def page_tokens(pages: DataFrame) -> DataFrame:
    """Per page: host, story (a hash of its longest block) and tokens.

    A token has its path (null for a text), the text's hash and how often it occurs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stories, tokens = [], []
            for html in batch["html"].to_pylist():
                placed, paths = blocks(html or "")
                found = [text for _, text in placed]
                texts = Counter(map(_hash, found))
                stories.append(_hash(max(found, key=len, default="")))
                tokens.append(
                    [{"path": p, "text": None, "times": n} for p, n in paths.items()]
                    + [{"path": None, "text": h, "times": n} for h, n in texts.items()]
                )
            kind = pa.list_(pa.struct([("path", pa.string()), ("text", pa.int64()), ("times", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["host"], pa.array(stories, pa.int64()), pa.array(tokens, kind)], ["host", "story", "tokens"]
            )

    return pages.select("host", "html").mapInArrow(
        run, "host string, story long, tokens array<struct<path: string, text: long, times: long>>"
    )


def host_templates(pages: DataFrame) -> DataFrame:
    """Per host with template texts: fixed, their hashes.

    ``pages`` has the columns host and html. Pages with the same story count once, so copies of an article don't
    turn it into a template.
    """
    seen = stored(page_tokens(pages).dropDuplicates(["host", "story"]), "page-text")
    totals = seen.groupBy("host").agg(F.count("*").alias("all_pages"))
    vectors = seen.select("host", "story", F.inline("tokens")).groupBy("host", "path", "text").agg(
        F.count("*").alias("pages"),
        F.bit_xor(F.xxhash64("story", "times")).alias("vector"),
    )
    frequent = stored(vectors.join(totals, "host").where(F.col("pages") >= SUPPORT * F.col("all_pages")), "page-text")
    # A text is fixed if it shares its vector with an element: both belong to one class.
    classes = frequent.where("path is not null").select("host", "vector").distinct()
    fixed = frequent.where((F.col("all_pages") >= LEAST_PAGES) & F.col("text").isNotNull()).join(
        classes, ["host", "vector"], "left_semi"
    )
    return fixed.groupBy("host").agg(F.collect_set("text").alias("fixed"))


def main_text(html: str, fixed: set[int]) -> str:
    """The blocks of the template's slots.

    In each element, the slot reaches from the first to the last block that isn't a template text. A
    fixed text inside it, such as a subheading that all pages share, belongs to the article.
    """
    found, _ = blocks(html)
    own = [_hash(text) not in fixed for _, text in found] if fixed else [True] * len(found)
    first, last = {}, {}
    for i, (element, _) in enumerate(found):
        if own[i]:
            first.setdefault(element, i)
            last[element] = i
    return "\n\n".join(text for i, (at, text) in enumerate(found) if at in first and first[at] <= i <= last[at])


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``: page_id, url and text, the main text with two line breaks between blocks.

    A null html gives an empty text. Pages without a readable host share one template.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"))
    joined = pages.join(host_templates(pages), "host", "left").select("page_id", "url", "html", "fixed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["html"].to_pylist(), batch["fixed"].to_pylist())
            texts = [main_text(html or "", set(fixed or ())) for html, fixed in rows]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    kinds = dict(pages.dtypes)
    return joined.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    return extract_text(corpus_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
