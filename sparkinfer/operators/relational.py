"""Generic row-selection, grouping and ranking operators.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark's own verbs, so Catalyst can prune columns and push filters through it.
Group-wise selections either rank with a row limit, which Spark plans as a
partial ``WindowGroupLimit`` before the shuffle, or aggregate and join back;
both reduce rows map-side, so a group that holds a third of the table costs
no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: str | Iterable[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The rows are counted in each task, so none of them move. A larger side is returned
    unmarked, so the planner falls back to a shuffle join (and AQE may still
    broadcast it once runtime sizes are known).
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def latest_row_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first under ``order`` (e.g. highest version).

    The key is expected to be close to unique (a record id), so no group is large.
    Limiting groups before the shuffle would then sort the whole input and drop almost
    nothing; repartitioning first leaves one sort.
    """
    w = Window.partitionBy(*_cols(key)).orderBy(*order)
    return df.repartition(*_cols(key)).withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def latest_row_per_stored_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``latest_row_per_key`` for wide stored rows of which few share a key: only these are shuffled.

    Hashes of the keys are counted first. Those that repeat are marked in a bitmap of at most half a million 64-bit
    words, which is broadcast. Rows without a mark are the only ones of their key and stay where they are. Two keys
    may share a mark; that moves more rows but changes none. ``df`` is read three times, once for its keys only.
    """
    mark = F.xxhash64(*_cols(key))
    word, bit = F.shiftrightunsigned(mark, 45), mark.bitwiseAND(F.lit(63)).cast("int")
    repeated = df.select(mark.alias("_mark")).groupBy("_mark").count().filter("count > 1")
    words = repeated.select(
        F.shiftrightunsigned("_mark", 45).alias("_word"),
        F.expr("shiftleft(1L, cast(_mark & 63 as int))").alias("_bits"),
    )
    bitmap = F.broadcast(words.groupBy("_word").agg(F.bit_or("_bits").alias("_bits")))
    marked = df.withColumn("_word", word).join(bitmap, "_word", "left")
    is_marked = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    alone = marked.filter(~is_marked).select(*df.columns)
    return alone.unionByName(latest_row_per_key(marked.filter(is_marked).select(*df.columns), key, order))


def rows_at_group_max(df: DataFrame, by: str | Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their ``by`` group; ties kept.

    Rows with a NULL ``value`` never qualify; groups are matched exactly
    (a NULL group key forms no group). Planned as ``rank() = 1``, which puts
    a partial ``WindowGroupLimit`` before the shuffle: each map task sends
    only its own tied-latest rows per group, so a group holding a third of
    the table moves no more rows than any other, and the input is read once.
    """
    keys = _cols(by)
    usable = F.col(value).isNotNull()
    for k in keys:
        usable = usable & F.col(k).isNotNull()
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return (
        df.filter(usable).withColumn("_rank", F.rank().over(w)).filter("_rank = 1").drop("_rank")
    )


def rows_of_large_groups(
    df: DataFrame, by: str | Sequence[str], min_rows: int, count_name: str | None = None
) -> DataFrame:
    """Detail rows of the ``by`` groups that hold at least ``min_rows`` rows.

    With ``count_name`` the group size is kept as a column. The rows are counted with a
    window, so ``df`` is read once. NULL is not a group.
    """
    keys = _cols(by)
    name = count_name or "_group_n"
    sized = df.dropna(subset=keys).withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    out = sized.filter(F.col(name) >= min_rows)
    return out if count_name else out.drop(name)


def fill_with_group_median(
    df: DataFrame, value: str, by: str | Sequence[str], out: str
) -> DataFrame:
    """``out`` = ``value``, or the exact median of the group's non-NULL values where it is NULL.

    A whole-group window aggregate: meant for aggregated tables with a bounded
    number of rows per group (such as one row per state of a contest).
    """
    w = Window.partitionBy(*_cols(by))
    return df.withColumn(out, F.coalesce(F.col(value), F.median(value).over(w)))


def rank_within(
    df: DataFrame, by: str | Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Add ``name`` = 1, 2, ... per ``by`` group in ``order`` (which must be total).

    Meant for aggregated tables with a bounded number of rows per group; an
    empty ``by`` ranks the whole (small) table.
    """
    keys = _cols(by)
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def last_rows_per_group(
    df: DataFrame, by: str | Sequence[str], order: Sequence[str], k: int, pos: str
) -> DataFrame:
    """The last ``k`` rows of each group under ascending ``order``, numbered 1..k oldest first.

    The descending row number with a limit plans a partial ``WindowGroupLimit``
    before the shuffle, so every map task sends at most ``k`` rows per group.
    """
    keys = _cols(by)
    desc = [F.col(c).desc() for c in order]
    asc = [F.col(c).asc() for c in order]
    tail = (
        df.withColumn("_rev", F.row_number().over(Window.partitionBy(*keys).orderBy(*desc)))
        .filter(F.col("_rev") <= k)
        .drop("_rev")
    )
    return tail.withColumn(pos, F.row_number().over(Window.partitionBy(*keys).orderBy(*asc)))


def columns_matching(df: DataFrame, *substrings: str) -> list[str]:
    """Names of the columns containing any of ``substrings``, ignoring case, in table order."""
    subs = [s.lower() for s in substrings]
    return [c for c in df.columns if any(s in c.lower() for s in subs)]


def in_or_null(column: Column, allowed: Sequence[str]) -> Column:
    """True when ``column`` is one of ``allowed`` or is NULL."""
    return column.isin(list(allowed)) | column.isNull()


def trim_fold(column: Column) -> Column:
    """Remove surrounding white space and fold case, for comparing names loosely.

    Upper-casing first makes "Straße" equal to "STRASSE".
    """
    return F.lower(F.upper(F.regexp_replace(column, r"^\s+|\s+$", "")))


def share(flag: Column) -> Column:
    """Mean of a boolean as a fraction; NULL flags are skipped, NULL when none remain."""
    return F.avg(flag.cast("double"))
