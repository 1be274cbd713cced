"""Operators on dated rows: what was known when, running totals and disjoint periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(timestamp: Column) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    micros = F.unix_micros(timestamp)
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def with_validity(df: DataFrame, key: str, version: str, known_on: Column) -> DataFrame:
    """Add the days on which each version of a record is the current one.

    A version counts from ``known_from`` (``known_on``, a date) until the day before
    ``known_until``, the first day on which a higher version of the same ``key`` is known;
    NULL means it is never replaced. Versions may become known out of order: one that
    appears after a higher version has ``known_from >= known_until`` and is never current.
    Rows that repeat a (key, version) count once. ``version`` is an integer.
    """
    newest_first = Window.partitionBy(key).orderBy(F.col(version).desc())
    higher = newest_first.rangeBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("known_from", known_on)
        .withColumn("known_until", F.min("known_from").over(higher))
        .withColumn("_above", F.lag(version).over(newest_first))
        .filter(F.col("_above").isNull() | (F.col("_above") != F.col(version)))
        .drop("_above")
    )


def totals_before(
    events: DataFrame, points: DataFrame, by: str, day: str, sums: Sequence[str]
) -> DataFrame:
    """For every (``by``, ``day``) of ``points``, the ``sums`` of its group's earlier ``events``.

    Events on the day itself don't count; without earlier events the sums are NULL. Events
    are first added up by day, so a group's running total reads at most two rows a day,
    however many events it has.
    """
    daily = events.groupBy(by, day).agg(*[F.sum(c).alias(c) for c in sums])
    marks = points.select(by, day).distinct().withColumn("_point", F.lit(True))
    earlier = (
        Window.partitionBy(by).orderBy(F.unix_date(day)).rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily.unionByName(marks, allowMissingColumns=True)
        .select(by, day, "_point", *[F.sum(c).over(earlier).alias(c) for c in sums])
        .filter("_point")
        .drop("_point")
    )


def recent_totals_of_others(
    df: DataFrame, by: Sequence[str], member: str, day: str, days: int, sums: Sequence[str]
) -> DataFrame:
    """For every (``*by``, ``member``, ``day``), the ``sums`` over other members' rows of the ``days`` before.

    The day itself doesn't count. ``others`` is the number of such rows; groups without any are
    absent. Rows are first added up by member and day, and a member's own totals are taken off everybody's,
    so no row is paired with another one.
    """
    own = df.groupBy(*by, member, day).agg(F.count(F.lit(1)).alias("others"), *[F.sum(c).alias(c) for c in sums])
    names = ["others", *sums]
    everybody = own.groupBy(*by, day).agg(*[F.sum(c).alias(c) for c in names])

    def before(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy(F.unix_date(day)).rangeBetween(-days, -1)

    all_before = everybody.select(*by, day, *[F.sum(c).over(before(*by)).alias(f"_all_{c}") for c in names])
    own_before = own.select(*by, member, day, *[F.sum(c).over(before(*by, member)).alias(f"_own_{c}") for c in names])
    rest = [(F.col(f"_all_{c}") - F.coalesce(f"_own_{c}", F.lit(0))).alias(c) for c in names]
    return own_before.join(all_before, on=[*by, day]).select(*by, member, day, *rest).filter("others > 0")


def latest_disjoint(df: DataFrame, by: Sequence[str], start: str, end: str, key: str) -> DataFrame:
    """The ``key`` of the rows kept when each group's periods are taken from the latest back.

    Rows are visited from the latest ``end``, ties by later ``start``, then by higher ``key``.
    A row is kept if its period, both end days included, shares no day with a kept one.

    Of the rows that end on one day only the first visited can be kept, because all of them
    share that day. A partial aggregate picks it before the shuffle, so the ordered pass over a
    group sees at most one row a day, even if the group holds a third of the table.
    NULL values of ``by`` form groups too; periods with a NULL end don't take part.
    """
    first_of_day = (
        df.filter(F.col(start) <= F.col(end))
        .groupBy(*by, F.col(end).alias("_end"))
        .agg(F.max(F.struct(F.col(start).alias("start"), F.col(key).alias("key"))).alias("_first"))
    )
    series = first_of_day.groupBy(*by).agg(
        F.sort_array(
            F.collect_list(F.struct(F.col("_end").alias("end"), "_first.start", "_first.key")), asc=False
        ).alias("_rows")
    )

    def take(kept: Column, row: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        free = last.isNull() | (row["end"] < last["start"])
        return F.when(free, F.concat(kept, F.array(row))).otherwise(kept)

    kept = F.aggregate("_rows", F.slice("_rows", 1, 0), take)
    return series.select(F.explode(kept).alias("_kept")).select(F.col("_kept.key").alias(key))
