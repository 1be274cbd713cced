"""Exact chances of a weighted total to which independent units add their weight or nothing.

A group's units are handled in one task: they are the states of a contest, a few dozen whatever the number
of polls. Memory grows with the sum of a group's weights, which are small whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def total_chances(units: Iterable[tuple[int, float]], start: np.ndarray | None = None) -> np.ndarray:
    """The chance of each total 0, 1, ... of units given as (weight, chance to add it).

    ``start`` holds the chances of the total before them.
    """
    chances = np.ones(1) if start is None else start
    for weight, p in units:
        grown = np.zeros(len(chances) + weight)
        grown[: len(chances)] = (1 - p) * chances
        grown[weight:] += p * chances
        chances = grown
    return chances


def chance_above(chances: np.ndarray, line: int) -> float:
    """The chance of a total greater than ``line``."""
    return min(float(chances[max(line + 1, 0) :].sum()), 1.0)


def _pivots(weights: list[int], ps: list[float], line: int) -> list[tuple[float, float]]:
    """For each unit, the chances of a total above ``line`` if it adds its weight and if it doesn't."""
    units = list(zip(weights, ps))
    after = [np.ones(1)]
    for unit in reversed(units[1:]):
        after.append(total_chances([unit], after[-1]))
    before, found = np.ones(1), []
    for unit in units:
        others = np.convolve(before, after.pop())
        found.append((chance_above(others, line - unit[0]), chance_above(others, line)))
        before = total_chances([unit], before)
    return found


def with_pivot_chances(units: DataFrame, by: str, unit: str, weight: str, p: str, line: str) -> DataFrame:
    """Per unit, what its own result means for the group's total: ``*, if_added, if_not``.

    These are the chances that the total exceeds the group's ``line`` given that the unit adds its
    weight, and given that it doesn't. Columns: ``by, unit, weight, p`` and the two.
    """
    rows = units.select(
        F.col(by).cast("long"), F.col(unit).cast("string"), F.col(weight).cast("long"), F.col(p).cast("double"),
        F.col(line).cast("long").alias("_line"),
    )

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(unit)
        found = _pivots(group[weight].tolist(), group[p].tolist(), int(group["_line"].iloc[0]))
        return group.drop(columns="_line").assign(if_added=[a for a, _ in found], if_not=[b for _, b in found])

    kept = f"`{by}` long, `{unit}` string, `{weight}` long, `{p}` double"
    return rows.groupBy(by).applyInPandas(run, f"{kept}, if_added double, if_not double")


def _replayed(rows: pd.DataFrame) -> pd.DataFrame:
    line = int(rows["line"].iloc[0])
    added: dict[str, int] = {}
    moments = []
    for moment, news in rows.groupby("moment"):
        added |= dict(zip(news["unit"], news["weight"] * news["adds"]))
        moments.append((moment, len(added), int(sum(added.values()))))
    first = rows.sort_values("moment").drop_duplicates("unit")
    newly_known = {moment: list(zip(new["weight"], new["p"])) for moment, new in first.groupby("moment")}
    # From the last moment back, ever more units are open.
    open_units, wins = np.ones(1), []
    for moment, _, total in reversed(moments):
        wins.append(chance_above(open_units, line - total))
        open_units = total_chances(newly_known.get(moment, []), open_units)
    found = pd.DataFrame(moments, columns=["moment", "n_known", "total"]).assign(chance=wins[::-1])
    return found.assign(group=rows["group"].iloc[0])


def replay_results(results: DataFrame) -> DataFrame:
    """Per group and moment at which results arrive, the chance that the total exceeds a line.

    ``results`` has the columns ``group``, ``moment`` (a number), ``unit``, ``adds`` (whether the unit adds its
    weight by this result; later ones replace earlier ones), ``weight`` and ``p`` (its chance to add the
    weight, used until its first result) and ``line``. Returns ``group, moment, n_known, total, chance``,
    where ``total`` comes from the ``n_known`` units with a result.
    """
    columns = results.select(
        F.col("group").cast("long"), F.col("moment").cast("long"), F.col("unit").cast("string"),
        F.col("adds").cast("boolean"), F.col("weight").cast("long"), F.col("p").cast("double"), F.col("line").cast("long"),
    )
    schema = "group long, moment long, n_known long, total long, chance double"
    return columns.groupBy("group").applyInPandas(_replayed, schema)
