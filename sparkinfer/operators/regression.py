"""Rolling-origin linear regression: every prediction from a model of the past.

Each row carries an *origin*, such as the date of the event it describes. The
model that predicts a row is fitted only on training rows whose origin is
strictly earlier, so rows of the same event never train their own model and
every prediction is held out, as when the model is refitted before each new
event.

Plan shape:

1. The rows are reduced to the sufficient statistics of their training rows
   per origin: the sums of ``x_i * x_j``, ``x_i * y`` and the count. This is
   a partially aggregated ``groupBy``, so a single origin holding a third of
   the rows costs no more than any other.
2. A running sum over the origins (one row per distinct origin, a small
   table) gives each origin the statistics of all earlier ones.
3. A vectorised NumPy solve of the ridge normal equations over that small
   table (``mapInPandas``) gives one coefficient vector per origin.
4. The coefficients are joined back to the rows to predict and applied with
   built-in column arithmetic.

An intercept is always fitted. The ridge penalty ``ridge * n_train`` is added
to the slope terms (not the intercept), which keeps the system solvable when
few earlier rows exist and vanishes relative to the data as they grow.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _terms(features: Sequence[str]) -> list[Column]:
    return [F.lit(1.0)] + [F.col(f).cast("double") for f in features]


def _stat_names(p: int) -> tuple[list[tuple[int, int, str]], list[tuple[int, str]]]:
    xx = [(i, j, f"_xx_{i}_{j}") for i in range(p) for j in range(i, p)]
    xy = [(i, f"_xy_{i}") for i in range(p)]
    return xx, xy


def _complete(features: Sequence[str], *more: str) -> Column:
    cond = F.lit(True)
    for c in [*features, *more]:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return cond


def rolling_origin_coefficients(
    df: DataFrame,
    origin: str,
    features: Sequence[str],
    label: str,
    ridge: float = 1e-4,
    min_train: int = 10,
) -> DataFrame:
    """One coefficient vector per origin of ``df``, fitted on the rows of earlier origins.

    Rows with a NULL or NaN feature or label do not train (a row with only
    the label missing is still predicted). Columns: ``origin, n_train,
    coef_0`` (intercept) ``, coef_1 .. coef_k`` in the order of ``features``;
    coefficients are NULL when fewer than ``min_train`` earlier rows exist.
    """
    p = len(features) + 1
    xs = _terms(features)
    y = F.col(label).cast("double")
    xx, xy = _stat_names(p)
    trains = _complete(features, label)
    # Conditional sums: every origin gets a row, also one with no training rows.
    sums = [F.sum(F.when(trains, xs[i] * xs[j])).alias(n) for i, j, n in xx]
    sums += [F.sum(F.when(trains, xs[i] * y)).alias(n) for i, n in xy]
    per_origin = (
        df.filter(F.col(origin).isNotNull())
        .groupBy(origin)
        .agg(F.count(F.when(trains, F.lit(1))).alias("_n"), *sums)
    )
    names = ["_n"] + [n for _, _, n in xx] + [n for _, n in xy]
    # The running sum runs over one row per distinct origin (for dates, at
    # most one per day), so it fits a single task at any data size.
    earlier = Window.orderBy(origin).rowsBetween(Window.unboundedPreceding, -1)
    cumulative = per_origin.select(
        origin,
        *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).cast("double").alias(n) for n in names],
    )
    coef_names = [f"coef_{i}" for i in range(p)]
    origin_type = cumulative.schema[origin].dataType
    schema = T.StructType(
        [T.StructField(origin, origin_type), T.StructField("n_train", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in coef_names]
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            m = len(pdf)
            a = np.zeros((m, p, p))
            b = np.zeros((m, p))
            for i, j, n in xx:
                a[:, i, j] = a[:, j, i] = pdf[n].to_numpy()
            for i, n in xy:
                b[:, i] = pdf[n].to_numpy()
            n_train = pdf["_n"].to_numpy()
            penalty = np.eye(p)
            penalty[0, 0] = 0.0
            a = a + (ridge * np.maximum(n_train, 1.0))[:, None, None] * penalty
            ok = n_train >= min_train
            coefs = np.full((m, p), np.nan)
            if ok.any():
                coefs[ok] = np.linalg.solve(a[ok], b[ok][..., None])[..., 0]
            out = pd.DataFrame({origin: pdf[origin], "n_train": n_train.astype("int64")})
            for i, c in enumerate(coef_names):
                out[c] = coefs[:, i]
            yield out

    solved = cumulative.mapInPandas(solve, schema)
    # NumPy marks an unfitted model with NaN; Spark results use NULL.
    return solved.select(
        origin, "n_train", *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in coef_names]
    )


def apply_coefficients(
    rows: DataFrame, coefficients: DataFrame, origin: str, features: Sequence[str], out: str
) -> DataFrame:
    """Add ``n_train`` and the prediction ``out`` to ``rows`` from their origin's coefficients.

    The prediction is NULL where a feature is NULL or the origin has no model.
    """
    # The coefficients are a derived table: counting it up front would run its
    # whole plan once more, so adaptive execution measures it at run time and
    # broadcasts it when it is small.
    joined = rows.join(coefficients, on=origin, how="left")
    pred = F.col("coef_0")
    for i, f in enumerate(features, start=1):
        pred = pred + F.col(f"coef_{i}") * F.col(f).cast("double")
    coef_names = [f"coef_{i}" for i in range(len(features) + 1)]
    return joined.withColumn(out, pred).drop(*coef_names)


def rolling_origin_predict(
    df: DataFrame,
    origin: str,
    features: Sequence[str],
    label: str,
    out: str = "prediction",
    ridge: float = 1e-4,
    min_train: int = 10,
) -> DataFrame:
    """``df`` with ``n_train`` and ``out``, each row from a model of strictly earlier origins.

    The rows with a label train the models of later origins; every row, with
    or without a label, is predicted.
    """
    coefs = rolling_origin_coefficients(df, origin, features, label, ridge, min_train)
    return apply_coefficients(df, coefs, origin, features, out)
