"""Distribution functions against independent computations and known values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkinfer.functions.stats import (
    keyed_standard_normal,
    normal_upper_tail,
    student_t_two_sided,
)
from sparkinfer.operators import association


def _column(spark, values, expr):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_normal_tail_matches_erfc(spark):
    zs = list(np.linspace(-8.0, 37.0, 451)) + [0.0, 7.07106781186547, 7.0710678118655]
    got = _column(spark, zs, normal_upper_tail)
    for z, q in zip(zs, got):
        exact = 0.5 * math.erfc(z / math.sqrt(2.0))
        assert abs(q - exact) < 1e-15 or abs(q - exact) <= 1e-8 * exact, (z, q, exact)


def test_normal_tail_null_in_null_out(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(normal_upper_tail(F.col("x"))).first()[0] is None


def _t_tail_by_integration(t: float, v: int) -> float:
    """P(|T| > |t|) by Simpson integration of the density over [0, |t|]."""
    logc = math.lgamma((v + 1) / 2) - math.lgamma(v / 2) - 0.5 * math.log(v * math.pi)
    xs = np.linspace(0.0, abs(t), 200001)
    dens = np.exp(logc - (v + 1) / 2 * np.log1p(xs * xs / v))
    h = xs[1] - xs[0]
    inner = h / 3 * (dens[0] + dens[-1] + 4 * dens[1:-1:2].sum() + 2 * dens[2:-1:2].sum())
    return 1.0 - 2.0 * inner


@pytest.mark.parametrize(
    "t,v",
    [
        (2.0, 1), (2.0, 2), (2.0, 3), (-1.3, 4), (0.5, 7), (3.1, 30), (2.0, 99), (2.0, 100),
        (2.0, 101), (-0.7, 640), (4.5, 5000), (1.1, 10**6),
    ],
)
def test_student_t_tail_matches_integration(spark, t, v):
    df = spark.createDataFrame([(t, v)], "t double, v long")
    got = df.select(student_t_two_sided(F.col("t"), F.col("v"))).first()[0]
    assert abs(got - _t_tail_by_integration(t, v)) < 1e-9


def test_student_t_huge_dof_is_the_normal_tail(spark):
    df = spark.createDataFrame([(1.5, 10**12), (0.0, 10**12)], "t double, v long")
    got = [r[0] for r in df.select(student_t_two_sided(F.col("t"), F.col("v"))).collect()]
    assert got[0] == pytest.approx(math.erfc(1.5 / math.sqrt(2.0)), abs=1e-12)
    assert got[1] == pytest.approx(1.0, abs=1e-15)


def test_student_t_known_value(spark):
    df = spark.createDataFrame([(2.0, 3)], "t double, v long")
    got = df.select(student_t_two_sided(F.col("t"), F.col("v"))).first()[0]
    assert abs(got - 0.139325968559) < 1e-11


def _table(spark, rows):
    return spark.createDataFrame(rows, "seg string, yes_a long, no_a long, yes_b long, no_b long")


def test_chi_squared_known_values(spark):
    totals = _table(spark, [("x", 30, 70, 20, 80), ("y", 10, 10, 10, 11), ("z", 0, 0, 5, 5)])
    out = {r["seg"]: r for r in association.odds_ratio(association.chi_squared(totals)).collect()}
    assert out["x"]["chi2"] == pytest.approx(2.16, abs=1e-12)
    assert out["x"]["p_value"] == pytest.approx(0.141645, abs=5e-7)
    assert out["x"]["odds_ratio"] == pytest.approx(1.714286, abs=5e-7)
    assert out["y"]["chi2"] == 0.0 and out["y"]["p_value"] == pytest.approx(1.0, abs=1e-15)
    assert out["z"]["chi2"] is None and out["z"]["p_value"] is None
    scaled = association.chi_squared(totals, scale=10.0).filter("seg = 'x'").first()
    assert scaled["chi2"] == pytest.approx(26.136, abs=1e-9)
    assert scaled["p_value"] == pytest.approx(3.181958e-7, rel=1e-6)


def test_odds_ratio_inverts_when_groups_swap(spark):
    rows = [("s1", 12, 40, 7, 51), ("s2", 300, 1200, 220, 1800)]
    fwd = association.odds_ratio(_table(spark, rows)).orderBy("seg").collect()
    rev = association.odds_ratio(_table(spark, [(s, c, d, a, b) for s, a, b, c, d in rows]))
    for f, r in zip(fwd, rev.orderBy("seg").collect()):
        assert f["odds_ratio"] * r["odds_ratio"] == pytest.approx(1.0, rel=1e-12)


def test_chi_squared_does_not_overflow_on_large_margins(spark):
    big = 3_000_000_000
    out = association.chi_squared(_table(spark, [("x", big, big, big // 2, big * 2)])).first()
    assert out["chi2"] > 0 and 0.0 <= out["p_value"] <= 1.0


def test_keyed_draws_are_standard_normal_and_partition_free(spark):
    base = spark.range(200_000).select(F.col("id"))
    one = base.repartition(1).select("id", keyed_standard_normal(F.lit(7), F.col("id")).alias("z"))
    many = base.repartition(13).select("id", keyed_standard_normal(F.lit(7), F.col("id")).alias("z"))
    stats = one.agg(F.avg("z"), F.stddev("z")).first()
    assert abs(stats[0]) < 0.01 and abs(stats[1] - 1.0) < 0.01
    diff = one.join(many.withColumnRenamed("z", "z2"), "id").filter("z <> z2").count()
    assert diff == 0
