"""Distribution functions written as Spark column expressions.

Spark SQL has no normal, Student t or chi-squared distribution functions, so
they are composed here from built-in arithmetic. Everything stays inside the
JVM and whole-stage code generation; no Python runs per row.

Callers should pass a *column reference* (a column computed in an earlier
``withColumn``) rather than a long expression: each formula repeats its
argument many times.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart's rational approximation of the upper normal tail, as given by
# West (2005), "Better approximations to cumulative normal functions".
# Numerator and denominator coefficients, highest power first.
_HART_NUMERATOR = (
    3.52624965998911e-2,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_HART_DENOMINATOR = (
    8.83883476483184e-2,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
# Switch-over point to the continued fraction, and sqrt(2*pi) as written there.
_HART_CUTOFF = 7.07106781186547
_SQRT_2PI = 2.506628274631

# Two-sided 95% normal quantile, qnorm(0.975).
Z_975 = 1.959963984540054


def _horner(x: Column, coefficients: tuple[float, ...]) -> Column:
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * x + F.lit(c)
    return acc


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once and shared by every use.

    Catalyst inlines projected columns into the expressions that use them;
    a formula that names its argument twenty times would then copy the
    whole upstream expression twenty times into generated code. A lambda
    variable is a single evaluated value, whatever the optimizer does.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def normal_upper_tail(z: Column) -> Column:
    """P(Z > z) for a standard normal Z, accurate to about 1e-15 absolute.

    NULL in, NULL out. Uses the rational form below |z| = 7.07 and a
    continued fraction beyond it, so small tails keep relative accuracy.
    """
    return bind(z, _normal_upper_tail)


def _normal_upper_tail(z: Column) -> Column:
    a = F.abs(z)
    fraction = a + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        fraction = a + F.lit(k) / fraction
    body = F.when(
        a < F.lit(_HART_CUTOFF), _horner(a, _HART_NUMERATOR) / _horner(a, _HART_DENOMINATOR)
    ).otherwise(F.lit(1.0) / (fraction * F.lit(_SQRT_2PI)))
    q = F.exp(-(a * a) / F.lit(2.0)) * body
    # q for z >= 0 and 1 - q below, written so that q appears only once.
    negative = z < 0
    return F.when(negative, F.lit(1.0)).otherwise(F.lit(0.0)) + F.when(
        negative, F.lit(-1.0)
    ).otherwise(F.lit(1.0)) * q


# From this many degrees of freedom on, the two-sided t tail uses Hill's
# asymptotic expansion; below it, the exact finite series.
T_SERIES_MAX_DOF = 100


def student_t_two_sided(t: Column, dof: Column) -> Column:
    """P(|T| > |t|) for Student's T with integer ``dof`` >= 1 degrees of freedom.

    Below ``T_SERIES_MAX_DOF`` it is the exact finite series of Abramowitz and
    Stegun 26.7.3-4, evaluated in nested form with a higher-order
    ``aggregate`` over ``sequence``. From there on it is the normal-tail
    expansion of Hill (1970), "Algorithm 395: Student's t-distribution",
    whose error there is below 1e-14. The cost per row is thus bounded
    however many rows a group was built from.
    """
    v = dof.cast("long")
    return F.when(
        (v >= 1) & t.isNotNull(),
        F.when(v < F.lit(T_SERIES_MAX_DOF), _t_series(t, v)).otherwise(_t_hill(t, v)),
    )


def _t_series(t: Column, v: Column) -> Column:
    theta = F.atan(F.abs(t) / F.sqrt(v.cast("double")))
    c2 = F.pow(F.cos(theta), 2)
    r = (v % 2).cast("double")
    half = F.floor(v / 2).cast("long")
    # S = 1 + S*cos^2(theta)*(2j-1+r)/(2j+r) for j = half-1 down to 1.
    steps = F.when(half >= 2, F.sequence(half - 1, F.lit(1).cast("long"), F.lit(-1).cast("long")))
    series = F.coalesce(
        F.aggregate(
            steps,
            F.lit(1.0),
            lambda s, j: F.lit(1.0)
            + s * c2 * (F.lit(2.0) * j - F.lit(1.0) + r) / (F.lit(2.0) * j + r),
        ),
        F.lit(1.0),
    )
    sin_t = F.sin(theta)
    cos_t = F.cos(theta)
    two_over_pi = F.lit(2.0 / math.pi)
    inside = (
        F.when(v == 1, two_over_pi * theta)
        .when(r == 1, two_over_pi * (theta + sin_t * cos_t * series))
        .otherwise(sin_t * series)
    )
    return F.greatest(F.lit(0.0), F.lit(1.0) - inside)


def _t_hill(t: Column, v: Column) -> Column:
    n = v.cast("double")
    a = n - F.lit(0.5)
    b = F.lit(48.0) * a * a

    def tail(y: Column) -> Column:
        poly = (((F.lit(-0.4) * y - F.lit(3.3)) * y - F.lit(24.0)) * y - F.lit(85.5)) / (
            F.lit(0.8) * y * y + F.lit(100.0) + b
        )
        z = ((poly + y + F.lit(3.0)) / b + F.lit(1.0)) * F.sqrt(y)
        return F.lit(2.0) * normal_upper_tail(z)

    return bind(a * F.log1p(t * t / n), tail)


def keyed_standard_normal(*keys: Column) -> Column:
    """A standard normal draw that depends only on ``keys``.

    The 64-bit xxhash of the keys is split into two uniform 32-bit halves and
    turned into a normal deviate by Box and Muller (1958). Unlike ``randn``
    the value does not depend on partitioning or task order, so a simulation
    rerun with the same seed reproduces its rows exactly.
    """
    h = F.xxhash64(*keys)
    two32 = F.lit(4294967296.0)
    hi = F.shiftrightunsigned(h, 32).cast("double")
    lo = h.bitwiseAND(F.lit(0xFFFFFFFF)).cast("double")
    u1 = (hi + F.lit(0.5)) / two32
    u2 = (lo + F.lit(0.5)) / two32
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
