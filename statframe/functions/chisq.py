"""Upper tail probability of the chi-squared distribution.

Spark SQL has no gamma or error function. ``chi2_tail`` builds the tail from
plain arithmetic and higher-order array functions, so it runs inside the
JVM like any other expression; ``chi2_upper_tail`` is the same quantity in
Python, by a different formula, used to check it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def chi2_upper_tail(x: float, dof: int) -> float:
    """P(X >= x) for X chi-squared with ``dof`` degrees of freedom.

    For even dof the tail is exp(-h) * sum_{j < dof/2} h^j / j!, with h = x/2;
    for odd dof it is erfc(sqrt(h)) plus the same kind of sum over half-integer
    powers. Terms are summed in log space so small tails keep their digits.
    Returns 1 when x or dof is 0 (or less).
    """
    if x is None or dof is None or (isinstance(x, float) and math.isnan(x)):
        return None
    dof = int(dof)
    if dof <= 0 or x <= 0:
        return 1.0
    h = x / 2.0
    if dof % 2 == 0:
        a, total, terms = 0.0, 0.0, dof // 2
    else:
        a, total, terms = 0.5, math.erfc(math.sqrt(h)), (dof - 1) // 2
    log_h = math.log(h)
    for j in range(terms):
        total += math.exp((j + a) * log_h - h - math.lgamma(j + a + 1.0))
    return min(1.0, max(0.0, total))


def _log_gamma_half(a: Column) -> Column:
    """ln Gamma(a) for a positive integer or half-integer ``a``, summed exactly:
    Gamma(k) = (k-1)!, Gamma(k + 1/2) = sqrt(pi) * prod_{i<k} (i + 1/2)."""
    half = (a - F.floor(a)) > 0
    terms = F.when(half, F.floor(a)).otherwise(a - 1).cast("int")
    offset = F.when(half, F.lit(0.5)).otherwise(F.lit(1.0))
    total = F.aggregate(
        F.sequence(F.lit(0), terms - 1), F.lit(0.0), lambda acc, i: acc + F.log(i + offset)
    )
    base = F.when(half, F.lit(0.5 * math.log(math.pi))).otherwise(F.lit(0.0))
    return base + F.when(terms >= 1, total).otherwise(F.lit(0.0))


def chi2_tail(statistic: Column, dof: Column) -> Column:
    """P(X >= statistic) for X chi-squared with ``dof`` degrees of freedom, as a
    Spark expression: the regularized upper incomplete gamma Q(dof/2, x/2),
    by its series below a + 1 and by a continued fraction (modified Lentz)
    above. 1 when the statistic or dof is 0; null when either is null."""
    x = statistic.cast("double")
    k = dof.cast("int")
    a = k.cast("double") / 2.0
    h = x / 2.0
    log_front = F.log(h) * a - h - _log_gamma_half(a)
    tiny = 1e-300

    series_terms = (F.ceil(h * 2 + F.sqrt(h) * 20) + 200).cast("int")
    series = F.aggregate(
        F.sequence(F.lit(1), series_terms),
        F.struct((F.lit(1.0) / a).alias("t"), (F.lit(1.0) / a).alias("s")),
        lambda acc, n: F.struct(
            (acc["t"] * h / (a + n)).alias("t"), (acc["s"] + acc["t"] * h / (a + n)).alias("s")
        ),
        lambda acc: acc["s"],
    )
    lower = series * F.exp(log_front)

    fraction_terms = (F.ceil(F.sqrt(a) * 10) + 300).cast("int")
    b0 = h + 1.0 - a
    fraction = F.aggregate(
        F.sequence(F.lit(1), fraction_terms),
        F.struct(
            b0.alias("b"),
            F.lit(1.0 / tiny).alias("c"),
            (F.lit(1.0) / b0).alias("d"),
            (F.lit(1.0) / b0).alias("f"),
        ),
        lambda acc, i: _lentz_step(acc, i, a, tiny),
        lambda acc: acc["f"],
    )
    upper = fraction * F.exp(log_front)

    q = F.when(h < a + 1.0, F.lit(1.0) - lower).otherwise(upper)
    return (
        F.when(x.isNull() | k.isNull(), F.lit(None).cast("double"))
        .when((k <= 0) | (x <= 0), F.lit(1.0))
        .otherwise(F.least(F.greatest(q, F.lit(0.0)), F.lit(1.0)))
    )


def _lentz_step(acc, i, a, tiny):
    an = -i * (i - a)
    b = acc["b"] + 2.0
    d = an * acc["d"] + b
    d = F.when(F.abs(d) < tiny, F.lit(tiny)).otherwise(d)
    c = b + an / acc["c"]
    c = F.when(F.abs(c) < tiny, F.lit(tiny)).otherwise(c)
    d = F.lit(1.0) / d
    return F.struct(b.alias("b"), c.alias("c"), d.alias("d"), (acc["f"] * d * c).alias("f"))
