"""Distributions: exact and approximate quantiles, IQR fences and outliers,
equal-width histograms, empirical CDF and midranks.

Ranks and exact quantiles need running totals in value order. A single
window over a whole group would put the group in one task, so running totals
are taken in two levels: values are first counted per (group, value), then
cut into data-independent slabs of constant relative width; a window runs
within each (group, slab), and a small per-group table of slab totals adds
the count of all earlier slabs. A slab in which very many distinct values crowd
is cut again, into up to 65,536 slices, before anything is put in order. NaN is
treated as missing throughout.
"""

from __future__ import annotations

import math

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statframe.functions.columns import SPREAD, join_on_keys, usable, value_slab

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Distinct values of a slab from which on it is cut into slices, and how much
# finer slices are than slabs, and slices of slices than these.
CROWDED = 20_000
FINER = 1 << 16


def _window(by: Sequence[str]):
    return Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))


def rank_of(p: float, n: Column) -> Column:
    """The 1-based rank of the quantile ``p`` among ``n`` values: the least whole
    number at or above p * n, worked out in decimals, and at least 1."""
    exact = F.lit(Decimal(repr(float(p)))) * n.cast("decimal(20,0)")
    return F.greatest(F.lit(1).cast("long"), F.ceil(exact).cast("long"))


def cumulative_counts(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    per_octave: int = 64,
) -> DataFrame:
    """One row per group and distinct usable value: n, cum_n and the group total.

    ``cum_n`` counts the group's values at or below the value. With
    ``weight`` each row counts that many times (a frequency column).
    ``per_octave`` sets the slab resolution; raise it for data whose distinct
    values crowd into narrow ranges.
    """
    by = list(by)
    counts, slabs = _slabs(df, value, by, weight, per_octave)
    slabs = slabs.select(*by, "__slab", "__size", "__total", (F.col("__cum") - F.col("__slab_n")).alias("__before"))
    keys = [*by, "__slab"]
    calm = join_on_keys(counts, slabs.where(F.col("__size") <= CROWDED), keys)
    # Mostly empty: the values of crowded slabs, by slice, and the rows of all earlier slices.
    # Dealt out by slice, since a join by slab leaves all of them in one task.
    crowd = join_on_keys(counts, slabs.where(F.col("__size") > CROWDED), keys).withColumn(
        "__slice", value_slab(value, per_octave * FINER)).repartition(*keys, "__slice")
    slices = crowd.groupBy(*keys, "__slice").agg(F.sum("n").alias("__slice_n"))
    earlier = F.sum("__slice_n").over(Window.partitionBy(*keys).orderBy("__slice")) - F.col("__slice_n")
    crowd = join_on_keys(crowd, slices.select(*keys, "__slice", earlier.alias("__earlier")), [*keys, "__slice"])

    def ranked(rows: DataFrame, start: Column, *within: str) -> DataFrame:
        up_to = Window.partitionBy(*within).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        at = start + F.sum("n").over(up_to)
        return rows.select(*by, value, "n", at.cast("long").alias("cum_n"), F.col("__total").cast("long").alias("total"))

    return ranked(calm, F.col("__before"), *keys).unionByName(
        ranked(crowd, F.col("__before") + F.col("__earlier"), *keys, "__slice"))


def _counts(df: DataFrame, value: str, by: list[str], weight: str | None = None) -> DataFrame:
    """``n`` per group and distinct usable value, always written alike, so that Spark
    counts once where several steps of a job need it."""
    w = F.col(weight) if weight else F.lit(1)
    return df.where(usable(value)).groupBy(*by, value).agg(F.sum(w).cast("long").alias("n"))


def _slabs(
    df: DataFrame, value: str, by: list[str], weight: str | None, per_octave: int
) -> tuple[DataFrame, DataFrame]:
    """Counts per group and distinct usable value; and per group and slab the number
    of distinct values (``__size``) and rows, the rows up to it and the group's."""
    counts = _counts(df, value, by, weight).withColumn("__slab", value_slab(value, per_octave))
    slabs = counts.groupBy(*by, "__slab").agg(F.sum("n").alias("__slab_n"), F.count(F.lit(1)).alias("__size"))
    up_to = _window(by).orderBy("__slab").rowsBetween(Window.unboundedPreceding, 0)
    return counts, slabs.withColumns(
        {"__cum": F.sum("__slab_n").over(up_to), "__total": F.sum("__slab_n").over(_window(by))})


def _narrowed(rows: DataFrame, value: str, by: list[str], per_octave: int) -> DataFrame:
    """Of the values around each rank, only those of the slice in which it lies."""
    keys = [*by, "__q"]
    rows = rows.withColumn("__slice", value_slab(value, per_octave))
    slices = rows.groupBy(*keys, "__slice").agg(
        F.sum("n").alias("__slice_n"), F.max("__before").alias("__start"), F.max("__rank").alias("__aim"))
    up_to = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, 0)
    slices = slices.withColumn("__end", F.col("__start") + F.sum("__slice_n").over(up_to))
    own = slices.where((F.col("__end") >= F.col("__aim")) & (F.col("__end") - F.col("__slice_n") < F.col("__aim")))
    own = own.select(*keys, "__slice", (F.col("__end") - F.col("__slice_n")).alias("__before"))
    return join_on_keys(rows.drop("__before"), own, [*keys, "__slice"]).drop("__slice")


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
    weight: str | None = None,
    per_octave: int = 64,
) -> DataFrame:
    """Exact quantiles per group: for each p, the smallest usable value v with at
    least p*n values at or below v. Each quantile is an observed value; p = 0
    gives the minimum.

    Values are counted per (group, value) and per (group, slab). The slab
    totals (few per group) locate, for every p, the slab holding the
    quantile and the count below it. If many distinct values crowd in that slab,
    the range around the rank is narrowed twice more, each time to one of up to
    65,536 slices, which leaves some 23,000 doubles at most. Only what remains is
    put in order. Returns the group keys, ``n`` and one column per entry of ``probs``.
    """
    by = list(by)
    counts, slabs = _slabs(df, value, by, weight, per_octave)
    names = list(probs)
    # For each p: the first slab whose running total reaches p * n.
    targets = slabs.select(
        *by, "__slab", "__size", "__total", "__cum", (F.col("__cum") - F.col("__slab_n")).alias("__before"),
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("q"), rank_of(probs[k], F.col("__total")).alias("rank"))
            for i, k in enumerate(names)
        ])).alias("__p"),
    ).where(F.col("__p.rank").between(F.col("__before") + 1, F.col("__cum"))).select(
        *by, "__slab", "__size", "__total", "__before", F.col("__p.q").alias("__q"), F.col("__p.rank").alias("__rank"))
    inside = join_on_keys(counts, targets, by + ["__slab"])
    crowd = inside.where(F.col("__size") > CROWDED)
    for finer in (FINER, FINER * FINER):
        crowd = _narrowed(crowd, value, by, per_octave * finer)
    inside = inside.where(F.col("__size") <= CROWDED).unionByName(crowd)
    run = Window.partitionBy(*by, "__q").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("__at", F.col("__before") + F.sum("n").over(run))
    picked = inside.where(F.col("__at") >= F.col("__rank")).groupBy(*by, "__q").agg(
        F.min(value).alias("__v"), F.max("__total").alias("n")
    )
    return picked.groupBy(*by).agg(
        F.max("n").alias("n"),
        *[F.max(F.when(F.col("__q") == i, F.col("__v"))).cast("double").alias(k)
          for i, k in enumerate(names)],
    )


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch) with exact n, min and max.

    The rank error is at most n/accuracy; each result is an observed value.
    The sketch has bounded size and merges across tasks.
    """
    x = F.when(usable(value), F.col(value).cast("double"))
    ps = list(probs.items())
    q = F.percentile_approx(x, [float(p) for _, p in ps], accuracy)
    return (
        df.groupBy(*by)
        .agg(F.count(x).alias("n"), F.min(x).alias("min"), F.max(x).alias("max"), q.alias("__q"))
        .where(F.col("n") > 0)
        .select(
            *by,
            "n",
            "min",
            *[F.col("__q")[i].alias(name) for i, (name, _) in enumerate(ps)],
            "max",
        )
    )


def quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
    relative_error: float = 0.01,
) -> DataFrame:
    """Quantiles within a rank error of ``relative_error * n``: the sketch when
    the error is positive, exact quantiles when it is 0. Returns keys, n and
    one column per probability."""
    if relative_error < 0:
        raise ValueError("relative_error must not be negative")
    if relative_error == 0:
        return exact_quantiles(df, value, probs, by)
    accuracy = int(math.ceil(1.0 / relative_error))
    return approx_quantiles(df, value, probs, by, accuracy).drop("min", "max")


def fences(q_low: Column, q_high: Column, k: float = 1.5) -> tuple[Column, Column]:
    spread = q_high - q_low
    return q_low - F.lit(k) * spread, q_high + F.lit(k) * spread


def quantile_fences(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    lower_p: float = 0.25,
    upper_p: float = 0.75,
    k: float = 1.5,
    exact: bool = True,
    accuracy: int = 10000,
) -> DataFrame:
    """Per group: n, the two quantiles (q1/q3 by default) and the fences
    ``q_low - k*(q_high - q_low)`` and ``q_high + k*(q_high - q_low)``."""
    probs = {"q_low": lower_p, "q_high": upper_p}
    qs = (
        exact_quantiles(df, value, probs, by)
        if exact
        else approx_quantiles(df, value, probs, by, accuracy)
    )
    lo, hi = fences(F.col("q_low"), F.col("q_high"), k)
    return qs.select(*by, "n", "q_low", "q_high", lo.alias("lower"), hi.alias("upper"))


def outlier_rows(
    df: DataFrame, value: str, by: Sequence[str] = (), fence_table: DataFrame | None = None, **kw
) -> DataFrame:
    """Rows whose usable value lies strictly outside their group's fences.

    Returns the input columns plus ``lower`` and ``upper``.
    """
    f = fence_table if fence_table is not None else quantile_fences(df, value, by, **kw)
    f = f.select(*by, "lower", "upper")
    rows = join_on_keys(df.where(usable(value)), f, list(by), spread=SPREAD)
    x = F.col(value)
    return rows.where((x < F.col("lower")) | (x > F.col("upper")))


def outlier_report(
    df: DataFrame, value: str, by: Sequence[str] = (), fence_table: DataFrame | None = None, **kw
) -> DataFrame:
    """Per group: n, the quantiles, the fences and the number of outlying values.

    Works on the counts of (group, value), so a group with very many rows is
    spread over tasks by value. Every group with fences has a usable value, so no
    group is lost.
    """
    by = list(by)
    f = fence_table if fence_table is not None else quantile_fences(df, value, by, **kw)
    extra = [c for c in f.columns if c not in by and c not in ("n", "lower", "upper")]
    x = F.col(value)
    counts = _counts(df, value, by).withColumnRenamed("n", "__m")
    return join_on_keys(counts, f.drop("n"), by).groupBy(*by).agg(
        F.sum("__m").alias("n"),
        *[F.max(c).alias(c) for c in extra],
        F.max("lower").alias("lower"),
        F.max("upper").alias("upper"),
        F.sum(F.when((x < F.col("lower")) | (x > F.col("upper")), F.col("__m")).otherwise(0)).alias("outliers"),
    )


def histogram(df: DataFrame, value: str, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """``k`` equal-width bins between each group's least and greatest value.

    Value x goes to bin ``min(floor((x - lo)/w), k - 1)`` with ``w = (hi - lo)/k``,
    so bins are half-open and the last is closed. Empty bins are kept. A group
    whose values are all equal has one bin; non-finite values are skipped.
    Columns: keys, bin, start_point, end_point, count.
    """
    by = list(by)
    x = F.col(value).cast("double")
    finite = (
        df.where(usable(value) & (F.abs(x) != float("inf")))
        .groupBy(*by, x.alias("__x")).agg(F.count(F.lit(1)).alias("__m"))
    )
    stats = (
        finite.groupBy(*by)
        .agg(F.min("__x").alias("__lo"), F.max("__x").alias("__hi"))
        .where(F.col("__lo").isNotNull())
    )
    width = (F.col("__hi") - F.col("__lo")) / F.lit(float(k))
    binned = join_on_keys(finite, stats, by).select(
        *by,
        "__m",
        F.when(F.col("__hi") == F.col("__lo"), F.lit(0))
        .otherwise(F.least(F.floor((F.col("__x") - F.col("__lo")) / width), F.lit(k - 1)))
        .cast("int")
        .alias("bin"),
    )
    counts = binned.groupBy(*by, "bin").agg(F.sum("__m").alias("count"))
    last = F.when(F.col("__hi") == F.col("__lo"), F.lit(0)).otherwise(F.lit(k - 1))
    bins = stats.select(*by, "__lo", "__hi", F.explode(F.sequence(F.lit(0), last)).alias("bin"))
    out = join_on_keys(bins, counts, by + ["bin"], "left")
    return out.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.col("__lo") + F.col("bin") * width).alias("start_point"),
        F.when(F.col("bin") == last, F.col("__hi"))
        .otherwise(F.col("__lo") + (F.col("bin") + 1) * width)
        .alias("end_point"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def ecdf(df: DataFrame, value: str, by: Sequence[str] = (), per_octave: int = 64) -> DataFrame:
    """Empirical CDF: one row per group and distinct value with n, cum_n and
    ecdf = cum_n / (group's number of usable values)."""
    cc = cumulative_counts(df, value, by, per_octave=per_octave)
    return cc.select(
        *by, value, "n", "cum_n", (F.col("cum_n") / F.col("total")).alias("ecdf")
    )


def midrank(df: DataFrame, value: str, by: Sequence[str] = (), per_octave: int = 64) -> DataFrame:
    """1-based rank of each distinct value, ties getting their average position:
    ``cum_n - (n - 1)/2``."""
    cc = cumulative_counts(df, value, by, per_octave=per_octave)
    return cc.select(
        *by, value, "n", "cum_n", (F.col("cum_n") - (F.col("n") - 1) / 2.0).alias("midrank")
    )


def share_below(
    df: DataFrame, value: str, limit: float, by: Sequence[str] = ()
) -> DataFrame:
    """Share of usable values strictly below ``limit`` and at or below it."""
    x = F.when(usable(value), F.col(value).cast("double"))
    lim = F.lit(float(limit))
    return df.groupBy(*by).agg(
        F.count(x).alias("n"),
        lim.alias("limit"),
        F.avg(F.when(x.isNotNull(), (x < lim).cast("double"))).alias("share_below"),
        F.avg(F.when(x.isNotNull(), (x <= lim).cast("double"))).alias("share_at_or_below"),
    )


def value_range(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Number of usable values and their least and greatest."""
    x = F.when(usable(value), F.col(value).cast("double"))
    return df.groupBy(*by).agg(F.count(x).alias("n"), F.min(x).alias("min"), F.max(x).alias("max"))
