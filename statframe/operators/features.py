"""Feature transforms: equal-width bucketing, z-scores, vectors and scaling.

Group moments and bounds are small aggregates attached to the rows by a
null-safe join on the group keys (or, without keys, as scalar subqueries).
Where that join shuffles rows, those of one group spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.functions.columns import SPREAD, join_on_keys, usable


def equal_width_bucket(x, lo, hi, k: int):
    """Number of inner splits ``lo + i*(hi - lo)/k`` (i = 1..k-1) at or below x.

    So values fall in 0..k-1, the maximum lands in k-1, and a constant range
    gives 0 everywhere.
    """
    inner = [F.when(x >= lo + (F.lit(float(i)) * (hi - lo)) / F.lit(float(k)), 1).otherwise(0)
             for i in range(1, k)]
    count = inner[0]
    for term in inner[1:]:
        count = count + term
    return F.when(hi == lo, F.lit(0)).otherwise(count)


def bucketize(
    df: DataFrame, value: str, k: int = 6, out: str = "bucket", by: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based bucket index from ``k`` equal-width ranges between each
    group's least and greatest value. Rows with a null value get null."""
    by = list(by)
    x = F.col(value).cast("double")
    bounds = df.where(usable(value)).groupBy(*by).agg(
        F.min(x).alias("__lo"), F.max(x).alias("__hi")
    )
    rows = join_on_keys(df, bounds, by, spread=SPREAD)
    idx = F.when(usable(value), equal_width_bucket(x, F.col("__lo"), F.col("__hi"), k))
    return rows.withColumn(out, idx.cast("double")).drop("__lo", "__hi")


def split_bucket(x: Column, splits: Sequence[float]) -> Column:
    """0-based index of the range between neighbouring ``splits`` that holds ``x``.

    A range includes its lower split, the last one both. Values outside, NaN and
    null give null.
    """
    if len(splits) < 2 or any(a >= b for a, b in zip(splits, splits[1:])):
        raise ValueError("splits must be two or more strictly increasing numbers")
    index = F.when(x == splits[-1], len(splits) - 2)
    for i, (low, high) in enumerate(zip(splits, splits[1:])):
        index = index.when((x >= low) & (x < high), i)
    return index


def with_zscore(
    df: DataFrame, value: str, out: str = "z", by: Sequence[str] = (), ddof: int = 1
) -> DataFrame:
    """Add z = (x - mean) / s with the group's mean and standard deviation
    (sample form by default, ``ddof=0`` for population). Null when s is 0."""
    by = list(by)
    x = F.when(usable(value), F.col(value).cast("double"))
    sd = F.stddev_samp(x) if ddof == 1 else F.stddev_pop(x)
    moments = df.groupBy(*by).agg(F.avg(x).alias("__mean"), sd.alias("__sd"))
    rows = join_on_keys(df, moments, by, spread=SPREAD)
    z = F.try_divide(x - F.col("__mean"), F.col("__sd"))
    return rows.withColumn(out, z).drop("__mean", "__sd")


def assemble_vector(
    df: DataFrame, columns: Sequence[str], out: str = "features", skip_nulls: bool = True
) -> DataFrame:
    """Pack numeric columns into an array<double> feature vector.

    Rows with a missing input are skipped by default (MLlib's assembler
    raises on them). ``pyspark.ml.functions.array_to_vector`` turns the array
    into an MLlib vector where one is needed.
    """
    if skip_nulls:
        for c in columns:
            df = df.where(usable(c))
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in columns]))


def standard_scale(
    df: DataFrame, vector: str, size: int, out: str | None = None
) -> DataFrame:
    """Centre and scale each component of an array<double> column by its mean
    and sample standard deviation; a component with zero or undefined
    spread scales to 0.0. The fitted moments are one small aggregate."""
    out = out or f"{vector}_z"
    aggs = []
    for j in range(size):
        cj = F.col(vector)[j]
        aggs += [F.avg(cj).alias(f"__m{j}"), F.stddev_samp(cj).alias(f"__s{j}")]
    moments = df.agg(*aggs)
    rows = join_on_keys(df, moments, [])
    comps = []
    for j in range(size):
        s = F.col(f"__s{j}")
        comps.append(
            F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise(
                (F.col(vector)[j] - F.col(f"__m{j}")) / s
            )
        )
    drop = [f"__m{j}" for j in range(size)] + [f"__s{j}" for j in range(size)]
    return rows.withColumn(out, F.array(*comps)).drop(*drop)
