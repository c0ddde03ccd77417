"""Descriptive summaries: counts, moments, extremes and distinct counts.

Every statistic is a built-in Spark aggregate, so each is computed with
partial aggregation on the map side: a hot group costs no more than a cold
one. NaN counts as missing; undefined results (no values, or one value for
a sample form) are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.functions.columns import col_of, join_on_keys, usable_value

# Names of the fourteen summary statistics, in output order.
SUMMARY_FIELDS = [
    "min",
    "max",
    "avg",
    "mean",
    "count",
    "distinct",
    "approx_distinct",
    "sum",
    "stddev",
    "stddev_samp",
    "stddev_pop",
    "variance",
    "var_samp",
    "var_pop",
]


def summary_columns(
    value: str | Column,
    *,
    exact_distinct: bool = True,
    rsd: float = 0.02,
    prefix: str = "",
    empty_sum_zero: bool = False,
) -> list[Column]:
    """Aggregate expressions for the fourteen summary statistics of ``value``."""
    x = usable_value(col_of(value).cast("double"))
    mean = F.avg(x)
    total = F.sum(x)
    if empty_sum_zero:
        total = F.coalesce(total, F.lit(0.0))
    distinct = F.count_distinct(x) if exact_distinct else F.lit(None).cast("long")
    cols = {
        "min": F.min(x),
        "max": F.max(x),
        "avg": mean,
        "mean": mean,
        "count": F.count(x),
        "distinct": distinct,
        "approx_distinct": F.approx_count_distinct(x, rsd),
        "sum": total,
        "stddev": F.stddev_samp(x),
        "stddev_samp": F.stddev_samp(x),
        "stddev_pop": F.stddev_pop(x),
        "variance": F.var_samp(x),
        "var_samp": F.var_samp(x),
        "var_pop": F.var_pop(x),
    }
    return [cols[k].alias(prefix + k) for k in SUMMARY_FIELDS]


def summary_statistics(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    *,
    exact_distinct: bool = True,
    empty_sum_zero: bool = False,
) -> DataFrame:
    """Fourteen summary statistics of one column, one row per group.

    ``stddev`` and ``variance`` are the sample forms. With ``exact_distinct``
    Spark adds one shuffle keyed by (group, value) for the exact count.
    """
    cols = summary_columns(value, exact_distinct=False, empty_sum_zero=empty_sum_zero)
    stats = df.groupBy(*by).agg(*cols)
    if not exact_distinct:
        return stats
    distinct = exact_distinct_count(df, value, by)
    return join_on_keys(stats.drop("distinct"), distinct, list(by), "left").select(
        *by,
        *[F.coalesce(F.col("distinct"), F.lit(0)).alias("distinct") if k == "distinct" else F.col(k)
          for k in SUMMARY_FIELDS],
    )


def exact_distinct_count(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact number of distinct usable values per group, as its own aggregate.

    Kept apart from other aggregates so Spark's distinct rewrite does not
    build their buffers (sketches included) once per distinct value.
    """
    x = usable_value(F.col(value).cast("double"))
    pairs = df.select(*by, x.alias("__x")).where(F.col("__x").isNotNull()).distinct()
    return pairs.groupBy(*by).agg(F.count(F.lit(1)).alias("distinct"))


# Statistics of the several-column summary, in output order.
MANY_FIELDS = [
    "count",
    "min",
    "max",
    "sum",
    "mean",
    "stddev_samp",
    "stddev_pop",
    "var_samp",
    "var_pop",
]


def summary_many(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Summary statistics for several columns in one pass, one row per column.

    One wide aggregate computes every column's statistics; ``inline`` then
    turns the single wide row into one typed row per column.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = usable_value(F.col(c).cast("double"))
        aggs += [
            F.count(x).alias(f"c{i}_count"),
            F.min(x).alias(f"c{i}_min"),
            F.max(x).alias(f"c{i}_max"),
            F.sum(x).alias(f"c{i}_sum"),
            F.avg(x).alias(f"c{i}_mean"),
            F.stddev_samp(x).alias(f"c{i}_stddev_samp"),
            F.stddev_pop(x).alias(f"c{i}_stddev_pop"),
            F.var_samp(x).alias(f"c{i}_var_samp"),
            F.var_pop(x).alias(f"c{i}_var_pop"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column"), *[F.col(f"c{i}_{k}").alias(k) for k in MANY_FIELDS])
        for i, c in enumerate(columns)
    ]
    return wide.select(*by, F.inline(F.array(*structs)))


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev and variance, min and max of every column.

    Numeric columns get typed numeric results; text columns get only count
    and their least and greatest text (code point order). One aggregate pass,
    then one row per column.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    columns = list(columns) if columns else list(fields)
    aggs, structs = [], []
    for i, c in enumerate(columns):
        numeric = fields[c].typeName() in (
            "byte", "short", "integer", "long", "float", "double", "decimal",
        )
        if numeric:
            x = usable_value(F.col(c).cast("double"))
            aggs += [
                F.count(F.col(c)).alias(f"c{i}_n"),
                F.avg(x).alias(f"c{i}_mean"),
                F.stddev_samp(x).alias(f"c{i}_sd"),
                F.var_samp(x).alias(f"c{i}_var"),
                F.min(x).alias(f"c{i}_min"),
                F.max(x).alias(f"c{i}_max"),
            ]
            structs.append(
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"c{i}_n").alias("count"),
                    F.col(f"c{i}_mean").alias("mean"),
                    F.col(f"c{i}_sd").alias("stddev"),
                    F.col(f"c{i}_var").alias("variance"),
                    F.col(f"c{i}_min").alias("min_value"),
                    F.col(f"c{i}_max").alias("max_value"),
                    F.lit(None).cast("string").alias("min_text"),
                    F.lit(None).cast("string").alias("max_text"),
                )
            )
        else:
            t = F.col(c).cast("string")
            aggs += [
                F.count(t).alias(f"c{i}_n"),
                F.min(t).alias(f"c{i}_min"),
                F.max(t).alias(f"c{i}_max"),
            ]
            nul = F.lit(None).cast("double")
            structs.append(
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"c{i}_n").alias("count"),
                    nul.alias("mean"),
                    nul.alias("stddev"),
                    nul.alias("variance"),
                    nul.alias("min_value"),
                    nul.alias("max_value"),
                    F.col(f"c{i}_min").alias("min_text"),
                    F.col(f"c{i}_max").alias("max_text"),
                )
            )
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def row_count(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number of rows, nulls included, per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))


def distinct_count(
    df: DataFrame, value: str, by: Sequence[str] = (), rsd: float = 0.02
) -> DataFrame:
    """Exact and approximate (HyperLogLog++) number of distinct usable values."""
    x = usable_value(F.col(value))
    approx = df.groupBy(*by).agg(F.approx_count_distinct(x, rsd).alias("approx_distinct"))
    exact = exact_distinct_count(df, value, by)
    out = join_on_keys(approx, exact, list(by), "left")
    return out.select(
        *by, F.coalesce(F.col("distinct"), F.lit(0)).alias("distinct"), "approx_distinct"
    )


def quadratic_mean(value: str | Column) -> Column:
    """Root mean square of the usable values: sqrt(sum(x*x)/n); null when n is 0."""
    x = usable_value(col_of(value).cast("double"))
    return F.sqrt(F.avg(x * x))


def grouped_sum(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum several measures per key."""
    return df.groupBy(*by).agg(*[F.sum(m).alias(m) for m in measures])
