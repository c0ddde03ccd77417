"""Frequencies: value counts, modes, top values, frequent items, PMF.

Counting is a partially aggregated group-by keyed by (group, value), so a
hot group is spread over as many tasks as it has distinct values. Top-k per
group uses ``row_number() <= k``, which Spark plans as a partial per-task
limit before the shuffle and a final one after it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statframe.functions.columns import join_on_keys

# A value is frequent if more than one row in so many holds it.
FREQUENT = 1000


def value_counts(
    df: DataFrame, value: str, out: str | None = None, by: Sequence[str] = (), keep_nulls: bool = True
) -> DataFrame:
    """Frequency of every value, unsorted. Null is a value of its own, or left out
    without ``keep_nulls``."""
    out = out or f"{value}_distCount"
    if not keep_nulls:
        df = df.where(F.col(value).isNotNull())
    return df.groupBy(*by, value).agg(F.count(F.lit(1)).alias(out))


def with_value_count(df: DataFrame, value: str, out: str | None = None, keep_nulls: bool = False) -> DataFrame:
    """Attach to each row the number of rows sharing its value.

    Rows whose value is null are left out, or share one count with ``keep_nulls``.
    Values held by more than one row in ``FREQUENT`` are at most as many, so every task
    gets their counts. Their rows then pass the join that serves all other values
    spread evenly over its tasks, whatever share of the table one value has.
    """
    out = out or f"{value}_distCount"
    counts = value_counts(df, value, "__n", keep_nulls=keep_nulls)
    rows = df if keep_nulls else df.where(F.col(value).isNotNull())
    often = join_on_keys(counts, counts.agg(F.sum("__n").alias("__rows")), [])
    often = often.where(F.col("__n") * FREQUENT > F.col("__rows")).select(value, F.col("__n").alias("__often"))
    rows = join_on_keys(rows, F.broadcast(often), [value], "left")
    # Frequent values meet nothing here: their places begin at 1, those of the counts at 0.
    rows = rows.withColumn("__place", F.when(F.col("__often").isNull(), 0).otherwise(F.monotonically_increasing_id() + 1))
    counts = counts.withColumn("__place", F.least(F.col("__n"), F.lit(0)))
    joined = join_on_keys(rows, counts, [value, "__place"], "left")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], F.coalesce("__often", "__n").alias(out))


def with_pmf(df: DataFrame, value: str, out: str | None = None, keep_nulls: bool = False) -> DataFrame:
    """Attach the probability mass of each row's value: its count over all rows.

    The denominator counts every row, null values included, while rows with a
    null value are left out unless ``keep_nulls``, so masses can sum to less than one.
    """
    out = out or f"{value}_pmf"
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    counted = with_value_count(df, value, "__n", keep_nulls)
    counted = join_on_keys(counted, total, [])
    return counted.select(
        *df.columns, (F.col("__n").cast("double") / F.col("__total")).alias(out)
    )


def count_of_value(df: DataFrame, value: str, lookup: float) -> DataFrame:
    """One row: the looked-up value and how many rows hold it (0 when absent)."""
    lit = F.lit(lookup).cast(df.schema[value].dataType)
    return df.agg(F.count_if(F.col(value) == lit).alias("n")).select(
        F.lit(lookup).cast("double").alias("value"), F.col("n")
    )


def top_values(
    df: DataFrame, value: str, n: int = 5, by: Sequence[str] = (), count_name: str = "count"
) -> DataFrame:
    """The ``n`` most frequent non-null values per group, with rank 1..n.

    Ordered by count descending, then value ascending, so ties are broken
    deterministically. These are the most frequent values, not the largest.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    order = [F.col(count_name).desc(), F.col(value).asc()]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    else:
        # A global top-n: Spark keeps n rows per task, then merges them.
        top = counts.orderBy(*order).limit(n)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(*by, F.col("rank").cast("int"), value, count_name)


def mode(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Most frequent non-null value per group and its count ``cnt``; smallest wins ties."""
    top = top_values(df, value, 1, by, count_name="cnt")
    return top.select(*by, F.col(value).alias("mode"), "cnt")


def frequent_items_sketch(df: DataFrame, columns: Sequence[str], support: float = 0.4) -> DataFrame:
    """Single-pass frequent items (Karp et al.), one array per column.

    Every value held by more than ``support`` of the rows is returned; other
    values may be too (false positives). Nulls are removed from the arrays.
    """
    sketch = df.stat.freqItems(list(columns), support)
    return sketch.select(
        *[F.array_distinct(F.array_compact(F.col(f"{c}_freqItems"))).alias(f"{c}_freqItems")
          for c in columns]
    )


def frequent_items_exact(
    df: DataFrame, columns: Sequence[str], support: float = 0.4
) -> DataFrame:
    """Values held by more than ``support`` of all rows, per column, with counts.

    Returns long rows (column, <one value column per input column>, n, share);
    value columns of other inputs are null. Every column's values are stacked
    into (column, value) pairs and counted in one partially aggregated
    group-by, so the input is read once; N is a scalar subquery.
    """
    columns = list(columns)
    types = {c: df.schema[c].dataType for c in columns}
    pairs = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            *[(F.col(o) if o == c else F.lit(None).cast(types[o])).alias(o) for o in columns],
        )
        for c in columns
    ])).alias("__p")
    present = reduce(lambda a, b: a | b, [F.col(o).isNotNull() for o in columns])
    stacked = df.select(pairs).select("__p.*").where(present)
    counts = stacked.groupBy("column", *columns).agg(F.count(F.lit(1)).alias("n"))
    total = df.agg(F.count(F.lit(1)).alias("__N"))
    counts = join_on_keys(counts, total, [])
    return counts.where(F.col("n") > F.lit(support) * F.col("__N")).select(
        "column", *columns, "n", (F.col("n") / F.col("__N")).alias("share")
    )
