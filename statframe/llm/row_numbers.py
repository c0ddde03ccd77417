"""Consecutive numbers over a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored


def numbered(df: DataFrame, order: Sequence[str], name: str = "row_number") -> DataFrame:
    """Add a ``name`` column that counts rows from 0 in the order of the columns ``order``.

    The table is sorted by ranges, so every task numbers its own range and adds
    the rows of the ranges before it; no task sees the whole table. Rows alike
    in ``order`` may swap numbers between runs. Nulls come first.
    """
    ranges = stored(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumns({"__range": F.spark_partition_id(), "__at": F.monotonically_increasing_id()}),
        "ranges",
    )
    place = F.col("__at").bitwiseAND((1 << 33) - 1)
    # One row per task of the sort: small enough for one window and for every executor.
    before = (
        ranges.groupBy("__range").agg(F.count(F.lit(1)).alias("n"))
        .select("__range", (F.sum("n").over(Window.orderBy("__range")) - F.col("n")).alias("__before"))
    )
    return (
        ranges.join(F.broadcast(before), "__range")
        .withColumn(name, F.col("__before") + place)
        .drop("__range", "__at", "__before")
    )
