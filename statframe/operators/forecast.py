"""Forecasts of many seasonal series at once, from sums that Spark aggregates in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.functions.columns import join_on_keys


def event_forecast(past: DataFrame, ahead: DataFrame, value: str, season: Sequence[str], event: str) -> DataFrame:
    """``ahead`` with ``usual``, the mean ``value`` of the ``past`` rows of the same
    season, and ``forecast``, which also tells event days from others.

    ``season`` names the columns within which days are alike, such as store and
    weekday; ``event`` is 1 on days that are planned to differ, such as promotions,
    and 0 on others. One factor for such days is estimated over all seasons, comparing
    days only within theirs (the Mantel-Haenszel ratio), so that seasons with more
    events don't distort it. A season's level then follows from all its days. Where
    ``event`` is null, and in seasons of which no day is known to have had one or
    not, the forecast is the usual value. Without any past rows of the season both
    are null. ``value`` must not be null in ``past``; in ``ahead`` it isn't used.
    """
    season = list(season)
    on, off, x = F.col(event) == 1, F.col(event) == 0, F.col(value)
    sums = past.groupBy(*season).agg(
        F.avg(x).alias("usual"), F.count_if(on).alias("__n1"), F.count_if(off).alias("__n0"),
        F.coalesce(F.sum(F.when(on, x)), F.lit(0.0)).alias("__s1"),
        F.coalesce(F.sum(F.when(off, x)), F.lit(0.0)).alias("__s0"))
    both = F.col("__n0") + F.col("__n1")
    ratio = F.try_divide(
        F.sum(F.try_divide(F.col("__s1") * F.col("__n0"), both)), F.sum(F.try_divide(F.col("__s0") * F.col("__n1"), both)))
    factor = sums.agg(F.when(ratio > 0, ratio).otherwise(1.0).alias("__factor"))
    levels = join_on_keys(sums, factor, []).withColumn(
        "__level", F.try_divide(F.col("__s0") + F.col("__s1"), F.col("__n0") + F.col("__n1") * F.col("__factor")))
    forecast = F.when(on, F.col("__level") * F.col("__factor")).when(off, F.col("__level"))
    return join_on_keys(ahead, levels, season, "left").select(
        *ahead.columns, "usual", F.coalesce(forecast, "usual").alias("forecast"))
