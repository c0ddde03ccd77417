"""Jobs over daily share prices.

Price rows may be repeated; rows equal in (Ticker, Date) are copies and
count once. Tickers miss some trading days, so aligning two of them leaves
gaps on the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statframe.functions.columns import usable
from statframe.operators import association as assoc
from statframe.sources.tables import read_table


def unique_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    q = read_table(spark, data_dir, "quotes", ["Ticker", "Date", "AdjClose"])
    return q.dropDuplicates(["Ticker", "Date"])


def first_tickers(spark: SparkSession, data_dir: str, n: int = 2) -> list[str]:
    """The first ``n`` ticker symbols in code point order (a tiny lookup)."""
    t = read_table(spark, data_dir, "quotes", ["Ticker"]).distinct().orderBy("Ticker").limit(n)
    return [r[0] for r in t.collect()]


def _pair(spark, data_dir, ticker_a, ticker_b):
    if ticker_a is None or ticker_b is None:
        a, b = first_tickers(spark, data_dir, 2)
        ticker_a = ticker_a or a
        ticker_b = ticker_b or b
    return ticker_a, ticker_b


def aligned_pair(
    spark: SparkSession, data_dir: str, ticker_a: str, ticker_b: str
) -> DataFrame:
    q = unique_quotes(spark, data_dir)
    a = q.where(F.col("Ticker") == ticker_a).select("Date", F.col("AdjClose").alias("adj_a"))
    b = q.where(F.col("Ticker") == ticker_b).select("Date", F.col("AdjClose").alias("adj_b"))
    return assoc.align_series(a, b, "Date", "left")


def stock_series_align(
    spark: SparkSession, data_dir: str, ticker_a: str | None = None, ticker_b: str | None = None
) -> DataFrame:
    """ticker_a's adjusted closes by date with ticker_b's beside them (null where
    ticker_b has no price). Without tickers, the first two in code point order."""
    ticker_a, ticker_b = _pair(spark, data_dir, ticker_a, ticker_b)
    return aligned_pair(spark, data_dir, ticker_a, ticker_b).select("Date", "adj_a", "adj_b")


def stock_pair_covariance_zero_filled(
    spark: SparkSession, data_dir: str, ticker_a: str | None = None, ticker_b: str | None = None
) -> DataFrame:
    """Correlation and sample covariance of the aligned pair, missing prices read as 0."""
    ticker_a, ticker_b = _pair(spark, data_dir, ticker_a, ticker_b)
    al = aligned_pair(spark, data_dir, ticker_a, ticker_b)
    c = assoc.correlation(al, "adj_a", "adj_b", nulls="zero")
    return c.select(
        F.lit(ticker_a).alias("ticker_a"),
        F.lit(ticker_b).alias("ticker_b"),
        F.col("pairs").alias("n"),
        "pearson",
        "cov_samp",
    )


def stock_pair_correlation(
    spark: SparkSession, data_dir: str, ticker_a: str | None = None, ticker_b: str | None = None
) -> DataFrame:
    """Pearson, Spearman and covariances of two tickers over complete date pairs."""
    ticker_a, ticker_b = _pair(spark, data_dir, ticker_a, ticker_b)
    al = aligned_pair(spark, data_dir, ticker_a, ticker_b).withColumn("__t", F.lit(1))
    pear = assoc.correlation(al, "adj_a", "adj_b", ["__t"]).withColumnRenamed("pairs", "__p")
    days = al.groupBy("__t").agg(F.count(F.lit(1)).alias("days"))
    spear = assoc.spearman(al, "adj_a", "adj_b", ["__t"]).select("__t", "spearman")
    out = days.join(pear, "__t", "left").join(spear, "__t", "left")
    return out.select(
        F.lit(ticker_a).alias("ticker_a"),
        F.lit(ticker_b).alias("ticker_b"),
        "days",
        F.coalesce(F.col("__p"), F.lit(0)).cast("long").alias("pairs"),
        "pearson",
        "cov_samp",
        "cov_pop",
        "spearman",
    )


def ticker_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of adjusted closes for every pair of tickers over
    the dates both trade (at least two such dates)."""
    m = assoc.pairwise_correlation(unique_quotes(spark, data_dir), "Ticker", "Date", "AdjClose")
    return m.select(
        F.col("item_a").alias("ticker_a"), F.col("item_b").alias("ticker_b"), "pairs", "pearson"
    )


def ticker_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: number, mean, volatility and least of its daily returns, the
    deepest fall from an earlier peak, and the correlation with the market, which
    is the mean return of all tickers on a date."""
    prices = (
        read_table(spark, data_dir, "quotes", ["Ticker", "Date", "AdjClose"])
        .where(usable("AdjClose") & (F.col("AdjClose") > 0)).dropDuplicates(["Ticker", "Date"])
    )
    series = Window.partitionBy("Ticker").orderBy("Date")
    price = F.col("AdjClose")
    moves = prices.select(
        "Ticker", "Date", (price / F.lag(price).over(series) - 1).alias("r"),
        (price / F.max(price).over(series) - 1).alias("fall"))
    market = moves.groupBy("Date").agg(F.avg("r").alias("m"))
    m = F.when(F.col("r").isNotNull(), F.col("m"))
    moving = (F.min("r") < F.max("r")) & (F.min(m) < F.max(m))
    return moves.join(market, "Date").groupBy("Ticker").agg(
        F.count("r").alias("returns"), F.avg("r").alias("mean_return"), F.stddev_samp("r").alias("volatility"),
        F.min("r").alias("worst_return"), F.min("fall").alias("max_drawdown"),
        F.when(moving, F.try_divide(F.covar_pop("r", m), F.stddev_pop("r") * F.stddev_pop(m))).alias("market_correlation"))
