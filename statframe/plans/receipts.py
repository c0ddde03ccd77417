"""Jobs over till receipts.

Receipts are delivered at least once: a re-sent receipt is an exact copy of
an earlier row with the same id, so every job first keeps one row per id
(one shuffle keyed by id, which is never skewed). A usable value is one that
is neither null nor NaN; the store key may be null and is then a group of
its own. One flagship store can hold a large share of receipts, so per-store
work is always partially aggregated or keyed by (store, value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.columns import join_on_keys, usable
from statframe.operators import distribution as dist
from statframe.operators import frequency as freq
from statframe.operators import summary as summ
from statframe.sources.tables import read_table

BY_STORE = ["store"]


def unique_receipts(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per receipt id; only ``columns`` (plus id) are read."""
    cols = None if columns is None else ["id", *[c for c in columns if c != "id"]]
    return read_table(spark, data_dir, "receipts", cols).dropDuplicates(["id"])


def receipt_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique receipts as (store, value)."""
    return unique_receipts(spark, data_dir, ["store", "values"]).select(
        "store", F.col("values").alias("value")
    )


def receipt_quartiles_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of receipt values per store; each is an observed value."""
    q = dist.exact_quantiles(receipt_values(spark, data_dir), "value", dist.QUARTILES, BY_STORE)
    return q.select("store", "n", "q1", "median", "q3")


def receipt_quantiles_approx_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, approximate quartiles (rank error far below 0.05), max and IQR per store."""
    q = dist.approx_quantiles(receipt_values(spark, data_dir), "value", dist.QUARTILES, BY_STORE)
    return q.select(
        "store", "n", "min", "q1", "median", "q3", "max", (F.col("q3") - F.col("q1")).alias("iqr")
    )


def _store_fences(values: DataFrame) -> DataFrame:
    f = dist.quantile_fences(values, "value", BY_STORE)
    return f.select(
        "store", "n", F.col("q_low").alias("q1"), F.col("q_high").alias("q3"), "lower", "upper"
    )


def receipt_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts outside their store's interquartile fences."""
    rows = unique_receipts(spark, data_dir, ["store", "ts", "values"]).withColumnRenamed(
        "values", "value"
    )
    fences = _store_fences(rows.select("store", "value"))
    out = dist.outlier_rows(rows, "value", BY_STORE, fence_table=fences)
    return out.select("id", "store", "ts", "value", "lower", "upper")


def receipt_outlier_report_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: count, exact quartiles, fences and number of outlying receipts."""
    values = receipt_values(spark, data_dir)
    rep = dist.outlier_report(values, "value", BY_STORE, fence_table=_store_fences(values))
    return rep.select("store", "n", "q1", "q3", "lower", "upper", "outliers")


def receipt_histogram_by_store(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten equal-width bins per store between its least and greatest value."""
    return dist.histogram(receipt_values(spark, data_dir), "value", k, BY_STORE)


def receipt_ecdf_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical CDF per store, one point per distinct value."""
    return dist.ecdf(receipt_values(spark, data_dir), "value", BY_STORE)


def receipt_top_values_by_store(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The five most frequent receipt values per store."""
    v = receipt_values(spark, data_dir).where(usable("value"))
    return freq.top_values(v, "value", n, BY_STORE)


def distinct_counts_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and approximate number of distinct receipt values per store."""
    return summ.distinct_count(receipt_values(spark, data_dir), "value", BY_STORE)


def receipt_summary_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen summary statistics of receipt values per store."""
    s = summ.summary_statistics(
        receipt_values(spark, data_dir), "value", BY_STORE, empty_sum_zero=True
    )
    return s.select("store", *summ.SUMMARY_FIELDS)


def receipt_summary_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of paid and gross receipt values, one row per measure."""
    rows = unique_receipts(spark, data_dir, ["values", "gross_values"])
    return summ.summary_many(rows, ["values", "gross_values"])


def receipt_quadratic_mean_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean square of receipt values per store."""
    v = receipt_values(spark, data_dir)
    return v.groupBy("store").agg(
        F.count(F.when(usable("value"), F.col("value"))).alias("n"),
        summ.quadratic_mean("value").alias("rms"),
    )


def receipt_share_below_by_store(
    spark: SparkSession, data_dir: str, limit: float = 30.0
) -> DataFrame:
    """Share of each store's receipt values below ``limit``, strictly and inclusively."""
    return dist.share_below(receipt_values(spark, data_dir), "value", limit, BY_STORE)


# Seed of the resampling jobs unless another is given.
DEFAULT_SEED = 20240607


def receipt_zscore_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard score of each receipt value within its store."""
    from statframe.operators.features import with_zscore

    rows = unique_receipts(spark, data_dir, ["store", "values"]).withColumnRenamed(
        "values", "value"
    ).where(usable("value"))
    return with_zscore(rows, "value", "z", BY_STORE).select("id", "store", "value", "z")


def receipt_resample(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Receipts resampled with replacement at fraction one, reproducibly per seed."""
    from statframe.operators.bootstrap import resample

    return resample(unique_receipts(spark, data_dir), "id", seed).select(
        "id", "store", "ts", "values", "gross_values"
    )


def receipt_bootstrap_ci_by_store(
    spark: SparkSession, data_dir: str, replicates: int = 1000, tail: float = 0.025,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Bootstrap interval of the mean receipt value for every store."""
    from statframe.operators.bootstrap import bootstrap_estimate_ci

    v = receipt_values(spark, data_dir)
    ci = bootstrap_estimate_ci(v, "value", BY_STORE, replicates, tail, seed)
    return ci.select("store", "n", F.col("estimate").alias("mean"), "low", "high")


def _one_group(values: DataFrame) -> DataFrame:
    return values.withColumn("__t", F.lit(1))


def receipt_bootstrap_median_ci(
    spark: SparkSession, data_dir: str, replicates: int = 1000, tail: float = 0.025,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Bootstrap interval of the median receipt value (a user statistic plugged
    into the bootstrap in place of the mean)."""
    from statframe.operators.bootstrap import bootstrap_estimate_ci, weighted_quantile

    v = _one_group(receipt_values(spark, data_dir))
    ci = bootstrap_estimate_ci(v, "value", ["__t"], replicates, tail, seed, weighted_quantile(0.5))
    return ci.select("n", F.col("estimate").alias("median"), "low", "high")


def receipt_bootstrap_mean_test(
    spark: SparkSession, data_dir: str, h0_mean: float = 30.0, replicates: int = 1000,
    tail: float = 0.025, seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Bootstrap interval of the mean receipt value and a two-sided test of
    mean = ``h0_mean``: rejected unless low < h0_mean < high."""
    from statframe.operators.bootstrap import bootstrap_estimate_ci, two_sided_test

    v = _one_group(receipt_values(spark, data_dir))
    ci = bootstrap_estimate_ci(v, "value", ["__t"], replicates, tail, seed)
    return ci.select(
        "n", F.col("estimate").alias("mean"), "low", "high", F.lit(float(h0_mean)).alias("h0_mean"),
        two_sided_test(F.col("low"), F.col("high"), h0_mean).alias("rejected"),
    )


def receipt_bootstrap_diff_test(
    spark: SparkSession, data_dir: str, replicates: int = 1000, tail: float = 0.025,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Bootstrap interval of mean gross minus mean paid value, each column
    resampled on its own; ``second_greater`` when the interval lies above 0."""
    from statframe.operators.bootstrap import bootstrap_diff_estimate_ci

    r = unique_receipts(spark, data_dir, ["values", "gross_values"])
    long = r.select(
        F.lit(1).alias("__t"),
        F.explode(F.array(
            F.struct(F.lit(1).alias("column"), F.col("values").alias("value")),
            F.struct(F.lit(2).alias("column"), F.col("gross_values").alias("value")),
        )).alias("__c"),
    ).select("__t", "__c.column", "__c.value")
    ci = bootstrap_diff_estimate_ci(long, "value", "column", 1, 2, ["__t"], replicates, tail, seed)
    return ci.select("n1", "n2", "diff", "low", "high", (F.col("low") > 0).alias("second_greater"))


def user_defined_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, user-defined mergeable aggregates beside built-in ones: the
    root mean square and share below 30 of paid values, and the discount
    share of gross value (a two-column aggregate)."""
    from statframe.operators.custom import aggregate_by, discount_share, quadratic_mean_agg, share_below_agg

    r = unique_receipts(spark, data_dir, ["store", "values", "gross_values"])
    return aggregate_by(
        r,
        BY_STORE,
        F.count(F.when(usable("values"), F.col("values"))).alias("n"),
        F.avg(F.when(usable("values"), F.col("values"))).alias("mean"),
        quadratic_mean_agg("values").alias("rms"),
        share_below_agg("values", 30.0).alias("share_below_30"),
        discount_share("values", "gross_values").alias("discount_share"),
    )


def receipt_bootstrap_quantile_ci_by_store(
    spark: SparkSession, data_dir: str, p: float = 0.9, replicates: int = 1000,
    tail: float = 0.025, seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Bootstrap interval of a receipt value quantile (the 90th percentile by
    default) for every store: how far a store's high-end receipts could move
    under resampling."""
    from statframe.operators.bootstrap import Quantile, bootstrap_estimate_ci

    v = receipt_values(spark, data_dir)
    ci = bootstrap_estimate_ci(v, "value", BY_STORE, replicates, tail, seed, Quantile(p))
    return ci.select("store", "n", F.lit(float(p)).alias("p"), F.col("estimate").alias("quantile"),
                     "low", "high")


def receipt_store_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and covariances of daily receipt totals between every pair of
    stores, over the till days both stores have usable receipts: which stores
    move together."""
    from statframe.operators.association import pairwise_correlation

    r = unique_receipts(spark, data_dir, ["store", "ts", "values"])
    daily = (
        r.where(usable("values") & F.col("store").isNotNull())
        .groupBy("store", F.to_date("ts").alias("day"))
        .agg(F.sum("values").alias("total"))
    )
    m = pairwise_correlation(daily, "store", "day", "total")
    return m.select(
        F.col("item_a").alias("store_a"), F.col("item_b").alias("store_b"),
        F.col("pairs").alias("days"), "pearson", "cov_pop", "cov_samp",
    )


def _store_pattern(spark: SparkSession, data_dir: str, name: str, part: Column) -> DataFrame:
    """Receipts, usable values, their total and its share of the store's, per store
    and ``part`` of the till time."""
    r = unique_receipts(spark, data_dir, ["store", "ts", "values"])
    x = F.when(usable("values"), F.col("values"))
    parts = r.groupBy("store", part.cast("int").alias(name)).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count(x).alias("n"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("total"),
    )
    stores = parts.groupBy("store").agg(F.sum("total").alias("__store_total"))
    return join_on_keys(parts, stores, BY_STORE).select(
        "store", name, "receipts", "n", "total",
        F.try_divide(F.col("total"), F.col("__store_total")).alias("share"),
    )


def receipt_hour_profile_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and hour of the till time: receipts, usable values, their total
    and the hour's share of the store's total value, to compare trading
    patterns between stores."""
    return _store_pattern(spark, data_dir, "hour", F.hour("ts"))


def receipt_weekday_share_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and weekday of the till time (1 = Monday): receipts and the
    weekday's share of the store's total value, to compare weekly patterns."""
    return _store_pattern(spark, data_dir, "weekday", F.weekday("ts") + 1)


def receipt_weekday_goodness_of_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-squared goodness of fit of receipt counts by weekday of the till time
    (1 = Monday .. 7 = Sunday) against the expected weekday shares."""
    from statframe.operators.inference import chi_square_goodness_of_fit

    r = unique_receipts(spark, data_dir, ["ts"])
    observed = r.select(
        (F.weekday("ts") + 1).cast("string").alias("category"), F.lit(1).alias("observed")
    )
    expected = read_table(spark, data_dir, "expected_shares").where(
        F.col("variable") == "DayOfWeek"
    ).select("category", "share")
    return chi_square_goodness_of_fit(observed, expected)


def receipt_distribution_test_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores whose receipt values are distributed differently from those of all
    other stores, by a test that sees differences of any shape."""
    from statframe.operators.inference import distribution_test

    return distribution_test(receipt_values(spark, data_dir), "value", BY_STORE)
