"""Jobs over the daily store ledger.

The ledger is exported as all-text rows; every job starts from the typed
store rows (header lines dropped, numeric text converted, bad text null).
Repeated rows are kept and count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.columns import join_on_keys, usable
from statframe.operators import distribution as dist
from statframe.operators import frequency as freq
from statframe.operators import prepare as prep
from statframe.operators import summary as summ
from statframe.sources.ledger import (
    NUMERIC_LEDGER_COLUMNS,
    TYPED_LEDGER_COLUMNS,
    publish_view,
    type_store_rows,
)
from statframe.sources.tables import read_table

# Name of the view under which typed store rows are published for SQL.
STORE_SALES_VIEW = "storeSales"


def typed_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_store_rows(read_table(spark, data_dir, "store_days"))


def store_days_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw ledger and publish the typed rows as the view ``storeSales``."""
    return publish_view(typed_store_rows(spark, data_dir), STORE_SALES_VIEW)


def store_sales_profile(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """One row: the fourteen summary values of Sales, approximate quartiles and
    the number of IQR outliers (exact for the returned quartiles) beside the
    row count."""
    typed = typed_store_rows(spark, data_dir)
    x = F.when(usable("Sales"), F.col("Sales"))
    q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
    stats = typed.agg(
        F.count(F.lit(1)).alias("rows"),
        *summ.summary_columns("Sales", exact_distinct=False),
        q.alias("__q"),
    )
    stats = join_on_keys(stats.drop("distinct"), summ.exact_distinct_count(typed, "Sales"), [])
    stats = stats.select(
        "rows",
        *summ.SUMMARY_FIELDS,
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
    )
    lower, upper = dist.fences(F.col("q1"), F.col("q3"))
    fences = stats.select(lower.alias("__lower"), upper.alias("__upper"))
    flagged = join_on_keys(typed.select("Sales"), fences, [])
    outliers = flagged.agg(
        F.count_if((F.col("Sales") < F.col("__lower")) | (F.col("Sales") > F.col("__upper")))
        .alias("outliers")
    )
    return join_on_keys(stats, outliers, [])


def sales_quantile_outliers(
    spark: SparkSession,
    data_dir: str,
    lower_p: float = 0.05,
    upper_p: float = 0.95,
    k: float = 1.5,
) -> DataFrame:
    """Store days whose Sales fall outside fences built on exact quantiles."""
    typed = typed_store_rows(spark, data_dir).where(F.col("Sales").isNotNull())
    f = dist.quantile_fences(typed.select("Sales"), "Sales", (), lower_p, upper_p, k)
    out = dist.outlier_rows(typed, "Sales", (), fence_table=f)
    return out.select(
        "Store", "Date", "Sales", F.col("lower").alias("low_fence"), F.col("upper").alias("high_fence")
    )


def sales_histogram(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten equal-width bins of daily Sales, empty bins kept."""
    return dist.histogram(typed_store_rows(spark, data_dir).select("Sales"), "Sales", k)


def sales_midrank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global average-tie rank of every distinct Sales value."""
    return dist.midrank(typed_store_rows(spark, data_dir).select("Sales"), "Sales")


def top_sales_days(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` store days with the highest Sales (ties by Store, then Date)."""
    typed = typed_store_rows(spark, data_dir).where(F.col("Sales").isNotNull())
    order = [F.col("Sales").desc(), F.col("Store").asc(), F.col("Date").asc()]
    return prep.sort_limit(typed.select("Store", "Date", "Sales"), order, n).select(
        "rank", "Store", "Date", "Sales"
    )


def sales_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of Sales values, null as a value of its own."""
    return freq.value_counts(typed_store_rows(spark, data_dir), "Sales")


def sales_with_value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store day with the number of store days sharing its Sales value."""
    return freq.with_value_count(typed_store_rows(spark, data_dir), "Sales")


def sales_with_pmf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store day with the probability mass of its Sales value."""
    return freq.with_pmf(typed_store_rows(spark, data_dir), "Sales")


def sales_count_of_value(spark: SparkSession, data_dir: str, value: float = 934.0) -> DataFrame:
    """How many store days have the given Sales value (0 when none)."""
    return freq.count_of_value(typed_store_rows(spark, data_dir), "Sales", value)


def sales_mode_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent Sales value per store, smallest value winning ties."""
    return freq.mode(typed_store_rows(spark, data_dir), "Sales", ["Store"])


def sales_top_values(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The five most frequent non-null Sales values with their counts."""
    return freq.top_values(typed_store_rows(spark, data_dir), "Sales", n)


def frequent_items_sketch(spark: SparkSession, data_dir: str, support: float = 0.4) -> DataFrame:
    """Approximate frequent Sales and Customer values (false positives allowed)."""
    return freq.frequent_items_sketch(
        typed_store_rows(spark, data_dir), ["Sales", "Customer"], support
    )


def frequent_items_exact(spark: SparkSession, data_dir: str, support: float = 0.4) -> DataFrame:
    """Sales and Customer values held by more than ``support`` of store days."""
    out = freq.frequent_items_exact(
        typed_store_rows(spark, data_dir), ["Sales", "Customer"], support
    )
    return out.select(
        "column",
        F.col("Sales").alias("sales_value"),
        F.col("Customer").alias("customer_value"),
        "n",
        "share",
    )


def store_days_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev and variance, min and max of every typed column."""
    return summ.describe(typed_store_rows(spark, data_dir), TYPED_LEDGER_COLUMNS)


def sales_summary_by_weekday_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of Sales on open days per weekday and promotion flag."""
    typed = typed_store_rows(spark, data_dir).where(F.col("Open") == 1)
    x = F.col("Sales")
    return typed.groupBy("DayOfWeek", "Promo").agg(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev_samp"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("sum"),
    )


def numeric_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric store columns as doubles, missing values as 0.0."""
    return prep.numeric_projection(typed_store_rows(spark, data_dir), NUMERIC_LEDGER_COLUMNS)


def drop_incomplete_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed store rows with a value in every column."""
    return prep.drop_incomplete(typed_store_rows(spark, data_dir))


def fill_missing_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed store rows with missing numbers set to zero; text left alone."""
    return prep.fill_missing(typed_store_rows(spark, data_dir))


# Seed of the bootstrap jobs unless another is given.
DEFAULT_SEED = 20240607


def sales_customers_correlation_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, Pearson correlation and covariances of Sales and customer count."""
    from statframe.operators.association import correlation

    c = correlation(typed_store_rows(spark, data_dir), "Sales", "CustomerInt", ["Store"])
    return c.select("Store", "pairs", "pearson", "cov_pop", "cov_samp")


def sales_customers_spearman_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, Spearman rank correlation of Sales and customer count."""
    from statframe.operators.association import spearman

    typed = typed_store_rows(spark, data_dir).select("Store", "Sales", "CustomerInt")
    stores = typed.select("Store").distinct()
    s = spearman(typed, "Sales", "CustomerInt", ["Store"])
    out = join_on_keys(stores, s, ["Store"], "left")
    return out.select(
        "Store", F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"), "spearman"
    )


def chain_daily_series_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the chain's daily ledger Sales total with the daily receipt total."""
    from statframe.operators.association import correlation, spearman
    from statframe.plans.receipts import unique_receipts

    typed = typed_store_rows(spark, data_dir)
    day = F.when(
        F.col("Date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("Date", "yyyy-MM-dd")
    )
    a = (
        typed.where(F.col("Sales").isNotNull())
        .select(day.alias("day"), "Sales")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.sum("Sales").alias("x"))
    )
    r = unique_receipts(spark, data_dir, ["ts", "values"])
    b = (
        r.where(usable("values"))
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.sum("values").alias("y"))
    )
    al = a.join(b, "day", "left").withColumn("__t", F.lit(1))
    days = al.groupBy("__t").agg(F.count(F.lit(1)).alias("days"))
    pear = correlation(al, "x", "y", ["__t"])
    spear = spearman(al, "x", "y", ["__t"]).select("__t", "spearman")
    out = days.join(pear, "__t", "left").join(spear, "__t", "left")
    return out.select(
        "days",
        F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
        "pearson",
        "cov_samp",
        "cov_pop",
        "spearman",
    )


def sales_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard score of each store day's Sales against all store days."""
    from statframe.operators.features import with_zscore

    typed = typed_store_rows(spark, data_dir).where(F.col("Sales").isNotNull())
    return with_zscore(typed.select("Store", "Date", "Sales"), "Sales")


def sales_vector_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and customer count of each store day as one feature vector."""
    from statframe.operators.features import assemble_vector

    v = assemble_vector(typed_store_rows(spark, data_dir), ["Sales", "CustomerInt"])
    return v.select("Store", "Date", "features")


def sales_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-day feature vectors centred and scaled per component."""
    from statframe.operators.features import standard_scale

    v = sales_vector_assemble(spark, data_dir)
    return standard_scale(v, "features", 2, "features_z").select(
        "Store", "Date", "features", "features_z"
    )


def _open_days(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = typed_store_rows(spark, data_dir)
    return typed.where((F.col("Open") == 1) & F.col("Sales").isNotNull())


def store_day_covariate_screen(
    spark: SparkSession, data_dir: str, k: int = 6, alpha: float = 0.05, screen: float = 0.1
) -> DataFrame:
    """Test weekday, promotion, school and state holiday against six Sales
    buckets; flag each by p-value (significant below 0.05, kept below 0.1). A
    candidate without any value has n = 0 and p-value 1."""
    from statframe.functions.columns import strip_ws
    from statframe.operators.features import bucketize
    from statframe.operators.inference import cell_counts, chi_square_independence

    rows = bucketize(_open_days(spark, data_dir), "Sales", k, "bucket")
    candidates = {
        "DayOfWeek": F.col("DayOfWeek").cast("string"),
        "Promo": F.col("Promo").cast("string"),
        "SchoolHoliday": strip_ws("SchoolHoliday"),
        "StateHoliday": F.upper(strip_ws("StateHoliday")),
    }
    long = rows.select(
        "bucket",
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("variable"), c.alias("level")) for n, c in candidates.items()
        ])).alias("__c"),
    ).select("bucket", "__c.variable", "__c.level")
    cells = cell_counts(long, "level", "bucket", ["variable"])
    t = chi_square_independence(cells, "level", "bucket", ["variable"], alpha=alpha)
    return t.select(
        "variable", "n", "statistic", "dof", "p_value",
        (F.col("p_value") < F.lit(alpha)).alias("significant"),
        (F.col("p_value") < F.lit(screen)).alias("keep"),
    )


def promo_effect_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohen's d of promotion days against other open days, two poolings."""
    from statframe.operators.inference import cohens_d

    return cohens_d(_open_days(spark, data_dir), "Sales", "Promo", 1, 0)


def promo_bootstrap_diff_test(
    spark: SparkSession, data_dir: str, replicates: int = 1000, tail: float = 0.025,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Bootstrap interval of mean Sales on promotion days minus other open days,
    each group resampled on its own; ``second_greater`` when the interval lies
    above 0 (promotions raise sales)."""
    from statframe.operators.bootstrap import bootstrap_diff_estimate_ci

    rows = _open_days(spark, data_dir).select(F.lit(1).alias("__t"), "Promo", "Sales")
    ci = bootstrap_diff_estimate_ci(rows, "Sales", "Promo", 0, 1, ["__t"], replicates, tail, seed)
    return ci.select("n1", "n2", "diff", "low", "high", (F.col("low") > 0).alias("second_greater"))


def sales_ecdf_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical distribution of open-day Sales for each weekday, one point per
    distinct value, to compare weekday sales profiles."""
    typed = typed_store_rows(spark, data_dir).where(F.col("Open") == 1)
    return dist.ecdf(typed.select("DayOfWeek", "Sales"), "Sales", ["DayOfWeek"])


def promo_effect_size_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, Cohen's d of promotion days against other open days, with
    both poolings: where promotions move daily Sales most."""
    from statframe.operators.inference import cohens_d

    return cohens_d(_open_days(spark, data_dir), "Sales", "Promo", 1, 0, ["Store"])
