"""Jobs over survey counts of reported income by gender.

Reported income is text; it converts to a number only when, trimmed, it is
a decimal numeral (thousands separators, words and empty text do not).
Male and Female are counts of people; a null count reads as 0 in tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.columns import WHITE_SPACE, decimal_to_double, join_on_keys
from statframe.operators import distribution as dist
from statframe.operators import features as feat
from statframe.operators import inference as inf
from statframe.sources.tables import read_table

GENDERS = {"Male": "Male", "Female": "Female"}
BUCKETS = 6
UNKNOWN_INCOME = 9999999  # how the survey writes an income that is not known
# Limits of the income bands, in whole currency units.
BANDS = (0, 10_000, 20_000, 30_000, 50_000, 100_000, 1_000_000)


def income_rows(spark: SparkSession, data_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """income (as double, null when not a numeral), Male and Female, plus ``extra``."""
    t = read_table(spark, data_dir, "income_by_gender", [*extra, "income", "Male", "Female"])
    return t.select(*extra, decimal_to_double("income").alias("income"), "Male", "Female")


def income_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """income, Male and Female from the catalog table, income converted to double."""
    return income_rows(spark, data_dir)


def income_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, least and greatest of the converted incomes."""
    return dist.value_range(income_rows(spark, data_dir), "income")


def bucketed_income(
    spark: SparkSession, data_dir: str, by: Sequence[str] = (), k: int = BUCKETS
) -> DataFrame:
    rows = income_rows(spark, data_dir, by).where(F.col("income").isNotNull())
    return feat.bucketize(rows, "income", k, "bucketedIncome", by)


def income_bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each convertible income row with its bucket among six equal-width ranges."""
    return bucketed_income(spark, data_dir).select("income", "Male", "Female", "bucketedIncome")


def income_cells(spark: SparkSession, data_dir: str, by: Sequence[str] = ()) -> DataFrame:
    b = bucketed_income(spark, data_dir, by).withColumnRenamed("bucketedIncome", "bucket")
    return inf.contingency_table(b, "bucket", GENDERS, by, col_key="gender")


def income_gender_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed male and female counts per income bucket."""
    return income_cells(spark, data_dir).select("bucket", "gender", "observed")


def income_gender_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-squared test of independence of gender and income bucket."""
    t = inf.chi_square_independence(income_cells(spark, data_dir), "bucket", "gender")
    return t.select(
        F.col("rows").alias("buckets"), "n", "statistic", "dof", "p_value", "reject"
    )


def income_chi_square_applicability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every kept cell of the income-by-gender table is at least 5."""
    t = inf.chi_square_independence(income_cells(spark, data_dir), "bucket", "gender")
    return inf.chi_square_applicability(t).select("cells", "min_observed", "applicable")


def income_chi_square_by_tax_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The income-by-gender independence test run separately for every tax year,
    with bucket bounds taken from that year's incomes."""
    by = ["tax_year"]
    t = inf.chi_square_independence(income_cells(spark, data_dir, by), "bucket", "gender", by)
    return t.select(
        "tax_year", F.col("rows").alias("buckets"), "n", "statistic", "dof", "p_value", "reject"
    )


def age_range_goodness_of_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-squared goodness of fit of taxpayer counts by age range against the
    expected population shares."""
    t = read_table(spark, data_dir, "income_by_gender", ["age_range", "Male", "Female"])
    observed = t.select(
        F.regexp_replace("age_range", r"\s", "").alias("category"),
        (F.coalesce("Male", F.lit(0)) + F.coalesce("Female", F.lit(0))).alias("observed"),
    ).where(F.col("category").isNotNull())
    expected = read_table(spark, data_dir, "expected_shares").where(
        F.col("variable") == "age_range"
    ).select("category", "share")
    return inf.chi_square_goodness_of_fit(observed, expected)


def income_band_gender_test(
    spark: SparkSession, data_dir: str, splits: Sequence[float] = BANDS
) -> DataFrame:
    """Men and women per income band with the counts expected if gender did not
    matter, and the test of independence over all bands in every row. Chosen
    limits keep a few extreme incomes from deciding the bands."""
    rows = income_rows(spark, data_dir).withColumn("band", feat.split_bucket(F.col("income"), splits))
    cells = inf.contingency_table(rows.where(F.col("band").isNotNull()), "band", GENDERS, col_key="gender")
    test = inf.chi_square_independence(cells, "band", "gender").select("statistic", "dof", "p_value", "reject")
    bands = spark.createDataFrame(
        [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(splits, splits[1:]))], "band int, low double, high double")
    counts = cells.groupBy("band").agg(*[
        F.sum(F.when(F.col("gender") == g, F.col("observed"))).alias(g.lower()) for g in GENDERS])
    table = bands.join(counts, "band", "left").withColumns(
        {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("male", "female")})
    sums = table.agg(F.sum("male").alias("__m"), F.sum("female").alias("__f"))
    table = join_on_keys(join_on_keys(table, sums, []), test, [])
    both = (F.col("male") + F.col("female")).cast("double")
    return table.select(
        "band", "low", "high", "male", "female",
        F.try_divide(both * F.col("__m"), F.col("__m") + F.col("__f")).alias("expected_male"),
        F.try_divide(both * F.col("__f"), F.col("__m") + F.col("__f")).alias("expected_female"),
        "statistic", "dof", "p_value", "reject",
    )


def income_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median income of men and women per tax year and age range, and by how
    much women's median falls short of men's.

    Rows count as often as their numbers of people say; incomes may be written with
    spaces and thousands separators, and the figure for unknown incomes is left out.
    """
    by, genders = ["tax_year", "age_range"], {"men": "Male", "women": "Female"}
    table = read_table(spark, data_dir, "income_by_gender", [*by, "income", *genders.values()])
    rows = table.select(
        "tax_year", F.translate("age_range", WHITE_SPACE, "").alias("age_range"),
        decimal_to_double(F.translate("income", WHITE_SPACE + ",", "")).alias("income"),
        *[F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("long").alias(name) for name, c in genders.items()],
    ).where(F.col("income") != UNKNOWN_INCOME)
    sums = rows.groupBy(*by).agg(
        *[F.sum(g).alias(g) for g in genders],
        *[F.try_divide(F.sum(F.col(g) * F.col("income")), F.sum(g)).alias(f"{g}_mean") for g in genders])
    people = rows.select(*by, "income", F.explode(F.array(*[
        F.struct(F.lit(g).alias("gender"), F.col(g).alias("people")) for g in genders])).alias("own"))
    medians = dist.exact_quantiles(
        people.select(*by, "income", "own.*").where("people > 0"), "income", {"median": 0.5}, [*by, "gender"], weight="people")
    medians = medians.groupBy(*by).agg(
        *[F.max(F.when(F.col("gender") == g, F.col("median"))).alias(f"{g}_median") for g in genders])
    return join_on_keys(sums, medians, by, "left").select(
        *by, *genders, "men_mean", "women_mean", "men_median", "women_median",
        (1 - F.try_divide("women_median", "men_median")).alias("median_gap"))
