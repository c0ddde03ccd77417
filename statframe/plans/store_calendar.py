"""Jobs over the cleaned store calendar: one typed row per store and day.

Re-sent ledger rows are merged, and rows that are unusable or contradict each
other are set aside, so that every day counts once in what is built on it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statframe.functions.columns import decimal_to_double, join_on_keys, strip_ws, usable
from statframe.operators import distribution as dist
from statframe.operators import regression
from statframe.operators.forecast import event_forecast
from statframe.plans.receipts import unique_receipts
from statframe.session import work_dir
from statframe.sources.ledger import (
    HOLIDAY_CODES,
    LEDGER_COLUMNS,
    is_header_row,
    iso_date,
    merge_store_days,
    rejected_store_rows,
)
from statframe.sources.tables import read_table

ATTRIBUTES = ["DayOfWeek", "Open", "Promo", "StateHoliday", "SchoolHoliday"]


def store_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_store_days(read_table(spark, data_dir, "store_days", LEDGER_COLUMNS))


def store_ledger_clean(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """One typed row per store and day; invalid rows and those of disputed days
    are written, unchanged and with their reason, to the new folder
    ``quarantine`` (by default one below ``spark.checkpoint.dir``)."""
    target = quarantine or f"{work_dir(spark)}/quarantine/store_days-{uuid4().hex}"
    rejected_store_rows(read_table(spark, data_dir, "store_days", LEDGER_COLUMNS)).write.parquet(target)
    return store_calendar(spark, data_dir)


def ledger_quality(raw: DataFrame) -> DataFrame:
    """Per column of the ledger text: missing, padded and invalid fields, header
    lines inside the data counted apart; all from one pass over the lines."""
    def whole(c: str, least: int, most: int):
        return decimal_to_double(c).isin([float(v) for v in range(least, most + 1)])

    valid = {
        **{c: decimal_to_double(c).isNotNull() for c in ("Store", "Sales", "Customer")},
        "DayOfWeek": whole("DayOfWeek", 1, 7),
        **{c: whole(c, 0, 1) for c in ("Open", "Promo", "SchoolHoliday")},
        "Date": iso_date(strip_ws("Date")).isNotNull(),
        "StateHoliday": F.upper(strip_ws("StateHoliday")).isin(HOLIDAY_CODES),
    }
    line = ~is_header_row()
    counts = []
    for c in LEDGER_COLUMNS:
        missing = F.coalesce(strip_ws(c) == "", F.lit(True))
        counts.append(F.struct(
            F.lit(c).alias("column"),
            F.count_if(line & missing).alias("missing"),
            F.count_if(line & ~missing & (strip_ws(c) != F.col(c))).alias("padded"),
            F.count_if(line & ~missing & ~F.coalesce(valid[c], F.lit(False))).alias("invalid")))
    found = raw.agg(F.count_if(~line).alias("header_lines"), F.count_if(line).alias("rows"), F.array(*counts).alias("columns"))
    return found.select("header_lines", "rows", F.inline("columns")).select(
        "column", "header_lines", "rows", "missing", "padded", "invalid",
        F.try_divide(F.col("rows") - F.col("missing") - F.col("invalid"), F.col("rows")).alias("valid_share"))


def store_attribute_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of store days and mean Sales for every value of the calendar's
    attributes, null being a value of its own."""
    pairs = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in ATTRIBUTES])
    counts = (
        store_calendar(spark, data_dir).select("Sales", F.inline(pairs)).groupBy("attribute", "value")
        .agg(F.count(F.lit(1)).alias("days"), F.avg("Sales").alias("mean_sales"))
    )
    total = F.sum("days").over(Window.partitionBy("attribute"))
    return counts.select("attribute", "value", "days", (F.col("days") / total).alias("pmf"), "mean_sales")


def promo_receipt_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, size and discount of till receipts on promotion days, on other days
    and on days of which the calendar does not tell."""
    calendar = store_calendar(spark, data_dir).select(
        F.col("Store").cast("long").alias("store"), F.col("Date").alias("day"), "Promo")
    receipts = unique_receipts(spark, data_dir, ["store", "ts", "values", "gross_values"]).select(
        "store", F.to_date("ts").alias("day"), F.col("values").alias("paid"), F.col("gross_values").alias("gross"))
    placed = receipts.join(calendar, ["store", "day"], "left")
    paid, both = usable("paid"), usable("paid") & usable("gross")
    by_day = placed.groupBy("Promo", "store", "day").agg(
        F.count(F.lit(1)).alias("receipts"), F.count_if(paid).alias("n"), F.sum(F.when(paid, F.col("paid"))).alias("total"),
        F.sum(F.when(both, F.col("paid"))).alias("net"), F.sum(F.when(both, F.col("gross"))).alias("gross"))
    sums = by_day.groupBy("Promo").agg(
        F.count(F.lit(1)).alias("store_days"), *[F.sum(c).alias(c) for c in ("receipts", "n", "total", "net", "gross")])
    median = dist.exact_quantiles(placed.select("Promo", "paid"), "paid", {"median": 0.5}, ["Promo"]).drop("n")
    return join_on_keys(sums, median, ["Promo"], "left").select(
        sums["Promo"], "receipts", "store_days", (F.col("receipts") / F.col("store_days")).alias("receipts_per_day"),
        "n", F.try_divide("total", "n").alias("mean"), "median", (1 - F.try_divide("net", "gross")).alias("discount"))


def sales_explanatory_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of open days explained by customers, promotion, school holiday and
    weekday in one linear model; the first weekday present is the base."""
    terms = ["CustomerInt", "Promo", "SchoolHoliday"]
    days = store_calendar(spark, data_dir).where("Open = 1").dropna(subset=["Sales", *terms])
    weekdays = {f"DayOfWeek_{d}": (F.col("DayOfWeek") == d).cast("double") for d in range(1, 8)}
    return regression.linear_model(
        days.select("Sales", *terms, *[c.alias(name) for name, c in weekdays.items()]), "Sales", terms, list(weekdays))


def store_till_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store and day of the calendar or the tills: the ledger's figures beside
    number and total of the day's receipts, and the first contradiction between them."""
    calendar = store_calendar(spark, data_dir).select(
        F.col("Store").cast("long").alias("store"), F.col("Date").alias("date"), F.col("Open").alias("open"),
        F.col("Sales").alias("sales"), F.col("CustomerInt").alias("customers"), F.lit(True).alias("known"))
    tills = (
        unique_receipts(spark, data_dir, ["store", "ts", "values"]).where("store is not null")
        .groupBy("store", F.to_date("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum(F.when(usable("values"), F.col("values"))).alias("till_total"))
    )
    days = calendar.join(tills, ["store", "date"], "full").fillna({"receipts": 0, "till_total": 0.0})
    finding = (
        F.when(F.col("known").isNull(), "no ledger row")
        .when((F.col("open") == 0) & (F.col("receipts") > 0), "closed with receipts")
        .when((F.col("open") == 1) & (F.col("receipts") == 0), "open without receipts")
        .when(F.col("receipts") > F.col("customers"), "more receipts than customers")
    )
    return days.select(
        "store", "date", "open", "sales", "customers", "receipts", "till_total",
        F.try_divide("till_total", "sales").alias("till_share"), finding.alias("finding"))


def store_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store's Sales for each calendar day from its first to its last, gaps
    filled with the usual figure and outliers flagged but kept.

    ``usual`` is the median of the store's days of the same weekday and, where it is
    known whether the day was open, of those that were open or closed alike. Outliers
    lie outside the interquartile fences of the same days.
    """
    calendar = store_calendar(spark, data_dir).select("Store", "Date", "Open", F.col("Sales").alias("reported"))
    span = calendar.groupBy("Store").agg(F.min("Date").alias("first"), F.max("Date").alias("last"))
    days = span.select("Store", F.explode(F.sequence("first", "last")).alias("Date")).join(
        calendar, ["Store", "Date"], "left").withColumn("DayOfWeek", F.weekday("Date") + 1)
    alike = ["Store", "DayOfWeek", "Open"]
    # Each day counts among the days like it and, with Open null, among all of its weekday.
    peers = calendar.where("reported is not null").select(
        "Store", (F.weekday("Date") + 1).alias("DayOfWeek"), "reported",
        F.explode(F.array_distinct(F.array("Open", F.lit(None).cast("int")))).alias("Open"))
    quartiles = dist.exact_quantiles(peers, "reported", {"q1": 0.25, "usual": 0.5, "q3": 0.75}, alike).drop("n")
    low, high = dist.fences(F.col("q1"), F.col("q3"))
    outside = (F.col("reported") < low) | (F.col("reported") > high)
    return join_on_keys(days, quartiles, alike, "left").select(
        "Store", "Date", "DayOfWeek", "Open", "reported", "usual", F.coalesce("reported", "usual").alias("Sales"),
        F.coalesce(outside, F.lit(False)).alias("outlier"))


def store_sales_forecast(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """Sales of the open days among the last ``horizon`` calendar days, beside what
    earlier days alone would have forecast from store, weekday and planned promotion."""
    days = store_calendar(spark, data_dir).where("Open = 1 and Sales is not null").select(
        "Store", "Date", "DayOfWeek", "Promo", "Sales")
    dated = join_on_keys(days, days.agg(F.date_sub(F.max("Date"), horizon).alias("cut")), [])
    ahead = dated.where("Date > cut").drop("cut")
    found = event_forecast(dated.where("Date <= cut"), ahead, "Sales", ["Store", "DayOfWeek"], "Promo")
    return found.select("Store", "Date", "Sales", "usual", "forecast")
