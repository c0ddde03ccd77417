"""The daily store ledger: raw all-text rows to typed rows.

The ledger arrives as text: every field is a string named as in the export
header. Concatenated exports repeat the header line inside the data; such a
line is a row whose every field equals its own column name and is dropped.
Numeric fields convert only when, trimmed, they are a decimal numeral; other
text gives null rather than an error.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.functions.columns import decimal_to_double, decimal_to_int, strip_ws

# Column names of the ledger export, in file order.
LEDGER_COLUMNS = [
    "Store",
    "DayOfWeek",
    "Date",
    "Sales",
    "Customer",
    "Open",
    "Promo",
    "StateHoliday",
    "SchoolHoliday",
]

# Typed store rows: names and order.
TYPED_LEDGER_COLUMNS = [
    "Date",
    "Store",
    "DayOfWeek",
    "CustomerInt",
    "Promo",
    "Open",
    "StateHoliday",
    "SchoolHoliday",
    "Sales",
    "Customer",
]

NUMERIC_LEDGER_COLUMNS = ["Store", "DayOfWeek", "CustomerInt", "Promo", "Open", "Sales"]
TEXT_LEDGER_COLUMNS = ["Date", "StateHoliday", "SchoolHoliday", "Customer"]

# State holiday codes.
HOLIDAY_CODES = ["0", "P", "E", "X"]


def is_header_row(columns=LEDGER_COLUMNS):
    """True where every field equals its own column name (null never matches)."""
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(c)) for c in columns])


def drop_header_rows(raw: DataFrame, columns=LEDGER_COLUMNS) -> DataFrame:
    return raw.where(~is_header_row(columns))


def type_store_rows(raw: DataFrame) -> DataFrame:
    """Typed store rows from the raw ledger; one row per non-header input row.

    Store, DayOfWeek, Open and Promo become int (integer part of the numeral),
    CustomerInt is Customer converted the same way and Sales becomes double.
    Date, Customer, StateHoliday and SchoolHoliday stay text, unchanged.
    Repeated rows are kept. Works on batch and streaming frames alike.
    """
    return drop_header_rows(raw).select(
        F.col("Date"),
        decimal_to_int("Store").alias("Store"),
        decimal_to_int("DayOfWeek").alias("DayOfWeek"),
        decimal_to_int("Customer").alias("CustomerInt"),
        decimal_to_int("Promo").alias("Promo"),
        decimal_to_int("Open").alias("Open"),
        F.col("StateHoliday"),
        F.col("SchoolHoliday"),
        decimal_to_double("Sales").alias("Sales"),
        F.col("Customer"),
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view so SQL can query it; returns ``df``."""
    df.createOrReplaceTempView(name)
    return df


def iso_date(text: Column) -> Column:
    """Text to date when it is a real date written YYYY-MM-DD; otherwise null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))


def _calendar_rows(raw: DataFrame) -> DataFrame:
    """Ledger rows with their fields in ``raw`` and the typed values beside them."""
    date = F.regexp_replace(strip_ws("Date"), r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})$", "$3-$2-$1")
    holiday = F.upper(strip_ws("StateHoliday"))
    return drop_header_rows(raw).select(
        F.struct(*LEDGER_COLUMNS).alias("raw"),
        decimal_to_int("Store").alias("Store"),
        iso_date(date).alias("Date"),
        decimal_to_double("Sales").alias("Sales"),
        decimal_to_int("Customer").alias("CustomerInt"),
        *[decimal_to_int(c).alias(c) for c in ("Open", "Promo")],
        F.when(holiday.isin(HOLIDAY_CODES), holiday).alias("StateHoliday"),
        decimal_to_int("SchoolHoliday").alias("SchoolHoliday"),
    )


def _merged_days(rows: DataFrame) -> DataFrame:
    """One row per store and day; ``disputed`` where two rows hold different values."""
    values = [c for c in rows.columns if c not in ("raw", "Store", "Date")]
    differ = reduce(lambda a, b: a | b, [F.coalesce(F.min(c) != F.max(c), F.lit(False)) for c in values])
    return rows.where("Store is not null and Date is not null").groupBy("Store", "Date").agg(
        *[F.max(c).alias(c) for c in values], differ.alias("disputed"))


def merge_store_days(raw: DataFrame) -> DataFrame:
    """One typed row per store and day of the raw ledger.

    Rows of a day are merged: each column takes the only value they hold, or
    null. Days with contradicting rows, and rows without a valid store and date,
    are left to ``rejected_store_rows``. The weekday is taken from the date.
    """
    days = _merged_days(_calendar_rows(raw)).where("not disputed")
    return days.select(
        "Store", "Date", (F.weekday("Date") + 1).alias("DayOfWeek"), "Sales", "CustomerInt", "Open", "Promo",
        "StateHoliday", "SchoolHoliday")


def rejected_store_rows(raw: DataFrame) -> DataFrame:
    """The raw rows that ``merge_store_days`` leaves out, unchanged, with a ``reason``:
    ``invalid`` (no valid store or date) or ``disputed`` (rows of the day differ)."""
    rows = _calendar_rows(raw)
    invalid = F.col("Store").isNull() | F.col("Date").isNull()
    disputed = _merged_days(rows).where("disputed").select("Store", "Date")
    return (
        rows.where(invalid).select("raw.*", F.lit("invalid").alias("reason"))
        .union(rows.join(disputed, ["Store", "Date"], "left_semi").select("raw.*", F.lit("disputed").alias("reason")))
    )
