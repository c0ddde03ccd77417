"""Delimited text readers built on Spark's CSV source.

Quoted fields keep their text exactly, an empty unquoted field reads as null,
and header lines repeated inside concatenated files are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.sources.ledger import LEDGER_COLUMNS, drop_header_rows
from statframe.sources.quoted import delimited_records


def _csv_reader(spark: SparkSession, schema: T.StructType, line_breaks: bool = True):
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", line_breaks)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
    )


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str] = LEDGER_COLUMNS,
    drop_repeated_header: bool = True,
    line_breaks: bool = True,
) -> DataFrame:
    """Read comma-separated text with a header into all-text named columns.

    Fields map to columns by position. Every line equal to the header is
    dropped, wherever it stands (concatenated exports repeat it), unless
    ``drop_repeated_header`` is false: then only a file's first line is.

    Quoted fields may hold line breaks; large files are split over tasks all the
    same, at the price of reading them twice. Without such fields,
    ``line_breaks=False`` reads them once.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    if line_breaks:
        records = delimited_records(spark, paths).where("not first")
        fields = F.from_csv("text", ", ".join(f"`{c}` string" for c in columns), {"escape": '"', "multiLine": "true"})
        df = records.select(fields.alias("fields")).select("fields.*")
    else:
        df = _csv_reader(spark, schema, False).csv(paths if isinstance(paths, str) else list(paths))
    return drop_header_rows(df, list(columns)) if drop_repeated_header else df


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | str | None = None,
    infer_schema: bool = False,
) -> DataFrame:
    """Read comma-separated files with a header into named columns.

    Give ``schema`` (names by position, so header names with spaces can be
    renamed) or let Spark infer types with ``infer_schema`` (an extra pass
    over the data; avoid it on large inputs).
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", True)
    else:
        reader = reader.option("inferSchema", infer_schema)
    return reader.csv(paths if isinstance(paths, str) else list(paths))


# Columns of one per-ticker price file; "Adj Close" is read into AdjClose.
PRICE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.DateType(), True),
        T.StructField("Open", T.DoubleType(), True),
        T.StructField("High", T.DoubleType(), True),
        T.StructField("Low", T.DoubleType(), True),
        T.StructField("Close", T.DoubleType(), True),
        T.StructField("Volume", T.LongType(), True),
        T.StructField("AdjClose", T.DoubleType(), True),
    ]
)


def read_price_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read per-ticker daily price files; Ticker is the file name without extension.

    The header names ``Adj Close`` (with a space); the schema is applied by
    position, so that column lands in ``AdjClose``.
    """
    df = (
        _csv_reader(spark, PRICE_FILE_SCHEMA)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(paths if isinstance(paths, str) else list(paths))
    )
    ticker = F.regexp_extract(F.col("_metadata.file_name"), r"^(.+?)(\.[^.]*)?$", 1)
    return df.select(
        ticker.alias("Ticker"), "Date", "Open", "High", "Low", "Close", "Volume", "AdjClose"
    )
