"""Preparation: casts, projections, null handling, numeric projection, top rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (
    T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType,
)


def cast_columns(
    df: DataFrame, casts: Mapping[str, str], keep_original: bool = False, suffix: str = "_cast"
) -> DataFrame:
    """Cast columns with ``try_cast``: bad text becomes null instead of failing.

    With ``keep_original`` the cast copy is added as ``<name><suffix>``.
    """
    if keep_original:
        return df.withColumns({f"{c}{suffix}": F.col(c).try_cast(t) for c, t in casts.items()})
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in casts.items()})


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def _missing(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with a value in every column (NaN counts as missing)."""
    cols = list(subset) if subset else df.columns
    cond = None
    for c in cols:
        m = _missing(df, c)
        cond = m if cond is None else (cond | m)
    return df.where(~cond) if cond is not None else df


def fill_missing(df: DataFrame, value: float = 0) -> DataFrame:
    """Replace null and NaN in numeric columns with ``value`` of the column's type;
    text columns are left alone."""
    out = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, NUMERIC_TYPES):
            repl = F.lit(value).cast(f.dataType)
            c = F.col(f.name)
            if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
                c = F.when(F.isnan(c), repl).otherwise(c)
            out[f.name] = F.coalesce(c, repl)
    return df.withColumns(out)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def numeric_projection(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Numeric columns as doubles with null read as 0.0; other columns dropped.

    This is the table form of a dense numeric matrix: it stays distributed.
    """
    cols = list(columns) if columns else numeric_columns(df)
    return df.select(
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols]
    )


def sort_limit(df: DataFrame, order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, with a 1-based ``rank`` column.

    Spark plans the ordered limit as a per-task top-n merged at the end, so
    no full sort takes place.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
