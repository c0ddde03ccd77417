"""Column expressions: text-to-number conversion, usable-value tests,
null-safe joins on group keys and an order-preserving value slab."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal numeral: optional sign, digits, optionally a point followed by digits.
DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around numbers: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\x0b"


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def decimal_to_double(c: str | Column) -> Column:
    """Text to double when, trimmed, it is a decimal numeral; otherwise null."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_NUMERAL), t.try_cast("double"))


def decimal_to_int(c: str | Column) -> Column:
    """Text to int: the numeral's integer part, truncated toward zero.

    Bad text, null, and numbers beyond the int range give null.
    """
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_NUMERAL), F.substring_index(t, ".", 1).try_cast("int"))


def usable(c: str | Column) -> Column:
    """True for a value that is neither null nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def usable_value(c: str | Column) -> Column:
    """The value where usable, else null (so aggregates skip it)."""
    c = col_of(c)
    return F.when(usable(c), c)


def value_slab(c: str | Column, per_octave: int = 64) -> Column:
    """A long that never decreases as the double value increases.

    Slabs split the number line into bins of constant relative width
    (``per_octave`` per doubling), independent of the data. Running totals
    can then be taken within a (group, slab) and shifted by the totals of
    earlier slabs, so no single task has to order a whole large group. With powers
    of two, every slab of a finer split lies whole in one of a coarser split.
    """
    c = col_of(c).cast("double")
    mag = F.floor(F.log2(F.abs(c)) * F.lit(per_octave)).cast("long")
    far = 2200 * per_octave  # beyond the logarithms of all doubles, both ways
    return (
        F.when(c == float("inf"), F.lit(2 * far))
        .when(c == float("-inf"), F.lit(-2 * far))
        .when(c > 0, F.lit(far) + mag)
        .when(c < 0, F.lit(-far) - mag)
        .otherwise(F.lit(0))
        .cast("long")
    )


# Over how many tasks the rows of one group may spread when they meet its statistics.
SPREAD = 32


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", spread: int = 1
) -> DataFrame:
    """Attach ``right``'s columns to ``left`` by group keys, null being a key value.

    With keys, this is an equi-join (Spark's adaptive execution broadcasts the
    side that is small at run time and splits skewed keys otherwise). Without
    keys ``right`` must be a one-row aggregate: its columns become scalar
    subqueries, evaluated once and shipped to every task as literals.

    With ``spread`` the rows of one key may go to that many tasks, for which
    ``right``, a small table, is repeated as often.
    """
    keys = list(keys)
    if not keys:
        return left.withColumns({c: right.select(c).scalar() for c in right.columns})
    tmp = {k: f"__rk_{i}" for i, k in enumerate(keys)}
    r = right.withColumnsRenamed(tmp)
    if spread > 1:
        left = left.withColumn("__part", F.spark_partition_id() % spread)
        r = r.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[tmp[k]]) for k in keys])
    if spread > 1:
        cond = cond & (left["__part"] == r["__copy"])
    return left.join(r, cond, how).drop(*tmp.values(), "__part", "__copy")
