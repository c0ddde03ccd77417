"""User-defined mergeable aggregates.

A user aggregate is written as a few built-in partial aggregates (sums,
counts, extremes...) and a finishing expression over them. Each partial is
merged across tasks by Spark itself, so the aggregate gets map-side partial
aggregation and runs inside generated code, beside any built-in aggregate in
the same ``agg``. The root mean square and the share of values below a limit
are two instances; :func:`discount_share` shows one over two columns.

For statistics that cannot be split into mergeable parts,
:func:`pandas_aggregate` wraps a pandas function as a grouped-aggregate UDF;
it sees each whole group in one task, so keep it to bounded groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.functions.columns import col_of, join_on_keys, usable


class MergeableAggregate:
    """An aggregate built from mergeable built-in partials and a finish step.

    ``partials(*columns)`` returns named aggregate Columns; ``finish(**parts)``
    combines them into the result. Calling the object with input columns
    gives a Column usable in ``groupBy(...).agg(...)``.
    """

    def __init__(
        self,
        name: str,
        partials: Callable[..., dict[str, Column]],
        finish: Callable[..., Column],
    ):
        self.name = name
        self.partials = partials
        self.finish = finish

    def __call__(self, *columns: str | Column) -> Column:
        parts = self.partials(*[col_of(c) for c in columns])
        return self.finish(**parts).alias(self.name)


def _usable(c: Column) -> Column:
    return F.when(usable(c), c.cast("double"))


quadratic_mean = MergeableAggregate(
    "quadratic_mean",
    lambda x: {"s2": F.sum(_usable(x) * _usable(x)), "n": F.count(_usable(x))},
    lambda s2, n: F.sqrt(F.try_divide(s2, n)),
)


def quadratic_mean_agg(value: str | Column) -> Column:
    """Root mean square of the usable values; null when there are none."""
    return quadratic_mean(value)


def cdf_at(limit: float | str | Column, inclusive: bool = False) -> MergeableAggregate:
    """Share of usable values below ``limit`` (at or below with ``inclusive``).

    ``limit`` may be a number or a column, so the limit can vary by row.
    """
    lim = limit if isinstance(limit, Column) else (
        F.col(limit) if isinstance(limit, str) else F.lit(float(limit)))

    def partials(x):
        u = _usable(x)
        hit = (u <= lim) if inclusive else (u < lim)
        return {"hits": F.count_if(hit), "n": F.count(u)}

    return MergeableAggregate(
        "cdf_at", partials, lambda hits, n: F.try_divide(hits.cast("double"), n)
    )


def share_below_agg(
    value: str | Column, limit: float | str | Column, inclusive: bool = False
) -> Column:
    return cdf_at(limit, inclusive)(value)


discount_share_agg = MergeableAggregate(
    "discount_share",
    lambda paid, gross: {
        "off": F.sum(F.when(usable(paid) & usable(gross), gross - paid)),
        "gross": F.sum(F.when(usable(paid) & usable(gross), gross)),
    },
    lambda off, gross: F.try_divide(off, gross),
)


def discount_share(paid: str | Column, gross: str | Column) -> Column:
    """Share of gross value given away: sum(gross - paid) / sum(gross) over rows
    where both are usable."""
    return discount_share_agg(paid, gross)


def aggregate_by(
    df: DataFrame, by: Sequence[str], *aggs: Column, pandas_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Grouped aggregation mixing built-in and user aggregates.

    Spark cannot evaluate grouped pandas aggregates in the same ``agg`` as
    other aggregates, so ``pandas_aggs`` run in their own aggregation and
    are joined on the group keys.
    """
    by = list(by)
    out = df.groupBy(*by).agg(*aggs) if aggs else None
    if pandas_aggs:
        extra = df.groupBy(*by).agg(*pandas_aggs)
        out = extra if out is None else join_on_keys(out, extra, by)
    if out is None:
        raise ValueError("give at least one aggregate")
    return out


def pandas_aggregate(fn: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap ``fn(pandas.Series, ...) -> scalar`` as a grouped-aggregate UDF
    (pass it to :func:`aggregate_by` as one of ``pandas_aggs``)."""
    return F.pandas_udf(fn, return_type)
