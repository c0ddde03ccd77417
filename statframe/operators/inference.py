"""Hypothesis tests and effect size: contingency tables, chi-squared tests of
independence and goodness of fit, the rule-of-thumb check, Cohen's d and a
distribution test of each group against all others.

A contingency table is kept as long rows of cells (group, row key, column
key, observed), never as a local matrix. Marginals and the statistic are
aggregates. Absent cells count as 0 and still contribute their expected
count, so the statistic is the sum over present cells of (O - E)^2/E plus
N minus the expected total of the present cells.
"""

from __future__ import annotations

import math

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statframe.functions.chisq import chi2_tail
from statframe.functions.columns import join_on_keys
from statframe.operators.distribution import cumulative_counts


def contingency_table(
    df: DataFrame,
    row_key: str,
    counts: Mapping[str, str],
    by: Sequence[str] = (),
    col_key: str = "column",
) -> DataFrame:
    """Sum count columns per (group, row key): long cells (by, row_key, col_key,
    observed), null counts read as 0. ``counts`` maps a column label to its
    count column."""
    stacked = df.select(
        *by,
        row_key,
        F.explode(
            F.array(*[
                F.struct(F.lit(label).alias(col_key), F.col(c).alias("__o"))
                for label, c in counts.items()
            ])
        ).alias("__cell"),
    ).select(*by, row_key, F.col(f"__cell.{col_key}").alias(col_key), F.col("__cell.__o").alias("__o"))
    return stacked.groupBy(*by, row_key, col_key).agg(
        F.coalesce(F.sum("__o"), F.lit(0)).cast("long").alias("observed")
    )


def cell_counts(df: DataFrame, row_key: str, col_key: str, by: Sequence[str] = ()) -> DataFrame:
    """Contingency cells from raw observations: one count per (group, row, column)."""
    return df.groupBy(*by, row_key, col_key).agg(F.count(F.lit(1)).alias("observed"))


def chi_square_independence(
    cells: DataFrame,
    row_key: str,
    col_key: str,
    by: Sequence[str] = (),
    observed: str = "observed",
    alpha: float = 0.05,
) -> DataFrame:
    """Pearson's chi-squared test of independence per group, without Yates
    correction. Rows and columns whose totals are 0 are dropped before
    counting degrees of freedom. A group without any count has n = 0 and
    p_value 1; negative counts raise an error.

    Returns by..., rows (r), columns (c), n, statistic, dof, p_value, reject,
    cells (r*c) and min_observed (absent cells count as 0).
    """
    by = list(by)
    if cells.schema[observed].dataType.typeName() not in ("long", "integer", "short", "byte"):
        raise ValueError("observed counts must be integers")
    # Cells are summed once; every marginal is a window over that small table,
    # so the input is scanned a single time. Cells that don't count stay, so that
    # their group does too.
    checked = F.when(F.col(observed) < 0, F.raise_error(F.lit("observed counts must not be negative")).cast("long"))
    o = cells.groupBy(*by, row_key, col_key).agg(F.sum(checked.otherwise(F.col(observed))).alias("__o"))
    o = o.withColumn("__o", F.when(F.col(row_key).isNotNull() & F.col(col_key).isNotNull(), F.col("__o")))
    o = o.withColumns({
        "__R": F.sum("__o").over(Window.partitionBy(*by, row_key)),
        "__C": F.sum("__o").over(Window.partitionBy(*by, col_key)),
    })
    counts = (F.col("__R") > 0) & (F.col("__C") > 0) & F.col("__o").isNotNull()
    o = o.withColumns({c: F.when(counts, F.col(c)) for c in (row_key, col_key, "__o")})
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    o = o.withColumn("__n", F.sum("__o").over(group))
    e = F.when(F.col("__o").isNotNull(), F.col("__R").cast("double") * F.col("__C") / F.col("__n"))
    res = o.groupBy(*by).agg(
        F.count_distinct(row_key).alias("rows"),
        F.count_distinct(col_key).alias("columns"),
        F.coalesce(F.max("__n"), F.lit(0)).alias("n"),
        F.coalesce(F.sum((F.col("__o") - e) * (F.col("__o") - e) / e), F.lit(0.0)).alias("__terms"),
        F.coalesce(F.sum(e), F.lit(0.0)).alias("__expected"),
        F.count("__o").alias("__present"),
        F.min("__o").alias("__min_present"),
    )
    stat = F.greatest(
        F.col("__terms") + (F.col("n").cast("double") - F.col("__expected")), F.lit(0.0)
    )
    dof = (F.greatest(F.lit(0), F.col("rows") - 1) * F.greatest(F.lit(0), F.col("columns") - 1)).cast("int")
    res = res.select(
        *by,
        F.col("rows").cast("int").alias("rows"),
        F.col("columns").cast("int").alias("columns"),
        F.col("n").cast("long").alias("n"),
        stat.alias("statistic"),
        dof.alias("dof"),
        (F.col("rows") * F.col("columns")).cast("int").alias("cells"),
        F.when(F.col("__present") < F.col("rows") * F.col("columns"),
               F.least(F.lit(0).cast("long"), F.col("__min_present")))
        .otherwise(F.col("__min_present"))
        .cast("long")
        .alias("min_observed"),
    )
    p = F.when((F.col("dof") == 0) | (F.col("statistic") == 0), F.lit(1.0)).otherwise(
        chi2_tail(F.col("statistic"), F.col("dof"))
    )
    res = res.withColumn("p_value", p)
    return res.withColumn("reject", F.col("p_value") < F.lit(alpha))


def chi_square_applicability(test: DataFrame, minimum: int = 5) -> DataFrame:
    """Rule of thumb for the chi-squared approximation: every cell at least ``minimum``."""
    return test.withColumn("applicable", F.col("min_observed") >= F.lit(minimum))


def chi_square_goodness_of_fit(
    observed: DataFrame,
    expected: DataFrame,
    category: str = "category",
    count: str = "observed",
    share: str = "share",
    alpha: float = 0.05,
) -> DataFrame:
    """Test observed category counts against expected shares.

    Shares are divided by their sum. Categories missing from ``observed``
    count 0; observed categories with no expected share are ignored. A category
    of share 0 counts only if it was observed: then the statistic is infinite and
    p_value 0. Without observations the statistic is 0 and p_value 1.
    Returns one row: categories, n, statistic, dof, p_value, reject.
    """
    obs = observed.groupBy(category).agg(F.sum(count).alias("__o"))
    exp = expected.select(category, F.col(share).cast("double").alias("__share"))
    total_share = exp.agg(F.sum("__share").alias("__share_total"))
    cells = exp.join(obs, on=category, how="left").withColumn(
        "__o", F.coalesce(F.col("__o"), F.lit(0)).cast("long")
    )
    totals = cells.agg(F.sum("__o").alias("__n"))
    cells = join_on_keys(join_on_keys(cells, total_share, []), totals, [])
    e = F.col("__n") * F.try_divide(F.col("__share"), F.col("__share_total"))
    term = F.when(e > 0, (F.col("__o") - e) * F.try_divide(F.col("__o") - e, e)).when(
        F.col("__o") > 0, F.lit(float("inf"))).otherwise(0.0)
    res = cells.agg(
        F.count_if((F.col("__share") > 0) | (F.col("__o") > 0)).cast("int").alias("categories"),
        F.coalesce(F.max("__n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.sum(term), F.lit(0.0)).alias("statistic"),
    ).withColumn("dof", F.greatest(F.lit(0), F.col("categories") - 1).cast("int"))
    p = F.when(F.col("statistic") == float("inf"), F.lit(0.0)).when(
        (F.col("dof") == 0) | (F.col("statistic") == 0), F.lit(1.0)
    ).otherwise(chi2_tail(F.col("statistic"), F.col("dof")))
    return res.withColumn("p_value", p).withColumn("reject", F.col("p_value") < F.lit(alpha))


def cohens_d(
    df: DataFrame, value: str, group: str, first, second, by: Sequence[str] = ()
) -> DataFrame:
    """Cohen's d of ``first`` against ``second`` in one aggregate pass.

    d pools sample variances by n: sqrt((n1*v1 + n2*v2)/(n1 + n2));
    d_textbook pools by n - 1: sqrt(((n1-1)*v1 + (n2-1)*v2)/(n1 + n2 - 2)).
    """
    x = F.col(value).cast("double")
    g1 = F.when(F.col(group) == F.lit(first), x)
    g2 = F.when(F.col(group) == F.lit(second), x)
    s = df.groupBy(*by).agg(
        F.count(g1).alias("n1"), F.count(g2).alias("n2"),
        F.avg(g1).alias("mean1"), F.avg(g2).alias("mean2"),
        F.var_samp(g1).alias("__v1"), F.var_samp(g2).alias("__v2"),
    )
    n1, n2, v1, v2 = F.col("n1"), F.col("n2"), F.col("__v1"), F.col("__v2")
    diff = F.col("mean1") - F.col("mean2")
    pooled_n = F.sqrt(F.try_divide(n1 * v1 + n2 * v2, n1 + n2))
    pooled_n1 = F.sqrt(F.try_divide((n1 - 1) * v1 + (n2 - 1) * v2, n1 + n2 - 2))
    return s.select(
        *by, "n1", "n2", "mean1", "mean2",
        F.try_divide(diff, pooled_n).alias("d"),
        F.try_divide(diff, pooled_n1).alias("d_textbook"),
    )


def kolmogorov_tail(t: Column) -> Column:
    """Chance that the scaled distance of two samples of one distribution exceeds ``t``.

    Two series of the same value, each used where five terms reach double precision.
    """
    far = sum(2.0 * (-1) ** (j - 1) * F.exp(-2.0 * j * j * t * t) for j in range(1, 6))
    near = sum(F.exp(-((2 * j - 1) * math.pi) ** 2 / (8.0 * t * t)) for j in range(1, 6))
    return F.when(t == 0, 1.0).when(t < 1, 1 - math.sqrt(2 * math.pi) / t * near).otherwise(far)


def distribution_test(df: DataFrame, value: str, by: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test of every group against all other groups together.

    ``smaller`` is how far the group's distribution function rises above the others'
    (its values are smaller there), ``larger`` how far it falls below, ``distance`` the
    greater of both. ``different`` holds where the p-value is below ``alpha`` shared
    out over the groups. All are null for a group without others. Groups without a
    usable value have no row.

    Both greatest gaps lie at one of the group's own values: at the value or just below
    it. So each (group, value) pair meets one running total over all values, and no
    group is compared at values that it doesn't hold.
    """
    by = list(by)
    own = cumulative_counts(df, value, by)
    whole = cumulative_counts(df, value).select(
        F.col(value).alias("__value"), F.col("n").alias("__n"), F.col("cum_n").alias("__cum"), F.col("total").alias("__all"))
    met = own.join(whole, own[value] == whole["__value"]).withColumn("others", F.col("__all") - F.col("total"))

    def gap(own_rows: Column, all_rows: Column) -> Column:
        return own_rows / F.col("total") - F.try_divide(all_rows - own_rows, F.col("others"))

    above = gap(F.col("cum_n"), F.col("__cum"))
    below = -gap(F.col("cum_n") - F.col("n"), F.col("__cum") - F.col("__n"))
    found = met.groupBy(*by).agg(
        F.max("total").alias("n"), F.max("others").alias("others"),
        F.max(F.when(F.col("others") > 0, F.greatest(above, F.lit(0.0)))).alias("smaller"),
        F.max(F.when(F.col("others") > 0, F.greatest(below, F.lit(0.0)))).alias("larger"),
    ).withColumn("distance", F.greatest("smaller", "larger"))
    scale = F.sqrt(F.col("n") * F.col("others") / (F.col("n") + F.col("others")))
    found = found.withColumn("p_value", F.when(F.col("others") > 0, kolmogorov_tail(F.col("distance") * scale)))
    groups = own.select(*by).distinct().agg(F.count(F.lit(1)).alias("__groups"))
    return join_on_keys(found, groups, []).withColumn("different", F.col("p_value") < alpha / F.col("__groups")).drop("__groups")
