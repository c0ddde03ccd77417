"""Linear models, fitted from moments that Spark aggregates in one pass."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Least eigenvalue of the terms' correlation matrix; below it, rounding hides
# whether one term is a combination of the others.
SINGULAR = 1e-10


def _two_sided_p(t: float, dof: int) -> float:
    """Chance that Student's t exceeds ``t`` in size. With t = sqrt(dof) * tan(a)
    the density is proportional to cos(a) ** (dof - 1), integrated here."""
    root = np.sqrt(dof)
    end = min(root * np.pi / 2, 40.0)

    def area(begin: float) -> float:
        u = np.linspace(begin, end, 20001)
        return np.trapezoid(np.maximum(np.cos(u / root), 0.0) ** (dof - 1), u)

    begin = root * np.arctan(abs(t) / root)
    return area(begin) / area(0.0) if begin < end else 0.0


def _solve_model(sums: pd.DataFrame, terms: list[str], levels: list[str]) -> list[tuple]:
    """Coefficients and their errors from the moments of one model."""
    row = sums.iloc[0]
    n = int(row["n"])
    if n == 0:
        return []
    present = [c for c in levels if row[f"mean {c}"] > 0]
    names = [*terms, *present[1:]]
    cov = np.array([[row[" ".join(sorted((a, b)))] for b in names] for a in names], float)
    with_y = np.array([row[f"{c} y"] for c in names], float)
    scale = np.sqrt(np.diag(cov))
    dof = n - len(names) - 1
    unknown = [(name, None, None, None, None, n, None) for name in ["intercept", *names]]
    if dof <= 0 or not scale.all() or np.linalg.eigvalsh(cov / np.outer(scale, scale))[0] < SINGULAR:
        return unknown
    inverse = np.linalg.inv(cov / np.outer(scale, scale)) / np.outer(scale, scale)
    slopes = inverse @ with_y
    means = np.array([row[f"mean {c}"] for c in names])
    left = max(row["var y"] - slopes @ with_y, 0.0)
    variance = n * left / dof
    errors = np.sqrt(variance / n * np.append(1 + means @ inverse @ means, np.diag(inverse)))
    r2 = 1 - left / row["var y"] if row["var y"] > 0 else None
    found = []
    for name, b, error in zip(["intercept", *names], [row["mean y"] - slopes @ means, *slopes], errors):
        t = float(b / error) if error > 0 else None
        found.append((name, float(b), float(error), t, None if t is None else bool(_two_sided_p(t, dof) < 0.05), n, r2))
    return found


def linear_model(df: DataFrame, y: str, terms: Sequence[str], levels: Sequence[str] = ()) -> DataFrame:
    """Ordinary least squares of ``y`` on ``terms`` and on ``levels``, the 0/1 columns
    of one category, whose first level that occurs is the base.

    One row per term, the intercept first: ``coefficient``, ``std_error``, ``t``,
    ``significant`` (two-sided p below 0.05), ``n`` and ``r2``. Rows must be free of
    nulls. Spark takes centred moments in one partially aggregated pass; only that
    one row is solved. Where coefficients are not unique or rows too few, all but
    ``term`` and ``n`` are null; an empty table gives no rows.
    """
    terms, levels = list(terms), list(levels)
    names = [*terms, *levels]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = df.agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean y"), F.var_pop(y).alias("var y"),
        *[F.avg(c).alias(f"mean {c}") for c in names],
        *[F.covar_pop(c, y).alias(f"{c} y") for c in names],
        *[F.covar_pop(a, b).alias(" ".join(sorted((a, b)))) for a, b in pairs])
    columns = ["term", "coefficient", "std_error", "t", "significant", "n", "r2"]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame(_solve_model(batch, terms, levels), columns=columns, dtype=object)

    return sums.mapInPandas(
        solve, "term string, coefficient double, std_error double, t double, significant boolean, n long, r2 double")
