"""Cases at the edge of the operators' definitions, with results worked out by hand."""

import math

import pytest

from statframe.operators import bootstrap, distribution, inference


@pytest.mark.parametrize("p, value", [(0.0, 1.0), (0.07, 7.0), (0.55, 55.0), (0.551, 56.0), (1.0, 100.0)])
def test_quantile_ranks_are_exact(spark, p, value):
    df = spark.range(1, 101).selectExpr("cast(id as double) x")
    assert distribution.exact_quantiles(df, "x", {"q": p}).first()["q"] == value


def test_bootstrap_ranks_are_whole_numbers():
    assert bootstrap._ranks(0.07, [100.0, 101.0]).tolist() == [7.0, 8.0]
    assert bootstrap._ranks(0.55, [100.0]).tolist() == [55.0]


def test_independence_keeps_groups_without_counts(spark):
    cells = spark.createDataFrame(
        [("x", "r1", "c1", 5), ("x", "r1", "c2", 5), ("x", "r2", "c1", 5), ("x", "r2", "c2", 5),
         ("empty", "r1", "c1", 0), ("unknown", None, "c1", 4)], "g string, r string, c string, observed long")
    got = {r.g: r for r in inference.chi_square_independence(cells, "r", "c", ["g"]).collect()}
    assert (got["x"].n, got["x"].dof, got["x"].statistic, got["x"].p_value) == (20, 1, 0.0, 1.0)
    for name in ("empty", "unknown"):
        assert (got[name].n, got[name].rows, got[name].dof, got[name].p_value, got[name].reject) == (0, 0, 0, 1.0, False)


def test_independence_rejects_negative_counts(spark):
    cells = spark.createDataFrame([("r", "c", -1)], "r string, c string, observed long")
    with pytest.raises(Exception, match="negative"):
        inference.chi_square_independence(cells, "r", "c").collect()


def test_goodness_of_fit_with_impossible_and_missing_categories(spark):
    shares = spark.createDataFrame([("a", 0.5), ("b", 0.5), ("z", 0.0)], "category string, share double")

    def fit(rows):
        observed = spark.createDataFrame(rows, "category string, observed long")
        return inference.chi_square_goodness_of_fit(observed, shares).first()

    assert (fit([("a", 6), ("b", 4)]).statistic, fit([("a", 6), ("b", 4)]).categories) == (pytest.approx(0.4), 2)
    impossible = fit([("a", 6), ("z", 1)])
    assert math.isinf(impossible.statistic) and impossible.p_value == 0.0 and impossible.reject
    nothing = fit([])
    assert (nothing.n, nothing.statistic, nothing.p_value) == (0, 0.0, 1.0)
