"""Operators on small tables with known answers, including odd rows
(nulls, NaN, ties, constant columns, null group keys)."""

import math

import pytest
from pyspark.sql import functions as F

from statframe.functions.chisq import chi2_upper_tail
from statframe.operators import distribution as dist
from statframe.operators import features as feat
from statframe.operators import frequency as freq
from statframe.operators import inference as inf
from statframe.operators import prepare as prep
from statframe.operators import summary as summ

X = [2.0, 4.0, 4.0, 4.0, 5.0, 5.0, 7.0, 9.0, None]


def one_col(spark, values, name="x", dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_summary_statistics(spark):
    r = summ.summary_statistics(one_col(spark, X), "x").collect()[0]
    assert r["count"] == 8 and r["distinct"] == 5 and r["sum"] == 40.0
    assert r["mean"] == 5.0 and r["avg"] == 5.0
    assert r["var_pop"] == pytest.approx(4.0)
    assert r["var_samp"] == pytest.approx(4.571428571)
    assert r["stddev_samp"] == pytest.approx(2.138089935)
    assert r["stddev"] == r["stddev_samp"] and r["variance"] == r["var_samp"]


def test_summary_on_empty_and_single_value(spark):
    empty = summ.summary_statistics(one_col(spark, [None]), "x").collect()[0]
    assert empty["count"] == 0 and empty["mean"] is None and empty["var_samp"] is None
    one = summ.summary_statistics(one_col(spark, [3.0]), "x").collect()[0]
    assert one["var_pop"] == 0.0 and one["var_samp"] is None and one["stddev_samp"] is None


def test_nan_is_missing(spark):
    df = one_col(spark, [1.0, float("nan"), 3.0])
    r = summ.summary_statistics(df, "x").collect()[0]
    assert r["count"] == 2 and r["mean"] == 2.0


def test_exact_quartiles_are_observed_values(spark):
    q = dist.exact_quantiles(one_col(spark, X), "x").collect()[0]
    assert (q["n"], q["q1"], q["median"], q["q3"]) == (8, 4.0, 4.0, 5.0)
    q = dist.exact_quantiles(one_col(spark, [1.0, 2.0, 3.0, 4.0]), "x").collect()[0]
    assert (q["q1"], q["median"], q["q3"]) == (1.0, 2.0, 3.0)


def test_exact_quantiles_match_brute_force_across_slabs(spark):
    import random

    rnd = random.Random(7)
    vals = [round(rnd.lognormvariate(3, 1.5), 2) * rnd.choice([1, 1, 1, -1]) for _ in range(3000)]
    vals += [0.0] * 50 + [float("inf")]
    rows = [(i % 3 if i % 11 else None, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r["g"]: r for r in dist.exact_quantiles(df, "x", {"a": 0.1, "b": 0.5, "c": 0.93}, ["g"]).collect()}
    for g in {r[0] for r in rows}:
        xs = sorted(v for k, v in rows if k == g)
        n = len(xs)
        for name, p in {"a": 0.1, "b": 0.5, "c": 0.93}.items():
            want = next(v for i, v in enumerate(xs) if i + 1 >= p * n)
            assert got[g][name] == want


def test_midrank_and_ecdf(spark):
    m = dist.midrank(one_col(spark, X), "x").orderBy("x").collect()
    assert [r["midrank"] for r in m] == [1.0, 3.0, 5.5, 7.0, 8.0]
    e = dist.ecdf(one_col(spark, X), "x").orderBy("x").collect()
    assert e[-1]["ecdf"] == 1.0
    assert all(a["ecdf"] < b["ecdf"] for a, b in zip(e, e[1:]))


def test_iqr_fences_and_outliers(spark):
    df = one_col(spark, X)
    rep = dist.outlier_report(df, "x").collect()[0]
    assert (rep["lower"], rep["upper"], rep["outliers"]) == (2.5, 6.5, 3)
    rows = dist.outlier_rows(df, "x").orderBy("x").collect()
    assert [r["x"] for r in rows] == [2.0, 7.0, 9.0]


def test_histogram_cases(spark):
    h = dist.histogram(one_col(spark, [0.0, 1.0, 2.0, 2.0, 10.0]), "x", 5).orderBy("bin").collect()
    assert [r["start_point"] for r in h] == [0.0, 2.0, 4.0, 6.0, 8.0]
    assert [r["count"] for r in h] == [2, 2, 0, 0, 1]
    assert h[-1]["end_point"] == 10.0
    c = dist.histogram(one_col(spark, [3.0, 3.0]), "x", 5).collect()
    assert [(r["bin"], r["count"], r["start_point"], r["end_point"]) for r in c] == [(0, 2, 3.0, 3.0)]
    assert dist.histogram(one_col(spark, [None]), "x", 5).count() == 0


def test_histogram_per_group_keeps_null_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), (1, 5.0)], "g int, x double")
    h = dist.histogram(df, "x", 4, ["g"]).collect()
    assert sum(r["count"] for r in h if r["g"] is None) == 2
    assert len([r for r in h if r["g"] is None]) == 4
    assert len([r for r in h if r["g"] == 1]) == 1


def test_share_below(spark):
    r = dist.share_below(one_col(spark, X), "x", 5.0).collect()[0]
    assert r["share_below"] == 0.5 and r["share_at_or_below"] == 0.75


def test_quadratic_mean_law(spark):
    df = one_col(spark, X)
    r = df.agg(summ.quadratic_mean("x").alias("rms"), F.avg("x").alias("m"), F.var_pop("x").alias("v")).collect()[0]
    assert r["rms"] == pytest.approx(math.sqrt(29))
    assert r["rms"] ** 2 == pytest.approx(r["m"] ** 2 + r["v"])


def test_mode_and_top_values_break_ties_by_smallest(spark):
    df = one_col(spark, [2.0, 2.0, 1.0, 1.0, None])
    assert freq.mode(df, "x").collect()[0]["mode"] == 1.0
    t = freq.top_values(one_col(spark, X), "x", 2).orderBy("rank").collect()
    assert [(r["x"], r["count"]) for r in t] == [(4.0, 3), (5.0, 2)]


def test_value_counts_pmf_and_lookup(spark):
    df = one_col(spark, X)
    vc = {r["x"]: r["x_distCount"] for r in freq.value_counts(df, "x").collect()}
    assert vc[None] == 1 and vc[4.0] == 3
    pmf = freq.with_pmf(df, "x").collect()
    assert len(pmf) == 8
    assert [r["x_pmf"] for r in pmf if r["x"] == 4.0][0] == pytest.approx(3 / 9)
    assert freq.count_of_value(df, "x", 4.0).collect()[0]["n"] == 3
    assert freq.count_of_value(df, "x", 934.0).collect()[0]["n"] == 0


def test_frequent_items(spark):
    df = spark.createDataFrame([(1,)] * 5 + [(2,)] * 3 + [(3,)] * 2, "x int")
    exact = freq.frequent_items_exact(df, ["x"], 0.4).collect()
    assert [(r["x"], r["n"]) for r in exact] == [(1, 5)]
    two = spark.createDataFrame(
        [(1.0, "a"), (2.0, "a"), (3.0, "a"), (1.0, None), (4.0, "b")], "x double, s string"
    )
    got = {(r["column"], r["x"], r["s"], r["n"]) for r in freq.frequent_items_exact(two, ["x", "s"], 0.3).collect()}
    assert got == {("x", 1.0, None, 2), ("s", None, "a", 3)}
    sketch = freq.frequent_items_sketch(df, ["x"], 0.4).collect()[0]["x_freqItems"]
    assert 1 in sketch and None not in sketch


def test_bucketize_pins_maximum_to_last_bucket(spark):
    b = feat.bucketize(one_col(spark, [0.0, 0.9]), "x", 6).orderBy("x").collect()
    assert [r["bucket"] for r in b] == [0.0, 5.0]
    c = feat.bucketize(one_col(spark, [2.0, 2.0]), "x", 6).collect()
    assert [r["bucket"] for r in c] == [0.0, 0.0]


def test_zscore_and_standard_scale(spark):
    z = feat.with_zscore(one_col(spark, [1.0, 2.0, 3.0]), "x").orderBy("x").collect()
    assert [r["z"] for r in z] == [-1.0, 0.0, 1.0]
    const = feat.with_zscore(one_col(spark, [4.0, 4.0]), "x").collect()
    assert all(r["z"] is None for r in const)
    v = feat.assemble_vector(
        spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, 1.0)], "a double, b double"),
        ["a", "b"],
    )
    s = feat.standard_scale(v, "features", 2).orderBy(F.col("features")[0]).collect()
    assert [r["features_z"] for r in s] == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def test_chi_square_tail_values():
    assert chi2_upper_tail(0.793650794, 1) == pytest.approx(0.372998484, abs=1e-9)
    assert chi2_upper_tail(5.333333333, 2) == pytest.approx(0.069483451, abs=1e-9)
    assert chi2_upper_tail(11.111111111, 1) == pytest.approx(0.000858121, abs=1e-9)
    assert chi2_upper_tail(10.0, 2) == pytest.approx(0.006737947, abs=1e-9)
    assert chi2_upper_tail(14294.802016, 5) == 0.0
    assert chi2_upper_tail(0.0, 3) == 1.0


def _cells(spark, table):
    rows = [(i, j, v) for i, row in enumerate(table) for j, v in enumerate(row) if v is not None]
    return spark.createDataFrame(rows, "r int, c int, observed long")


@pytest.mark.parametrize(
    "table,stat,dof,p",
    [
        ([[10, 20], [30, 40]], 0.793650794, 1, 0.372998484),
        ([[10, 20], [20, 20], [30, 20]], 5.333333333, 2, 0.069483451),
        ([[10, 5], [None, 10]], 11.111111111, 1, 0.000858121),
    ],
)
def test_chi_square_independence(spark, table, stat, dof, p):
    r = inf.chi_square_independence(_cells(spark, table), "r", "c").collect()[0]
    assert r["statistic"] == pytest.approx(stat) and r["dof"] == dof
    assert r["p_value"] == pytest.approx(p, abs=1e-9)


def test_chi_square_drops_empty_rows_and_checks_cells(spark):
    r = inf.chi_square_independence(_cells(spark, [[10, 5], [0, 0], [None, 10]]), "r", "c").collect()[0]
    assert r["rows"] == 2 and r["dof"] == 1 and r["min_observed"] == 0
    assert inf.chi_square_applicability(
        inf.chi_square_independence(_cells(spark, [[10, 20], [30, 40]]), "r", "c")
    ).collect()[0]["applicable"]


def test_goodness_of_fit(spark):
    obs = spark.createDataFrame([("a", 10), ("b", 20), ("c", 30)], "category string, observed long")
    exp = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 1.0)], "category string, share double")
    r = inf.chi_square_goodness_of_fit(obs, exp).collect()[0]
    assert r["statistic"] == pytest.approx(10.0) and r["dof"] == 2
    assert r["p_value"] == pytest.approx(0.006737947, abs=1e-9) and r["reject"]


def test_cohens_d(spark):
    rows = [(1, v) for v in [2.0, 4.0, 6.0, 8.0]] + [(0, v) for v in [1.0, 2.0, 3.0]]
    r = inf.cohens_d(spark.createDataFrame(rows, "g int, x double"), "x", "g", 1, 0).collect()[0]
    assert r["d"] == pytest.approx(1.457256156) and r["d_textbook"] == pytest.approx(1.430193884)


def test_prepare_operators(spark):
    df = spark.createDataFrame([(1, None, "a"), (None, 2.0, None), (3, float("nan"), "c")],
                               "i int, d double, s string")
    assert prep.drop_incomplete(df).count() == 0
    filled = prep.fill_missing(df).orderBy("s").collect()
    assert [(r["i"], r["d"], r["s"]) for r in filled] == [(0, 2.0, None), (1, 0.0, "a"), (3, 0.0, "c")]
    proj = prep.numeric_projection(df)
    assert proj.columns == ["i", "d"]
    casted = prep.cast_columns(spark.createDataFrame([("1.5",), ("x",)], "t string"), {"t": "double"})
    assert [r["t"] for r in casted.collect()] == [1.5, None]


def test_chi2_tail_expression_matches_python(spark):
    from statframe.functions.chisq import chi2_tail

    cases = [(x, k) for k in [1, 2, 3, 4, 5, 7, 10, 25, 101] for x in
             [0.01, 0.5, 1.0, 2.5, 4.0, 9.0, 20.0, 55.0, 150.0, 400.0]]
    cases += [(0.0, 3), (3.0, 0), (14294.802016, 5), (1e-9, 1)]
    df = spark.createDataFrame(cases, "x double, k int")
    got = df.select("x", "k", chi2_tail(F.col("x"), F.col("k")).alias("p")).collect()
    for r in got:
        want = chi2_upper_tail(r["x"], r["k"])
        assert r["p"] == pytest.approx(want, rel=1e-9, abs=1e-13), (r["x"], r["k"])


def test_quantiles_by_relative_error(spark):
    df = one_col(spark, [float(i) for i in range(1, 1001)])
    exact = dist.quantiles(df, "x", {"m": 0.5}, relative_error=0).collect()[0]
    assert exact["m"] == 500.0
    approx = dist.quantiles(df, "x", {"m": 0.5}, relative_error=0.01).collect()[0]
    assert abs(approx["m"] - 500.0) <= 10


def test_cdf_at_with_a_limit_per_row(spark):
    from statframe.operators.custom import cdf_at, discount_share, quadratic_mean

    df = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0), (5.0, 10.0), (None, 1.0)], "x double, lim double")
    r = df.agg(cdf_at("lim")("x").alias("s"), quadratic_mean("x").alias("q")).collect()[0]
    assert r["s"] == pytest.approx(2 / 3)
    assert r["q"] == pytest.approx(math.sqrt(35 / 3))
    d = spark.createDataFrame([(8.0, 10.0), (5.0, 5.0)], "paid double, gross double")
    assert d.agg(discount_share("paid", "gross").alias("d")).collect()[0]["d"] == pytest.approx(2 / 15)


def test_counts_sums_and_null_filter(spark):
    df = spark.createDataFrame([("a", 1.0, 2), ("a", None, 3), (None, 4.0, None)], "k string, x double, y int")
    assert {(r["k"], r["rows"]) for r in summ.row_count(df, ["k"]).collect()} == {("a", 2), (None, 1)}
    sums = {r["k"]: (r["x"], r["y"]) for r in summ.grouped_sum(df, ["k"], ["x", "y"]).collect()}
    assert sums == {"a": (1.0, 5), None: (4.0, None)}
    assert prep.filter_not_null(df, "x").count() == 2


def test_pandas_aggregate_beside_builtins(spark):
    import pandas as pd

    from statframe.operators.custom import aggregate_by, pandas_aggregate

    def spread(v: pd.Series) -> float:
        return float(v.max() - v.min())

    rng = pandas_aggregate(spread, "double")
    df = spark.createDataFrame([("a", 1.0), ("a", 4.0), ("b", 2.0)], "k string, x double")
    got = {r["k"]: (r["n"], r["range"]) for r in
           aggregate_by(df, ["k"], F.count("x").alias("n"), pandas_aggs=[rng("x").alias("range")]).collect()}
    assert got == {"a": (2, 3.0), "b": (1, 0.0)}


def test_slab_resolution_does_not_change_results(spark):
    import random

    rnd = random.Random(2)
    df = one_col(spark, [round(20 + rnd.random(), 4) for _ in range(500)] + [None, 0.0, -3.0])
    base = dist.exact_quantiles(df, "x", {"a": 0.2, "b": 0.6}).collect()
    for per in (1, 8, 4096):
        assert dist.exact_quantiles(df, "x", {"a": 0.2, "b": 0.6}, per_octave=per).collect() == base
        assert dist.midrank(df, "x", per_octave=per).orderBy("x").collect() == \
            dist.midrank(df, "x").orderBy("x").collect()


def test_receipt_weekday_goodness_of_fit_matches_direct_counts(spark, sf001):
    import duckdb

    from statframe.plans.receipts import receipt_weekday_goodness_of_fit

    con = duckdb.connect()
    counts = dict(con.execute(
        f"SELECT isodow(ts)::VARCHAR, count(*) FROM (SELECT * FROM '{sf001}/receipts.parquet' "
        "QUALIFY row_number() OVER (PARTITION BY id) = 1) GROUP BY 1").fetchall())
    shares = dict(con.execute(
        f"SELECT category, share FROM '{sf001}/expected_shares.parquet' WHERE variable = 'DayOfWeek'"
    ).fetchall())
    n = sum(counts.get(c, 0) for c in shares)
    total = sum(shares.values())
    stat = sum((counts.get(c, 0) - n * s / total) ** 2 / (n * s / total) for c, s in shares.items())
    r = receipt_weekday_goodness_of_fit(spark, sf001).collect()[0]
    assert (r["categories"], r["n"], r["dof"]) == (7, n, 6)
    assert r["statistic"] == pytest.approx(stat, rel=1e-9)
    assert r["p_value"] == pytest.approx(chi2_upper_tail(stat, 6), rel=1e-9, abs=1e-15)
