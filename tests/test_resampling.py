"""Bootstrap and resampling: reproducibility, independence from
partitioning, and the size laws of a Poisson resample."""

import math
import random

import pytest
from pyspark.sql import functions as F

from statframe.functions.resampling import poisson_cdf
from statframe.operators import bootstrap as boot


@pytest.fixture(scope="module")
def sample(spark):
    rnd = random.Random(11)
    rows = [(i, i % 4 if i % 13 else None, round(rnd.gauss(50, 10), 2)) for i in range(4000)]
    rows += [(5000, 1, None), (5001, 2, float("nan"))]
    return spark.createDataFrame(rows, "id long, g int, x double")


def test_poisson_cdf():
    cdf = poisson_cdf(1.0, 20)
    assert cdf[0] == pytest.approx(math.exp(-1))
    assert cdf[-1] == pytest.approx(1.0)


def test_resample_is_reproducible_and_partition_independent(spark, sample):
    a = boot.resample(sample, "id", seed=3)
    b = boot.resample(sample.repartition(7), "id", seed=3)
    ra = sorted(r["id"] for r in a.collect())
    rb = sorted(r["id"] for r in b.collect())
    assert ra == rb
    n = sample.count()
    assert abs(len(ra) - n) <= 5 * math.sqrt(n)
    distinct = len(set(ra))
    assert abs(distinct - 0.632 * n) <= 5 * math.sqrt(0.233 * n) + 1
    other = sorted(r["id"] for r in boot.resample(sample, "id", seed=4).collect())
    assert other != ra


def test_replicates_do_not_depend_on_partitioning(spark, sample):
    a = boot.bootstrap_replicates(sample, "x", ["g"], 50, seed=9).collect()
    b = boot.bootstrap_replicates(sample.repartition(5), "x", ["g"], 50, seed=9).collect()
    key = lambda r: (r["g"] is None, r["g"] or 0, r["replicate"])
    assert [(r["g"], r["replicate"], round(r["stat"], 9)) for r in sorted(a, key=key)] == [
        (r["g"], r["replicate"], round(r["stat"], 9)) for r in sorted(b, key=key)
    ]


def test_mean_interval_laws(spark, sample):
    ci = {r["g"]: r for r in boot.bootstrap_ci(sample, "x", ["g"], 1000, 0.025, seed=1).collect()}
    stats = sample.where(~F.isnan("x")).groupBy("g").agg(
        F.avg("x").alias("m"), F.stddev_pop("x").alias("s"), F.count("x").alias("n")
    ).collect()
    for s in stats:
        se = s["s"] / math.sqrt(s["n"])
        lo, hi = ci[s["g"]]["low"], ci[s["g"]]["high"]
        assert lo < s["m"] < hi
        assert abs((lo + hi) / 2 - s["m"]) <= 0.5 * se
        assert 0.7 * 3.92 * se <= hi - lo <= 1.3 * 3.92 * se


def test_median_interval_uses_observed_values(spark, sample):
    v = sample.where(F.col("x").isNotNull() & ~F.isnan("x")).withColumn("t", F.lit(1))
    ci = boot.bootstrap_ci(v, "x", ["t"], 200, 0.025, seed=2, statistic=boot.weighted_quantile(0.5))
    r = ci.collect()[0]
    values = {row["x"] for row in v.collect()}
    assert r["low"] in values and r["high"] in values and r["low"] <= r["high"]


def test_diff_interval_of_a_column_against_itself_contains_zero(spark, sample):
    v = sample.where(F.col("x").isNotNull() & ~F.isnan("x"))
    both = v.select(F.lit(1).alias("s"), "x").unionByName(v.select(F.lit(2).alias("s"), "x"))
    r = boot.bootstrap_diff_ci(both, "x", "s", 1, 2, (), 500, 0.025, seed=5).collect()[0]
    assert r["low"] < 0 < r["high"]


def test_tail_must_be_below_half(spark, sample):
    with pytest.raises(ValueError):
        boot.bootstrap_ci(sample, "x", (), 10, 0.6, seed=1)



def _local_replicates(cells, replicates, stat):
    """Replicate statistics computed in numpy from the same per-cell weights."""
    import numpy as np

    from statframe.functions.resampling import poisson_weights

    keys = np.array([c["__key"] for c in cells], dtype=np.int64)
    m = np.array([c["__m"] for c in cells], dtype=np.int64)
    x = np.array([c["__x"] for c in cells])
    w = poisson_weights(keys, m, np.arange(replicates))
    order = np.argsort(x, kind="stable")
    out = {}
    for r in range(replicates):
        wr = w[:, r]
        if wr.sum() == 0:
            continue
        if stat == "mean":
            out[r] = float((wr * x).sum() / wr.sum())
        else:
            cum = np.cumsum(wr[order])
            out[r] = float(x[order][np.searchsorted(cum, stat * wr.sum(), side="left")])
    return out


@pytest.mark.parametrize("stat", ["mean", 0.5, 0.9])
def test_replicates_match_brute_force(spark, stat):
    rnd = random.Random(21)
    rows = [(round(rnd.expovariate(0.05), 1),) for _ in range(600)] + [(7.0,)] * 40
    df = spark.createDataFrame(rows, "x double").withColumn("t", F.lit(1))
    cells, _ = boot._value_cells(df, "x", ["t"], seed=17)
    local = _local_replicates(cells.collect(), 120, stat)
    statistic = "mean" if stat == "mean" else boot.Quantile(stat)
    got = {r["replicate"]: r["stat"] for r in
           boot.bootstrap_replicates(df, "x", ["t"], 120, seed=17, statistic=statistic).collect()}
    assert set(got) == set(local)
    for r, v in local.items():
        assert got[r] == pytest.approx(v, rel=1e-12)


def test_workers_need_no_installed_package(tmp_path):
    """Functions run by executors are shipped by value: a driver that only has
    the package on its own path still runs the Python stages."""
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = f"""
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession, functions as F
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from statframe.operators import bootstrap as boot
df = spark.range(300).select((F.col("id") % 17).cast("double").alias("x"), F.lit(1).alias("t"))
print(boot.bootstrap_ci(df, "x", ["t"], 50, 0.05, seed=1).count())
print(boot.bootstrap_ci(df, "x", ["t"], 50, 0.05, seed=1, statistic=boot.Quantile(0.5)).count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env,
                         capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.split() == ["1", "1"]


def test_grouped_quantile_replicates_match_brute_force(spark):
    rnd = random.Random(8)
    rows = [(i % 3 if i % 7 else None, round(rnd.lognormvariate(2, 1), 1)) for i in range(900)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {}
    for r in boot.bootstrap_replicates(df, "x", ["g"], 60, seed=4, statistic=boot.Quantile(0.9)).collect():
        got[(r["g"], r["replicate"])] = r["stat"]
    cells, groups = boot._value_cells(df, "x", ["g"], seed=4)
    by_hash = {r["__g"]: r["g"] for r in groups.collect()}
    per_group = {}
    for c in cells.collect():
        per_group.setdefault(by_hash[c["__g"]], []).append(c)
    for g, cs in per_group.items():
        for r, v in _local_replicates(cs, 60, 0.9).items():
            assert got[(g, r)] == v


def test_user_statistic_of_weighted_rows_matches_mean(spark, sample):
    """A statistic given as a function of weighted rows sees the same resamples."""
    fast = {(r["g"], r["replicate"]): r["stat"]
            for r in boot.bootstrap_replicates(sample, "x", ["g"], 40, seed=6).collect()}
    generic = {(r["g"], r["replicate"]): r["stat"]
               for r in boot.bootstrap_replicates(sample, "x", ["g"], 40, seed=6,
                                                  statistic=boot.weighted_mean).collect()}
    assert set(fast) == set(generic)
    for k, v in fast.items():
        assert generic[k] == pytest.approx(v, rel=1e-12)
