"""Ranks and quantiles where very many distinct values lie close together, and
bootstrap draws of large counts."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statframe.functions.resampling import poisson_weights
from statframe.operators import bootstrap as boot
from statframe.operators import distribution as dist

N = 60_000


@pytest.fixture(scope="module")
def crowd(spark):
    """Distinct values between 1.000 and 1.001 and, in group 1, within a few billionths,
    with copies and outlying values."""
    step = F.when(F.col("g") == 0, F.lit(1e-3 / N)).otherwise(F.lit(1e-14))
    rows = spark.range(2 * N).select((F.col("id") % 2).cast("int").alias("g"), F.floor(F.col("id") / 2).alias("i"))
    rows = rows.select("g", "i", (1 + F.col("i") * step).alias("x"))
    copies = rows.where("i % 10 = 0").select("g", "i", "x")
    few = spark.createDataFrame([(0, None, -3.0), (0, None, 700.0), (1, None, 0.0), (0, None, None)], rows.schema)
    return rows.union(copies).union(few).repartition(8)


def expected_ranks(crowd):
    """Midranks by plain sorting, per group."""
    out = {}
    for g in (0, 1):
        x = np.sort(np.array([r.x for r in crowd.where((F.col("g") == g) & F.col("x").isNotNull()).select("x").collect()]))
        values, first, n = np.unique(x, return_index=True, return_counts=True)
        out[g] = x, dict(zip(values.tolist(), (first + (n + 1) / 2).tolist()))
    return out


def test_exact_ranks_and_quantiles_of_crowded_values(crowd):
    expected = expected_ranks(crowd)
    got = dist.midrank(crowd, "x", ["g"]).toPandas()
    for g, (_, ranks) in expected.items():
        own = got[got.g == g]
        assert dict(zip(own.x.tolist(), own.midrank.tolist())) == ranks
    probs = {"a": 0.0001, "b": 0.37, "c": 0.5, "d": 1.0}
    for r in dist.exact_quantiles(crowd, "x", probs, ["g"]).collect():
        x = expected[r.g][0]
        for name, p in probs.items():
            assert r[name] == x[max(1, math.ceil(round(p * len(x), 6))) - 1]


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_crowded_values_are_ranked_by_many_tasks(spark, crowd, broadcast):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false",  # partitions as small as these would merge
                "spark.sql.autoBroadcastJoinThreshold": broadcast}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        ranked = dist.ecdf(crowd.where("g = 0").select("x"), "x").groupBy(F.spark_partition_id()).count().toPandas()["count"]
    finally:
        for k in settings:
            spark.conf.unset(k)
    assert len(ranked) >= 8 and ranked.max() < 0.25 * ranked.sum()


def test_draws_of_large_counts_follow_the_poisson_law():
    for m in (1, 20, 129, 5000):
        w = poisson_weights(np.arange(500) * 104729, np.full(500, m), np.arange(800)).ravel()
        k, seen = np.unique(w, return_counts=True)
        law = np.exp(k * math.log(m) - m - np.array([math.lgamma(i + 1.0) for i in k.tolist()])) * len(w)
        common = law > 25
        assert ((seen - law)[common] ** 2 / law[common]).sum() < common.sum() + 5 * math.sqrt(2 * common.sum())
    huge = poisson_weights(np.arange(2000), np.full(2000, 10**11), np.arange(20)).ravel()
    assert abs(huge.mean() - 10**11) < 5 * math.sqrt(10**11 / len(huge))
    assert huge.std() == pytest.approx(math.sqrt(10**11), rel=0.03)


def test_sums_survive_batch_borders_and_keep_all_cores_busy(spark):
    df = spark.range(20_000).select((F.col("id") * 0.37).alias("x"), F.lit(1).alias("t"))
    cells, _ = boot._value_cells(df, "x", ["t"], seed=3)
    spread = boot._in_blocks(cells, "__g").groupBy(F.spark_partition_id()).count().count()
    assert spread >= 4
    whole = {r.replicate: r.stat for r in boot.bootstrap_replicates(df, "x", ["t"], 30, seed=3).collect()}
    rows = cells.collect()
    w = poisson_weights([r["__key"] for r in rows], [r["__m"] for r in rows], np.arange(30))
    means = w.T @ np.array([r["__x"] for r in rows]) / w.sum(axis=0)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        small = {r.replicate: r.stat for r in boot.bootstrap_replicates(df, "x", ["t"], 30, seed=3).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    for r, mean in enumerate(means):
        assert whole[r] == pytest.approx(mean, rel=1e-12) and small[r] == pytest.approx(mean, rel=1e-12)


def test_own_statistic_of_merged_sums(spark):
    """Variance as sums that merge equals the same statistic over weighted rows."""
    df = spark.range(3000).select((F.col("id") % 3).alias("g"), F.sqrt(F.col("id")).alias("x"))
    variance = boot.WeightedSums(lambda x: [x, x * x], lambda n, s, s2: s2 / n - (s / n) ** 2)

    def by_rows(rows, keys):
        mean = F.sum(F.col("value") * F.col("weight")) / F.sum("weight")
        square = F.sum(F.col("value") ** 2 * F.col("weight")) / F.sum("weight")
        return rows.groupBy(*keys).agg((square - mean ** 2).alias("stat"))

    a, b = ({(r.g, r.replicate): r.stat for r in boot.bootstrap_replicates(df, "x", ["g"], 25, 8, s).collect()}
            for s in (variance, by_rows))
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], rel=1e-9) for k in a)
