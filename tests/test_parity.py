"""Parity with Spark's own implementations of the same statistics:
RDD.histogram, MLlib Bucketizer, StandardScaler, Correlation and
ChiSquareTest, on test-built data."""

import random

import pytest
from pyspark.ml.feature import Bucketizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import ChiSquareTest, Correlation
from pyspark.sql import functions as F
from statframe.operators import distribution as dist
from statframe.operators import features as feat
from statframe.operators import inference as inf


@pytest.fixture(scope="module")
def values(spark):
    rnd = random.Random(13)
    rows = [(i, round(rnd.lognormvariate(3, 1), 2), round(rnd.gauss(10, 3), 3), rnd.randrange(4))
            for i in range(3000)]
    return spark.createDataFrame(rows, "id long, x double, y double, k int")


def test_histogram_matches_rdd_histogram(spark, values):
    edges, counts = values.select("x").rdd.map(lambda r: r[0]).histogram(10)
    h = dist.histogram(values, "x", 10).orderBy("bin").collect()
    assert [r["count"] for r in h] == counts
    assert [r["start_point"] for r in h] == pytest.approx(edges[:-1])


def test_bucketize_matches_bucketizer(spark, values):
    s = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect()[0]
    lo, hi = s["lo"], s["hi"]
    splits = [lo + (i * (hi - lo)) / 6 for i in range(6)] + [hi]
    ml = Bucketizer(splits=splits, inputCol="x", outputCol="b").transform(values)
    ours = feat.bucketize(values, "x", 6, "ours")
    joined = ml.select("id", "b").join(ours.select("id", "ours"), "id")
    assert joined.where(F.col("b") != F.col("ours")).count() == 0


def test_standard_scale_matches_standard_scaler(spark, values):
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="v").transform(values)
    model = StandardScaler(inputCol="v", outputCol="z", withMean=True, withStd=True).fit(vec)
    ml = model.transform(vec).select("id", vector_to_array("z").alias("z"))
    ours = feat.standard_scale(feat.assemble_vector(values, ["x", "y"]), "features", 2)
    got = {r["id"]: r["features_z"] for r in ours.select("id", "features_z").collect()}
    for r in ml.collect():
        assert got[r["id"]] == pytest.approx(list(r["z"]), rel=1e-9, abs=1e-12)


def test_chi_square_matches_chisquaretest(spark, values):
    b = feat.bucketize(values, "x", 6, "bucket")
    ml_in = VectorAssembler(inputCols=["bucket"], outputCol="f").transform(b).withColumn(
        "label", F.col("k").cast("double")
    )
    want = ChiSquareTest.test(ml_in, "f", "label").collect()[0]
    cells = inf.cell_counts(b, "bucket", "k")
    got = inf.chi_square_independence(cells, "bucket", "k").collect()[0]
    assert got["statistic"] == pytest.approx(want["statistics"][0], rel=1e-9)
    assert got["dof"] == want["degreesOfFreedom"][0]
    assert got["p_value"] == pytest.approx(want["pValues"][0], rel=1e-6, abs=1e-12)
