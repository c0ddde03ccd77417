"""Counts attached to rows when one value holds a large share of them."""

import os
import subprocess
import sys
from collections import Counter

from pyspark.sql import functions as F

from statframe.operators import frequency


def test_rows_of_a_frequent_value_spread_over_all_tasks(spark):
    value = F.when(F.col("id") % 5 < 2, 0).when(F.col("id") % 50 == 3, None).otherwise(F.col("id") % 9973)
    df = spark.range(200_000, numPartitions=8).select("id", value.alias("x"), F.lit("a").alias("__n.1"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        counted = frequency.with_value_count(df, "x").withColumn("task", F.spark_partition_id())
        sizes = [r[1] for r in counted.groupBy("task").count().collect()]
        got = {r.x: (r.rows, r.least, r.most) for r in counted.groupBy("x").agg(
            F.count(F.lit(1)).alias("rows"), F.min("x_distCount").alias("least"), F.max("x_distCount").alias("most")).collect()}
    finally:
        for k in settings:
            spark.conf.unset(k)
    assert len(sizes) == 8 and max(sizes) <= 2 * sorted(sizes)[4]
    expected = Counter(0 if i % 5 < 2 else None if i % 50 == 3 else i % 9973 for i in range(200_000))
    del expected[None]
    assert got == {x: (n, n, n) for x, n in expected.items()}


def test_null_and_nan_values_are_counted(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1.0,), (None,), (nan,), (nan,), (None,), (None,)], "x double")
    got = Counter((str(r.x), r.n) for r in frequency.with_value_count(df, "x", "n", keep_nulls=True).collect())
    assert got == {("1.0", 1): 1, ("nan", 2): 2, ("None", 3): 3}
    got = Counter((str(r.x), round(r.p, 6)) for r in frequency.with_pmf(df, "x", "p").collect())
    assert got == {("1.0", round(1 / 6, 6)): 1, ("nan", round(2 / 6, 6)): 2}
    assert frequency.with_value_count(df.limit(0), "x").count() == 0


def test_a_local_session_without_the_setting_has_a_work_folder(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = f"""
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
from statframe.session import work_dir
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
print(work_dir(spark) == work_dir(spark) != "")
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"TMPDIR": str(tmp_path)}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert out.stdout.split() == ["True"], out.stderr[-2000:]
