"""Properties that hold for any input: bins add up, the ECDF rises to 1,
quantiles are observed values, and results do not depend on partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statframe.operators import distribution as dist

values = st.lists(
    st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
              st.sampled_from([0.0, 1.5, 1.5, -2.25])),
    min_size=1, max_size=60,
)
groups = st.lists(st.sampled_from([None, 1, 2]), min_size=60, max_size=60)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values, groups)
def test_histogram_counts_add_up(spark, xs, gs):
    rows = list(zip(gs, xs))
    df = spark.createDataFrame(rows, "g int, x double")
    h = dist.histogram(df, "x", 7, ["g"]).collect()
    for g in {r[0] for r in rows}:
        n = sum(1 for k, v in rows if k == g and v is not None)
        assert sum(r["count"] for r in h if r["g"] == g) == n


@SETTINGS
@given(values)
def test_ecdf_rises_to_one_and_quantiles_are_observed(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    e = dist.ecdf(df, "x").orderBy("x").collect()
    present = sorted(x for x in xs if x is not None)
    if not present:
        assert e == []
        return
    assert all(a["ecdf"] < b["ecdf"] for a, b in zip(e, e[1:]))
    assert e[-1]["ecdf"] == 1.0
    q = dist.exact_quantiles(df, "x", {"a": 0.3, "b": 0.77}).collect()[0]
    n = len(present)
    for name, p in (("a", 0.3), ("b", 0.77)):
        assert q[name] == next(v for i, v in enumerate(present) if i + 1 >= p * n)


@SETTINGS
@given(values)
def test_results_do_not_depend_on_partitioning(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    a = dist.midrank(df, "x").orderBy("x").collect()
    b = dist.midrank(df.repartition(5), "x").orderBy("x").collect()
    assert a == b
    ca = dist.share_below(df.coalesce(1), "x", 1.0).collect()
    cb = dist.share_below(df.repartition(3), "x", 1.0).collect()
    assert ca == cb
