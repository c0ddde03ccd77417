"""Bootstrap resampling, confidence intervals and tests, all replicates in one pass.

A resample with replacement at fraction one gives each row a Poisson(1)
multiplicity (the Poisson bootstrap): resample sizes vary around n, as with
``sample(withReplacement=True, fraction=1.0)``. Rows sharing a value in a
group are first counted (m rows), and since a sum of m independent Poisson(1)
counts is Poisson(m), one Poisson(m) draw per replicate stands for all of
them. Work therefore grows with the number of distinct (group, value) pairs
times the replicates, not with the rows; a hot group is spread over as many
tasks as it has distinct values.

Weights are counter-based: a 64-bit mix of (cell key, replicate), with the
cell key a hash of (seed, group, value), is turned into a Poisson(m) count.
Results depend only on the seed and the data, never on partitioning, and any
single weight can be recomputed in any task. The cells of a group are cut into
blocks of bounded size and spread over all tasks by block. Each task reads its
cells group by group, keeps the sums of one group at a time, one per replicate,
and emits them when the group changes; Spark then adds up what the tasks found.
Interval ends are read from the sorted replicate statistics, whose number per
group is bounded by the replicate count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.functions.columns import join_on_keys, usable, value_slab
from statframe.functions.resampling import hash_uniform, poisson1_count, poisson_weights

# A user statistic of weighted rows: (rows with keys, "value", "weight"; key
# column names) -> DataFrame of keys and "stat".
WeightedStatistic = Callable[[DataFrame, list[str]], DataFrame]


def resample(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Rows repeated by an independent Poisson(1) count drawn from hash(seed, key).

    The key must be unique per row. The same seed and input give the same
    multiset whatever the partitioning.
    """
    u = hash_uniform(F.lit(seed).cast("long"), F.col(key))
    counted = df.withColumn("__w", poisson1_count(u)).where(F.col("__w") > 0)
    return counted.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__w")))).drop(
        "__w", "__copy"
    )


def _value_cells(
    df: DataFrame, value: str, keys: Sequence[str], seed: int
) -> tuple[DataFrame, DataFrame]:
    """Distinct (keys, value) with multiplicity m and a 64-bit draw key; and the
    table mapping each group hash to its key values."""
    keys = list(keys)
    nulls = [F.col(k).isNull() for k in keys]
    gkey = F.xxhash64(F.lit(seed).cast("long"), *[F.col(k) for k in keys], *nulls)
    base = df.where(usable(value)).select(*keys, F.col(value).cast("double").alias("__x"))
    # The filter on the count (always true) keeps the count in every branch
    # that reads the cells, so all of them share one aggregate and Spark
    # computes it once.
    cells = (
        base.groupBy(*keys, "__x")
        .agg(F.count(F.lit(1)).alias("__m"))
        .where(F.col("__m") > 0)
        .withColumn("__g", gkey)
        .withColumn("__key", F.xxhash64(F.col("__g"), F.col("__x")))
    )
    groups = cells.groupBy("__g", *keys).agg(F.sum("__m").alias("__n"))
    return cells.select("__g", "__x", "__m", "__key"), groups


BLOCK_CELLS = 2048
_CHUNK_DRAWS = 1_000_000


def _in_blocks(cells: DataFrame, *keys: str) -> DataFrame:
    """Spread cells over all tasks, each task's cells sorted by ``keys``.

    Cells alike in the keys go to as many blocks as their number needs at
    ``BLOCK_CELLS`` each, so one large group keeps every core busy. An explicit
    partition count is kept as is by adaptive execution.
    """
    spark = cells.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    sizes = cells.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK_CELLS).alias("__blocks"))
    block = F.pmod(F.xxhash64("__key"), F.col("__blocks"))
    return (
        cells.join(sizes, list(keys)).withColumn("__block", block)
        .repartition(tasks, *keys, "__block").sortWithinPartitions(*keys)
    )


def _sums_by_group(keys: Sequence[str], replicates: int, terms: Callable[[np.ndarray], list[np.ndarray]]):
    """Per task: for each run of cells alike in ``keys``, every replicate's total
    weight and weighted sums of ``terms(values)``, one array of ``replicates``
    entries each. Only the run that is being read is held in memory."""
    def run(batches):
        reps = np.arange(replicates, dtype=np.int64)
        step = max(1, _CHUNK_DRAWS // replicates)
        open_key, open_sums = None, None

        def out(found, sums):
            columns = {k: np.array([f[i] for f in found], dtype=np.int64) for i, k in enumerate(keys)}
            return pd.DataFrame(columns | {f"__s{j}": [s[j] for s in sums] for j in range(len(sums[0]))})

        for pdf in batches:
            for lo in range(0, len(pdf), step):
                part = pdf.iloc[lo:lo + step]
                x = part["__x"].to_numpy()
                w = poisson_weights(part["__key"].to_numpy(), part["__m"].to_numpy(), reps).astype(np.float64)
                names = np.stack([part[k].to_numpy() for k in keys], axis=1)
                starts = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]).any(axis=1)])
                sums = [np.add.reduceat(w if f is None else w * f[:, None], starts, axis=0) for f in [None, *terms(x)]]
                found, done = [tuple(names[i].tolist()) for i in starts], []
                for i, key in enumerate(found):
                    own = [s[i] for s in sums]
                    if key == open_key:
                        open_sums = [a + b for a, b in zip(open_sums, own)]
                        continue
                    if open_key is not None:
                        done.append((open_key, open_sums))
                    open_key, open_sums = key, own
                if done:
                    yield out(*zip(*done))
        if open_key is not None:
            yield out([open_key], [open_sums])

    return run


class WeightedSums:
    """Bootstrap statistic made of sums that merge across tasks.

    ``terms`` takes an array of values and returns the arrays to add up, each
    value's terms as often as the value was drawn. ``finish`` turns the resample's
    size and its sums, given as Columns, into the statistic. What leaves a task is
    one number per group, replicate and term, however many values there are::

        variance = WeightedSums(lambda x: [x, x * x], lambda n, s, s2: s2 / n - (s / n) ** 2)
    """

    def __init__(self, terms: Callable[[np.ndarray], list[np.ndarray]], finish: Callable[..., Column]):
        self.terms = terms
        self.finish = finish


MEAN = WeightedSums(lambda x: [x], lambda n, total: total / n)


def _sum_replicates(cells: DataFrame, replicates: int, statistic: WeightedSums) -> DataFrame:
    count = 1 + len(statistic.terms(np.zeros(1)))
    names = [f"__s{j}" for j in range(count)]
    sums = _in_blocks(cells, "__g").mapInPandas(
        _sums_by_group(["__g"], replicates, statistic.terms),
        ", ".join(["__g long", *[f"{c} array<double>" for c in names]]))
    each = sums.select("__g", F.posexplode(F.arrays_zip(*names)).alias("replicate", "__s"))
    totals = each.groupBy("__g", "replicate").agg(*[F.sum(f"__s.{c}").alias(c) for c in names])
    return totals.where("__s0 > 0").select(
        "__g", "replicate", statistic.finish(*[F.col(c) for c in names]).cast("double").alias("stat"))


def _weighted_rows(replicates: int):
    def run(batches):
        reps = np.arange(replicates, dtype=np.int64)
        step = max(1, _CHUNK_DRAWS // replicates)
        for pdf in batches:
            for lo in range(0, len(pdf), step):
                part = pdf.iloc[lo:lo + step]
                w = poisson_weights(part["__key"].to_numpy(), part["__m"].to_numpy(), reps)
                i, r = np.nonzero(w)
                if len(i):
                    yield pd.DataFrame({
                        "__g": part["__g"].to_numpy()[i],
                        "replicate": r.astype(np.int32),
                        "value": part["__x"].to_numpy()[i],
                        "weight": w[i, r],
                    })

    return run


def _ranks(p: float, totals: np.ndarray) -> np.ndarray:
    """The rank of quantile ``p`` among each of ``totals`` draws, by whole numbers."""
    above, below = Decimal(repr(float(p))).as_integer_ratio()
    return np.array([-(-int(total) * above // below) for total in totals], dtype=np.float64)


def _target_slabs(p: float):
    """Per group: for every replicate, the slab where its running weight first
    reaches p of its total, the weight before that slab, and the total."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        slabs, inv = np.unique(pdf["__slab"].to_numpy(), return_inverse=True)
        w = np.zeros((len(slabs), len(pdf["__s0"].iloc[0])))
        for slab, own in zip(inv.ravel(), pdf["__s0"]):
            w[slab] += own
        cum = np.cumsum(w, axis=0)
        total = cum[-1]
        keep = total > 0
        hit = np.argmax(cum >= _ranks(p, total)[None, :], axis=0)
        reps = np.arange(w.shape[1])
        before = cum[hit, reps] - w[hit, reps]
        return pd.DataFrame({
            "__g": np.full(int(keep.sum()), int(pdf["__g"].iloc[0]), dtype=np.int64),
            "replicate": reps[keep].astype(np.int32),
            "__slab": slabs[hit[keep]].astype(np.int64),
            "__before": before[keep],
            "__total": total[keep],
        })

    return run


class Quantile:
    """Bootstrap statistic: the smallest value with at least ``p`` of the
    resample at or below it (for p = 0.5, the lower median)."""

    def __init__(self, p: float, per_octave: int = 8):
        if not 0 < p <= 1:
            raise ValueError("p must lie in (0, 1]")
        self.p = p
        self.per_octave = per_octave


def _quantile_replicates(cells: DataFrame, replicates: int, q: Quantile) -> DataFrame:
    """Exact quantile of every replicate in two passes over the value cells.

    Pass one adds up each replicate's weight per coarse value slab and finds
    the slab holding its quantile. Pass two recomputes the weights of only the
    cells in those slabs and orders them, so no replicate ever orders all
    values.
    """
    cells = cells.withColumn("__slab", value_slab("__x", q.per_octave))
    totals = _in_blocks(cells, "__g", "__slab").mapInPandas(
        _sums_by_group(["__g", "__slab"], replicates, lambda x: []), "__g long, __slab long, __s0 array<double>"
    )
    target = totals.groupBy("__g").applyInPandas(
        _target_slabs(q.p),
        "__g long, replicate int, __slab long, __before double, __total double",
    )
    slabs_needed = target.select("__g", "__slab").distinct()
    inside = cells.join(slabs_needed, ["__g", "__slab"], "left_semi")
    return (
        inside.groupBy("__g", "__slab")
        .cogroup(target.groupBy("__g", "__slab"))
        .applyInPandas(_slab_quantiles(q.p), "__g long, replicate int, stat double")
    )


def _slab_quantiles(p: float):
    """Within one slab: each targeting replicate's quantile, by cumulative
    weights over the slab's values in order."""
    def run(cells: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
        if cells.empty or targets.empty:
            return pd.DataFrame({"__g": [], "replicate": [], "stat": []})
        cells = cells.sort_values("__x", kind="stable")
        x = cells["__x"].to_numpy()
        keys = cells["__key"].to_numpy()
        m = cells["__m"].to_numpy()
        reps = targets["replicate"].to_numpy().astype(np.int64)
        need = _ranks(p, targets["__total"].to_numpy()) - targets["__before"].to_numpy()
        out = np.empty(len(reps))
        step = max(1, _CHUNK_DRAWS // max(1, len(x)))
        for lo in range(0, len(reps), step):
            r = reps[lo:lo + step]
            w = poisson_weights(keys, m, r)
            cum = np.cumsum(w, axis=0)
            hit = cum >= need[lo:lo + step][None, :]
            out[lo:lo + step] = x[np.argmax(hit, axis=0)]
        return pd.DataFrame({
            "__g": np.full(len(reps), int(targets["__g"].iloc[0]), dtype=np.int64),
            "replicate": reps.astype(np.int32),
            "stat": out,
        })

    return run


def weighted_mean(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mean of a resample given as (keys, value, weight) rows."""
    return rows.groupBy(*keys).agg(
        (F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("stat")
    )


def weighted_quantile(p: float) -> Quantile:
    """The smallest value with at least p of the resample's weight at or below it."""
    return Quantile(p)


def _replicate_stats(cells: DataFrame, replicates: int, statistic) -> DataFrame:
    """(__g, replicate, stat) from value cells."""
    if isinstance(statistic, str) and statistic == "mean":
        statistic = MEAN
    if isinstance(statistic, WeightedSums):
        return _sum_replicates(cells, replicates, statistic)
    if isinstance(statistic, Quantile):
        return _quantile_replicates(cells, replicates, statistic)
    if callable(statistic):
        schema = "__g long, replicate int, value double, weight long"
        rows = _in_blocks(cells, "__g").mapInPandas(_weighted_rows(replicates), schema)
        return statistic(rows, ["__g", "replicate"])
    raise ValueError("statistic must be 'mean', WeightedSums, a Quantile or a function of weighted rows")


def _estimate(cells: DataFrame, statistic) -> DataFrame | None:
    """(__g, n, estimate) on the original sample, from the same value cells."""
    if isinstance(statistic, str) and statistic == "mean":
        return cells.groupBy("__g").agg(
            F.sum("__m").alias("n"),
            (F.sum(F.col("__m") * F.col("__x")) / F.sum("__m")).alias("estimate"),
        )
    if isinstance(statistic, Quantile):
        from statframe.operators.distribution import exact_quantiles

        return exact_quantiles(cells, "__x", {"estimate": statistic.p}, ["__g"], weight="__m")
    return None


def bootstrap_replicates(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    replicates: int = 1000,
    seed: int = 0,
    statistic: str | WeightedSums | Quantile | WeightedStatistic = "mean",
) -> DataFrame:
    """The statistic of every bootstrap replicate, per group.

    Returns (by..., replicate, stat). Replicates whose resample is empty are
    dropped. ``statistic`` is "mean", any :class:`WeightedSums` of your own, a
    :class:`Quantile`, or a function of weighted rows (keys, value, weight) for
    what neither can express; only the last writes every cell's non-zero weights.
    """
    by = list(by)
    cells, groups = _value_cells(df, value, by, seed)
    stats = _replicate_stats(cells, replicates, statistic)
    return join_on_keys(stats, groups.drop("__n"), ["__g"]).select(*by, "replicate", "stat")


def bootstrap_estimate_ci(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    replicates: int = 1000,
    tail: float = 0.025,
    seed: int = 0,
    statistic: str | Quantile = "mean",
) -> DataFrame:
    """Per group: n, the statistic on the sample (``estimate``) and its bootstrap
    interval (low, high). The estimate, the group keys and the replicates all
    come from one table of value cells, so the input is read once."""
    by = list(by)
    cells, groups = _value_cells(df, value, by, seed)
    interval = percentile_interval(_replicate_stats(cells, replicates, statistic), ["__g"], tail)
    point = _estimate(cells, statistic)
    if point is None:
        raise ValueError("estimate needs 'mean' or a Quantile")
    out = join_on_keys(point, interval, ["__g"], "left")
    out = join_on_keys(out, groups.drop("__n"), ["__g"])
    return out.select(*by, F.col("n").cast("long").alias("n"), "estimate", "low", "high")


def percentile_interval(
    reps: DataFrame, by: Sequence[str] = (), tail: float = 0.025, stat: str = "stat"
) -> DataFrame:
    """Interval ends from replicate statistics: sorted ascending over the B kept
    replicates, entries floor(B*tail) and floor(B*(1 - tail)), 0-based."""
    if not 0 < tail < 0.5:
        raise ValueError("tail must lie strictly between 0 and 0.5")
    s = reps.groupBy(*by).agg(F.sort_array(F.collect_list(stat)).alias("__s"))
    b = F.size("__s")
    lo = F.floor(b * F.lit(tail)).cast("int")
    hi = F.floor(b * F.lit(1.0 - tail)).cast("int")
    return s.select(
        *by,
        F.element_at("__s", lo + 1).alias("low"),
        F.element_at("__s", hi + 1).alias("high"),
        b.alias("replicates"),
    )


def bootstrap_ci(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    replicates: int = 1000,
    tail: float = 0.025,
    seed: int = 0,
    statistic: str | WeightedSums | Quantile | WeightedStatistic = "mean",
) -> DataFrame:
    """Bootstrap percentile interval of a statistic per group: (by..., low, high)."""
    reps = bootstrap_replicates(df, value, by, replicates, seed, statistic)
    return percentile_interval(reps, by, tail).select(*by, "low", "high")


def _diff_parts(df, value, sample, first, second, by, replicates, seed):
    keys = [*by, sample]
    sub = df.where(F.col(sample).isin(first, second))
    cells, groups = _value_cells(sub, value, keys, seed)
    reps = join_on_keys(_replicate_stats(cells, replicates, "mean"), groups.drop("__n"), ["__g"])
    wide = reps.groupBy(*by, "replicate").agg(
        F.max(F.when(F.col(sample) == F.lit(first), F.col("stat"))).alias("__m1"),
        F.max(F.when(F.col(sample) == F.lit(second), F.col("stat"))).alias("__m2"),
    )
    diffs = wide.where(F.col("__m1").isNotNull() & F.col("__m2").isNotNull()).select(
        *by, "replicate", (F.col("__m2") - F.col("__m1")).alias("stat")
    )
    return cells, groups, diffs


def bootstrap_diff_ci(
    df: DataFrame,
    value: str,
    sample: str,
    first,
    second,
    by: Sequence[str] = (),
    replicates: int = 1000,
    tail: float = 0.025,
    seed: int = 0,
) -> DataFrame:
    """Interval for mean(second sample) - mean(first sample), each sample
    resampled on its own (unpaired). ``sample`` names the column telling the
    two samples apart. Returns (by..., low, high)."""
    _, _, diffs = _diff_parts(df, value, sample, first, second, list(by), replicates, seed)
    return percentile_interval(diffs, by, tail).select(*by, "low", "high")


def bootstrap_diff_estimate_ci(
    df: DataFrame,
    value: str,
    sample: str,
    first,
    second,
    by: Sequence[str] = (),
    replicates: int = 1000,
    tail: float = 0.025,
    seed: int = 0,
) -> DataFrame:
    """Per group: n1, n2, diff = mean(second) - mean(first) on the samples, and
    the bootstrap interval (low, high), all from one table of value cells."""
    by = list(by)
    cells, groups, diffs = _diff_parts(df, value, sample, first, second, by, replicates, seed)
    point = join_on_keys(
        cells.groupBy("__g").agg(F.sum("__m").alias("__n"),
                                 F.sum(F.col("__m") * F.col("__x")).alias("__s")),
        groups.drop("__n"), ["__g"],
    )
    m1 = F.col(sample) == F.lit(first)
    m2 = F.col(sample) == F.lit(second)
    point = point.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(m1, F.col("__n"))), F.lit(0)).cast("long").alias("n1"),
        F.coalesce(F.sum(F.when(m2, F.col("__n"))), F.lit(0)).cast("long").alias("n2"),
        (F.sum(F.when(m2, F.col("__s"))) / F.sum(F.when(m2, F.col("__n")))
         - F.sum(F.when(m1, F.col("__s"))) / F.sum(F.when(m1, F.col("__n")))).alias("diff"),
    )
    interval = percentile_interval(diffs, by, tail)
    out = join_on_keys(point, interval, by, "left")
    return out.select(*by, "n1", "n2", "diff", "low", "high")


def two_sided_test(low: Column, high: Column, h0: float) -> Column:
    """True when ``h0`` lies outside the open interval (low, high): H0 rejected."""
    return ~((F.lit(h0) > low) & (F.lit(h0) < high))

