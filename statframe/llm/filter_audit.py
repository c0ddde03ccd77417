"""How quality filters interact: what each removes in every order they could run in."""

from __future__ import annotations

from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .exact_dedup import TEXT_KEY, text_key
from .quality import BLANK
from .storage import stored

REPEATED = "E"


def text_filters(text: Column) -> dict[str, Column]:
    """Name -> whether a text fails: short, monotonous, shouting, or with symbols."""
    inner = F.trim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, BLANK + "+"))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def removal_steps(count: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of ``count`` filters, and the step (from 1) at which each order
    removes each mask of failed filters; ``count + 1`` or more where none does.

    This is a min-plus product: the mask matrix costs nothing where a filter
    fails and too much elsewhere, the matrix of inverse permutations says at which
    step a filter runs, and the least sum over all filters is the step of removal.
    """
    orders = np.array(list(permutations(range(count))))
    runs_at = np.argsort(orders, axis=1) + 1
    fails = np.arange(1 << count)[:, None] >> np.arange(count) & 1
    cost = np.where(fails == 1, 0, count + 1)
    return orders, (cost[:, None, :] + runs_at[None]).min(axis=2)


def _effects(names: str) -> pa.Table:
    """What one row with a mask adds to the counts of every order and step."""
    count = len(names)
    orders, gone = removal_steps(count)
    masks, steps = np.arange(1 << count)[:, None, None], np.arange(1, count + 1)
    here = gone[:, :, None] == steps
    fails = masks >> orders & 1 == 1
    removals = np.zeros((1 << count, count), np.int64)  # how many orders remove a mask by each filter
    for own in range(count):
        removals[:, own] = (here & (orders == own)).sum(axis=(1, 2))
    columns = {
        "mask": np.broadcast_to(masks, here.shape),
        "order": np.broadcast_to(np.arange(len(orders))[None, :, None], here.shape),
        "step": np.broadcast_to(steps, here.shape),
        "stays": gone[:, :, None] > steps,
        "removed": here,
        "redundant": fails & (gone[:, :, None] < steps),
        "alone": masks == 1 << orders,
        "turns": removals[masks, orders],
    }
    table = {c: pa.array(v.reshape(-1).astype(np.int64)) for c, v in columns.items()}
    texts = pa.array(["".join(names[i] for i in order) for order in orders])
    return pa.table({**table, "order": texts.take(table["order"])})


def filter_interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text",
                        part: str = "lang") -> DataFrame:
    """For every part of the corpus, every order of five filters and every step: how
    many documents are ``kept`` after it and ``removed`` by it, how many fail its
    filter but were removed earlier (``redundant``) or fail no other
    (``unique_fails``), how many good and toxic ones it loses, and
    ``shapley``, the filter's removals summed over all orders.

    Four filters look at the text alone; the fifth fails texts that a document
    with a smaller id has too, wherever in the corpus. Documents are counted
    by the set of filters they fail, so all orders come from one small table.

    Null text reads as empty and a null part as the part "". Only labels 1 count;
    of repeated labels the greater does. A null id counts as the smallest and
    has no labels; of rows alike in id and text one passes the fifth filter. An
    empty table gives an empty result.
    """
    names = "".join([*text_filters(F.lit("")), REPEATED])
    last = 1 << names.index(REPEATED)
    whole = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    failed = [F.when(c, 1 << i).otherwise(0) for i, c in enumerate(text_filters(F.col("text")).values())]
    rows = stored(whole.select("id", "part", reduce(lambda a, b: a + b, failed).alias("mask"),
                               *[c.alias(k) for k, c in text_key("text").items()]), "filter-masks")
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        *[F.max(F.coalesce((F.col(c) == 1).cast("long"), F.lit(0))).alias(c) for c in ("quality", "toxic")])
    rows = rows.join(marks, "id", "left").select(
        "id", "part", "mask", *TEXT_KEY, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("quality", "toxic")])

    # Count all rows as repeated, then put the first of each text right.
    sums = [F.sum("quality").alias("good"), F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")]
    first = rows.groupBy(*TEXT_KEY).agg(F.min(F.struct("id", "part", "mask", "quality", "toxic")).alias("first"))
    first = first.select("first.*").groupBy("part", "mask").agg(*sums)
    repeated = F.col("mask").bitwiseOR(F.lit(last)).alias("mask")
    counts = (
        rows.groupBy("part", "mask").agg(*sums).select("part", repeated, "good", "toxic", "n")
        .union(first.select("part", F.explode(F.array(
            F.struct(repeated, *[(-F.col(c)).alias(c) for c in ("good", "toxic", "n")]),
            F.struct("mask", "good", "toxic", "n"))).alias("own")).select("part", "own.*"))
        .groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("good", "toxic", "n")])
    )
    effects = docs.sparkSession.createDataFrame(_effects(names))  # 2 ** 5 masks x 120 orders x 5 steps

    def total(weight: str, effect: str, name: str) -> Column:
        return F.sum(F.col(weight) * F.col(effect)).alias(name)

    return counts.join(F.broadcast(effects), "mask").groupBy("part", F.col("order").alias("filter_order"), "step").agg(
        total("n", "stays", "kept"), total("n", "removed", "removed"), total("n", "redundant", "redundant"),
        total("n", "alone", "unique_fails"), total("good", "removed", "good_lost"),
        total("toxic", "removed", "toxic_lost"), total("n", "turns", "shapley"),
    ).withColumn("step", F.col("step").cast("int"))
