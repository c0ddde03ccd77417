"""Mixing sources to target weights with a cap on repetition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statframe.functions.columns import join_on_keys

from .row_numbers import numbered
from .storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SLICE_ROWS = 10_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float
) -> DataFrame:
    """Per source its ``source_size``, ``weight`` and ``target``.

    Sources sorted by code point, null last, take the ``weights`` in turn.
    Together they are to give ``share`` times all sizes, split by weight. A
    source whose part exceeds ``max_epochs`` times its size stops there, and the
    rest is split by weight among the others, until no source is above. If all
    stop, the mix is smaller than asked.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = numbered(totals.withColumn("last", F.col("source").isNull()), ["last", "source"], "place").drop("last")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = stored(ranked.select("source", "source_size", weight.alias("weight"),
                                  (F.col("source_size") * F.lit(float(max_epochs))).alias("most")), "sources")
    wanted = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0  # what a weight of one receives
    while True:
        stopped = F.col("most") <= F.col("weight") * F.lit(level)
        fixed, open_weight, n = ranked.agg(
            F.sum(F.when(stopped, F.col("most"))), F.sum(F.when(~stopped, F.col("weight"))),
            F.count_if(stopped)).first()
        if not open_weight:
            break
        level = max(level, (wanted - (fixed or 0.0)) / open_weight)
        if ranked.where(F.col("most") <= F.col("weight") * F.lit(level)).count() == n:
            break
    return ranked.select("source", "source_size", "weight",
                         F.least("most", F.col("weight") * F.lit(level)).alias("target"))


def mixture(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0,
    seed: int = 17, id_col: str = "doc_id", source: str = "source", text: str = "text",
) -> DataFrame:
    """How often each document enters the mix: the document as the struct ``row``
    with ``size`` (words), ``source_size``, ``target`` and ``copies``.

    A source that is to give 1.4 times its words has every document once and, by
    a seeded draw of whole documents, about 0.4 of its words once more. The
    draw takes documents in the order of a hash of seed, id and size, up to the
    document that brings the source nearest to its target, so a rerun takes the
    same ones and each target is met to within half a document. Documents that
    share one hash enter together.

    Null text has size 0, null is a source of its own, and a source without
    words has target 0 and enters once. An empty table gives an empty result.
    """
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"),
        F.col(source).alias("source"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("dice", F.xxhash64(F.lit(seed), "id", "size"))
    sizes = stored(sized.select("source", "size", "dice"), "sizes")
    targets = source_targets(sizes, weights, share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    targets = stored(targets.withColumn("whole", whole.cast("int")).withColumn(
        "part", F.col("target") - F.col("whole") * F.col("source_size")), "targets")

    # Where the draw of each source ends: the slice of hashes, then the hash within it.
    slices = 1 + sizes.count() // SLICE_ROWS
    slice_of = F.pmod(F.shiftrightunsigned("dice", 1), F.lit(slices))
    sliced = sizes.withColumn("slice", slice_of)
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("slice"))
    ends = (
        sliced.groupBy("source", "slice").agg(F.sum("size").alias("size"))
        .withColumn("before", so_far - F.col("size"))
    )
    ends = join_on_keys(ends, targets.select("source", "part"), ["source"]).where(
        "part > 0 and before < part and before + size >= part").select("source", "slice", "before", "part")
    taken = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("dice"))
    drawn = (
        join_on_keys(sliced, ends, ["source", "slice"]).withColumn("taken", taken)
        .groupBy("source").agg(F.max("slice").alias("end_slice"),
                               F.max(F.when(F.col("taken") - F.col("size") / 2 <= F.col("part"), F.col("dice"))).alias("end_dice"))
    )
    plan = stored(join_on_keys(targets, drawn, ["source"], "left").select(
        F.col("source").alias("__source"), "source_size", "target", "whole", "end_slice", "end_dice"), "plan")

    again = (F.col("slice") < F.col("end_slice")) | (
        (F.col("slice") == F.col("end_slice")) & (F.col("dice") <= F.col("end_dice")))
    mixed = sized.withColumn("slice", slice_of)
    return mixed.join(plan, mixed.source.eqNullSafe(plan["__source"])).select(
        "row", "size", "source_size", "target",
        (F.col("whole") + F.coalesce(again, F.lit(False)).cast("int")).alias("copies"))


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: the rows of ``docs`` with their columns unchanged, each as
    often as ``mixture`` says, some not at all."""
    copy = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    return mixture(docs, **how).where("copies > 0").select("row", copy).select("row.*")
