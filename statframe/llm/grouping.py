"""Groups of similar sets from candidate buckets, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored

BLOCK_NODES = 256


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets share at least ``percent`` of their union.

    The intersection, by far the costliest part, is named once: a join condition
    computes it again for every mention.
    """
    na, nb = F.size(a), F.size(b)
    fits = 100 * F.least(na, nb) >= percent * F.greatest(na, nb)
    both = F.size(F.array_intersect(a, b))
    return fits & ((100 + percent) * both >= percent * (na + nb))


def similar_groups(met: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int,
                   as_set: Callable[[Column], Column] | None = None) -> DataFrame:
    """(node, component) for all nodes linked by sets that share at least
    ``percent`` of their union.

    ``met`` lists the buckets (``bucket``, ``node``) that bring candidates
    together, and ``sets_of`` fetches the sets (``node``, ``shingles``) of the
    nodes that share a bucket. Where a set is much larger than what it is made
    from, ``shingles`` holds the latter, and ``as_set`` turns it into the set at the
    comparison. In a bucket, every node is checked against the one
    that meets most others. Nodes that remain apart are then checked against all
    others in their bucket inside the join, so only true links leave it. Of all buckets
    that two nodes share, the least one compares them. Buckets of many nodes are cut
    into blocks, and every pair of blocks may go to a task of its own.
    """
    counts = met.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(met.join(counts, "bucket"), "shared")

    degree = shared.groupBy("node").agg(F.sum("n").alias("degree"))
    hubs = (
        shared.join(degree, "node").groupBy("bucket")
        .agg(F.max(F.struct("degree", -F.col("node"))).alias("hub"))
        .select("bucket", (-F.col("hub.col2")).alias("hub"))
    )
    spokes = shared.join(hubs, "bucket").where("node != hub").select("node", "hub").distinct()

    sets = stored(sets_of(degree.select("node")), "shingles")
    hub_sets = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles"))
    alike = similar(F.col("shingles"), F.col("hub_shingles"), percent) if as_set is None else with_value(
        as_set(F.col("shingles")), lambda a: with_value(as_set(F.col("hub_shingles")), lambda b: similar(a, b, percent)))
    links = stored(
        spokes.join(sets, "node").join(hub_sets, "hub").where(alike)
        .select(F.col("node").alias("a"), F.col("hub").alias("b")), "links")
    groups = connected_components(links)

    size = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n_alike"))
    placed = stored(
        shared.where("n > 2").join(groups.join(size, "component"), "node", "left")
        .select("bucket", "node", F.coalesce("component", "node").alias("component"), "n_alike"), "placed")
    mixed = (
        placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                     F.max(F.struct(F.coalesce("n_alike", F.lit(1)), "component")).alias("main"),
                                     F.ceil(F.count(F.lit(1)) / BLOCK_NODES).alias("blocks"))
        .where("least != most").select("bucket", F.col("main.component").alias("main"), "blocks")
    )
    apart = placed.join(mixed, "bucket")
    buckets = apart.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))
    apart = apart.join(buckets, "node").join(sets, "node")
    own, each = F.pmod(F.xxhash64("node"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    few = apart.where("component != main").withColumns({"block_2": own, "block": each}).select(
        "bucket", "block", "block_2", *[F.col(c).alias(f"{c}_2") for c in ("node", "component", "buckets", "shingles")])
    apart = apart.withColumns({"block": own, "block_2": each})
    once = ((F.col("component") == F.col("main")) | (F.col("node") < F.col("node_2"))) & (
        F.col("bucket") == F.array_min(F.array_intersect("buckets", "buckets_2")))
    meet = ["bucket", "block", "block_2"]
    if as_set is not None:  # sets are made where they meet, so that only their short form is shuffled
        apart = apart.repartition(*meet).withColumn("shingles", as_set(F.col("shingles")))
        few = few.repartition(*meet).withColumn("shingles_2", as_set(F.col("shingles_2")))
    more = (
        apart.join(few, meet)
        .where((F.col("component") != F.col("component_2")) & once
               & similar(F.col("shingles"), F.col("shingles_2"), percent))
        .select(F.col("node").alias("a"), F.col("node_2").alias("b"))
    )
    more = stored(more, "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    return groups
