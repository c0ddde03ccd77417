"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _rank(node: Column) -> Column:
    """A fixed pseudo-random order of nodes, so that chains of rising numbers shrink fast."""
    return F.struct(F.xxhash64(node).alias("rank"), node.alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest node reachable, the node itself included. In
    each round every node joins its first neighbour in a pseudo-random order,
    and links between nodes that joined the same one disappear; the rounds
    needed grow with the logarithm of the longest chain. A node with very many
    links is only ever aggregated or joined, never gathered. Repeated links,
    loops and links with a null end change nothing; a node seen only in loops
    is a component of its own. Each round is written to the shared folder.
    """
    links = links.select("a", "b").where("a is not null and b is not null").distinct()
    rounds: list[DataFrame] = []
    while True:
        ends = links.select("a", "b").union(links.select("b", "a"))
        joined = stored(
            ends.groupBy("a")
            .agg(F.min(_rank(F.col("b"))).alias("near"))
            .select(F.col("a").alias("node"), F.least(_rank(F.col("a")), "near").getField("node").alias("parent")),
            "parents",
        )
        rounds.append(joined)
        to_a = joined.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        to_b = joined.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        links = stored(
            links.join(to_a, "a").join(to_b, "b").where("pa != pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(),
            "links",
        )
        if links.isEmpty():
            break
    labels = rounds.pop()
    while rounds:
        later = labels.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        labels = rounds.pop().join(later, "parent", "left").select(
            "node", F.coalesce("top", "parent").alias("parent"))
    labels = stored(labels, "labels")
    least = labels.groupBy("parent").agg(F.min("node").alias("component"))
    return labels.join(least, "parent").select("node", "component")
