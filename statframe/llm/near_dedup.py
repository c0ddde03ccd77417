"""Near-duplicate groups by SuperMinHash signatures, banding and exact checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .exact_dedup import TEXT_KEY, text_key
from .grouping import similar_groups
from .shingles import mix, shingle_sets
from .storage import stored
from .superminhash import band_keys, signatures

SLOTS, BAND_ROWS = 128, 4
BATCH_TEXTS = 256


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for lo in range(0, batch.num_rows, BATCH_TEXTS):
            part = batch.slice(lo, BATCH_TEXTS)
            yield part, *shingle_sets(part.column("text"))


def _set_keys(elements: np.ndarray, at: np.ndarray) -> list[pa.Array]:
    """Two 64-bit sums that name a set: equal for equal sets."""
    total = [np.concatenate([[np.uint64(0)], np.cumsum(mix(elements + np.uint64(k)), dtype=np.uint64)]) for k in (1, 2)]
    return [pa.array((t[at[1:]] - t[at[:-1]]).view(np.int64)) for t in total]


def _lists(values: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values.view(np.int64)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, elements, at in _pieces(batches):
        keys = band_keys(signatures(elements, at, SLOTS), BAND_ROWS)
        bands = np.arange(len(at)) * keys.shape[1]
        yield pa.RecordBatch.from_arrays(
            [*part.drop_columns(["text"]).columns, pa.array(np.diff(at)), *_set_keys(elements, at),
             _lists(keys.reshape(-1), bands)],
            names=["row", "doc", *TEXT_KEY, "n_shingles", "set_a", "set_b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, elements, at in _pieces(batches):
        yield pa.RecordBatch.from_arrays([*_set_keys(elements, at), _lists(elements, at)],
                                         names=["set_a", "set_b", "shingles"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by at least
    ``percent`` of their union; one row per document with ``n_shingles``,
    ``component_id`` (the smallest id reachable over such links), ``kept`` (true for
    one document of each group, which has that id) and the text's digest.

    Documents with the same shingle set are one node of the link graph. Nodes
    meet in the buckets of 32 bands of four signature slots; two sets that
    overlap by 75 % miss each other in all bands about 5 times in a million.
    ``similar_groups`` confirms links on whole shingle sets, never on signatures.

    A null, empty or blank text has no shingles and is linked with nothing. A
    null id never names a component that has another id. An empty table gives an
    empty result.
    """
    whole = docs.select(F.col(id_col).alias("doc"), F.col(text).alias("text"))
    keyed = whole.select(F.monotonically_increasing_id().alias("row"), "doc",
                         *[c.alias(k) for k, c in text_key("text").items()], "text")
    kind = whole.schema["doc"].dataType.simpleString()
    rows = stored(
        keyed.mapInArrow(_sketch, f"row long, doc {kind}, text_sha256 string, n_bytes long, n_shingles long, "
                                  "set_a long, set_b long, bands array<long>"), "signatures")
    same = ["set_a", "set_b"]
    nodes = stored(
        rows.where("n_shingles > 0").groupBy(*same)
        .agg(F.min("row").alias("node"), F.min(F.struct(F.col("doc").isNull().alias("unknown"), "doc", "row")).alias("first")), "sets")
    met = stored(
        rows.join(nodes, [rows.row == nodes.node]).select("node", F.explode("bands").alias("bucket")), "buckets")

    def sets_of(wanted: DataFrame) -> DataFrame:
        own = wanted.join(nodes, "node").select("node", *same)
        owners = rows.join(own, [rows.row == own.node], "left_semi").select(F.col("doc").alias("owner"))
        sets = (
            whole.join(owners, whole.doc.eqNullSafe(owners.owner), "left_semi").select("text")
            .mapInArrow(_sets, "set_a long, set_b long, shingles array<long>")
        )
        return sets.join(own, same).select("node", "shingles")

    groups = similar_groups(met, sets_of, percent)
    joined = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = joined.groupBy("component").agg(F.min("first").alias("first"))
    named = joined.drop("first").join(least, "component").select(*same, "first")
    found = rows.where("n_shingles > 0").join(named, same)
    alone = rows.where("n_shingles = 0").withColumn("first", F.struct(F.lit(False).alias("unknown"), "doc", "row"))
    return found.select(*alone.columns).union(alone).select(
        F.col("doc").alias(id_col), "n_shingles", F.col("first.doc").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"), *TEXT_KEY)
