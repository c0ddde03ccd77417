"""Exact deduplication by a tree merge of digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

# What must agree for two texts to count as equal: the digest, and as a check the size.
TEXT_KEY = ["text_sha256", "n_bytes"]


def text_key(text: str = "text") -> dict:
    """The columns of ``TEXT_KEY`` for a text column; null reads as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return {"text_sha256": F.sha2(whole, 256), "n_bytes": F.octet_length(whole).cast("long")}


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", keep: str = "smallest", fan_in: int = 16
) -> DataFrame:
    """Group equal texts; one row per document with ``keep_id`` (the id that stays),
    ``group_size``, ``kept`` and the text's digest.

    Each task first turns its documents into a run: one entry per digest with
    its count and the id to keep. Runs then merge ``fan_in`` at a time, round
    by round, until one is left, which is spread over all tasks by digest; every
    merge keeps the best id so far. The answers travel back down the same tree,
    so a text that a third of all rows share never meets them in one task.

    ``keep`` is "smallest" or "largest" id. Null text equals empty text. A null
    id stays only if no other id has the text; of rows alike in id and text
    exactly one is kept. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is smallest or largest")
    best = F.min if keep == "smallest" else F.max
    known = F.col("doc").isNull() if keep == "smallest" else F.col("doc").isNotNull()
    rows = stored(
        docs.select(F.col(id_col).alias("doc"), F.monotonically_increasing_id().alias("row"),
                    F.spark_partition_id().alias("run"), *[c.alias(k) for k, c in text_key(text).items()]),
        "digests",
    )
    runs = rows.select("run", *TEXT_KEY, F.struct(known.alias("known"), "doc", "row").alias("best"),
                       F.lit(1).cast("long").alias("size"))
    runs = runs.groupBy("run", *TEXT_KEY).agg(best("best").alias("best"), F.sum("size").alias("size"))
    last = rows.agg(F.max("run")).first()[0] or 0
    levels = [stored(runs.sortWithinPartitions("run", *TEXT_KEY), "run")]
    while last:
        last //= fan_in
        merged = (
            levels[-1].withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy("run", *TEXT_KEY).agg(best("best").alias("best"), F.sum("size").alias("size"))
        )
        levels.append(stored(merged.sortWithinPartitions("run", *TEXT_KEY), "run"))
    answer = levels.pop()
    while levels:
        below = levels.pop().select(F.col("run").alias("part"), F.floor(F.col("run") / fan_in).cast("int").alias("run"),
                                    *TEXT_KEY)
        answer = below.join(answer, ["run", *TEXT_KEY]).drop("run").withColumnRenamed("part", "run")
    return rows.join(answer, ["run", *TEXT_KEY]).select(
        F.col("doc").alias(id_col), F.col("best.doc").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), *TEXT_KEY)


def keep_documents(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id and text digest ``kept`` lists, all columns
    unchanged; of rows alike in both only one stays."""
    key = ["id", *TEXT_KEY]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"),
                       *[c.alias(k) for k, c in text_key(text).items()])
    right = kept.select(*[F.col(c).alias(f"{k}_kept") for k, c in zip(key, (id_col, *TEXT_KEY))])
    same = [rows[k].eqNullSafe(right[f"{k}_kept"]) for k in key]
    nth = F.row_number().over(Window.partitionBy(*key).orderBy("id"))
    return rows.join(right, same, "left_semi").withColumn("nth", nth).where("nth = 1").select("row.*")
