"""Shuffled shards by a keyed permutation of global row numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .exact_dedup import text_key
from .row_numbers import numbered
from .shingles import mix

ROUNDS = 6


def _feistel(numbers: np.ndarray, half: int, seed: int, backwards: bool) -> np.ndarray:
    """One pass of the Feistel network over numbers of ``2 * half`` bits."""
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    left, right = numbers >> shift, numbers & mask
    for turn in reversed(range(ROUNDS)) if backwards else range(ROUNDS):
        key = np.uint64((seed * ROUNDS + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        if backwards:
            left, right = right ^ (mix(left + key) & mask), left
        else:
            left, right = right, left ^ (mix(right + key) & mask)
    return left << shift | right


def permuted(numbers: np.ndarray, n: int, seed: int, backwards: bool = False) -> np.ndarray:
    """Where a seeded permutation of 0..n-1 sends the numbers, or with
    ``backwards`` where they come from.

    The network permutes the next larger power of four; numbers that land at
    ``n`` or above walk on along their cycle until they are below.
    """
    half = max(1, (int(n - 1).bit_length() + 1) // 2)
    out = np.asarray(numbers).astype(np.uint64)
    going = np.arange(len(out))
    while len(going):
        out[going] = _feistel(out[going], half, seed, backwards)
        going = going[out[going] >= np.uint64(n)]
    return out.astype(np.int64)


def shard_and_slot(row_numbers: np.ndarray, n: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each global row number and its place there, without any table."""
    place = permuted(row_numbers, n, seed)
    return place % shards, place // shards


def row_number_at(shard: int, slot: int, n: int, shards: int, seed: int) -> int:
    """Which global row lies at a place of a shard: the inverse of ``shard_and_slot``."""
    return int(permuted(np.array([slot * shards + shard]), n, seed, backwards=True)[0])


def sharded(docs: DataFrame, shards: int, seed: int = 17, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """A shuffled place for every document: ``shard`` (0 to shards - 1), ``slot``
    (from 0 without gaps) and ``row_number``, with its id, the text's size in
    bytes and its CRC-32.

    Rows are numbered by id and a permutation deals the numbers out, so shard
    sizes differ by one row at most, equal tables give equal shards, and any
    place can be computed from the row number alone. Rows with one id are
    ordered by size and CRC; rows alike in these too are interchangeable. Null
    ids come first, null text has size 0. An empty table gives an empty result.
    """
    sizes = docs.select(F.col(id_col).alias(id_col), text_key(text)["n_bytes"].alias("n_bytes"),
                        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
                        F.monotonically_increasing_id().alias("__tie"))
    rows = numbered(sizes, [id_col, "n_bytes", "text_crc32", "__tie"]).drop("__tie")
    n = rows.count()

    @F.pandas_udf("struct<shard int, slot long>")
    def place(numbers: pd.Series) -> pd.DataFrame:
        shard, slot = shard_and_slot(numbers.to_numpy(), n, shards, seed)
        return pd.DataFrame({"shard": shard.astype(np.int32), "slot": slot})

    return rows.withColumn("place", place("row_number")).select(*rows.columns, "place.shard", "place.slot")
