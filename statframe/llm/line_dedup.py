"""Fuzzy deduplication of lines by MinHash, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .grouping import similar_groups, with_value
from .storage import stored

SHINGLE_CHARS = 10
CHAR_BYTES = 4
RUN = 3
SHORT = 24  # shingles up to which a line misses none of its like
FEW = 24  # shingles at word starts up to which signatures are drawn from all shingles
WORD = r"[^\x20\x09-\x0D]"
WORD_START = rf"(?s)(?=(.{{{SHINGLE_CHARS}}}))(?:{WORD}{{0,20}}+(?!{WORD})|{WORD})[\x20\x09-\x0D]*+"


def shingle_hashes(line: Column) -> Column:
    """The distinct ten-character shingles of a line as 64-bit hashes; a shorter
    line is its own only shingle."""
    size = SHINGLE_CHARS * CHAR_BYTES

    def hashes(wide: Column) -> Column:
        begins = F.sequence(F.lit(1), F.greatest(F.lit(1), F.octet_length(wide) - size + 1), F.lit(CHAR_BYTES))
        return F.transform(begins, lambda at: F.xxhash64(F.substring(wide, at, size)))

    return F.array_distinct(with_value(F.encode(line, "UTF-32"), hashes))


def word_start_hashes(line: Column) -> Column:
    """Hashes of the distinct shingles that begin with a word.

    Whether a shingle is among them depends on the text around it alone, so lines
    that share most shingles share most of these. Inside a run of over 20
    characters without a blank, as in scripts that set none, every place counts as
    a start up to the run's last 20 characters.
    """
    found = F.regexp_extract_all(line, F.lit(WORD_START), F.lit(1))
    return F.array_distinct(F.transform(found, lambda shingle: F.xxhash64(shingle)))


def band_keys(hashes: Column) -> Column:
    """Keys that similar lines share: in each sixteenth of the hash range, the
    least hash with the two that follow it.

    This is one-permutation MinHash in bands of three rows. Lines that share 75 %
    of their shingles agree on a band with a chance of 0.42, so a long line
    misses its like in all 16 bands less than twice in 10,000.
    """
    def part(order: Column, at: Column) -> Column:
        return F.shiftright(F.get(order, at), 60)  # null before the first hash

    def key(order: Column, at: Column) -> Column:
        return F.xxhash64(part(order, at), *[F.get(order, (at + k) % F.size(order)) for k in range(RUN)])

    def keys(order: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(order) - 1)
        begins = F.filter(places, lambda at: ~part(order, at).eqNullSafe(part(order, at - 1)))
        return F.transform(begins, lambda at: key(order, at))

    return with_value(hashes, keys)


def pair_keys(hashes: Column, percent: int) -> Column:
    """Keys of which similar lines always share one: all pairs of a line's least hashes.

    Of two sets that share ``percent`` (above 50) of their union, each lacks at
    most the rest of its own size in the other. So the two least hashes they share
    are among the least of each, as many as may be lacking and two more. A set of
    one hash is only like itself.
    """
    most = (F.floor(F.size(hashes) * (100 - percent) / 100) + 2).cast("int")
    return F.when(F.size(hashes) == 1, F.transform(hashes, lambda only: F.xxhash64(only))).otherwise(with_value(
        F.slice(hashes, 1, most), lambda least: F.flatten(F.transform(least, lambda a, i: F.transform(
            F.slice(least, i + 2, F.size(least)), lambda b: F.xxhash64(a, b))))))


def set_keys(hashes: Column, percent: int) -> Column:
    """Pair keys for sets of up to ``SHORT`` hashes and all that can be like them, band keys for larger ones."""
    none = F.array().cast("array<bigint>")
    return with_value(hashes, lambda order: F.concat(
        F.when(F.size(order) > SHORT, band_keys(order)).otherwise(none),
        F.when(F.size(order) <= SHORT * 100 // percent, pair_keys(order, percent)).otherwise(none)))


def line_keys(line: Column, percent: int) -> Column:
    """Keys that bring similar lines together.

    The signature of a line of many words is drawn from the shingles that begin
    with a word, a seventh of all in common prose. Lines with up to ``FEW`` of
    these, and all that can be like them, have keys from all their shingles.
    """
    none = F.array().cast("array<bigint>")
    return with_value(F.sort_array(word_start_hashes(line)), lambda starts: F.concat(
        F.when(F.size(starts) > FEW, band_keys(starts)).otherwise(none),
        F.when(F.size(starts) <= FEW * 100 // percent, set_keys(F.sort_array(shingle_hashes(line)), percent)).otherwise(none)))


def _lines(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    parts = F.posexplode(F.split(F.coalesce(F.col(text), F.lit("")), "\n"))
    return docs.select(F.col(id_col).alias("doc"), parts.alias("line_no", "line")).where(F.col("line").rlike(WORD))


def _likely_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs in ``wanted``, and about an eighth of the others.

    A bit for each of eight times as many slots as there are wanted keys says
    whether one falls there. The bits reach every task, so that a later join
    shuffles few rows in vain.
    """
    slot = F.pmod(F.col(key), F.lit(8 * max(1, wanted.count())))
    word, bit = F.floor(slot / 64).alias("word"), (slot % 64).cast("int")
    marks = wanted.select(word, F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("mark"))
    marks = marks.groupBy("word").agg(F.bit_or("mark").alias("marks"))
    return rows.withColumn("word", word).join(F.broadcast(marks), "word").where(F.getbit("marks", bit) == 1).drop("word", "marks")


def similar_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Every line with a word, of every document: ``line_no`` (from 0),
    ``n_chars``, ``group_doc`` and ``group_line`` (where the first line of its
    group stands) and ``kept``, true for that line alone.

    Equal lines, and lines linked by shingle sets that share at least ``percent``
    of their union, form a group; the line of the smallest id, and within it the
    topmost, stays. Signatures only propose pairs, whole sets confirm them. Null
    text has no lines. Rows alike in id and text tie, and one of their lines
    stays. An empty table gives an empty result.
    """
    keys = {"key_a": F.xxhash64("line"), "key_b": F.xxhash64(F.lit(1), "line")}
    lines = _lines(docs, id_col, text).select("*", *[c.alias(k) for k, c in keys.items()])
    rows = stored(lines.select(
        "doc", "line_no", F.monotonically_increasing_id().alias("row"), F.length("line").alias("n_chars"), *keys), "lines")
    first = F.min(F.struct(F.col("doc").isNull().alias("unknown"), "doc", "line_no", "row")).alias("first")
    nodes = stored(rows.groupBy(*keys).agg(F.min("row").alias("node"), first), "line-nodes")

    # Texts stay where they are read: only keys are shuffled, and later the few lines that share one.
    signed = lines.select(*keys, line_keys(F.col("line"), percent).alias("bands")).dropDuplicates(list(keys))
    met = signed.join(nodes.select("node", *keys), list(keys)).select("node", F.explode("bands").alias("bucket"))
    n_met = F.count(F.lit(1)).over(Window.partitionBy("bucket"))
    met = stored(met.withColumn("n_met", n_met).where("n_met > 1").select("node", "bucket"), "line-keys")

    def texts_of(wanted: DataFrame) -> DataFrame:
        named = stored(nodes.join(wanted, "node").select("node", *keys), "wanted")
        texts = _likely_in(lines.select("line", *keys), named, "key_a").groupBy(*keys).agg(F.any_value("line").alias("shingles"))
        return texts.join(named, list(keys)).select("node", "shingles")

    groups = similar_groups(met, texts_of, percent, shingle_hashes)
    grouped = stored(groups.join(nodes.select("node", "first"), "node"), "grouped")
    least = grouped.groupBy("component").agg(F.min("first").alias("least"))
    named = nodes.join(grouped.join(least, "component").select("node", "least"), "node", "left").select(
        *keys, F.coalesce("least", "first").alias("first"))
    return rows.join(named, list(keys)).select(
        F.col("doc").alias(id_col), "line_no", "n_chars", F.col("first.doc").alias("group_doc"),
        F.col("first.line_no").alias("group_line"), (F.col("row") == F.col("first.row")).alias("kept"))
