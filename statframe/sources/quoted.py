"""Records of comma-separated text whose quoted fields may hold line breaks, read
by many tasks per file.

A task that begins in the middle of a file can't tell from its own text whether
it begins inside a quoted field. So every split of a file is read twice: first to
find out how it changes that state, for both states it could begin in; then,
knowing from the splits before it which one holds, to join lines into records.
A record that runs on over a split's end leaves it in pieces, which are put
together at the end; there are at most a few of them per split.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Whole fields from the start of a line: quoted (with doubled quotes inside), plain or empty.
_FIELDS = re.compile(r'(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|)(?:,|\Z))*')
# The rest of a field that began on an earlier line, with its comma.
_REST = re.compile(r'(?:[^"]++|"")*+"[^,]*+,?')


def ends_quoted(line: str, quoted: bool) -> bool:
    """Whether a quoted field is open at the end of ``line``, given whether one was at its start."""
    at = 0
    if quoted:
        rest = _REST.match(line)
        if rest is None:
            return True
        at = rest.end()
    return _FIELDS.match(line, at).end() < len(line)


def _splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """The lines of each split in turn (a task may read several), piece by piece."""
    for batch in batches:
        ends = pc.run_end_encode(batch.column("start")).run_ends.to_pylist()
        lo = 0
        paths = batch.column("path")
        for hi in ends:
            while lo < hi:  # two files may begin at the same place
                own = paths[lo].as_py()
                n = hi - lo if paths[hi - 1].as_py() == own else pc.index(pc.not_equal(paths.slice(lo, hi - lo), own), True).as_py()
                yield (own, batch.column("start")[lo].as_py()), batch.slice(lo, n)
                lo += n


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: the state at its end if it begins outside, and if it begins inside a quoted field."""

    def out(split: tuple[str, int], states: list[bool]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"path": [split[0]], "start": [split[1]], "from_plain": [states[0]], "from_quoted": [states[1]]})

    current, states = None, [False, True]
    for split, part in _splits(batches):
        if split != current:
            if current is not None:
                yield out(current, states)
            current, states = split, [False, True]
        lines = part.column("line")
        for line in lines.filter(pc.match_substring(lines, '"')).to_pylist():
            states = [ends_quoted(line, state) for state in states]
    if current is not None:
        yield out(current, states)


_PIECE = "path string, start long, nth long, text string, first boolean, piece boolean, opens boolean"


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each split's lines into records. ``piece`` marks those that begin before
    or end after the split, ``opens`` those of them that begin a record."""
    current, quoted, seen, held, entered = None, False, 0, [], False

    def out(texts: list[str] | pa.Array, piece: bool = False, opens: bool = False) -> pa.RecordBatch:
        n = len(texts)
        nth = pa.array(range(seen, seen + n), pa.int64())
        first = [current[1] == 0 and seen == 0 and i == 0 and not (piece and not opens) for i in range(min(n, 1))] + [False] * (n - 1)
        return pa.RecordBatch.from_arrays(
            [pa.array([current[0]] * n, pa.string()), pa.array([current[1]] * n, pa.int64()), nth, pa.array(texts, pa.string()),
             pa.array(first, pa.bool_()), pa.array([piece] * n), pa.array([opens] * n)],
            names=["path", "start", "nth", "text", "first", "piece", "opens"])

    for split, part in _splits(batches):
        if split != current:
            if held:
                yield out(["\n".join(held)], True, not entered)
            current, seen, held = split, 0, []
            quoted = entered = part.column("quoted")[0].as_py()
        lines = part.column("line")
        if not quoted and not pc.any(pc.match_substring(lines, '"')).as_py():
            whole = lines.filter(pc.not_equal(lines, ""))
        else:
            whole = []
            for line in lines.to_pylist():
                held.append(line)
                quoted = ends_quoted(line, quoted) if '"' in line else quoted
                if quoted:
                    continue
                text, held = "\n".join(held), []
                if entered:  # the end of a record of an earlier split
                    yield out([text], True)
                    seen, entered = seen + 1, False
                elif text.strip("\r"):
                    whole.append(text)
        if len(whole):
            yield out(whole)
            seen += len(whole)
    if held:
        yield out(["\n".join(held)], True, not entered)


def delimited_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(text, first): every record of the files, and whether it is its file's first.

    Lines end with a line feed, with or without a carriage return before it. Blank
    lines outside quotes are skipped. A quoted field that is never closed runs to
    the end of its file.
    """
    lines = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))
    changes = lines.mapInArrow(_changes, "path string, start long, from_plain boolean, from_quoted boolean")
    # A split ends inside quotes either whatever came before it, or if those since the
    # last split of that kind turned the state over an odd number of times.
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    turns = F.sum((F.col("from_plain") & ~F.col("from_quoted")).cast("int"))
    fixed = F.when(F.col("from_plain") == F.col("from_quoted"), F.col("from_plain").cast("int") + F.col("__turned"))
    states = (
        changes.withColumn("__turned", turns.over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("__fixed", fixed)
        .select("path", "start", ((
            F.coalesce(F.last("__fixed", ignorenulls=True).over(before), F.lit(0)) + F.coalesce(F.max("__turned").over(before), F.lit(0))
        ) % 2 == 1).alias("quoted"))
    )
    # One row per split that begins inside quotes; a split is tens of megabytes of text.
    inside = F.broadcast(states.where("quoted"))
    rows = lines.join(inside, ["path", "start"], "left").select(
        "path", "start", "line", F.coalesce("quoted", F.lit(False)).alias("quoted")).mapInArrow(_records, _PIECE)
    pieces = rows.where("piece").withColumn(
        "__record", F.sum(F.col("opens").cast("int")).over(Window.partitionBy("path").orderBy("start", "nth")))
    parts = F.array_sort(F.collect_list(F.struct("start", "nth", "text")))
    joined = pieces.groupBy("path", "__record").agg(
        F.array_join(F.transform(parts, lambda p: p.text), "\n").alias("text"), F.max("first").alias("first"))
    return rows.where("not piece").select("text", "first").union(joined.select("text", "first")).select(
        F.regexp_replace("text", r"\r\z", "").alias("text"), "first")
