"""Language of whole texts and of their parts, learnt from labelled documents."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# First code point of each range of letters and the script they belong to.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"),
    (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"), (0x0D80, "sinhala"),
    (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "burmese"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1780, "khmer"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "latin"), (0x3040, "kana"), (0x3100, "hangul"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"),
    (0xFF00, "latin"), (0x10000, "other"), (0x20000, "han"),
]
NAMES = sorted({name for _, name in SCRIPTS})
TABLE = 1 << 16  # slots for letter triples, and as many for whole words
FEATURES = 2 * TABLE + len(NAMES)
SWITCH = 12.0  # log-likelihood that a change of language within a text must make up for
NATIVE = 0.01  # a language uses a script if so much of its text is in it
FOREIGN = 50.0
UNKNOWN = "und"
PIECE_TEXTS = 512


def _letters() -> np.ndarray:
    """For every code point: 0 if it is no letter, else 1 plus its script's place in ``NAMES``."""
    starts = np.array([s for s, _ in SCRIPTS])
    script = np.array([NAMES.index(n) + 1 for _, n in SCRIPTS], np.uint8)
    letter = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
    return np.where(letter, script[np.searchsorted(starts, np.arange(sys.maxunicode + 1), "right") - 1], 0).astype(np.uint8)


def _features(texts: list[str | None], letters: np.ndarray) -> tuple[np.ndarray, ...]:
    """For all runs of letters: the slots of their letter triples, where each run
    begins in these, the run's own slot, its script, and where each text's runs begin."""
    codes = np.frombuffer("\n".join(["", *[t or "" for t in texts], ""]).lower().encode("utf-32-le"), np.uint32)
    script = letters[codes]
    # Texts lie between line breaks; their lengths after lower-casing give the borders.
    ends = np.cumsum([1, *[len((t or "").lower()) + 1 for t in texts]])
    inside = script > 0
    code = np.where(inside, codes, 0).astype(np.uint64)
    triple = code[1:-1] * np.uint64(0x9E3779B97F4A7C15)
    triple += code[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + code[2:] * np.uint64(0x165667B19E3779F9)
    triple ^= triple >> np.uint64(29)
    at = np.flatnonzero(inside)
    triple = triple[at - 1] * np.uint64(0xBF58476D1CE4E5B9)
    first = np.flatnonzero(~inside[at - 1])
    word = np.add.reduceat(triple, first) if len(first) else triple
    word = (word ^ (word >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return ((triple >> np.uint64(48)).astype(np.int64), first, (word >> np.uint64(48)).astype(np.int64) + TABLE,
            script[at[first]].astype(np.int64) - 1, np.searchsorted(at[first], ends))


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict:
    """Count letter triples, words and scripts of all labelled documents, per language.

    Rows with null text or language teach nothing. The counts are summed per
    task before they are shuffled; the model has a fixed size per language. An empty
    table gives a model without languages.
    """
    letters = docs.sparkSession.sparkContext.broadcast(_letters())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for name in set(names):
                own = batch.column("text").filter(pa.array(names == name)).to_pylist()
                total = sums.setdefault(name, np.zeros(FEATURES, np.int64))
                for lo in range(0, len(own), PIECE_TEXTS):
                    triples, _, words, scripts, _ = _features(own[lo : lo + PIECE_TEXTS], letters.value)
                    total += np.bincount(np.concatenate([triples, words, scripts + 2 * TABLE]), minlength=FEATURES)
        for name, total in sums.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen)), pa.array(seen), pa.array(total[seen])], names=["lang", "feature", "n"])

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = labelled.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(
        F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((FEATURES, len(names)))
    place = {name: i for i, name in enumerate(names)}
    table[counts["feature"].to_numpy(), [place[x] for x in counts["lang"].to_pylist()]] = counts["n"].to_numpy()
    triples, words, scripts = np.split(table, [TABLE, 2 * TABLE])
    rates = [np.log((part + 0.5) / (part.sum(0) + 0.5 * TABLE)) for part in (triples, words)]
    native = scripts >= NATIVE * np.maximum(1, scripts.sum(0))
    native |= ~native.any(axis=1, keepdims=True)  # a script that no language uses rules out none
    return {"names": names, "rates": np.concatenate(rates).astype(np.float32), "foreign": np.where(native, 0, -FOREIGN)}


def best_path(scores: np.ndarray, at: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Viterbi labels of many sequences at once: of all ways to label the rows of
    each sequence, the one with the highest sum of scores less ``switch`` per change."""
    lengths = np.diff(at)
    order = np.argsort(-lengths, kind="stable")
    start, lengths = at[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    came = np.zeros(scores.shape, bool)
    best = np.zeros(len(scores), np.int64)
    total = np.zeros((len(order), scores.shape[1]))
    for step, n in enumerate(active):
        rows = start[:n] + step
        now = total[:n]
        if step:
            top = now.argmax(axis=1)
            change = now[np.arange(n), top][:, None] - switch
            best[rows], came[rows] = top, change > now
            np.maximum(now, change, out=now)
        now += scores[rows]
    labels = np.zeros(len(scores), np.int64)
    label = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        rows = start[:n] + step
        labels[rows] = label[:n]
        if step:
            label[:n] = np.where(came[rows, label[:n]], best[rows], label[:n])
    return labels


def identified(docs: DataFrame, model: dict, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The id of every document with ``lang_pred``, ``score`` and ``spans``.

    Each run of letters scores every language that uses its script; the best
    path through a text changes language only where that pays. ``spans`` lists
    the stretches of one language with their number of words, ``lang_pred`` is
    the language with most letters (first by name on a tie) and ``score`` its
    share of them. Null text, text without letters, and any text if nothing was
    learnt, give "und" and 0. An empty table gives an empty result.
    """
    letters = docs.sparkSession.sparkContext.broadcast(_letters())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rates, foreign = (shared.value[k] for k in ("names", "rates", "foreign"))
        kinds = pa.array([*names, UNKNOWN])
        for batch in batches:
            for lo in range(0, batch.num_rows, PIECE_TEXTS):
                part = batch.slice(lo, PIECE_TEXTS)
                triples, first, words, scripts, at = _features(part.column("text").to_pylist(), letters.value)
                n = part.num_rows
                if not names or not len(words):
                    spans = pa.ListArray.from_arrays(np.zeros(n + 1, np.int32), pa.array([], SPAN))
                    yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([UNKNOWN] * n), pa.array([0.0] * n), spans],
                                                     names=["id", "lang_pred", "score", "spans"])
                    continue
                scores = np.add.reduceat(rates[triples], first) + rates[words] + foreign[scripts]
                labels = best_path(scores, at)
                owner = np.repeat(np.arange(n), np.diff(at))
                size = np.diff(np.append(first, len(triples)))
                share = np.bincount(owner * len(names) + labels, size, n * len(names)).reshape(n, -1)
                whole = share.sum(axis=1)
                chosen = np.where(whole > 0, share.argmax(axis=1), len(names))
                new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (labels[1:] != labels[:-1])))
                spans = pa.StructArray.from_arrays(
                    [kinds.take(pa.array(labels[new])), pa.array(np.diff(np.append(new, len(labels))).astype(np.int32))],
                    fields=list(SPAN))
                spans = pa.ListArray.from_arrays(np.searchsorted(new, at).astype(np.int32), spans)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), kinds.take(pa.array(chosen)), pa.array(share.max(axis=1) / np.maximum(1, whole)), spans],
                    names=["id", "lang_pred", "score", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        label, f"id {kind}, lang_pred string, score double, spans array<struct<lang: string, n_words: int>>",
    ).withColumnRenamed("id", id_col)


SPAN = pa.struct([("lang", pa.string()), ("n_words", pa.int32())])
