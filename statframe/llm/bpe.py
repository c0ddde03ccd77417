"""Byte-level BPE as a streaming transducer, and its inverse."""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from .arrow_rows import map_batches

# The split pattern of the byte-level tokenizer family: a merge never crosses these pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SEGMENT_CHARS = 1 << 16
REMEMBERED_PIECES = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files use for each byte, as letter -> byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    letters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """How many bytes before the end of the known input may still change.

    Unknown input can only reach back through a chain of merges of rising rank,
    each of which takes in the token left of the previous one's start. The
    longest such chain, in bytes, bounds the reach: a merge continues a chain if
    its right part begins with the left part of the chain's last merge.
    """
    reach: dict[bytes, int] = {}
    most = 0
    for left, right in merges:
        far = len(left) + max((reach.get(right[:k], 0) for k in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), far)
        most = max(most, far)
    return most


class Vocabulary(dict):
    """Token ids of pieces of text, worked out on first use and remembered.

    Reads a tokenizers JSON file's content. ``special`` maps the strings of added
    tokens, which are found in texts before anything else, to their ids.
    """

    def __init__(self, content: str):
        super().__init__()
        file = json.loads(content)
        letters = byte_letters()

        def to_bytes(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        ids = {to_bytes(t): i for t, i in file["model"]["vocab"].items() if t not in self.special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        merges = [(to_bytes(a), to_bytes(b)) for a, b in pairs]
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        # Two neighbouring ids -> the merge's rank and the id it makes, packed so that ranks compare first.
        self.rules = {ids[a] << 32 | ids[b]: rank << 32 | ids[a + b] for rank, (a, b) in enumerate(merges)}
        self.no_rule = len(merges) << 32
        self.lookahead = sufficient_lookahead(merges)
        self.bytes_of = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self._pieces = regex.compile(PIECES)
        self._cut = regex.compile(r"\S(?=\s)")
        self._marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = tuple(chain.from_iterable(self._stream(piece.encode())))
        if len(piece) <= 64:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def _merge(self, data: bytes) -> list[int]:
        """Apply the merges by rank, the leftmost first, until none fits."""
        ids = [self.byte_ids[b] for b in data]
        rule, none = self.rules.get, self.no_rule
        pairs = [rule(a << 32 | b, none) for a, b in zip(ids, ids[1:])]
        while pairs and (least := min(pairs)) != none:
            i = pairs.index(least)
            ids[i] = least & 0xFFFFFFFF
            del ids[i + 1], pairs[i]
            if i:
                pairs[i - 1] = rule(ids[i - 1] << 32 | ids[i], none)
            if i < len(pairs):
                pairs[i] = rule(ids[i] << 32 | ids[i + 1], none)
        return ids

    def _stream(self, data: bytes) -> Iterator[list[int]]:
        """Ids of one piece, emitted once no further input can change them.

        Only a window of twice the lookahead is merged at a time. Its tokens
        that end before the lookahead are final, and merging starts anew behind
        them, as no merge crosses a final boundary.
        """
        window, at = 2 * self.lookahead + 64, 0
        while at < len(data):
            tokens = self._merge(data[at : at + window])
            if at + window < len(data):
                stable, size = 0, 0
                while (more := size + len(self.bytes_of[tokens[stable]])) <= window - self.lookahead:
                    size, stable = more, stable + 1
                tokens = tokens[:stable]
                at += size
            else:
                at = len(data)
            yield tokens

    def _segments(self, text: str) -> Iterator[str]:
        """Cut long text where white space begins, which is always between two pieces."""
        at = 0
        while len(text) - at > SEGMENT_CHARS and (cut := self._cut.search(text, at + SEGMENT_CHARS)):
            yield text[at : cut.end()]
            at = cut.end()
        yield text[at:]

    def encode(self, text: str) -> Iterator[tuple[int, ...]]:
        """Token ids in order, a few at a time; memory does not grow with the text."""
        parts = self._marks.split(text) if any(s in text for s in self.special) else [text]
        for part in parts:
            if part in self.special:
                yield (self.special[part],)
            else:
                for segment in self._segments(part):
                    yield from map(self.__getitem__, self._pieces.findall(segment))

    def decode(self, ids: Iterable[int], step: int = 8192) -> Iterator[str]:
        """Text of token ids, as soon as its characters are complete.

        The state between steps is at most three bytes of an unfinished
        character. Bytes that are no UTF-8 give U+FFFD; unknown ids give nothing.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        ids = list(ids)
        for at in range(0, len(ids), step):
            yield state.decode(b"".join([self.bytes_of.get(i, b"") for i in ids[at : at + step]]))
        yield state.decode(b"", True)


def _shared(docs: DataFrame, tokenizer: str):
    """The vocabulary file's content for all executors, and a reader that builds it once per worker."""
    with open(tokenizer, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast({"file": file.read()})

    def vocabulary() -> Vocabulary:
        known = content.value  # the worker process keeps this dict between tasks
        if "built" not in known:
            known["built"] = Vocabulary(known["file"])
        return known["built"]

    return vocabulary


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """Replace the ``text`` column by ``tokens``, the ids that the tokenizer file gives it.

    Strings of added tokens count as those tokens wherever they stand in a text.
    Null and empty text give an empty list; all other columns stay, but for one
    that is already called ``tokens``.
    """
    vocabulary = _shared(docs, tokenizer or default_tokenizer())
    rest = [c for c in docs.columns if c not in (text, "tokens")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary()
        for batch in batches:
            for lo in range(0, batch.num_rows, 64):
                part = batch.slice(lo, 64)
                tokens = [list(chain.from_iterable(words.encode(t.as_py() or ""))) for t in part.column(text)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in rest), pa.array(tokens, pa.list_(pa.int32()))], names=[*rest, "tokens"])

    kept = [F.col(f"`{c}`") for c in rest]
    schema = StructType([*docs.select(*kept).schema, StructField("tokens", ArrayType(IntegerType()))])
    return map_batches(docs.select(*kept, F.col(f"`{text}`")), encode, schema)


def decode_documents(docs: DataFrame, tokenizer: str | None = None, tokens: str = "tokens") -> DataFrame:
    """Add ``decoded``, the text of the ids in ``tokens``, replacing a column of that name.

    A null list gives empty text, an empty table an empty result."""
    vocabulary = _shared(docs, tokenizer or default_tokenizer())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary()
        for batch in batches:
            ids = batch.column(tokens)
            texts = ["".join(words.decode(row.values.to_numpy(False).tolist() if row.is_valid else [])) for row in ids]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    docs = docs.drop("decoded")
    return map_batches(docs, decode, StructType([*docs.schema, StructField("decoded", StringType())]))
