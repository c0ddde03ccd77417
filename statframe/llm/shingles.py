"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of characters other than space and the control characters
9 to 13, unless other bytes are named as blank; A-Z are read as a-z. All hashes
are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 21
_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection, so different inputs stay different)."""
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and ends
    (null reads as empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), at


def _pieces(data: np.ndarray, ends: np.ndarray, lo: int, hi: int, is_blank: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into pieces of bounded size, only between texts or at blanks."""
    while lo < hi:
        cut, size = hi, PIECE_BYTES
        while lo + size < hi:
            between = ends[np.searchsorted(ends, lo + size, "right") - 1]
            blank = np.flatnonzero(is_blank[data[lo : lo + size]])
            cut = max(int(between), lo + int(blank[-1]) + 1 if len(blank) else lo)
            if cut > lo:
                break
            cut, size = hi, 2 * size
        yield lo, cut
        lo = cut


def word_hashes(texts: pa.Array, is_blank: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word
    (one more entry than texts). ``is_blank`` says for every byte value
    whether it separates words."""
    data, at = text_bytes(texts)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lo, hi in _pieces(data, at, int(at[0]), int(at[-1]), is_blank):
        part = data[lo:hi]
        blank = is_blank[part]
        first = np.ones(len(part), bool)
        first[1:] = blank[:-1]
        inner = at[np.searchsorted(at, lo) : np.searchsorted(at, hi)] - lo
        first[inner] = True
        first &= ~blank
        begin = np.flatnonzero(first)
        if not len(begin):
            continue
        part, blank = part[begin[0] :], blank[begin[0] :]
        lengths = np.diff(np.append(begin, hi - lo))
        place = np.arange(len(part), dtype=np.uint64) - np.repeat((begin - begin[0]).astype(np.uint64), lengths)
        value = (_LOWER[part] + (place << np.uint64(8)) + np.uint64(1)) * _M1
        value = (value ^ (value >> np.uint64(32))) * _M2
        value ^= value >> np.uint64(29)
        value[blank] = 0
        hashes.append(mix(np.add.reduceat(value, begin - begin[0])))
        starts.append(begin + lo)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), at)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``width``-word shingles of every text, sorted within each
    text, and where each text's set begins (one more entry than texts).

    A text with fewer words has its whole word sequence as the only shingle;
    a text without words has none.
    """
    words, at = word_hashes(texts)
    counts = np.diff(at)
    rolled = words.copy()
    for k in range(1, width):
        rolled[: max(0, len(words) - k)] = mix(rolled[: max(0, len(words) - k)] * _M1 + words[k:])
    sets = []
    for lo, n in zip(at[:-1].tolist(), counts.tolist()):
        if n >= width:
            sets.append(np.unique(rolled[lo : lo + n - width + 1]))
        elif n:
            one = words[lo : lo + 1] + np.uint64(n)
            for k in range(1, n):
                one = mix(one * _M1 + words[lo + k])
            sets.append(mix(one))
        else:
            sets.append(words[:0])
    return np.concatenate([words[:0], *sets]), np.cumsum([0, *map(len, sets)])
