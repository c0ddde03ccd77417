"""License notices in documents, found by an exact set-similarity join with templates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from .shingles import word_hashes

# Phrases that name a license or claim rights wherever their words follow each other.
PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]
# Notices by which works state their license.
TEMPLATES = [
    ("apache", "Licensed under the Apache License"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
     "that the following conditions are met: Redistributions of source code must retain the above copyright notice, "
     "this list of conditions and the following disclaimer."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
     "option) any later version."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
     "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
     "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
     "of the Software"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
     "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("public-domain", "This is free and unencumbered software released into the public domain."),
]
BATCH_TEXTS = 256
# Words are runs of digits, ASCII letters and all characters beyond ASCII.
_BLANK = np.ones(256, dtype=bool)
_BLANK[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

PHRASE = StructType([StructField("label", StringType()), StructField("word", LongType())])
NOTICE = StructType([StructField("label", StringType()), StructField("word", LongType()),
                     StructField("words", LongType()), StructField("share", DoubleType())])


def _hashes(texts: Sequence[str]) -> list[np.ndarray]:
    words, at = word_hashes(pa.array(texts, pa.string()), _BLANK)
    return np.split(words, at[1:-1])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for lo in range(0, batch.num_rows, BATCH_TEXTS):
            part = batch.slice(lo, BATCH_TEXTS)
            yield part, *word_hashes(part.column("text"), _BLANK)


def _places(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each word in the sorted array ``known``, which has one more entry for those that it lacks."""
    place = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[place] == words, place, len(known))


def rare_first(docs: DataFrame, known: np.ndarray) -> np.ndarray:
    """The rank of each of the ``known`` word hashes, the rarest in all documents first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 1, np.int64)
        for _, words, _ in _pieces(batches):
            total += np.bincount(_places(words, known), minlength=len(total))
        seen = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["place", "n"])

    counts = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(len(known), np.int64)
    often[counts["place"].to_numpy()] = counts["n"].to_numpy()
    rank = np.empty(len(known), np.int64)
    rank[np.lexsort([known, often])] = np.arange(len(known))
    return rank


class Template:
    """The word set of a notice, rarest first, and how much of it a block must hold."""

    def __init__(self, label: str, words: np.ndarray, percent: int):
        self.label, self.words = label, np.unique(words)
        self.least = -(-percent * len(self.words) // 100)
        # Of a set that holds ``least`` words, at least one is among these.
        self.prefix = self.words[: len(self.words) - self.least + 1]
        self.stride = 1 << max(3, (len(words) - 1).bit_length())

    def share_in(self, block: np.ndarray) -> float:
        """The share of the template's words in a block's word set, rarest first; 0 if below the threshold."""
        if len(block) < self.least:
            return 0.0
        own = np.isin(self.prefix, block, assume_unique=True).argmax()
        its = np.searchsorted(block, self.prefix[own])
        if min(len(self.words) - own, len(block) - its) < self.least:
            return 0.0
        both = int(np.isin(self.words, block, assume_unique=True).sum())
        return both / len(self.words) if both >= self.least else 0.0


def _lists(owner: np.ndarray, columns: list[pa.Array], kind: StructType, rows: int) -> pa.Array:
    order = np.argsort(owner, kind="stable")
    values = pa.StructArray.from_arrays([c.take(pa.array(order)) for c in columns], names=kind.names)
    return pa.ListArray.from_arrays(np.searchsorted(owner[order], np.arange(rows + 1)).astype(np.int32), values)


def license_notices(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    templates: Sequence[tuple[str, str]] = TEMPLATES, phrases: Sequence[tuple[str, str]] = PHRASES,
                    percent: int = 90) -> DataFrame:
    """The id of every document with ``n_words``, ``phrases`` and ``notices``.

    ``phrases`` lists, in order, where (words from 0) the words of a phrase stand
    consecutively. ``notices`` lists every block of text that holds at least
    ``percent`` of the word set of a template, with that share. Blocks begin at
    every ``stride``-th word and are twice as long, the stride being a power of two
    no shorter than the template, so every passage of a template's length lies in one.

    Words are ordered by how often they stand in the whole corpus. A block is only
    looked at if it has one of the template's rarest words, as many as it may lack and
    one more; the sizes of both sets and the places of the first shared word then
    rule out most others, and the rest are compared in full. No passage that meets the
    threshold is missed. Templates are a parameter and go to every executor; texts stay where they are.

    Null and empty texts have no words and no matches. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    named, said = _hashes([t for _, t in templates]), _hashes([p for p, _ in phrases])
    known = np.unique(np.concatenate([np.zeros(1, np.uint64), *named, *said]))
    rank = np.append(rare_first(texts, known), len(known))
    notices = [Template(label, rank[_places(w, known)], percent) for (label, _), w in zip(templates, named)]
    wanted = [(label, rank[_places(w, known)]) for (_, label), w in zip(phrases, said)]
    telling = np.zeros(len(known) + 1, bool)
    for notice in notices:
        telling[notice.prefix] = True

    def find(words: np.ndarray, at: np.ndarray) -> tuple[pa.Array, pa.Array]:
        order, texts_ = rank[_places(words, known)], len(at) - 1
        owners, labels, places = [np.zeros(0, np.int64)], [], [np.zeros(0, np.int64)]
        for label, phrase in wanted:
            hits = np.flatnonzero(order == phrase[0])
            owner = np.searchsorted(at, hits, "right") - 1
            fits = hits + len(phrase) <= at[owner + 1]
            hits, owner = hits[fits], owner[fits]
            for k, word in enumerate(phrase):
                same = order[hits + k] == word
                hits, owner = hits[same], owner[same]
            owners.append(owner)
            places.append(hits - at[owner])
            labels += [label] * len(hits)
        owner, place = np.concatenate(owners), np.concatenate(places)
        by_place = np.argsort(place, kind="stable")
        found = _lists(owner[by_place], [pa.array(labels, pa.string()).take(pa.array(by_place)), pa.array(place[by_place])],
                       PHRASE, texts_)

        near = np.flatnonzero(telling[order])
        rows = []
        for notice in notices:
            hits = near[np.isin(order[near], notice.prefix)]
            owner = np.searchsorted(at, hits, "right") - 1
            block = (hits - at[owner]) // notice.stride
            pairs = np.unique(np.concatenate([np.stack([owner, block]), np.stack([owner, block - 1])], axis=1), axis=1)
            for own, begin in pairs[:, pairs[1] >= 0].T.tolist():
                lo = int(at[own]) + begin * notice.stride
                hi = min(lo + 2 * notice.stride, int(at[own + 1]))
                block_words = np.unique(order[lo:hi])
                share = notice.share_in(block_words[block_words < len(known)])
                if share:
                    rows.append((own, notice.label, begin * notice.stride, hi - lo, share))
        own, *columns = zip(*rows) if rows else ((), (), (), (), ())
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.float64()]
        return found, _lists(np.array(own, np.int64), [pa.array(c, k) for c, k in zip(columns, kinds)], NOTICE, texts_)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, at in _pieces(batches):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(at)), *find(words, at)],
                                             names=["id", "n_words", "phrases", "notices"])

    schema = StructType([texts.schema["id"], StructField("n_words", LongType()),
                         StructField("phrases", ArrayType(PHRASE)), StructField("notices", ArrayType(NOTICE))])
    return texts.mapInArrow(scan, schema).withColumnRenamed("id", id_col)
