"""License notices, whitened embeddings and filter audits against brute force.

All documents, labels and vectors here are made up for the tests.
"""

import random
import re
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from statframe.llm import filter_audit, licenses, shingles, whitening
from tests.llm.test_corpus_operators import made_up_words

LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_notices(text, percent=90):
    """Every template in every block, by plain sets."""
    words = LETTERS.findall(lower(text))
    found = set()
    for label, template in licenses.TEMPLATES:
        own = LETTERS.findall(lower(template))
        stride = 8
        while stride < len(own):
            stride *= 2
        for begin in range(0, len(words), stride):
            block = words[begin : begin + 2 * stride]
            share = len(set(own) & set(block)) / len(set(own))
            if 100 * share >= percent - 1e-9:
                found.add((label, begin, len(block), round(share, 9)))
    return found


def brute_phrases(text):
    words = LETTERS.findall(lower(text))
    return sorted((i, label) for phrase, label in licenses.PHRASES for i in range(len(words))
                  if words[i : i + len(phrase.split())] == phrase.split())


def test_license_notices_match_all_blocks(spark):
    rng = random.Random(4)
    texts = [None, "", " .,! ", "CC", "cc by", "Cc-By, all rights  reserved. CC_BY!", "général public license général",
             "all rights all rights reserved", "GENERAL PUBLIC\nLICENSE" * 3, "x " * 40000 + "All rights reserved"]
    for _, template in licenses.TEMPLATES:
        words = template.split()
        missing = list(words)
        del missing[rng.randrange(len(words))]
        shuffled = rng.sample(words, len(words))
        for part in (words, missing, shuffled, words[: len(words) // 2]):
            around = made_up_words(rng, rng.randint(0, 70)), made_up_words(rng, 5)
            texts.append(" ".join([*around[0], *part, *around[1]]))
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)]
    rows += [rows[12], (None, texts[12], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id long, phrases string").repartition(3)
    got = licenses.license_notices(docs).collect()
    assert len(got) == len(rows)
    text_of = {r[0]: r[1] for r in rows}
    for r in got:
        text = text_of[r.doc_id]
        assert r.n_words == len(LETTERS.findall(lower(text)))
        assert [(p.word, p.label) for p in r.phrases] == brute_phrases(text)
        assert {(n.label, n.word, n.words, round(n.share, 9)) for n in r.notices} == brute_notices(text)
    assert sum(bool(r.notices) for r in got) > 2 * len(licenses.TEMPLATES)
    assert licenses.license_notices(docs.limit(0)).count() == 0


def brute_whitened(x, count):
    own = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(own.T @ own / len(x))
    order = np.argsort(-values)[:count]
    return own @ axes[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_whitening_matches_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((400, 60)) * np.linspace(1, 3, 60) + 5
    bad = [None, [], [1.0] * 59, [None] + [1.0] * 59, [float("nan")] * 60, [float("inf")] * 60, [1e300] * 60]
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(data)] + [(1000 + i, v, 2.0) for i, v in enumerate(bad)]
    rows += [(7, data[7].tolist(), None), (None, data[8].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id double").repartition(4)
    got = whitening.whitened(table).toPandas()
    x = np.floor(1024 * np.array([*data, data[7], data[8]])).astype(np.int64) + 100_000
    expected, shares = brute_whitened(x.astype(float), 8)
    assert len(got) == 402 * 8 and (got.n == 402).all()
    assert not got.vec_id.isin(range(1000, 1010)).any()
    total = [sum(int(c) for c in column) for column in x.T]
    for i in (0, 7, 399):
        own = got[got.vec_id == i].sort_values("component")
        assert np.allclose(np.abs(own.whitened), np.abs(np.repeat(expected[i], len(own) // 8)), atol=1e-9)
        assert set(own.deviation) == {sum((402 * int(c) - s) ** 2 for c, s in zip(x[i], total))}
    assert np.allclose(got[got.vec_id == 0].sort_values("component").explained, shares, rtol=1e-9)
    assert got.identity_error.iloc[0] < 1e-9


def test_whitening_of_few_directions(spark):
    schema = "vec_id long, embedding array<float>"
    flat = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0]) for i in range(5)], schema)
    got = whitening.whitened(flat).toPandas()
    assert set(got.component) == {1} and np.allclose(got.whitened.abs().sort_values(), [0, *[0.5**0.5] * 2, *[2**0.5] * 2])
    assert got.explained.iloc[0] == pytest.approx(1)
    assert whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    assert whitening.whitened(flat.limit(0)).count() == 0


def test_components_of_repeated_and_close_eigenvalues():
    rng = np.random.default_rng(5)
    basis = np.linalg.qr(rng.standard_normal((150, 150)))[0]
    values = np.concatenate([[9, 9, 7], np.linspace(5, 4.9, 100), np.zeros(47)])
    matrix = basis * values @ basis.T
    found, axes = whitening.components(lambda block: matrix @ block, 150, 6)
    assert np.allclose(found, values[:6], rtol=1e-10)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-9)


FAILS = {
    "A": lambda text, words: len(words) < 200,
    "B": lambda text, words: 100 * len(set(words)) < 50 * len(words),
    "C": lambda text, words: 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
    "D": lambda text, words: bool(re.search(r"[#$%&*|]", text)),
}


def test_filter_interactions_match_every_order(spark):
    rng = random.Random(6)
    texts = [None, "", "A", "😀 é", "a|b", " \t\n"] + [
        " ".join(made_up_words(rng, rng.choice([20, 250])) * rng.choice([1, 3])) + rng.choice(["", " #", "A" * 90]) for _ in range(40)]
    texts += [t for t in texts for _ in range(rng.randint(0, 2))]
    rows = [(i, t, rng.choice(["en", "fr", None, ""]), "x") for i, t in enumerate(rng.sample(texts, len(texts)))]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(rows), 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, mask string").repartition(3)
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.filter_interactions(docs, table).collect()}

    marks, seen, failed = {i: (q == 1, t == 1) for i, q, t in labels}, set(), {}
    for i, text, part, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed.setdefault(part or "", []).append(
            ({f for f, test in FAILS.items() if test(text, words)} | ({"E"} if text in seen else set()), *marks.get(i, (False, False))))
        seen.add(text)
    expected = {}
    for part, docs_ in failed.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs_
            for step, f in enumerate(order, 1):
                here, left, before = [d for d in left if f in d[0]], [d for d in left if f not in d[0]], left
                shapley[f] += len(here)
                expected[part, "".join(order), step] = [
                    len(left), len(here), sum(f in d[0] for d in docs_) - sum(f in d[0] for d in before),
                    sum(d[0] == {f} for d in docs_), sum(d[1] for d in here), sum(d[2] for d in here)]
        for (own, order, step), counts in expected.items():
            if own == part:
                counts.append(shapley[order[step - 1]])
    assert len(got) == 120 * 5 * len(failed)
    assert got == {k: tuple(v) for k, v in expected.items()}
    assert filter_audit.filter_interactions(docs.limit(0), table).count() == 0


def test_removal_steps_are_least_positions():
    orders, gone = filter_audit.removal_steps(3)
    for order, steps in zip(orders.tolist(), gone.T.tolist()):
        for mask, step in enumerate(steps):
            own = [order.index(f) + 1 for f in range(3) if mask >> f & 1]
            assert step == min(own) if own else step > 3


def test_shingles_of_batches_with_few_words():
    for n in range(7):
        for split in range(n + 1):
            words = [f"w{i}" for i in range(n)]
            texts = [" ".join(words[:split]), None, " ".join(words[split:])]
            _, at = shingles.shingle_sets(pa.array(texts))
            assert np.diff(at).tolist() == [min(k, max(1, k - 4)) for k in (split, 0, n - split)]
