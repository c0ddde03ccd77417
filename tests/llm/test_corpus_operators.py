"""Corpus operators against brute force, exact round trips and held-out rows.

All documents, pages and conversations here are made up for the tests.
"""

import hashlib
import random
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from statframe.llm import (
    boosting, bpe, chat, exact_dedup, html_text, language, line_dedup, mixing, near_dedup, quality, sharding, shingles,
    superminhash,
)
from statframe.llm.components import connected_components
from statframe.llm.grouping import similar_groups

SCHEMA = "doc_id long, text string, lang string, source string, size long, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_words(rng, n):
    return [rng.choice("bdfglmnprst") + rng.choice("aeiou") + rng.choice("bdfglmnprst") + rng.choice("aeiou") for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Rows with copies, near copies, nulls, blank and long texts, a repeated row,
    and columns named like the operators' own."""
    rng = random.Random(3)
    base = [" ".join(made_up_words(rng, 60)) for _ in range(12)]
    texts = [*base, base[0], base[0], None, "", " \t", "one", "two words", "É é", "long " + " ".join(made_up_words(rng, 30000))]
    for text in base[:6]:
        words = text.split(" ")
        words[7] = "changed"
        texts.append(" ".join(words))
    rows = [(i, t, "xx", ["a", "b", None][i % 3], 1, "r") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, base[1], None, None, None, None), (None, "only here", None, None, None, None)]


@pytest.fixture
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(5)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_exact_duplicates_match_grouping_by_text(spark, docs, corpus):
    for keep, best in (("smallest", min), ("largest", max)):
        rows = exact_dedup.exact_duplicates(docs, keep=keep, fan_in=2).collect()
        groups = {}
        for row in corpus:
            groups.setdefault(row[1] or "", []).append(row[0])
        expected = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
        assert len(rows) == len(corpus)
        assert sum(r.kept for r in rows) == len(groups)
        for r in rows:
            ids = expected[r.text_sha256]
            known = [i for i in ids if i is not None]
            assert (r.keep_id, r.group_size) == (best(known) if known else None, len(ids))
    assert exact_dedup.exact_duplicates(empty(spark)).count() == 0


def test_kept_documents_keep_their_columns(docs, corpus):
    left = exact_dedup.keep_documents(docs, exact_dedup.exact_duplicates(docs).where("kept"))
    assert left.columns == docs.columns
    assert left.count() == len({row[1] or "" for row in corpus})


def test_near_duplicates_match_all_pairs(spark, docs, corpus):
    sets = [shingle_set(row[1]) for row in corpus]
    group = list(range(len(corpus)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for g, row in zip(group, corpus):
        least.setdefault(g, []).append(row[0])
    expected = sorted((str(row[0]), len(s), str(min([i for i in least[g] if i is not None], default=None)))
                      for row, s, g in zip(corpus, sets, group))
    rows = near_dedup.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(least)
    assert near_dedup.near_duplicates(empty(spark)).count() == 0


def test_groups_in_buckets_whose_hub_is_like_no_other(spark):
    sets = {1: range(0, 8), 2: range(4, 12), 3: range(4, 13), 4: range(20, 28)}
    table = spark.createDataFrame([(n, list(s)) for n, s in sets.items()], "node long, shingles array<long>")
    met = spark.createDataFrame([(9, n) for n in sets], "bucket long, node long")
    found = similar_groups(met, lambda wanted: table.join(wanted, "node"), 75)
    assert {r.node: r.component for r in found.collect()} == {2: 2, 3: 2}


def test_superminhash_estimates_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(40):
        pool = rng.integers(0, 2**63, 300).astype(np.uint64)
        a, b = pool[:240], pool[60:]
        least = superminhash.signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
        errors.append((least[0] == least[1]).mean() - 0.6)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.045


def test_words_are_found_across_piece_borders(monkeypatch):
    texts = ["a bc  d", None, "", " x\ty ", "w" * 50 + " z", "e"]
    whole = shingles.word_hashes(pa.array(texts))
    monkeypatch.setattr(shingles, "PIECE_BYTES", 4)
    pieces = shingles.word_hashes(pa.array(texts))
    assert whole[0].tolist() == pieces[0].tolist() and whole[1].tolist() == pieces[1].tolist() == [0, 3, 3, 3, 5, 7, 8]


def test_components_of_chains_and_stars(spark):
    chain_ = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame([*chain_, *star, (5, 5), (None, 1), (100, 101)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(200, 260)}, 7: 7, 5: 5}
    assert connected_components(links.limit(0)).count() == 0


def test_mixture_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 20), None, s, None, None) for i in range(3000)
            for s in [rng.choice(["a", "a", "a", "b", "c", None])]]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mixture(docs)
    sums = {r.source: r for r in got.groupBy("row.source").agg(
        F.sum("size").alias("size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"),
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()}
    # Weights 3, 1, 2, 3; a source above twice its size gives the rest to the others.
    size = {s: r["size"] for s, r in sums.items()}
    weight, total, stopped = {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * sum(size.values()), set()
    while True:
        level = (total - sum(2 * size[s] for s in stopped)) / sum(w for s, w in weight.items() if s not in stopped)
        more = {s for s in weight if s not in stopped and weight[s] * level > 2 * size[s]}
        if not more:
            break
        stopped |= more
    for s, r in sums.items():
        assert r.source_size == size[s] and r.most <= 2
        assert r.target == pytest.approx(2 * size[s] if s in stopped else weight[s] * level)
        assert abs(r.taken - r.target) <= 20
    assert sorted(got.collect()) == sorted(mixing.mixture(docs.repartition(3)).collect())
    assert mixing.mixture(empty(spark)).count() == 0


def test_mixed_documents_repeat_whole_rows(docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.exceptAll(docs.union(docs)).count() == 0


def test_shards_are_even_and_computable(spark, docs, corpus):
    rows = sharding.sharded(docs, 4).collect()
    n = len(corpus)
    assert sorted((r.shard, r.slot) for r in rows) == sorted((i % 4, i // 4) for i in range(n))
    assert all(sharding.row_number_at(r.shard, r.slot, n, 4, 17) == r.row_number for r in rows)
    for size in (1, 2, 5, 1000):
        assert sorted(sharding.permuted(np.arange(size), size, 3)) == list(range(size))
    assert sharding.sharded(empty(spark), 4).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    with open(bpe.default_tokenizer(), encoding="utf-8") as file:
        return bpe.Vocabulary(file.read())


def test_bpe_equals_the_tokenizers_library(vocabulary):
    from tokenizers import Tokenizer

    expected = Tokenizer.from_file(bpe.default_tokenizer())
    rng = random.Random(4)
    kinds = ["aeinorstlh", "abc ", " \t\n\r\x1c\x85 　x'", "éß漢😀١½²", "'sveltdm ", "0123 ", "=-_*#"]
    texts = ["".join(rng.choice(rng.choice(kinds)) for _ in range(n)) for n in (1, 5, 40, 400) for _ in range(60)]
    texts += ["", "<|endoftext|>", "a <|endoftext|> b", "<|endoftext", "a" * 5000, "thein" * 900, " " * 2000 + "x"]
    texts += ["".join(rng.choice("etaoinhs") for _ in range(4000)), "word " * 30000]
    for text in texts:
        ids = list(chain.from_iterable(vocabulary.encode(text)))
        assert ids == expected.encode(text, add_special_tokens=False).ids
        assert "".join(vocabulary.decode(ids, step=3)) == text
    broken = [220, 47249, 1]
    assert "".join(vocabulary.decode(broken, step=1)) == expected.decode(broken, skip_special_tokens=False)


def test_bpe_over_a_table(spark, docs, corpus):
    rows = bpe.decode_documents(bpe.encode_documents(docs)).collect()
    assert sorted(r.decoded for r in rows) == sorted(row[1] or "" for row in corpus)
    assert bpe.encode_documents(empty(spark)).count() == 0


def repeated(words):
    seen = {}
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i : i + 5]), []).append(i)
    return len({j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 5)})


def test_quality_statistics_and_verdicts(spark, corpus):
    rng = random.Random(6)
    good = [" ".join(made_up_words(rng, 40)) + "." for _ in range(300)]
    bad = [" ".join(w + "###" for w in made_up_words(rng, 40)) + "." for _ in range(30)]
    bad += [" ".join(made_up_words(rng, 40)).upper() + "." for _ in range(30)]
    odd = [None, "", "\n \n", "a\na\nb\n a", "x y z " * 9, "s t u v w s t u v w q s t u v w"]
    texts = good + bad + odd
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in quality.judged(docs).collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeated(words))
        assert r.kept == (r.doc_id < len(good))
    assert quality.good_documents(docs).count() == len(good)
    assert quality.judged(docs.limit(0)).count() == quality.good_documents(docs.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    letters = {"aa": "abcde", "bb": "cdefg", "cc": "абвгд"}

    def text(lang, n):
        return " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(n))

    known = spark.createDataFrame([(text(lang, 50), lang) for lang in letters for _ in range(30)], "text string, lang string")
    model = language.learn(known)
    fresh = [(i, text(lang, 20), lang) for i, lang in enumerate([*letters] * 20)]
    more = [(100, None, "und"), (101, "12 ?", "und"), (102, text("aa", 30) + " " + text("cc", 60), "cc")]
    rows = language.identified(spark.createDataFrame(fresh + more, "doc_id long, text string, lang string"), model).collect()
    truth = {i: lang for i, _, lang in fresh + more}
    assert all(r.lang_pred == truth[r.doc_id] and 0 <= r.score <= 1 for r in rows)
    assert [tuple(s) for r in rows if r.doc_id == 102 for s in r.spans] == [("aa", 30), ("cc", 60)]


def test_best_path_is_the_best_of_all():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(12, 2))
    at = np.array([0, 5, 5, 12])
    labels = language.best_path(scores, at, 0.7)
    for lo, hi in zip(at, at[1:]):
        def value(path):
            return scores[np.arange(lo, hi), path].sum() - 0.7 * (np.diff(path) != 0).sum()
        ways = [np.array([w >> k & 1 for k in range(hi - lo)], int) for w in range(1 << (hi - lo))]
        assert value(labels[lo:hi]) == pytest.approx(max(map(value, ways)))


def test_page_text_of_unseen_layouts():
    rng, model = random.Random(77), html_text.trained()
    right = 0
    for _ in range(150):
        page = html_text.Page(source := html_text.example_page(rng))
        marked = [" data-main" in m[3] for m in html_text.MARKUP.finditer(source)
                  if m[2] and not m[1] and m[2] not in html_text.VOID]
        truth = np.array([True, True, *marked[1:]])
        for i, tag in enumerate(page.tag):
            truth[i] = truth[page.parent[i]] if tag in ("a", "b") else truth[i]
        right += page.main_text(boosting.log_odds(model, page.features())) == page.main_text(np.where(truth, 50.0, -50.0))
    assert right >= 135


def test_page_text_of_broken_markup(spark):
    pages = spark.createDataFrame([
        (1, "<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First  line\nhere<p>caf&eacute; <b>bold</b>.</article>"
            "<div class='ad'>Buy now</div><footer>&copy; me</footer></body>"),
        (2, None), (3, ""), (4, "<article><p>cut off text that goes on, and on. <a hre")], "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.extracted(pages).collect()}
    assert got == {1: "A & B\nFirst line here\ncafé bold.", 2: "", 3: "", 4: "cut off text that goes on, and on."}


def page_text(source):
    page = html_text.Page(source)
    return page.main_text(boosting.log_odds(html_text.trained(), page.features()))


@pytest.mark.parametrize("before, inside", [
    ("<head><meta charset=utf-8><title>T</title><body>", ""), ("<head><title>T</title>", ""),
    ("<head><title>T</title></head><body>", "<svg class='i' viewBox='0 0 1 1'/>"),
    ("<body>", "<svg><title/><path d='M0 0'/></svg>"), ("<body>", "<svg width=1/>"), ("<body>", "<svg><g>")])
def test_page_text_after_elements_left_open(before, inside):
    first, second = ("<p>" + "Plain words, in a row of some length. " * 4 + "</p>" for _ in range(2))
    text = ("Plain words, in a row of some length. " * 4).strip()
    assert page_text(f"<html>{before}<article>{first}{inside}{second}</article>") == f"{text}\n{text}"


def test_page_text_keeps_formulas():
    row = "<p>Plain words, in a row of some length, as long as they get.</p>"
    formula = "<math><msup><mi>a</mi><mn>2</mn></msup><mo>=</mo><mi>b</mi></math>"
    text = page_text(f"<body><article>{row}<p>We see that {formula} holds for all, as shown above.</p>{row}</article></body>")
    assert text.split("\n")[1] == "We see that a2=b holds for all, as shown above."


def test_short_similar_lines_always_meet(spark):
    rng = random.Random(4)
    lines = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12 + i % 12)) for i in range(240)]
    docs = spark.createDataFrame([(i, f"{x}\n{x}z") for i, x in enumerate(lines)], "doc_id long, text string")
    rows = line_dedup.similar_lines(docs).collect()
    assert {(r.doc_id, r.line_no, r.group_doc, r.group_line) for r in rows} == {(i, k, i, 0) for i in range(240) for k in (0, 1)}


def test_similar_lines_match_all_pairs(spark):
    rng = random.Random(9)
    base = [" ".join(made_up_words(rng, 25)) for _ in range(20)]
    texts = ["\n".join(rng.choice(base) for _ in range(3)) for _ in range(10)]
    texts += ["\n".join(x[:-6] for x in base[:5]), None, "", "\n \nhi\nhi", "x"]
    lines = [(i, k, x) for i, t in enumerate(texts) for k, x in enumerate((t or "").split("\n")) if x.strip()]
    sets = [{x[j : j + 10] for j in range(max(1, len(x) - 9))} for _, _, x in lines]
    group = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    expected = {(i, k): min((a, b) for (a, b, _), h in zip(lines, group) if h == g) for (i, k, _), g in zip(lines, group)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = line_dedup.similar_lines(docs).collect()
    assert {(r.doc_id, r.line_no): (r.group_doc, r.group_line) for r in rows} == expected
    assert sum(r.kept for r in rows) == len(set(expected.values()))


@pytest.mark.parametrize("budget, history", [(2048, 512), (60, 20), (12, 4)])
def test_chat_windows_read_back(spark, budget, history):
    rng = random.Random(10)
    tricky = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", r"<\|im_end|>", r"a\\n<\\s>", "", None, "plain words, here."]
    rows = [(c, t, rng.choice(["user", "assistant"]) if t else "system", rng.choice(tricky) if rng.random() < 0.5
             else " ".join(made_up_words(rng, rng.randint(1, 30)))) for c in range(12) for t in range(rng.randint(1, 12))]
    rows += [(50, None, None, "no role"), (50, 1, "two\nlines\\n", "x"), (None, 0, "assistant", "y")]
    windows = chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget, history).cache()
    for r in chat.read_back(windows).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.learnt == "".join(text for role, text in own if role == "assistant")
    for r in windows.collect():
        assert r.n_turns == 1 or r.n_tokens <= budget or r.text.startswith("<|im_start|>system")
        assert r.window == 0 or r.conv_id is None or r.conv_id == 50 or r.text.startswith("<|im_start|>system")
