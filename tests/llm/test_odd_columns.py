"""Corpus operators beside columns with unusual names, on workers without the
package, and in buckets of many nodes. All rows are made up for the tests."""

import os
import random
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from statframe.llm import bpe, exact_dedup, grouping, language, line_dedup
from statframe.session import work_dir
from tests.llm.test_corpus_operators import made_up_words


def test_user_columns_survive(spark):
    schema = "doc_id long, text string, `a.b` string, __nth int, id int, decoded int, row string"
    rows = [(1, "same", "x", 5, 6, 7, "r"), (2, "same", None, None, None, None, None), (1, "same", "x", 5, 6, 7, "r")]
    docs = spark.createDataFrame(rows, schema)
    left = exact_dedup.keep_documents(docs, exact_dedup.exact_duplicates(docs).where("kept"))
    assert left.columns == docs.columns and [tuple(r) for r in left.collect()] == [rows[0]]
    encoded = bpe.encode_documents(docs)
    assert encoded.columns == [*[c for c in docs.columns if c != "text"], "tokens"]
    decoded = bpe.decode_documents(encoded)
    assert decoded.columns.count("decoded") == 1 and {r["decoded"] for r in decoded.collect()} == {"same"}
    assert bpe.decode_documents(encoded.limit(0)).count() == 0


def test_languages_of_odd_rows(spark):
    rng = random.Random(9)
    words = {"aa": ["bato", "lumi", "soro"], "bb": ["krem", "tolk", "wurt"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang, "x") for i in range(40) for lang in words]
    rows += [(900, "bato " * 50_000, None, "x"), (901, None, "aa", "x"), (902, "", None, "x"), (903, "12 !?", None, "x"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, id string")
    got = language.identified(docs, language.learn(docs)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.lang_pred for r in got if r.doc_id >= 900} == {900: "aa", 901: "und", 902: "und", 903: "und"}
    assert all(r.lang_pred == rows[2 * r.doc_id][2] or r.lang_pred == rows[2 * r.doc_id + 1][2] for r in got if r.doc_id < 40)
    none = docs.limit(0)
    assert language.identified(none, language.learn(none)).count() == 0
    assert {r.lang_pred for r in language.identified(docs, language.learn(none)).collect()} == {"und"}


def test_workers_need_no_package_for_languages(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    script = f"""
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from statframe.llm import language
docs = spark.createDataFrame([(1, "bato lumi", "aa"), (2, "krem tolk", "bb")], "doc_id long, text string, lang string")
print(*sorted(r.lang_pred for r in language.identified(docs, language.learn(docs)).collect()))
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert out.stdout.split() == ["aa", "bb"], out.stderr[-2000:]


@pytest.mark.parametrize("size", [2, 256])
def test_links_in_a_bucket_of_many_nodes(spark, monkeypatch, size):
    """Nearly all sets are unlike each other; the few pairs alike lie in different blocks."""
    monkeypatch.setattr(grouping, "BLOCK_NODES", size)
    sets = {n: list(range(100 * n, 100 * n + 8)) for n in range(60)}
    for n in (3, 17, 30):
        sets[n + 100] = sets[n][1:] + [-n]
    table = spark.createDataFrame(list(sets.items()), "node long, shingles array<long>")
    met = table.select(F.lit(1).alias("bucket"), "node")
    found = grouping.similar_groups(met, lambda wanted: table.join(wanted, "node"), 75).collect()
    assert {r.node: r.component for r in found} == {3: 3, 103: 3, 17: 17, 117: 17, 30: 30, 130: 30}


def test_recall_of_similar_long_lines(spark):
    """Of lines just above the threshold, all but very few find their like."""
    rng = random.Random(12)
    rows = []
    for i in range(600):
        words = made_up_words(rng, 60)
        rows.append((2 * i, " ".join(words)))
        for at in rng.sample(range(60), 2):
            words[at] = "changed"
        rows.append((2 * i + 1, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)

    def shingles(line):
        return {line[i : i + 10] for i in range(len(line) - 9)}

    alike = {a[0] for a, b in zip(rows[::2], rows[1::2])
             if 100 * len(shingles(a[1]) & shingles(b[1])) >= 75 * len(shingles(a[1]) | shingles(b[1]))}
    got = {r.doc_id: r.group_doc for r in line_dedup.similar_lines(docs).collect()}
    linked = {i for i in range(0, len(rows), 2) if got[i + 1] == i}
    assert linked <= alike and len(alike) > 300 and len(alike - linked) <= 1


def _invented_lines(rng, count, chars, blank=" "):
    """Lines of random letters, made up for the test."""
    letters = "abcdefghijklmnopqrstuvwxyzäöüß"
    return [blank.join("".join(rng.choices(letters, k=7)) for _ in range(chars // 8)) for _ in range(count)]


def test_lines_unlike_all_others_are_not_stored(spark):
    lines = _invented_lines(random.Random(13), 3000, 400)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    folder = Path(work_dir(spark).removeprefix("file:")) / "corpus"
    before = set(folder.glob("*"))
    assert line_dedup.similar_lines(docs).where("kept").count() == len(lines)
    written = sum(f.stat().st_size for d in set(folder.glob("*")) - before for f in d.glob("*.parquet"))
    assert 0 < written < sum(len(x.encode()) for x in lines) / 3


def test_long_lines_without_blanks_meet(spark):
    lines = _invented_lines(random.Random(14), 200, 400, blank="")
    texts = [f"{x}\n{x[:150]}-{x[150:]}\nsome {x}" for x in lines]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = line_dedup.similar_lines(docs).collect()
    assert {(r.doc_id, r.group_doc, r.group_line) for r in rows} == {(i, i, 0) for i in range(200)}


def test_sets_are_intersected_once_per_comparison(spark):
    alike = grouping.similar(F.col("a"), F.col("b"), 75)
    assert str(alike).count("array_intersect") == 1
    rows = [([1, 2, 3], [1, 2, 3, 4]), ([1, 2, 3, 4], [2, 3, 4, 5]), ([7], [7]), ([7], [8]), (list(range(7)), list(range(1, 8)))]
    sets = spark.createDataFrame(rows, "a array<long>, b array<long>")
    assert [r[0] for r in sets.select(alike).collect()] == [True, False, True, False, True]
