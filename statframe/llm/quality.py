"""Quality rules combined by weak supervision, in DataFrame functions only.

Rules look at simple text statistics and vote good, bad or not at all. How far
each vote can be trusted is estimated from all documents by
expectation-maximisation, without labels; a document is kept if it is more
likely good than bad.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BLANK = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5
GOOD, BAD, SILENT = 1, 2, 0
FALSE_ALARMS, MISSES = 0.01, 0.1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a five-word window that occurs twice or more.

    Windows are sorted by a hash whose low bits give way to the position, so that
    equal windows become neighbours; neighbours are compared word by word.
    """
    n = F.size(words)
    mask = F.pow(F.lit(2), F.ceil(F.log2(n + 1))).cast("long") - 1
    keys = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)])),
                   1, n - (WINDOW - 1))

    def covered(order: Column) -> Column:
        def alike(x: Column, y: Column) -> Column:
            a, b = x.bitwiseAND(mask).cast("int"), y.bitwiseAND(mask).cast("int")
            same = x.bitwiseXOR(y).between(0, mask)
            for k in range(WINDOW):
                same = same & (F.get(words, a + k) == F.get(words, b + k))
            return F.coalesce(same, F.lit(False))

        found = F.filter(order, lambda x, i: alike(x, F.get(order, i - 1)) | alike(x, F.get(order, i + 1)))
        places = F.sort_array(F.transform(found, lambda x: x.bitwiseAND(mask).cast("int")))
        return F.aggregate(
            places, F.struct(F.lit(0).alias("sum"), F.lit(-WINDOW).alias("last")),
            lambda s, i: F.struct((s.sum + F.least(F.lit(WINDOW), i - s["last"])).alias("sum"), i.alias("last")),
            lambda s: s.sum)

    def count(keys: Column) -> Column:
        packed = F.sort_array(F.transform(keys, lambda h, i: h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i)))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(_let(packed, covered))

    return F.when(n <= WINDOW, 0).otherwise(_let(keys, count)).cast("long")


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add text statistics: words, characters in words, symbols, repeated lines,
    words in repeated passages, and what the rules need besides. Null text has
    no words."""
    whole = F.trim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    words = F.when(whole == "", F.array().cast("array<string>")).otherwise(F.split(whole, BLANK + "+"))
    # A line with a word, without the lines that have none.
    lines = F.when(whole == "", F.array().cast("array<string>")).otherwise(
        F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda s: s.rlike(WORD)))
    measures = {
        "n_words": F.size("__words"),
        "word_chars": F.length(F.array_join("__words", "")),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOL)),
        "n_lines": F.size("__lines"),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": repeated_words(F.col("__words")),
        "n_capitals": F.regexp_count(whole, F.lit(r"\p{Lu}")),
        "n_shouts": F.regexp_count(whole, F.lit("[!?]{2}")),
        "n_ended": F.regexp_count(whole, F.lit(r"[.!?:;…。！？)\"”»'](?=" + BLANK + r"*(\n|$))")),
    }
    # Exploding one struct keeps later filters above it, so each text is measured once.
    measured = F.explode(F.array(F.struct(*[c.cast("long").alias(name) for name, c in measures.items()])))
    return (
        docs.withColumns({"__words": words, "__lines": lines}).select(*docs.columns, measured.alias("__measured"))
        .select(*docs.columns, "__measured.*")
    )


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.lit(1), F.col(whole))


def rules() -> dict[str, tuple[Column, Column]]:
    """Name -> (votes bad, votes good); a rule abstains where neither holds."""
    symbols, capitals = _share("n_symbols", "n_words"), _share("n_capitals", "word_chars")
    shouts = _share("n_shouts", "n_words")
    repeated, lines = _share("n_repeat_words", "n_words"), _share("n_dup_lines", "n_lines")
    length, ended = _share("word_chars", "n_words"), _share("n_ended", "n_lines")
    return {
        "symbols": (symbols > 0.1, symbols <= 0.02),
        "capitals": (capitals > 0.3, capitals <= 0.1),
        "shouting": (shouts > 0.1, shouts <= 0.02),
        "repeated passages": (repeated > 0.2, repeated <= 0.05),
        "repeated lines": (lines > 0.3, lines <= 0.1),
        "word length": ((length < 2.5) | (length > 12), length.between(3, 9)),
        "line ends": (ended < 0.2, ended >= 0.8),
    }


def estimate(patterns: dict[tuple[int, ...], int], n_rules: int, rounds: int = 200) -> list[float]:
    """The probability of being good for every possible vote pattern, by position
    in base 3 with the first rule's vote as the leading digit.

    ``patterns`` counts the documents of each pattern. Documents are good, or bad
    in the manner of one of the rules; within a kind, rules vote independently,
    each with rates of its own. Expectation-maximisation fits the shares of the
    kinds and these rates, beginning with what the votes say literally. Two
    assumptions tie the kinds to their meaning: a rule calls at most 1 % of good
    documents bad, and finds at least 90 % of its own kind. One imagined document
    per vote and kind keeps all rates above 0.
    """
    kinds = range(n_rules + 1)

    def literal(votes: tuple[int, ...]) -> list[float]:
        bad = [j for j, v in enumerate(votes, 1) if v == BAD]
        return [float(not bad), *(float(j in bad) / max(1, len(bad)) for j in kinds[1:])]

    def trusted(kind: int, rule: int, good: float, bad: float) -> list[float]:
        rate = bad / (good + bad)
        if kind == 0:
            rate = min(rate, FALSE_ALARMS)
        elif kind == rule + 1:
            rate = max(rate, 1 - MISSES)
        return [0.0, math.log(1 - rate), math.log(rate)]  # by vote; silence says nothing

    def posterior(votes: tuple[int, ...]) -> list[float]:
        odds = [share[k] + sum(rates[k][j][v] for j, v in enumerate(votes)) for k in kinds]
        parts = [math.exp(x - max(odds)) for x in odds]
        return [x / sum(parts) for x in parts]

    belief = {votes: literal(votes) for votes in patterns}
    for _ in range(rounds):
        mass = [1 + sum(n * belief[votes][k] for votes, n in patterns.items()) for k in kinds]
        share = [math.log(m / sum(mass)) for m in mass]
        rates = [[[1.0] * 3 for _ in range(n_rules)] for _ in kinds]
        for votes, n in patterns.items():
            for k in kinds:
                for j, v in enumerate(votes):
                    rates[k][j][v] += n * belief[votes][k]
        rates = [[trusted(k, j, *of[1:]) for j, of in enumerate(rates[k])] for k in kinds]
        after = {votes: posterior(votes) for votes in patterns}
        moved = max((abs(after[v][0] - belief[v][0]) for v in patterns), default=0.0)
        belief = after
        if moved < 1e-6:
            break
    return [posterior(votes)[0] for votes in product(range(3), repeat=n_rules)]


def _verdict(stats: DataFrame, chances: list[float]) -> DataFrame:
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        stats.withColumn("base_failed", failed)
        .withColumn("quality", F.element_at(F.lit(chances), _pattern() + 1))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
    )


def _pattern() -> Column:
    code = F.lit(0)
    for bad, good in rules().values():
        code = code * 3 + F.when(bad, BAD).when(good, GOOD).otherwise(SILENT)
    return code


def _chances(stats: DataFrame) -> list[float]:
    """Fit the votes of all documents; at most 3 ** 7 pattern counts leave the executors."""
    n = len(rules())
    counts = stats.where("n_words > 0").groupBy(_pattern().alias("code")).count().collect()
    return estimate({tuple(code // 3**k % 3 for k in reversed(range(n))): count
                     for code, count in sorted(map(tuple, counts))}, n)


def judged(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: its id, statistics, ``base_failed`` (under 10 words,
    or over 20 % of the words in repeated passages), ``quality`` (the probability
    of being good) and ``kept``.

    A document stays if it passes the base rules and is at least as likely good
    as bad. Null text has no words and fails. An empty table gives an empty result.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    stats = stored(with_statistics(narrow).drop("text"), "quality")
    return _verdict(stats, _chances(stats)).withColumnRenamed("id", id_col)


def good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns unchanged.

    Rows are stored with their statistics until all votes are counted: measuring
    a text again would cost far more than reading it again.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("text"))
    stats = stored(with_statistics(rows).drop("text"), "quality")
    return _verdict(stats, _chances(stats)).where("kept").select("row.*")
