"""Conversations as training windows of bounded length, in DataFrame functions only.

Template of a turn: ``<|im_start|>role``, a line break, the text, ``<|im_end|>``
and a line break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# What follows "<" or "[" in the control strings of common chat templates.
CONTROL = r"(\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"
TURN_COST = 4  # tokens that the template adds to a turn
TOKEN = r"[\p{L}\p{M}]{1,6}|\p{N}{1,3}|[^\s\p{L}\p{M}\p{N}]"


def escaped(text: Column) -> Column:
    """Make control strings inside a text harmless by one backslash after their
    first character; a text that already has backslashes there gets one more."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", r"$1$2$3")


def _one_line(role: Column) -> Column:
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def _many_lines(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def formatted(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Windows of whole turns, one row each: ``conv_id``, ``window``, ``text``,
    ``n_repeated`` (leading turns repeated from earlier windows), ``n_turns``,
    ``n_tokens`` and ``loss``, the spans (``start`` from 0, ``length``, in
    characters of ``text``) that training learns from.

    Running totals of turn tokens cut a conversation where they pass a multiple
    of half the room; a turn longer than that stands alone. Each window begins
    with the conversation's system turn, if its first turn is one, then repeats
    the latest earlier turns that fit into ``history`` tokens, then brings its
    own turns. Windows keep to ``budget`` unless the system turn or a single turn
    is too long for it, as no turn is cut or left out. Loss covers the assistant
    texts among a window's own turns, so each is learnt once.

    Turns count in the order of ``turn`` (null first), then role and text;
    repeated rows are turns of their own. Null text and null role read as empty. A
    null ``conv_id`` is a conversation of its own. An empty table gives an empty result.
    """
    room = F.greatest(F.lit(2), F.lit(budget - history) - F.col("system_cost"))
    conv = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("at", F.row_number().over(conv))
        .withColumn("cost", (F.regexp_count("text", F.lit(TOKEN)) + TURN_COST).cast("long"))
    )
    line = Window.partitionBy("conv_id").orderBy("at")
    is_system = (F.col("at") == 1) & (F.col("role") == "system")
    body = F.concat(F.lit(START), _one_line(F.col("role")), F.lit("\n"), escaped(F.col("text")), F.lit(END + "\n"))
    rows = (
        rows.withColumns({"body": body, "is_system": is_system})
        .withColumn("system", F.first(F.when(is_system, F.struct("body", "cost"))).over(line))
        .withColumn("system_cost", F.coalesce("system.cost", F.lit(0)))
        .withColumn("own_cost", F.when(is_system, F.lit(0)).otherwise(F.col("cost")))
        .withColumn("begin", F.sum("own_cost").over(line) - F.col("own_cost"))
        .withColumn("long", (F.col("own_cost") * 2 > room).cast("int"))
        .withColumn("n_long", F.sum("long").over(line))
        .withColumn("part", F.struct(F.col("n_long"), "long", F.floor(F.col("begin") * 2 / room).alias("half")))
    )
    new = F.coalesce((F.col("part") != F.lag("part").over(line)) | F.lag("is_system").over(line), F.lit(True))
    turn = F.struct("at", "role", "body", "cost")
    # Earlier turns whose tokens, up to here, fit into the history; the system turn stands apart.
    recent = Window.partitionBy("conv_id").orderBy("begin").rangeBetween(-history, -1)
    rows = (
        rows.withColumn("new", new & ~is_system)
        .withColumn("window", F.sum(F.col("new").cast("long")).over(line))
        .withColumn("window", F.greatest(F.lit(0), F.col("window") - 1))
        .withColumn("past", F.collect_list(F.when(~is_system, turn)).over(recent))
    )
    own = rows.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(turn)).alias("own"),
        F.min(F.when(F.col("new"), F.struct("at", "past"))).getField("past").alias("past"),
        F.first("system").alias("system"))
    no_turns = F.array().cast("array<struct<at:int,role:string,body:string,cost:bigint>>")
    kept_system = F.when(F.col("system").isNotNull() & (F.col("window") > 0), F.array(
        F.struct(F.lit(1).alias("at"), F.lit("system").alias("role"), F.col("system.body"), F.col("system.cost"))))
    repeated = F.concat(F.coalesce(kept_system, no_turns), F.coalesce("past", no_turns))
    own = own.select("conv_id", "window", "own", repeated.alias("repeated"))
    lengths = F.aggregate(
        "own",
        F.struct(F.aggregate("repeated", F.lit(0), lambda n, t: n + F.length(t.body)).alias("at"),
                 F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + F.length(t.body)).alias("at"),
            F.when(t.role == "assistant", F.concat(done["spans"], F.array(F.struct(
                (done["at"] + len(START) + len("assistant\n")).alias("start"),
                (F.length(t.body) - len(START) - len("assistant\n") - len(END) - 1).alias("length")))))
            .otherwise(done["spans"]).alias("spans")))
    every = F.concat("repeated", "own")
    return own.select(
        "conv_id", "window", F.array_join(F.transform(every, lambda t: t.body), "").alias("text"),
        F.size("repeated").alias("n_repeated"), F.size("own").alias("n_turns"),
        F.aggregate(every, F.lit(0).cast("long"), lambda n, t: n + t.cost).alias("n_tokens"),
        lengths["spans"].alias("loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """Each conversation as its windows tell it: ``turns`` (role, text) without
    the repeated ones, ``learnt`` (all text under the loss spans, in order) and
    ``formatted_chars``.

    Gathers a conversation in one row, for checks of whole conversations.
    """
    parts = F.split("text", r"<\|im_end\|>\n", -1)
    own = F.slice(parts, F.col("n_repeated") + 1, F.col("n_turns"))
    turns = F.transform(own, lambda t: F.struct(
        _many_lines(F.substring_index(F.substr(t, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescaped(F.substr(t, F.locate("\n", t) + 1)).alias("text")))
    learnt = F.array_join(F.transform("loss", lambda s: unescaped(
        F.substr(F.col("text"), s.start + 1, s.length))), "")
    read = windows.select("conv_id", F.struct("window", turns.alias("turns"), learnt.alias("learnt"),
                                              F.length("text").cast("long").alias("chars")).alias("part"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return whole.select(
        "conv_id", F.flatten(F.transform("parts", lambda p: p.turns)).alias("turns"),
        F.array_join(F.transform("parts", lambda p: p.learnt), "").alias("learnt"),
        F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p.chars).alias("formatted_chars"))
