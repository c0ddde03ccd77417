"""The corpus operators applied to the tables of a data folder, each
``job(spark, data_dir) -> DataFrame`` over every row and whole text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.sources.tables import read_table

from . import (
    bpe, chat, exact_dedup, filter_audit, html_text, language, licenses, line_dedup, mixing, near_dedup, quality, sharding, whitening,
)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus
    takes, sources weighing 3, 1, 2 in turn and repeating twice at most."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "text"])
    return mixing.mixture(docs).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts; the largest id of each stays."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return exact_dedup.exact_duplicates(docs, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count and digests of its token ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    decoded = bpe.decode_documents(bpe.encode_documents(docs))
    return decoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates by five-word shingles."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return near_dedup.near_duplicates(docs).select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's place in a shuffled set of shards of equal row counts."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return sharding.sharded(docs, shards).select(
        "doc_id", (F.col("n_bytes") + 16).alias("size"), "text_crc32", F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether the combined quality rules keep it."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return quality.judged(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from the labelled documents that are not
    held out; a quarter of them, chosen by a checksum of the id, is."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = language.learn(docs.where(~held_out))
    return language.identified(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    return html_text.extracted(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows and state what reading them back
    gives: digests of all turns and of the text that training learns from."""
    read = chat.read_back(chat.formatted(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")


def line_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every document with its group of equal and similar lines."""
    return line_dedup.similar_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's license labels: those of fixed phrases (``base_labels``), and
    with them those of whole notices (``labels``). ``score`` is 1 if a phrase stands in
    the text, else the greatest share of a notice found in one block."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])

    def joined(*lists: str):
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{c}.label") for c in lists]))), ",")

    return licenses.license_notices(docs).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"), joined("phrases").alias("base_labels"),
        joined("phrases", "notices").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
        "notices")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the eight leading principal components, each of variance 1."""
    return whitening.whitened(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language's documents in every order they could run in."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"])
    return filter_audit.filter_interactions(docs, labels)
