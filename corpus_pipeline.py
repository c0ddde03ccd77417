"""From raw documents to token ids: quality rules, exact and near
deduplication, mixing of sources and BPE encoding.

Every stage is ``stage(spark, docs, data_dir) -> DataFrame``. All but the last
return documents with the columns they received; the last one has ``tokens``
in place of ``text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statframe.llm.bpe import encode_documents
from statframe.llm.exact_dedup import exact_duplicates, keep_documents
from statframe.llm.mixing import mixed_documents
from statframe.llm.near_dedup import near_duplicates
from statframe.llm.quality import good_documents
from statframe.llm.storage import stored
from statframe.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the combined rules find more likely bad than good."""
    return good_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of those with equal text."""
    return keep_documents(docs, exact_duplicates(docs).where("kept"))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return keep_documents(docs, near_duplicates(docs).where("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and draw documents until the sources have their target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on what the one before has written."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
