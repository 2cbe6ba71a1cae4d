"""Clean, deduplicate, mix and pack the documents for language-model training.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is
written as Parquet and reread as the next stage's ``docs``.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcat.llm.common import read_table, stored
from reelcat.llm.exact_dedup import drop_equal
from reelcat.llm.language import drop_unknown_languages
from reelcat.llm.mixing import mix_documents
from reelcat.llm.packing import pack_documents
from reelcat.llm.simhash import drop_near_duplicates


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_unknown_languages(docs)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_equal(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed),
    ("sequence packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
