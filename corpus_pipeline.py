"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder), with the tables in ``folder``, and works
on all documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscope.llm import exact_dedup, packing, quality, queries, simhash
from linkscope.llm.storage import corpus_table, stored, where_row, with_row_key


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose lines look like junk."""
    return quality.keep_good(docs, queries.quality_model(spark, docs, folder))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in a known language, learned from ``docs`` or else from all in ``folder``."""
    labelled = not queries.learnable_languages(docs).isEmpty()
    return queries.keep_known_languages(docs, docs if labelled else corpus_table(spark, folder, "documents"))


def drop_equal_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents that differ in white space at most."""
    docs, key = with_row_key(docs)
    return where_row(docs, key, exact_dedup.exact_duplicates(docs, row_key=key).where("kept"))


def drop_near_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    docs, key = with_row_key(docs)
    return where_row(docs, key, simhash.near_duplicates(docs, row_key=key).where("kept"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place what is left in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("language", keep_known_languages),
    ("exact duplicates", drop_equal_documents),
    ("near duplicates", drop_near_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
