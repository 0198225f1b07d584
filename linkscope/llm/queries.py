"""Corpus jobs over a table folder: job(spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir
from . import (
    bilinear_model,
    conversations,
    exact_dedup,
    languages,
    nearest,
    packing,
    quality,
    ranked_search,
    reputation,
    sampling,
    simhash,
    token_files,
)
from .storage import corpus_table

#: Host and path that a rule covers, and what it decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(corpus_table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and list what the files hold."""
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(corpus_table(spark, folder, "documents"), path)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal but for white space, and which of them stay."""
    return exact_dedup.exact_duplicates(corpus_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(corpus_table(spark, folder, "documents"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible sampled segmentation of every document."""
    return sampling.sampled_pieces(corpus_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL rules, else by its host's reputation."""
    pages = corpus_table(spark, folder, "pages")
    return reputation.judge_urls(pages, URL_RULES, reputation.looks_good(F.col("html")))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as chat markup."""
    return conversations.format_chats(corpus_table(spark, folder, "conversations"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every 50th vector."""
    return nearest.top_products(corpus_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score highest for the text of each benchmark item."""
    return ranked_search.search_documents(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))


def _fold(parts: int) -> Column:
    """A document's fold, by which labels are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _in_fold(parts: int, fold: int) -> Column:
    """Whether a document is in a fold; without doc_id it is in none, and nothing is learned from it."""
    return F.coalesce(_fold(parts) == fold, F.lit(False))


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.LineField:
    labels = corpus_table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", "quality")
    return quality.train_quality(docs.select("doc_id", "text").join(labels, "doc_id"))


def learnable_languages(docs: DataFrame) -> DataFrame:
    return docs.where(_fold(4) != 2).where("text IS NOT NULL AND lang IS NOT NULL")


def language_model(docs: DataFrame) -> languages.LanguageModel:
    return languages.train_languages(learnable_languages(docs))


def keep_known_languages(docs: DataFrame, learned: DataFrame) -> DataFrame:
    """The ``docs`` in the languages of ``learned``, as strictly as its texts of the fold held out allow."""
    model = language_model(learned)
    held_out = learned.where(_in_fold(4, 2)).where("lang IS NOT NULL")
    return languages.keep_identified(docs, model, languages.usual_strangeness(held_out, model) if model.languages else 0.0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four folds in five of the labels."""
    docs = corpus_table(spark, folder, "documents")
    scores = quality.quality_scores(docs, quality_model(spark, docs, folder))
    return scores.select("doc_id", _in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three folds in four of the known ones."""
    docs = corpus_table(spark, folder, "documents")
    found = languages.predict_languages(docs, language_model(docs))
    return found.select("doc_id", _in_fold(4, 2).alias("held_out"), "lang_pred", "score", "shares")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from four folds in five."""
    scores = bilinear_model.text_scores(corpus_table(spark, folder, "documents"), _fold(5) != 1)
    return scores.withColumn("held_out", _in_fold(5, 1))
