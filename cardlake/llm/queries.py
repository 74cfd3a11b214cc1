"""Corpus jobs by name: each takes (spark, folder of Parquet tables) and covers the whole of its tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardlake.llm import (block_labeller, decontamination, inner_product_search, language, language_model, sentencepiece_codec,
                          sharding, simhash, toxicity, url_rules)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is blocked or allowed, and by which rule."""
    return url_rules.judge_urls(_table(spark, folder, "pages"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return block_labeller.extract_text(_table(spark, folder, "pages"))


def piece_ids(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids; the model file defaults to one in the folder TOKENIZER_DIR names."""
    return sentencepiece_codec.tokenize_documents(_table(spark, folder, "documents"), model_file or default_model())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return inner_product_search.top_products(_table(spark, folder, "embeddings"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of eight shards of equal size."""
    return sharding.shard_documents(_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document are passages of benchmark items, and of which."""
    return decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is."""
    return toxicity.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    return language.predict_languages(_table(spark, folder, "documents"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's text is under a word model of the corpus."""
    return language_model.score_texts(_table(spark, folder, "documents"))
