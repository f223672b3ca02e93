"""The operators of this package, each over the whole table it is made for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnslens.llm import (exact_top_k, mixing, near_duplicates, packing, permutation_index, pii, quality, quality_rules,
                         secrets, token_counts, url_filter)


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which personal data does each document hold, and where?"""
    return pii.pii_report(_read(spark, sf_dir, "documents"))


def token_counts_by_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens has each document, and which exceed a context of 4096?"""
    return token_counts.token_report(_read(spark, sf_dir, "documents"))


def exact_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector."""
    return exact_top_k.top_inner_products(_read(spark, sf_dir, "embeddings"))


def approximate_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector."""
    return permutation_index.near_neighbours(_read(spark, sf_dir, "embeddings"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words does the training mix take from each document?"""
    return mixing.mix_report(_read(spark, sf_dir, "documents"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are near duplicates, and of how many others?"""
    return near_duplicates.duplicate_report(_read(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How good is each document?"""
    return quality.quality_report(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "labels"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages may be used, by the rules for their URLs?"""
    return url_filter.url_verdicts(_read(spark, sf_dir, "pages"), url_filter.crawl_rules(spark))


def leaked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which secrets does each document hold, and where?"""
    return secrets.secret_report(_read(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """In which training sequences does each part of each document stand?"""
    return packing.packing_report(_read(spark, sf_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are prose, by plain rules and by their make-up?"""
    return quality_rules.rules_report(_read(spark, sf_dir, "documents"))
