"""Corpus reports over the tables of one folder, one function of (spark, folder) each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.llm import (decontamination, jaccard_join, language, packing, personal_data, quality,
                            quality_rules, repeats, search, secret_scan, token_files)
from talentgrid.llm.tokens import tokenizer_path
from talentgrid.session import scratch_path

BYTE_TOKENIZER, BYTE_END_ID = "byte_bpe_50k.json", 2
WORD_TOKENIZER, WORD_END_ID = "word_bpe_49k.json", 1


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items?"""
    found = decontamination.benchmark_overlap(table(spark, sf_dir, "documents"),
                                              table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def corpus_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, and report what they hold when read back."""
    path = scratch_path(spark, "token-files", uuid.uuid4().hex)
    token_files.write_token_files(table(spark, sf_dir, "documents"), path,
                                  tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID)
    return token_files.token_file_digests(spark, path)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where does each piece of each document lie in the packed training sequences?"""
    return packing.pack_documents(table(spark, sf_dir, "documents"),
                                  tokenizer_path(WORD_TOKENIZER), WORD_END_ID)


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts of the corpus a document belongs to."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which language is each document in? Learned from three quarters of the labels."""
    docs = table(spark, sf_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    net = language.fit_language_model(docs.where(~held_out))
    return language.identify_language(docs, net).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How good is each document? Learned from four fifths of the labels."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = quality.fit_quality_model(docs.where(~held_out), labels.where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def _span_digests(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Number of pattern matches by kind, their digest, and all spans as text."""
    base = F.filter("spans", lambda s: s["found_by"] == "pattern")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, kinds),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where do documents hold e-mail and IP addresses, card and phone numbers?"""
    docs = table(spark, sf_dir, "documents")
    field = personal_data.fit_personal_data_model(docs)
    return _span_digests(personal_data.find_personal_data(docs, field), personal_data.KINDS)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where do documents hold passwords, keys and other credentials?"""
    docs = table(spark, sf_dir, "documents")
    model = secret_scan.fit_randomness_model(docs)
    return _span_digests(secret_scan.find_secrets(docs, model), list(secret_scan.PATTERNS))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules and read like documents labelled good?"""
    trusted = table(spark, sf_dir, "labels").where("quality = 1")
    return quality_rules.apply_quality_rules(table(spark, sf_dir, "documents"), trusted)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents share at least 85 % of their four-word shingles, directly or in steps?"""
    return jaccard_join.similar_groups(table(spark, sf_dir, "documents"), n=4, percent=85)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document once strings of 200 bytes that occur twice are cut?"""
    return repeats.cut_repeats(table(spark, sf_dir, "documents"), length=200)


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which ten documents match each benchmark item best by their terms?"""
    return search.rank_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), k=10)
