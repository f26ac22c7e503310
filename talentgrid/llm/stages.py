"""Stages of the corpus pipeline: functions of (spark, docs, folder) that return documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.llm import decontamination, jaccard_join, language, packing, secret_scan
from talentgrid.llm.queries import WORD_END_ID, WORD_TOKENIZER, table
from talentgrid.llm.tokens import tokenizer_path


def _row_key() -> Column:
    """Tells rows apart where doc_ids repeat or are null; smaller doc_ids first, null last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with the key of their row as doc_id, for operators that report by doc_id."""
    return docs.select(_row_key().alias("doc_id"), "text")


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not in the only column of ``keys``."""
    return docs.join(keys.toDF("key of the dropped row").distinct(),
                     _row_key() == F.col("key of the dropped row"), "left_anti")


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the language of documents that have none, and drop those that are in none at all."""
    return language.keep_identified(docs, language.fit_language_model(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of similar ones.

    Each row is judged by its own text, also where doc_ids repeat. A row without a doc_id
    stays only if no similar one has a doc_id. Rows that repeat both doc_id and text are
    one document.
    """
    groups = jaccard_join.similar_groups(_keyed(docs))
    return _without(docs, groups.where("component_id != doc_id").select("doc_id")).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.benchmark_overlap(_keyed(docs), table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("n_hit > 0").select("doc_id"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; all documents stay."""
    return secret_scan.mask_secrets(docs, secret_scan.fit_randomness_model(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all remaining documents into training sequences; returns their pieces."""
    return packing.pack_documents(docs, tokenizer_path(WORD_TOKENIZER), WORD_END_ID)
