"""Prepare a document corpus for training: each stage works on what the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentgrid.llm import stages
from talentgrid.llm.tables import stored

STAGES = [
    ("language", stages.keep_languages),
    ("similar documents", stages.keep_one_of_similar),
    ("contamination", stages.drop_contaminated),
    ("secrets", stages.mask_secrets),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
