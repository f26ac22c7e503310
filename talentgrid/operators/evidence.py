"""Proof-of-work scoring of evidence submissions."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from talentgrid import schemas
from talentgrid.functions.expressions import strip_unicode
from talentgrid.operators.versions import latest_per_key
from talentgrid.streaming.upsert import read_current, upsert_batch

POINTS_PER_DOCUMENT = 20
# Bonus points for business details that are non-blank after stripping.
DETAIL_BONUS = {"monthly_customers": 5, "income_range": 5, "business_name": 3}
# Platform bonus by exact platform text; '', 'none' and NULL give nothing and
# any other text gives OTHER_PLATFORM_BONUS.
PLATFORM_BONUS = {"whatsapp": 3, "google_business": 5, "marketplace": 5, "multiple": 7}
NO_PLATFORM = ("", "none")
OTHER_PLATFORM_BONUS = 2
MAX_SCORE = 100

WORKER_SCHEMA = StructType([
    StructField("profile_id", LongType()), StructField("evidence_id", LongType()),
    StructField("submitted_at", TimestampType()), StructField("score", IntegerType()),
    StructField("level", StringType()), StructField("submissions", LongType())])
WORKER_ORDER = ("submissions", "submitted_at", "evidence_id")


def _doc_count() -> Column:
    flags = [F.coalesce(F.col(f"documents.{d}"), F.lit(False)).cast("int")
             for d in schemas.EVIDENCE_DOCUMENTS]
    return sum(flags[1:], flags[0])


def _platform_bonus(platform: Column) -> Column:
    expr = F.when(platform.isNull() | platform.isin(list(NO_PLATFORM)), F.lit(0))
    for name, pts in PLATFORM_BONUS.items():
        expr = expr.when(platform == F.lit(name), F.lit(pts))
    return expr.otherwise(F.lit(OTHER_PLATFORM_BONUS))


def proof_of_work_score(evidence: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per submission: documents, capped score, verification level, whether a
    source is verified and whether business details were given. Columns in
    ``keep`` pass through unchanged."""
    docs = _doc_count()
    bonus = F.lit(0)
    for field, pts in DETAIL_BONUS.items():
        text = F.col(f"business_info.{field}")
        filled = F.coalesce(F.length(strip_unicode(text)) > 0, F.lit(False))
        bonus = bonus + F.when(filled, F.lit(pts)).otherwise(F.lit(0))
    platform = F.col("business_info.platform_presence")
    score = F.least(docs * F.lit(POINTS_PER_DOCUMENT) + bonus + _platform_bonus(platform),
                    F.lit(MAX_SCORE))
    provided = None
    for field in schemas.EVIDENCE_BUSINESS:
        text = F.col(f"business_info.{field}")
        given = F.coalesce(text != F.lit(""), F.lit(False))
        provided = given if provided is None else provided | given
    return evidence.select(
        "evidence_id", "profile_id",
        docs.cast("int").alias("documents"),
        score.cast("int").alias("score"),
        F.when(docs >= 2, "High").when(docs == 1, "Medium").otherwise("Low").alias("level"),
        (docs > 0).alias("source_verified"),
        provided.alias("business_info_provided"), *keep)


def latest_proof_of_work(scored: DataFrame) -> DataFrame:
    """Per worker: the most recent submission (ties to the greatest id), its
    score and level, and the number of submissions.

    ``scored`` has one row per evidence_id, so counting rows counts distinct
    submissions. One aggregate keyed by profile_id does both, partially
    aggregated in every task: a worker with very many submissions is reduced
    map-side, and there is one shuffle and no join.
    """
    ordering = F.struct("submitted_at", "evidence_id")
    latest = (scored.filter(F.col("profile_id").isNotNull()).groupBy("profile_id")
              .agg(F.max_by(F.struct("evidence_id", "submitted_at", "score", "level"),
                            ordering).alias("_l"),
                   F.count(F.lit(1)).alias("submissions")))
    return latest.select("profile_id", "_l.evidence_id", "_l.submitted_at", "_l.score",
                         "_l.level", "submissions")


def merge_submissions(scored: DataFrame, name: int | str, target: str) -> None:
    """Merge a batch of scored submissions into the workers' table by profile_id.

    The batch is kept with those before it; only workers who occur in it get a new row, from
    all their submissions so far. Batches may come in any order or twice.
    """
    spark, submissions = scored.sparkSession, os.path.join(target, "submissions")
    upsert_batch(scored, name, submissions, "evidence_id")
    touched = spark.read.parquet(os.path.join(submissions, f"batch={name}")).select("profile_id").distinct()
    known = spark.read.schema(scored.schema).parquet(submissions).select(*scored.columns)
    theirs = latest_per_key(known.join(touched, "profile_id", "left_semi"), "evidence_id")
    upsert_batch(latest_proof_of_work(theirs), name, os.path.join(target, "workers"), order=WORKER_ORDER)


def read_workers(spark: SparkSession, target: str) -> DataFrame:
    """One row per worker of the merged table: their row that knows the most submissions."""
    return read_current(spark, os.path.join(target, "workers"), WORKER_SCHEMA, order=WORKER_ORDER)


def verified_hidden_talent(flags: DataFrame, proof: DataFrame) -> DataFrame:
    """Hidden-talent workers with their latest proof-of-work score and level."""
    hidden = flags.filter(F.col("is_hidden_talent")).select("profile_id", "reason")
    p = proof.select("profile_id", F.col("score").alias("proof_score"),
                     F.col("level").alias("proof_level"))
    return hidden.join(p, "profile_id", "left").select(
        "profile_id", "reason", "proof_score", "proof_level",
        F.coalesce(F.col("proof_level").isin("High", "Medium"), F.lit(False)).alias("verified"))


def verified_talent_by_region(verified: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region: hidden-talent workers, how many have verified proof of
    work, and that share (rounded to 1 decimal).

    ``verified`` is one row per hidden-talent worker; ``regions`` gives each
    worker's region (profile_id, state). Both are keyed by profile_id, so one
    join, then one partial aggregate on the region.
    """
    joined = verified.join(regions.select("profile_id", "state"), "profile_id", "left")
    out = joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("hidden_talent"),
        F.count_if(F.col("verified")).alias("verified"))
    share = F.lit(100.0) * F.col("verified") / F.col("hidden_talent")
    return out.select("state", "hidden_talent", "verified",
                      (F.rint(share * F.lit(10.0)) / F.lit(10.0) + F.lit(0.0))
                      .alias("verified_pct"))
