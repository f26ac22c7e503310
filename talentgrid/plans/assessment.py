"""Jobs that assess workers, requests, evidence and questionnaire answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid import schemas
from talentgrid.operators import evidence as ev
from talentgrid.operators import questionnaire as qn
from talentgrid.operators import requests as rq
from talentgrid.operators import scoring
from talentgrid.operators.versions import once_per_key
from talentgrid.plans.views import folder_tag, input_fingerprint, latest_profiles
from talentgrid.session import scratch_path
from talentgrid.sources.tables import read_table, table_path


def _scored_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest profile versions that carry a score."""
    return latest_profiles(spark, base_dir).filter(F.col("skill_score").isNotNull())


def explain_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top positive and negative feature impacts of every latest profile."""
    return scoring.explain_factors(latest_profiles(spark, base_dir))


def prediction_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confidence and trust level of every latest profile."""
    cols = scoring.prediction_confidence(F.col("experience_consistency"))
    return latest_profiles(spark, base_dir).select(
        "profile_id", cols["confidence"].alias("confidence"), cols["trust"].alias("trust"))


def hidden_talent_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hidden-talent flag and reason of every scored latest profile."""
    cols = scoring.hidden_talent_flag(F.col("skill_score"), F.col("area_type"),
                                      F.col("digital_access"))
    return _scored_profiles(spark, base_dir).select(
        "profile_id", cols["is_hidden_talent"].alias("is_hidden_talent"),
        cols["reason"].alias("reason"))


def migration_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Migration risk and reason of every scored latest profile."""
    cols = scoring.migration_risk(F.col("skill_score"), F.col("opportunity_level"))
    return _scored_profiles(spark, base_dir).select(
        "profile_id", cols["risk"].alias("risk"), cols["reason"].alias("reason"))


def workforce_assessment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level, capacity, risk and growth bands of every scored profile."""
    cols = scoring.workforce_assessment(F.col("skill_score"), F.col("learning_behavior"))
    return _scored_profiles(spark, base_dir).select(
        "profile_id", *[v.alias(k) for k, v in cols.items()])


def action_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered improvement actions of every scored latest profile."""
    return scoring.action_recommendations(_scored_profiles(spark, base_dir))


def opportunity_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training, scheme, platform and digital suggestions per profile."""
    cols = scoring.opportunity_matches(F.col("skill_score"), F.col("domain"))
    out = _scored_profiles(spark, base_dir).select(
        "profile_id", *[v.alias(k) for k, v in cols.items()])
    return out.select("profile_id", "training", "schemes", "platforms", "digital",
                      *[F.size(k).cast("int").alias(f"{k}_count")
                        for k in ("training", "schemes", "platforms", "digital")])


def domain_reasoning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Domain explanation sentence of every latest profile."""
    cols = scoring.domain_reasoning(F.col("domain"))
    return latest_profiles(spark, base_dir).select(
        "profile_id", *[v.alias(k) for k, v in cols.items()])


# ------------------------------------------------------ scoring requests

def unique_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assessment requests, repeated deliveries of a request_id once."""
    return once_per_key(read_table(spark, base_dir, "assessment_requests"), "request_id")


def complete_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request with its gaps filled from the worker's profile of that time."""
    return rq.complete_requests(read_table(spark, base_dir, "assessment_requests"),
                                read_table(spark, base_dir, "profiles"))


def baseline_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-free score of every scoring request."""
    req = unique_requests(spark, base_dir)
    score = scoring.baseline_score([F.col(f"signals.{c}") for c in schemas.BASE_FEATURES])
    return req.select("request_id", score.alias("score"), F.lit(50.0).alias("confidence"))


def score_requests_by_rules(requests: DataFrame) -> DataFrame:
    """Model-free request scoring: baseline score, flags and bands."""
    score = scoring.baseline_score([F.col(f"signals.{c}") for c in schemas.BASE_FEATURES])
    s = F.col("score")
    hidden = scoring.hidden_talent_flag(s, F.col("context.area_type"),
                                        F.col("context.digital_access"))
    mig = scoring.migration_risk(s, F.col("context.opportunity_level"))
    conf = scoring.prediction_confidence(F.col("signals.experience_consistency"))
    return (requests.select("request_id", "signals", "context", score.alias("score"))
            .select("request_id", "score",
                    hidden["is_hidden_talent"].alias("is_hidden_talent"),
                    mig["risk"].alias("migration_risk"),
                    scoring.level_band(s).alias("level"),
                    scoring.work_capacity_band(s).alias("work_capacity"),
                    conf["confidence"].alias("confidence")))


# -------------------------------------------------------------- evidence

def proof_of_work_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proof-of-work score and level of every evidence submission."""
    evid = once_per_key(read_table(spark, base_dir, "evidence"), "evidence_id")
    return ev.proof_of_work_score(evid)


def latest_proof_of_work(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each worker's current proof of work and number of submissions.

    Scored submissions are merged into a table per worker, so an older submission never
    replaces a newer one and merging the same input again changes nothing.
    """
    target = scratch_path(spark, "tables", "proof_of_work", folder_tag(base_dir))
    scored = ev.proof_of_work_score(read_table(spark, base_dir, "evidence"), keep=("submitted_at",))
    ev.merge_submissions(scored, input_fingerprint(spark, table_path(base_dir, "evidence")), target)
    return ev.read_workers(spark, target)


def verified_hidden_talent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hidden-talent workers with their latest proof of work."""
    return ev.verified_hidden_talent(hidden_talent_flag(spark, base_dir),
                                     latest_proof_of_work(spark, base_dir))


# --------------------------------------------------------- questionnaire

def questionnaire_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight signals of every respondent from their latest answers."""
    return qn.questionnaire_scores(read_table(spark, base_dir, "responses"),
                                   qn.option_table(spark))


def questionnaire_assessment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline score and workforce bands of every respondent."""
    return qn.questionnaire_assessment(questionnaire_scores(spark, base_dir))


def questionnaire_profile_agreement(spark: SparkSession, base_dir: str, threshold: float = 30.0) -> DataFrame:
    """Do workers rate themselves as their profiles do? Differences per signal."""
    return qn.profile_agreement(questionnaire_scores(spark, base_dir), latest_profiles(spark, base_dir), threshold)


def region_verified_talent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hidden-talent workers per region and the share with verified proof of
    work; the region is the one on the worker's latest profile."""
    return ev.verified_talent_by_region(verified_hidden_talent(spark, base_dir),
                                        latest_profiles(spark, base_dir))
