"""Questionnaire answers turned into signal values and a baseline assessment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from talentgrid import schemas
from talentgrid.functions.expressions import literal_table
from talentgrid.operators import scoring

# Signal value of answer options 1..5, per question.
OPTION_VALUES = {
    "learning_behavior": [20, 40, 60, 80, 95],
    "creation_output": [10, 30, 55, 75, 90],
    "innovation_problem_solving": [15, 35, 55, 75, 92],
    "digital_presence": [10, 25, 45, 65, 85],
    "economic_activity": [15, 35, 50, 65, 85],
    "collaboration_community": [15, 35, 55, 75, 90],
    "experience_consistency": [20, 40, 55, 75, 92],
    "offline_capability": [20, 40, 55, 75, 92],
}
LOOKUP_SCHEMA = StructType([StructField("signal", StringType()),
                            StructField("option", IntegerType()),
                            StructField("value", DoubleType())])


def option_table(spark: SparkSession) -> DataFrame:
    """The (signal, option, value) lookup as a 40-row table."""
    rows = [(s, i + 1, float(v)) for s, vals in OPTION_VALUES.items() for i, v in enumerate(vals)]
    return literal_table(spark, rows, LOOKUP_SCHEMA)


def questionnaire_scores(responses: DataFrame, options: DataFrame) -> DataFrame:
    """One row per respondent: the eight signals from the latest valid answer
    to each question (NULL when unanswered) and how many were answered.

    Invalid rows (unknown signal name, option outside 1..5) are dropped by
    the inner join with the 40-row lookup, which is broadcast. One aggregate
    keyed by respondent takes, per question, the value of the latest answer
    (``max_by`` over that question's rows only), partially aggregated in
    every task, so there is one shuffle.
    """
    valid = responses.join(F.broadcast(options), ["signal", "option"], "inner")
    latest = {s: F.max_by(F.when(F.col("signal") == s, F.col("value")),
                          F.when(F.col("signal") == s, F.col("answered_at")))
              for s in schemas.SIGNALS}
    wide = valid.groupBy("profile_id").agg(*[v.alias(k) for k, v in latest.items()])
    answered = sum([F.col(s).isNotNull().cast("int") for s in schemas.SIGNALS[1:]],
                   F.col(schemas.SIGNALS[0]).isNotNull().cast("int"))
    return wide.select("profile_id", *schemas.SIGNALS, answered.cast("int").alias("answered"))


def profile_agreement(scores: DataFrame, latest: DataFrame, threshold: float = 30.0) -> DataFrame:
    """How far respondents rate themselves above (or below) the signals on their profile.

    Differences are null where either side has no value. ``disagrees`` tells whether their
    mean size exceeds ``threshold``; it is null when nothing could be compared.
    """
    known = latest.select("profile_id", F.struct(*schemas.SIGNALS).alias("on profile"))
    rows = scores.join(known, "profile_id", "left").select(
        "profile_id", *((F.col(s) - F.col(f"on profile.{s}")).alias(s) for s in schemas.SIGNALS))
    sizes = F.array_compact(F.array(*(F.abs(s) for s in schemas.SIGNALS)))
    mean = F.try_divide(F.aggregate(sizes, F.lit(0.0), lambda a, b: a + b), F.size(sizes))
    return rows.select("*", F.size(sizes).alias("compared"), mean.alias("mean_abs_difference"),
                       (mean > threshold).alias("disagrees"))


def questionnaire_assessment(scores: DataFrame) -> DataFrame:
    """Baseline score (unanswered signals, learning hours and projects count
    as 50) and the workforce bands of each respondent."""
    score = scoring.baseline_score([F.col(s) for s in schemas.SIGNALS]
                                   + [F.lit(None).cast("double")] * 2)
    out = scores.select("profile_id", score.alias("score"), "learning_behavior")
    s = F.col("score")
    return out.select("profile_id", "score",
                      scoring.level_band(s).alias("level"),
                      scoring.work_capacity_band(s).alias("work_capacity"),
                      scoring.risk_level_band(s).alias("risk_level"),
                      scoring.growth_potential_band(F.coalesce(F.col("learning_behavior"),
                                                               F.lit(0.0)))
                      .alias("growth_potential"))
