"""Explicit schemas and column groups of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)

# The eight behavioural signals, in the order every feature vector uses.
SIGNALS = [
    "creation_output", "learning_behavior", "experience_consistency",
    "economic_activity", "innovation_problem_solving", "collaboration_community",
    "offline_capability", "digital_presence",
]
# The ten base features: the signals, then learning hours and projects.
BASE_FEATURES = SIGNALS + ["learning_hours", "projects"]
CATEGORICALS = ["state", "domain", "area_type", "digital_access", "opportunity_level"]
SOCIO_ECONOMIC = [
    "internet_penetration", "urban_population_percent", "per_capita_income",
    "workforce_participation", "literacy_rate", "unemployment_rate",
]
TARGET = "skill_score"
# Columns a profile table must carry before training (22 names).
REQUIRED_PROFILE_COLUMNS = BASE_FEATURES + [TARGET] + CATEGORICALS + SOCIO_ECONOMIC
# Numeric profile columns that the clean view fills with medians.
MEDIAN_FILLED = BASE_FEATURES + [TARGET]
BEHAVIORAL_DERIVED = ["behavioral_avg", "output_to_learning_ratio",
                      "consistency_score", "digital_economic_index"]
SOCIO_DERIVED = ["digital_index", "economic_activity_index", "opportunity_gap"]
# The 17 model features: ten base features, then the seven derived ones.
MODEL_FEATURES = BASE_FEATURES + BEHAVIORAL_DERIVED + SOCIO_DERIVED

PROFILES = StructType([
    StructField("profile_id", LongType()),
    StructField("submitted_at", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("state", StringType()),
    StructField("domain", StringType()),
    StructField("area_type", StringType()),
    StructField("opportunity_level", StringType()),
    StructField("digital_access", StringType()),
    StructField("infrastructure_score", LongType()),
    *[StructField(s, DoubleType()) for s in SIGNALS],
    StructField("learning_hours", DoubleType()),
    StructField("experience_years", DoubleType()),
    StructField("projects", LongType()),
    StructField("github_repos", LongType()),
    StructField("hackathons", LongType()),
    StructField("skill_score", DoubleType()),
    StructField("skill_history", StringType()),
    *[StructField(s, DoubleType()) for s in SOCIO_ECONOMIC],
])

REQUEST_SIGNALS = StructType(
    [StructField(s, DoubleType()) for s in SIGNALS]
    + [StructField("learning_hours", DoubleType()), StructField("projects", DoubleType())])
REQUEST_CONTEXT = StructType([StructField(c, StringType()) for c in
                              ["state", "domain", "area_type", "digital_access",
                               "opportunity_level"]])
ASSESSMENT_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("requested_at", TimestampType()),
    StructField("profile_id", LongType()),
    StructField("signals", REQUEST_SIGNALS),
    StructField("context", REQUEST_CONTEXT),
])

EVIDENCE_DOCUMENTS = ["work_photos", "training_certificate", "upi_screenshot",
                      "business_license"]
EVIDENCE_BUSINESS = ["monthly_customers", "income_range", "business_name",
                     "platform_presence"]
EVIDENCE = StructType([
    StructField("evidence_id", LongType()),
    StructField("profile_id", LongType()),
    StructField("submitted_at", TimestampType()),
    StructField("documents", StructType([StructField(c, BooleanType())
                                         for c in EVIDENCE_DOCUMENTS])),
    StructField("business_info", StructType([StructField(c, StringType())
                                             for c in EVIDENCE_BUSINESS])),
])

RESPONSES = StructType([
    StructField("profile_id", LongType()),
    StructField("signal", StringType()),
    StructField("option", IntegerType()),
    StructField("answered_at", TimestampType()),
])

# The seven indicator measures; the first six are model features and the last
# is the unemployment target.
INDICATOR_FEATURES = ["Literacy_Rate", "Internet_Penetration", "Workforce_Participation",
                      "Urban_Population_Percent", "Per_Capita_Income",
                      "Skill_Training_Count"]
INDICATOR_TARGET = "Unemployment_Rate"
INDICATOR_MEASURES = INDICATOR_FEATURES + [INDICATOR_TARGET]
INDICATORS_RAW = StructType(
    [StructField("State", StringType()), StructField("District", StringType()),
     StructField("Year", LongType())]
    + [StructField(c, StringType()) for c in INDICATOR_MEASURES])

# Request columns in the order of INDICATOR_FEATURES (the urban column is
# shortened in requests).
REQUEST_INDICATORS = ["literacy_rate", "internet_penetration", "workforce_participation",
                      "urban_population", "per_capita_income", "skill_training_count"]
INDICATOR_REQUESTS = StructType(
    [StructField("request_id", LongType()), StructField("requested_at", TimestampType())]
    + [StructField(c, DoubleType()) for c in REQUEST_INDICATORS])

DEMAND = StructType([StructField("domain", StringType()),
                     StructField("demand_index", DoubleType())])

TABLE_SCHEMAS = {
    "profiles": PROFILES,
    "assessment_requests": ASSESSMENT_REQUESTS,
    "evidence": EVIDENCE,
    "responses": RESPONSES,
    "indicators": INDICATORS_RAW,
    "indicator_requests": INDICATOR_REQUESTS,
    "demand": DEMAND,
}

HISTORY = ArrayType(DoubleType())
