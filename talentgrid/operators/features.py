"""Per-worker derived features: behavioural and socio-economic indices,
the model feature vector and two rule-based labels.

Everything here is a narrow projection: no shuffle, all inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentgrid import schemas
from talentgrid.functions.expressions import clamp, eq_exact, r1, r2


def behavioral_columns() -> dict[str, Column]:
    """behavioral_avg (mean of the non-null signals), output_to_learning_ratio,
    consistency_score and digital_economic_index."""
    present = [F.when(F.col(s).isNotNull(), 1).otherwise(0) for s in schemas.SIGNALS]
    total = [F.coalesce(F.col(s), F.lit(0.0)) for s in schemas.SIGNALS]
    n = sum(present[1:], present[0])
    s = sum(total[1:], total[0])
    return {
        "behavioral_avg": r1(F.when(n > 0, s / n.cast("double"))),
        "output_to_learning_ratio": r2(F.try_divide(F.col("creation_output"),
                                                    F.col("learning_behavior") + F.lit(1.0))),
        "consistency_score": r1(F.col("experience_consistency") * F.col("offline_capability")
                                / F.lit(100.0)),
        "digital_economic_index": r1((F.col("digital_presence") + F.col("economic_activity"))
                                     / F.lit(2.0)),
    }


def socioeconomic_columns() -> dict[str, Column]:
    """digital_index, economic_activity_index and opportunity_gap."""
    return {
        "digital_index": r1(F.col("internet_penetration") * F.col("urban_population_percent")
                            / F.lit(100.0)),
        "economic_activity_index": r2(F.col("per_capita_income") * F.col("workforce_participation")
                                      / F.lit(100000.0)),
        "opportunity_gap": r1(F.col("literacy_rate") - F.col("unemployment_rate")),
    }


def behavioral_features(df: DataFrame) -> DataFrame:
    return df.withColumns(behavioral_columns())


def socioeconomic_features(df: DataFrame) -> DataFrame:
    return df.withColumns(socioeconomic_columns())


def with_model_features(df: DataFrame) -> DataFrame:
    """Add the seven derived features next to the base ones."""
    return df.withColumns({**behavioral_columns(), **socioeconomic_columns()})


def feature_array(columns=schemas.MODEL_FEATURES, null_as: float = 0.0) -> Column:
    """The features as ARRAY<DOUBLE>, a NULL feature counting as ``null_as``."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(null_as)) for c in columns])


def feature_matrix(clean: DataFrame, label_default: float = 50.0) -> DataFrame:
    """profile_id, the 17 features as an array (NULL as 0) and the label
    (skill_score, ``label_default`` when NULL)."""
    return with_model_features(clean).select(
        "profile_id",
        feature_array().alias("features"),
        F.coalesce(F.col("skill_score"), F.lit(label_default)).alias("label"))


def weighted_skill_score_column() -> Column:
    """0.2 x (creation + learning + innovation + experience)
    + 0.1 x (digital + offline), clamped to [0, 100]; NULL if any is NULL."""
    core = (F.col("creation_output") + F.col("learning_behavior")
            + F.col("innovation_problem_solving") + F.col("experience_consistency"))
    extra = F.col("digital_presence") + F.col("offline_capability")
    return clamp(F.lit(0.2) * core + F.lit(0.1) * extra, 0.0, 100.0)


def hidden_talent_label_column(score_threshold: float = 65.0) -> Column:
    """Rural, score above the threshold and Limited digital access (exact
    labels; NULL is false)."""
    return (eq_exact("area_type", "Rural")
            & F.coalesce(F.col("skill_score") > F.lit(score_threshold), F.lit(False))
            & eq_exact("digital_access", "Limited"))
