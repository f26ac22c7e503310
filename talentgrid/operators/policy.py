"""Policy metrics, rule-based recommendations and scenario simulation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from talentgrid.functions.expressions import in_exact, pct, r1
from talentgrid.operators.regional import (LOW_DIGITAL_ACCESS, RISK_WEIGHTS,
                                           hidden_talent_predicate)

TARGET_SKILL = 75.0
HIGH_PRIORITY_RATE = 15.0
IMPACT_PER_RATE_POINT = 2.5

# Policy rule table: metric tests, action, impact estimate, confidence,
# priority score and reason template. The template's placeholders are the
# metrics rounded to 1 decimal.
POLICY_RULES = [
    {"when": "digital_access_level > 40",
     "action": "Deploy Rural Broadband Infrastructure",
     "impact": "+12% digital participation", "confidence": 0.82, "priority": 85,
     "reason": "Low digital access detected ({digital_access_level}% limited connectivity)"},
    {"when": "hidden_talent_rate > 15 AND migration_risk > 60",
     "action": "Establish Local Employment Hubs",
     "impact": "+18% talent retention", "confidence": 0.78, "priority": 92,
     "reason": ("High hidden talent ({hidden_talent_rate}%) with migration risk "
                "({migration_risk}%)")},
    {"when": "skill_gap > 10",
     "action": "Launch State Skilling Programs",
     "impact": "+8-10 pts avg skill score", "confidence": 0.75, "priority": 70,
     "reason": "Skill gap of {skill_gap} points detected"},
    {"when": "migration_risk > 50",
     "action": "Industry Partnership Incentives",
     "impact": "+22% local employment", "confidence": 0.71, "priority": 80,
     "reason": "High migration risk ({migration_risk}%) indicates opportunity gap"},
]

# Scenario multipliers of the rounded risk factors: (divide, deficit, migration).
POLICY_SCENARIOS = [
    ("Broadband", 0.7, 1.0, 0.9),
    ("Skilling", 1.0, 0.75, 1.0),
    ("Hubs", 1.0, 1.0, 0.6),
]


def policy_metrics(clean: DataFrame) -> DataFrame:
    """Per state, unrounded: digital access level, hidden-talent rate, the
    migration risk (the same measure) and the skill gap to 75."""
    return clean.groupBy("state").agg(
        pct(in_exact("digital_access", LOW_DIGITAL_ACCESS)).alias("digital_access_level"),
        pct(hidden_talent_predicate()).alias("hidden_talent_rate"),
        F.avg("skill_score").alias("_mean")) \
        .select("state", "digital_access_level", "hidden_talent_rate",
                F.col("hidden_talent_rate").alias("migration_risk"),
                (F.lit(TARGET_SKILL) - F.col("_mean")).alias("skill_gap"))


def policy_summary(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "state",
        r1(F.col("hidden_talent_rate") * F.lit(IMPACT_PER_RATE_POINT)).alias("economic_impact"),
        F.when(F.col("hidden_talent_rate") > F.lit(HIGH_PRIORITY_RATE), "High")
        .otherwise("Medium").alias("implementation_priority"))


def _reason(template: str):
    """format_string over metrics rounded half-even first, so '%.1f' never
    re-rounds a tie differently."""
    parts, args, rest = [], [], template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        parts.append(head.replace("%", "%%"))
        parts.append("%.1f")
        args.append(r1(name))
    parts.append(rest.replace("%", "%%"))
    return F.format_string("".join(parts), *args)


def policy_recommendations(metrics: DataFrame) -> DataFrame:
    """Zero to four actions per state: one row per (state, rule that holds).

    Every rule becomes a struct that is present only when its test holds;
    the array of them is compacted and exploded, so the per-state metrics
    are read once whatever the number of rules.
    """
    actions = []
    for rule in POLICY_RULES:
        actions.append(F.when(F.expr(rule["when"]), F.struct(
            F.lit(rule["action"]).alias("recommended_action"),
            _reason(rule["reason"]).alias("reason"),
            F.lit(rule["impact"]).alias("impact_estimate"),
            F.lit(rule["confidence"]).cast("double").alias("confidence"),
            F.lit(rule["priority"]).cast(IntegerType()).alias("priority_score"))))
    rows = metrics.select("state", F.explode(F.array_compact(F.array(*actions))).alias("r"))
    return rows.select("state", "r.recommended_action", "r.reason", "r.impact_estimate",
                       "r.confidence", "r.priority_score")


def policy_scenarios(risk: DataFrame, scenarios: list[tuple] | None = None) -> DataFrame:
    """Every state under every scenario: the risk recomputed from the
    rounded factors after the scenario's multipliers.

    The scenarios are a fixed handful of (policy, divide, deficit, migration)
    multipliers, attached to every region row as an array and exploded, so
    no join is needed.
    """
    scenarios = scenarios or POLICY_SCENARIOS
    w = RISK_WEIGHTS
    options = F.array(*[F.struct(F.lit(p).alias("policy"), F.lit(float(a)).alias("fd"),
                                 F.lit(float(b)).alias("fs"), F.lit(float(c)).alias("fm"))
                        for p, a, b, c in scenarios])
    rows = risk.select("state", "risk_score", "digital_divide", "skill_deficit", "migration",
                       F.explode(options).alias("sc"))
    d = F.col("digital_divide") * F.col("sc.fd")
    s = F.col("skill_deficit") * F.col("sc.fs")
    m = F.col("migration") * F.col("sc.fm")
    new = (F.lit(w["digital_divide"]) * d + F.lit(w["skill_deficit"]) * s
           + F.lit(w["migration"]) * m)
    return rows.select(
        "state", F.col("sc.policy").alias("policy"),
        r1("risk_score").alias("original_risk"),
        r1(new).alias("simulated_risk"),
        r1(F.col("risk_score") - new).alias("reduction"),
        r1(F.col("digital_divide") - d).alias("digital_divide_drop"),
        r1(F.col("skill_deficit") - s).alias("skill_deficit_drop"),
        r1(F.col("migration") - m).alias("migration_drop"))
