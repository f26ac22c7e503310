"""Per-region analytics over the clean profile view.

Each per-state job is one hash aggregate on ``state``: Spark computes partial
aggregates in every task and shuffles one row per (task, state), so even a
region that holds a large share of all rows costs nothing extra at the
shuffle. Results have one row per region (tens of rows), so joins between
them are broadcast by AQE without any size risk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.functions.expressions import (band, count_true, eq_exact, in_exact, pct,
                                              r1, round_half_even, strip_unicode)

# Risk weights of the three factors and the level thresholds.
RISK_WEIGHTS = {"digital_divide": 0.4, "skill_deficit": 0.4, "migration": 0.2}
RISK_LEVELS = [(50.0, "Critical"), (20.0, "Moderate")]
LOW_DIGITAL_ACCESS = ("Limited", "Occasional")
SKILL_DEFICIT_BELOW = 40.0
# Yearly productivity value of one hidden-talent worker, thousand rupees.
HIDDEN_TALENT_VALUE = 285.4
LOW_VOLUME_ROWS = 1000


def hidden_talent_predicate(score: str = "skill_score", threshold: float = 70.0) -> Column:
    """Skilled worker in a low-opportunity area (score > 70, opportunity Low)."""
    return F.coalesce(F.col(score) > F.lit(threshold), F.lit(False)) & \
        eq_exact("opportunity_level", "Low")


def risk_factors(group: str = "state") -> list[Column]:
    """Unrounded factor aggregates: profiles, divide, deficit, migration."""
    return [
        F.count(F.lit(1)).alias("profiles"),
        pct(in_exact("digital_access", LOW_DIGITAL_ACCESS)).alias("digital_divide"),
        pct(F.col("learning_behavior") < F.lit(SKILL_DEFICIT_BELOW)).alias("skill_deficit"),
        pct(hidden_talent_predicate()).alias("migration"),
    ]


def risk_score_expr(divide: Column, deficit: Column, migration: Column) -> Column:
    """Weighted risk score of the three factors."""
    w = RISK_WEIGHTS
    return (F.lit(w["digital_divide"]) * divide + F.lit(w["skill_deficit"]) * deficit
            + F.lit(w["migration"]) * migration)


def state_risk(clean: DataFrame, states: Sequence[str] | None = None) -> DataFrame:
    """Per state: the three risk factors, the weighted risk score and its
    level (banded on the unrounded score); outputs rounded to 1 decimal.
    With ``states``, only those regions are computed (the filter reaches the
    scan of a written clean table)."""
    if states is not None:
        clean = clean.filter(F.col("state").isin(list(states)))
    agg = clean.groupBy("state").agg(*risk_factors())
    score = risk_score_expr(F.col("digital_divide"), F.col("skill_deficit"), F.col("migration"))
    return agg.select(
        "state", "profiles",
        r1("digital_divide").alias("digital_divide"),
        r1("skill_deficit").alias("skill_deficit"),
        r1("migration").alias("migration"),
        r1(score).alias("risk_score"),
        band(score, RISK_LEVELS, "Low").alias("level"))


def risk_ranking(risk: DataFrame) -> DataFrame:
    """Regions by rounded risk score, highest first (ties by name), with the
    two main factors and the number of Critical regions on every row.

    The window has no partition key, but it runs over one row per region,
    whose number is bounded by the regions that exist, not by the data.
    """
    w = Window.orderBy(F.desc("risk_score"), F.asc("state"))
    whole = Window.partitionBy(F.lit(1))
    return risk.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "state", "risk_score", "level",
        F.col("digital_divide").alias("digital_divide_risk"),
        F.col("skill_deficit").alias("skill_imbalance_risk"),
        F.count_if(F.col("level") == "Critical").over(whole).alias("critical_states"))


def _per_state_counts(clean: DataFrame, trend_slope: Column) -> DataFrame:
    """Per state: the risk score and level plus the exact counts that the
    national figures add up (rows, rural rows, hidden talent, slopes)."""
    per_state = clean.groupBy("state").agg(
        *risk_factors(),
        count_true(eq_exact("area_type", "Rural")).alias("_rural"),
        count_true(hidden_talent_predicate()).alias("_hidden"),
        F.sum(trend_slope).alias("_slope_sum"),
        F.count(trend_slope).alias("_slope_n"))
    score = risk_score_expr(F.col("digital_divide"), F.col("skill_deficit"), F.col("migration"))
    return per_state.withColumn("risk_score", r1(score))


def _national_row(per_state: DataFrame) -> DataFrame:
    """One global aggregate over the per-state rows (a table of regions)."""
    rows = F.sum("profiles")
    return per_state.agg(
        F.coalesce(rows, F.lit(0)).cast("bigint").alias("profiles"),
        F.count("state").alias("states"),
        F.coalesce(round_half_even(F.try_divide(F.lit(100.0) * F.sum("_rural"), rows), 0),
                   F.lit(0.0)).cast("bigint").alias("rural_pct"),
        F.coalesce(r1(F.lit(100.0) - F.avg("risk_score")), F.lit(50.0)).alias("stability_index"),
        F.count_if(F.col("risk_score") > F.lit(50.0)).alias("critical_zones"),
        F.coalesce(r1(F.try_divide(F.lit(100.0) * F.sum("_hidden"), rows)), F.lit(0.0))
        .alias("hidden_talent_rate"),
        F.coalesce(r1(F.lit(12.0) * F.try_divide(F.sum("_slope_sum"), F.sum("_slope_n"))),
                   F.lit(0.0)).alias("skill_velocity"),
        F.coalesce(F.sum("_hidden"), F.lit(0)).cast("bigint").alias("hidden_talent_count"))


def national_kpis(clean: DataFrame, trend_slope: Column) -> DataFrame:
    """One row: stability index, critical zones, hidden-talent rate and skill
    velocity (12 x mean trend slope), from one per-state aggregate and one
    aggregate over its rows."""
    return _national_row(_per_state_counts(clean, trend_slope)).select(
        "stability_index", "critical_zones", "hidden_talent_rate", "skill_velocity")


def regional_analysis(clean: DataFrame) -> DataFrame:
    """Per state: innovation intensity, hidden-talent density, ecosystem
    balance and the most frequent domain (ties to the smallest name)."""
    metrics = clean.groupBy("state").agg(
        r1(F.avg("innovation_problem_solving")).alias("innovation_intensity"),
        r1(pct(hidden_talent_predicate())).alias("hidden_talent_density"),
        r1((F.avg("collaboration_community") + F.avg("economic_activity")) / F.lit(2.0))
        .alias("ecosystem_balance_score"))
    # Most frequent domain: count (state, domain) pairs, then pick per state.
    pairs = clean.filter(F.col("domain").isNotNull()).groupBy("state", "domain").count()
    top = pairs.groupBy("state").agg(
        F.min_by("domain", F.struct(-F.col("count"), F.col("domain"))).alias("specialization"))
    return (metrics.join(top, on=metrics["state"].eqNullSafe(top["state"]), how="left")
            .select(metrics["state"], "innovation_intensity", "hidden_talent_density",
                    "ecosystem_balance_score",
                    F.coalesce(F.col("specialization"), F.lit("General")).alias("specialization")))


def state_specialization(clean: DataFrame) -> DataFrame:
    """Per state: the domain with the highest mean score (ties to the smallest
    name), that mean, and the state's rural hidden-talent rate."""
    by_domain = clean.groupBy("state", "domain").agg(
        F.avg("skill_score").alias("mean_score"))
    # One row per (state, domain) remains, so the arg-max is cheap: the
    # smallest (-mean, name) is the highest mean with ties to the first name.
    best = (by_domain.filter(F.col("mean_score").isNotNull()).groupBy("state")
            .agg(F.min_by(F.struct("domain", "mean_score"),
                          F.struct(-F.col("mean_score"), F.col("domain"))).alias("_b"))
            .select("state", F.col("_b.domain").alias("domain"),
                    F.col("_b.mean_score").alias("mean_score")))
    rural = clean.groupBy("state").agg(
        r1(pct(eq_exact("area_type", "Rural")
               & F.coalesce(F.col("skill_score") > F.lit(65.0), F.lit(False))))
        .alias("hidden_talent_rate"))
    return (rural.join(best, on=rural["state"].eqNullSafe(best["state"]), how="left")
            .select(rural["state"], F.col("domain").alias("top_domain"),
                    r1("mean_score").alias("avg_skill"), "hidden_talent_rate"))


def dataset_summary(clean: DataFrame) -> DataFrame:
    """One row: profiles, distinct states, rural share (whole percent) and a
    low-volume warning."""
    return clean.agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count_distinct("state").alias("states"),
        F.coalesce(round_half_even(pct(eq_exact("area_type", "Rural")), 0), F.lit(0.0))
        .cast("bigint").alias("rural_pct"),
    ).withColumn("low_volume", F.col("profiles") < F.lit(LOW_VOLUME_ROWS))


def economic_impact(clean: DataFrame, value: float = HIDDEN_TALENT_VALUE) -> DataFrame:
    """One row: hidden-talent count, its yearly value and all profiles."""
    return clean.agg(
        count_true(hidden_talent_predicate()).alias("hidden_talent_count"),
        F.count(F.lit(1)).alias("total_profiles"),
    ).select("hidden_talent_count",
             r1(F.col("hidden_talent_count") * F.lit(value)).alias("economic_impact"),
             "total_profiles")


def economic_impact_top_states(clean: DataFrame, k: int = 5,
                               value: float = HIDDEN_TALENT_VALUE) -> DataFrame:
    """The k regions with the largest hidden-talent value (a top-k report)."""
    per_state = (clean.filter(hidden_talent_predicate())
                 .groupBy("state").agg(F.count(F.lit(1)).alias("hidden_talent_count"))
                 .withColumn("impact", r1(F.col("hidden_talent_count") * F.lit(value))))
    w = Window.orderBy(F.desc("impact"), F.asc("state"))
    return (per_state.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("rank", "state", "hidden_talent_count", "impact"))


def innovation_quintiles(analysis: DataFrame) -> DataFrame:
    """Five quantile classes of innovation intensity (NULL counts as 0).

    Cuts are linearly interpolated quantiles at 0.2..0.8 of the per-region
    values (one row per region, a bounded table), computed once and used as
    literals; class = number of cuts <= value.
    """
    vals = analysis.select("state", F.coalesce(F.col("innovation_intensity"), F.lit(0.0))
                           .alias("innovation_intensity"))
    cuts = vals.agg(F.percentile("innovation_intensity", [0.2, 0.4, 0.6, 0.8])).first()[0]
    x = F.col("innovation_intensity")
    classes = sum([(F.lit(c) <= x).cast("int") for c in (cuts or [])], F.lit(0))
    return vals.select("state", "innovation_intensity", classes.cast("int").alias("class"))


def state_risk_by_month(clean: DataFrame, time_col: str = "submitted_at") -> DataFrame:
    """Regional risk per calendar month of submission, with the change from
    the region's previous month that has profiles.

    Same factors, score and bands as ``state_risk``, grouped by (state,
    month) in one partial aggregate. The month-to-month change is a window
    over the aggregated rows (one per region and month), so a large region
    costs nothing extra there.
    """
    month = F.trunc(F.to_date(F.col(time_col)), "month")
    agg = clean.groupBy("state", month.alias("month")).agg(*risk_factors())
    score = risk_score_expr(F.col("digital_divide"), F.col("skill_deficit"), F.col("migration"))
    out = agg.select(
        "state", "month", "profiles",
        r1("digital_divide").alias("digital_divide"),
        r1("skill_deficit").alias("skill_deficit"),
        r1("migration").alias("migration"),
        r1(score).alias("risk_score"),
        band(score, RISK_LEVELS, "Low").alias("level"))
    w = Window.partitionBy("state").orderBy("month")
    return out.withColumn("risk_change", r1(F.col("risk_score")
                                            - F.lag("risk_score").over(w)))


def state_dashboard_single_pass(clean: DataFrame) -> DataFrame:
    """The dashboard from two aggregates of the clean view instead of one per
    report: every per-region measure in one ``groupBy(state)`` and both
    domain choices (most frequent, highest mean score) from one
    ``groupBy(state, domain)``. Same formulas as the separate reports."""
    per_state = clean.groupBy("state").agg(
        *risk_factors(),
        F.avg("innovation_problem_solving").alias("_innovation"),
        F.avg("skill_score").alias("_mean_score"))
    score = risk_score_expr(F.col("digital_divide"), F.col("skill_deficit"), F.col("migration"))
    per_state = per_state.select(
        "state", r1(score).alias("risk_score"), band(score, RISK_LEVELS, "Low").alias("level"),
        r1("_innovation").alias("innovation_intensity"),
        (F.lit(75.0) - F.col("_mean_score")).alias("skill_gap"))
    pairs = clean.groupBy("state", "domain").agg(F.count(F.lit(1)).alias("n"),
                                                  F.avg("skill_score").alias("mean_score"))
    picks = pairs.groupBy("state").agg(
        F.min_by(F.when(F.col("domain").isNotNull(), F.col("domain")),
                 F.when(F.col("domain").isNotNull(),
                        F.struct(-F.col("n"), F.col("domain")))).alias("specialization"),
        F.min_by(F.when(F.col("mean_score").isNotNull(),
                        F.struct("domain", "mean_score")),
                 F.when(F.col("mean_score").isNotNull(),
                        F.struct(-F.col("mean_score"), F.col("domain")))).alias("_top"))
    return (per_state.join(picks, per_state["state"].eqNullSafe(picks["state"]), "left")
            .select(per_state["state"], "risk_score", "level", "innovation_intensity",
                    F.coalesce(F.col("specialization"), F.lit("General")).alias("specialization"),
                    F.col("_top.domain").alias("top_domain"),
                    r1(F.col("_top.mean_score")).alias("avg_skill"), "skill_gap"))


def national_overview_single_pass(clean: DataFrame, trend_slope: Column) -> DataFrame:
    """The national row: data volume, stability, critical zones, hidden
    talent and its value, from one per-state aggregate of the clean view and
    one aggregate over the per-state rows."""
    return _national_row(_per_state_counts(clean, trend_slope)).select(
        "profiles", "states", "rural_pct",
        (F.col("profiles") < F.lit(LOW_VOLUME_ROWS)).alias("low_volume"),
        "stability_index", "critical_zones", "hidden_talent_rate", "skill_velocity",
        "hidden_talent_count",
        r1(F.col("hidden_talent_count") * F.lit(HIDDEN_TALENT_VALUE)).alias("economic_impact"))


def region_name(state: str) -> Column:
    """A region without the case and outer white space it was typed with."""
    return F.lower(strip_unicode(F.col(state)))


def region_skill_and_jobs(indicators: DataFrame, clean: DataFrame) -> DataFrame:
    """Each region's latest unemployment and training beside its workers' skill.

    ``indicators`` are clean measurements: of a region's last year, rows that are equal but
    for the spelling of the region count once. A region may be in one table only: it then has
    null figures from the other, and 0 workers. Nothing is rounded.
    """
    measured = indicators.withColumn("region", region_name("State")).drop("State").distinct()
    yearly = measured.groupBy("region", "Year").agg(
        F.avg("Unemployment_Rate").alias("unemployment_rate"), F.avg("Skill_Training_Count").alias("training_count"))
    latest = yearly.groupBy("region").agg(F.max_by(F.struct(
        F.col("Year").alias("year"), "unemployment_rate", "training_count"), "Year").alias("last"))
    skill = clean.groupBy(region_name("state").alias("region")).agg(
        F.count("*").alias("workers"), F.avg("skill_score").alias("avg_skill"), pct(hidden_talent_predicate()).alias("hidden_talent_rate"))
    return latest.join(skill, "region", "full_outer").select(
        "region", "last.*", F.coalesce("workers", F.lit(0).cast("long")).alias("workers"), "avg_skill", "hidden_talent_rate")
