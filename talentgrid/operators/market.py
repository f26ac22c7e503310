"""Labour-market gap: demand per domain against the supply of skill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentgrid.functions.expressions import r1
from talentgrid.operators.regional import region_name

NO_SUPPLY_INDEX = 50.0
# Gap status ladder on the unrounded gap (demand - supply).
GAP_CRITICAL, GAP_SHORTAGE, GAP_SURPLUS = 10.0, 5.0, -5.0
# Workers whose learning behaviour is above this have a high growth potential.
QUICK_LEARNER = 60.0


def gap_status(gap: Column) -> Column:
    return (F.when(gap > F.lit(GAP_CRITICAL), "Critical Shortage")
            .when(gap > F.lit(GAP_SHORTAGE), "Shortage")
            .when(gap < F.lit(GAP_SURPLUS), "Surplus")
            .otherwise("Balanced"))


def market_gap(demand: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per demand domain: supply (mean skill score of that exact
    domain, 50 without profiles), the gap and its status.

    Supply is aggregated first (one row per domain), so the join is between
    two tables of domain size; AQE broadcasts it. Profile domains absent from
    demand drop out of the left join.
    """
    supply = clean.groupBy("domain").agg(F.avg("skill_score").alias("supply"))
    joined = demand.join(supply, on="domain", how="left")
    supply_index = F.coalesce(F.col("supply"), F.lit(NO_SUPPLY_INDEX))
    gap = F.col("demand_index") - supply_index
    return joined.select("domain", "demand_index", r1(supply_index).alias("supply_index"),
                         r1(gap).alias("skill_gap"), gap_status(gap).alias("status"))


def market_with_trends(gap: DataFrame, trends: DataFrame) -> DataFrame:
    """The gap table with each domain's trend; no trend row gives Stable, 0."""
    t = trends.select(F.col("domain").alias("_d"), "trend", "growth_rate")
    return (gap.join(t, gap["domain"] == t["_d"], "left")
            .select(*[gap[c] for c in gap.columns],
                    F.coalesce(F.col("trend"), F.lit("Stable")).alias("trend"),
                    F.coalesce(F.col("growth_rate"), F.lit(0.0)).alias("growth_rate")))


def region_market_gap(demand: DataFrame, clean: DataFrame) -> DataFrame:
    """Each demand domain in each region: its workers there, their mean skill and the gap.

    A region without workers in a domain counts as having a supply of 50. Every pair of a
    region and a domain is a row of the result, so the two short lists are crossed; the
    workers are aggregated before and never take part in that.
    """
    supply = clean.groupBy(region_name("state").alias("region"), "domain").agg(
        F.count("*").alias("workers"), F.avg("skill_score").alias("supply"))
    pairs = supply.select("region").distinct().crossJoin(demand.select("domain", "demand_index"))
    index = F.coalesce("supply", F.lit(NO_SUPPLY_INDEX))
    gap = F.col("demand_index") - index
    return pairs.join(supply, ["region", "domain"], "left").select(
        "region", "domain", "demand_index", F.coalesce("workers", F.lit(0)).cast("long").alias("workers"),
        r1(index).alias("supply_index"), r1(gap).alias("skill_gap"), gap_status(gap).alias("status"))


def skilling_candidates(gaps: DataFrame, clean: DataFrame) -> DataFrame:
    """Quick learners below the demanded skill, where their region is short of their domain.

    ``gaps`` is the result of ``region_market_gap``. ``shortfall`` is what a worker's skill
    lacks to the demand index.
    """
    short = gaps.where(F.col("status").isin("Critical Shortage", "Shortage")) \
        .select("region", "domain", "status", "demand_index")
    workers = clean.where(F.col("learning_behavior") > QUICK_LEARNER).select(
        "profile_id", region_name("state").alias("region"), "domain", "skill_score")
    return workers.join(short, ["region", "domain"]).where("skill_score < demand_index").select(
        "profile_id", "region", "domain", "status", "skill_score",
        (F.col("demand_index") - F.col("skill_score")).alias("shortfall"))
