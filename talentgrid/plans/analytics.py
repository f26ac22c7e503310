"""Jobs over the profile table: the clean view and every regional report.

Each job takes a session and the folder that holds the input tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentgrid import schemas
from talentgrid.operators import (cleaning, features, labels, market, policy, quality, regional,
                                  trends)
from talentgrid.plans.indicator_jobs import kept_indicators
from talentgrid.plans.views import (clean_view, folder_tag, ingested_profiles, latest_profiles,
                                    monthly_view, profile_versions)
from talentgrid.session import scratch_path
from talentgrid.sources.tables import read_profiles, read_table


# ------------------------------------------------------------ clean view

def clean_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest versions, Healthcare dropped, medians and modes filled."""
    return clean_view(spark, base_dir)


def current_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of every worker profile, all columns unchanged."""
    return latest_profiles(spark, base_dir)


def ingest_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema-checked profile rows, exact repeats kept once, NaN as NULL;
    fails on a missing required column or an empty table."""
    return ingested_profiles(spark, base_dir)


def exclude_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest profiles without the excluded domains (NULL domain kept)."""
    return cleaning.exclude_domains(latest_profiles(spark, base_dir)) \
        .select("profile_id", "domain", "state")


def _current_kept(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.exclude_domains(latest_profiles(spark, base_dir))


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest kept profiles with numeric features filled by exact medians."""
    df = _current_kept(spark, base_dir)
    return cleaning.impute_median(df).select("profile_id", *schemas.MEDIAN_FILLED)


def approx_impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """As impute_median, with approximate medians (one pass)."""
    df = _current_kept(spark, base_dir)
    return cleaning.impute_median(df, exact=False).select("profile_id", *schemas.MEDIAN_FILLED)


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest kept profiles with categoricals filled by their modes."""
    df = _current_kept(spark, base_dir)
    return cleaning.impute_mode(df).select("profile_id", *schemas.CATEGORICALS)


def heal_columns(spark: SparkSession, base_dir: str,
                 removed=("digital_presence", "opportunity_level", "literacy_rate"),
                 seed: int = 42) -> DataFrame:
    """Drop the given columns from the clean view and heal them back."""
    healed = cleaning.heal_columns(clean_view(spark, base_dir).drop(*removed), seed=seed)
    return healed.select("profile_id", *removed, "healed_columns")


def normalize_0_100(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base features of the clean view rescaled to 0-100 by range."""
    return cleaning.normalize_0_100(clean_view(spark, base_dir)) \
        .select("profile_id", *schemas.BASE_FEATURES)


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes 0..k-1 of region and domain values, with profile counts."""
    return cleaning.label_codes(clean_view(spark, base_dir), ("state", "domain"))


# ------------------------------------------------------------- features

def behavioral_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four behavioural indices of every clean profile."""
    return features.behavioral_features(clean_view(spark, base_dir)) \
        .select("profile_id", *schemas.BEHAVIORAL_DERIVED)


def socioeconomic_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three socio-economic indices of every clean profile."""
    return features.socioeconomic_features(clean_view(spark, base_dir)) \
        .select("profile_id", *schemas.SOCIO_DERIVED)


def feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 17-feature vector and label of every clean profile."""
    return features.feature_matrix(clean_view(spark, base_dir))


def weighted_skill_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule-based weighted skill score of every latest profile."""
    return latest_profiles(spark, base_dir).select(
        "profile_id", features.weighted_skill_score_column().alias("weighted_score"))


def hidden_talent_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rural, skilled, limited-access label of every latest profile."""
    return latest_profiles(spark, base_dir).select(
        "profile_id", features.hidden_talent_label_column().alias("is_hidden_talent"))


# -------------------------------------------------------------- regional

def state_risk(spark: SparkSession, base_dir: str, states=None) -> DataFrame:
    """Workforce risk per region, optionally only for the given regions."""
    return regional.state_risk(clean_view(spark, base_dir), states)


def risk_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regions ranked by risk score with the two main factors."""
    return regional.risk_ranking(state_risk(spark, base_dir))


def history_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """History length and trend/forecast slopes of every clean profile."""
    return trends.history_velocity(clean_view(spark, base_dir))


def national_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stability, critical zones, hidden-talent rate and skill velocity."""
    from talentgrid.functions.history import velocity_columns
    return regional.national_kpis(clean_view(spark, base_dir),
                                  velocity_columns("skill_history")["trend_slope"])


def regional_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Innovation, hidden talent, ecosystem balance and main domain per region."""
    return regional.regional_analysis(clean_view(spark, base_dir))


def state_specialization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strongest domain, its mean score and rural hidden talent per region."""
    return regional.state_specialization(clean_view(spark, base_dir))


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile count, regions, rural share and the low-volume warning."""
    return regional.dataset_summary(clean_view(spark, base_dir))


def economic_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hidden-talent count and its yearly value."""
    return regional.economic_impact(clean_view(spark, base_dir))


def economic_impact_top_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five regions with the largest hidden-talent value."""
    return regional.economic_impact_top_states(clean_view(spark, base_dir))


def innovation_quintiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantile class (0-4) of every region by innovation intensity."""
    return regional.innovation_quintiles(regional_analysis(spark, base_dir))


def policy_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four unrounded per-region metrics behind the policy rules."""
    return policy.policy_metrics(clean_view(spark, base_dir))


def policy_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policy economic impact and implementation priority per region."""
    return policy.policy_summary(policy_metrics(spark, base_dir))


def policy_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The policy actions whose rules hold, per region."""
    return policy.policy_recommendations(policy_metrics(spark, base_dir))


def policy_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every region's risk under each policy scenario."""
    return policy.policy_scenarios(state_risk(spark, base_dir))


def state_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk, profile, specialisation and skill gap per region, from two
    aggregates of the clean view."""
    return regional.state_dashboard_single_pass(clean_view(spark, base_dir))


def national_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The national summary row, from one global aggregate plus the
    per-region risk."""
    from talentgrid.functions.history import velocity_columns
    return regional.national_overview_single_pass(
        clean_view(spark, base_dir), velocity_columns("skill_history")["trend_slope"])


# ------------------------------------------------------- market, trends

def skill_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend class and growth rate per domain."""
    return trends.skill_trends(clean_view(spark, base_dir))


def skill_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlook trend, status and velocity per domain."""
    return trends.skill_forecast(clean_view(spark, base_dir))


def sample_per_group(spark: SparkSession, base_dir: str, k: int = 100,
                     seed: int = 42) -> DataFrame:
    """A seeded sample of up to k profiles per domain."""
    return trends.sample_per_group(clean_view(spark, base_dir), "domain", k, seed)


def market_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demand against supply of skill per demand domain, with its status."""
    return market.market_gap(read_table(spark, base_dir, "demand"), clean_view(spark, base_dir))


def market_with_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """The market gap table with each domain's trend."""
    return market.market_with_trends(market_gap(spark, base_dir), skill_trends(spark, base_dir))



def region_period_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional risk per month of submission and its change month to month.

    A worker who submits again in a later month still counts in the earlier ones."""
    return regional.state_risk_by_month(monthly_view(spark, base_dir))


def unify_labels(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Which label does each typed region, domain and other category stand for?

    Writes the latest profiles with every value replaced by its label to ``out``.
    """
    folder = out or scratch_path(spark, "tables", "unified_profiles", folder_tag(base_dir))
    latest = latest_profiles(spark, base_dir)
    labels.common_labels(latest).write.mode("overwrite").parquet(f"{folder}/labels")
    known = spark.read.parquet(f"{folder}/labels")
    labels.with_common_labels(latest, known).write.mode("overwrite").parquet(f"{folder}/profiles")
    return known


def region_skill_and_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where do skilled people lack work? Unemployment beside skill per region."""
    return regional.region_skill_and_jobs(kept_indicators(spark, base_dir), clean_view(spark, base_dir))


def region_market_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which domains is each region short of? Demand beside its own workers' skill."""
    return market.region_market_gap(read_table(spark, base_dir, "demand"), clean_view(spark, base_dir))


def skilling_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whom should each region's skilling programme invite?"""
    return market.skilling_candidates(region_market_gap(spark, base_dir), clean_view(spark, base_dir))


def skill_evolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean skill per domain and month, and its projection for five years."""
    return trends.skill_evolution(clean_view(spark, base_dir))


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every profile, so that past reports can be run again."""
    return profile_versions(spark, base_dir)


def profile_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and invalid profile values per column and month of arrival."""
    return quality.profile_quality(read_profiles(spark, base_dir))
