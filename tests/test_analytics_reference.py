"""Analytics jobs against their reference SQL on the generated tables."""

from __future__ import annotations

import pytest

from talentgrid.plans import analytics, reference_sql
from tests.oracle import assert_same_rows

CASES = {
    "clean_profiles": reference_sql.CLEAN_PROFILES_SQL,
    "current_profiles": reference_sql.CURRENT_PROFILES_SQL,
    "ingest_profiles": reference_sql.INGEST_PROFILES_SQL,
    "exclude_domains": reference_sql.EXCLUDE_DOMAINS_SQL,
    "impute_median": reference_sql.IMPUTE_MEDIAN_SQL,
    "unify_labels": reference_sql.UNIFY_LABELS_SQL,
    "region_skill_and_jobs": reference_sql.REGION_SKILL_AND_JOBS_SQL,
    "impute_mode": reference_sql.IMPUTE_MODE_SQL,
    "normalize_0_100": reference_sql.NORMALIZE_0_100_SQL,
    "label_encode": reference_sql.LABEL_ENCODE_SQL,
    "behavioral_features": reference_sql.BEHAVIORAL_FEATURES_SQL,
    "socioeconomic_features": reference_sql.SOCIOECONOMIC_FEATURES_SQL,
    "weighted_skill_score": reference_sql.WEIGHTED_SKILL_SCORE_SQL,
    "hidden_talent_label": reference_sql.HIDDEN_TALENT_LABEL_SQL,
    "state_risk": reference_sql.STATE_RISK_SQL,
    "risk_ranking": reference_sql.RISK_RANKING_SQL,
    "history_velocity": reference_sql.HISTORY_VELOCITY_SQL,
    "national_kpis": reference_sql.NATIONAL_KPIS_SQL,
    "regional_analysis": reference_sql.REGIONAL_ANALYSIS_SQL,
    "state_specialization": reference_sql.STATE_SPECIALIZATION_SQL,
    "dataset_summary": reference_sql.DATASET_SUMMARY_SQL,
    "economic_impact": reference_sql.ECONOMIC_IMPACT_SQL,
    "economic_impact_top_states": reference_sql.ECONOMIC_IMPACT_TOP_STATES_SQL,
    "innovation_quintiles": reference_sql.INNOVATION_QUINTILES_SQL,
    "policy_metrics": reference_sql.POLICY_METRICS_SQL,
    "policy_summary": reference_sql.POLICY_SUMMARY_SQL,
    "policy_recommendations": reference_sql.POLICY_RECOMMENDATIONS_SQL,
    "policy_scenarios": reference_sql.POLICY_SCENARIOS_SQL,
    "state_dashboard": reference_sql.STATE_DASHBOARD_SQL,
    "national_overview": reference_sql.NATIONAL_OVERVIEW_SQL,
    "skill_trends": reference_sql.SKILL_TRENDS_SQL,
    "skill_forecast": reference_sql.SKILL_FORECAST_SQL,
    "market_gap": reference_sql.MARKET_GAP_SQL,
    "market_with_trends": reference_sql.MARKET_WITH_TRENDS_SQL,
    "region_period_risk": reference_sql.REGION_PERIOD_RISK_SQL,
    "feature_matrix": reference_sql.FEATURE_MATRIX_SQL,
    "region_market_gap": reference_sql.REGION_MARKET_GAP_SQL,
    "skilling_candidates": reference_sql.SKILLING_CANDIDATES_SQL,
    "skill_evolution": reference_sql.SKILL_EVOLUTION_SQL,
    "profile_history": reference_sql.PROFILE_HISTORY_SQL,
    "profile_quality": reference_sql.PROFILE_QUALITY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    df = getattr(analytics, name)(spark, base)
    assert_same_rows(df, base, CASES[name])
