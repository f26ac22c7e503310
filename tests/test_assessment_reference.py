"""Assessment, evidence, questionnaire and indicator jobs against reference SQL."""

from __future__ import annotations

import pytest

from talentgrid.plans import assessment, indicator_jobs, reference_sql
from tests.oracle import assert_same_rows

CASES = {
    "prediction_confidence": (assessment, reference_sql.PREDICTION_CONFIDENCE_SQL),
    "hidden_talent_flag": (assessment, reference_sql.HIDDEN_TALENT_FLAG_SQL),
    "migration_risk": (assessment, reference_sql.MIGRATION_RISK_SQL),
    "workforce_assessment": (assessment, reference_sql.WORKFORCE_ASSESSMENT_SQL),
    "explain_factors": (assessment, reference_sql.EXPLAIN_FACTORS_SQL),
    "complete_requests": (assessment, reference_sql.COMPLETE_REQUESTS_SQL),
    "baseline_score": (assessment, reference_sql.BASELINE_SCORE_SQL),
    "proof_of_work_score": (assessment, reference_sql.PROOF_OF_WORK_SCORE_SQL),
    "latest_proof_of_work": (assessment, reference_sql.LATEST_PROOF_OF_WORK_SQL),
    "verified_hidden_talent": (assessment, reference_sql.VERIFIED_HIDDEN_TALENT_SQL),
    "questionnaire_scores": (assessment, reference_sql.QUESTIONNAIRE_SCORES_SQL),
    "questionnaire_assessment": (assessment, reference_sql.QUESTIONNAIRE_ASSESSMENT_SQL),
    "questionnaire_profile_agreement": (assessment, reference_sql.QUESTIONNAIRE_PROFILE_AGREEMENT_SQL),
    "trim_strings": (indicator_jobs, reference_sql.TRIM_STRINGS_SQL),
    "coerce_numeric": (indicator_jobs, reference_sql.COERCE_NUMERIC_SQL),
    "drop_incomplete": (indicator_jobs, reference_sql.DROP_INCOMPLETE_SQL),
    "clean_indicators": (indicator_jobs, reference_sql.CLEAN_INDICATORS_SQL),
    "minmax_scale": (indicator_jobs, reference_sql.MINMAX_SCALE_SQL),
    "prepare_indicators": (indicator_jobs, reference_sql.PREPARE_INDICATORS_SQL),
    "heuristic_unemployment": (indicator_jobs, reference_sql.HEURISTIC_UNEMPLOYMENT_SQL),
    "skill_risk_score": (indicator_jobs, reference_sql.SKILL_RISK_SCORE_SQL),
    "indicator_contributions": (indicator_jobs, reference_sql.INDICATOR_CONTRIBUTIONS_SQL),
    "region_verified_talent": (assessment, reference_sql.REGION_VERIFIED_TALENT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    module, sql = CASES[name]
    df = getattr(module, name)(spark, base)
    assert_same_rows(df, base, sql)
