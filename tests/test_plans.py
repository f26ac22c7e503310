"""Physical-plan checks: shuffles, pushdown, pruning and where Python runs."""

from __future__ import annotations

import pytest

from talentgrid.plans import analytics, assessment, indicator_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_state_risk_is_one_shuffle_over_a_pruned_scan(spark, sf_mid):
    plan = plan_text(analytics.state_risk(spark, sf_mid))
    assert plan.count("Exchange hashpartitioning") == 1
    # The clean table is read back from Parquet with only the columns used.
    schema = plan.split("ReadSchema: ", 1)[1].split(" ", 1)[0]
    assert schema.startswith("struct<state:string,opportunity_level:string,"
                             "digital_access:string,learning_behavior:double")
    for unused in ("profile_id", "skill_history", "domain", "creation_output"):
        assert unused not in schema

@pytest.mark.parametrize("job", [
    analytics.state_risk, analytics.national_overview, analytics.state_dashboard,
    analytics.market_with_trends, analytics.skill_forecast, analytics.sample_per_group,
    assessment.explain_factors, assessment.action_recommendations,
    assessment.latest_proof_of_work, assessment.questionnaire_scores,
    indicator_jobs.indicator_contributions, indicator_jobs.prepare_indicators,
])
def test_no_python_in_rule_jobs(spark, sf_mid, job):
    plan = plan_text(job(spark, sf_mid))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "FlatMapGroupsInPandas" not in plan


def test_single_aggregate_for_latest_proof(spark, sf_mid):
    plan = plan_text(assessment.latest_proof_of_work(spark, sf_mid))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf_mid):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(tuple(r) for r in analytics.state_risk(spark, sf_mid).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        b = sorted(tuple(r) for r in analytics.state_risk(spark, sf_mid).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_region_filter_reaches_the_scan(spark, sf_mid):
    df = analytics.state_risk(spark, sf_mid, states=["Vindhara", "Kesaria"])
    plan = plan_text(df)
    assert "PushedFilters: [In(state" in plan or "PushedFilters: [IsNotNull(state), In(state" \
        in plan
    full = {r.state: r for r in analytics.state_risk(spark, sf_mid).collect()}
    part = {r.state: r for r in df.collect()}
    assert set(part) == {"Vindhara", "Kesaria"}
    assert all(part[s] == full[s] for s in part)


@pytest.mark.parametrize("job", [
    analytics.national_kpis, analytics.national_overview, analytics.policy_scenarios,
    analytics.innovation_quintiles, analytics.state_dashboard, analytics.policy_recommendations,
    indicator_jobs.minmax_scale, indicator_jobs.prepare_indicators,
    indicator_jobs.indicator_contributions, assessment.questionnaire_scores,
])
def test_no_cartesian_products(spark, sf_mid, job):
    plan = plan_text(job(spark, sf_mid))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
