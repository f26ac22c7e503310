"""Hand-checked cases: thresholds, ties, NULLs and bad input on small rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from talentgrid import schemas
from talentgrid.functions.history import velocity_columns
from talentgrid.operators import (cleaning, evidence, features, indicators, market, medians, policy,
                                  regional, trends, versions)

FIVE = [  # state, domain, area, opportunity, access, learning_behavior, skill_score
    ("A", "Retail & Sales", "Rural", "Low", "Limited", 30.0, 80.0),
    ("A", "Retail & Sales", "Rural", "Low", "Occasional", 35.0, 60.0),
    ("A", "Service Industry", "Rural", "Low", "Regular", 40.0, 70.0),
    ("A", "Service Industry", "Urban", "High", "Limited", 90.0, 90.0),
    ("B", "Retail & Sales", "Semi-Urban", "Moderate", "Regular", 50.0, 50.0),
]
DEMAND = [("Retail & Sales", 71.0), ("Service Industry", 91.5), ("Glass Making", 57.0), ("Bee Keeping", 40.0)]


def profile_rows(spark, rows, **overrides):
    """Profile-schema rows from partial dicts; other columns NULL."""
    names = schemas.PROFILES.fieldNames()
    full = []
    for i, r in enumerate(rows):
        base = {n: None for n in names}
        base["profile_id"] = i + 1
        base.update(overrides)
        base.update(r)
        full.append(tuple(base[n] for n in names))
    return spark.createDataFrame(full, schemas.PROFILES)


@pytest.fixture(scope="module")
def five(spark):
    keys = ["state", "domain", "area_type", "opportunity_level", "digital_access",
            "learning_behavior", "skill_score"]
    return profile_rows(spark, [dict(zip(keys, r)) for r in FIVE])


def by_state(df):
    return {r["state"]: r for r in df.collect()}


def test_state_risk_thresholds(five):
    risk = by_state(regional.state_risk(five))
    a, b = risk["A"], risk["B"]
    assert (a.digital_divide, a.skill_deficit, a.migration) == (75.0, 50.0, 25.0)
    assert (a.risk_score, a.level) == (55.0, "Critical")
    assert (b.risk_score, b.level) == (0.0, "Low")


def test_national_kpis(spark, five):
    row = regional.national_kpis(five, F.lit(None).cast("double")).first()
    assert (row.stability_index, row.critical_zones, row.skill_velocity) == (72.5, 1, 0.0)


def test_regional_analysis_tie_by_name(five):
    a = by_state(regional.regional_analysis(five))["A"]
    assert a.hidden_talent_density == 25.0
    assert a.specialization == "Retail & Sales"


def test_state_specialization(five):
    a = by_state(regional.state_specialization(five))["A"]
    assert (a.top_domain, a.avg_skill, a.hidden_talent_rate) == ("Service Industry", 80.0, 50.0)


def test_summary_and_impact(five):
    s = regional.dataset_summary(five).first()
    assert (s.profiles, s.states, s.rural_pct, s.low_volume) == (5, 2, 60, True)
    e = regional.economic_impact(five).first()
    assert (e.hidden_talent_count, e.economic_impact, e.total_profiles) == (1, 285.4, 5)


def test_empty_summary(spark, five):
    empty = five.filter(F.lit(False))
    s = regional.dataset_summary(empty).first()
    assert (s.profiles, s.states, s.rural_pct, s.low_volume) == (0, 0, 0, True)
    k = regional.national_kpis(empty, F.lit(None).cast("double")).first()
    assert (k.stability_index, k.critical_zones, k.hidden_talent_rate) == (50.0, 0, 0.0)


def test_policy(five, spark):
    metrics = policy.policy_metrics(five)
    summary = by_state(policy.policy_summary(metrics))
    assert (summary["A"].economic_impact, summary["A"].implementation_priority) == (62.5, "High")
    assert (summary["B"].economic_impact, summary["B"].implementation_priority) == (0.0, "Medium")
    recs = policy.policy_recommendations(metrics).collect()
    assert sorted((r.state, r.recommended_action) for r in recs) == [
        ("A", "Deploy Rural Broadband Infrastructure"), ("B", "Launch State Skilling Programs")]
    a_reason = [r.reason for r in recs if r.state == "A"][0]
    assert a_reason == "Low digital access detected (75.0% limited connectivity)"
    sims = {(r.state, r.policy): r for r in
            policy.policy_scenarios(regional.state_risk(five))
            .collect()}
    assert sims[("A", "Broadband")].simulated_risk == 45.5
    assert sims[("A", "Skilling")].simulated_risk == 50.0
    assert sims[("A", "Hubs")].simulated_risk == 53.0
    assert sims[("A", "Hubs")].reduction == 2.0


def test_market_gap(spark, five):
    demand = spark.createDataFrame(DEMAND, schemas.DEMAND)
    gap = {r.domain: r for r in market.market_gap(demand, five).collect()}
    assert {d: (r.supply_index, r.skill_gap, r.status) for d, r in gap.items()} == {
        "Retail & Sales": (63.3, 7.7, "Shortage"), "Service Industry": (80.0, 11.5, "Critical Shortage"),
        "Glass Making": (50.0, 7.0, "Shortage"), "Bee Keeping": (50.0, -10.0, "Surplus")}


def test_ratio_with_zero_divisor_is_null(spark):
    df = profile_rows(spark, [{"creation_output": 10.0, "learning_behavior": -1.0}])
    row = df.select(features.behavioral_columns()["output_to_learning_ratio"].alias("r")).first()
    assert row.r is None


def test_heuristic_unemployment(spark):
    df = spark.createDataFrame([(80.0, 60.0), (None, None)], "lit double, net double")
    pred = indicators.heuristic_unemployment(F.coalesce("lit", F.lit(70.0)),
                                             F.coalesce("net", F.lit(40.0)))
    rows = df.select(pred.alias("u")).select("u", *[v.alias(k) for k, v in
                                                    indicators.skill_risk(F.col("u")).items()])
    got = [tuple(r) for r in rows.collect()]
    assert got == [(8.61, 34.4, "Moderate"), (9.91, 39.6, "Moderate")]


def test_proof_of_work(spark):
    schema = schemas.EVIDENCE
    rows = [
        (1, 10, None, None, None),
        (2, 10, None, (True, True, None, False), ("12", "5-10k", "Shop", "multiple")),
        # Made-up form text for the test: blank names made of non-ASCII spaces.
        (3, 11, None, (False, None, None, None), ("  ", "", "0", " whatsapp")),
    ]
    df = spark.createDataFrame(rows, schema)
    got = {r.evidence_id: r for r in evidence.proof_of_work_score(df).collect()}
    assert (got[1].score, got[1].level, got[1].business_info_provided) == (0, "Low", False)
    assert (got[2].documents, got[2].score, got[2].level) == (2, 60, "High")
    # '0' counts as a name (3), the padded platform is 'other' (2), the
    # non-ASCII blank counts as empty.
    assert (got[3].score, got[3].business_info_provided) == (5, True)


def test_history_velocity(spark):
    df = spark.createDataFrame([(1, "[10,20,30]"), (2, "[5]"), (3, "oops"), (4, None),
                                (5, "[]"), (6, "{}"), (7, "[1, 2, 3, 4, 5, 6, 7, 8]"),
                                (8, "[61.2, 63.0")], "id long, h string")
    v = velocity_columns("h")
    got = {r.id: r for r in df.select("id", *[c.alias(k) for k, c in v.items()]).collect()}
    assert got[1].points == 3
    assert got[1].trend_slope == pytest.approx(20 / 6)
    assert got[1].forecast_slope == pytest.approx(20 / 3)
    for i in (2, 3, 4, 5, 6, 8):
        assert got[i].trend_slope is None and got[i].forecast_slope is None
    assert got[3].points is None and got[5].points == 0 and got[6].points is None
    assert got[7].trend_slope == pytest.approx((8 - 3) / 6)
    assert got[7].forecast_slope == pytest.approx((8 - 3) / 6)


def test_history_must_be_one_json_array(spark):
    texts = {"[1,2,3] junk": None, "[1,2,3]]": None, "[1,2": None, "[1,2,]": None, "[1],[2]": None, "[[1,2]]": None,
             "[1, NaN]": None, "\n\t [1,2,3]\r\n": 3, "[1e1, -2.5]": 2, "[ ]": 0, "12": None, "": None,
             "[" + "1.5," * 20_000 + "1]": 20_001}
    df = spark.createDataFrame([(t, n) for t, n in texts.items()], "h string, want int")
    found = df.select("want", velocity_columns("h")["points"].alias("points"), F.left("h", F.lit(20)).alias("h"))
    assert found.where("not want <=> points").collect() == []


def test_domain_without_history_is_stable(spark):
    df = profile_rows(spark, [{"domain": "X", "skill_history": "[5]"},
                              {"domain": "X", "skill_history": "oops"},
                              {"domain": "X", "skill_history": None}])
    row = trends.skill_trends(df).first()
    assert (row.trend, row.growth_rate) == ("Stable", 0.0)
    f = trends.skill_forecast(df).first()
    assert (f.trend, f.status, f.velocity) == ("Stable", "Sustainable", 0.0)


def test_median_and_mode(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None)],
                               "x double, c string")
    assert cleaning.fit_medians(df, ["x"])["x"] == 2.5
    assert cleaning.fit_modes(df, ["c"])["c"] == "a"
    odd = spark.createDataFrame([(float(v),) for v in [5, 1, 9]], "x double")
    assert cleaning.fit_medians(odd, ["x"])["x"] == 5.0
    none = spark.createDataFrame([(None,)], "x double")
    assert cleaning.fit_medians(none, ["x"])["x"] is None
    assert cleaning.fit_modes(spark.createDataFrame([(None,)], "c string"), ["c"])["c"] == \
        "Unknown"


def test_exact_median_matches_sorting(spark):
    rng = random.Random(7)
    values = [rng.choice([rng.gauss(50, 20), 3.0, 3.0, None]) for _ in range(5001)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    xs = sorted(v for v in values if v is not None)
    n = len(xs)
    want = xs[n // 2] if n % 2 else xs[n // 2 - 1] + (xs[n // 2] - xs[n // 2 - 1]) * 0.5
    assert cleaning.fit_medians(df, ["x"])["x"] == want


def test_constant_columns(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 5.0)], "profile_id long, x double")
    assert [r.x for r in cleaning.normalize_0_100(df, ["x"]).collect()] == [5.0, 5.0, 5.0]
    stats = indicators.fit_minmax(df, ["x"])
    scaled = indicators.apply_minmax(df, stats, {"x": "x"})
    assert [r.x for r in scaled.collect()] == [0.0, 0.0, 0.0]


def test_decimal_text(spark):
    texts = ["12.5", " 7", "-3e2", ".5", "5.", "n/a", "12.5%", "1,12,345", "NaN", "", None,
             "Infinity", "+4"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from talentgrid.functions.expressions import decimal_text_to_double
    got = [r.v for r in df.select(decimal_text_to_double("t").alias("v")).collect()]
    assert got == [12.5, None, -300.0, None, None, None, None, None, None, None, None, None, 4.0]


def test_medians_take_few_passes_whatever_the_values(spark, monkeypatch):
    rng = random.Random(11)
    columns = {
        "even": [rng.random() * 1000 for _ in range(3000)], "tied": [7.25] * 2990 + [float(i) for i in range(10)],
        "two": [1.0, 1.0 + 2 ** -52] * 1500, "wide": [rng.choice([-1, 1]) * 10.0 ** rng.randrange(-300, 300) for _ in range(3000)],
        "zeros": [0.0, -0.0, 5e-324] * 1000, "large": [1.7e308, -1.7e308] * 1500, "empty": [None] * 3000}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    passes, count = [], medians.count_ranges
    monkeypatch.setattr(medians, "count_ranges", lambda *a: passes.append(1) or count(*a))
    got = medians.fit_medians(df, list(columns))
    assert len(passes) <= 6
    for name, values in columns.items():
        low, high = sorted(values)[1499:1501] if name != "empty" else (None, None)
        assert got[name] == (None if low is None else low + (high - low) * 0.5), name


def test_rows_meet_the_latest_version_of_their_time(spark, monkeypatch):
    monkeypatch.setattr(versions, "SLICE_SECONDS", 50)
    rng = random.Random(2)
    stamp = lambda s: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)
    known = [(rng.choice([1, 1, 1, 2, 3]), stamp(i * 7 % 1000), i) for i in range(140)] + [(None, stamp(1), -1)]
    rows = [(i, rng.choice([1, 2, 3, 4, None]), stamp(rng.randrange(1100))) for i in range(200)] + [(500, 1, None)]
    got = versions.latest_as_of(spark.createDataFrame(rows, "id int, worker int, at timestamp"),
                                spark.createDataFrame(known, "worker int, since timestamp, v int"), "worker", "at", "since")
    want = {}
    for i, worker, at in rows:
        seen = [(since, v) for w, since, v in known if w == worker and w and at and since <= at]
        want[i] = max(seen, default=None)
    assert {r.id: r.version and (r.version.since, r.version.v) for r in got.collect()} == want


def test_dashboard_gap_is_not_rounded(spark):
    from talentgrid.operators import regional
    df = profile_rows(spark, [{"state": "A", "skill_score": x} for x in (80.0, 81.0, 81.0)])
    (row,) = regional.state_dashboard_single_pass(df).collect()
    assert abs(row.skill_gap - (75 - 242 / 3)) < 1e-9


def test_labels_that_differ_in_case_and_padding_become_one(spark):
    from talentgrid.operators.labels import common_labels, with_common_labels
    values = ["Pune", " pune", "PUNE\t", "PUNE", "Goa", "Góa", " ", None, "new  town", "New  Town "]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(values)], "id int, state string, label string")
    found = common_labels(df, ["state"]).cache()
    assert {r.value: r.label for r in found.collect()} == {
        "Pune": "PUNE", " pune": "PUNE", "PUNE\t": "PUNE", "PUNE": "PUNE", "Goa": "Goa", "Góa": "Góa", " ": None,
        "new  town": "New  Town", "New  Town ": "New  Town"}
    unified = with_common_labels(df, found)
    assert unified.columns == df.columns and unified.count() == len(values)
    assert all(r.value == r.label for r in common_labels(unified, ["state"]).collect())
