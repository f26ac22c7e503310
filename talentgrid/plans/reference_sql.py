"""Reference SQL (DuckDB dialect) that states what the analytics jobs return.

Each constant is one self-contained query over views named like the input
tables (``profiles``, ``demand``, ...). The test suite runs them in DuckDB
and compares the rows with the Spark jobs. Rounding half to even is spelled
``round_even(x * 10^d, 0) / 10^d`` to match NumPy-style rounding, and all
arithmetic is on DOUBLE so both engines evaluate the same operations.
"""

from __future__ import annotations

_SIGNALS = ["creation_output", "learning_behavior", "experience_consistency",
            "economic_activity", "innovation_problem_solving", "collaboration_community",
            "offline_capability", "digital_presence"]
_BASE = _SIGNALS + ["learning_hours", "projects"]
_MEDIAN = _BASE + ["skill_score"]
_CATS = ["state", "domain", "area_type", "opportunity_level", "digital_access"]
_DOUBLES = _SIGNALS + ["learning_hours", "experience_years", "skill_score",
                       "internet_penetration", "urban_population_percent",
                       "per_capita_income", "workforce_participation", "literacy_rate",
                       "unemployment_rate"]
_SOCIO = ["internet_penetration", "urban_population_percent", "per_capita_income",
          "workforce_participation", "literacy_rate", "unemployment_rate"]


def _r(expr: str, digits: int = 1) -> str:
    scale = f"{10 ** digits}.0::DOUBLE"
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0.0::DOUBLE)"


def _pct(pred: str) -> str:
    return (f"(100.0::DOUBLE * count_if(coalesce({pred}, false))::DOUBLE"
            f" / count(*)::DOUBLE)")


_NAN_FREE = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES)

# Latest version per profile, NaN as NULL.
LATEST_PROFILES_CTE = f"""
raw AS (SELECT * REPLACE ({_NAN_FREE}) FROM profiles),
latest AS (
  SELECT * FROM raw
  QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY submitted_at DESC) = 1
)"""

_MODE_CTES = ",\n".join(
    f"mode_{c} AS (SELECT {c} AS v FROM kept WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY count(*) DESC, {c} LIMIT 1)" for c in _CATS)
_MEDIANS = ", ".join(f"median({c}) AS {c}" for c in _MEDIAN)
_CLEAN_SELECT = ",\n  ".join(
    ["k.profile_id", "k.submitted_at"]
    + [f"coalesce(k.{c}, (SELECT v FROM mode_{c}), 'Unknown') AS {c}" for c in _CATS]
    + [f"coalesce(k.{c}, m.{c}) AS {c}" for c in _BASE]
    + ["k.github_repos", "k.hackathons", "coalesce(k.skill_score, m.skill_score) AS skill_score",
       "k.skill_history"]
    + [f"k.{c}" for c in _SOCIO])

# The clean profile view: latest versions, Healthcare dropped (NULL kept),
# exact medians and modes filled.
CLEAN_PROFILES_CTE = f"""{LATEST_PROFILES_CTE},
kept AS (
  SELECT * REPLACE (CAST(projects AS DOUBLE) AS projects) FROM latest
  WHERE domain IS NULL OR domain <> 'Healthcare'
),
med AS (SELECT {_MEDIANS} FROM kept),
{_MODE_CTES},
clean AS (
  SELECT
  {_CLEAN_SELECT}
  FROM kept k CROSS JOIN med m
)"""

CLEAN_PROFILES_SQL = f"WITH {CLEAN_PROFILES_CTE}\nSELECT * FROM clean"

CURRENT_PROFILES_SQL = f"WITH {LATEST_PROFILES_CTE}\nSELECT * FROM latest"

_HIDDEN = "(skill_score > 70.0::DOUBLE AND opportunity_level = 'Low')"
_RISK_SCORE = ("(0.4::DOUBLE * digital_divide + 0.4::DOUBLE * skill_deficit"
               " + 0.2::DOUBLE * migration)")

STATE_RISK_CTE = f"""risk_raw AS (
  SELECT state, count(*) AS profiles,
    {_pct("digital_access IN ('Limited', 'Occasional')")} AS digital_divide,
    {_pct("learning_behavior < 40.0::DOUBLE")} AS skill_deficit,
    {_pct(_HIDDEN)} AS migration
  FROM clean GROUP BY state
),
risk AS (
  SELECT state, profiles,
    {_r("digital_divide")} AS digital_divide,
    {_r("skill_deficit")} AS skill_deficit,
    {_r("migration")} AS migration,
    {_r(_RISK_SCORE)} AS risk_score,
    CASE WHEN {_RISK_SCORE} > 50 THEN 'Critical'
         WHEN {_RISK_SCORE} > 20 THEN 'Moderate' ELSE 'Low' END AS level
  FROM risk_raw
)"""

STATE_RISK_SQL = f"WITH {CLEAN_PROFILES_CTE},\n{STATE_RISK_CTE}\nSELECT * FROM risk"

RISK_RANKING_SQL = f"""WITH {CLEAN_PROFILES_CTE},
{STATE_RISK_CTE}
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, state) AS INTEGER) AS rank,
  state, risk_score, level, digital_divide AS digital_divide_risk,
  skill_deficit AS skill_imbalance_risk,
  (SELECT count(*) FROM risk WHERE level = 'Critical') AS critical_states
FROM risk"""

_HISTORY_CTE = """hist AS (
  SELECT profile_id, domain,
    CASE WHEN ltrim(skill_history, ' ') LIKE '[%' AND json_valid(skill_history)
              AND json_type(skill_history) = 'ARRAY'
         THEN TRY_CAST(skill_history AS DOUBLE[]) END AS arr
  FROM clean
),
vel AS (
  SELECT profile_id, domain, CAST(len(arr) AS INTEGER) AS points,
    CASE WHEN len(arr) >= 2 THEN (arr[len(arr)] - arr[greatest(len(arr) - 5, 1)])
         / 6.0::DOUBLE END AS trend_slope,
    CASE WHEN len(arr) >= 2 THEN (arr[len(arr)] - arr[greatest(len(arr) - 5, 1)])
         / CAST(least(6, len(arr)) AS DOUBLE) END AS forecast_slope
  FROM hist
)"""

HISTORY_VELOCITY_SQL = f"""WITH {CLEAN_PROFILES_CTE},
{_HISTORY_CTE}
SELECT profile_id, points, trend_slope, forecast_slope FROM vel"""

NATIONAL_KPIS_SQL = f"""WITH {CLEAN_PROFILES_CTE},
{STATE_RISK_CTE},
{_HISTORY_CTE}
SELECT
  coalesce((SELECT {_r("100.0::DOUBLE - avg(risk_score)")} FROM risk), 50.0::DOUBLE)
    AS stability_index,
  (SELECT count(*) FROM risk WHERE risk_score > 50) AS critical_zones,
  coalesce((SELECT {_r(_pct(_HIDDEN))} FROM clean), 0.0::DOUBLE) AS hidden_talent_rate,
  coalesce((SELECT {_r("12.0::DOUBLE * avg(trend_slope)")} FROM vel), 0.0::DOUBLE)
    AS skill_velocity"""

REGIONAL_ANALYSIS_CTE = f"""dom_counts AS (
  SELECT state, domain, count(*) AS n FROM clean WHERE domain IS NOT NULL
  GROUP BY state, domain
),
dom_top AS (
  SELECT state, domain AS specialization FROM dom_counts
  QUALIFY row_number() OVER (PARTITION BY state ORDER BY n DESC, domain) = 1
),
analysis AS (
  SELECT c.state,
    {_r("avg(innovation_problem_solving)")} AS innovation_intensity,
    {_r(_pct(_HIDDEN))} AS hidden_talent_density,
    {_r("(avg(collaboration_community) + avg(economic_activity)) / 2.0::DOUBLE")}
      AS ecosystem_balance_score
  FROM clean c GROUP BY c.state
),
regional AS (
  SELECT a.*, coalesce(t.specialization, 'General') AS specialization
  FROM analysis a LEFT JOIN dom_top t ON a.state IS NOT DISTINCT FROM t.state
)"""

REGIONAL_ANALYSIS_SQL = f"WITH {CLEAN_PROFILES_CTE},\n{REGIONAL_ANALYSIS_CTE}\nSELECT * FROM regional"

STATE_SPECIALIZATION_CTE = f"""dom_mean AS (
  SELECT state, domain, avg(skill_score) AS mean_score FROM clean GROUP BY state, domain
),
dom_best AS (
  SELECT state, domain, mean_score FROM dom_mean WHERE mean_score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY state ORDER BY mean_score DESC, domain) = 1
),
rural AS (
  SELECT state,
    {_r(_pct("area_type = 'Rural' AND skill_score > 65.0::DOUBLE"))} AS hidden_talent_rate
  FROM clean GROUP BY state
),
special AS (
  SELECT r.state, b.domain AS top_domain, {_r("b.mean_score")} AS avg_skill,
    r.hidden_talent_rate
  FROM rural r LEFT JOIN dom_best b ON r.state IS NOT DISTINCT FROM b.state
)"""

STATE_SPECIALIZATION_SQL = (f"WITH {CLEAN_PROFILES_CTE},\n{STATE_SPECIALIZATION_CTE}\n"
                            "SELECT * FROM special")

DATASET_SUMMARY_CTE = f"""summary AS (
  SELECT count(*) AS profiles, count(DISTINCT state) AS states,
    CAST(coalesce({_r(_pct("area_type = 'Rural'"), 0)}, 0.0) AS BIGINT) AS rural_pct,
    count(*) < 1000 AS low_volume
  FROM clean
)"""

DATASET_SUMMARY_SQL = f"WITH {CLEAN_PROFILES_CTE},\n{DATASET_SUMMARY_CTE}\nSELECT * FROM summary"

ECONOMIC_IMPACT_CTE = f"""impact AS (
  SELECT count_if(coalesce({_HIDDEN}, false)) AS hidden_talent_count,
    {_r("count_if(coalesce(" + _HIDDEN + ", false))::DOUBLE * 285.4::DOUBLE")} AS economic_impact,
    count(*) AS total_profiles
  FROM clean
)"""

ECONOMIC_IMPACT_SQL = f"WITH {CLEAN_PROFILES_CTE},\n{ECONOMIC_IMPACT_CTE}\nSELECT * FROM impact"

ECONOMIC_IMPACT_TOP_STATES_SQL = f"""WITH {CLEAN_PROFILES_CTE},
per_state AS (
  SELECT state, count(*) AS hidden_talent_count,
    {_r("count(*)::DOUBLE * 285.4::DOUBLE")} AS impact
  FROM clean WHERE {_HIDDEN} GROUP BY state
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY impact DESC, state) AS INTEGER) AS rank,
    state, hidden_talent_count, impact
  FROM per_state
) WHERE rank <= 5"""

INNOVATION_QUINTILES_SQL = f"""WITH {CLEAN_PROFILES_CTE},
{REGIONAL_ANALYSIS_CTE},
vals AS (SELECT state, coalesce(innovation_intensity, 0.0::DOUBLE) AS v FROM regional),
cuts AS (
  SELECT quantile_cont(v, 0.2) AS c1, quantile_cont(v, 0.4) AS c2,
         quantile_cont(v, 0.6) AS c3, quantile_cont(v, 0.8) AS c4 FROM vals
)
SELECT state, v AS innovation_intensity,
  CAST((c1 <= v)::INT + (c2 <= v)::INT + (c3 <= v)::INT + (c4 <= v)::INT AS INTEGER) AS class
FROM vals CROSS JOIN cuts"""

POLICY_METRICS_CTE = f"""policy AS (
  SELECT state,
    {_pct("digital_access IN ('Limited', 'Occasional')")} AS digital_access_level,
    {_pct(_HIDDEN)} AS hidden_talent_rate,
    {_pct(_HIDDEN)} AS migration_risk,
    75.0::DOUBLE - avg(skill_score) AS skill_gap
  FROM clean GROUP BY state
)"""

POLICY_METRICS_SQL = f"WITH {CLEAN_PROFILES_CTE},\n{POLICY_METRICS_CTE}\nSELECT * FROM policy"

POLICY_SUMMARY_SQL = f"""WITH {CLEAN_PROFILES_CTE},
{POLICY_METRICS_CTE}
SELECT state, {_r("hidden_talent_rate * 2.5::DOUBLE")} AS economic_impact,
  CASE WHEN hidden_talent_rate > 15 THEN 'High' ELSE 'Medium' END AS implementation_priority
FROM policy"""


def _fmt(c: str) -> str:
    return f"format('{{:.1f}}', {_r(c)})"


POLICY_RECOMMENDATIONS_SQL = f"""WITH {CLEAN_PROFILES_CTE},
{POLICY_METRICS_CTE}
SELECT state, 'Deploy Rural Broadband Infrastructure' AS recommended_action,
  'Low digital access detected (' || {_fmt("digital_access_level")} || '% limited connectivity)'
    AS reason,
  '+12% digital participation' AS impact_estimate, 0.82::DOUBLE AS confidence,
  85 AS priority_score
FROM policy WHERE digital_access_level > 40
UNION ALL
SELECT state, 'Establish Local Employment Hubs',
  'High hidden talent (' || {_fmt("hidden_talent_rate")} || '%) with migration risk ('
    || {_fmt("migration_risk")} || '%)',
  '+18% talent retention', 0.78::DOUBLE, 92
FROM policy WHERE hidden_talent_rate > 15 AND migration_risk > 60
UNION ALL
SELECT state, 'Launch State Skilling Programs',
  'Skill gap of ' || {_fmt("skill_gap")} || ' points detected',
  '+8-10 pts avg skill score', 0.75::DOUBLE, 70
FROM policy WHERE skill_gap > 10
UNION ALL
SELECT state, 'Industry Partnership Incentives',
  'High migration risk (' || {_fmt("migration_risk")} || '%) indicates opportunity gap',
  '+22% local employment', 0.71::DOUBLE, 80
FROM policy WHERE migration_risk > 50"""

POLICY_SCENARIOS_SQL = f"""WITH {CLEAN_PROFILES_CTE},
{STATE_RISK_CTE},
scen(policy, fd, fs, fm) AS (VALUES ('Broadband', 0.7::DOUBLE, 1.0::DOUBLE, 0.9::DOUBLE),
  ('Skilling', 1.0::DOUBLE, 0.75::DOUBLE, 1.0::DOUBLE),
  ('Hubs', 1.0::DOUBLE, 1.0::DOUBLE, 0.6::DOUBLE)),
sim AS (
  SELECT state, policy, risk_score, digital_divide, skill_deficit, migration,
    digital_divide * fd AS d, skill_deficit * fs AS s, migration * fm AS m
  FROM risk CROSS JOIN scen
)
SELECT state, policy, {_r("risk_score")} AS original_risk,
  {_r("0.4::DOUBLE * d + 0.4::DOUBLE * s + 0.2::DOUBLE * m")} AS simulated_risk,
  {_r("risk_score - (0.4::DOUBLE * d + 0.4::DOUBLE * s + 0.2::DOUBLE * m)")} AS reduction,
  {_r("digital_divide - d")} AS digital_divide_drop,
  {_r("skill_deficit - s")} AS skill_deficit_drop,
  {_r("migration - m")} AS migration_drop
FROM sim"""

STATE_DASHBOARD_SQL = f"""WITH {CLEAN_PROFILES_CTE},
{STATE_RISK_CTE},
{REGIONAL_ANALYSIS_CTE},
{STATE_SPECIALIZATION_CTE},
{POLICY_METRICS_CTE}
SELECT r.state, r.risk_score, r.level, a.innovation_intensity, a.specialization,
  s.top_domain, s.avg_skill, p.skill_gap
FROM risk r
LEFT JOIN regional a ON r.state IS NOT DISTINCT FROM a.state
LEFT JOIN special s ON r.state IS NOT DISTINCT FROM s.state
LEFT JOIN policy p ON r.state IS NOT DISTINCT FROM p.state"""

NATIONAL_OVERVIEW_SQL = f"""WITH {CLEAN_PROFILES_CTE},
{STATE_RISK_CTE},
{_HISTORY_CTE},
{DATASET_SUMMARY_CTE},
{ECONOMIC_IMPACT_CTE}
SELECT s.profiles, s.states, s.rural_pct, s.low_volume,
  coalesce((SELECT {_r("100.0::DOUBLE - avg(risk_score)")} FROM risk), 50.0::DOUBLE)
    AS stability_index,
  (SELECT count(*) FROM risk WHERE risk_score > 50) AS critical_zones,
  coalesce((SELECT {_r(_pct(_HIDDEN))} FROM clean), 0.0::DOUBLE) AS hidden_talent_rate,
  coalesce((SELECT {_r("12.0::DOUBLE * avg(trend_slope)")} FROM vel), 0.0::DOUBLE)
    AS skill_velocity,
  i.hidden_talent_count, i.economic_impact
FROM summary s CROSS JOIN impact i"""

SKILL_TRENDS_CTE = f"""trends AS (
  SELECT domain,
    CASE WHEN coalesce(avg(trend_slope), 0) > 0.5 THEN 'Emerging'
         WHEN coalesce(avg(trend_slope), 0) < -0.5 THEN 'Declining' ELSE 'Stable' END AS trend,
    {_r("12.0::DOUBLE * coalesce(avg(trend_slope), 0.0::DOUBLE)")} AS growth_rate
  FROM vel GROUP BY domain
)"""

SKILL_TRENDS_SQL = f"""WITH {CLEAN_PROFILES_CTE},
{_HISTORY_CTE},
{SKILL_TRENDS_CTE}
SELECT * FROM trends"""

SKILL_FORECAST_SQL = f"""WITH {CLEAN_PROFILES_CTE},
{_HISTORY_CTE},
f AS (SELECT domain, coalesce(avg(forecast_slope), 0.0::DOUBLE) AS v FROM vel GROUP BY domain)
SELECT domain,
  CASE WHEN v > 1.5 THEN 'Exponential' WHEN v > 0.3 THEN 'Rising'
       WHEN v < -0.3 THEN 'Declining' ELSE 'Stable' END AS trend,
  CASE WHEN v > 1.5 THEN 'High Demand' WHEN v > 0.3 THEN 'Growing'
       WHEN v < -0.3 THEN 'Monitor' ELSE 'Sustainable' END AS status,
  {_r("12.0::DOUBLE * v", 2)} AS velocity
FROM f"""

MARKET_GAP_CTE = f"""supply AS (SELECT domain, avg(skill_score) AS s FROM clean GROUP BY domain),
gap AS (
  SELECT d.domain, d.demand_index, coalesce(s.s, 50.0::DOUBLE) AS supply_index,
    d.demand_index - coalesce(s.s, 50.0::DOUBLE) AS g
  FROM demand d LEFT JOIN supply s ON d.domain = s.domain
),
market AS (
  SELECT domain, demand_index, {_r("supply_index")} AS supply_index, {_r("g")} AS skill_gap,
    CASE WHEN g > 10 THEN 'Critical Shortage' WHEN g > 5 THEN 'Shortage'
         WHEN g < -5 THEN 'Surplus' ELSE 'Balanced' END AS status
  FROM gap
)"""

MARKET_GAP_SQL = f"WITH {CLEAN_PROFILES_CTE},\n{MARKET_GAP_CTE}\nSELECT * FROM market"

MARKET_WITH_TRENDS_SQL = f"""WITH {CLEAN_PROFILES_CTE},
{_HISTORY_CTE},
{SKILL_TRENDS_CTE},
{MARKET_GAP_CTE}
SELECT m.*, coalesce(t.trend, 'Stable') AS trend,
  coalesce(t.growth_rate, 0.0::DOUBLE) AS growth_rate
FROM market m LEFT JOIN trends t ON m.domain = t.domain"""

EXCLUDE_DOMAINS_SQL = f"""WITH {LATEST_PROFILES_CTE}
SELECT profile_id, domain, state FROM latest
WHERE domain IS NULL OR domain <> 'Healthcare'"""

IMPUTE_MEDIAN_SQL = f"""WITH {CLEAN_PROFILES_CTE}
SELECT k.profile_id, {", ".join(f"coalesce(k.{c}, m.{c}) AS {c}" for c in _MEDIAN)}
FROM kept k CROSS JOIN med m"""

IMPUTE_MODE_SQL = f"""WITH {CLEAN_PROFILES_CTE}
SELECT profile_id, state, domain, area_type, digital_access, opportunity_level FROM clean"""

_BEHAVIORAL = f"""
  {_r("(" + " + ".join(f"coalesce({s}, 0.0::DOUBLE)" for s in _SIGNALS) + ") / nullif("
      + " + ".join(f"({s} IS NOT NULL)::INT" for s in _SIGNALS) + ", 0)::DOUBLE")}
    AS behavioral_avg,
  {_r("CASE WHEN learning_behavior + 1.0::DOUBLE <> 0 THEN creation_output"
      " / (learning_behavior + 1.0::DOUBLE) END", 2)} AS output_to_learning_ratio,
  {_r("experience_consistency * offline_capability / 100.0::DOUBLE")} AS consistency_score,
  {_r("(digital_presence + economic_activity) / 2.0::DOUBLE")} AS digital_economic_index"""

_SOCIO_DERIVED = f"""
  {_r("internet_penetration * urban_population_percent / 100.0::DOUBLE")} AS digital_index,
  {_r("per_capita_income * workforce_participation / 100000.0::DOUBLE", 2)}
    AS economic_activity_index,
  {_r("literacy_rate - unemployment_rate")} AS opportunity_gap"""

BEHAVIORAL_FEATURES_SQL = f"""WITH {CLEAN_PROFILES_CTE}
SELECT profile_id, {_BEHAVIORAL} FROM clean"""

SOCIOECONOMIC_FEATURES_SQL = f"""WITH {CLEAN_PROFILES_CTE}
SELECT profile_id, {_SOCIO_DERIVED} FROM clean"""

NORMALIZE_0_100_SQL = f"""WITH {CLEAN_PROFILES_CTE},
mm AS (SELECT {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _BASE)} FROM clean)
SELECT profile_id, {", ".join(
    f"CASE WHEN lo_{c} = hi_{c} THEN {c} ELSE "
    f"{_r(f'({c} - lo_{c}) / (hi_{c} - lo_{c}) * 100.0::DOUBLE')} END AS {c}" for c in _BASE)}
FROM clean CROSS JOIN mm"""

LABEL_ENCODE_SQL = f"""WITH {CLEAN_PROFILES_CTE},
pairs AS (
  SELECT 'state' AS "column", state AS value, count(*) AS profiles FROM clean
  WHERE state IS NOT NULL GROUP BY state
  UNION ALL
  SELECT 'domain', domain, count(*) FROM clean WHERE domain IS NOT NULL GROUP BY domain
)
SELECT "column", value,
  CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code,
  profiles
FROM pairs"""

WEIGHTED_SKILL_SCORE_SQL = f"""WITH {LATEST_PROFILES_CTE}
SELECT profile_id, CASE WHEN w IS NOT NULL THEN least(greatest(w, 0.0::DOUBLE), 100.0::DOUBLE)
  END AS weighted_score
FROM (SELECT profile_id, 0.2::DOUBLE * (creation_output + learning_behavior
    + innovation_problem_solving + experience_consistency)
    + 0.1::DOUBLE * (digital_presence + offline_capability) AS w FROM latest)"""

HIDDEN_TALENT_LABEL_SQL = f"""WITH {LATEST_PROFILES_CTE}
SELECT profile_id, coalesce(area_type = 'Rural' AND skill_score > 65.0::DOUBLE
  AND digital_access = 'Limited', false) AS is_hidden_talent
FROM latest"""

INGEST_PROFILES_SQL = """SELECT DISTINCT * REPLACE (""" + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES) + """)
FROM profiles"""


# ---------------------------------------------------------------- assessments

_SCORED = "latest WHERE skill_score IS NOT NULL"

PREDICTION_CONFIDENCE_SQL = f"""WITH {LATEST_PROFILES_CTE}
SELECT profile_id, conf AS confidence, CASE WHEN conf > 50 THEN 'Medium' ELSE 'Low' END AS trust
FROM (SELECT profile_id,
  {_r("85.0::DOUBLE + 0.1::DOUBLE * coalesce(experience_consistency, 0.0::DOUBLE)")} AS conf
  FROM latest)"""

HIDDEN_TALENT_FLAG_SQL = f"""WITH {LATEST_PROFILES_CTE}
SELECT profile_id, flagged AS is_hidden_talent,
  CASE WHEN flagged AND coalesce(digital_access = 'Limited', false)
         THEN 'High capability detected despite limited digital access'
       WHEN flagged THEN 'High capability detected despite rural location constraints' END
    AS reason
FROM (SELECT profile_id, digital_access, skill_score > 70 AND
  (coalesce(area_type = 'Rural', false) OR coalesce(digital_access = 'Limited', false))
  AS flagged FROM {_SCORED})"""

MIGRATION_RISK_SQL = f"""WITH {LATEST_PROFILES_CTE}
SELECT profile_id,
  CASE WHEN skill_score > 75 AND opportunity_level = 'Low' THEN 'High'
       WHEN skill_score > 65 AND opportunity_level = 'Moderate' THEN 'Medium'
       ELSE 'Low' END AS risk,
  CASE WHEN skill_score > 75 AND opportunity_level = 'Low'
         THEN 'High-skill profile in low-opportunity region indicates migration risk'
       WHEN skill_score > 65 AND opportunity_level = 'Moderate'
         THEN 'Moderate migration potential due to skill-opportunity gap' END AS reason
FROM {_SCORED}"""

_LEVEL = "CASE WHEN {s} > 80 THEN 'Expert' WHEN {s} > 60 THEN 'Advanced' ELSE 'Intermediate' END"
_CAPACITY = "CASE WHEN {s} > 75 THEN 'High' WHEN {s} > 45 THEN 'Moderate' ELSE 'Low' END"
_RISK_LEVEL = "CASE WHEN {s} > 70 THEN 'Low' WHEN {s} > 40 THEN 'Moderate' ELSE 'High' END"
_GROWTH = "CASE WHEN {l} > 60 THEN 'High' WHEN {l} > 30 THEN 'Moderate' ELSE 'Low' END"

WORKFORCE_ASSESSMENT_SQL = f"""WITH {LATEST_PROFILES_CTE}
SELECT profile_id, {_LEVEL.format(s="skill_score")} AS level,
  {_CAPACITY.format(s="skill_score")} AS work_capacity,
  {_RISK_LEVEL.format(s="skill_score")} AS risk_level,
  {_GROWTH.format(l="l")} AS growth_potential,
  CASE WHEN l > 80 THEN 'Exponential' ELSE 'Linear' END AS growth_curve,
  l AS learning_momentum
FROM (SELECT *, coalesce(learning_behavior, 0.0::DOUBLE) AS l FROM {_SCORED})"""

_FEATURE_LIST = "[" + ", ".join(f"'{c}'" for c in _BASE) + "]"
_VALUE_LIST = "[" + ", ".join(f"coalesce({c}::DOUBLE, 0.0::DOUBLE)" for c in _BASE) + "]"

EXPLAIN_FACTORS_SQL = f"""WITH {LATEST_PROFILES_CTE},
items AS (
  SELECT profile_id, unnest({_FEATURE_LIST}) AS feature, unnest({_VALUE_LIST}) AS x,
    unnest(range(10)) AS idx
  FROM latest
),
scored AS (
  SELECT profile_id, feature, idx, CAST(trunc(x) AS BIGINT) AS value,
    {_r("0.1::DOUBLE * (x - 50.0::DOUBLE)")} AS impact
  FROM items
),
ranked AS (
  SELECT profile_id, 'positive' AS side,
    row_number() OVER (PARTITION BY profile_id ORDER BY impact DESC, idx) AS rank,
    feature, value, impact FROM scored WHERE impact > 0
  UNION ALL
  SELECT profile_id, 'negative', row_number() OVER (PARTITION BY profile_id ORDER BY impact, idx),
    feature, value, impact FROM scored WHERE impact < 0
),
kept AS (
  SELECT * FROM ranked WHERE rank <= 2
  UNION ALL
  SELECT profile_id, 'positive', 1, 'baseline', 50, 0.0::DOUBLE FROM latest
  WHERE profile_id NOT IN (SELECT profile_id FROM ranked WHERE side = 'positive')
)
SELECT profile_id, side, CAST(rank AS INTEGER) AS rank, feature, value, impact,
  CASE WHEN feature = 'baseline' THEN 'Consistent baseline performance'
       ELSE list_aggregate(list_transform(string_split(feature, '_'),
              lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', ' ')
            || ' (' || CASE WHEN impact >= 0 THEN '+' ELSE '' END
            || format('{{:.1f}}', impact) || ')' END AS label
FROM kept"""

BASELINE_SCORE_SQL = """WITH req AS (
  SELECT * FROM assessment_requests
  QUALIFY row_number() OVER (PARTITION BY request_id) = 1
)
SELECT request_id, (""" + " + ".join(
    f"coalesce(signals.{c}, 50.0::DOUBLE)" for c in _BASE) + """) / 10.0::DOUBLE AS score,
  50.0::DOUBLE AS confidence
FROM req"""

_DOCS = " + ".join(f"coalesce(documents.{d}, false)::INT" for d in
                   ["work_photos", "training_certificate", "upi_screenshot", "business_license"])
_WS_RE = r"'^[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]+$'"


def _filled(c: str) -> str:
    return f"coalesce(length(regexp_replace({c}, {_WS_RE}, '', 'g')) > 0, false)"


PROOF_OF_WORK_CTE = f"""ev AS (
  SELECT * FROM evidence QUALIFY row_number() OVER (PARTITION BY evidence_id) = 1
),
pow AS (
  SELECT evidence_id, profile_id, submitted_at, CAST(docs AS INTEGER) AS documents,
    CAST(least(docs * 20
      + CASE WHEN {_filled("business_info.monthly_customers")} THEN 5 ELSE 0 END
      + CASE WHEN {_filled("business_info.income_range")} THEN 5 ELSE 0 END
      + CASE WHEN {_filled("business_info.business_name")} THEN 3 ELSE 0 END
      + CASE WHEN business_info.platform_presence IS NULL
               OR business_info.platform_presence IN ('', 'none') THEN 0
             WHEN business_info.platform_presence = 'whatsapp' THEN 3
             WHEN business_info.platform_presence IN ('google_business', 'marketplace') THEN 5
             WHEN business_info.platform_presence = 'multiple' THEN 7 ELSE 2 END, 100)
      AS INTEGER) AS score,
    CASE WHEN docs >= 2 THEN 'High' WHEN docs = 1 THEN 'Medium' ELSE 'Low' END AS level,
    docs > 0 AS source_verified,
    coalesce(business_info.monthly_customers <> '', false)
      OR coalesce(business_info.income_range <> '', false)
      OR coalesce(business_info.business_name <> '', false)
      OR coalesce(business_info.platform_presence <> '', false) AS business_info_provided
  FROM (SELECT *, {_DOCS} AS docs FROM ev)
)"""

PROOF_OF_WORK_SCORE_SQL = f"""WITH {PROOF_OF_WORK_CTE}
SELECT evidence_id, profile_id, documents, score, level, source_verified, business_info_provided
FROM pow"""

LATEST_PROOF_CTE = """latest_pow AS (
  SELECT profile_id, evidence_id, submitted_at, score, level,
    count(*) OVER (PARTITION BY profile_id) AS submissions
  FROM pow WHERE profile_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY profile_id
                             ORDER BY submitted_at DESC, evidence_id DESC) = 1
)"""

LATEST_PROOF_OF_WORK_SQL = f"""WITH {PROOF_OF_WORK_CTE},
{LATEST_PROOF_CTE}
SELECT * FROM latest_pow"""

VERIFIED_HIDDEN_TALENT_SQL = f"""WITH {LATEST_PROFILES_CTE},
{PROOF_OF_WORK_CTE},
{LATEST_PROOF_CTE},
flags AS ({HIDDEN_TALENT_FLAG_SQL.split(LATEST_PROFILES_CTE, 1)[1].strip()})
SELECT f.profile_id, f.reason, p.score AS proof_score, p.level AS proof_level,
  coalesce(p.level IN ('High', 'Medium'), false) AS verified
FROM flags f LEFT JOIN latest_pow p ON f.profile_id = p.profile_id
WHERE f.is_hidden_talent"""

_OPTIONS = ("(VALUES " + ", ".join(
    f"('{s}', {i + 1}, {v}.0::DOUBLE)" for s, vals in {
        "learning_behavior": [20, 40, 60, 80, 95],
        "creation_output": [10, 30, 55, 75, 90],
        "innovation_problem_solving": [15, 35, 55, 75, 92],
        "digital_presence": [10, 25, 45, 65, 85],
        "economic_activity": [15, 35, 50, 65, 85],
        "collaboration_community": [15, 35, 55, 75, 90],
        "experience_consistency": [20, 40, 55, 75, 92],
        "offline_capability": [20, 40, 55, 75, 92]}.items()
    for i, v in enumerate(vals)) + ") AS o(signal, option, value)")

QUESTIONNAIRE_CTE = f"""answers AS (
  SELECT r.profile_id, r.signal, o.value FROM responses r JOIN {_OPTIONS}
    ON r.signal = o.signal AND r.option = o.option
  QUALIFY row_number() OVER (PARTITION BY r.profile_id, r.signal
                             ORDER BY r.answered_at DESC) = 1
),
qs AS (
  SELECT profile_id, {", ".join(f"max(value) FILTER (WHERE signal = '{s}') AS {s}"
                                for s in _SIGNALS)},
    CAST(count(*) AS INTEGER) AS answered
  FROM answers GROUP BY profile_id
)"""

QUESTIONNAIRE_SCORES_SQL = f"WITH {QUESTIONNAIRE_CTE}\nSELECT * FROM qs"

QUESTIONNAIRE_ASSESSMENT_SQL = f"""WITH {QUESTIONNAIRE_CTE},
sc AS (
  SELECT profile_id, ({" + ".join(f"coalesce({s}, 50.0::DOUBLE)" for s in _SIGNALS)}
    + 50.0::DOUBLE + 50.0::DOUBLE) / 10.0::DOUBLE AS score,
    coalesce(learning_behavior, 0.0::DOUBLE) AS l
  FROM qs
)
SELECT profile_id, score, {_LEVEL.format(s="score")} AS level,
  {_CAPACITY.format(s="score")} AS work_capacity, {_RISK_LEVEL.format(s="score")} AS risk_level,
  {_GROWTH.format(l="l")} AS growth_potential
FROM sc"""

# ------------------------------------------------------------------ indicators

_MEASURES = ["Literacy_Rate", "Internet_Penetration", "Workforce_Participation",
             "Urban_Population_Percent", "Per_Capita_Income", "Skill_Training_Count",
             "Unemployment_Rate"]
_IND_FEATURES = _MEASURES[:6]
_REQ = ["literacy_rate", "internet_penetration", "workforce_participation", "urban_population",
        "per_capita_income", "skill_training_count"]
_REQ_DEFAULTS = [70.0, 40.0, 55.0, 35.0, 100000.0, 30000.0]
_NUM_RE = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, {_WS_RE}, '', 'g')"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_NUM_RE}) THEN TRY_CAST({c} AS DOUBLE) END"


TRIMMED_INDICATORS_CTE = f"""trimmed AS (
  SELECT {_trim("State")} AS State, {_trim("District")} AS District, Year,
    {", ".join(f"{_trim(c)} AS {c}" for c in _MEASURES)}
  FROM indicators
),
typed AS (
  SELECT State, District, Year, {", ".join(f"{_num(c)} AS {c}" for c in _MEASURES)}
  FROM trimmed
),
kept AS (
  SELECT * FROM typed WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _MEASURES)}
)"""

TRIM_STRINGS_SQL = f"WITH {TRIMMED_INDICATORS_CTE}\nSELECT * FROM trimmed"
COERCE_NUMERIC_SQL = f"WITH {TRIMMED_INDICATORS_CTE}\nSELECT * FROM typed"
DROP_INCOMPLETE_SQL = f"WITH {TRIMMED_INDICATORS_CTE}\nSELECT * FROM kept"
CLEAN_INDICATORS_SQL = DROP_INCOMPLETE_SQL

SCALED_REQUESTS_CTE = f"""{TRIMMED_INDICATORS_CTE},
mm AS (SELECT {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _IND_FEATURES)}
       FROM kept),
req AS (
  SELECT request_id, {", ".join(f"coalesce({c}, {d}::DOUBLE) AS {c}"
                                for c, d in zip(_REQ, _REQ_DEFAULTS))}
  FROM indicator_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
sreq AS (
  SELECT request_id, {", ".join(f"{c} AS raw_{c}" for c in _REQ)},
    {", ".join(f"CASE WHEN hi_{f} = lo_{f} THEN 0.0::DOUBLE ELSE ({c} - lo_{f}) / (hi_{f} - lo_{f})"
               f" END AS {c}" for c, f in zip(_REQ, _IND_FEATURES))}
  FROM req CROSS JOIN mm
)"""

MINMAX_SCALE_SQL = f"WITH {SCALED_REQUESTS_CTE}\nSELECT request_id, {', '.join(_REQ)} FROM sreq"

PREPARE_INDICATORS_SQL = f"""WITH {TRIMMED_INDICATORS_CTE},
mm AS (SELECT {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _IND_FEATURES)}
       FROM kept),
codes AS (
  SELECT State, CAST(row_number() OVER (ORDER BY State) - 1 AS INTEGER) AS state_code
  FROM (SELECT DISTINCT State FROM kept WHERE State IS NOT NULL)
)
SELECT k.State, k.District, k.Year, c.state_code,
  {", ".join(f"CASE WHEN hi_{c} = lo_{c} THEN 0.0::DOUBLE ELSE (k.{c} - lo_{c}) / (hi_{c} - lo_{c})"
             f" END AS {c}" for c in _IND_FEATURES)},
  k.Unemployment_Rate
FROM kept k CROSS JOIN mm LEFT JOIN codes c ON k.State = c.State"""

HEURISTIC_CTE = f"""hreq AS (
  SELECT * FROM indicator_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
heur AS (
  SELECT request_id, least(greatest({_r("15.0::DOUBLE - 0.05::DOUBLE * coalesce(literacy_rate, 70.0::DOUBLE)"
    " - 0.04::DOUBLE * coalesce(internet_penetration, 40.0::DOUBLE) + 0.01::DOUBLE", 2)},
    2.0::DOUBLE), 30.0::DOUBLE) AS predicted_unemployment
  FROM hreq
)"""

HEURISTIC_UNEMPLOYMENT_SQL = f"WITH {HEURISTIC_CTE}\nSELECT * FROM heur"

SKILL_RISK_SCORE_SQL = f"""WITH {HEURISTIC_CTE}
SELECT request_id, predicted_unemployment, s AS skill_risk_score,
  CASE WHEN s < 30 THEN 'Low' WHEN s < 65 THEN 'Moderate' ELSE 'High' END AS risk_level
FROM (SELECT *, {_r("least(100.0::DOUBLE, predicted_unemployment / 25.0::DOUBLE * 100.0::DOUBLE)")}
  AS s FROM heur)"""

INDICATOR_CONTRIBUTIONS_SQL = f"""WITH {SCALED_REQUESTS_CTE},
items AS (
  SELECT request_id, unnest([{", ".join(f"'{f}'" for f in _IND_FEATURES)}]) AS feature,
    unnest(range(6)) AS idx,
    unnest([{", ".join(f"raw_{c}" for c in _REQ)}]) AS raw,
    unnest([{", ".join(_REQ)}]) AS scaled
  FROM sreq
),
imp AS (
  SELECT request_id, feature, idx, {_r("raw", 2)} AS value,
    {_r("(1.0::DOUBLE / 6.0::DOUBLE) * scaled * 100.0::DOUBLE", 2)} AS impact
  FROM items
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY impact DESC, idx) AS pos
  FROM imp
),
pos AS (
  SELECT request_id, 'positive' AS side,
    row_number() OVER (PARTITION BY request_id ORDER BY pos) AS rank, feature, value, impact
  FROM ordered WHERE impact > 0
),
neg AS (
  SELECT request_id, 'negative' AS side, pos, feature, value, impact,
    row_number() OVER (PARTITION BY request_id ORDER BY pos DESC) AS from_end
  FROM ordered WHERE impact < 0
)
SELECT request_id, side, CAST(rank AS INTEGER) AS rank, feature, value, impact
FROM pos WHERE rank <= 3
UNION ALL
SELECT request_id, side,
  CAST(row_number() OVER (PARTITION BY request_id ORDER BY pos) AS INTEGER), feature, value, impact
FROM neg WHERE from_end <= 3"""


# ---------------------------------------------------------------- models, io

REGRESSION_METRICS_SQL = f"""WITH {LATEST_PROFILES_CTE},
pairs AS (
  SELECT skill_score AS y, least(greatest(w, 0.0::DOUBLE), 100.0::DOUBLE) AS p
  FROM (SELECT skill_score, 0.2::DOUBLE * (creation_output + learning_behavior
      + innovation_problem_solving + experience_consistency)
      + 0.1::DOUBLE * (digital_presence + offline_capability) AS w FROM latest)
  WHERE w IS NOT NULL AND skill_score IS NOT NULL
),
s AS (
  SELECT count(*) AS n, sum((y - p) * (y - p)) AS sse, sum(abs(y - p)) AS sae,
    var_pop(y) AS v FROM pairs
)
SELECT {_r("1.0::DOUBLE - sse / (v * n)", 4)} AS r2, {_r("sae / n", 2)} AS mae,
  {_r("sqrt(sse / n)", 2)} AS rmse, {_r("100.0::DOUBLE * (1.0::DOUBLE - sse / (v * n))")}
  AS accuracy_pct, n AS samples_tested
FROM s"""

VALIDATE_COLUMNS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{c}', true)" for c in _BASE + ["skill_score", "state", "domain", "area_type",
                                        "digital_access", "opportunity_level"] + [
        "internet_penetration", "urban_population_percent", "per_capita_income",
        "workforce_participation", "literacy_rate", "unemployment_rate"]) + \
    ') AS t("column", present)'

STREAM_PROFILE_UPSERTS_SQL = CURRENT_PROFILES_SQL
STREAM_STATE_RISK_SQL = STATE_RISK_SQL
STREAM_EVIDENCE_SCORES_SQL = PROOF_OF_WORK_SCORE_SQL

# As the clean view, from each worker's latest version of every month.
MONTHLY_PROFILES_CTE = CLEAN_PROFILES_CTE.replace(
    "PARTITION BY profile_id", "PARTITION BY profile_id, date_trunc('month', submitted_at)")

REGION_PERIOD_RISK_SQL = f"""WITH {MONTHLY_PROFILES_CTE},
monthly_raw AS (
  SELECT state, CAST(date_trunc('month', submitted_at AT TIME ZONE 'UTC') AS DATE) AS month,
    count(*) AS profiles,
    {_pct("digital_access IN ('Limited', 'Occasional')")} AS digital_divide,
    {_pct("learning_behavior < 40.0::DOUBLE")} AS skill_deficit,
    {_pct(_HIDDEN)} AS migration
  FROM clean GROUP BY ALL
),
monthly AS (
  SELECT state, month, profiles,
    {_r("digital_divide")} AS digital_divide,
    {_r("skill_deficit")} AS skill_deficit,
    {_r("migration")} AS migration,
    {_r(_RISK_SCORE)} AS risk_score,
    CASE WHEN {_RISK_SCORE} > 50 THEN 'Critical'
         WHEN {_RISK_SCORE} > 20 THEN 'Moderate' ELSE 'Low' END AS level
  FROM monthly_raw
)
SELECT *, {_r("risk_score - lag(risk_score) OVER (PARTITION BY state ORDER BY month)")}
  AS risk_change
FROM monthly"""

FEATURE_MATRIX_SQL = f"""WITH {CLEAN_PROFILES_CTE},
derived AS (SELECT profile_id, skill_score, {", ".join(f"{c}::DOUBLE AS {c}" for c in _BASE)},
  {_BEHAVIORAL}, {_SOCIO_DERIVED} FROM clean)
SELECT profile_id, [{", ".join(f"coalesce({c}, 0.0::DOUBLE)" for c in _BASE + [
    "behavioral_avg", "output_to_learning_ratio", "consistency_score", "digital_economic_index",
    "digital_index", "economic_activity_index", "opportunity_gap"])}] AS features,
  coalesce(skill_score, 50.0::DOUBLE) AS label
FROM derived"""

STREAM_REQUEST_SCORING_SQL = """WITH req AS (
  SELECT * FROM assessment_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
s AS (
  SELECT request_id, context, signals, (""" + " + ".join(
    f"coalesce(signals.{c}, 50.0::DOUBLE)" for c in _BASE) + """) / 10.0::DOUBLE AS score
  FROM req
)
SELECT request_id, score,
  coalesce(score > 70 AND (coalesce(context.area_type = 'Rural', false)
    OR coalesce(context.digital_access = 'Limited', false)), false) AS is_hidden_talent,
  CASE WHEN score > 75 AND context.opportunity_level = 'Low' THEN 'High'
       WHEN score > 65 AND context.opportunity_level = 'Moderate' THEN 'Medium'
       ELSE 'Low' END AS migration_risk,
  """ + _LEVEL.format(s="score") + """ AS level,
  """ + _CAPACITY.format(s="score") + """ AS work_capacity,
  """ + _r("85.0::DOUBLE + 0.1::DOUBLE * coalesce(signals.experience_consistency, 0.0::DOUBLE)") + """
    AS confidence
FROM s"""

REGION_VERIFIED_TALENT_SQL = f"""WITH {LATEST_PROFILES_CTE},
{PROOF_OF_WORK_CTE},
{LATEST_PROOF_CTE},
flags AS ({HIDDEN_TALENT_FLAG_SQL.split(LATEST_PROFILES_CTE, 1)[1].strip()}),
verified AS (
  SELECT f.profile_id, coalesce(p.level IN ('High', 'Medium'), false) AS verified
  FROM flags f LEFT JOIN latest_pow p ON f.profile_id = p.profile_id
  WHERE f.is_hidden_talent
)
SELECT l.state, count(*) AS hidden_talent, count_if(v.verified) AS verified,
  {_r("100.0::DOUBLE * count_if(v.verified)::DOUBLE / count(*)::DOUBLE")} AS verified_pct
FROM verified v LEFT JOIN latest l ON v.profile_id = l.profile_id
GROUP BY l.state"""

_OWN = [(c, f"CASE WHEN isnan(r.signals.{c}) THEN NULL ELSE r.signals.{c} END", "DOUBLE") for c in _BASE] + \
    [(c, f"r.context.{c}", "VARCHAR") for c in ["state", "domain", "area_type", "digital_access",
                                              "opportunity_level"]]

COMPLETE_REQUESTS_SQL = f"""WITH req AS (
  SELECT * FROM assessment_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at) = 1
),
raw AS (SELECT * REPLACE ({_NAN_FREE}) FROM profiles),
pairs AS (
  SELECT r.request_id AS id, p.* FROM req r JOIN raw p
  ON p.profile_id = r.profile_id AND p.submitted_at <= r.requested_at
  QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY p.submitted_at DESC) = 1
)
SELECT r.request_id, r.profile_id, r.requested_at,
  {", ".join(f"coalesce({own}, CAST(p.{c} AS {kind})) AS {c}" for c, own, kind in _OWN)},
  list_filter([{", ".join(f"CASE WHEN ({own}) IS NULL AND p.{c} IS NOT NULL THEN '{c}' END" for c, own, _ in _OWN)}],
              lambda x: x IS NOT NULL) AS filled_fields,
  p.submitted_at AS profile_submitted_at
FROM req r LEFT JOIN pairs p ON p.id = r.request_id"""

_TYPED = "\nUNION ALL ".join(f"SELECT '{c}' AS field, {c} AS value FROM latest WHERE {c} IS NOT NULL"
                            for c in ["state", "domain", "area_type", "digital_access", "opportunity_level"])

UNIFY_LABELS_SQL = f"""WITH {LATEST_PROFILES_CTE},
typed AS ({_TYPED}),
counts AS (SELECT field, value, {_trim("value")} AS spelling, count(*) AS profiles FROM typed GROUP BY field, value),
spellings AS (SELECT field, spelling, sum(profiles) AS n FROM counts GROUP BY field, spelling),
labels AS (
  SELECT field, lower(spelling) AS form, spelling AS label FROM spellings
  QUALIFY row_number() OVER (PARTITION BY field, lower(spelling) ORDER BY n DESC, spelling) = 1
)
SELECT c.field, c.value, nullif(l.label, '') AS label, c.profiles
FROM counts c JOIN labels l ON l.field = c.field AND l.form = lower(c.spelling)"""

REGION_SKILL_AND_JOBS_SQL = f"""WITH {CLEAN_PROFILES_CTE},
ind AS (
  SELECT DISTINCT lower({_trim("State")}) AS region, * EXCLUDE (State) FROM ({CLEAN_INDICATORS_SQL})
),
jobs AS (
  SELECT region, Year AS year, avg(Unemployment_Rate) AS unemployment_rate, avg(Skill_Training_Count) AS training_count
  FROM ind GROUP BY region, Year QUALIFY row_number() OVER (PARTITION BY region ORDER BY Year DESC) = 1
),
skill AS (
  SELECT lower({_trim("state")}) AS region, count(*) AS workers, avg(skill_score) AS avg_skill,
    {_pct(_HIDDEN)} AS hidden_talent_rate
  FROM clean GROUP BY 1
)
SELECT region, year, unemployment_rate, training_count, coalesce(workers, 0) AS workers, avg_skill, hidden_talent_rate
FROM jobs FULL OUTER JOIN skill USING (region)"""

REGION_MARKET_GAP_CTE = f"""regional AS (
  SELECT lower({_trim("state")}) AS region, domain, count(*) AS workers, avg(skill_score) AS s FROM clean GROUP BY 1, 2
),
region_gap AS (
  SELECT r.region, d.domain, d.demand_index, coalesce(g.workers, 0) AS workers,
    coalesce(g.s, 50.0::DOUBLE) AS supply_index, d.demand_index - coalesce(g.s, 50.0::DOUBLE) AS g
  FROM (SELECT DISTINCT region FROM regional) r CROSS JOIN demand d
  LEFT JOIN regional g ON g.region = r.region AND g.domain = d.domain
),
region_market AS (
  SELECT region, domain, demand_index, workers, {_r("supply_index")} AS supply_index, {_r("g")} AS skill_gap,
    CASE WHEN g > 10 THEN 'Critical Shortage' WHEN g > 5 THEN 'Shortage'
         WHEN g < -5 THEN 'Surplus' ELSE 'Balanced' END AS status
  FROM region_gap
)"""

REGION_MARKET_GAP_SQL = f"WITH {CLEAN_PROFILES_CTE},\n{REGION_MARKET_GAP_CTE}\nSELECT * FROM region_market"

SKILLING_CANDIDATES_SQL = f"""WITH {CLEAN_PROFILES_CTE},
{REGION_MARKET_GAP_CTE}
SELECT c.profile_id, m.region, c.domain, m.status, c.skill_score, m.demand_index - c.skill_score AS shortfall
FROM clean c JOIN region_market m ON m.domain = c.domain AND m.region = lower({_trim("c.state")})
WHERE m.status LIKE '%Shortage' AND c.learning_behavior > 60 AND c.skill_score < m.demand_index"""

_DIFFERENCES = ", ".join(f"q.{s} - p.{s} AS {s}" for s in _SIGNALS)
QUESTIONNAIRE_PROFILE_AGREEMENT_SQL = f"""WITH {QUESTIONNAIRE_CTE},
{LATEST_PROFILES_CTE},
apart AS (SELECT profile_id, {_DIFFERENCES} FROM qs q LEFT JOIN latest p USING (profile_id)),
sized AS (SELECT *, list_filter([{", ".join(_SIGNALS)}], lambda x: x IS NOT NULL) AS found FROM apart),
means AS (
  SELECT * EXCLUDE (found), CAST(len(found) AS INTEGER) AS compared,
    list_avg(list_transform(found, lambda x: abs(x))) AS mean_abs_difference
  FROM sized
)
SELECT *, mean_abs_difference > 30 AS disagrees FROM means"""

_PROFILE_VALUES = (["state", "domain", "area_type", "opportunity_level", "digital_access", "infrastructure_score"]
                   + _SIGNALS + ["learning_hours", "experience_years", "projects", "github_repos", "hackathons",
                                 "skill_score", "skill_history"] + _SOCIO)
_CHANGES = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER later THEN '{c}' END" for c in _PROFILE_VALUES)
_VERSIONS_CTE = f"""versions AS (
  SELECT * REPLACE ({_NAN_FREE}) FROM profiles
  QUALIFY row_number() OVER (PARTITION BY profile_id, submitted_at) = 1
)"""
PROFILE_HISTORY_SQL = f"""WITH {_VERSIONS_CTE}
SELECT profile_id, submitted_at, received_at, {", ".join(_PROFILE_VALUES)},
  CAST(row_number() OVER later AS INTEGER) AS version, lead(submitted_at) OVER later AS valid_to,
  CASE WHEN row_number() OVER later = 1 THEN [] ELSE list_filter([{_CHANGES}], lambda x: x IS NOT NULL) END AS changed_columns
FROM versions WINDOW later AS (PARTITION BY profile_id ORDER BY submitted_at)"""

_HISTORY_ARRAY = """CASE WHEN ltrim(skill_history, ' ') LIKE '[%' AND json_valid(skill_history)
  AND json_type(skill_history) = 'ARRAY' THEN TRY_CAST(skill_history AS DOUBLE[]) END"""
_RULES = {
    "area_type": "area_type IN ('Urban', 'Semi-Urban', 'Rural')",
    "opportunity_level": "opportunity_level IN ('High', 'Moderate', 'Low')",
    "digital_access": "digital_access IN ('High', 'Regular', 'Limited', 'Occasional')",
    "state": f"state = {_trim('state')}", "domain": f"domain = {_trim('domain')}",
    "skill_history": f"({_HISTORY_ARRAY}) IS NOT NULL",
    **{c: f"{c} >= 0 AND isfinite({c}::DOUBLE)" for c in
       ("learning_hours", "experience_years", "projects", "github_repos", "hackathons", "per_capita_income")},
}


def _quality(c: str) -> str:
    absent = f"({c} IS NULL" + (f" OR {_trim(c)} = '')" if c in (*_CATS, "skill_history") else ")")
    return (f"SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, '{c}' AS column_name, count(*) AS submissions, "
            f"count_if({absent}) AS missing, count_if(NOT {absent} AND NOT ({_RULES.get(c, f'{c} BETWEEN 0 AND 100')})) "
            "AS invalid FROM versions GROUP BY 1")


PROFILE_QUALITY_SQL = f"WITH {_VERSIONS_CTE}\n" + "\nUNION ALL ".join(map(_quality, _PROFILE_VALUES))

SKILL_EVOLUTION_SQL = f"""WITH {CLEAN_PROFILES_CTE},
{_HISTORY_CTE},
scored AS (
  SELECT domain, CAST(date_trunc('month', submitted_at) AS DATE) AS last, {_HISTORY_ARRAY} AS arr FROM clean
),
points AS (SELECT domain, last, len(arr) AS n, unnest(arr) AS score, generate_subscripts(arr, 1) AS i FROM scored),
ahead AS (
  SELECT domain, m, coalesce(v, 0) AS v, unnest(generate_series(1, 60)) AS n
  FROM (SELECT domain, avg(skill_score) AS m FROM clean GROUP BY domain)
  JOIN (SELECT domain, avg(forecast_slope) AS v FROM vel GROUP BY domain) USING (domain)
)
SELECT domain, CAST(last - to_months(CAST(n - i AS INTEGER)) AS DATE) AS month, false AS is_forecast, avg(score) AS skill,
  count(*) AS workers
FROM points WHERE score IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT domain, CAST((SELECT max(last) FROM scored) + to_months(CAST(n AS INTEGER)) AS DATE), true,
  greatest(0, least(100, m + n * v)), NULL
FROM ahead"""
