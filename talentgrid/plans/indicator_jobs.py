"""Jobs over the raw regional indicator table and unemployment requests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from talentgrid import schemas
from talentgrid.operators import indicators as ind
from talentgrid.models.store import write_json
from talentgrid.operators.versions import once_per_key
from talentgrid.plans.views import folder_tag
from talentgrid.session import scratch_path
from talentgrid.sources.tables import read_table


def raw_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """The indicator table as raw text, read with its explicit schema."""
    return read_table(spark, base_dir, "indicators")


def trim_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw indicator rows with every text field stripped of white space."""
    return ind.trim_strings(raw_indicators(spark, base_dir))


def coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed indicator rows with the seven measures as numbers."""
    return ind.coerce_numeric(trim_strings(spark, base_dir))


def drop_incomplete_observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Complete rows plus an observation that reports, once the result has
    been computed, how many rows were read and how many were dropped."""
    obs = Observation("indicator_completeness")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"),
                          F.count_if(ind.incomplete()).alias("dropped"))
    return ind.drop_incomplete(observed), obs


def _report_dropped(typed: DataFrame, path: str) -> dict:
    """Count typed indicator rows and the incomplete ones (one small aggregate)
    and write the counts as a JSON report."""
    row = typed.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(ind.incomplete()).alias("dropped")).first()
    report = {"rows": row["rows"], "dropped": row["dropped"], "kept": row["rows"] - row["dropped"]}
    write_json(typed.sparkSession, path, report)
    return report


def _out_dir(spark: SparkSession, name: str, base_dir: str, *parts: str) -> str:
    return scratch_path(spark, "tables", name, folder_tag(base_dir), *parts)


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete indicator rows; the dropped-row count is written as a report."""
    typed = coerce_numeric(spark, base_dir)
    _report_dropped(typed, _out_dir(spark, "drop_incomplete", base_dir, "report"))
    return ind.drop_incomplete(typed)


def write_clean_indicators(raw: DataFrame, out_dir: str) -> dict:
    """Clean raw indicators into ``out_dir``: one Parquet table partitioned
    by ``status`` (kept / quarantine), written in a single pass over the
    input, plus a small JSON report of the counts.

    Returns the report: rows read, kept and quarantined.
    """
    trimmed = ind.trim_strings(raw)
    typed = ind.coerce_numeric(trimmed.select(
        *trimmed.columns, *[F.col(c).alias(f"text_{c}") for c in schemas.INDICATOR_MEASURES]))
    bad = ind.incomplete()
    tagged = typed.withColumn("status", F.when(bad, "quarantine").otherwise("kept")) \
        .withColumn("failing_columns", ind.failing_columns())
    obs = Observation("clean_indicators")
    tagged = tagged.observe(obs, F.count(F.lit(1)).alias("rows"),
                            F.count_if(bad).alias("quarantined"))
    tagged.write.mode("overwrite").partitionBy("status").parquet(os.path.join(out_dir, "table"))
    m = obs.get
    report = {"rows": m["rows"], "quarantined": m["quarantined"],
              "kept": m["rows"] - m["quarantined"]}
    write_json(raw.sparkSession, os.path.join(out_dir, "report"), report)
    return report


def read_clean_indicators(spark: SparkSession, out_dir: str, status: str = "kept") -> DataFrame:
    """Kept rows (typed measures) or quarantined rows (trimmed text and the
    failing column names) of a written clean indicator table."""
    df = spark.read.parquet(os.path.join(out_dir, "table")).filter(F.col("status") == status)
    if status == "kept":
        return df.select("State", "District", "Year", *schemas.INDICATOR_MEASURES)
    return df.select("State", "District", "Year",
                     *[F.col(f"text_{c}").alias(c) for c in schemas.INDICATOR_MEASURES],
                     "failing_columns")


def clean_indicators(spark: SparkSession, base_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Write the clean indicator table with its quarantine and return the
    kept rows read back from it."""
    out_dir = out_dir or _out_dir(spark, "clean_indicators", base_dir)
    write_clean_indicators(raw_indicators(spark, base_dir), out_dir)
    return read_clean_indicators(spark, out_dir, "kept")


def kept_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed complete indicator rows, computed lazily (no table written)."""
    return ind.drop_incomplete(ind.coerce_numeric(ind.trim_strings(raw_indicators(spark,
                                                                                   base_dir))))


def indicator_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted min and max of the six features over the kept rows."""
    return ind.fit_minmax(kept_indicators(spark, base_dir))


def unique_indicator_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unemployment requests, repeated deliveries once."""
    return once_per_key(read_table(spark, base_dir, "indicator_requests"), "request_id")


def scaled_requests(spark: SparkSession, base_dir: str, stats: DataFrame | None = None
                    ) -> DataFrame:
    """Requests with defaults filled and scaled by the fitted min and max;
    the raw filled values are kept as ``raw_<column>``."""
    stats = stats if stats is not None else indicator_scaling(spark, base_dir)
    req = ind.fill_request_defaults(unique_indicator_requests(spark, base_dir))
    req = req.withColumns({f"raw_{c}": F.col(c) for c in schemas.REQUEST_INDICATORS})
    return ind.apply_minmax(req, stats, ind.REQUEST_TO_FEATURE)


def kept_scaling(kept: DataFrame, path: str) -> DataFrame:
    """Fit the min/max scaling on kept indicator rows, keep it as a reusable
    one-row table and return that table."""
    ind.fit_minmax(kept).write.mode("overwrite").parquet(path)
    return kept.sparkSession.read.parquet(path)


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests scaled with the min and max fitted on clean indicators; the
    fitted table is kept for reuse."""
    stats = kept_scaling(kept_indicators(spark, base_dir), _out_dir(spark, "minmax_scale", base_dir, "scaling"))
    return scaled_requests(spark, base_dir, stats).select("request_id",
                                                          *schemas.REQUEST_INDICATORS)


def prepare_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept rows with region codes and 0-1 scaled features (the target stays
    unscaled). The raw text is parsed once, into a typed table; the dropped-row
    count and the fitted min/max are kept beside it for scoring."""
    folder = _out_dir(spark, "prepare_indicators", base_dir)
    coerce_numeric(spark, base_dir).write.mode("overwrite").parquet(os.path.join(folder, "typed"))
    typed = spark.read.parquet(os.path.join(folder, "typed"))
    _report_dropped(typed, os.path.join(folder, "report"))
    kept = ind.drop_incomplete(typed)
    stats = kept_scaling(kept, os.path.join(folder, "scaling"))
    coded = ind.add_state_codes(kept)
    out = ind.apply_minmax(coded, stats, {c: c for c in schemas.INDICATOR_FEATURES})
    return out.select("State", "District", "Year", "state_code", *schemas.INDICATOR_MEASURES)


def heuristic_unemployment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fallback unemployment estimate of every request."""
    req = unique_indicator_requests(spark, base_dir)
    pred = ind.heuristic_unemployment(F.coalesce(F.col("literacy_rate"), F.lit(70.0)),
                                      F.coalesce(F.col("internet_penetration"), F.lit(40.0)))
    return req.select("request_id", pred.alias("predicted_unemployment"))


def skill_risk_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skill-risk score and band of every request."""
    base = heuristic_unemployment(spark, base_dir)
    risk = ind.skill_risk(F.col("predicted_unemployment"))
    return base.select("request_id", "predicted_unemployment",
                       risk["skill_risk_score"].alias("skill_risk_score"),
                       risk["risk_level"].alias("risk_level"))


def indicator_contributions(spark: SparkSession, base_dir: str,
                            importances: dict | None = None) -> DataFrame:
    """Top positive and negative feature contributions per request."""
    req = scaled_requests(spark, base_dir)
    raw = {f: f"raw_{c}" for c, f in ind.REQUEST_TO_FEATURE.items()}
    scaled = {f: c for c, f in ind.REQUEST_TO_FEATURE.items()}
    return ind.indicator_contributions(req, raw, scaled, importances)
