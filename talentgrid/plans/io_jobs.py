"""Upload checks and exports over the profile table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from talentgrid.plans.analytics import state_risk
from talentgrid.session import scratch_path
from talentgrid.sources import export, preview
from talentgrid.sources.tables import table_path


def dataset_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns, row count, three rows and readiness of the stored profiles."""
    return preview.dataset_preview(spark.read.parquet(table_path(base_dir, "profiles")))


def validate_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required columns and whether the profile table has each (schema only)."""
    return preview.validate_columns(spark, spark.read.parquet(table_path(base_dir, "profiles")))


def export_state_risk(spark: SparkSession, base_dir: str, folder: str | None = None
                      ) -> DataFrame:
    """Export the regional risk table as CSV and JSON and return the rows
    read back from the CSV copy."""
    tag = hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]
    folder = folder or scratch_path(spark, "exports", "state_risk", tag)
    risk = state_risk(spark, base_dir)
    paths = export.export_table(risk, folder)
    return export.read_exported_csv(spark, paths["csv"], risk.schema)
