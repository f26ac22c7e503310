"""Shared tables that many jobs start from, written once per session and folder.

* ``ingested``: schema-checked profile rows, exact repeats once, NaN as NULL.
* ``latest``: the latest version per profile, merged by profile_id (see
  ``talentgrid.streaming.upsert``).
* ``clean``: the clean profile view that regional reports and training read.

Each table is written under the session's shared checkpoint folder and read
back, which cuts the lineage (a lost executor re-reads Parquet instead of
recomputing the version shuffle) and lets later jobs prune columns and push
filters into the scan.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid import schemas
from talentgrid.functions.expressions import utc_month
from talentgrid.operators.cleaning import CLEAN_COLUMNS, clean_latest
from talentgrid.operators.history_table import merge_versions, read_history
from talentgrid.operators.versions import latest_per_key
from talentgrid.session import scratch_path
from talentgrid.sources.tables import EmptyInputError, read_profiles, table_path
from talentgrid.streaming.upsert import upsert_batch

_CACHE: dict[tuple, DataFrame] = {}


def folder_tag(base_dir: str) -> str:
    return hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]


def input_fingerprint(spark: SparkSession, path: str) -> int:
    """A number for the current files of a table: their names, sizes and
    modification times. Spark lists the files and opens none."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return int(files.agg(F.sum(mark)).first()[0] or 0)


def _memo(spark: SparkSession, base_dir: str, name: str, build) -> DataFrame:
    """Build once per session and state of the profiles table, then reuse."""
    key = (spark.sparkContext.applicationId, os.path.abspath(base_dir), name,
           input_fingerprint(spark, table_path(base_dir, "profiles")))
    if key not in _CACHE:
        _CACHE[key] = build()
    return _CACHE[key]


def _table_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    return scratch_path(spark, "tables", name, folder_tag(base_dir))


def _new_table_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    """A folder that no other build or application writes to or reads from."""
    return os.path.join(_table_dir(spark, name, base_dir), uuid.uuid4().hex)


def ingested_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ingested profile table and return it read back."""
    def build():
        raw = read_profiles(spark, base_dir)
        if raw.isEmpty():
            raise EmptyInputError(f"{table_path(base_dir, 'profiles')} has no rows")
        out = _new_table_dir(spark, "profiles", base_dir)
        raw.dropDuplicates().write.mode("overwrite").parquet(out)
        return spark.read.schema(schemas.PROFILES).parquet(out)
    return _memo(spark, base_dir, "ingested", build)


def latest_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of every profile (NaN as NULL), not imputed, merged by
    profile_id into a table that holds one row per worker."""
    def build():
        batches = _new_table_dir(spark, "current_profiles", base_dir)
        upsert_batch(read_profiles(spark, base_dir), "all", batches)
        # A single batch is already reduced to one row per worker.
        return spark.read.schema(schemas.PROFILES).parquet(os.path.join(batches, "batch=all"))
    return _memo(spark, base_dir, "latest", build)


def profile_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every profile with its period of validity and its changes."""
    def build():
        table = _new_table_dir(spark, "profile_history", base_dir)
        merge_versions(read_profiles(spark, base_dir), "all", table)
        return read_history(spark, table, schemas.PROFILES)
    return _memo(spark, base_dir, "history", build)


def clean_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean profile table (documented columns) and return it."""
    def build():
        return clean_latest(latest_profiles(spark, base_dir), columns=CLEAN_COLUMNS,
                            write_to=_new_table_dir(spark, "clean_profiles", base_dir))
    return _memo(spark, base_dir, "clean", build)


def monthly_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """As the clean view, but with each worker's latest version of every UTC month."""
    def build():
        table = _new_table_dir(spark, "monthly_profiles", base_dir)
        month = "month of submission"
        versions = read_profiles(spark, base_dir).withColumn(month, utc_month("submitted_at"))
        latest_per_key(versions, ["profile_id", month]).drop(month).write.parquet(table)
        return clean_latest(spark.read.schema(schemas.PROFILES).parquet(table), columns=CLEAN_COLUMNS,
                            write_to=_new_table_dir(spark, "clean_monthly_profiles", base_dir))
    return _memo(spark, base_dir, "monthly", build)


def forget(spark: SparkSession) -> None:
    """Drop this session's memoised tables (the written tables stay)."""
    app = spark.sparkContext.applicationId
    for key in [k for k in _CACHE if k[0] == app]:
        _CACHE.pop(key)
