"""Load uploaded CSV files of worker profiles into a typed profile table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from talentgrid import schemas
from talentgrid.models.store import delete_folder, write_json
from talentgrid.operators.cleaning import heal_columns
from talentgrid.sources.tables import EmptyInputError, MissingColumnsError, nan_as_null

RECORD = "unreadable_record"
# Fields may hold commas, quotes (doubled) and line breaks, so a file is read as a whole.
CSV_OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"'}


def read_upload(spark: SparkSession, path: str, schema: StructType = schemas.PROFILES) -> DataFrame:
    """Rows of CSV files with a header, typed by column name.

    Column order does not matter; columns that ``schema`` lacks are read as text. A row with
    a value that does not fit its type, or with too few or too many values, keeps its text
    in ``unreadable_record``, which is null for all others. All files need the same header.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    types = {f.name.lower(): f for f in schema.fields}
    typed = StructType([types.get(name.lower(), StructField(name, StringType())) for name in header])
    return (spark.read.options(**CSV_OPTIONS, mode="PERMISSIVE", enforceSchema=False, columnNameOfCorruptRecord=RECORD)
            .schema(typed.add(RECORD, StringType())).csv(path))


def import_profile_csv(spark: SparkSession, path: str, out: str, seed: int = 42) -> DataFrame:
    """Write uploaded profiles as a table that is ready for training, and return it.

    ``out/profiles`` gets one row per distinct readable row of the files below ``path``;
    null, NaN and empty text are null. Required columns that the upload lacks hold stand-in
    values, which depend on profile_id and ``seed`` only; ``healed_columns`` names them, and
    training refuses a stand-in score. ``out/quarantine`` gets the original text of each
    unreadable row, ``out/report`` the counts and the added columns. An upload without rows
    or without profile_id is an error.
    """
    upload = read_upload(spark, path)
    present = {c.lower() for c in upload.columns}
    if "profile_id" not in present:
        raise MissingColumnsError(path, ["profile_id"])
    if upload.isEmpty():
        raise EmptyInputError(f"{path} has no rows")
    # Parse the files once; what comes after reads this table.
    parsed = os.path.join(out, f"parsed-{uuid.uuid4().hex}")
    counts = Observation()
    (upload.observe(counts, F.count("*").alias("rows"), F.count(RECORD).alias("quarantined"))
     .withColumn("readable", F.col(RECORD).isNull()).write.partitionBy("readable").parquet(parsed))
    table = spark.read.schema(upload.schema.add("readable", "boolean")).parquet(parsed)
    table.where("not readable").select(F.col(RECORD).alias("record")).write.mode("overwrite").parquet(
        os.path.join(out, "quarantine"))

    names = [f.name for f in schemas.PROFILES.fields if f.name.lower() in present]
    rows = nan_as_null(table.where("readable").select(*names))
    texts = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in rows.schema.fields if isinstance(f.dataType, StringType)}
    healed = heal_columns(rows.withColumns(texts).dropDuplicates(), seed=seed)
    columns = [(F.col(f.name).cast(f.dataType) if f.name in healed.columns else F.lit(None).cast(f.dataType)).alias(
        f.name, metadata=healed.schema[f.name].metadata if f.name in healed.columns else {}) for f in schemas.PROFILES.fields]
    healed.select(*columns, F.array_sort("healed_columns").alias("healed_columns")).write.mode("overwrite").parquet(
        os.path.join(out, "profiles"))
    delete_folder(spark, parsed)  # written by this call
    write_json(spark, os.path.join(out, "report"), {
        **counts.get, "healed_columns": sorted(set(schemas.REQUIRED_PROFILE_COLUMNS) - set(names))})
    return spark.read.parquet(os.path.join(out, "profiles"))
