"""Writing result tables as CSV with a header and as JSON records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# CSV options that keep text exactly: no trimming on write, quoting of every
# field that needs it, an empty string as "" and NULL as the marker \N, so the
# two stay apart when read back (with Spark's default, both read as NULL).
# Text that looks like the marker gets one more backslash, which reading removes.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def _replace_texts(df: DataFrame, pattern: str, by: str) -> DataFrame:
    return df.select([F.regexp_replace(df[f"`{f.name}`"], pattern, by).alias(f.name)
                      if isinstance(f.dataType, StringType) else df[f"`{f.name}`"] for f in df.schema])


def export_table(df: DataFrame, folder: str) -> dict[str, str]:
    """Write ``df`` to ``folder/csv`` and ``folder/json``, replacing what a
    previous export left there; returns the two paths."""
    csv_path, json_path = os.path.join(folder, "csv"), os.path.join(folder, "json")
    marked = _replace_texts(df, r"^(\\+N)\z", r"\\$1")
    marked.write.mode("overwrite").options(**CSV_OPTIONS).csv(csv_path)
    df.write.mode("overwrite").option("ignoreNullFields", "true").json(json_path)
    return {"csv": csv_path, "json": json_path}


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return _replace_texts(spark.read.schema(schema).options(**CSV_OPTIONS).csv(path), r"^\\(\\+N)\z", "$1")


def read_exported_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
