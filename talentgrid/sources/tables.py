"""Readers for the input tables, always with an explicit schema.

Tables live as Parquet (a file or a folder of files) named ``<name>.parquet``
under a base folder. Reading with the declared schema means a renamed or
missing column surfaces as a validation error instead of a silently inferred
type, and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from talentgrid import schemas
from talentgrid.functions.expressions import nan_to_null


class MissingColumnsError(ValueError):
    """A table lacks columns that a job requires."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = missing
        super().__init__(f"{table} is missing required columns: {', '.join(missing)}")


class EmptyInputError(ValueError):
    """A table that must have rows has none."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def missing_columns(schema: StructType, required: list[str]) -> list[str]:
    """Required names absent from ``schema``, compared without regard to case,
    in code-point order."""
    present = {f.name.lower() for f in schema.fields}
    return sorted(c for c in required if c.lower() not in present)


def require_columns(schema: StructType, required: list[str], table: str = "table") -> None:
    """Fail before any row is read, naming every absent required column."""
    absent = missing_columns(schema, required)
    if absent:
        raise MissingColumnsError(table, absent)


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read ``name`` under ``base_dir`` with its declared schema."""
    schema = schema or schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Every NaN in a DOUBLE column becomes NULL; other columns untouched."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: nan_to_null(c) for c in doubles})


def read_profiles(spark: SparkSession, base_dir: str,
                  required: list[str] | None = None) -> DataFrame:
    """Raw profile submissions, schema-checked, NaN read as NULL.

    The file's own schema is read first (a metadata-only operation) so that
    absent required columns fail the job before any row is scanned.
    """
    path = table_path(base_dir, "profiles")
    stored = spark.read.parquet(path).schema
    require_columns(stored, required or schemas.REQUIRED_PROFILE_COLUMNS, "profiles")
    return nan_as_null(spark.read.schema(schemas.PROFILES).parquet(path))
