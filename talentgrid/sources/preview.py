"""Upload checks: schema validation and a short preview of a profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, LongType, StringType,
                               StructField, StructType)

from talentgrid import schemas
from talentgrid.functions.expressions import literal_table
from talentgrid.sources.tables import missing_columns, require_columns

VALIDATION_SCHEMA = StructType([StructField("column", StringType()),
                                StructField("present", BooleanType())])


def validate_columns(spark: SparkSession, df: DataFrame,
                     required: list[str] | None = None,
                     fail: bool = True) -> DataFrame:
    """One row per required column saying whether the table carries it.

    Only the schema is inspected; no row is read. With ``fail`` set, a table
    that lacks any required column raises, naming all of them.
    """
    required = required or schemas.REQUIRED_PROFILE_COLUMNS
    if fail:
        require_columns(df.schema, required, "profiles")
    absent = set(missing_columns(df.schema, required))
    rows = [(c, c not in absent) for c in required]
    return literal_table(spark, rows, VALIDATION_SCHEMA)


def dataset_preview(df: DataFrame, required: list[str] | None = None,
                    preview_rows: int = 3) -> DataFrame:
    """Columns, row count, up to ``preview_rows`` rows as JSON and readiness.

    The count is a partial aggregate (one number per task, one number to the
    driver); the sample is a limit, bounded by ``preview_rows`` in every
    task and in total.
    """
    required = required or schemas.REQUIRED_PROFILE_COLUMNS
    absent = missing_columns(df.schema, required)
    as_json = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    # A bounded sample: the first rows of the table, so memory stays at
    # ``preview_rows`` rows however large the table is.
    sample = (df.limit(preview_rows).select(as_json.alias("j"))
              .agg(F.collect_list("j").alias("preview")))
    row_count = df.count()
    names = F.array(*[F.lit(c) for c in df.columns])
    missing = (F.array(*[F.lit(c) for c in absent]) if absent
               else F.array().cast(ArrayType(StringType())))
    return (sample
            .select(names.alias("columns"),
                    F.lit(row_count).cast(LongType()).alias("row_count"),
                    missing.alias("missing_columns"),
                    F.lit(not absent).alias("ready_to_train"),
                    F.col("preview")))
