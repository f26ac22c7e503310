"""Every version of a keyed record, with its period of validity and what it changed.

Batches are merged as distinct versions only. Numbers, periods and changes follow from the
neighbours of a version in time, so they are worked out on reading: a version that arrives
late takes its place, and the ones beside it are right again.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talentgrid.operators.versions import SLICE_SECONDS, once_per_key


def merge_versions(batch: DataFrame, name: str, target: str, key: str = "profile_id",
                   time: str = "submitted_at") -> None:
    """Add the versions of one batch; the same ``name`` again replaces what it added."""
    once_per_key(batch, [key, time]).write.mode("overwrite").parquet(os.path.join(target, f"batch={name}"))


def read_history(spark: SparkSession, target: str, schema: StructType, key: str = "profile_id",
                 time: str = "submitted_at", unwatched: Sequence[str] = ("received_at",)) -> DataFrame:
    """The merged versions with ``version``, ``valid_to`` and ``changed_columns``."""
    stored = spark.read.schema(schema).parquet(target).select(*schema.fieldNames())
    return with_periods(stored, key, time, unwatched)


def with_periods(versions: DataFrame, key: str = "profile_id", time: str = "submitted_at",
                 unwatched: Sequence[str] = ("received_at",)) -> DataFrame:
    """Number the versions of each key in order of time and compare neighbours.

    ``valid_to`` is when the next version starts, null for the latest. ``changed_columns``
    names the columns whose value differs from the version before, null being equal to
    null; ``unwatched`` columns are not compared. Rows equal in key and time are copies.

    Versions are ordered within slices of an hour, and slices among each other by one row
    each, so a key with very many versions is not sorted in one task.
    """
    watched = [c for c in versions.columns if c not in (key, time, *unwatched)]
    values = F.struct(*watched)
    rows = once_per_key(versions, [key, time]).withColumn(
        "slice of time", F.floor(F.unix_micros(time) / (SLICE_SECONDS * 1_000_000)))
    inside = Window.partitionBy(key, "slice of time").orderBy(time)
    slices = Window.partitionBy(key).orderBy("slice of time")
    around = (rows.groupBy(key, "slice of time")
              .agg(F.count("*").alias("n"), F.min(time).alias("first"), F.max_by(values, time).alias("last"))
              .select(key, "slice of time", F.struct(
                  F.coalesce(F.sum("n").over(slices.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("n"),
                  F.lag("last").over(slices).alias("before"), F.lead("first").over(slices).alias("next"))
                  .alias("other slices")))
    placed = rows.withColumns({
        "place in slice": F.row_number().over(inside), "version before": F.lag(values).over(inside),
        "next in slice": F.lead(time).over(inside)}).join(around, [key, "slice of time"])
    placed = placed.withColumns({
        "version": (F.col("other slices.n") + F.col("place in slice")).cast("int"),
        "valid_to": F.coalesce("next in slice", "other slices.next"),
        "version before": F.coalesce("version before", "other slices.before")})
    changes = F.array_compact(F.array(*(
        F.when(~F.col(c).eqNullSafe(F.col(f"version before.{c}")), F.lit(c)) for c in watched)))
    return placed.select(*versions.columns, "version", "valid_to",
                         F.when(F.col("version") == 1, F.array().cast("array<string>")).otherwise(changes)
                         .alias("changed_columns"))
