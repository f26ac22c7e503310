"""Latest-version selection for tables that receive repeated submissions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str] = "profile_id",
                   order: Sequence[str] = ("submitted_at",)) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` tuple.

    Rows that tie on key and order must be copies (the tables promise it),
    so the choice is unique. Implemented as a hash-partitioned aggregate with
    ``max_by`` rather than a window: the partial aggregate keeps one row per
    key in every map task before the shuffle, so a key with millions of
    versions (or re-deliveries) never lands whole in one reducer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    latest = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), ordering).alias("_latest")))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest]).select(df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows identical in every column kept once (a partial-aggregated distinct)."""
    return df.dropDuplicates()


def once_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per key where rows equal in the key are promised copies.

    ``dropDuplicates`` on the key is an aggregate with ``first`` per column,
    pre-aggregated map-side, so repeated deliveries of a hot key are cut down
    before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


SLICE_SECONDS = 3600


def latest_as_of(rows: DataFrame, versions: DataFrame, key: str, row_time: str, version_time: str
                 ) -> DataFrame:
    """``rows`` with ``version``: of the versions of their key, the latest not after their own time.

    Rows and versions of a key meet in slices of an hour, and each slice also gets the last
    version of the slices before it. So a key with very many versions is neither joined with
    all of them nor sorted in one task. A row without a key or time, or from before the first
    version, has a null ``version``.
    """
    kind = "version flag"
    payload = F.struct(*(F.col(c) for c in versions.columns if c != key))
    events = (versions.where(F.col(key).isNotNull() & F.col(version_time).isNotNull())
              .select(F.col(key).alias("key"), F.col(version_time).alias("at"), F.lit(0).alias(kind),
                      F.lit(None).cast(rows.schema).alias("row"), payload.alias("version"))
              .unionByName(rows.where(F.col(key).isNotNull() & F.col(row_time).isNotNull()).select(
                  F.col(key).alias("key"), F.col(row_time).alias("at"), F.lit(1).alias(kind),
                  F.struct(*(F.col(c) for c in rows.columns)).alias("row")), allowMissingColumns=True)
              .withColumn("slice", F.floor(F.unix_micros("at") / (SLICE_SECONDS * 1_000_000))))
    inside = (Window.partitionBy("key", "slice").orderBy("at", kind)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (events.groupBy("key", "slice")
              .agg(F.max_by("version", F.when(F.col(kind) == 0, F.col("at"))).alias("last"), F.max(kind).alias("asked"))
              .withColumn("before", F.last("last", ignorenulls=True).over(earlier))
              .where("asked = 1").select("key", "slice", "before"))
    found = (events.withColumn("found", F.last("version", ignorenulls=True).over(inside))
             .where(F.col(kind) == 1).join(before, ["key", "slice"])
             .select("row.*", F.coalesce("found", "before").alias("version")))
    return found.unionByName(rows.where(F.col(key).isNull() | F.col(row_time).isNull()), allowMissingColumns=True)
