"""Tables of the latest version per key, kept as one Parquet folder per batch.

A batch is reduced to its latest version per key and written to a folder of its own, so
what is written follows the size of the batch, not of the table. Reading takes the latest
version over all folders with the same aggregate. Batches may therefore come in any order;
one that is written again after a failure replaces its own folder and changes nothing.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from talentgrid.models.store import exists
from talentgrid.operators.versions import latest_per_key


def upsert_batch(batch: DataFrame, name: int | str, target: str, key: str = "profile_id",
                 order: Sequence[str] = ("submitted_at",)) -> None:
    """Add one batch to the table; ``name`` tells it from all others."""
    latest_per_key(batch, key, order).write.mode("overwrite").parquet(os.path.join(target, f"batch={name}"))


def read_current(spark: SparkSession, target: str, schema: StructType, key: str = "profile_id",
                 order: Sequence[str] = ("submitted_at",)) -> DataFrame:
    """The latest version per key over all batches; no rows if there are none yet."""
    if not exists(spark, target):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(target).select(*schema.fieldNames())
    return latest_per_key(stored, key, order)


def compact(spark: SparkSession, target: str, new_target: str, schema: StructType, key: str = "profile_id",
            order: Sequence[str] = ("submitted_at",)) -> None:
    """Start a new table with what is current in one that has gathered many batches.

    Later batches go to ``new_target``; the old folder is left to its owner.
    """
    upsert_batch(read_current(spark, target, schema, key, order), "compacted", new_target, key, order)


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when it made this checkpoint.

    Batches are counted from 0 again under a new checkpoint, so a batch is named by both.
    """
    return json.loads(spark.read.text(os.path.join(checkpoint, "metadata")).first()["value"])["id"]


def stream_upserts(source: DataFrame, target: str, checkpoint: str, key: str = "profile_id",
                   order: Sequence[str] = ("submitted_at",)):
    """Start a streaming query that adds every micro-batch to ``target``; returns its handle."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, f"{_stream_id(batch.sparkSession, checkpoint)}-{batch_id}", target, key, order)

    return (source.writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
