"""Streaming jobs over the submission tables.

Each job reads its table as a file stream with the table's schema (new
files in the table folder are picked up by later runs), processes whatever
is available (``availableNow``), checkpoints its progress under the shared
checkpoint folder and returns the resulting table. Running a job again
resumes from its checkpoint: nothing is lost and nothing applied twice.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from talentgrid import schemas
from talentgrid.operators import evidence as ev
from talentgrid.operators import regional
from talentgrid.operators.cleaning import CLEAN_COLUMNS, clean_profiles
from talentgrid.plans.assessment import score_requests_by_rules
from talentgrid.models.store import is_dir
from talentgrid.session import scratch_path
from talentgrid.sources.tables import nan_as_null, table_path
from talentgrid.streaming.upsert import read_current, stream_upserts

FILES_PER_TRIGGER = 1000


def stream_root(spark: SparkSession, name: str, base_dir: str) -> str:
    """Folder of one job's checkpoint and output, per input folder."""
    tag = hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]
    return scratch_path(spark, "streams", name, tag)


def read_stream(spark: SparkSession, base_dir: str, table: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<table>.parquet`` under ``base_dir`` as a file stream.

    A table stored as a folder of part files is streamed folder-wide, so
    files added later are picked up by the next run; a single-file table is
    streamed from its parent folder through a file-name filter.
    """
    path = table_path(base_dir, table)
    reader = (spark.readStream.schema(schemas.TABLE_SCHEMAS[table])
              .option("maxFilesPerTrigger", files_per_trigger or FILES_PER_TRIGGER))
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(base_dir)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_profile_upserts(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Stream profile submissions into the latest-version table at ``root/current``;
    returns that table."""
    target = os.path.join(root, "current")
    source = nan_as_null(read_stream(spark, base_dir, "profiles"))
    _run(stream_upserts(source, target, os.path.join(root, "checkpoint")))
    return read_current(spark, target, schemas.PROFILES)


def stream_profile_upserts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of every profile, maintained by a restartable stream."""
    return run_profile_upserts(spark, base_dir, stream_root(spark, "profile_upserts", base_dir))


def stream_state_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional risk kept current as profile submissions stream in.

    The medians and modes behind it are global, so the risk cannot be updated row by row:
    once a run has taken in all new submissions, the clean view of the current table is
    rebuilt and the small table per region is rewritten.
    """
    root = stream_root(spark, "state_risk", base_dir)
    current = run_profile_upserts(spark, base_dir, root)
    clean = clean_profiles(current, columns=CLEAN_COLUMNS, write_to=os.path.join(root, "clean"))
    risk = os.path.join(root, "risk")
    regional.state_risk(clean).coalesce(1).write.mode("overwrite").parquet(risk)
    return spark.read.parquet(risk)


def _stateful(spark: SparkSession) -> SparkSession:
    """A session whose streams keep their state on disk, so it may outgrow memory."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return session


def stream_request_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-free scores of assessment requests, each request_id once.

    Repeats are dropped by the stream's de-duplication state on request_id
    (no watermark: a repeat is dropped however late it arrives); scored rows
    are appended to an exactly-once file sink.
    """
    root = stream_root(spark, "request_scoring", base_dir)
    out = os.path.join(root, "scored")
    source = read_stream(_stateful(spark), base_dir, "assessment_requests").dropDuplicates(["request_id"])
    query = (score_requests_by_rules(source).writeStream.format("parquet")
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start(out))
    _run(query)
    return spark.read.parquet(out)


def stream_evidence_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proof-of-work scores of evidence submissions, each evidence_id once."""
    root = stream_root(spark, "evidence_scores", base_dir)
    out = os.path.join(root, "scored")
    source = read_stream(_stateful(spark), base_dir, "evidence").dropDuplicates(["evidence_id"])
    query = (ev.proof_of_work_score(source).writeStream.format("parquet")
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start(out))
    _run(query)
    return spark.read.parquet(out)


__all__ = ["stream_profile_upserts", "stream_state_risk", "stream_request_scoring",
           "stream_evidence_scores"]
