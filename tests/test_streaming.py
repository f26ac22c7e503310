"""Streams: out-of-order, repeated and late files; restarts from checkpoints."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
import time

from pyspark.sql import functions as F

from talentgrid import schemas
from talentgrid.operators.versions import latest_per_key
from talentgrid.operators import evidence as ev
from talentgrid.sources.tables import nan_as_null
from talentgrid.streaming import jobs


def write_part(df, folder, name):
    """One Parquet file per call, so each becomes its own stream input."""
    out = tempfile.mkdtemp(prefix="run-part-")
    df.coalesce(1).write.mode("overwrite").parquet(out)
    part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
    shutil.copyfile(os.path.join(out, part), os.path.join(folder, f"{name}.parquet"))
    time.sleep(0.05)


def test_profile_upserts_survive_restarts(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(jobs, "FILES_PER_TRIGGER", 1)
    raw = spark.read.schema(schemas.PROFILES).parquet(os.path.join(odd_dir, "profiles.parquet"))
    base = tempfile.mkdtemp(prefix="run-stream-")
    table = os.path.join(base, "profiles.parquet")
    os.makedirs(table)
    # Newest versions first, then older ones, then a repeated delivery.
    ranked = raw.withColumn("h", F.pmod(F.xxhash64("profile_id", "submitted_at"), F.lit(3)))
    write_part(ranked.filter("h = 0").drop("h"), table, "a")
    write_part(ranked.filter("h = 1").drop("h"), table, "b")
    first = jobs.stream_profile_upserts(spark, base)
    seen = ranked.filter("h < 2").drop("h")
    want = latest_per_key(nan_as_null(seen))
    assert first.exceptAll(want).count() == 0 and want.exceptAll(first).count() == 0
    # Restart with late files: the rest, and a repeat of an earlier file.
    write_part(ranked.filter("h = 2").drop("h"), table, "c")
    write_part(ranked.filter("h = 0").drop("h"), table, "d")
    second = jobs.stream_profile_upserts(spark, base)
    want = latest_per_key(nan_as_null(raw))
    assert second.exceptAll(want).count() == 0 and want.exceptAll(second).count() == 0
    # A run with nothing new changes nothing.
    third = jobs.stream_profile_upserts(spark, base)
    assert third.exceptAll(want).count() == 0 and third.count() == want.count()


def test_evidence_stream_scores_each_submission_once(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(jobs, "FILES_PER_TRIGGER", 1)
    raw = spark.read.schema(schemas.EVIDENCE).parquet(os.path.join(odd_dir, "evidence.parquet"))
    base = tempfile.mkdtemp(prefix="run-stream-")
    table = os.path.join(base, "evidence.parquet")
    os.makedirs(table)
    write_part(raw.filter(F.pmod("evidence_id", F.lit(2)) == 0), table, "a")
    jobs.stream_evidence_scores(spark, base)
    write_part(raw, table, "b")       # every row again, plus the odd ids
    out = jobs.stream_evidence_scores(spark, base)
    want = ev.proof_of_work_score(raw.dropDuplicates(["evidence_id"]))
    key = ["evidence_id"]
    got = sorted(tuple(r) for r in out.orderBy(key).collect())
    exp = sorted(tuple(r) for r in want.select(out.columns).orderBy(key).collect())
    assert got == exp


def test_request_stream_drops_repeats_and_resumes(spark, odd_dir, monkeypatch):
    from talentgrid.plans.assessment import score_requests_by_rules
    monkeypatch.setattr(jobs, "FILES_PER_TRIGGER", 1)
    raw = spark.read.schema(schemas.ASSESSMENT_REQUESTS).parquet(
        os.path.join(odd_dir, "assessment_requests.parquet"))
    base = tempfile.mkdtemp(prefix="run-stream-")
    table = os.path.join(base, "assessment_requests.parquet")
    os.makedirs(table)
    write_part(raw.filter(F.pmod("request_id", F.lit(3)) == 0), table, "a")
    jobs.stream_request_scoring(spark, base)
    write_part(raw, table, "b")        # late repeats of every request, plus the rest
    out = jobs.stream_request_scoring(spark, base)
    want = score_requests_by_rules(raw.dropDuplicates(["request_id"]))
    got = sorted(tuple(r) for r in out.collect())
    exp = sorted(tuple(r) for r in want.select(out.columns).collect())
    assert got == exp


def test_request_stream_matches_reference_sql(spark, sf_mid):
    from talentgrid.plans import reference_sql
    from tests.oracle import assert_same_rows
    assert_same_rows(jobs.stream_request_scoring(spark, sf_mid), sf_mid,
                     reference_sql.STREAM_REQUEST_SCORING_SQL)


def test_upsert_batch_is_idempotent_and_keeps_newest(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

    from talentgrid.streaming.upsert import compact, read_current, upsert_batch
    schema = StructType([StructField("profile_id", LongType()),
                         StructField("submitted_at", TimestampType()),
                         StructField("v", StringType())])
    t = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    target = tempfile.mkdtemp(prefix="run-upsert-")
    first = spark.createDataFrame([(1, t[1], "b"), (2, t[0], "x"), (1, t[0], "a")], schema)
    upsert_batch(first, 1, target)
    upsert_batch(first, 1, target)                         # replay: changes nothing
    late_old = spark.createDataFrame([(1, t[0], "a"), (3, t[2], "z")], schema)
    upsert_batch(late_old, 2, target)              # older version never wins
    newer = spark.createDataFrame([(2, t[2], "y")], schema)
    upsert_batch(newer, 3, target)
    got = sorted((r.profile_id, r.v) for r in read_current(spark, target, schema).collect())
    assert got == [(1, "b"), (2, "y"), (3, "z")]
    # A batch writes its own rows only, and a compacted table holds the same rows.
    assert spark.read.parquet(f"{target}/batch=3").count() == 1
    moved = tempfile.mkdtemp(prefix="run-upsert-")
    compact(spark, target, moved, schema)
    assert sorted((r.profile_id, r.v) for r in read_current(spark, moved, schema).collect()) == got


def test_evidence_merges_by_worker_in_any_order(spark, odd_dir):
    raw = spark.read.schema(schemas.EVIDENCE).parquet(os.path.join(odd_dir, "evidence.parquet"))
    scored = ev.proof_of_work_score(raw, keep=("submitted_at",))
    parts = [scored.where(F.pmod(F.xxhash64("evidence_id"), F.lit(3)) == i) for i in range(3)]
    parts[1] = parts[1].union(parts[0].limit(20))  # delivered again with a later batch
    want = sorted(map(tuple, ev.latest_proof_of_work(scored.dropDuplicates(["evidence_id"])).collect()))
    for order in ([0, 1, 2], [2, 1, 0, 1]):
        target = tempfile.mkdtemp(prefix="run-evidence-")
        for i in order:
            ev.merge_submissions(parts[i], i, target)
        assert sorted(map(tuple, ev.read_workers(spark, target).collect())) == want


def test_new_checkpoint_and_new_files_are_not_skipped(spark, odd_dir):
    from talentgrid.plans import analytics, views
    from talentgrid.streaming.upsert import read_current, stream_upserts
    raw = spark.read.schema(schemas.PROFILES).parquet(os.path.join(odd_dir, "profiles.parquet"))
    half = F.pmod("profile_id", F.lit(2)) == 0
    base, target = tempfile.mkdtemp(prefix="run-stream-"), tempfile.mkdtemp(prefix="run-upsert-")
    table = os.path.join(base, "profiles.parquet")
    os.makedirs(table)
    write_part(raw.filter(half), table, "a")
    before = analytics.dataset_summary(spark, base).first()
    for part in ("a", "b"):
        if part == "b":
            write_part(raw.filter(~half), table, part)
        query = stream_upserts(jobs.read_stream(spark, base, "profiles"), target,
                               tempfile.mkdtemp(prefix="run-checkpoint-"))
        query.awaitTermination()
    want = raw.select("profile_id").distinct().count()
    assert read_current(spark, target, schemas.PROFILES).count() == want
    assert views.latest_profiles(spark, base).count() == want
    assert analytics.dataset_summary(spark, base).first() != before
