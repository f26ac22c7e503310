"""Versions of a record merged in any order, and versions that arrive late."""

from __future__ import annotations

from pyspark.sql import functions as F

from talentgrid.operators.history_table import merge_versions, read_history, with_periods


def test_late_versions_take_their_place(spark, tmp_path):
    rows = spark.createDataFrame(
        [(1, 0, "a", None), (1, 10, "a", None), (1, 20, "b", 1.0), (1, 9000, "b", 1.0), (1, 99000, None, 2.0), (2, 5, "x", 0.0)],
        "profile_id long, s long, state string, score double").select(
        "profile_id", F.timestamp_seconds("s").alias("submitted_at"), F.timestamp_seconds(F.lit(0)).alias("received_at"),
        "state", "score")
    late = F.unix_timestamp("submitted_at") == 20
    for name, batch in (("new", rows.where(~late)), ("late", rows.where(late).union(rows.where(late))), ("new", rows.where(~late))):
        merge_versions(batch, name, str(tmp_path))
    merged = read_history(spark, str(tmp_path), rows.schema)
    got = merged.select("profile_id", F.unix_timestamp("submitted_at"), "version", F.unix_timestamp("valid_to"),
                        "changed_columns").orderBy("profile_id", "submitted_at").collect()
    assert [tuple(r) for r in got] == [
        (1, 0, 1, 10, []), (1, 10, 2, 20, []), (1, 20, 3, 9000, ["state", "score"]), (1, 9000, 4, 99000, []),
        (1, 99000, 5, None, ["state", "score"]), (2, 5, 1, None, [])]
    assert sorted(merged.collect(), key=str) == sorted(with_periods(rows.repartition(3)).collect(), key=str)
    assert with_periods(rows.limit(0)).count() == 0
