"""Sources and sinks: schema checks, empty input, CSV/JSON round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from talentgrid import schemas
from talentgrid.models.store import read_json
from talentgrid.operators import cleaning
from talentgrid.sources import export, preview
from talentgrid.sources.tables import EmptyInputError, MissingColumnsError, read_profiles
from talentgrid.sources.uploads import import_profile_csv


def test_missing_columns_are_named(spark, sf_small):
    src = spark.read.parquet(os.path.join(sf_small, "profiles.parquet"))
    partial = src.drop("skill_score", "Literacy_Rate".lower())
    with pytest.raises(MissingColumnsError) as err:
        preview.validate_columns(spark, partial)
    assert err.value.missing == ["literacy_rate", "skill_score"]
    table = preview.validate_columns(spark, partial, fail=False)
    absent = {r.column for r in table.collect() if not r.present}
    assert absent == {"literacy_rate", "skill_score"}
    shown = preview.dataset_preview(partial).first()
    assert shown.missing_columns == ["literacy_rate", "skill_score"]
    assert shown.ready_to_train is False and len(shown.preview) == 3


def test_columns_match_without_case(spark, sf_small):
    src = spark.read.parquet(os.path.join(sf_small, "profiles.parquet"))
    upper = src.withColumnRenamed("skill_score", "Skill_Score")
    assert all(r.present for r in preview.validate_columns(spark, upper).collect())


def test_ingest_fails_on_missing_and_empty(spark, sf_small):
    base = tempfile.mkdtemp(prefix="run-src-")
    src = spark.read.parquet(os.path.join(sf_small, "profiles.parquet"))
    src.drop("domain").write.parquet(os.path.join(base, "profiles.parquet"))
    with pytest.raises(MissingColumnsError):
        read_profiles(spark, base)
    empty = tempfile.mkdtemp(prefix="run-src-")
    src.limit(0).write.parquet(os.path.join(empty, "profiles.parquet"))
    from talentgrid.plans.views import ingested_profiles
    with pytest.raises(EmptyInputError):
        ingested_profiles(spark, empty)


def test_csv_and_json_round_trip(spark):
    # Made-up text for the test: padding, tabs, quotes, commas, line breaks,
    # Devanagari, empty, NULL and text like the marker that stands for NULL.
    rows = [(" Gharinda\t", 1, 2.5), ('say "hi", ok', 2, None), ("line\nbreak", None, -0.125),
            ("मारवनी", 4, 1e-9), ("", 5, 3.0), (None, 6, 7.0), ("\\N", 7, 1.0),
            ("\\\\N", 8, 1.0), ("\\N\n", 9, 1.0), ("\\", 10, 1.0)]
    df = spark.createDataFrame(rows, "state string, profiles long, risk double")
    folder = tempfile.mkdtemp(prefix="run-export-")
    paths = export.export_table(df, folder)
    back_csv = export.read_exported_csv(spark, paths["csv"], df.schema)
    back_json = export.read_exported_json(spark, paths["json"], df.schema)
    want = sorted(rows, key=repr)
    assert sorted((tuple(r) for r in back_csv.collect()), key=repr) == want
    assert sorted((tuple(r) for r in back_json.collect()), key=repr) == want
    # Writing again replaces the previous contents.
    export.export_table(df.limit(1), folder)
    assert export.read_exported_csv(spark, paths["csv"], df.schema).count() == 1


UPLOAD = """skill_score,Profile_ID,submitted_at,projects,area_type,note,skill_history
61.5,1,2024-05-01 10:00:00.123456,3," Rural, ""far""
out ",x,"[1, 2]"
61.5,1,2024-05-01 10:00:00.123456,3," Rural, ""far""
out ",x,"[1, 2]"
NaN,2,2024-05-02T00:00:00Z,,"",é,
70,3,2024-05-02 00:00:00,tbd,Urban,"two
lines",[]
70,4,2024-05-02 00:00:00,1,Urban
70,5,yesterday,1,Urban,x,[]
"""  # made up for the test


def test_upload_is_typed_healed_and_quarantined(spark, tmp_path):
    path = tmp_path / "upload.csv"
    path.write_text(UPLOAD, encoding="utf-8")
    got = import_profile_csv(spark, str(path), str(tmp_path / "out"))
    assert got.columns == [*schemas.PROFILES.fieldNames(), "healed_columns"]
    assert [f.dataType for f in got.schema.fields][:-1] == [f.dataType for f in schemas.PROFILES.fields]
    one, two = got.orderBy("profile_id").collect()
    assert (one.profile_id, one.skill_score, one.projects, one.area_type, one.skill_history, one.submitted_at) == (
        1, 61.5, 3, ' Rural, "far"\nout ', "[1, 2]", dt.datetime(2024, 5, 1, 10, 0, 0, 123456))
    assert (two.profile_id, two.skill_score, two.projects, two.area_type, two.skill_history) == (2, None, None, None, None)
    healed = sorted(set(schemas.REQUIRED_PROFILE_COLUMNS) - {"skill_score", "projects", "area_type"})
    assert one.healed_columns == two.healed_columns == healed and one.state in cleaning.HEAL_CATEGORIES["state"]
    assert None not in [one[c] for c in healed] and one.infrastructure_score is None
    assert cleaning.is_healed(got, "state") and not cleaning.is_healed(got, "skill_score")
    kept = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert sorted(r.record.strip() for r in kept) == [
        '70,3,2024-05-02 00:00:00,tbd,Urban,"two\nlines",[]', "70,4,2024-05-02 00:00:00,1,Urban", "70,5,yesterday,1,Urban,x,[]"]
    report = read_json(spark, str(tmp_path / "out/report"))
    assert report == {"rows": 6, "quarantined": 3, "healed_columns": healed}
    again = import_profile_csv(spark, str(path), str(tmp_path / "again"))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, got.collect()))


def test_uploads_that_cannot_be_used(spark, tmp_path):
    for text, error in (("profile_id,state\n", EmptyInputError), ("state\nx\n", MissingColumnsError)):
        (tmp_path / "bad.csv").write_text(text)
        with pytest.raises(error):
            import_profile_csv(spark, str(tmp_path / "bad.csv"), str(tmp_path / "out"))
    with pytest.raises(AnalysisException):
        import_profile_csv(spark, str(tmp_path / "absent.csv"), str(tmp_path / "out"))


def test_nan_becomes_null(spark):
    from talentgrid.sources.tables import nan_as_null
    df = spark.createDataFrame([(float("nan"), "x"), (1.0, None)], "v double, s string")
    got = [tuple(r) for r in nan_as_null(df).orderBy(F.col("v").asc_nulls_first()).collect()]
    assert got == [(None, "x"), (1.0, None)]
