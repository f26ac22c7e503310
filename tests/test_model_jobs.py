"""What the reports on trained models promise, on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from talentgrid.models import regression as reg
from talentgrid.plans import analytics, model_jobs, unemployment_model
from talentgrid.schemas import TABLE_SCHEMAS


def test_saved_skill_model_gives_the_reported_metrics(spark, sf_small, tmp_path):
    report = model_jobs.train_skill_model(spark, sf_small, str(tmp_path)).collect()
    assert [r.model for r in report] and sum(r.chosen for r in report) == 1 and {r.version for r in report} == {"v100.3"}
    chosen = next(r for r in report if r.chosen)
    assert chosen.r2 == max(r.r2 for r in report)
    meta, model, forest = model_jobs.load_skill_model(spark, str(tmp_path))
    test = analytics.feature_matrix(spark, sf_small).where(reg.split_column("profile_id")) \
        .withColumn("vec", array_to_vector("features"))
    own = reg.regression_metrics(model.transform(test)).first()
    assert (own.r2, own.mae, own.rmse, own.samples_tested) == (chosen.r2, chosen.mae, chosen.rmse, chosen.samples_tested)
    assert meta["chosen"] == chosen.model and forest.num_trees == 100
    compared = {r.model: r for r in model_jobs.compare_models(spark, sf_small).collect()}
    assert compared[chosen.model]["rank"] == 1 and sorted(r["rank"] for r in compared.values()) == [1, 2, 3]
    ranks = model_jobs.feature_importances(spark, sf_small).orderBy("rank").collect()
    assert len({r.feature for r in ranks}) == 17
    size = [abs(r.importance) for r in ranks]
    assert size == sorted(size, reverse=True) and (chosen.model == "linear" or abs(sum(size) - 1) < 0.002)


def test_unemployment_model_and_its_predictions(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(unemployment_model, "UNEMPLOYMENT_ROUNDS", 10)
    report = unemployment_model.train_unemployment_model(spark, sf_small, str(tmp_path)).orderBy("rank").collect()
    assert [r["rank"] for r in report] == list(range(1, 7)) and sum(r.importance for r in report) == pytest.approx(1, abs=0.002)
    assert [r.importance for r in report] == sorted((r.importance for r in report), reverse=True)
    assert len({(r.r2, r.samples_tested) for r in report}) == 1
    found = unemployment_model.predict_unemployment(spark, sf_small, str(tmp_path))
    requests = spark.read.parquet(f"{sf_small}/indicator_requests.parquet").select("request_id").distinct().count()
    assert found.count() == requests == found.select("request_id").distinct().count()
    assert found.where("predicted_unemployment < 0 or predicted_unemployment is null or is_anomaly is null").count() == 0
    values = [F.coalesce(c, F.lit(-9.0)) for c in ("literacy_rate", "internet_penetration", "workforce_participation",
                                                   "urban_population", "per_capita_income", "skill_training_count")]
    same = found.join(spark.read.parquet(f"{sf_small}/indicator_requests.parquet").dropDuplicates(["request_id"]), "request_id") \
        .groupBy(F.struct(*values)).agg(F.countDistinct("predicted_unemployment").alias("n"))
    assert same.where("n > 1").count() == 0


def test_own_unemployment_does_not_explain_a_region(spark, tmp_path):
    measures = "Literacy_Rate Internet_Penetration Workforce_Participation Urban_Population_Percent Per_Capita_Income " \
        "Skill_Training_Count Unemployment_Rate".split()

    def written(name, regions, shift):  # made-up measurements, more unemployment where literacy is low
        rows = [(s, "d", 2000 + y, *(str(float(60 + i + y + k)) for k in range(6)), str(30.0 - i + y / 4 + (shift if i == 0 else 0)))
                for i, s in enumerate(regions) for y in range(6)]
        table = spark.createDataFrame(rows, ", ".join(["State string", "District string", "Year " + year, *(f"{m} string" for m in measures)]))
        table.union(table.withColumn("State", F.upper("State"))).write.parquet(str(tmp_path / name / "indicators.parquet"))
        found = unemployment_model.unexplained_unemployment(spark, str(tmp_path / name), rounds=4)
        return {r.region: r for r in found.collect()}
    year = TABLE_SCHEMAS["indicators"]["Year"].dataType.simpleString()
    a, b = written("a", "pqrstuv", 0), written("b", "pqrstuv", 7)
    assert a.keys() == set("pqrstuv") and {r.measurements for r in a.values()} == {6}
    assert a["p"].expected_rate == b["p"].expected_rate and b["p"].difference == pytest.approx(a["p"].difference + 7)
    assert all(r.difference == pytest.approx(r.unemployment_rate - r.expected_rate) for r in a.values())
    assert written("two", "pq", 0)["q"].expected_rate is not None
    only = written("one", "p", 0)["p"]
    assert only.expected_rate is None and only.difference is None and only.measurements == 6


def test_no_task_of_a_tree_learner_gets_many_rows(spark):
    sized = model_jobs.sized_for_trees(spark.range(450_000).withColumnRenamed("id", "profile_id"))
    held = [r["count"] for r in sized.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 450_000 and max(held) < 150_000
