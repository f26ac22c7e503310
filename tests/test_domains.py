"""Boosting for several classes, and the jobs that predict a worker's domain with it."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from talentgrid.models import boosting
from talentgrid.models.classification import classification_report


def made_up(spark, n=600):
    """Rows whose class follows from two of three features."""
    x, y = F.pmod(F.xxhash64("id"), F.lit(100)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(100))
    label = F.when(x > 60, "high").when(y > 50, "middle").otherwise("low")
    return spark.range(n).select("id", F.array(x.cast("double"), y.cast("double"), F.lit(3.0)).alias("features"),
                                 label.alias("label"))


def test_classes_are_learned_whatever_the_partitions(spark, tmp_path):
    rows = made_up(spark)
    model = boosting.fit_classifier(rows.where("id % 4 > 0"), rounds=12, rate=0.3, depth=2)
    other = boosting.fit_classifier(rows.where("id % 4 > 0").repartition(5).orderBy(F.desc("label")), 12, 0.3, 2)
    found = rows.select("id", "label", model.predicted(spark, "features").alias("a"), other.predicted(spark, "features").alias("b"))
    assert found.where("a != b").count() == 0
    held_out = found.where("id % 4 = 0")
    assert held_out.where("a.label = label").count() > 0.95 * held_out.count()
    assert found.where("a.probability < 1 / 3 or a.probability > 1").count() == 0
    assert boosting.load_classifier(spark, str(tmp_path)) is None
    model.save(spark, str(tmp_path))
    again = boosting.load_classifier(spark, str(tmp_path)).predicted(spark, "features")
    assert found.select("id", "a").exceptAll(rows.select("id", again.alias("a"))).count() == 0


def test_rows_of_one_partition_are_shared_among_tasks(spark, monkeypatch):
    tasks, grow = [], boosting._grow

    def watched(table, *rest):
        tasks.append(table.groupBy(F.spark_partition_id()).count().count())
        grow(table, *rest)
    monkeypatch.setattr(boosting, "_grow", watched)
    monkeypatch.setattr(boosting, "PARTITION_ROWS", 50)
    boosting.fit_classifier(made_up(spark).limit(200).coalesce(1), rounds=1, depth=1)
    assert tasks == [4]


def test_rows_of_a_partition_are_packed_together(spark, monkeypatch):
    packed, grow = [], boosting._grow

    def watched(table, *rest):
        packed.append(table.count())
        grow(table, *rest)
    monkeypatch.setattr(boosting, "_grow", watched)
    boosting.fit_classifier(made_up(spark).coalesce(3), rounds=4, depth=1)
    assert packed == [1] * 4


def test_report_asks_for_each_prediction_once(spark):
    asked = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def predict(label):
        asked.add(1)
        return label[:1]
    pairs = made_up(spark, 90).coalesce(1).select(F.col("label").alias("true_class"), predict("label").alias("predicted_class"))
    assert classification_report(pairs).where("class = 'accuracy'").first().support == 90
    assert asked.value == 90


def test_odd_inputs_of_the_classifier(spark):
    one = spark.createDataFrame([([1.0], "b"), ([1.0], "a"), ([1.0], None)], "features array<double>, label string")
    found = one.select(boosting.fit_classifier(one, 3).predicted(spark, "features").alias("p")).select("p.*").distinct().collect()
    assert [tuple(r) for r in found] == [("a", 0.5)]  # equally probable: the smaller label
    sole = boosting.fit_classifier(one.where("label = 'b'"), 2)
    assert one.select(sole.predicted(spark, "features").alias("p")).first().p.asDict() == {"label": "b", "probability": 1.0}
    assert one.limit(0).select(sole.predicted(spark, "features")).collect() == []
    with pytest.raises(ValueError, match="label"):
        boosting.fit_classifier(one.where("label is null"))
