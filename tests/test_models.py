"""Model properties on small tables built by the tests (values are made up)."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from talentgrid import schemas
from talentgrid.models import regression as reg
from talentgrid.models import store
from talentgrid.models.isolation_forest import IsolationForest, flag
from talentgrid.operators import cleaning, trends
from talentgrid.models.classification import classification_report

N_FEATURES = len(schemas.MODEL_FEATURES)


def synthetic(spark, n=1200, seed=3, nonlinear=False):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 100, size=(n, N_FEATURES))
    w = np.linspace(-1.0, 1.0, N_FEATURES)
    y = 5.0 + x @ w
    if nonlinear:
        y = 50 + 30 * np.sin(x[:, 0] / 15.0) + np.where(x[:, 1] > 50, 20.0, -20.0) \
            + rng.normal(0, 2, n)
    rows = [(i, [float(v) for v in x[i]], float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "profile_id long, features array<double>, label double")
    return (df.withColumn("vec", array_to_vector("features"))
            .withColumn("is_test", reg.split_column("profile_id"))), w


def test_linear_recovers_weights(spark):
    df, w = synthetic(spark)
    model = reg.linear_estimator().fit(df.filter(~F.col("is_test")))
    assert np.allclose(model.coefficients.toArray(), w, atol=1e-6)
    assert model.intercept == pytest.approx(5.0, abs=1e-5)


def test_trees_beat_the_mean_and_reproduce(spark):
    df, _ = synthetic(spark, nonlinear=True)
    train, test = df.filter(~F.col("is_test")), df.filter(F.col("is_test"))
    mean = train.agg(F.avg("label")).first()[0]
    base = test.agg(F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2))).first()[0]
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    for est in (reg.forest_estimator(num_trees=20), reg.boosting_estimator(rounds=20)):
        pred = est.fit(train).transform(test)
        m = reg.regression_metrics(pred).first()
        assert m.rmse < base
        again = est.fit(train).transform(test)
        a = [r.prediction for r in pred.orderBy("profile_id").collect()]
        b = [r.prediction for r in again.orderBy("profile_id").collect()]
        assert a == b
    forest_pred = reg.forest_estimator(num_trees=20).fit(train).transform(test)
    p = forest_pred.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p[0] and p[1] <= hi


def test_regression_metrics_formula(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.0), (4.0, 5.0)],
                               "label double, prediction double")
    m = reg.regression_metrics(df).first()
    y = np.array([1, 2, 3, 4.0])
    p = np.array([1.5, 2, 2, 5.0])
    r2 = 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert m.r2 == round(r2, 4)
    assert m.mae == round(np.abs(y - p).mean(), 2)
    assert m.rmse == round(float(np.sqrt(((y - p) ** 2).mean())), 2)
    assert m.samples_tested == 4


def test_save_and_load_give_equal_predictions(spark):
    df, _ = synthetic(spark, n=400)
    model = reg.boosting_estimator(rounds=5).fit(df)
    path = os.path.join(tempfile.mkdtemp(prefix="run-model-"), "gbt")
    store.save_model(model, "gradient_boosting", path)
    loaded = store.load_model("gradient_boosting", path)
    a = [r.prediction for r in model.transform(df).orderBy("profile_id").collect()]
    b = [r.prediction for r in loaded.transform(df).orderBy("profile_id").collect()]
    assert a == b


def outlier_table(spark, n=3000, bots=60, seed=11):
    rng = np.random.default_rng(seed)
    x = rng.normal(50, 10, size=(n, 4))
    x[:bots] = [160.0, 100.0, 100.0, 100.0]   # planted, made-up bot rows
    rows = [(i, [float(v) for v in x[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "profile_id long, features array<double>")


def test_isolation_forest_flags_planted_outliers(spark):
    df = outlier_table(spark)
    model = IsolationForest(contamination=0.03, seed=7).fit(df)
    scored = flag(model, spark, df)
    share = scored.agg(F.avg(F.col("is_anomaly").cast("double"))).first()[0]
    assert 0.02 <= share <= 0.04
    bots = scored.filter(F.col("profile_id") < 60).agg(
        F.avg(F.col("is_anomaly").cast("double"))).first()[0]
    assert bots > 0.9
    s = scored.agg(F.min("score"), F.max("score")).first()
    assert 0 < s[0] and s[1] <= 1
    again = flag(IsolationForest(contamination=0.03, seed=7).fit(df), spark, df)
    a = [r.score for r in scored.orderBy("profile_id").limit(50).collect()]
    b = [r.score for r in again.orderBy("profile_id").limit(50).collect()]
    assert a == b


def test_forest_round_trip(spark):
    df = outlier_table(spark, n=500, bots=5)
    model = IsolationForest(num_trees=10, contamination=0.05, seed=1).fit(df)
    path = os.path.join(tempfile.mkdtemp(prefix="run-forest-"), "f")
    store.save_forest(spark, model, path)
    loaded = store.load_forest(spark, path)
    x = np.array([r.features for r in df.collect()])
    assert np.array_equal(model.score_matrix(x), loaded.score_matrix(x))
    assert loaded.cutoff == model.cutoff


def test_classification_report_matches_hand_count(spark):
    pairs = [("a", "a"), ("a", "b"), ("b", "b"), ("b", "b"), ("c", "a"), ("a", "a")]
    df = spark.createDataFrame(pairs, "true_class string, predicted_class string")
    rep = {r["class"]: r for r in classification_report(df).collect()}
    # a: tp 2, predicted 3, true 3; b: tp 2, predicted 3, true 2; c: tp 0, true 1.
    assert rep["a"].precision == pytest.approx(2 / 3) and rep["a"].recall == pytest.approx(2 / 3)
    assert rep["b"].precision == pytest.approx(2 / 3) and rep["b"].recall == 1.0
    assert (rep["c"].precision, rep["c"].recall, rep["c"].f1, rep["c"].support) == (0, 0, 0, 1)
    assert rep["accuracy"].precision == pytest.approx(4 / 6) and rep["accuracy"].support == 6
    f1 = {k: rep[k].f1 for k in "abc"}
    assert rep["macro avg"].f1 == pytest.approx(sum(f1.values()) / 3)
    assert rep["weighted avg"].f1 == pytest.approx((3 * f1["a"] + 2 * f1["b"] + f1["c"]) / 6)


def test_split_is_stable_and_near_share(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "profile_id")
    a = ids.withColumn("t", reg.split_column("profile_id"))
    b = ids.repartition(13).withColumn("t", reg.split_column("profile_id"))
    assert a.exceptAll(b).count() == 0
    share = a.agg(F.avg(F.col("t").cast("double"))).first()[0]
    assert abs(share - 0.2) < 0.01


def test_sample_per_group_is_whole_and_stable(spark):
    rows = [(i, "hot" if i % 3 else f"g{i % 7}") for i in range(3000)] + [(99999, None)]
    df = spark.createDataFrame(rows, "profile_id long, domain string")
    s1 = trends.sample_per_group(df, k=100, seed=5)
    s2 = trends.sample_per_group(df.repartition(17), k=100, seed=5)
    assert s1.exceptAll(s2).count() == 0 and s2.exceptAll(s1).count() == 0
    s3 = trends.sample_per_group(df, k=100, seed=5, buckets=3)
    assert s1.exceptAll(s3).count() == 0 and s3.exceptAll(s1).count() == 0
    sizes = {r["domain"]: r["count"] for r in s1.groupBy("domain").count().collect()}
    full = {r["domain"]: r["count"] for r in df.groupBy("domain").count().collect()}
    assert sizes == {d: min(100, n) for d, n in full.items()}
    assert s1.select("profile_id").distinct().count() == s1.count()


def test_heal_columns_seeded(spark):
    df = spark.range(1, 2001).withColumnRenamed("id", "profile_id")
    need = ["digital_presence", "skill_score", "opportunity_level", "literacy_rate",
            "per_capita_income"]
    a = cleaning.heal_columns(df, required=need, seed=9)
    b = cleaning.heal_columns(df.repartition(5), required=need, seed=9)
    assert a.exceptAll(b).count() == 0
    st = a.agg(F.min("digital_presence"), F.max("digital_presence"), F.min("skill_score"),
               F.max("skill_score"), F.min("literacy_rate"), F.max("literacy_rate"),
               F.min("per_capita_income"), F.max("per_capita_income")).first()
    assert 20 <= st[0] and st[1] < 90 and 30 <= st[2] and st[3] < 90
    assert 55 <= st[4] and st[5] <= 98 and 30000 <= st[6] and st[7] <= 350000
    assert {r[0] for r in a.select("opportunity_level").distinct().collect()} == \
        {"High", "Moderate", "Low"}
    assert a.first().healed_columns == need
    assert cleaning.is_healed(a, "skill_score")


def test_training_refuses_a_healed_target(spark, sf_small):
    from talentgrid.plans.model_jobs import training_frame
    from talentgrid.plans.views import clean_view
    clean = clean_view(spark, sf_small).drop("skill_score")
    healed = cleaning.heal_columns(clean, required=["skill_score"])
    with pytest.raises(ValueError, match="healed"):
        training_frame(healed)


def test_model_drift_segments_match_their_metrics(spark, sf_small):
    from talentgrid.plans.model_jobs import skill_model_drift
    rows = {r.segment: r for r in skill_model_drift(spark, sf_small).collect()}
    assert set(rows) <= {"recent", "earlier"} and rows
    total = sum(r.samples_tested for r in rows.values())
    from talentgrid.plans.model_jobs import train_test_split
    assert total == train_test_split(spark, sf_small).filter("is_test").count()
    for r in rows.values():
        assert r.rmse >= r.mae >= 0 and r.r2 <= 1


def test_a_cluster_needs_a_shared_checkpoint_folder():
    from types import SimpleNamespace

    from talentgrid.session import checkpoint_root
    unset = SimpleNamespace(get=lambda key, default=None: default)
    context = SimpleNamespace(applicationId="no-folder", master="spark://host:7077", getConf=lambda: unset)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf=unset))


def test_forest_depends_on_the_rows_not_their_partitions(spark):
    df, _ = synthetic(spark, n=600, nonlinear=True)
    stored = [df.repartition(3), df.repartition(7, "label").orderBy(F.desc("label"))]
    models = [reg.forest_estimator(num_trees=5).fit(reg.in_fixed_order(x, 2)) for x in stored]
    a, b = ([r.prediction for r in m.transform(df).orderBy("profile_id").collect()] for m in models)
    assert a == b


def test_equal_models_rank_in_their_order(spark):
    df, _ = synthetic(spark, n=200)
    model = reg.linear_estimator().fit(df)
    ranked = reg.rank_models({"b": model, "a": model}, df)
    assert [(r.model, r["rank"]) for r in ranked.metrics.orderBy("rank").collect()] == [("b", 1), ("a", 2)]
    assert ranked.chosen == "b"
