"""Regional unemployment model: boosting on cleaned indicators.

Trains on the kept indicator rows scaled 0-1, fits an isolation forest for
anomalous inputs, saves model, scaling and forest with run metadata, and
predicts unemployment for requests in bulk.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from talentgrid import schemas
from talentgrid.functions.expressions import literal_table
from talentgrid.models import regression as reg
from talentgrid.models import store
from talentgrid.models.isolation_forest import IsolationForest, flag
from talentgrid.operators import indicators as ind
from talentgrid.operators.regional import region_name
from talentgrid.plans.indicator_jobs import kept_indicators, unique_indicator_requests
from talentgrid.plans.model_jobs import memo, model_dir, sized_for_trees


UNEMPLOYMENT_TAG = "unemployment"
UNEMPLOYMENT_ROUNDS, UNEMPLOYMENT_RATE, UNEMPLOYMENT_DEPTH = 150, 0.08, 3
INDICATOR_CONTAMINATION = 0.05
REGION_FOLDS = 5  # fits that each leave out a share of the regions


def _indicator_training(spark: SparkSession, base_dir: str):
    """Kept indicator rows with features scaled 0-1, a content key and the
    seeded split; plus the fitted min/max table."""
    def build():
        kept = kept_indicators(spark, base_dir)
        stats = ind.fit_minmax(kept).persist()
        scaled = ind.apply_minmax(kept, stats, {c: c for c in schemas.INDICATOR_FEATURES})
        key = F.xxhash64(*[F.col(c) for c in ["State", "District", "Year",
                                              *schemas.INDICATOR_MEASURES]])
        data = (scaled.withColumn("row_key", key)
                .withColumn("is_test", reg.split_column("row_key"))
                .withColumn("features", F.array(*[F.col(c) for c in
                                                  schemas.INDICATOR_FEATURES]))
                .withColumn("vec", array_to_vector("features"))
                .withColumnRenamed(schemas.INDICATOR_TARGET, "label"))
        return sized_for_trees(data, "row_key").persist(), stats
    return memo(spark, base_dir, "indicator-training", build)


def _unemployment_fit(spark: SparkSession, base_dir: str):
    def build():
        data, stats = _indicator_training(spark, base_dir)
        booster = reg.boosting_estimator(rounds=UNEMPLOYMENT_ROUNDS, rate=UNEMPLOYMENT_RATE,
                                         max_depth=UNEMPLOYMENT_DEPTH)
        detector = IsolationForest(contamination=INDICATOR_CONTAMINATION, key_col="row_key")
        # Independent fits, submitted together so they share the cluster.
        with ThreadPoolExecutor(max_workers=2) as pool:
            model_f = pool.submit(booster.fit, data.filter(~F.col("is_test")))
            forest_f = pool.submit(detector.fit, data)
            model, forest = model_f.result(), forest_f.result()
        metrics = reg.regression_metrics(model.transform(data.filter(F.col("is_test")))).first()
        return model, forest, stats, metrics
    return memo(spark, base_dir, "unemployment", build)


def train_unemployment_model(spark: SparkSession, base_dir: str, folder: str | None = None
                             ) -> DataFrame:
    """Fit the unemployment regressor and its anomaly forest on cleaned
    indicators, save them with the scaling and metadata, and report the
    ranked importances with the held-out R^2."""
    folder = folder or model_dir(spark, UNEMPLOYMENT_TAG, base_dir)
    model, forest, stats, metrics = _unemployment_fit(spark, base_dir)
    store.save_model(model, "gradient_boosting", os.path.join(folder, "regressor"))
    store.save_forest(spark, forest, os.path.join(folder, "anomaly"))
    stats.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "scaling"))
    store.write_json(spark, os.path.join(folder, "metadata"), {
        "kind": "gradient_boosting", "features": list(schemas.INDICATOR_FEATURES),
        "r2": metrics["r2"], "samples_tested": metrics["samples_tested"],
        "trained_at": dt.datetime.now(dt.timezone.utc).isoformat()})
    rows = [(n, float(v)) for n, v in reg.importances(model, schemas.INDICATOR_FEATURES)]
    df = literal_table(spark, rows, StructType([StructField("feature", StringType()),
                                                StructField("raw", DoubleType())]))
    imp = F.rint(F.col("raw") * F.lit(10000.0)) / F.lit(10000.0) + F.lit(0.0)
    w = Window.orderBy(F.desc(imp), F.asc("feature"))
    return df.select("feature", imp.alias("importance"),
                     F.row_number().over(w).cast("int").alias("rank"),
                     F.lit(metrics["r2"]).cast("double").alias("r2"),
                     F.lit(metrics["samples_tested"]).cast("long").alias("samples_tested"))


def predict_unemployment(spark: SparkSession, base_dir: str, folder: str | None = None
                         ) -> DataFrame:
    """Predict unemployment for requests with the saved model (training one
    first if none is saved); defaults filled, scaled with the saved min and
    max, anomalies flagged."""
    folder = folder or model_dir(spark, UNEMPLOYMENT_TAG, base_dir)
    if store.read_json(spark, os.path.join(folder, "metadata")) is None:
        train_unemployment_model(spark, base_dir, folder)
    model = store.load_model("gradient_boosting", os.path.join(folder, "regressor"))
    forest = store.load_forest(spark, os.path.join(folder, "anomaly"))
    stats = spark.read.parquet(os.path.join(folder, "scaling"))
    req = ind.fill_request_defaults(unique_indicator_requests(spark, base_dir))
    req = ind.apply_minmax(req, stats, ind.REQUEST_TO_FEATURE)
    req = req.withColumn("features", F.array(*[F.col(c) for c in schemas.REQUEST_INDICATORS])) \
        .withColumn("vec", array_to_vector("features"))
    scored = flag(forest, spark, model.transform(req))
    pred = F.greatest(F.lit(0.0), F.rint(F.col("prediction") * F.lit(100.0)) / F.lit(100.0))
    return scored.select("request_id", (pred + F.lit(0.0)).alias("predicted_unemployment"),
                         "is_anomaly")


def unexplained_unemployment(spark: SparkSession, base_dir: str, rounds: int | None = None) -> DataFrame:
    """Where is unemployment higher than literacy, connectivity, income and training explain?

    What a region is expected to have comes from a model fitted on other regions only, so its
    own unemployment has no influence on it. Measurements that are equal but for the spelling
    of the region count once. With a single region there is nothing to expect.
    """
    measured = (kept_indicators(spark, base_dir).withColumn("region", region_name("State")).drop("State").distinct()
                .withColumn("row_key", F.xxhash64("region", "District", "Year", *schemas.INDICATOR_MEASURES)))
    # One row per region; dealt out in turn, so that no fit leaves out all of them.
    turn = F.row_number().over(Window.orderBy(F.xxhash64("region"), "region"))
    folds = measured.select("region").distinct().select("region", F.pmod(turn, F.lit(REGION_FOLDS)).alias("fold"))
    rows = (measured.join(folds, "region")
            .withColumn("vec", array_to_vector(F.array(*schemas.INDICATOR_FEATURES)))
            .withColumnRenamed(schemas.INDICATOR_TARGET, "label").persist())
    booster = reg.boosting_estimator(rounds=rounds or UNEMPLOYMENT_ROUNDS, rate=UNEMPLOYMENT_RATE,
                                     max_depth=UNEMPLOYMENT_DEPTH)

    def expected(fold: int) -> DataFrame:
        own, others = rows.where(F.col("fold") == fold), rows.where(F.col("fold") != fold)
        if others.isEmpty():
            return own.select("region", "label", F.lit(None).cast("double").alias("prediction"))
        return booster.fit(sized_for_trees(others, "row_key")).transform(own).select("region", "label", "prediction")

    def build() -> DataFrame:
        with ThreadPoolExecutor(max_workers=REGION_FOLDS) as pool:  # independent fits
            parts = list(pool.map(expected, range(REGION_FOLDS)))
        return reduce(DataFrame.union, parts)
    found = memo(spark, base_dir, f"unexplained-{rounds}", build)
    rate, guess = F.avg("label"), F.avg("prediction")
    return found.groupBy("region").agg(F.count("*").alias("measurements"), rate.alias("unemployment_rate"),
                                       guess.alias("expected_rate"), (rate - guess).alias("difference"))
