"""Skill-score regression: split, three MLlib regressors, metrics, choice.

Features are assembled by a ``VectorAssembler`` from the 17 numeric
columns; all fitting is done by MLlib's distributed trainers (normal
equations for least squares, tree aggregation for forests and boosting).
Only model parameters and one-row metric tables reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from talentgrid import schemas
from talentgrid.functions.expressions import (literal_table, r1, r2, round_half_even,
                                              unit_hash)

def split_column(key: str = "profile_id", test_share: float = 0.2, seed: int = 42) -> Column:
    """is_test as a pure function of the key and the seed (stable under
    repartitioning and when other rows are added)."""
    return unit_hash(key, seed) < F.lit(test_share)


def with_vector(df: DataFrame, features: str = "features") -> DataFrame:
    """ARRAY<DOUBLE> features as an MLlib vector column ``vec``."""
    return df.withColumn("vec", array_to_vector(F.col(features)))


def linear_estimator(label: str = "label") -> LinearRegression:
    return LinearRegression(featuresCol="vec", labelCol=label, regParam=0.0,
                            elasticNetParam=0.0, fitIntercept=True, solver="normal",
                            standardization=False)


def forest_estimator(label: str = "label", num_trees: int = 100, max_depth: int = 3,
                     seed: int = 42) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol="vec", labelCol=label, numTrees=num_trees,
                                 maxDepth=max_depth, featureSubsetStrategy="all", seed=seed)


def boosting_estimator(label: str = "label", rounds: int = 100, rate: float = 0.1,
                       max_depth: int = 3, seed: int = 42) -> GBTRegressor:
    return GBTRegressor(featuresCol="vec", labelCol=label, maxIter=rounds, stepSize=rate,
                        maxDepth=max_depth, lossType="squared", seed=seed)


def regression_metrics(pred: DataFrame, label: str = "label",
                       prediction: str = "prediction",
                       by: Sequence[str] = ()) -> DataFrame:
    """r2 (4 decimals), mae and rmse (2), accuracy_pct (r1 of 100 x
    unrounded r2) and samples_tested from one aggregate; one row, or one
    row per group of ``by``."""
    y, p = F.col(label), F.col(prediction)
    aggs = [F.count(F.lit(1)).alias("n"),
            F.sum((y - p) * (y - p)).alias("sse"),
            F.sum(F.abs(y - p)).alias("sae"),
            F.var_pop(y).alias("var")]
    stats = pred.groupBy(*by).agg(*aggs) if by else pred.agg(*aggs)
    r2_raw = F.lit(1.0) - F.try_divide(F.col("sse"), F.col("var") * F.col("n"))
    return stats.select(
        *by,
        round_half_even(r2_raw, 4).alias("r2"),
        r2(F.try_divide(F.col("sae"), F.col("n"))).alias("mae"),
        r2(F.sqrt(F.try_divide(F.col("sse"), F.col("n")))).alias("rmse"),
        r1(F.lit(100.0) * r2_raw).alias("accuracy_pct"),
        F.col("n").alias("samples_tested"))


@dataclass
class SkillModels:
    """Three fitted regressors on one split, with their test metrics."""
    models: dict = field(default_factory=dict)
    metrics: DataFrame | None = None
    chosen: str | None = None
    feature_names: Sequence[str] = tuple(schemas.MODEL_FEATURES)


def estimators(rounds: int = 100, trees: int = 100, depth: int = 3, rate: float = 0.1,
               seed: int = 42) -> dict:
    """The three regressors by name, in the order that breaks ties."""
    return {
        "linear": linear_estimator(),
        "random_forest": forest_estimator(num_trees=trees, max_depth=depth, seed=seed),
        "gradient_boosting": boosting_estimator(rounds=rounds, rate=rate, max_depth=depth,
                                                seed=seed),
    }


def rank_models(models: dict, test: DataFrame) -> SkillModels:
    """Score ``test`` with each fitted model and rank them by rounded R^2, ties in the
    order of ``models``."""
    out = SkillModels(models=dict(models))
    rows = None
    for order, (name, model) in enumerate(models.items()):
        m = regression_metrics(model.transform(test)).select(
            F.lit(name).alias("model"), F.lit(order).alias("_order"), "*")
        rows = m if rows is None else rows.unionByName(m)
    w = Window.orderBy(F.desc("r2"), F.asc("_order"))
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    collected = ranked.collect()
    out.chosen = next(r["model"] for r in collected if r["rank"] == 1)
    out.metrics = literal_table(test.sparkSession, [tuple(r) for r in collected], ranked.schema).drop("_order")
    return out


def in_fixed_order(df: DataFrame, parts: int, key: str = "profile_id") -> DataFrame:
    """``df`` in ``parts`` partitions and an order that depend on its rows only.

    Tree learners draw their samples by partition and place, so the same rows then give
    the same model however they were stored.
    """
    return df.repartition(parts, key).sortWithinPartitions(key)


def importances(model, names: Sequence[str] = schemas.MODEL_FEATURES) -> list[tuple]:
    """(feature, importance) of a fitted model: impurity importances for
    trees, signed coefficients for a linear model."""
    if hasattr(model, "featureImportances"):
        vals = model.featureImportances.toArray().tolist()
    else:
        vals = model.coefficients.toArray().tolist()
    return list(zip(names, [float(v) for v in vals]))


def importance_table(spark, model, names: Sequence[str] = schemas.MODEL_FEATURES) -> DataFrame:
    """Ranked importances: rounded to 4 decimals, percent to 2; rank by the
    value (by magnitude for a linear model), ties in feature order."""
    linear = not hasattr(model, "featureImportances")
    rows = [(n, v, i) for i, (n, v) in enumerate(importances(model, names))]
    df = literal_table(spark, rows, StructType([StructField("feature", StringType()),
                                                StructField("raw", DoubleType()),
                                                StructField("idx", IntegerType())]))
    key = F.abs("raw") if linear else F.col("raw")
    w = Window.orderBy(F.desc(key), F.asc("idx"))
    imp = round_half_even("raw", 4)
    return df.select("feature", imp.alias("importance"),
                     r2(F.lit(100.0) * imp).alias("percent"),
                     F.row_number().over(w).cast("int").alias("rank"))
