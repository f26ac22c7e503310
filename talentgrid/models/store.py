"""Saving and loading fitted models and run metadata under a tag folder.

MLlib models use their own persistence; the isolation forest is saved as a
Parquet node table; metadata is a one-row JSON table. Everything is written
through Spark, so the folder may be any path the cluster can reach.
"""

from __future__ import annotations

import json
import os

import numpy as np
from pyspark.ml.regression import (GBTRegressionModel, LinearRegressionModel,
                                   RandomForestRegressionModel)
from pyspark.sql import SparkSession

from talentgrid.models.isolation_forest import IsolationForestModel

MODEL_CLASSES = {
    "linear": LinearRegressionModel,
    "random_forest": RandomForestRegressionModel,
    "gradient_boosting": GBTRegressionModel,
}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_json(spark: SparkSession, path: str, payload: dict) -> None:
    """Write one JSON document as a one-line text table (built in the JVM,
    so no Python worker is started for it)."""
    from pyspark.sql.types import StringType, StructField, StructType

    from talentgrid.functions.expressions import literal_table
    table = literal_table(spark, [(json.dumps(payload, default=str),)],
                          StructType([StructField("value", StringType())]))
    table.coalesce(1).write.mode("overwrite").text(path)


def read_json(spark: SparkSession, path: str) -> dict | None:
    if not _exists(spark, path):
        return None
    rows = spark.read.text(path).collect()
    return json.loads(rows[0]["value"]) if rows else None


def save_model(model, kind: str, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(kind: str, path: str):
    return MODEL_CLASSES[kind].load(path)


def save_forest(spark: SparkSession, forest: IsolationForestModel, path: str) -> None:
    rows = forest.to_nodes()
    (spark.createDataFrame(rows, "tree_id int, node_id int, feature int, threshold double, "
                                 "left int, right int, leaf_adjust double")
     .coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "nodes")))
    write_json(spark, os.path.join(path, "params"),
               {"psi": forest.psi, "cutoff": forest.cutoff, "trees": forest.num_trees})


def load_forest(spark: SparkSession, path: str) -> IsolationForestModel | None:
    params = read_json(spark, os.path.join(path, "params"))
    if params is None:
        return None
    rows = spark.read.parquet(os.path.join(path, "nodes")).collect()
    trees = params["trees"]
    width = max(r["node_id"] for r in rows) + 1
    feature = np.full((trees, width), -2, dtype=np.int64)
    threshold = np.zeros((trees, width))
    left = np.zeros((trees, width), dtype=np.int64)
    right = np.zeros((trees, width), dtype=np.int64)
    adjust = np.zeros((trees, width))
    for r in rows:
        t, i = r["tree_id"], r["node_id"]
        feature[t, i], threshold[t, i] = r["feature"], r["threshold"]
        left[t, i], right[t, i], adjust[t, i] = r["left"], r["right"], r["leaf_adjust"]
    return IsolationForestModel(feature, threshold, left, right, adjust, params["psi"],
                                params["cutoff"])


def exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
