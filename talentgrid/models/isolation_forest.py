"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

Fitting:
  1. A bounded pool of about 20 x psi rows is drawn by a seeded hash of
     the row key (Bernoulli at rate pool / n), so its size does not grow
     with the data.
  2. Each of the ``num_trees`` trees takes the psi = min(256, n) pool rows
     with the smallest seeded hash for that tree (a bottom-k per tree, which
     is sampling without replacement).
  3. ``groupBy(tree_id).applyInPandas`` grows every tree in its own task to
     height ceil(log2 psi) and returns its nodes as rows.
The forest is at most num_trees x (2^(h+1) - 1) nodes (about 51,000 with
the defaults), whatever the size of the data, so it is collected once as
model parameters and broadcast for scoring.

Scoring is a vectorised pandas UDF: the feature vectors of an Arrow batch
walk all trees together in NumPy; the score is 2^(-E[h(x)] / c(psi)).
The anomaly cut-off is the (1 - contamination) quantile of the training
scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StructField,
                               StructType)

from talentgrid.session import ship_package

EULER_GAMMA = 0.5772156649015329

NODE_SCHEMA = StructType([
    StructField("tree_id", IntegerType()),
    StructField("node_id", IntegerType()),
    StructField("feature", IntegerType()),   # -1 for a leaf
    StructField("threshold", DoubleType()),
    StructField("left", IntegerType()),
    StructField("right", IntegerType()),
    StructField("size", LongType()),         # training rows that reached a leaf
    StructField("depth", IntegerType()),
])


def average_path_length(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary tree."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def _grow_tree(tree_id: int, x: np.ndarray, height_limit: int, seed: int) -> list[tuple]:
    """Nodes of one isolation tree as (tree_id, node_id, feature, threshold,
    left, right, size, depth) tuples; node 0 is the root."""
    rng = np.random.default_rng([seed, tree_id])
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, None)]
    while stack:
        idx, depth, parent = stack.pop()
        node_id = len(nodes)
        if parent is not None:
            pid, side = parent
            nodes[pid][4 if side == 0 else 5] = node_id
        sub = x[idx]
        leaf = [tree_id, node_id, -1, 0.0, -1, -1, int(len(idx)), depth]
        if depth >= height_limit or len(idx) <= 1:
            nodes.append(leaf)
            continue
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        splittable = np.flatnonzero(hi > lo)
        if splittable.size == 0:
            nodes.append(leaf)
            continue
        f = int(rng.choice(splittable))
        t = float(rng.uniform(lo[f], hi[f]))
        nodes.append([tree_id, node_id, f, t, -1, -1, int(len(idx)), depth])
        go_left = sub[:, f] < t
        stack.append((idx[~go_left], depth + 1, (node_id, 1)))
        stack.append((idx[go_left], depth + 1, (node_id, 0)))
    return [tuple(n) for n in nodes]


@dataclass
class IsolationForestModel:
    """A fitted forest as flat NumPy arrays, plus its anomaly cut-off."""
    feature: np.ndarray      # (trees, max_nodes) int, -1 for leaves
    threshold: np.ndarray    # (trees, max_nodes) float
    left: np.ndarray
    right: np.ndarray
    leaf_adjust: np.ndarray  # depth + c(size) at leaves
    psi: int
    cutoff: float | None = None

    @property
    def num_trees(self) -> int:
        return self.feature.shape[0]

    def score_matrix(self, x: np.ndarray) -> np.ndarray:
        """Anomaly scores of the rows of ``x`` (n, d)."""
        n = x.shape[0]
        total = np.zeros(n)
        rows = np.arange(n)
        for t in range(self.num_trees):
            node = np.zeros(n, dtype=np.int64)
            feat = self.feature[t]
            while True:
                f = feat[node]
                active = f >= 0
                if not active.any():
                    break
                fa = f[active]
                go_left = x[rows[active], fa] < self.threshold[t][node[active]]
                node[active] = np.where(go_left, self.left[t][node[active]],
                                        self.right[t][node[active]])
            total += self.leaf_adjust[t][node]
        mean_path = total / self.num_trees
        return np.power(2.0, -mean_path / average_path_length(self.psi))

    def score_column(self, spark: SparkSession, features: Column) -> Column:
        """A pandas UDF column scoring an ARRAY<DOUBLE> feature column; the
        forest travels to executors once as a broadcast variable."""
        from pyspark.sql.functions import pandas_udf
        ship_package(spark)
        bc = spark.sparkContext.broadcast(self)

        @pandas_udf(DoubleType())
        def _score(vectors: pd.Series) -> pd.Series:
            model = bc.value
            x = np.asarray(np.stack(vectors.to_numpy()), dtype=float)
            return pd.Series(model.score_matrix(x))

        return _score(features)

    def to_nodes(self) -> list[tuple]:
        out = []
        for t in range(self.num_trees):
            for i in range(self.feature.shape[1]):
                if self.feature[t, i] == -2:
                    continue
                out.append((t, i, int(self.feature[t, i]), float(self.threshold[t, i]),
                            int(self.left[t, i]), int(self.right[t, i]),
                            float(self.leaf_adjust[t, i])))
        return out


def _arrays_from_nodes(rows: list, num_trees: int, psi: int) -> IsolationForestModel:
    max_nodes = max(r["node_id"] for r in rows) + 1
    feature = np.full((num_trees, max_nodes), -2, dtype=np.int64)
    threshold = np.zeros((num_trees, max_nodes))
    left = np.zeros((num_trees, max_nodes), dtype=np.int64)
    right = np.zeros((num_trees, max_nodes), dtype=np.int64)
    adjust = np.zeros((num_trees, max_nodes))
    for r in rows:
        t, i = r["tree_id"], r["node_id"]
        feature[t, i] = r["feature"]
        threshold[t, i] = r["threshold"]
        left[t, i] = max(r["left"], 0)
        right[t, i] = max(r["right"], 0)
        if r["feature"] < 0:
            adjust[t, i] = r["depth"] + average_path_length(r["size"])
    return IsolationForestModel(feature, threshold, left, right, adjust, psi)


class IsolationForest:
    """Estimator: ``fit(df)`` on an ARRAY<DOUBLE> column keyed by ``key``."""

    def __init__(self, num_trees: int = 100, max_samples: int = 256,
                 contamination: float = 0.03, seed: int = 42,
                 features_col: str = "features", key_col: str = "profile_id",
                 pool_factor: int = 2):
        self.num_trees = num_trees
        self.max_samples = max_samples
        self.contamination = contamination
        self.seed = seed
        self.features_col = features_col
        self.key_col = key_col
        self.pool_factor = pool_factor

    def _pool(self, df: DataFrame, n: int) -> DataFrame:
        """A seeded Bernoulli pool of about pool_factor x trees x psi rows, enough for
        every tree to have rows of its own; its size is fixed by the parameters."""
        target = self.pool_factor * self.num_trees * min(self.max_samples, n)
        rate = min(1.0, target / max(n, 1))
        h = F.pmod(F.xxhash64(F.lit(self.seed), F.col(self.key_col)), F.lit(1 << 53))
        pooled = df.select(self.key_col, self.features_col)
        if rate < 1.0:
            pooled = pooled.filter(h.cast("double") < F.lit(rate * float(1 << 53)))
        return pooled

    def grow(self, df: DataFrame) -> IsolationForestModel:
        """Grow the trees (no cut-off yet)."""
        spark = df.sparkSession
        n = df.count()
        if n == 0:
            raise ValueError("cannot fit an isolation forest on no rows")
        psi = min(self.max_samples, n)
        height = max(1, math.ceil(math.log2(psi))) if psi > 1 else 1
        pool, seed = self._pool(df, n), self.seed
        # Each pool row is offered to as many trees as it takes to offer every tree
        # pool_factor x psi rows: to one in a large table, to all in a small one. A tree
        # keeps the psi rows with its smallest hashes; repeats of a row count as rows.
        times = min(self.num_trees, -(-self.pool_factor * self.num_trees * psi // n))
        copies = Window.partitionBy(self.key_col).orderBy(F.lit(0))
        offers = (pool.withColumn("_copy", F.row_number().over(copies))
                  .withColumn("_turn", F.explode(F.sequence(F.lit(0), F.lit(times - 1))))
                  .withColumn("tree_id", F.pmod(F.xxhash64(F.lit(seed), self.key_col, "_copy") + F.col("_turn"),
                                                F.lit(self.num_trees)).cast("int"))
                  .withColumn("_h", F.xxhash64(F.lit(seed), "tree_id", self.key_col, "_copy")))
        w = Window.partitionBy("tree_id").orderBy("_h", self.key_col, "_copy")
        sample = (offers.withColumn("_r", F.row_number().over(w))
                  .filter(F.col("_r") <= psi).select("tree_id", self.features_col))
        fcol = self.features_col

        def grow_tree(pdf: pd.DataFrame) -> pd.DataFrame:
            tree_id = int(pdf["tree_id"].iloc[0])
            x = np.asarray(np.stack(pdf[fcol].to_numpy()), dtype=float)
            return pd.DataFrame(_grow_tree(tree_id, x, height, seed),
                                columns=[f.name for f in NODE_SCHEMA.fields])

        ship_package(spark)
        nodes = sample.groupBy("tree_id").applyInPandas(grow_tree, NODE_SCHEMA)
        return _arrays_from_nodes(nodes.collect(), self.num_trees, psi)

    def fit(self, df: DataFrame) -> IsolationForestModel:
        """Fit the forest and set its cut-off from the training scores."""
        model, scored = self.fit_and_score(df)
        scored.unpersist()
        return model

    def fit_and_score(self, df: DataFrame) -> tuple[IsolationForestModel, DataFrame]:
        """Fit, score every training row once (persisted) and set the cut-off
        as the (1 - contamination) quantile of those scores. Returns the
        model and the scored rows (key, features, score)."""
        spark = df.sparkSession
        model = self.grow(df)
        scored = df.select(self.key_col, self.features_col,
                           model.score_column(spark, F.col(self.features_col)).alias("score"))
        scored = scored.persist()
        if self.contamination is not None:
            model.cutoff = float(scored.agg(
                F.percentile_approx("score", 1.0 - self.contamination, 100_000)).first()[0])
        return model, scored

def flag(model: IsolationForestModel, spark: SparkSession, df: DataFrame,
         features_col: str = "features") -> DataFrame:
    """``df`` with ``score`` and ``is_anomaly`` (score above the cut-off)."""
    scored = df.withColumn("score", model.score_column(spark, F.col(features_col)))
    return scored.withColumn("is_anomaly", F.col("score") > F.lit(model.cutoff))
