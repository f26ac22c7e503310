"""Boosted trees for several classes, grown together from shared histograms.

MLlib boosts two classes only, so many classes would take one model each, every one with
its own passes over the rows. Here a round grows one tree per class, and each level of all
these trees needs a single pass: every task sums gradients per class, node, feature and
bin, Spark adds the sums up, and the splits are chosen from a table whose size depends on
the classes and features alone. Gradients are summed as whole numbers, so neither the
order of the rows nor their partitions change a tree.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.models import store
from talentgrid.session import scratch_path, ship_package

BINS = 32
UNIT = 1 << 20  # gradients are rounded to this fraction of one
WHOLE = 1.5 * 2 ** 52  # doubles of this size have no fraction: adding it rounds, faster than rint
SHRINK = 1.0  # added to the weight of every node, so that small ones say little
STORED_ROUNDS = 2  # rounds after which the margins of the rows are written anew
PARTITION_ROWS = 25_000  # of the working table, so that a column stays in the processor's cache
# The working table has one row per partition: bins by feature, numbers of the labels and
# margins by class, each with the values of all its rows end to end.
_BLOCKS = "bins binary, labels binary, margins binary"


@dataclass
class Trees:
    """One tree per round and class, as complete binary trees with numbered nodes.

    ``feature`` and ``cut`` have the test of each inner node: rows whose bin is above the
    cut go right. ``leaf`` has what each leaf adds to the margin of its class. Bins have a
    line per feature and margins a line per class.
    """

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def places(self, bins: np.ndarray, i: int, k: int, levels: int) -> np.ndarray:
        """The place of each row among the nodes of a level, in the tree of round ``i`` and class ``k``."""
        place = np.zeros(bins.shape[1], np.min_scalar_type((1 << levels) - 1))
        for level in range(levels):
            right = np.zeros(len(place), bool)
            for j in range(1 << level):  # whole lines of small numbers are compared fast
                node = (1 << level) - 1 + j
                right |= (place == j) & (bins[self.feature[i, k, node]] > self.cut[i, k, node])
            place = 2 * place + right
        return place

    def added(self, bins: np.ndarray, rounds: range) -> np.ndarray:
        """What the trees of these rounds add to the margins."""
        classes, leaves = self.leaf.shape[1:]
        total = np.zeros((classes, bins.shape[1]))
        for i in rounds:
            for k in range(classes):
                total[k] += self.leaf[i, k].take(self.places(bins, i, k, leaves.bit_length() - 1).astype(np.intp))
        return total


def shares(margins: np.ndarray) -> np.ndarray:
    """Probabilities of the classes; those of a row sum to 1."""
    weights = np.exp(margins - margins.max(axis=0))
    return weights / weights.sum(axis=0)


def _binned(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, x, "left") for e, x in zip(edges, features.T)]).astype(np.uint8)


@dataclass
class BoostedClassifier:
    """A fitted classifier: its classes in code-point order, bin edges and trees."""

    classes: list[str]
    edges: np.ndarray
    start: np.ndarray
    trees: Trees

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _binned(features, self.edges)
        return shares(self.start[:, None] + self.trees.added(bins, range(len(self.trees.leaf)))).T

    def predicted(self, spark: SparkSession, features: str | Column) -> Column:
        """The most probable class of a feature array and its probability.

        Of equally probable classes it is the first in code-point order.
        """
        ship_package(spark)
        model = spark.sparkContext.broadcast(self)

        @F.pandas_udf("label string, probability double")
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = model.value.probabilities(np.stack(batch)) if len(batch) else np.zeros((0, 1))
                yield pd.DataFrame({"label": np.array(model.value.classes, object)[found.argmax(axis=1)],
                                    "probability": found.max(axis=1)})
        return predict(features)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees as a table, and beside it what all of them share."""
        trees = self.trees
        rows = [(i, k, trees.feature[i, k].tolist(), trees.cut[i, k].tolist(), trees.leaf[i, k].tolist())
                for i in range(len(trees.leaf)) for k in range(len(self.classes))]
        spark.createDataFrame(rows, "round int, class int, feature array<int>, cut array<int>, leaf array<double>") \
            .coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "trees"))
        store.write_json(spark, os.path.join(path, "classes"), {
            "classes": self.classes, "edges": self.edges.tolist(), "start": self.start.tolist()})


def load_classifier(spark: SparkSession, path: str) -> BoostedClassifier | None:
    """The classifier saved under ``path``, or None if there is none."""
    shared = store.read_json(spark, os.path.join(path, "classes"))
    if shared is None:
        return None
    rows = spark.read.parquet(os.path.join(path, "trees")).orderBy("round", "class").collect()
    width = len(shared["classes"])
    trees = Trees(*(np.array([r[c] for r in rows]).reshape(-1, width, len(rows[0][c]))
                    for c in ("feature", "cut", "leaf")))
    return BoostedClassifier(shared["classes"], np.array(shared["edges"]), np.array(shared["start"]), trees)


def _block(bins: np.ndarray, labels: np.ndarray, margins: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in (bins, labels, margins)],
                                      names=["bins", "labels", "margins"])


def _unpacked(batches: Iterator[pa.RecordBatch], classes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for bins, labels, margins in zip(*batch.columns):
            labels = np.frombuffer(labels.as_buffer(), np.int32)
            yield (np.frombuffer(bins.as_buffer(), np.uint8).reshape(-1, len(labels)), labels,
                   np.frombuffer(margins.as_buffer()).reshape(classes, -1))


def _first_margins(batches: Iterator[pa.RecordBatch], edges: np.ndarray, start: np.ndarray):
    parts = [(_binned(batch["features"].flatten().to_numpy(False).reshape(batch.num_rows, -1), edges),
              batch["label"].to_numpy()) for batch in batches if batch.num_rows]
    if parts:
        bins, labels = (np.concatenate(part, axis=-1) for part in zip(*parts))
        yield _block(bins, labels.astype(np.int32), np.repeat(start[:, None], len(labels), axis=1))


def _next_margins(batches: Iterator[pa.RecordBatch], trees: Trees, rounds: range):
    for bins, labels, margins in _unpacked(batches, trees.leaf.shape[1]):
        yield _block(bins, labels, margins + trees.added(bins, rounds))


def _histograms(batches: Iterator[pa.RecordBatch], trees: Trees, rounds: range, level: int):
    """Sums of gradients (g) and their slopes (h) per class, node of the level, feature and bin.

    Two features are summed at once, by pairs of their bins, and then told apart.
    """
    classes, nodes, total = trees.leaf.shape[1], 1 << level, None
    for bins, labels, margins in _unpacked(batches, classes):
        width = len(bins)
        if total is None:
            total = np.zeros((2, classes, nodes, width, BINS))
        pairs = [bins[f].astype(np.int64) * BINS + (bins[f + 1] if f + 1 < width else 0) for f in range(0, width, 2)]
        p = shares(margins + trees.added(bins, rounds))
        for k in range(classes):
            first = trees.places(bins, rounds.stop, k, level).astype(np.int64) * BINS ** 2
            values = [v * UNIT + WHOLE - WHOLE for v in (p[k] - (labels == k), p[k] * (1 - p[k]))]
            for f, pair in zip(range(0, width, 2), pairs):
                cell = first + pair
                for side, whole in enumerate(values):
                    sums = np.bincount(cell, whole, nodes * BINS ** 2).reshape(nodes, BINS, BINS)
                    total[side, k, :, f] += sums.sum(axis=2)
                    if f + 1 < width:
                        total[side, k, :, f + 1] += sums.sum(axis=1)
    if total is not None:
        g, h = total.reshape(2, -1)
        used = np.flatnonzero((g != 0) | (h != 0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(g[used].astype(np.int64)), pa.array(h[used].astype(np.int64))],
            names=["cell", "g", "h"])


def _split(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best feature and cut per class and node, and both sums on either side of it."""
    left_g, left_h = g.cumsum(axis=-1), h.cumsum(axis=-1)
    all_g, all_h = left_g[..., -1:], left_h[..., -1:]

    def fit(a, b):
        return a * a / (b + SHRINK)
    gain = fit(left_g, left_h) + fit(all_g - left_g, all_h - left_h) - fit(all_g, all_h)
    gain[..., -1] = 1e-9  # a cut above all rows: no split unless another one gains something
    best = gain.reshape(*gain.shape[:2], -1).argmax(axis=-1)
    feature, cut = np.divmod(best, BINS)
    at = (*np.indices(best.shape), feature, cut)

    def sides(left, total):
        return np.stack([left[at], total[at[:3]][..., 0] - left[at]], axis=-1)
    return feature, cut, sides(left_g, all_g), sides(left_h, all_h)


def fit_classifier(rows: DataFrame, rounds: int = 150, rate: float = 0.1, depth: int = 4) -> BoostedClassifier:
    """Fit boosted trees that tell the ``label`` (text) of a row from its ``features``.

    ``features`` is an array of numbers without nulls; rows without a label are left out.
    Every label that occurs is a class, so labels must be categories and not free text.
    The working table lies in the shared scratch folder and is deleted at the end.
    """
    spark = rows.sparkSession
    ship_package(spark)
    rows = rows.where("label is not null").select("features", "label")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}  # one row per class
    if not counts:
        raise ValueError("no row has a label to learn from")
    classes = sorted(counts)
    width = rows.select(F.size("features").alias("n")).first()["n"]
    cuts = rows.agg(*(F.percentile_approx(F.col("features")[i], [b / BINS for b in range(1, BINS)]).alias(f"f{i}")
                      for i in range(width))).first()
    edges = np.array([cuts[i] for i in range(width)], float)
    seen = np.array([counts[c] for c in classes], float)
    start = np.log(seen / seen.sum())
    inner = (1 << depth) - 1
    trees = Trees(np.zeros((rounds, len(classes), inner), np.int64), np.full((rounds, len(classes), inner), BINS - 1),
                  np.zeros((rounds, len(classes), inner + 1)))
    folder = scratch_path(spark, "boosting", uuid.uuid4().hex)

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(os.path.join(folder, name))
        return spark.read.schema(_BLOCKS).parquet(os.path.join(folder, name))

    number = F.array_position(F.array(*map(F.lit, classes)), F.col("label")).cast("int") - 1
    parts = -(-sum(counts.values()) // PARTITION_ROWS)
    table = written(rows.select("features", number.alias("label")).repartition(parts)
                    .mapInArrow(lambda b: _first_margins(b, edges, start), _BLOCKS), "0")
    stored = 0
    try:
        for i in range(rounds):
            if i - stored == STORED_ROUNDS:
                done = range(stored, i)
                table = written(table.mapInArrow(lambda b: _next_margins(b, trees, done), _BLOCKS), str(i))
                store.delete_folder(spark, os.path.join(folder, str(stored)))
                stored = i
            for level in range(depth):
                _grow(table, trees, range(stored, i), level, width, rate)
    finally:
        store.delete_folder(spark, folder)
    return BoostedClassifier(classes, edges, start, trees)


def _grow(table: DataFrame, trees: Trees, rounds: range, level: int, width: int, rate: float) -> None:
    """Add one level to the trees of the round after ``rounds``, in one pass over the rows."""
    i, classes = rounds.stop, trees.leaf.shape[1]
    recent = Trees(*(part[rounds.start:i + 1] for part in (trees.feature, trees.cut, trees.leaf)))
    found = (table.mapInArrow(lambda b: _histograms(b, recent, range(len(rounds)), level), "cell bigint, g bigint, h bigint")
             .groupBy("cell").agg(F.sum("g").alias("g"), F.sum("h").alias("h")).toArrow())
    sums = np.zeros((2, classes * (1 << level) * width * BINS))
    for side, name in enumerate(("g", "h")):
        sums[side, found["cell"].to_numpy()] = found[name].to_numpy() / UNIT
    feature, cut, g, h = _split(*sums.reshape(2, classes, 1 << level, width, BINS))
    here = slice((1 << level) - 1, (2 << level) - 1)
    trees.feature[i][:, here], trees.cut[i][:, here] = feature, cut
    if (2 << level) == trees.leaf.shape[2]:
        trees.leaf[i] = -rate * (g / (h + SHRINK)).reshape(classes, -1)
