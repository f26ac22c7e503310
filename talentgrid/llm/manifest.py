"""A Merkle tree over the rows of a dataset, to prove that no row has changed.

Rows are the leaves, one tree for each group of rows and one over the roots of the
groups. On each level, eight neighbouring nodes are hashed into their parent. Lag and
lead columns at fixed offsets, masked by the slot of a node in its run and the length of
that run, give every node its siblings; the first node of a run then hashes the parent.
Windows cover a fixed number of neighbours, so even the largest group is spread out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.llm.tables import stored

RUN = 8  # nodes with one parent
WINDOW_NODES = RUN ** 4
_PATH = "array<struct<before: string, after: string>>"


def _digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(*values: Column | str) -> Column:
    """Digest of some values of a row: of each its length in bytes, a colon and itself, or ``-`` for null."""
    def written(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return _digest(*map(written, values))


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their place ``at`` in the order of their group, and its size ``n``.

    Rows are sorted over all tasks; a place is the number of rows before it in the same
    part, plus those of the parts before.
    """
    part = F.shiftright("sorted", 33)
    rows = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                  .withColumn("sorted", F.monotonically_increasing_id()))
    parts = rows.groupBy(group, part.alias("part")).agg(F.min("sorted").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col(group).alias("of"), "part", F.sum("size").over(whole).alias("n"),
                         (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return (rows.join(parts, (F.col(group) == F.col("of")) & (part == F.col("part")))
            .withColumn("at", F.col("sorted") + F.col("shift")).drop("sorted", "of", "part", "shift"))


def _siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the digests that stand before and after them in their run."""
    near = Window.partitionBy("tree", F.floor(F.col("at") / WINDOW_NODES)).orderBy("at")
    slot = F.col("at") % RUN
    length = F.least(F.lit(RUN), F.col("n") - F.col("at") + slot)
    return nodes.withColumns({
        "before": F.concat_ws("", *(F.when(slot >= k, F.lag("hash", k).over(near)) for k in range(RUN - 1, 0, -1))),
        "after": F.concat_ws("", *(F.when(slot + k < length, F.lead("hash", k).over(near)) for k in range(1, RUN)))})


def _parent() -> Column:
    return F.floor(F.col("at") / RUN)


def _grow(nodes: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """All levels of the trees, leaves first: finished trees' roots, and nodes with siblings."""
    levels = []
    most = nodes.agg(F.max("n")).first()[0] or 0
    while True:
        level = stored(_siblings(nodes.where("n > 1"))) if most > 1 else None
        levels.append((nodes.where("n = 1"), level))
        if level is None:
            return levels
        nodes = stored(level.where(F.col("at") % RUN == 0).select(
            "tree", _parent().alias("at"), F.ceil(F.col("n") / RUN).alias("n"), _digest("hash", "after").alias("hash")))
        most = -(-most // RUN)


def _descend(levels: list[tuple[DataFrame, DataFrame]], tops: DataFrame) -> DataFrame:
    """The leaves with ``top`` and the path to it; ``tops`` has both for the root of each tree."""
    above = None
    for roots, level in reversed(levels):
        found = roots.join(tops, "tree")
        if level is not None:
            up = above.select(F.col("tree").alias("up_tree"), F.col("at").alias("up_at"), "top",
                              F.col("path").alias("up_path"))
            found = found.unionByName(
                level.join(up, (F.col("tree") == F.col("up_tree")) & (_parent() == F.col("up_at")))
                .withColumn("path", F.concat(F.array(F.struct("before", "after")), "up_path"))
                .drop("before", "after", "up_tree", "up_at", "up_path"))
        above = found
    return above


def with_proofs(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` (of all) and ``path`` to the root.

    ``leaf`` names the column with the digest of each row. In a group, leaves stand in the
    order of ``order``, null first, rows that are equal in it by their digest; groups follow
    each other by name, the null group first. ``path`` has the digests before and after the
    row's own node in each run, leaves first. All columns and repeated rows stay. An empty
    table gives no rows.
    """
    name = F.col(group).cast("string")
    leaves = stored(rows.select(
        F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"), F.col(leaf).alias("hash"),
        F.col(order).alias("order"), F.struct(*(F.col(c) for c in rows.columns)).alias("row")))
    levels = _grow(numbered(leaves, "tree", ["order", "hash"]).drop("order"))
    subroots = None
    for roots, _ in levels:
        found = roots.select(F.lit("").alias("tree"), "hash", F.col("tree").alias("group"))
        subroots = found if subroots is None else subroots.union(found)
    upper = _grow(numbered(subroots, "tree", ["group"]))
    root = upper[-1][0].select("tree", F.col("hash").alias("top"), F.array().cast(_PATH).alias("path"))
    tops = stored(_descend(upper, root).select(
        F.col("group").alias("tree"), F.struct(F.col("hash").alias("subroot"), F.col("top").alias("root")).alias("top"),
        "path"))
    return _descend(levels, tops).select("row.*", "top.subroot", "top.root", "path")


def folded(path: str, leaf: Column | str) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, run: _digest(run["before"], node, run["after"]))


def siblings_hash(path: str) -> Column:
    """Digest of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)
