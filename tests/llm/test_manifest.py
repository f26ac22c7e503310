"""Merkle proofs against trees that are built in plain loops."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from talentgrid.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root, and for each leaf the digests before and after it on every level."""
    level, paths = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(level) > 1:
        above = []
        for a in range(0, len(level), 8):
            run = level[a:a + 8]
            hashes = [h for h, _ in run]
            for slot, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(hashes[:slot]), "".join(hashes[slot + 1:])))
            above.append((digest(*hashes), [i for _, below in run for i in below]))
        level = above
    return level[0][0], paths


def plain_proofs(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([r[2] for r in groups[g]]) for g in names]
    root, upper = plain_tree([top for top, _ in trees])
    return root, [(*row, top, path + up) for g, (top, paths), up in zip(names, trees, upper)
                  for row, path in zip(groups[g], paths)]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8}, {"en": 700, None: 9, "": 1, "é": 64, "Z": 65, "a": 17},
                                   {str(i): 1 + i % 3 for i in range(70)}])
def test_proofs_are_those_of_plain_trees(spark, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "WINDOW_NODES", 64)
    rng = random.Random(1)
    rows = [(i, group) for i, group in enumerate(g for g, n in sizes.items() for _ in range(n))]
    rng.shuffle(rows)
    rows = [(i, group, digest(str(i))) for i, group in rows]
    if None in sizes:  # odd rows: without a number, and repeated
        rows += [(None, "en", digest("x")), (None, "en", digest("y")), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 1, "n", "t") for r in rows],
                                  "number bigint, group string, leaf string, n int, at string, tree string")
    got = manifest.with_proofs(table, "leaf", "group", "number").cache()
    assert got.columns == [*table.columns, "subroot", "root", "path"]
    root, want = plain_proofs(rows)
    found = [(r.number, r.group, r.leaf, r.subroot, [tuple(x) for x in r.path]) for r in got.collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert {r.root for r in got.select("root").collect()} == {root}
    assert got.where(manifest.folded("path", "leaf") != F.col("root")).count() == 0
    assert got.where(manifest.folded("path", F.sha2("leaf", 256)) == F.col("root")).count() == 0
    got.unpersist()


def test_empty_table(spark):
    table = spark.createDataFrame([], "number bigint, group string, leaf string")
    assert manifest.with_proofs(table, "leaf", "group", "number").count() == 0


def test_leaf_hash_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "abc"), ("", "abc"), ("-", "é")], "a string, b string")
    got = [r[0] for r in rows.select(manifest.leaf_hash("a", "b")).collect()]
    assert got == [digest(x) for x in ("1:a2:bc", "2:ab1:c", "-3:abc", "0:3:abc", "1:-2:é")]
