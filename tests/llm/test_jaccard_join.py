import random
import re

from talentgrid.llm.components import connected_components
from talentgrid.llm.jaccard_join import similar_groups
from tests.llm.corpus import ODD_ROWS, documents, prose


def plain_groups(rows, n, percent):
    """Compare all pairs, then spread the smallest doc_id over the links."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        size = min(n, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set())
    group = [i for i, _ in rows]
    while True:
        before = list(group)
        for x in range(len(rows)):
            for y in range(x):
                both = len(sets[x] & sets[y])
                if both and 100 * both >= percent * len(sets[x] | sets[y]):
                    known = [g for g in (group[x], group[y]) if g is not None]
                    group[x] = group[y] = min(known, default=None)
        if group == before:
            return [(i, len(s), None if i is None else g) for (i, _), s, g in zip(rows, sets, group)]


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_are_those_of_all_pairs(spark):
    rng = random.Random(11)
    rows = list(ODD_ROWS) + [(800, "one two"), (801, "ONE\ttwo"), (802, "one two three")]
    for i in range(12):
        base = prose(rng, rng.choice([5, 30, 120, 400]), 3000)
        for j in range(rng.randrange(1, 16)):
            rows.append((1000 - 20 * i - j, edited(rng, base, rng.randrange(0, 2 + len(base.split()) // 40))))
    passage = prose(rng, 40)
    rows += [(2000 + i, prose(rng, 30) + " " + passage) for i in range(20)]
    for n, percent in ((4, 85), (5, 80)):
        got = similar_groups(documents(spark, rows), n, percent).collect()
        want = plain_groups(rows, n, percent)
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_empty_table_and_no_links(spark):
    docs = documents(spark, [(1, "a b c d e f"), (2, "g h i j k l")])
    assert sorted(similar_groups(docs).collect()) == [(1, 2, 1), (2, 2, 2)]
    assert similar_groups(docs.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(found) == [(i, 0) for i in range(41)] + [(90, 90), (95, 90), (100, 90)]
