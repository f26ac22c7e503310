"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from talentgrid.llm import search
from tests.llm.corpus import ODD_ROWS, documents, prose

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, "".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_ranks(rows, items, k):
    bags = [(i, Counter(terms(text))) for i, text in rows]
    n_docs, total = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    for item, text in items:
        scored = []
        for i, bag in bags:
            m = 10 + (90 * sum(bag.values()) * n_docs) // max(1, total)
            scored.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                                * ((10**9 * bag[t]) // (1000 * bag[t] + 8 * m)) for t in set(terms(text)) & set(bag)),
                           i is None, i or 0))
        best = sorted(s for s in scored if s[0] < 0)[:k]
        yield from ((item, rank, None if no_id else i, -score) for rank, (score, no_id, i) in enumerate(best, 1))


@pytest.mark.parametrize("block, at_once", [(search.BLOCK_BYTES, search.AT_ONCE), (3000, 1)])
def test_ranks_are_those_of_all_scores(spark, monkeypatch, block, at_once):
    monkeypatch.setattr(search, "BLOCK_BYTES", block)
    monkeypatch.setattr(search, "AT_ONCE", at_once)
    rng = random.Random(9)
    rows = list(ODD_ROWS) + [(i, prose(rng, rng.choice([1, 5, 40, 300]), 200)) for i in range(300)]
    rows += [(i + 500, rows[20][1]) for i in range(30)]  # copies tie
    rng.shuffle(rows)
    items = [(str(i), prose(rng, rng.choice([1, 3, 30]), 220)) for i in range(20)]
    items += [("copy", rows[40][1]), ("none", "!?"), ("null", None), (None, "W1 w2"), ("0", "w3 É é"), ("same", "same row")]
    queries = spark.createDataFrame(items, "item_id string, text string")
    for k in (1, 10):
        got = search.rank_documents(documents(spark, rows), queries, k).collect()
        assert sorted(map(tuple, got), key=repr) == sorted(plain_ranks(rows, items, k), key=repr)


def test_queries_are_answered_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BYTES", 100)
    items = [(i, f"w{i} w{i + 1}") for i in range(5)]
    rows = [(i, f"w{i} and more") for i in range(6)]
    got = search.rank_documents(documents(spark, rows), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, got.collect())) == sorted(plain_ranks(rows, items, 10))


def test_empty_tables(spark):
    items = spark.createDataFrame([("a", "same row")], "item_id string, text string")
    assert search.rank_documents(documents(spark, ODD_ROWS).limit(0), items).count() == 0
    assert search.rank_documents(documents(spark, ODD_ROWS), items.limit(0)).count() == 0
