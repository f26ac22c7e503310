"""Winnowed fingerprints against a plain scan of all windows."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from talentgrid.llm import fingerprints
from talentgrid.llm.buffers import SpanHasher, text_bytes
from tests.llm.corpus import ODD_ROWS, documents, prose


def plain_winnow(text, gram, window):
    """Of each window the least hash by its upper half, the last one of equals; (hash, position)."""
    data, _ = text_bytes(pa.array([text]))
    if not len(data):
        return []
    size = min(gram, len(data))
    hashes = [int(SpanHasher(data[a:a + size])([0], [size])[0]) for a in range(len(data) - size + 1)]
    chosen = set()
    for a in range(max(1, len(hashes) - window + 1)):
        part = hashes[a:a + window]
        least = min(h >> 32 for h in part)
        chosen.add(a + max(i for i, h in enumerate(part) if h >> 32 == least))
    return [(hashes[a], a) for a in sorted(chosen)]


def found(texts, gram, window):
    rows = fingerprints.winnow_texts(pa.array(texts), gram, window).to_pylist()
    return [[(h % 2**64, p) for h, p in zip(r["hashes"], r["positions"])] for r in rows]


def test_least_hash_of_every_window_rightmost_of_equals():
    rng = random.Random(3)
    texts = [None, "", "a", "ab", "é", "aaaaaaaaaaaaaaaaaaaaaaaa", "abababababababab"]
    texts += [prose(rng, rng.randrange(1, 40)) for _ in range(30)] + [texts[0], "x" * 500]
    for gram, window in ((3, 4), (5, 1), (8, 20)):
        assert found(texts, gram, window) == [plain_winnow(t, gram, window) for t in texts]


def test_shared_passages_share_a_hash_at_the_same_place():
    rng = random.Random(5)
    for _ in range(100):
        passage = "".join(rng.choices("abcde ", k=fingerprints.GRAM + fingerprints.WINDOW - 1))
        before = [prose(rng, rng.randrange(9)) for _ in range(2)]
        one, other = found([b + passage + prose(rng, 9) for b in before], fingerprints.GRAM, fingerprints.WINDOW)
        places = [{(h, p - len(b)) for h, p in side} for b, side in zip(before, (one, other))]
        assert places[0] & places[1]


def test_columns_rows_and_likeness(spark):
    rows = [*ODD_ROWS, (1, "some words that stand in a text of ordinary length, and then some more of them")]
    docs = documents(spark, rows).withColumn("copy", F.col("text")).withColumn("other", F.reverse("text"))
    got = fingerprints.fingerprint_texts(docs, ["text", "copy", "other"])
    assert got.columns == docs.columns and got.count() == len(rows)
    near = got.select("doc_id", fingerprints.likeness("text", "copy").alias("same"), fingerprints.written("text").alias("w"),
                      fingerprints.likeness("text", "other").alias("other"), F.size("text.hashes").alias("n")).collect()
    assert all(r.same == 1 and 0 <= r.other <= 1 and len(r.w) == 8 * r.n for r in near)
    assert [r.other for r in near if r.doc_id == 1] == [0]
    assert fingerprints.fingerprint_texts(docs.limit(0)).count() == 0
