import hashlib
import random
from collections import Counter

import pytest

from talentgrid.llm import repeats
from tests.llm.corpus import ODD_ROWS, documents, prose


def plain_cut(rows, length):
    """Count every string of ``length`` bytes, and mark those that start twice."""
    texts = [(i, (text or "").encode()) for i, text in rows]
    seen = Counter(t[a:a + length] for _, t in texts for a in range(len(t) - length + 1))
    for i, text in texts:
        cut = bytearray(len(text))
        for a in range(len(text) - length + 1):
            if seen[text[a:a + length]] > 1:
                cut[a:a + length] = b"\1" * length
        spans = sum(c and not (a and cut[a - 1]) for a, c in enumerate(cut))
        kept = bytes(b for b, c in zip(text, cut) if not c)
        yield i, len(text), sum(cut), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("group", [repeats.GROUP_SUFFIXES, 3])
def test_cuts_are_those_of_all_strings(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP_SUFFIXES", group)
    rng = random.Random(6)
    passages = [prose(rng, rng.choice([5, 8, 12, 40, 90])) + " é" for _ in range(12)]
    rows = list(ODD_ROWS)
    rows += [(800 + i, "ab " * n) for i, n in enumerate((10, 20, 21, 40, 400))]
    rows += [(810, "xyz " * 300 + "end"), (811, "q" + "xyz " * 20), (812, "xyz " * 90 + "tail " + "xyz " * 40)]
    for i in range(60):
        parts = [prose(rng, rng.randrange(30)) for _ in range(3)]
        parts[1:1] = rng.choices(passages, k=rng.randrange(3))
        words = " ".join(parts).split(" ")
        if i % 4 == 0:
            words[rng.randrange(len(words))] = "edit"
        rows.append((i, " ".join(words)))
    rows += [(100 + i, rows[-i - 1][1]) for i in range(4)]
    for length in (40, 61):
        got = repeats.cut_repeats(documents(spark, rows), length).collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain_cut(rows, length)))


def test_intervals_group_suffixes_by_common_prefix():
    words = sorted(["abab", "abac", "abad", "ab", "b", "bcd", "bcd"])
    common = [next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
              for a, b in zip(words, words[1:])]
    assert set(repeats.prefix_intervals(common)) == {(2, 0, 3), (3, 1, 3), (1, 4, 6), (3, 5, 6)}


def test_empty_table(spark):
    assert repeats.cut_repeats(documents(spark, ODD_ROWS).limit(0)).count() == 0
