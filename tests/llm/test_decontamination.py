import random
import re

from talentgrid.llm.decontamination import benchmark_overlap
from tests.llm.corpus import ODD_ROWS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_overlap(text, items, window=10):
    """Every window of every item, looked for at every word."""
    found, hit, have = set(), set(), words(text)
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for j in range(len(have) - size + 1):
                if have[j:j + size] == item[i:i + size]:
                    found.add(str(item_id))
                    hit.update(range(j, j + size))
    return len(have), len(hit), sorted(found)


def test_every_shared_run_of_ten_words_is_found(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, rng.choice([0, 1, 3, 9, 10, 11, 40]))) for i in range(30)]
    items += [(30, "Ünï CODE, one-two"), (31, None), (31, items[5][1]), (32, "w1 " * 30)]
    rows = list(ODD_ROWS) + [(950, "w1 " * 57), (951, "x ünï code one TWO. y")]
    for i in range(60):
        text = prose(rng, rng.randrange(80)).split()
        for _ in range(rng.randrange(3)):
            item = (rng.choice(items)[1] or "").split()
            cut = rng.randrange(len(item) + 1)
            at = rng.randrange(len(text) + 1)
            text[at:at] = item[cut:cut + rng.choice([9, 10, 12, 40])]
        rows.append((i, " ".join(text).title() if i % 3 else ", ".join(text)))
    got = benchmark_overlap(documents(spark, rows),
                            spark.createDataFrame(items, "item_id bigint, text string")).collect()
    want = [(i, *plain_overlap(text, items)) for i, text in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert sum(n > 0 for _, _, n, _ in want) > 20


def test_empty_tables(spark):
    docs = documents(spark, [(1, "one two three")])
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert benchmark_overlap(docs, none).collect() == [(1, 3, 0, [])]
    assert benchmark_overlap(docs.limit(0), none).count() == 0
