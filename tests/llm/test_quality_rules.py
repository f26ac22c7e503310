"""Counts against plain loops, and the likeness score on a small corpus that is made up for the test."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from talentgrid.llm import queries, quality_rules
from tests.llm.corpus import ODD_ROWS, documents, prose


def plain_counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside), len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_counts_are_those_of_plain_loops(spark):
    rng = random.Random(12)
    rows = list(ODD_ROWS) + [(1, " "), (2, "\n\n"), (3, "\t \r\n"), (4, "\x85"), (5, "a a a a"), (6, "a b c a b c a"),
                             (7, "# * |\n# * |\n#  * |"), (8, " same\nsame\nsame \nsame")]
    for i in range(60):
        lines = [prose(rng, rng.randrange(12), rng.choice([3, 400])) for _ in range(rng.randrange(1, 12))]
        rows.append((10 + i, "\n".join(rng.choices(lines, k=rng.randrange(1, 20)))))
    docs = documents(spark, rows)
    got = quality_rules.apply_quality_rules(docs, docs.where("doc_id < 40").select("doc_id", F.lit("x").alias("text")))
    found = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
             for r in got.collect()]
    assert sorted(found, key=repr) == sorted(((i, *plain_counts(t)) for i, t in rows), key=repr)
    blank = got.where("n_words = 0").collect()
    assert len(blank) >= 7 and all(r.score == 0 and not r.kept for r in blank)
    assert quality_rules.apply_quality_rules(docs.limit(0), docs.limit(0)).count() == 0


def test_every_trusted_text_counts(spark, tmp_path):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.expr(
        "concat_ws(' ', 'some', concat('w', id % 50), concat('w', id % 70))").alias("text"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    # Where all texts are trusted, both counts are the same and no word speaks for or against a text.
    scores = queries.rule_verdicts(spark, str(tmp_path)).agg(F.min("score"), F.max("score"), F.count("*")).first()
    assert tuple(scores) == (0.0, 0.0, 30_000)


def test_only_trusted_texts_raise_the_score(spark, tmp_path):
    rows = [(1, "good words"), (1, "good words"), (2, "poor marks"), (None, "poor marks")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1), (1, 1), (2, 0), (None, 1)], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    found = queries.rule_verdicts(spark, str(tmp_path)).collect()
    assert len(found) == 4 and all((row.score > 0) == (row.doc_id == 1) for row in found)
