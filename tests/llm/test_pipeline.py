"""The stages on a small corpus; its token is made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from talentgrid.llm import stages
from tests.llm.corpus import ODD_ROWS, documents, prose


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=5))
    text = lambda n: " ".join(word() for _ in range(n))
    clean = [(i, text(60)) for i in range(30)]
    passage = text(12)
    rows = clean + ODD_ROWS + [(100, clean[0][1] + " more"), (100, clean[0][1] + " more"), (101, clean[1][1]),
                               (102, text(20) + " " + passage), (103, text(20) + " token = 'abcdef0123456789' end")]
    folder = str(tmp_path)
    docs = documents(spark, rows)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert sorted(docs.columns) == sorted(documents(spark, rows[:1]).columns)
        kept[name] = {(r.doc_id, r.text) for r in docs.collect()}
        assert set(clean) <= kept[name]
    before = kept["language"]
    assert before == {(i, t) for i, t in rows if any(c.isalpha() for c in t or "")}
    assert {i for i, _ in before - kept["similar documents"]} == {100, 101}
    assert {i for i, _ in kept["similar documents"] - kept["contamination"]} == {102}
    last = dict(kept["secrets"])
    assert last[103].endswith(" [SECRET]' end") and docs.where("doc_id = 904").count() == 1
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(last)


def test_empty_corpus(spark, tmp_path):
    documents(spark, rows=ODD_ROWS).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_rows_are_judged_one_by_one(spark, tmp_path):
    rng = random.Random(4)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30))
    x, y, z, passage, clean, other = (text() for _ in range(6))
    rows = [(3, x), (3, y), (1, y), (5, x), (None, z), (None, z), (None, y), (None, clean), (None, passage),
            (7, other), (7, passage + " end")]
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, rows)
    one_each = stages.keep_one_of_similar(spark, docs, str(tmp_path)).select("doc_id", "text").collect()
    assert len(one_each) == 6 and set(one_each) == {
        (3, x), (1, y), (None, z), (None, clean), (7, other), (7, passage + " end")}
    left = stages.drop_contaminated(spark, docs, str(tmp_path)).select("doc_id", "text").collect()
    assert len(left) == 9 and set(left) == {(i, t) for i, t in rows if passage not in t}


def test_corpus_without_languages_stays(spark, tmp_path):
    rows = [(1, "some words"), (2, "één"), (None, "no id"), (3, "12 #"), (4, ""), (5, None)]
    docs = documents(spark, rows).withColumn("lang", F.lit(None).cast("string"))
    kept = stages.keep_languages(spark, docs, str(tmp_path)).select("doc_id", "text").collect()
    assert len(kept) == 3 and set(kept) == set(rows[:3])
