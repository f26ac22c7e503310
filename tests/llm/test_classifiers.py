"""Accuracy of the text classifiers on documents that they did not learn from."""

import pytest

from talentgrid.llm import queries


def test_languages_of_held_out_documents(spark, sf_mid):
    docs = queries.table(spark, sf_mid, "documents").where("lang is not null").select("doc_id", "lang", "text")
    found = queries.document_languages(spark, sf_mid).where("held_out and lang_pred != 'und'")
    right, total = found.join(docs, "doc_id").selectExpr(
        "count_if(lang_pred = lang)", "count(*)").first()
    assert total > 50 and right >= 0.95 * total


def test_quality_of_held_out_documents(spark, sf_mid):
    labels = queries.table(spark, sf_mid, "labels").where("quality is not null").select("doc_id", "quality")
    found = queries.document_quality(spark, sf_mid).where("held_out")
    right, total = found.join(labels, "doc_id").selectExpr(
        "count_if(predicted = quality)", "count(*)").first()
    assert total > 20 and right >= 0.9 * total


@pytest.mark.parametrize("report", [queries.document_languages, queries.document_quality])
def test_every_odd_row_has_a_score(spark, odd_dir, report):
    scores = report(spark, odd_dir).select("score").collect()
    assert len(scores) == queries.table(spark, odd_dir, "documents").count()
    assert all(0 <= row.score <= 1 for row in scores)
