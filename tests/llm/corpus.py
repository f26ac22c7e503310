"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


# Rows every operator must survive: nulls, empty, blank, repeated and very long texts.
ODD_ROWS = [(None, "a row without id"), (900, None), (901, ""), (902, " \n\t "), (903, "één"),
            (904, "same row"), (904, "same row"), (905, "é" * 5000 + " x" * 3000), (906, "#" * 300),
            (907, "line\nline\nline\n\nline   　 \x1c two  spaces ")]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents with extra columns whose names clash with what operators use inside."""
    return spark.createDataFrame(
        [(i, text, "en", "s", len(text or ""), 1, "x", 2.0) for i, text in rows],
        "doc_id bigint, text string, lang string, source string, n_chars int, row int, "
        "hash string, n_words double")
