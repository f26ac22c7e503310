"""Keep or drop documents by simple counts and by likeness to trusted text.

Hashed words and word pairs follow one multinomial in trusted documents and another in
the raw corpus. A document's score is the mean log-ratio of the two over its features:
length does not matter, and text made of marks, lists or repetition scores low. All of
it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
LEAST_SCORE = -0.15
SYMBOLS = r"[#*$%&|<>]"
_SPACE = r"[ \t-\r]+"
_MARKS = r"([!-/:-@\[-`{-~]+)"


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACE), "")


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _features(text: Column) -> Column:
    """Buckets of all words and word pairs; marks are words, and a repeated word is one pair."""
    last = F.lit(BUCKETS - 1)

    def pair(h: Column, following: Column) -> Column:
        return F.when(h == following, 0).otherwise(F.xxhash64(h, following).bitwiseAND(last))

    return _bind(_hashes(_words(F.regexp_replace(text, _MARKS, " $1 "))), lambda hashes: F.concat(
        F.transform(hashes, lambda h: h.bitwiseAND(last)),
        F.transform(hashes, lambda h, i: pair(h, F.get(hashes, i + 1)))))


def _repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in the text."""
    def windows(hashes: Column) -> Column:
        return F.slice(F.transform(hashes, lambda h, i: F.xxhash64(
            h, F.get(hashes, i + 1), F.get(hashes, i + 2))), F.lit(1), F.greatest(F.lit(0), F.size(hashes) - 2))

    def covered(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, i: (x["hash"] == F.get(ordered, i + 1)["hash"])
                         | (x["hash"] == F.get(ordered, i - 1)["hash"]))
        return F.size(F.array_distinct(F.flatten(
            F.transform(again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    def count(found: Column) -> Column:
        placed = F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            _bind(F.sort_array(placed), covered))
    return _bind(_bind(_hashes(words), windows), count)


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def likeness_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with the log-ratio (trusted against raw) of every bucket, in order.

    Both counts cover every text they are about. They come from one pass and are summed
    before any shuffle.
    """
    # The trusted ids grow with the corpus, so they are never sent whole to every task.
    known = trusted.select(F.col("doc_id").alias("trusted_id")).distinct().hint("shuffle_hash")
    counts = (docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("trusted_id"), "left")
              .select("trusted_id", F.explode(_features(F.col("text"))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted_id").alias("target")))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    both = (every.join(counts, "bucket", "left")
            .select("bucket", (F.coalesce("raw", F.lit(0)) + 1).alias("raw"),
                    (F.coalesce("target", F.lit(0)) + 1).alias("target")))
    return both.agg(
        F.sort_array(F.collect_list(F.struct("bucket", F.log(F.col("target") / F.col("raw")).alias("ratio"))))
        .alias("ratios"), F.log(F.sum("raw") / F.sum("target")).alias("scale")
    ).select(F.transform("ratios", lambda r: r["ratio"] + F.col("scale")).alias("weights"))


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Counts, rule results and the verdict on every whole text.

    ``docs`` has doc_id and text; ``trusted`` the doc_id of all documents known to be
    good. Words are separated by white space. Returns doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, score, base_failed (fewer than 50 words, or
    more than half of them in repeated three-word windows) and kept (passes that rule
    and scores at least ``least_score``). Null, empty and blank texts have no words, score 0
    and are not kept. Each row has its own result, also where doc_ids repeat or are null.
    """
    # One number for each of a fixed number of buckets, as a constant of the next plan.
    (ratios,) = likeness_weights(docs, trusted).first()
    weights = F.split(F.lit(" ".join(map(repr, ratios))), " ").cast("array<double>")
    words = _words(F.col("text"))
    score = _bind(_features(F.col("text")), lambda found: F.try_divide(F.aggregate(
        found, F.lit(0.0), lambda total, bucket: total + F.get(weights, bucket)), F.size(found)))
    counted = docs.select(
        "doc_id",
        _bind(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"))).alias("counts"),
        F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
        _repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        F.coalesce(F.when(F.length("text") > 0, score), F.lit(0.0)).alias("score"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counted.select("doc_id", "counts.n_words", "counts.word_chars", "n_symbols", "n_dup_lines",
                           "counts.n_repeat_words", "score")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score)))
