"""Find benchmark passages in documents by winnowed word n-grams.

Every run of ``window`` words that a document shares with a benchmark item holds
at least one winnowed fingerprint: the least hash among the ``window - GRAM + 1``
n-grams in the run is kept on both sides. Equal fingerprints are joined, and each
hit is extended word by word, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.buffers import (LOWER, SpanHasher, batch_slices, byte_classes, gram_hashes,
                                    may_contain, text_bytes, winnow, word_spans)
from talentgrid.llm.tables import membership_filter, stored, text_rows

GRAM = 5
WORD_BYTES = byte_classes(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))

_PRINT = ("struct<hash: bigint, pos: int, size: int, gram: array<string>, "
          "left: array<string>, right: array<string>>")
_ARROW_PRINT = pa.struct([
    ("hash", pa.int64()), ("pos", pa.int32()), ("size", pa.int32()),
    ("gram", pa.list_(pa.string())), ("left", pa.list_(pa.string())),
    ("right", pa.list_(pa.string()))])


def _fingerprints(batches: Iterator[pa.RecordBatch], key: str, window: int, sizes: list[int],
                  known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Number of words and fingerprints of each text, with the words around them.

    ``sizes`` are the item lengths below ``window``; such an item must match as a
    whole, so all n-grams of its length are compared. Benchmark texts (``known`` is
    None) give only the fingerprints that their own length calls for.
    """
    gram = min(GRAM, window)
    around = window - gram
    for batch in batch_slices(batches):
        data, offsets = text_bytes(batch["text"])
        data = LOWER[data]
        starts, ends, firsts = word_spans(data, offsets, WORD_BYTES)
        n_words = np.diff(firsts)
        words = SpanHasher(data)(starts, ends)
        last = np.repeat(firsts[1:], n_words)  # of each word: where its text ends
        length = np.repeat(n_words, n_words)
        found = []
        for size, width in [(gram, around + 1), *((s, 1) for s in sizes)]:
            hashes = gram_hashes(words, size)
            at = winnow(hashes, width) if width > 1 else np.arange(len(hashes))
            at = at[at + size <= last[at]]
            if known is None:
                at = at[length[at] >= window if width > 1 or size == window
                        else length[at] == size]
            else:
                at = at[may_contain(known, hashes[at])]
            found += [(int(p), size, width > 1, int(h)) for p, h in
                      zip(at, hashes[at].view(np.int64))]
        found.sort()
        raw = data.tobytes()
        spell = lambda a, b: [raw[s:e].decode() for s, e in zip(starts[a:b], ends[a:b])]
        prints: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        owners = np.searchsorted(firsts, [p for p, *_ in found], "right") - 1
        for (p, size, grows, value), row in zip(found, owners):
            first, end = int(firsts[row]), int(firsts[row + 1])
            reach = around if grows else 0
            prints[row].append({
                "hash": value, "pos": p - first, "size": size, "gram": spell(p, p + size),
                "left": spell(max(first, p - reach), p)[::-1],
                "right": spell(p + size, min(end, p + size + reach))})
        yield pa.RecordBatch.from_arrays(
            [batch[key], pa.array(n_words, pa.int64()), pa.array(prints, pa.list_(_ARROW_PRINT))],
            names=[key, "n_words", "prints"])


def _common(a: str, b: str, most: int) -> Column:
    """How many words two arrays have in common from their beginning."""
    count = F.lit(0)
    for i in reversed(range(most)):
        count = F.when(F.get(a, F.lit(i)) == F.get(b, F.lit(i)), count + 1).otherwise(0)
    return count


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: its words, those inside benchmark passages, and the items.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Letters A-Z count as
    lower case; a word is a run of ASCII letters, digits and non-ASCII characters. A
    word is hit when it lies in a run of ``window`` words that some item has too; an
    item with fewer words must occur whole. Returns doc_id, n_words, n_hit and items
    (sorted item ids as text). Null and empty texts have no words; repeated rows each
    get their own result; a null doc_id stays null; items without words match nothing.
    """
    key_type = dict(docs.dtypes)["doc_id"]
    item_type = dict(benchmark.dtypes)["item_id"]
    sizes = list(range(1, window))
    items = stored(text_rows(benchmark, "item_id", "text").mapInArrow(
        lambda batches: _fingerprints(batches, "item_id", window, sizes, None),
        f"item_id {item_type}, n_words bigint, prints array<{_PRINT}>"))
    known_prints = items.select(
        F.col("item_id").cast("string").alias("item"), F.least("n_words", F.lit(window)).alias("need"),
        F.inline("prints")).toDF("item", "need", "hash", "item_pos", "item_size", "item_gram",
                                 "item_left", "item_right")
    # Only the lengths of short items that occur need comparing.
    short = [r[0] for r in items.where(F.col("n_words").between(1, window - 1))
             .select("n_words").distinct().collect()]  # fewer than window rows
    known = docs.sparkSession.sparkContext.broadcast(membership_filter(known_prints, "hash"))
    scanned = stored(text_rows(docs, "doc_id", "text").mapInArrow(
        lambda batches: _fingerprints(batches, "doc_id", window, sorted(short), known.value),
        f"doc_id {key_type}, n_words bigint, prints array<{_PRINT}>"
    ).withColumn("row", F.monotonically_increasing_id()))

    around = window - min(GRAM, window)
    hits = (scanned.select("row", F.inline("prints"))
            .join(known_prints, "hash").where("gram = item_gram")
            .select("row", "item", "need",
                    (F.col("pos") - _common("left", "item_left", around)).alias("start"),
                    (F.col("pos") + F.col("size")
                     + _common("right", "item_right", around)).alias("end"))
            .where("end - start >= need")
            .groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
                                F.sort_array(F.collect_set("item")).alias("items")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["to"], s["start"]))).alias("n"),
            F.greatest(acc["to"], s["end"]).alias("to")))["n"]
    return (scanned.select("row", "doc_id", "n_words")
            .join(hits.select("row", covered.cast("long").alias("n_hit"), "items"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
