"""Rank all documents for each query text by the weights of the terms they share.

The documents are read in blocks. In a block every query term has a posting list with
the score that it adds to each document, and a range-maximum table over the list. The
sum of the maxima of all terms of a query bounds what any document of an interval can
score. Intervals are taken best first: the document with the largest single score in it
is scored exactly, and what lies on both sides goes on as smaller intervals, until no
interval can hold a document that ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.llm.buffers import LOWER, SpanHasher, batch_slices, byte_classes, ranges, text_bytes, word_spans
from talentgrid.llm.tables import stored, text_rows

TERM_BYTES = byte_classes(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
BLOCK_BYTES = 8_000_000  # text of the documents whose posting lists are held at once
QUERY_BYTES = 16_000_000  # text of the queries that are answered in one pass over the documents
AT_ONCE = 64  # intervals that are split together
LENGTH_SHARE = 90  # percent of a document's length that counts, against the average length
_LAST = np.iinfo(np.int64).max  # stands for a null doc_id


def read_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms end to end, and how many come before each text."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, firsts = word_spans(data, offsets, TERM_BYTES)
    return SpanHasher(data)(starts, ends), firsts


@dataclass
class Queries:
    """Query texts as lists of places in one sorted vocabulary."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> Queries:
        words, firsts = read_terms(texts)
        vocabulary, at = np.unique(words, return_inverse=True)
        return cls(vocabulary, [np.unique(at[a:b]) for a, b in zip(firsts, firsts[1:])])

    def postings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Term, text and number of occurrences, in this order, and the length of each text."""
        words, firsts = read_terms(texts)
        lengths = np.diff(firsts)
        place = np.minimum(np.searchsorted(self.vocabulary, words), max(0, len(self.vocabulary) - 1))
        known = self.vocabulary[place] == words if len(self.vocabulary) else np.zeros(len(words), bool)
        rows = np.repeat(np.arange(len(texts)), lengths)
        keys, times = np.unique(place[known] * len(texts) + rows[known], return_counts=True)
        return keys // max(1, len(texts)), keys % max(1, len(texts)), times, lengths


@dataclass
class Corpus:
    """Statistics of all documents."""

    documents: int
    terms: int
    weights: np.ndarray  # of each term of the vocabulary

    def scores(self, terms: np.ndarray, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a document with ``lengths`` terms."""
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * self.documents // max(1, self.terms)
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length))


class Best:
    """The ``k`` highest scores so far, equal ones by ascending doc_id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]

    def may_take(self, most: np.ndarray, first_ids: np.ndarray) -> np.ndarray:
        """Whether documents that score ``most`` at best, from ``first_ids`` on, can still rank."""
        if len(self.ids) < self.k:
            return most > 0
        return (most > self.scores[-1]) | ((most == self.scores[-1]) & (first_ids < self.ids[-1]))


class Block:
    """Posting lists of some documents in ascending order, with range-maximum tables."""

    def __init__(self, queries: Queries, corpus: Corpus, ids: np.ndarray, texts: pa.Array):
        self.ids = ids
        terms, self.docs, times, lengths = queries.postings(texts)
        self.scores = corpus.scores(terms, times, lengths[self.docs])
        self.firsts = np.searchsorted(terms, np.arange(len(queries.vocabulary) + 1))
        longest = int(np.diff(self.firsts).max(initial=0))
        # highest[j][i]: the posting with the largest score among the 2**j from the i-th on.
        self.highest = [np.arange(len(terms), dtype=np.int32)]
        while 2 << (len(self.highest) - 1) <= longest:
            half, step = self.highest[-1], 1 << (len(self.highest) - 1)
            a, b = half[:-step], half[step:]
            self.highest.append(np.where(self.scores[a] >= self.scores[b], a, b))
        self.table = np.zeros((len(self.highest), len(terms)), np.int32)
        for row, values in zip(self.table, self.highest):
            row[:len(values)] = values

    def maxima(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest score among postings low..high-1, and the document that has it; 0 where there are none."""
        size = high - low
        filled = size > 0
        level = np.frexp(np.maximum(1, size))[1] - 1
        a = self.table[level, np.where(filled, low, 0)]
        b = self.table[level, np.where(filled, high - (1 << level), 0)]
        best = np.where(self.scores[a] >= self.scores[b], a, b)
        return np.where(filled, self.scores[best], 0), self.docs[best]

    def search(self, terms: np.ndarray, best: Best) -> None:
        """Add to ``best`` all documents that rank for a query with these terms."""
        low, high = self.firsts[terms], self.firsts[terms + 1]
        terms, low, high = terms[high > low], low[high > low], high[high > low]
        if not len(terms):
            return
        most = self.maxima(low, high)[0].sum()
        if not best.may_take(np.array([most]), self.ids[:1])[0]:
            return
        # before[d]: for each term, the first posting at document d or later.
        n = len(self.ids)
        before = np.zeros((n + 1, len(terms)), np.int64)
        before[self.docs[ranges(low, high - low)] + 1, np.repeat(np.arange(len(terms)), high - low)] = 1
        before = np.cumsum(before, axis=0) + low

        start, end = np.array([0]), np.array([n])
        bound, split = np.empty(0, np.int64), np.empty(0, np.int64)
        starts, ends = np.empty(0, np.int64), np.empty(0, np.int64)
        while True:
            scores, docs = self.maxima(before[start], before[end])
            at = scores.argmax(axis=1)
            starts, ends = np.append(starts, start), np.append(ends, end)
            bound = np.append(bound, scores.sum(axis=1))
            split = np.append(split, docs[np.arange(len(at)), at])
            open_ = best.may_take(bound, self.ids[np.minimum(starts, n - 1)])
            starts, ends, bound, split = starts[open_], ends[open_], bound[open_], split[open_]
            if not len(bound):
                return
            order = np.argsort(-bound, kind="stable")
            take, rest = order[:AT_ONCE], order[AT_ONCE:]
            middle = split[take]
            posting, following = before[middle], before[middle + 1]
            exact = np.where(following > posting, self.scores[np.minimum(posting, len(self.scores) - 1)], 0)
            best.add(exact.sum(axis=1), self.ids[middle])
            start, end = np.append(starts[take], middle + 1), np.append(middle, ends[take])
            start, end = start[start < end], end[start < end]
            starts, ends, bound, split = starts[rest], ends[rest], bound[rest], split[rest]


def _count(batches: Iterator[pa.RecordBatch], queries: Queries):
    """How many texts hold each term; the last two counts are of texts with terms and of all terms."""
    counts = np.zeros(len(queries.vocabulary) + 2, np.int64)
    for batch in batch_slices(batches):
        terms, _, _, lengths = queries.postings(batch["text"])
        counts[:-2] += np.bincount(terms, minlength=len(counts) - 2)
        counts[-2:] += (lengths > 0).sum(), lengths.sum()
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())],
                                     names=["term", "n"])


def _rank(batches: Iterator[pa.RecordBatch], queries: Queries, corpus: Corpus, k: int):
    """The best documents of one task for each query."""
    found = [Best(k) for _ in queries.terms]
    for batch in batch_slices(batches, limit=BLOCK_BYTES):
        ids = batch["doc_id"].cast(pa.int64()).fill_null(_LAST).to_numpy()
        order = np.argsort(ids, kind="stable")
        block = Block(queries, corpus, ids[order], batch["text"].take(pa.array(order)))
        for terms, best in zip(queries.terms, found):
            block.search(terms, best)
    sizes = [len(best.ids) for best in found]
    ids = np.concatenate([np.empty(0, np.int64), *(best.ids for best in found)])
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.arange(len(found)), sizes), pa.int64()), pa.array(ids, mask=ids == _LAST),
         pa.array(np.concatenate([np.empty(0, np.int64), *(best.scores for best in found)]))],
        names=["query", "doc_id", "score"])


def _query_blocks(items: DataFrame) -> Iterator[tuple[list, list]]:
    """Ids and texts of the queries, a bounded amount of text at a time."""
    ids, texts, size = [], [], 0
    for item, text in items.select("item_id", "text").toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text or "") + 64
        if size > QUERY_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: item_id, rank, doc_id, score.

    ``docs`` has doc_id (an integer) and text, ``items`` item_id and text. A term is a run
    of ASCII letters, digits and non-ASCII characters; letters A-Z count as lower case. A
    shared term adds its weight, floor(1000 ln((2N + 2) / (2 df + 1))), times a share that
    grows with its occurrences and falls with the length of the document. Only scores above
    0 rank, equal ones by ascending doc_id, null last. Null and empty texts have no terms:
    such documents never rank, such queries get no rows. Repeated rows of either table each
    count. Queries are answered in blocks of bounded size, each against all documents.
    """
    spark = docs.sparkSession
    docs = text_rows(docs, "doc_id", "text")
    item_type, doc_type = (dict(t.dtypes)[c] for t, c in ((items, "item_id"), (docs, "doc_id")))
    answers = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id {doc_type}, score bigint")
    for ids, texts in _query_blocks(items):
        queries = Queries.of(pa.array(texts, pa.large_string()))
        shared = spark.sparkContext.broadcast(queries)
        counts = np.zeros(len(queries.vocabulary) + 2, np.int64)
        rows = docs.mapInArrow(lambda b: _count(b, shared.value), "term bigint, n bigint")
        for term, n in rows.groupBy("term").agg(F.sum("n")).collect():  # a number for each query term
            counts[term] = n
        documents, terms = map(int, counts[-2:])
        corpus = Corpus(documents, terms, np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in counts[:-2]], np.int64))
        known = spark.sparkContext.broadcast((queries, corpus))
        found = docs.mapInArrow(lambda b: _rank(b, *known.value, k), "query bigint, doc_id bigint, score bigint")
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        # First among some tasks' documents, then among what is left of all.
        found = found.withColumn("part", F.spark_partition_id() % 64)
        for group in (["query", "part"], ["query"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))) \
                .where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, item) for i, item in enumerate(ids)], f"query bigint, item_id {item_type}")
        answers = answers.union(stored(found.join(names, "query").select(
            "item_id", "rank", F.col("doc_id").cast(doc_type), "score")))
    return answers
