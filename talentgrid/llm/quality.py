"""Score the quality of texts by logistic regression over hashed word n-grams.

Features are single words and pairs of words in a row, hashed into a fixed number of
weights. Marks such as ``###`` or ``!!`` are words of their own, and a word that
follows itself gives one common feature whichever word it is. Weights are learned by
follow-the-regularised-leader updates, which keep most of them at zero; a text's
score is the sparse dot product of its features with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from talentgrid.llm.buffers import SpanHasher, batch_slices, byte_classes, gram_hashes, text_bytes, word_spans
from talentgrid.llm.samples import labelled_sample
from talentgrid.llm.tables import text_rows

WEIGHTS = 1 << 18
SAMPLE_PER_LABEL = 6000
_LETTERS = bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_MARKS = bytes(sorted(set(range(33, 127)) - set(_LETTERS)))
WORDS_AND_MARKS = byte_classes(_LETTERS, _MARKS)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts end to end, and the offsets between them.

    A text of n words has 2n features: each word, and each word with the one before it
    (the first word with the text's beginning).
    """
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets, WORDS_AND_MARKS)
    words = SpanHasher(data)(starts, ends)
    pairs = np.empty(len(words), np.uint64)
    pairs[1:] = gram_hashes(words, 2)
    pairs[1:][words[1:] == words[:-1]] = 1
    pairs[firsts[:-1][np.diff(firsts) > 0]] = 2
    both = np.stack([words >> np.uint64(40), pairs], axis=1).reshape(-1)
    return (both & np.uint64(WEIGHTS - 1)).astype(np.int64), 2 * firsts


def _counted_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of each text: its distinct features and the bias, and their scaled counts."""
    for batch in batch_slices(iter([pa.record_batch([texts], names=["text"])])):
        found, offsets = features(batch["text"])
        for a, b in zip(offsets, offsets[1:]):
            at, n = np.unique(found[a:b], return_counts=True)
            yield (np.append(at, WEIGHTS).astype(np.int32),
                   np.append(n / np.sqrt(max(1, b - a)), 1.0).astype(np.float32))


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        found, offsets = features(texts)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[found])])
        total = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.sqrt(np.maximum(1, np.diff(offsets)))
        return 1 / (1 + np.exp(-(total + self.bias).clip(-30, 30)))


def fit_quality(texts: pa.Array, labels: np.ndarray, rounds: int = 4, rate: float = 0.3,
                l1: float = 0.5, l2: float = 1.0, seed: int = 0) -> QualityModel:
    """Learn from labelled texts (1 good, 0 bad), one text after another.

    ``rate`` scales the steps, ``l1`` is the strength a weight needs to leave zero and
    ``l2`` pulls weights back to it.
    """
    rows = list(_counted_features(texts))
    lead, squares = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def weight(at: np.ndarray) -> np.ndarray:
        pull = np.where(at == WEIGHTS, 0, l1)  # the bias is not held at zero
        shrunk = np.sign(lead[at]) * np.maximum(0, np.abs(lead[at]) - pull)
        return -shrunk / ((1 + np.sqrt(squares[at])) / rate + l2)

    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        for row in rng.permutation(len(rows)):
            at, x = rows[row]
            w = weight(at)
            error = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[row]
            gradient = error * x
            grown = np.sqrt(squares[at] + gradient ** 2) - np.sqrt(squares[at])
            lead[at] += gradient - grown / rate * w
            squares[at] += gradient ** 2
    weights = weight(np.arange(WEIGHTS + 1))
    return QualityModel(weights[:-1], float(weights[-1]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL
                      ) -> QualityModel:
    """Fit on about ``per_label`` documents with quality 0 and as many with quality 1."""
    sample = labelled_sample(docs, labels, "quality", per_label)
    return fit_quality(sample["text"].combine_chunks(), sample["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every whole text.

    Null and empty texts have no features and get the score of the bias alone. Each row
    has its own result, also where doc_ids repeat or are null. Only the text is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]):
        for batch in batch_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(shared.value.score(batch["text"]), pa.float64())],
                names=["doc_id", "score"])

    return text_rows(docs, "doc_id", "text").mapInArrow(
        score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
