"""Identify the language of texts with a small convolutional network over bytes.

Filters of one, two and three bytes slide over fixed-length windows of a text; the
strongest response of each filter in a window feeds a softmax over the languages.
Bytes fall into a few classes, so all responses at one place depend on three classes
only and are read from a table. The network is fitted in numpy on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.buffers import LOWER, batch_slices, kept, ranges, text_bytes
from talentgrid.llm.samples import labelled_sample
from talentgrid.llm.tables import text_rows

WINDOW = 256
CLASSES = 40
FILTERS = {1: 8, 2: 12, 3: 12}  # number of filters by width in bytes
SAMPLE_PER_LANGUAGE = 800
UNDETERMINED = "und"


def windows(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes of all windows, and the text of each; the last of a text is padded."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    padded = np.zeros(int(counts.sum()) * WINDOW, np.int32)
    firsts = (np.cumsum(counts) - counts) * WINDOW
    padded[ranges(firsts, sizes)] = classes[LOWER[data]]
    return padded.reshape(-1, WINDOW), np.repeat(np.arange(len(sizes)), counts)


@dataclass
class ByteNetwork:
    languages: list[str]
    classes: np.ndarray  # byte to class; 0 is white space and padding
    filters: np.ndarray  # place in the filter, byte class, filter
    output: np.ndarray  # filter, language
    bias: np.ndarray

    def table(self) -> np.ndarray:
        """Responses of all filters to every three classes in a row."""
        a, b, c = self.filters
        total = a[:, None, None] + b[None, :, None] + c[None, None, :]
        return np.maximum(total, 0).reshape(CLASSES ** 3, -1).astype(np.float32)

    def responses(self, table: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Responses at every place of every window."""
        places = (seen[:, :-2] * CLASSES + seen[:, 1:-1]) * CLASSES + seen[:, 2:]
        return table[places]

    def probabilities(self, strongest: np.ndarray) -> np.ndarray:
        scores = strongest @ self.output + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def fit_network(texts: pa.Array, labels: list[str], rounds: int = 5, batch: int = 128,
                windows_per_text: int = 4, seed: int = 0) -> ByteNetwork:
    """Fit by gradient steps (Adam) on random windows of the labelled texts."""
    rng = np.random.default_rng(seed)
    data, offsets = text_bytes(texts)
    frequent = np.bincount(LOWER[data], minlength=256)
    frequent[list(b" \t\n\r\v\f")] = 0
    classes = np.full(256, CLASSES - 1)
    classes[np.argsort(-frequent, kind="stable")[:CLASSES - 2]] = np.arange(1, CLASSES - 1)
    classes[list(b" \t\n\r\v\f")] = 0
    languages = sorted(set(labels))
    wanted = np.array([languages.index(x) for x in labels], int)
    seen, owners = windows(data, offsets, classes)
    order = rng.permutation(len(seen))
    _, rank = np.unique(owners[order], return_index=True)
    keep = [order[np.sort(rank)]]
    for _ in range(windows_per_text - 1):  # one more random window of every text that has one
        order = np.setdiff1d(order, keep[-1], assume_unique=True)
        order = rng.permutation(order)
        keep.append(order[np.unique(owners[order], return_index=True)[1]])
    keep = np.concatenate(keep)
    seen, wanted = seen[keep], wanted[owners[keep]]

    n_filters = sum(FILTERS.values())
    widths = np.repeat(list(FILTERS), list(FILTERS.values()))
    inside = np.arange(3)[:, None] < widths  # narrower filters ignore the later bytes
    net = ByteNetwork(languages, classes,
                      rng.normal(0, 0.3, (3, CLASSES, n_filters)) * inside[:, None, :],
                      rng.normal(0, 0.3, (n_filters, len(languages))), np.zeros(len(languages)))
    parameters = [net.filters, net.output, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step, every = 0, np.arange(n_filters)
    for _ in range(rounds):
        for part in np.array_split(rng.permutation(len(seen)), max(1, len(seen) // batch)):
            if not len(part):
                continue
            responses = net.responses(net.table(), seen[part])
            where = responses.argmax(axis=1)
            strongest = np.take_along_axis(responses, where[:, None], 1)[:, 0]
            error = net.probabilities(strongest)
            error[np.arange(len(part)), wanted[part]] -= 1
            error /= len(part)
            back = (error @ net.output.T) * (strongest > 0)
            change = np.zeros_like(net.filters)
            for place in range(3):  # only the place of the strongest response learns
                at = np.take_along_axis(seen[part], where + place, 1)
                np.add.at(change[place], (at, every), back)
            step += 1
            for p, g, (m, v) in zip(parameters, [change * inside[:, None, :], strongest.T @ error,
                                                 error.sum(axis=0)], moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def has_letter(texts: pa.Array) -> pa.BooleanArray:
    return pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)


def predict(net: ByteNetwork, texts: pa.Array, table: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Language and score of each whole text: the mean over all its windows."""
    lettered = has_letter(texts).to_numpy(False)
    if not net.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    data, offsets = text_bytes(texts)
    seen, owners = windows(data, offsets, net.classes)
    weight = np.minimum(WINDOW, np.diff(offsets)[owners] - WINDOW * (
        np.arange(len(owners)) - np.searchsorted(owners, owners)))
    total = np.zeros((len(texts), len(net.languages)))
    for start in range(0, len(seen), 256):
        part = slice(start, start + 256)
        found = net.probabilities(net.responses(table, seen[part]).max(axis=1))
        np.add.at(total, owners[part], found * weight[part, None])
    total /= np.maximum(1, total.sum(axis=1, keepdims=True))
    best = total.argmax(axis=1)
    return ([net.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)],
            np.where(lettered, total.max(axis=1), 0.0).clip(0, 1))


def fit_language_model(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork:
    """Fit on about ``per_language`` documents of each non-null ``lang`` of ``docs``."""
    sample = labelled_sample(docs, docs, "lang", per_language)
    return fit_network(sample["text"].combine_chunks(), sample["label"].to_pylist())


def identify_language(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every whole text.

    A null text or one without a letter gets ``und`` and score 0. Each row has its own
    result, also where doc_ids repeat or are null. Only the text is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]):
        table = kept(shared.value.filters.tobytes(), shared.value.table)
        for batch in batch_slices(batches):
            languages, scores = predict(shared.value, batch["text"], table)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return text_rows(docs, "doc_id", "text").mapInArrow(
        score, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")


def keep_identified(docs: DataFrame, net: ByteNetwork, languages: Collection[str] | None = None) -> DataFrame:
    """The rows of ``docs`` whose text is in one of ``languages``, by default in any.

    A null ``lang`` becomes the predicted one; given ones stay. Null texts and texts without
    a letter are in no language and go. A network that has learned no language, as from a
    corpus without any ``lang``, cannot name one: then every text with a letter stays as it is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def keep(batches: Iterator[pa.RecordBatch]):
        table = kept(shared.value.filters.tobytes(), shared.value.table)
        for batch in batch_slices(batches):
            if not shared.value.languages:
                yield batch.filter(has_letter(batch["text"]))
                continue
            found = pa.array(predict(shared.value, batch["text"], table)[0], pa.string())
            place = batch.schema.get_field_index("lang")
            wanted = pc.not_equal(found, UNDETERMINED) if languages is None else pc.is_in(
                found, pa.array(sorted(languages), pa.string()))
            known = pc.coalesce(batch["lang"], found.cast(batch["lang"].type))
            yield batch.set_column(place, batch.schema.field(place), known).filter(wanted)

    return text_rows(docs, *docs.columns).mapInArrow(keep, docs.schema)
