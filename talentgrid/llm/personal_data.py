"""Find personal data with patterns and a skip-chain conditional random field.

Nodes of the field are the number-like and address-like tokens of a document. Each has
a label: none or a kind of personal data. Potentials join a token's own features,
neighbouring tokens, and distant tokens that repeat or resemble each other, so that a
number recognised in one place lends its label to its other mentions. Marginals come
from loopy message passing. Weights are learned from the spans that the patterns find.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.buffers import batch_slices, overlaps
from talentgrid.llm.tables import text_rows

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["none", *KINDS]
SPANS = "array<struct<kind: string, start: int, end: int, found_by: string>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("found_by", pa.string())]))
SAMPLE_DOCUMENTS = 4000
FEATURES = 512
SETTLED = 1e-3  # largest change of a message after which passing ends
MOST_ROUNDS = 500  # for fields whose messages never settle
SURE = 0.9  # least marginal of a span that the field adds

# Each pattern takes a whole run at once, with what must follow as an option: the
# matches are those of the plain pattern, in time that is linear in the text.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NODE = re.compile(r"(?<!\S)[^\s@]*+@\S*+|[+(]?[0-9](?:[\x20().-]{0,3}[0-9])*+")


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The check-sum rule of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of all patterns, by kind and then start."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if m[1] and all(
        len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text)
              if len(m[0]) >= 13 and 13 <= len(_digits(m[0])) <= 19 and passes_luhn(_digits(m[0]))]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


@dataclass
class Nodes:
    """Tokens of one document: their places, features and edges."""

    spans: list[tuple[int, int]]
    features: list[list[int]]
    chain: list[tuple[int, int]]
    skip: list[tuple[int, int]]


def read_nodes(text: str) -> Nodes:
    """Tokens that may be personal data, and which of them share potentials.

    A mention is linked with the first and the latest one of its value and of similar
    values (the last seven digits, or the name before ``@``), so edges grow with the tokens,
    not their pairs, and no mention is far from another.
    """
    spans, features, skip, last, first = [], [], [], {}, {}
    for i, m in enumerate(_NODE.finditer(text)):
        token, digits = m[0], _digits(m[0])
        shape = re.sub(r"[0-9]+", lambda d: str(min(9, len(d[0]))), token[:40])
        before = re.findall(r"[^\W\d_]+", text[max(0, m.start() - 24):m.start()])
        names = ["bias", f"n{min(20, len(digits))}", f"s{re.sub('[^0-9@.+() -]+', 'x', shape)}",
                 f"w{before[-1].lower() if before else ''}", f"@{'@' in token}", f"+{token[0] == '+'}"]
        features.append([zlib.crc32(n.encode()) % FEATURES for n in names])
        spans.append(m.span())
        keys = {token, token.split("@")[0].lower()} if "@" in token else {digits, digits[-7:]}
        linked = {known[k] for known in (first, last) for k in keys if len(k) >= 6 and k in known}
        skip += [(j, i) for j in sorted(linked)]
        last.update(dict.fromkeys(keys, i))
        for key in keys:
            first.setdefault(key, i)
    return Nodes(spans, features, [(i, i + 1) for i in range(len(spans) - 1)], skip)


@dataclass
class SkipChainField:
    own: np.ndarray  # feature, label
    chain: np.ndarray  # label, next label
    skip: np.ndarray  # label, label of a similar token

    def marginals(self, nodes: Nodes) -> np.ndarray:
        """Chance of each label for each token, by loopy message passing."""
        own = self.own[np.array(nodes.features)].sum(axis=1)
        edges = np.array([*nodes.chain, *nodes.skip], int).reshape(-1, 2)
        n = len(edges)
        forth = np.concatenate([np.broadcast_to(self.chain, (len(nodes.chain), *self.chain.shape)),
                                np.broadcast_to(self.skip, (len(nodes.skip), *self.skip.shape))])
        potentials = np.concatenate([forth, forth.transpose(0, 2, 1)])
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        back = np.concatenate([np.arange(n, 2 * n), np.arange(n)])
        messages = np.zeros((2 * n, len(LABELS)))
        belief = own
        for _ in range(MOST_ROUNDS if n else 0):
            sent = (belief[source] - messages[back])[:, :, None] + potentials
            top = sent.max(axis=1, keepdims=True)
            new = np.log(np.exp(sent - top).sum(axis=1)) + top[:, 0]
            change = 0.5 * (new - new.max(axis=1, keepdims=True) - messages)
            messages += change
            belief = own.copy()
            np.add.at(belief, target, messages)
            if np.abs(change).max() < SETTLED:
                break
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)


def _labels(nodes: Nodes, found: list[tuple[str, int, int]]) -> list[int]:
    """The kind of the pattern match that covers most of each token."""
    labels, near, coming = [], [], sorted(found, key=lambda f: -f[1])
    for start, end in nodes.spans:
        while coming and coming[-1][1] < end:
            near.append(coming.pop())
        near = [f for f in near if f[2] > start]
        best = max(((min(end, b) - max(start, a), k) for k, a, b in near), default=(0, ""))
        labels.append(LABELS.index(best[1]) if 2 * best[0] > end - start else 0)
    return labels


def _bare(number: str) -> str:
    """A number as it is repeated, without the country code that tells what it is."""
    short = re.sub(r"^\+[0-9]+[^0-9]+", "", number)
    return short if len(_digits(short)) >= 7 else number.lstrip("+")


def with_repeats(text: str) -> tuple[str, list[tuple[str, int, int]]]:
    """A text to learn from, and its labelled spans.

    To what the patterns find, a later bare mention of each recognised number is added,
    which has the same kind, and a number of the same form that is mentioned nowhere else,
    which has none. This teaches the field what a repeated mention is worth.
    """
    found = pattern_spans(text)
    for kind, start, end in list(found):
        if kind in ("card", "phone"):
            number = _bare(text[start:end])
            other = re.sub("[0-9]", lambda d: str((int(d[0]) * 7 + 3) % 10), number)
            text += " \n " + other + " \n "
            found.append((kind, len(text), len(text) + len(number)))
            text += number
    return text, found


def fit_field(texts: list[str], steps: int = 600, rate: float = 0.3, pull: float = 1e-3
              ) -> SkipChainField:
    """Learn all potentials by pseudo-likelihood: each label given those around it."""
    features, labels, pairs = [], [], defaultdict(list)
    for text in texts:
        text, found = with_repeats(text)
        nodes, first = read_nodes(text), len(labels)
        features += nodes.features
        own = _labels(nodes, found)
        for a, b in nodes.skip:  # a repeat that no pattern finds is what its first mention is
            own[b] = own[b] or own[a]
        labels += own
        for kind in ("chain", "skip"):
            pairs[kind] += [(first + a, first + b) for a, b in getattr(nodes, kind)]
    size = len(LABELS)
    field = SkipChainField(np.zeros((FEATURES, size)), np.zeros((size, size)), np.zeros((size, size)))
    if not labels:
        return field
    features, labels = np.array(features), np.array(labels)
    edges = {k: np.array(v, int).reshape(-1, 2) for k, v in pairs.items()}
    truth = np.eye(size)[labels]
    squares = [np.full_like(p, 1e-6) for p in (field.own, field.chain, field.skip)]
    for _ in range(steps):
        scores = field.own[features].sum(axis=1)
        for kind, (a, b) in ((k, e.T) for k, e in edges.items()):
            weights = getattr(field, kind)
            np.add.at(scores, a, weights[:, labels[b]].T)
            np.add.at(scores, b, weights[labels[a]])
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - truth) / len(labels)
        own = np.zeros_like(field.own)
        np.add.at(own, features, error[:, None, :])
        gradients = [own]
        for a, b in (edges["chain"].T, edges["skip"].T):
            gradients.append(error[a].T @ truth[b] + truth[a].T @ error[b])
        for weights, gradient, square in zip((field.own, field.chain, field.skip), gradients, squares):
            gradient = gradient + pull * weights / len(labels)
            square += gradient ** 2
            weights -= rate * gradient / np.sqrt(square)
    field.skip = (field.skip + field.skip.T) / 2
    return field


def fit_personal_data_model(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> SkipChainField:
    """Learn from the tokens of at most about ``sample`` documents with digits or ``@``."""
    share = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000))
    part = int(1_000_000 * min(1.0, sample / max(1, docs.count())))
    rows = (docs.where((share < part) & F.col("text").rlike("[0-9@]")).select("text")
            .limit(2 * sample).toLocalIterator())
    return fit_field([text for (text,) in rows])


def _spans(text: str, field: SkipChainField) -> list[dict]:
    found = [(*span, "pattern") for span in pattern_spans(text)]
    nodes = read_nodes(text)
    if nodes.spans:
        chance = field.marginals(nodes)
        free = ~overlaps(nodes.spans, [(a, b) for _, a, b, _ in found])
        for (start, end), label, sure, add in zip(nodes.spans, chance.argmax(axis=1), chance.max(axis=1), free):
            if label and sure >= SURE and add:
                found.append((LABELS[label], start, end, "field"))
    found.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return [dict(zip(("kind", "start", "end", "found_by"), s)) for s in found]


def find_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """doc_id and all personal-data spans of every whole text, by kind and then start.

    Spans count characters, end exclusive. ``found_by`` tells pattern matches from those
    that the field adds; the latter never overlap a pattern match. Null and empty texts
    have none. Each row has its own result, also where doc_ids repeat or are null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def scan(batches: Iterator[pa.RecordBatch]):
        for batch in batch_slices(batches):
            texts = batch["text"]
            spans: list[list[dict]] = [[] for _ in range(len(texts))]
            marked = pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False)
            for row in np.flatnonzero(marked.to_numpy(False)):
                spans[row] = _spans(texts[row].as_py(), shared.value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, _ARROW_SPANS)],
                                             names=["doc_id", "spans"])

    return text_rows(docs, "doc_id", "text").mapInArrow(
        scan, f"doc_id {dict(docs.dtypes)['doc_id']}, spans {SPANS}")
