"""Find credentials in texts by fixed patterns and by how random a string looks.

Two Markov models of characters are learned from labelled strings: values that the
patterns matched, and ordinary identifiers. A long token with letters and digits that
no pattern covers counts as a secret when the model of random strings explains it much
better than the model of identifiers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.buffers import batch_slices, overlaps
from talentgrid.llm.tables import discard, stored, text_rows

KEYWORDS = "password|passwd|secret|token|api_?key"
PATTERNS = {  # kind: pattern, group whose length counts, least length
    "assign": (re.compile(rf"(?i:({KEYWORDS}))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
# Cheap tests that every text with a match passes.
_HINTS = {"assign": f"(?i)(?:{KEYWORDS})", "access": "AKIA", "hex": "[0-9a-f]{16}"}
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WORD = re.compile(r"[A-Za-z0-9_]{3,}")
SAMPLE_DOCUMENTS = 4000
KINDS = [*PATTERNS, "random"]
SPANS = "array<struct<start: int, end: int, kind: string, found_by: string>>"
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()),
                                   ("found_by", pa.string())]))


def pattern_spans(kind: str, text: str) -> list[tuple[int, int]]:
    """Leftmost matches of one pattern that do not overlap and are long enough."""
    pattern, group, least = PATTERNS[kind]
    return [m.span() for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


@dataclass
class RandomnessModel:
    """Log-likelihood ratio (random against ordinary) of each pair of ASCII characters."""

    ratio: np.ndarray
    threshold: float = 0.5  # per character

    def is_random(self, token: str) -> bool:
        codes = np.frombuffer(token.encode(), np.uint8)
        return float(self.ratio[codes[:-1], codes[1:]].mean()) > self.threshold


def fit_randomness(random: list[str], ordinary: list[str]) -> RandomnessModel:
    """First-order Markov models of both kinds of strings, smoothed over characters."""
    def chances(strings: list[str], prior: float) -> np.ndarray:
        pairs = np.zeros((128, 128))
        allowed = [c for c in range(128) if re.match(r"[A-Za-z0-9+/_=-]", chr(c))]
        pairs[np.ix_(allowed, allowed)] = prior
        for string in strings:
            codes = np.frombuffer(string.encode("ascii", "ignore"), np.uint8)
            np.add.at(pairs, (codes[:-1], codes[1:]), 1)
        return np.log((pairs + 1e-6) / (pairs + 1e-6).sum(axis=1, keepdims=True))
    return RandomnessModel(chances(random, 1.0) - chances(ordinary, 0.1))


def _examples(batches: Iterator[pa.RecordBatch]):
    """Of each text with a match: what the patterns matched, and its other words."""
    for batch in batch_slices(batches):
        hints = [pc.fill_null(pc.match_substring_regex(batch["text"], h), False).to_numpy(False) for h in _HINTS.values()]
        rows, random, ordinary = [], [], []
        for row in np.flatnonzero(np.any(hints, axis=0)):
            text = batch["text"][row].as_py()
            found = {m[m.lastindex or 0] for pattern, *_ in PATTERNS.values() for m in pattern.finditer(text)}
            values = {v for v in found if len(v) >= 16}
            if values:
                parts = {word for value in values for word in WORD.findall(value)}
                rows.append(row)
                random.append(sorted(values))
                ordinary.append(sorted({*WORD.findall(text)} - parts))
        kind = pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays([batch["draw"].take(pa.array(rows, pa.int64())), pa.array(random, kind),
                                          pa.array(ordinary, kind)], names=["draw", "random", "ordinary"])


def fit_randomness_model(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> RandomnessModel:
    """Learn from about ``sample`` documents that hold a match, or from all if there are fewer.

    The values that patterns match are the random strings; all other words of ASCII
    letters, digits and underscores in the same texts are the ordinary ones. Documents are
    drawn among those with a match, so rare secrets are found as well.
    """
    drawn = docs.select(F.xxhash64(F.lit("sample"), "doc_id", "text").alias("draw"), "text")
    examples = stored(text_rows(drawn, "draw", "text").mapInArrow(
        _examples, "draw bigint, random array<string>, ordinary array<string>"))
    share = int(1_000_000 * min(1.0, sample / max(1, examples.count())))
    found = examples.where(F.pmod("draw", F.lit(1_000_000)) < share).limit(2 * sample).collect()
    discard(examples)
    return fit_randomness([v for row in found for v in row["random"]], [w for row in found for w in row["ordinary"]])


def _spans(text: str, kinds: list[str], tokens: bool, model: RandomnessModel) -> list[dict]:
    found = [(start, end, kind, "pattern") for kind in kinds for start, end in pattern_spans(kind, text)]
    if tokens:
        random = [m.span() for m in TOKEN.finditer(text) if re.search("[0-9]", m[0])
                  and re.search("[A-Za-z]", m[0]) and model.is_random(m[0])]
        taken = overlaps(random, [(a, b) for a, b, *_ in found])
        found += [(*span, "random", "model") for span, known in zip(random, taken) if not known]
    found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return [dict(zip(("start", "end", "kind", "found_by"), s)) for s in found]


def _scan(texts: pa.Array, model: RandomnessModel) -> list[list[dict]]:
    """Secret spans of each text; only texts that pass a cheap test are looked at closely."""
    flags = {k: pc.fill_null(pc.match_substring_regex(texts, h), False).to_numpy(False)
             for k, h in _HINTS.items()}
    digits = pc.fill_null(pc.match_substring_regex(texts, "[0-9]"), False).to_numpy(False)
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(np.any([digits, *flags.values()], axis=0)):
        spans[row] = _spans(texts[row].as_py(), [k for k in flags if flags[k][row]], bool(digits[row]), model)
    return spans


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """doc_id and all secret spans of every whole text, by start and then kind.

    Spans count characters, end exclusive. ``found_by`` tells pattern matches from those
    that the model adds; the latter never overlap a pattern match. Null and empty texts
    have none. Each row has its own result, also where doc_ids repeat or are null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]):
        for batch in batch_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(_scan(batch["text"], shared.value), _ARROW_SPANS)],
                names=["doc_id", "spans"])

    return text_rows(docs, "doc_id", "text").mapInArrow(
        scan, f"doc_id {dict(docs.dtypes)['doc_id']}, spans {SPANS}")


def mask_secrets(docs: DataFrame, model: RandomnessModel, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret span of its texts replaced by ``mask``.

    Spans that overlap or touch give one mask. All other text, rows and columns stay as
    they are; null and empty texts stay null and empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def masked(text: str, spans: list[dict]) -> str:
        parts, end = [], 0
        for span in spans:
            if span["start"] > end or not parts:
                parts += [text[end:span["start"]], mask]
            end = max(end, span["end"])
        return "".join([*parts, text[end:]])

    def replace(batches: Iterator[pa.RecordBatch]):
        for batch in batch_slices(batches):
            texts, place = batch["text"], batch.schema.get_field_index("text")
            spans = _scan(texts, shared.value)
            if any(spans):
                texts = pa.array([masked(t.as_py(), s) if s else t.as_py() for t, s in zip(texts, spans)],
                                 texts.type)
            yield batch.set_column(place, batch.schema.field(place), texts)

    return text_rows(docs, *docs.columns).mapInArrow(replace, docs.schema)
