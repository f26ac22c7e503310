"""Whole texts as byte arrays: slicing Arrow batches, finding words, hashing spans.

Everything here works on one Arrow batch inside a task. Texts are read as UTF-8
bytes laid end to end, so numpy can treat thousands of documents at once.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

T = TypeVar("T")
SLICE_BYTES = 2_000_000  # texts handled at once; a longer single text stands alone
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_KEPT: dict[Hashable, object] = {}


def kept(key: Hashable, make: Callable[[], T]) -> T:
    """What ``make`` gives, kept for later tasks of the same Python worker.

    Only the latest one is kept. Workers outlive a job, so without this they would hold
    what one step needed while the next ones run.
    """
    if key not in _KEPT:
        _KEPT.clear()
        pa.default_memory_pool().release_unused()
        _KEPT[key] = make()
    return _KEPT[key]


def batch_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                 limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts end to end, and the offsets between them (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that any of their bits can be used on its own."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the multiplier and of its inverse."""
    def computed(size: int) -> tuple[np.ndarray, np.ndarray]:
        values = np.array([[_MULTIPLIER], [_INVERSE]], np.uint64).repeat(size, axis=1)
        values[:, 0] = 1
        up, down = np.multiply.accumulate(values, axis=1)
        return up, down

    if n > SLICE_BYTES + 1:  # for one long text, not worth keeping
        return computed(n)
    up, down = kept("powers", lambda: computed(SLICE_BYTES + 1))
    return up[:n], down[:n]


class SpanHasher:
    """Hashes of any byte spans of ``data``, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        powers, self.unshift = _powers(len(self.sums))
        np.cumsum(_BYTE_VALUES[data] * powers[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.unshift[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words, and the number of words before each text.

    ``classes`` maps a byte to its class; 0 separates words, and a word is a
    longest run of bytes of one class. Words never cross texts.
    """
    kinds = classes[data]
    change = np.ones(len(data) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    keep = kinds[starts] != 0
    starts, ends = starts[keep], ends[keep]
    return starts, ends, np.searchsorted(starts, offsets)


def byte_classes(*groups: bytes, rest: int = 0) -> np.ndarray:
    """A byte-to-class table: the n-th group has class n, all other bytes ``rest``."""
    table = np.full(256, rest, np.uint8)
    for n, group in enumerate(groups, 1):
        table[list(group)] = n
    return table


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z
WHITE_SPACE = b" \t\n\v\f\r"
NOT_WHITE_SPACE = byte_classes(bytes(set(range(256)) - set(WHITE_SPACE)))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that begin at each word; the last n - 1 have none."""
    size = max(0, len(words) - n + 1)
    total = np.full(size, n, np.uint64)
    for i in range(n):
        total = total * np.uint64(_MULTIPLIER) + words[i:i + size]
    return mix(total)


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the least hash of some window of ``width`` positions.

    A position is one of them where taking the minimum and then the maximum over
    windows leaves its hash as it was. Equal hashes are all kept.
    """
    if len(hashes) < width:
        return np.flatnonzero(hashes == hashes.min()) if len(hashes) else np.empty(0, np.int64)
    least = sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, hashes.dtype)
    opened = sliding(np.concatenate([edge, least, edge]), width, np.maximum)
    return np.flatnonzero(opened == hashes)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def may_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set behind a filter of 64-bit words."""
    spot = hashes & np.uint64(64 * len(bits) - 1)
    word = bits[(spot >> np.uint64(6)).astype(np.int64)]
    return ((word >> (spot & np.uint64(63))) & np.uint64(1)).astype(bool)


def overlaps(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> np.ndarray:
    """Whether each (start, end) shares a place with any of ``taken``."""
    if not spans or not taken:
        return np.zeros(len(spans), bool)
    starts, ends = np.array(spans).T
    first, last = np.array(sorted(taken)).T
    reach = np.concatenate([[-1], np.maximum.accumulate(last)])
    return reach[np.searchsorted(first, ends)] > starts
