"""Fingerprint texts by winnowing, to see how much two texts have in common.

Every run of ``gram`` bytes has a hash. Of each ``window`` neighbouring hashes the least
is chosen, the rightmost one where several are equal, so any passage of
``gram + window - 1`` bytes that two texts share gives both of them a common hash. The
places of the chosen hashes are kept, which tells where such a passage lies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.buffers import SpanHasher, batch_slices, ranges, sliding, text_bytes
from talentgrid.llm.tables import text_rows

GRAM = 20
WINDOW = 41
FINGERPRINT = "struct<hashes: array<bigint>, positions: array<int>>"
_PLACE = np.uint64(0xFFFFFFFF)


def winnow_texts(texts: pa.Array, gram: int = GRAM, window: int = WINDOW) -> pa.StructArray:
    """Chosen hashes of each text and the bytes they begin at, in text order.

    A text with fewer than ``window`` hashes is one window; one shorter than ``gram`` has
    the hash of its whole. Null and empty texts have none.
    """
    data, offsets = text_bytes(texts)
    hasher = SpanHasher(data)
    at = np.arange(max(0, len(data) - gram + 1))
    hashes = hasher(at, at + gram)
    # The smaller number has the smaller hash or, with equal hashes, the later place.
    order = (hashes & ~_PLACE) | (_PLACE - at.astype(np.uint64))
    firsts, sizes = offsets[:-1], np.diff(offsets)
    grams = np.maximum(0, sizes - gram + 1)
    whole = grams >= window
    least = sliding(order, window, np.minimum)[ranges(firsts[whole], grams[whole] - window + 1)]
    few = (grams > 0) & ~whole
    if few.any():
        edges = np.stack([firsts[few], firsts[few] + grams[few]], axis=1).reshape(-1)
        least = np.append(least, np.minimum.reduceat(np.append(order, _PLACE), edges)[::2])
    chosen = np.unique((_PLACE - (least & _PLACE)).astype(np.int64))
    tiny = firsts[(sizes > 0) & (grams == 0)]
    places = np.append(chosen, tiny)
    values = np.append(hashes[chosen], hasher(tiny, tiny + sizes[(sizes > 0) & (grams == 0)]))
    sort = np.argsort(places, kind="stable")
    places, values = places[sort], values[sort]
    cuts = np.searchsorted(places, offsets)
    lists = pa.array(cuts, pa.int32())
    inside = places - np.repeat(firsts, np.diff(cuts))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(lists, pa.array(values.view(np.int64))),
         pa.ListArray.from_arrays(lists, pa.array(inside, pa.int32()))], names=["hashes", "positions"])


def fingerprint_texts(docs: DataFrame, columns: Sequence[str] = ("text",), gram: int = GRAM,
                      window: int = WINDOW) -> DataFrame:
    """``docs`` with the texts in ``columns`` replaced by their fingerprints.

    A fingerprint has ``hashes`` and, in the same order, the byte ``positions`` they begin
    at. Equal texts have equal fingerprints; null and empty ones have no hashes. All other
    columns and repeated rows stay as they are.
    """
    schema = ", ".join(f"`{name}` {FINGERPRINT if name in columns else kind}" for name, kind in docs.dtypes)

    names = docs.columns

    def fingerprints(batch: pa.RecordBatch, column: str) -> pa.Array:
        return pa.concat_arrays([winnow_texts(part[column], gram, window)
                                 for part in batch_slices(iter([batch]), column)])

    def replace(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [fingerprints(batch, c) if c in columns else batch[c] for c in names], names=names)

    return text_rows(docs, *names).mapInArrow(replace, schema)


def likeness(one: str, other: str) -> Column:
    """Share of hashes that two fingerprint columns have in common: 0 to 1, and 1 if both have none."""
    a, b = F.col(one)["hashes"], F.col(other)["hashes"]
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))), F.lit(1.0))


def written(fingerprint: str) -> Column:
    """A fingerprint column as text: eight hexadecimal digits of each hash, in text order."""
    return F.array_join(F.transform(F.col(fingerprint)["hashes"], lambda h: F.lpad(
        F.lower(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")
