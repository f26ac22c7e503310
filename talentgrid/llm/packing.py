"""Pack documents into training sequences of fixed length with little padding.

A document longer than a sequence fills whole sequences first. What remains is
placed by first-fit decreasing: longest first, each into the first sequence with
room. A tournament tree over the sequences' free space finds that one in
logarithmic time. Pieces are dealt at random into groups of bounded size, and each
group is packed on its own, so the work spreads over any number of tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.tables import stored, text_rows
from talentgrid.llm.tokens import encoded_slices

GROUP_PIECES = 10_000


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; no size may exceed ``capacity``.

    Leaves of the tree are bins in order, and each inner node holds the most free
    space below it. Going left whenever the left half has room finds the first fit.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[piece]), 1
        while node < leaves:
            node = 2 * node if free[2 * node] >= size else 2 * node + 1
        bins[piece], offsets[piece] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int):
    for batch, ids, offsets in encoded_slices(batches, tokenizer, end_id):
        raw = ids.astype("<u4").tobytes()
        rows, starts, lengths, sums, totals = [], [], [], [], []
        for row, (first, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
            for start in range(first, end, capacity):
                stop = min(end, start + capacity)
                rows.append(row)
                starts.append(start - first)
                lengths.append(stop - start)
                sums.append(zlib.crc32(raw[4 * start:4 * stop]))
                totals.append(end - first)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(rows, pa.int64())),
             *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))],
            names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    Texts are encoded whole with the tokenizer file, ``end_id`` after each; null and
    empty texts give that id alone. Returns one row per piece: doc_id, start (tokens of
    its document before it), length, ids_crc32, doc_tokens, sequence_id and offset in
    that sequence. Repeated rows are documents of their own. An empty table gives none.
    """
    key_type = dict(docs.dtypes)["doc_id"]
    columns = f"doc_id {key_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    pieces = stored(text_rows(docs, "doc_id", "text").mapInArrow(
        lambda batches: _pieces(batches, tokenizer, end_id, capacity), columns)
        .withColumn("deal", F.xxhash64(F.monotonically_increasing_id())))
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["deal"], kind="stable")
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        sequence = group["group"].to_numpy() * (1 << 32) + bins
        return group.drop(columns=["deal", "group"]).assign(sequence_id=sequence, offset=offsets)

    return (pieces.withColumn("group", F.pmod("deal", F.lit(groups)))
            .groupBy("group").applyInPandas(place, f"{columns}, sequence_id bigint, offset bigint"))
