"""Find every long string that occurs twice in a corpus, and cut it out.

Sorting all suffixes of a corpus would move hundreds of bytes for each byte of text.
Instead, winnowing picks anchors: every string of ``length`` bytes holds one, and equal
strings hold it at the same place. Suffixes that start at repeated anchors are sorted,
which gives an enhanced suffix array of the places that matter. A stack scan over its
common prefixes yields the tree of intervals, one for each group of suffixes with a
common prefix. Within an interval, what stands left of the anchors tells how far the
strings extend to the left and for which occurrences, so every occurrence of each
maximal repeat is found, not just neighbours in the array.

No task has to hold a very frequent anchor. Its occurrences are split by longer strings
around the anchor, of which any two that belong together share at least one, and those
with equal surroundings count as one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.buffers import SpanHasher, batch_slices, may_contain, ranges, text_bytes, winnow
from talentgrid.llm.tables import discard, filter_bits, membership_filter, stored, text_rows

GROUP_SUFFIXES = 1000  # an anchor with more occurrences is split by longer strings
SPLIT = 8
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class Anchors:
    """Anchors of the texts of one slice, and spans that repeat within themselves."""

    def __init__(self, texts: pa.Array, length: int):
        self.data, self.offsets = text_bytes(texts)
        size = max(1, length // 4)
        n = max(0, len(self.data) - size + 1)
        self.hasher = SpanHasher(self.data)
        at = np.arange(n)
        hashes = self.hasher(at, at + size)
        # A string that starts near the end of a text runs into the next one.
        inside = np.repeat(self.offsets[1:], np.diff(self.offsets))[:n] - at >= size
        hashes[~inside] = np.iinfo(np.uint64).max
        found = winnow(hashes, length - size + 1)
        self.at = found[inside[found]]
        self.hashes = hashes[self.at]
        self.rows = np.searchsorted(self.offsets, self.at, "right") - 1
        self.own = self._thin_out_cycles(size, length)

    def _thin_out_cycles(self, size: int, length: int) -> list[tuple[int, int, int]]:
        """Spans (row, start, end) of text that repeats a short string again and again.

        There the same anchor returns at every turn. All strings inside such a span occur
        one turn later too, so only anchors near its ends are needed for other texts.
        """
        if len(self.at) < 2:
            return []
        gaps = np.diff(self.at)
        turn = (np.diff(self.rows) == 0) & (self.hashes[1:] == self.hashes[:-1]) & (gaps <= size)
        starts = np.ones(len(gaps), bool)  # of runs of anchors with one gap
        starts[1:] = ~(turn[1:] & turn[:-1] & (gaps[1:] == gaps[:-1]))
        first = np.flatnonzero(starts)
        last = np.append(first[1:], len(gaps))
        keep = turn[first] & (self.at[last] + size - self.at[first] >= length + gaps[first])
        spans, drop = [], np.zeros(len(self.at), bool)
        for a, b in zip(first[keep], last[keep]):
            row = self.rows[a]
            spans.append((int(row), int(self.at[a] - self.offsets[row]), int(self.at[b] + size - self.offsets[row])))
            inner = slice(*np.searchsorted(self.at, [self.at[a] + 2 * length, self.at[b] - 2 * length]))
            drop[inner] = True
        self.at, self.hashes, self.rows = self.at[~drop], self.hashes[~drop], self.rows[~drop]
        return spans


def _scan(batches: Iterator[pa.RecordBatch], length: int):
    for batch in batch_slices(batches):
        found = Anchors(batch["text"], length)
        own: list[list[tuple[int, int]]] = [[] for _ in range(batch.num_rows)]
        for row, start, end in found.own:
            own[row].append({"start": start, "end": end})
        cuts = np.searchsorted(found.rows, np.arange(batch.num_rows + 1))
        anchors = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found.hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row_id"], batch["text_id"], batch["sha"],
             pa.array(np.diff(found.offsets), pa.int64()), anchors, pa.array(own, _SPANS)],
            names=["doc_id", "row_id", "text_id", "sha", "n_bytes", "anchors", "own"])


def _surroundings(batches: Iterator[pa.RecordBatch], length: int, rows: np.ndarray, repeated: np.ndarray,
                  frequent: np.ndarray):
    """Text on both sides of repeated anchors, ``left`` running backwards from the anchor."""
    reach = length - max(1, length // 4)
    for batch in batch_slices(batches):
        batch = batch.filter(pa.array(may_contain(rows, batch["row_id"].to_numpy().view(np.uint64))))
        if not batch.num_rows:
            continue
        found = Anchors(batch["text"], length)
        wanted = may_contain(repeated, found.hashes)
        at, hashes, owners = found.at[wanted], found.hashes[wanted], found.rows[wanted]
        low = np.maximum(found.offsets[owners], at - reach)
        high = np.minimum(found.offsets[owners + 1], at + length)
        raw, back, n = found.data.tobytes(), found.data[::-1].tobytes(), len(found.data)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), pa.array(batch["text_id"].to_numpy()[owners]),
             pa.array(at - found.offsets[owners]),
             pa.array([back[n - p:n - a] for a, p in zip(low.tolist(), at.tolist())], pa.binary()),
             pa.array([raw[p:b] for p, b in zip(at.tolist(), high.tolist())], pa.binary()),
             pa.array(may_contain(frequent, hashes))],
            names=["hash", "text_id", "at", "left", "right", "frequent"])


def _pieces(rows: DataFrame, length: int, width: int, part: int) -> DataFrame:
    """Occurrences of an anchor once for each longer string that a repeat may hold.

    A repeat of ``length`` bytes reaches ``low`` to ``low + width - 1`` bytes to the left of
    the anchor. That range is cut into parts. All repeats of one part hold the same string
    around the anchor, which becomes the new ``hash``, and no byte outside ``left`` and
    ``right``.
    """
    def start(side: str, size: Column) -> Column:
        return F.substring(side, F.lit(1), size)

    least, most = F.col("least"), F.col("most")
    return (rows.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(width - 1), F.lit(part))))
            .withColumn("least", F.col("low") + F.col("step"))
            .withColumn("most", F.least(least + part, F.col("low") + width) - 1)
            .where((F.length("left") >= least) & (F.length("right") >= length - most))
            .select(F.xxhash64("hash", least, start("left", least), start("right", length - most)).alias("hash"),
                    "text_id", "at", start("left", most).alias("left"), start("right", length - least).alias("right"),
                    least.alias("low"))
            .where(F.length("left") + F.length("right") >= length)
            .withColumns({"sides": F.xxhash64("left", "right"), "place": F.xxhash64("text_id", "at")}))


def split_frequent(rows: DataFrame, length: int, most: int) -> tuple[list[DataFrame], list[DataFrame], list[DataFrame]]:
    """Resolve anchors that are too frequent for one task.

    Occurrences with equal surroundings form a class. If it has two members, all their
    surroundings repeat. One member of each class goes on: to the interval scan if its
    string has up to ``most`` classes, else it is split again by still longer strings. The
    longest are whole repeats, which have one class each, so this ends after a few steps.
    Returns repeated spans, groups for the interval scan, and the stored tables behind both.
    """
    spans, groups, tables = [], [], []
    width = length - max(1, length // 4) + 1
    rows = rows.withColumn("low", F.lit(0))
    while width > 1 and not rows.isEmpty():
        part = -(-width // SPLIT)
        pieces = stored(_pieces(rows, length, width, part))
        classes = pieces.groupBy("hash", "sides").agg(F.count("*").alias("n"), F.min("place").alias("first"))
        sizes = classes.groupBy("hash").agg(F.count("*").alias("classes"), F.sum("n").alias("total"))
        found = stored(pieces.join(classes.join(sizes.where("total > 1").drop("total"), "hash"), ["hash", "sides"]))
        discard(pieces)
        tables.append(found)
        spans.append(found.where("n > 1").select("text_id", (F.col("at") - F.length("left")).alias("start"),
                                                 (F.col("at") + F.length("right")).alias("end")))
        others = found.where("classes > 1 and place = first")
        groups.append(others.where(F.col("classes") <= most).select("hash", "text_id", "at", "left", "right"))
        rows = others.where(F.col("classes") > most).select("hash", "text_id", "at", "left", "right", "low")
        width = part
    return spans, groups, tables


def prefix_intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """Intervals (common prefix, first, last) of a suffix array, by a stack scan.

    ``common`` has the common prefix length of each two neighbours. Every group of
    suffixes that share a longer prefix than their neighbours outside is one interval.
    """
    stack = [(0, 0)]  # common prefix, first suffix
    for i, value in enumerate([*common, 0]):
        first = i
        while stack[-1][0] > value:
            depth, first = stack.pop()
            yield depth, first, i
        if stack[-1][0] < value:
            stack.append((value, first))


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of equal width, and their lengths."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    sizes = np.diff(offsets)
    rows = np.zeros((len(column), width), np.uint8)
    rows.reshape(-1)[ranges(np.arange(len(column)) * width, sizes)] = data
    return rows, sizes


def _agree(rows: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of rows ``a`` and ``b``."""
    differ = np.ones((len(a), rows.shape[1] + 1), bool)
    np.not_equal(rows[a], rows[b], out=differ[:, :-1])
    return np.minimum(differ.argmax(axis=1), np.minimum(sizes[a], sizes[b]))


def maximal_extent(right: list[int], left: np.ndarray, rank: np.ndarray, length: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """How far repeats of at least ``length`` bytes reach on both sides of each suffix.

    ``right`` has the common prefixes of neighbours in suffix order. ``rank`` is the place
    of each suffix when ordered by what stands left of it, and ``left`` how much of that
    neighbours in this other order have in common.
    """
    before, after = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
    for depth, first, last in prefix_intervals(right):
        order = first + np.argsort(rank[first:last + 1])
        places = rank[order]
        shared = np.minimum.reduceat(left[:places[-1]], places[:-1])
        best = np.maximum(np.append(shared, 0), np.insert(shared, 0, 0))
        enough = best + depth >= length
        order, best = order[enough], best[enough]
        before[order] = np.maximum(before[order], best)
        after[order] = np.maximum(after[order], depth)
    return before, after


def _repeats(batches: Iterator[pa.RecordBatch], length: int):
    """Repeated spans around anchors; rows come in order of anchor and suffix."""
    def groups():
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            hashes = table["hash"].to_numpy()
            cut = int(np.searchsorted(hashes, hashes[-1])) if len(hashes) else 0
            held = table.slice(cut)
            if cut:
                yield table.slice(0, cut).combine_chunks()
        if held is not None and held.num_rows:
            yield held.combine_chunks()

    for table in groups():
        frame = table.select(["hash", "text_id", "at"]).to_pandas()
        once = ~frame.duplicated().to_numpy()
        table = table.filter(pa.array(once)).combine_chunks()
        hashes = table["hash"].to_numpy()
        right, right_sizes = _matrix(table["right"].chunk(0), length)
        left, left_sizes = _matrix(table["left"].chunk(0), length)
        rows = np.arange(len(hashes))
        prefix = _agree(right, right_sizes, rows[:-1], rows[1:])
        # Rows in order of anchor and left side; rank: the place of each row in it.
        by_left = np.lexsort((left.view(f"S{length}").reshape(-1), hashes)) \
            if len(rows) else rows
        shared = _agree(left, left_sizes, by_left[:-1], by_left[1:])
        rank = np.empty_like(rows)
        rank[by_left] = rows
        before, after = np.zeros_like(rows), np.zeros_like(rows)
        firsts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(rows) else rows
        sizes = np.diff(np.append(firsts, len(rows)))
        two = firsts[sizes == 2]
        enough = two[prefix[two] + shared[two] >= length]
        for side in (0, 1):
            before[enough + side], after[enough + side] = shared[enough], prefix[enough]
        for a, n in zip(firsts[sizes > 2], sizes[sizes > 2]):
            part = slice(a, a + n)
            before[part], after[part] = maximal_extent(
                prefix[a:a + n - 1].tolist(), shared[a:a + n - 1], rank[part] - a, length)
        hit = after > 0
        at = table["at"].to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(table["text_id"].to_numpy()[hit]), pa.array((at - before)[hit]), pa.array((at + after)[hit])],
            names=["text_id", "start", "end"])


def _cut(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        removed, counts, digests = [], [], []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
            raw, kept, end, n, cut = text.as_py().encode(), [], 0, 0, 0
            for start, stop in sorted((s["start"], s["end"]) for s in spans):
                if start > end or not n:
                    kept.append(raw[end:start])
                    n += 1
                    end = start
                cut += max(0, stop - end)
                end = max(end, stop)
            digests.append(hashlib.sha256(b"".join([*kept, raw[end:]])).hexdigest())
            removed.append(cut)
            counts.append(n)
        yield pa.RecordBatch.from_arrays(
            [batch["text_id"], pa.array(removed, pa.int64()), pa.array(counts, pa.int64()), pa.array(digests)],
            names=["text_id", "n_removed", "n_spans", "kept_sha256"])


def _only(batches: Iterator[pa.RecordBatch], texts: np.ndarray):
    for batch in batches:
        yield batch.filter(pa.array(may_contain(texts, batch["text_id"].to_numpy().view(np.uint64))))


def cut_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """What is left of each document without strings that occur twice in the corpus.

    Texts are compared as UTF-8 bytes. A byte goes when it lies in a string of ``length``
    bytes that also starts anywhere else, in the same document or another; strings never
    cross documents. Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes)
    and kept_sha256 of the bytes that stay. Null and empty texts have no bytes. Repeated
    rows are copies of each other, so texts of ``length`` bytes or more vanish from both.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = text_rows(docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row_id"),
                                  F.xxhash64(text).alias("text_id"), F.sha2(text, 256).alias("sha")),
                      "doc_id", "row_id", "text_id", "sha", "text")
    scanned = stored(texts.mapInArrow(
        lambda b: _scan(b, length),
        f"doc_id {dict(docs.dtypes)['doc_id']}, row_id bigint, text_id bigint, sha string, n_bytes bigint, "
        "anchors array<bigint>, own array<struct<start: bigint, end: bigint>>"))
    # Copies of a whole text are one text from here on; nothing of them stays.
    distinct = stored(scanned.where(f"n_bytes >= {length}").groupBy("text_id")
                      .agg(F.min("row_id").alias("row_id"), F.count("*").alias("copies")))
    anchors = stored(scanned.select("row_id", "anchors").join(distinct.select("row_id"), "row_id", "left_semi")
                     .select(F.explode("anchors").alias("hash")).groupBy("hash").agg(F.count("*").alias("n"))
                     .where("n > 1"))
    share = spark.sparkContext.broadcast((
        membership_filter(distinct, "row_id", filter_bits(distinct)),
        membership_filter(anchors, "hash", filter_bits(anchors)),
        membership_filter(anchors.where(f"n > {GROUP_SUFFIXES}"), "hash", filter_bits(anchors))))
    around = stored(texts.select("row_id", "text_id", "text").mapInArrow(
        lambda b: _surroundings(b, length, *share.value),
        "hash bigint, text_id bigint, at bigint, left binary, right binary, frequent boolean"))

    found, groups, tables = split_frequent(around.where("frequent").drop("frequent"), length, GROUP_SUFFIXES)
    suffixes = reduce(DataFrame.union, groups, around.where("not frequent").drop("frequent"))
    scans = (suffixes.repartition("hash").sortWithinPartitions("hash", "right")
             .mapInArrow(lambda b: _repeats(b, length), "text_id bigint, start bigint, end bigint"))
    single = distinct.where("copies = 1").select("text_id")
    spans = stored(reduce(DataFrame.union, found, scans).union(scanned.select("text_id", F.inline("own")))
                   .join(single, "text_id", "left_semi").groupBy("text_id")
                   .agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    discard(anchors, around, *tables)
    touched = spark.sparkContext.broadcast(membership_filter(spans, "text_id", filter_bits(spans)))
    cut = (texts.select("text_id", "text").mapInArrow(lambda b: _only(b, touched.value), "text_id bigint, text string")
           .join(spans, "text_id")
           .mapInArrow(_cut, "text_id bigint, n_removed bigint, n_spans bigint, kept_sha256 string"))
    whole = F.col("copies") > 1
    return (scanned.select("doc_id", "text_id", "n_bytes", "sha")
            .join(distinct.select("text_id", "copies"), "text_id", "left").join(cut, "text_id", "left")
            .select("doc_id", "n_bytes",
                    F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
                    F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha"))
                    .alias("kept_sha256")))
