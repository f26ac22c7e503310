"""Group documents whose sets of word n-grams have a high Jaccard similarity.

All n-grams have one global order, rare ones first. Similar documents must share an
n-gram near the beginning of their sets, which gives candidate pairs. To compare a
pair, the order is cut into fragments: the overlap is counted in each fragment on its
own, and the counts are summed per pair. No task ever needs two whole documents.

Documents with equal sets are one class and are compared once. In a large group of
near copies, each is first compared with a common partner; only pairs that those links leave
in different groups are compared with each other. The groups are therefore the same as
if every pair had been compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.buffers import (LOWER, NOT_WHITE_SPACE, SpanHasher, batch_slices, gram_hashes,
                                    may_contain, mix, text_bytes, word_spans)
from talentgrid.llm.components import connected_components
from talentgrid.llm.tables import discard, filter_bits, membership_filter, only_members, stored, text_rows

COUNTERS = 1 << 22  # for the frequency of n-grams: a fixed number, shared by their hashes
COUNTER_BLOCKS = 256  # parts in which tasks hand on their counts
SUM_TASKS = 1000  # whose counts are summed at once
SKETCH_NUMBERS = 4  # 64 bits each, for a first look at a pair
HASH_FRAGMENTS = 8  # of ordinary n-grams; each class of frequent ones is a fragment too


def _sets(batches: Iterator[pa.RecordBatch], n: int):
    """Slices with the distinct n-gram hashes of each text, ascending."""
    for batch in batch_slices(batches):
        data, offsets = text_bytes(batch["text"])
        data = LOWER[data]
        starts, ends, firsts = word_spans(data, offsets, NOT_WHITE_SPACE)
        words = SpanHasher(data)(starts, ends)
        grams = gram_hashes(words, n)
        yield batch, [np.unique(grams[a:b - n + 1]) if b - a >= n else gram_hashes(words[a:b], b - a)[:b - a > 0]
                      for a, b in zip(firsts.tolist(), firsts[1:].tolist())]


def _counters(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(20)).astype(np.int64) & (COUNTERS - 1)


def _count(batches: Iterator[pa.RecordBatch], n: int):
    counts = np.zeros(COUNTERS, np.uint16)
    for _, sets in _sets(batches, n):
        used, times = np.unique(_counters(np.concatenate(sets)), return_counts=True)
        counts[used] = np.minimum(counts[used] + times, 65535)
    blocks = counts.reshape(COUNTER_BLOCKS, -1)
    yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_BLOCKS), pa.int32()),
                                      pa.array([x.tobytes() for x in blocks], pa.binary())],
                                     names=["block", "counts"])


def _sum_counts(parts: pd.DataFrame) -> pd.DataFrame:
    size = COUNTERS // COUNTER_BLOCKS  # tasks give two bytes a counter, sums have four
    total = sum(np.frombuffer(x, f"u{len(x) // size}").astype(np.uint32) for x in parts["counts"])
    return pd.DataFrame({"block": parts["block"][:1], "part": parts["part"][:1], "counts": [total.tobytes()]})


def frequency_classes(texts: DataFrame, n: int) -> np.ndarray:
    """A class for each counter: 0 for usual counts, one more for each doubling.

    However large the corpus is, tasks hand on ``COUNTERS`` small numbers each, and as
    many come to the driver. They are summed in two steps, so no group holds those of all
    tasks.
    """
    kind = "block int, part int, counts binary"
    blocks = texts.mapInArrow(lambda b: _count(b, n), "block int, counts binary").withColumn(
        "part", F.spark_partition_id())
    for _ in range(2):
        blocks = (blocks.withColumn("part", F.floor(F.col("part") / SUM_TASKS).cast("int"))
                  .groupBy("block", "part").applyInPandas(_sum_counts, kind))
    blocks = blocks.select("block", "counts").toArrow()
    table = np.zeros((COUNTER_BLOCKS, COUNTERS // COUNTER_BLOCKS), np.uint64)
    for batch in blocks.to_batches():
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):  # one row a block, up to a million tasks
            table[block] += np.frombuffer(counts.as_buffer(), np.uint32)
    del blocks
    usual = max(1.0, float(np.median(table)))
    return np.concatenate([np.log2(np.maximum(1, x / usual / 1.2)).astype(np.uint8) for x in table])


def _classes(hashes: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    return frequency[_counters(hashes)]


def bitmap(hashes: np.ndarray, size: int = 0) -> np.ndarray:
    """Which of ``size`` fragments of the order hold an n-gram, as bits; by default 16 for each."""
    size = size or 1 << min(24, max(3, (16 * len(hashes)).bit_length()))
    held = np.zeros(size, bool)
    held[(hashes & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(held, bitorder="little")


def most_shared(a: bytes, a_n: int, b: bytes, b_n: int) -> int:
    """An upper bound of the overlap of two sets, from their sizes and bitmaps.

    Each fragment that only one set has n-grams in stands for one that is not shared. A
    longer bitmap is folded to the size of the other.
    """
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    size = min(len(x), len(y))
    x, y = (np.bitwise_or.reduce(t.reshape(-1, size)) if len(t) > size else t for t in (x, y))
    return min(a_n - int(np.bitwise_count(x & ~y).sum()), b_n - int(np.bitwise_count(y & ~x).sum()))


def _promising(batches: Iterator[pa.RecordBatch], percent: int):
    for batch in batches:
        sides = [batch[c].to_pylist() for c in ("a_bits", "a_n", "b_bits", "b_n")]
        most = np.fromiter(map(most_shared, *sides), np.int64, batch.num_rows)
        union = batch["a_n"].to_numpy() + batch["b_n"].to_numpy() - most
        yield batch.filter(pa.array(100 * most >= percent * union)).select(["a", "b", "a_n", "b_n"])


def _sizes(batches: Iterator[pa.RecordBatch], n: int):
    """Size and digest of each set."""
    for batch, sets in _sets(batches, n):
        digests = [mix(found).sum(dtype=np.uint64).astype(np.int64) for found in sets]
        yield pa.RecordBatch.from_arrays(
            [batch["uid"], batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.int64())],
            names=["uid", "doc_id", "n", "digest"])


def _wanted(batches: Iterator[pa.RecordBatch], uids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows whose uid may be in a filter, repeated ones once in a task."""
    seen: set[int] = set()
    for batch in batches:
        some = may_contain(uids, batch["uid"].to_numpy().view(np.uint64))
        for row in np.flatnonzero(some):
            uid = batch["uid"][row].as_py()
            some[row] = uid not in seen
            seen.add(uid)
        yield batch.filter(pa.array(some))


def _prefixes(batches: Iterator[pa.RecordBatch], n: int, percent: int, frequency: np.ndarray, uids: np.ndarray):
    """The first n-grams of the global order of each wanted set, and its bitmaps."""
    for batch, sets in _sets(_wanted(batches, uids), n):
        prefixes, bitmaps, sketches = [], [], []
        for found in sets:
            order = np.argsort(_classes(found, frequency), kind="stable")
            least = -(-percent * len(found) // 100)  # n-grams that any similar set shares
            prefixes.append(found[order[:len(found) - least + 1]].view(np.int64) if len(found) else [])
            bitmaps.append(bitmap(found).tobytes())
            sketches.append(bitmap(found, 64 * SKETCH_NUMBERS).view(np.int64))
        yield pa.RecordBatch.from_arrays([
            batch["uid"], pa.array([len(s) for s in sets], pa.int64()), pa.array(prefixes, pa.list_(pa.int64())),
            pa.array(bitmaps, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
            names=["uid", "n", "prefix", "bits", "sketch"])


def _keys(batches: Iterator[pa.RecordBatch], shared: np.ndarray):
    """A row for each prefix n-gram that more than one set may have, with the one before it."""
    for batch in batches:
        prefix = batch["prefix"]
        grams, firsts = prefix.flatten().to_numpy(), prefix.offsets.to_numpy().astype(np.int64)
        firsts = firsts - firsts[0]
        rows = np.repeat(np.arange(batch.num_rows), np.diff(firsts))
        at = np.flatnonzero(may_contain(shared, grams.view(np.uint64)))
        rows, place = rows[at], at - firsts[rows[at]]
        numbers = batch["sketch"].flatten().to_numpy().reshape(-1, SKETCH_NUMBERS)[rows]
        yield pa.RecordBatch.from_arrays(
            [pa.array(grams[at]), batch["uid"].take(pa.array(rows)), batch["n"].take(pa.array(rows)),
             pa.array(place, pa.int32()), pa.array(grams[at - (place > 0)], mask=place == 0),
             *(pa.array(numbers[:, i]) for i in range(SKETCH_NUMBERS))],
            names=["gram", "uid", "n", "place", "previous", *(f"s{i}" for i in range(SKETCH_NUMBERS))])


def _fragments(batches: Iterator[pa.RecordBatch], n: int, frequency: np.ndarray, wanted: np.ndarray):
    """The sets of wanted documents, cut at fixed places of the global order."""
    for batch, sets in _sets(_wanted(batches, wanted), n):
        uids, numbers, parts = [], [], []
        for uid, found in zip(batch["uid"].to_pylist(), sets):
            classes = _classes(found, frequency).astype(np.int64)
            number = np.where(classes, HASH_FRAGMENTS + classes,
                              (found >> np.uint64(61)).astype(np.int64) % HASH_FRAGMENTS)
            for fragment in np.unique(number).tolist():
                uids.append(uid)
                numbers.append(fragment)
                parts.append(found[number == fragment].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(uids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(parts, pa.list_(pa.int64()))],
            names=["uid", "fragment", "grams"])


def _similar(pairs: DataFrame, bitmaps: DataFrame, texts: DataFrame, n: int, percent: int, frequency
             ) -> DataFrame:
    """Pairs (a, b) whose overlaps, counted per fragment, sum to enough.

    Most pairs are ruled out by their bitmaps; only documents of the others are read again.
    """
    def members(of: DataFrame) -> np.ndarray:
        return membership_filter(of.select(F.explode(F.array("a", "b")).alias("uid")), "uid", filter_bits(of))

    bitmaps = only_members(bitmaps.select("uid", "n", "bits"), "uid", members(pairs)).dropDuplicates(["uid"])
    sides = [bitmaps.select(F.col("uid").alias(x), F.col("n").alias(f"{x}_n"), F.col("bits").alias(f"{x}_bits"))
             for x in ("a", "b")]
    likely = stored(pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(
        lambda b: _promising(b, percent), "a bigint, b bigint, a_n bigint, b_n bigint"))
    wanted = texts.sparkSession.sparkContext.broadcast(members(likely))
    fragments = stored(texts.mapInArrow(lambda b: _fragments(b, n, frequency.value, wanted.value),
                                        "uid bigint, fragment int, grams array<bigint>")
                       .dropDuplicates(["uid", "fragment"]))
    wanted.destroy()
    left = fragments.select(F.col("uid").alias("a"), "fragment", F.col("grams").alias("a_grams"))
    right = fragments.select(F.col("uid").alias("b"), "fragment", F.col("grams").alias("b_grams"))
    partial = (likely.join(left, "a").join(right, ["b", "fragment"])
               .select("a", "b", "a_n", "b_n", F.size(F.array_intersect("a_grams", "b_grams")).alias("shared")))
    links = stored(partial.groupBy("a", "b", "a_n", "b_n").agg(F.sum("shared").alias("shared"))
                   .where(f"100 * shared >= {percent} * (a_n + b_n - shared)").select("a", "b"))
    discard(likely, fragments)
    return links


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: the size of its n-gram set and its group.

    ``docs`` has doc_id (a number) and text. Letters A-Z count as lower case and words are
    separated by white space; a text with fewer than ``n`` words has its whole sequence as
    the only n-gram. Two documents are linked when their sets overlap in ``percent`` of
    their union. Returns doc_id, n_shingles and component_id, the smallest doc_id that can
    be reached over links. Documents without words, null texts included, are linked with
    nothing. A null doc_id never names a group; repeated rows each get their own result.
    """
    key_type = dict(docs.dtypes)["doc_id"]
    texts = text_rows(docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("uid")),
                      "uid", "doc_id", "text")
    frequency = docs.sparkSession.sparkContext.broadcast(frequency_classes(texts, n))
    sets = stored(texts.mapInArrow(lambda b: _sizes(b, n), f"uid bigint, doc_id {key_type}, n bigint, digest bigint"))
    classes = stored(sets.where("n > 0").groupBy("digest", "n").agg(
        F.min("uid").alias("uid"), F.min("doc_id").alias("first_id")))
    chosen = docs.sparkSession.sparkContext.broadcast(membership_filter(classes, "uid", filter_bits(classes)))
    prefixes = stored(texts.mapInArrow(
        lambda b: _prefixes(b, n, percent, frequency.value, chosen.value),
        "uid bigint, n bigint, prefix array<bigint>, bits binary, sketch array<bigint>"))
    chosen.destroy()
    # Most n-grams of a prefix are in no other one; their rows are never moved.
    common = stored(prefixes.select(F.explode("prefix").alias("gram")).groupBy("gram").agg(F.count("*").alias("times"))
                    .where("times > 1").select("gram"))
    shared = docs.sparkSession.sparkContext.broadcast(membership_filter(common, "gram", filter_bits(common)))
    keys = stored(prefixes.select("uid", "n", "prefix", "sketch").mapInArrow(
        lambda b: _keys(b, shared.value), "gram bigint, uid bigint, n bigint, place int, previous bigint, "
        + ", ".join(f"s{i} bigint" for i in range(SKETCH_NUMBERS))))
    shared.destroy()
    discard(common)

    # At the first n-gram that two similar sets share, what follows must hold their whole
    # overlap; and neither set may have too many n-grams in fragments that the other has none in.
    def enough(rest: str) -> str:
        return f"{100 + percent} * ({rest}) >= {percent} * (p.n + q.n)"

    def alone(x: str, y: str) -> str:
        return " + ".join(f"bit_count({x}.s{i} & ~{y}.s{i})" for i in range(SKETCH_NUMBERS))
    possible = " and ".join(map(enough, ("least(p.n - p.place, q.n - q.place)",
                                         f"p.n - ({alone('p', 'q')})", f"q.n - ({alone('q', 'p')})")))

    def linked(p: DataFrame, q: DataFrame, condition: str = "true") -> DataFrame:
        pairs = (p.alias("p").join(q.alias("q"), "gram").where("p.uid != q.uid").where(possible).where(condition)
                 .select(F.expr("least(p.uid, q.uid)").alias("a"), F.expr("greatest(p.uid, q.uid)").alias("b")))
        pairs = stored(pairs.distinct())
        links = _similar(pairs, prefixes, texts, n, percent, frequency)
        discard(pairs)
        return links

    # First each set is compared with the one of its n-gram that has the fewest others before.
    row = F.struct((F.col("place") / F.col("n")).alias("share"), *(F.col(c) for c in keys.columns if c != "gram"))
    near = linked(keys, keys.groupBy("gram").agg(F.min(row).alias("x")).select("gram", "x.*"))
    groups = connected_components(near)
    # Then all that are not in one group yet. Sets that share the n-gram before too have met there.
    grouped = (keys.join(groups.withColumnRenamed("node", "uid"), "uid", "left")
               .withColumn("component", F.coalesce("component", "uid")))
    split = grouped.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = stored(grouped.join(split.where("low != high").select("gram"), "gram"))
    far = linked(apart, apart, "p.component != q.component and p.uid < q.uid and "
                               "(p.previous is null or not p.previous <=> q.previous)")
    groups = connected_components(near.union(far))
    frequency.destroy()
    discard(prefixes, keys, apart, near, far)
    named = classes.join(groups.withColumnRenamed("node", "uid"), "uid", "left") \
        .withColumn("component", F.coalesce("component", "uid"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("digest", "n", "component_id")
    return (sets.select("doc_id", "n", "digest").join(named, ["digest", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
