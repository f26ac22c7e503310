"""Token ids of whole documents in compact binary files, ordered by document.

File format: Parquet rows in ascending doc_id order, one per document, with two
byte streams. ``control`` holds two bits for each id, four ids to a byte, that say
how many bytes the id takes (1 to 4); ``data`` holds those bytes, lowest first.
An id is written as its rank by frequency in the whole corpus, so common tokens
take one byte. The table ``ranks`` beside the documents turns ranks into ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentgrid.llm.tables import stored, text_rows
from talentgrid.llm.tokens import encoded_slices

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Lengths of the four ids that each control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> _SHIFTS) & 3).astype(np.uint8) + 1
_PLACES = np.arange(4)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    ranks = np.ascontiguousarray(ranks, "<u4")
    lengths = np.ones(len(ranks), np.uint8)
    for limit in (1 << 8, 1 << 16, 1 << 24):
        lengths += ranks >= limit
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = lengths - 1
    control = np.bitwise_or.reduce(codes.reshape(-1, 4) << _SHIFTS, axis=1)
    data = ranks.view(np.uint8).reshape(-1, 4)[_PLACES < lengths[:, None]]
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers of a control and a data stream."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    numbers = np.zeros((n, 4), np.uint8)
    numbers[_PLACES < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return numbers.view("<u4").reshape(-1)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int):
    for batch, ids, offsets in encoded_slices(batches, tokenizer, end_id):
        ids = ids.astype("<u4")
        small = ids.astype("<u2")
        wide = bool((small != ids).any())
        raw, size = (ids, 4) if wide else (small, 2)
        raw = raw.tobytes()
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.array(np.diff(offsets), pa.int64()),
            pa.array([raw[a * size:b * size] for a, b in zip(offsets, offsets[1:])], pa.binary())],
            names=["doc_id", "n_tokens", "ids"])


def _plain(n: int, raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, "<u2" if len(raw) == 2 * n else "<u4")


def _count(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        if batch.num_rows:
            counts = np.bincount(np.concatenate(
                [_plain(n, raw) for n, raw in zip(batch["n_tokens"].to_pylist(), batch["ids"].to_pylist())]))
            ids = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(counts[ids], pa.int64())],
                                             names=["id", "n"])


def _rank(batches: Iterator[pa.RecordBatch], rank_of: np.ndarray):
    for batch in batches:
        coded = [pack(rank_of[_plain(n, raw)]) for n, raw in
                 zip(batch["n_tokens"].to_pylist(), batch["ids"].to_pylist())]
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], batch["n_tokens"], pa.array([c for c, _ in coded], pa.binary()),
            pa.array([d for _, d in coded], pa.binary())],
            names=["doc_id", "n_tokens", "control", "data"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` and write the ids below ``path``.

    ``tokenizer`` is a tokenizer file that all executors can open; ``end_id`` ends
    each document, so null and empty texts give that id alone. Repeated doc_ids stay
    separate documents; rows without a doc_id come first. The counts behind the ranks
    cover all documents; only one number per vocabulary entry comes to the driver.
    """
    key_type = dict(docs.dtypes)["doc_id"]
    plain = stored(text_rows(docs, "doc_id", "text").mapInArrow(
        lambda batches: _encode(batches, tokenizer, end_id),
        f"doc_id {key_type}, n_tokens bigint, ids binary"))
    ranks = (plain.select("n_tokens", "ids").mapInArrow(_count, "id bigint, n bigint")
             .groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id")
             .select("id").toPandas()["id"].to_numpy(np.int64))
    rank_of = np.zeros(int(ranks.max(initial=0)) + 1, np.uint32)
    rank_of[ranks] = np.arange(len(ranks))
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(rank_of)
    spark.createDataFrame([(i, int(v)) for i, v in enumerate(ranks)], "rank int, id bigint") \
        .coalesce(1).write.parquet(os.path.join(path, "ranks"))
    # Ranges of doc_id are found by a pass of its own, so they come before the ranking.
    (plain.repartitionByRange("doc_id")
     .mapInArrow(lambda batches: _rank(batches, shared.value),
                 f"doc_id {key_type}, n_tokens bigint, control binary, data binary")
     .sortWithinPartitions("doc_id", "n_tokens", "data")
     .withColumn("place", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(os.path.join(path, "documents")))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: place (ascending in file order), doc_id, n_tokens, ids."""
    files = spark.read.parquet(os.path.join(path, "documents"))
    return files.mapInArrow(
        _restorer(spark, path, lambda ids: ids.tolist(), pa.list_(pa.int64())),
        f"place bigint, doc_id {dict(files.dtypes)['doc_id']}, n_tokens bigint, ids array<bigint>")


def _restorer(spark: SparkSession, path: str, digest, kind: pa.DataType):
    ranks = spark.read.parquet(os.path.join(path, "ranks")).orderBy("rank").toPandas()
    id_of = spark.sparkContext.broadcast(ranks["id"].to_numpy(np.uint32))

    def restore(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("control", "data", "n_tokens")))
            yield pa.RecordBatch.from_arrays(
                [batch["place"], batch["doc_id"], batch["n_tokens"],
                 pa.array([digest(id_of.value[unpack(*row)]) for row in rows], kind)],
                names=["place", "doc_id", "n_tokens", "ids"])
    return restore


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """What each document of token files holds, read back from them.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (of
    the ids as little-endian unsigned 32-bit integers).
    """
    files = spark.read.parquet(os.path.join(path, "documents"))
    read = stored(files.mapInArrow(
        _restorer(spark, path, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), pa.int64()),
        f"place bigint, doc_id {dict(files.dtypes)['doc_id']}, n_tokens bigint, ids bigint")
        .withColumn("file", F.shiftright("place", 33)))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (read.groupBy("file").agg(F.sum("n_tokens").alias("total"))
             .select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")))
    inside = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (read.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(files, "file")
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens",
                    F.col("ids").alias("ids_crc32")))
