"""Intermediate tables of the corpus operators, and how their tasks find this package."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.buffers import may_contain
from talentgrid.models.store import delete_folder
from talentgrid.session import scratch_path, ship_package

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that did
    it. Each table has a folder of its own. ``discard`` deletes those that no result
    reads; the others stay until the checkpoint folder is cleared.
    """
    path = scratch_path(df.sparkSession, "corpus", uuid.uuid4().hex)
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` has written, after their last use."""
    for table in tables:
        delete_folder(table.sparkSession, _FOLDERS.pop(table))


def text_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Only the named columns, for Python tasks that can import this package."""
    ship_package(df.sparkSession)
    return df.select(*columns)


FILTER_BITS = 1 << 22
MOST_FILTER_BITS = 1 << 28  # 32 MB
FILTER_BLOCK = 1 << 14  # numbers of a filter that tasks hand on together


def filter_bits(table: DataFrame) -> int:
    """Bits for a membership filter over a stored table that lets few others pass."""
    return min(MOST_FILTER_BITS, max(1 << 16, 1 << (16 * table.count()).bit_length()))


def membership_filter(df: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A filter of fixed size over a column of hashes, for tasks to skip most other rows.

    It never misses a value. However many values there are, ``bits / 8`` bytes at most come
    to the driver; with more values than bits the filter just lets more pass.
    """
    spot = F.col(column).bitwiseAND(F.lit(bits - 1))
    rows = (df.groupBy(F.shiftright(spot, 6).cast("int").alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("bits")))
    size = min(FILTER_BLOCK, bits // 64)

    def packed(block: pa.Table) -> pa.Table:
        words, at = np.zeros(size, np.int64), block["word"].to_numpy()
        words[at % size] = block["bits"].to_numpy()
        return pa.table({"block": pa.array(at[:1] // size, pa.int32()), "words": pa.array([words.tobytes()], pa.binary())})
    blocks = rows.groupBy(F.floor(F.col("word") / size)).applyInArrow(packed, "block int, words binary").toArrow()
    words = np.zeros((bits // 64 // size, size), np.int64)
    for batch in blocks.to_batches():
        for block, found in zip(batch["block"].to_pylist(), batch["words"]):
            words[block] = np.frombuffer(found.as_buffer(), np.int64)
    return words.reshape(-1).view(np.uint64)


def only_members(df: DataFrame, column: str, members: np.ndarray) -> DataFrame:
    """Rows whose ``column`` may be in a membership filter, before they are moved."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(members)

    def keep(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield batch.filter(pa.array(may_contain(shared.value, batch[column].to_numpy().view(np.uint64))))
    return df.mapInArrow(keep, df.schema)
