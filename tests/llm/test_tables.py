"""Helpers for intermediate tables."""

import numpy as np
from pyspark.sql import functions as F

from talentgrid.llm import tables
from talentgrid.llm.buffers import may_contain


def test_a_membership_filter_reaches_the_driver_packed(spark, monkeypatch):
    values = spark.range(300_000).select(F.xxhash64("id").alias("hash"))
    received, to_arrow = [], type(values).toArrow

    def watched(df):
        received.append(to_arrow(df))
        return received[-1]
    monkeypatch.setattr(type(values), "toArrow", watched)
    bits = 1 << 22
    members = tables.membership_filter(values, "hash", bits)
    assert sum(t.nbytes for t in received) in range(bits // 8, bits // 8 + 10_000)
    hashes = values.toPandas()["hash"].to_numpy().view(np.uint64)
    expected = np.zeros(bits, bool)
    expected[(hashes & np.uint64(bits - 1)).astype(np.int64)] = True
    assert np.array_equal(np.unpackbits(members.view(np.uint8), bitorder="little"), expected)
    assert may_contain(members, hashes).all()
