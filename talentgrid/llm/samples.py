"""Bounded samples of labelled documents for fitting small models on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def _dealt(key: str = "doc_id") -> Column:
    """A number from 0 to ``_STEPS`` that depends on the key alone."""
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_STEPS))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> pa.Table:
    """About ``per_label`` rows (text, label) of each label, or all where there are fewer.

    ``labels`` holds doc_id and the label. Rows are chosen by a hash of their doc_id, so
    the choice is even over the table and repeatable. The chosen ids, a bounded number, go
    to the texts, so only chosen texts are moved.
    """
    counts = labels.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    most = 2 * per_label * max(1, len(counts))
    share = F.lit(0)
    for value, n in counts:  # one row per label
        share = F.when(F.col(label) == F.lit(value), F.lit(int(_STEPS * min(1.0, per_label / n)))
                       ).otherwise(share)
    chosen = labels.where(_dealt() < share)
    if labels is docs:
        return (chosen.where(F.col("text").isNotNull()).select("text", F.col(label).alias("label"))
                .limit(most).toArrow())
    ids = chosen.select("doc_id", F.col(label).alias("label")).dropDuplicates(["doc_id"]).limit(most)
    return (docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(ids), "doc_id")
            .select("text", "label").limit(most).toArrow())
