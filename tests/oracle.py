"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["profiles", "assessment_requests", "evidence", "responses", "indicators",
          "indicator_requests", "demand"]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        # The small shift lets sums in another order fall on the same side of a tie.
        return round(v * (1 + 1e-12), digits) + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return float(v)
    return v


def assert_same_rows(spark_df, base_dir: str, sql: str, digits: int = 6) -> int:
    """Rows equal as multisets, doubles compared after rounding to ``digits``."""
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(r[c], digits) for c in s_cols) for r in spark_df.collect()]
    d_cols, d_raw = duckdb_rows(base_dir, sql)
    assert [c.lower() for c in d_cols] == [c.lower() for c in s_cols], (d_cols, s_cols)
    d_rows = [tuple(_norm(v, digits) for v in r) for r in d_raw]
    cs, cd = Counter(s_rows), Counter(d_rows)
    only_s = list((cs - cd).elements())[:5]
    only_d = list((cd - cs).elements())[:5]
    assert not only_s and not only_d, f"spark-only {only_s}\nduckdb-only {only_d}"
    return len(s_rows)
