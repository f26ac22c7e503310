"""Exact medians of many columns at once, by counting values in ever smaller ranges.

The first pass counts values by sign and magnitude, each later one in ``RANGES`` equal parts
of the range that holds the middle value, between the least and the greatest value found
in it. A range with one distinct value ends the search. A number has 52 binary digits
below its magnitude and each pass settles 12 of them, so six passes are enough for any column,
whatever its size and however often values repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentgrid import schemas

RANGES = 4096
APPROX_ACCURACY = 10_000


def _magnitude(x: Column) -> Column:
    """Numbers that ascend with x, about three for every doubling of its size."""
    size = F.floor((F.least(F.ln(F.abs(x)), F.lit(710.0)) + 746) * 4)
    return F.when(x > 0, size).when(x < 0, -size).otherwise(0)


def _part(x: Column, low: float, high: float) -> Column:
    """Which of ``RANGES`` equal parts of low..high holds x; null outside."""
    part = F.floor((x - F.lit(low)) / F.lit(high - low) * RANGES)
    return F.when((x >= F.lit(low)) & (x <= F.lit(high)), part)


def count_ranges(df: DataFrame, parts: Sequence[tuple[Column, Column]]) -> list[pd.DataFrame]:
    """Number, least and greatest of the values in each part, ascending, for each (value, part)."""
    found = (df.select(F.explode(F.filter(F.array(*(
        F.struct(F.lit(i).alias("i"), part.cast("long").alias("part"), x.alias("x")) for i, (x, part) in enumerate(parts))),
        lambda v: v["x"].isNotNull() & v["part"].isNotNull())).alias("v"))
        .groupBy("v.i", "v.part").agg(F.count("*").alias("n"), F.min("v.x").alias("low"), F.max("v.x").alias("high"))
        .toPandas().sort_values("part"))
    return [found[found["i"] == i] for i in range(len(parts))]


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """The middle value of each column, or the mean of the two middle ones; null without values."""
    middles: dict[tuple[str, int], tuple[float, float, int]] = {}  # column, rank: low, high, values below

    def narrow(column: str, rank: int, below: int, counts: pd.DataFrame) -> None:
        upto = below + counts["n"].cumsum()
        at = int((upto <= rank).sum())
        row = counts.iloc[at]
        middles[column, rank] = float(row["low"]), float(row["high"]), int(upto.iloc[at] - row["n"])

    first = count_ranges(df, [(F.col(c), _magnitude(F.col(c))) for c in columns])
    for column, counts in zip(columns, first):
        n = int(counts["n"].sum())
        for rank in {(n - 1) // 2, n // 2} if n else ():
            narrow(column, rank, 0, counts)
    while wide := sorted({(c, low, high, below) for (c, _), (low, high, below) in middles.items() if low < high}):
        for (column, *place), counts in zip(wide, count_ranges(
                df, [(F.col(c), _part(F.col(c), low, high)) for c, low, high, _ in wide])):
            for (c, rank), state in list(middles.items()):
                if c == column and state == tuple(place):
                    narrow(column, rank, place[2], counts)
    values = {c: sorted(low for (name, _), (low, *_) in middles.items() if name == c) for c in columns}
    return {c: v[0] + (v[-1] - v[0]) * 0.5 if v else None for c, v in values.items()}


def fit_medians(df: DataFrame, columns: Sequence[str] = schemas.MEDIAN_FILLED, exact: bool = True
                ) -> dict[str, float | None]:
    """Median of each column's non-null values (null when a column has none).

    Without ``exact``, one ``percentile_approx`` pass gives a value whose rank is at most
    n / 10,000 away from the middle.
    """
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    if exact:
        return exact_medians(cast, columns)
    return cast.agg(*[F.percentile_approx(c, 0.5, APPROX_ACCURACY).alias(c) for c in columns]).first().asDict()
