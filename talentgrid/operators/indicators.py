"""Regional indicator cleaning, scaling and the unemployment-risk rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from talentgrid import schemas
from talentgrid.functions.expressions import (clamp, decimal_text_to_double, r1, r2,
                                              strip_unicode)

# Defaults for indicator fields a request leaves empty, by request column.
REQUEST_DEFAULTS = {
    "literacy_rate": 70.0,
    "internet_penetration": 40.0,
    "workforce_participation": 55.0,
    "urban_population": 35.0,
    "per_capita_income": 100000.0,
    "skill_training_count": 30000.0,
}
# Request column feeding each model feature.
REQUEST_TO_FEATURE = dict(zip(schemas.REQUEST_INDICATORS, schemas.INDICATOR_FEATURES))


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing Unicode white space from every string
    column; NULL stays NULL and other columns are unchanged."""
    return df.withColumns({f.name: strip_unicode(f.name) for f in df.schema.fields
                           if isinstance(f.dataType, StringType)})


def coerce_numeric(df: DataFrame, columns: Sequence[str] = schemas.INDICATOR_MEASURES
                   ) -> DataFrame:
    """Plain decimal text becomes DOUBLE; junk, NaN and grouped digits NULL."""
    return df.withColumns({c: decimal_text_to_double(c) for c in columns})


def incomplete(columns: Sequence[str] = schemas.INDICATOR_MEASURES) -> Column:
    """True where any of the measure columns is NULL."""
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return cond


def failing_columns(columns: Sequence[str] = schemas.INDICATOR_MEASURES) -> Column:
    """Names of the measure columns that are NULL after conversion."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))


def drop_incomplete(df: DataFrame, columns: Sequence[str] = schemas.INDICATOR_MEASURES
                    ) -> DataFrame:
    """Rows with every measure present; repeated rows are kept."""
    return df.filter(~incomplete(columns))


# ------------------------------------------------------------- scaling

def fit_minmax(df: DataFrame, columns: Sequence[str] = schemas.INDICATOR_FEATURES) -> DataFrame:
    """A one-row table of each column's min and max (the fitted scaling)."""
    return df.agg(*[F.min(c).alias(f"{c}_min") for c in columns],
                  *[F.max(c).alias(f"{c}_max") for c in columns])


def scaled(x: Column, lo: Column, hi: Column) -> Column:
    """(x - min) / (max - min), not clipped; 0 for a constant feature."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def minmax_values(stats: DataFrame) -> dict:
    """The fitted one-row min/max table as a dict of model parameters."""
    row = stats.first()
    return row.asDict() if row is not None else {}


def apply_minmax(df: DataFrame, stats: DataFrame | dict, mapping: Mapping[str, str]
                 ) -> DataFrame:
    """Scale each ``column -> feature`` with the fitted min and max.

    The fitted table is one row of parameters, so it is read once and its
    values enter the projection as literals (no join with the data).
    """
    values = stats if isinstance(stats, dict) else minmax_values(stats)

    def lit(name):
        v = values.get(name)
        return F.lit(None).cast("double") if v is None else F.lit(float(v))

    return df.withColumns({c: scaled(F.col(c), lit(f"{f}_min"), lit(f"{f}_max"))
                           for c, f in mapping.items()})


def fill_request_defaults(requests: DataFrame,
                          defaults: Mapping[str, float] = REQUEST_DEFAULTS) -> DataFrame:
    """Request fields left empty take their documented defaults."""
    return requests.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def add_state_codes(df: DataFrame, column: str = "State") -> DataFrame:
    """0-based position of each value among the distinct values in code-point
    order. Codes are numbered over the distinct values (one row per region)
    and joined back; the join strategy is left to AQE, which broadcasts the
    codes only when their measured size is small."""
    codes = (df.select(column).distinct().filter(F.col(column).isNotNull())
             .withColumn("state_code",
                         (F.row_number().over(Window.orderBy(column)) - 1).cast("int")))
    return df.join(codes, on=column, how="left")


# ------------------------------------------------------ heuristic model

def heuristic_unemployment(literacy: Column, internet: Column) -> Column:
    """round(15 - 0.05 x literacy - 0.04 x internet + 0.01, 2), clamped to
    [2, 30]; the fallback when no model is trained."""
    raw = F.lit(15.0) - F.lit(0.05) * literacy - F.lit(0.04) * internet + F.lit(0.01)
    return clamp(r2(raw), 2.0, 30.0)


def skill_risk(predicted: Column) -> dict[str, Column]:
    """0-100 risk from unemployment (25% is full risk) and its band on the
    rounded value."""
    score = r1(F.least(F.lit(100.0), predicted / F.lit(25.0) * F.lit(100.0)))
    return {"skill_risk_score": score,
            "risk_level": F.when(score < 30, "Low").when(score < 65, "Moderate")
            .otherwise("High")}


def indicator_contributions(df: DataFrame, raw_values: Mapping[str, str],
                            scaled_values: Mapping[str, str],
                            importances: Mapping[str, float] | None = None,
                            key: str = "request_id", per_side: int = 3) -> DataFrame:
    """Top positive and negative feature contributions of each row.

    impact = round(importance x scaled x 100, 2). Features are sorted by
    impact descending (ties in feature order); the positive side is the
    first ``per_side`` with impact > 0, the negative side the last
    ``per_side`` with impact < 0, both in that sorted order.
    """
    feats = list(scaled_values)
    importances = importances or {f: 1.0 / len(feats) for f in feats}
    items = [F.struct(F.lit(i).alias("idx"), F.lit(f).alias("feature"),
                      r2(F.col(raw_values[f])).alias("value"),
                      r2(F.lit(float(importances[f])) * F.col(scaled_values[f]) * F.lit(100.0))
                      .alias("impact"))
             for i, f in enumerate(feats)]
    arr = F.array(*items)
    ordered = F.sort_array(F.transform(arr, lambda s: F.struct((-s["impact"]).alias("k"),
                                                               s["idx"].alias("idx"),
                                                               s["feature"].alias("feature"),
                                                               s["value"].alias("value"),
                                                               s["impact"].alias("impact"))))
    pos = F.slice(F.filter(ordered, lambda s: s["impact"] > 0), 1, per_side)
    negs = F.filter(ordered, lambda s: s["impact"] < 0)
    neg = F.slice(negs, F.greatest(F.size(negs) - F.lit(per_side - 1), F.lit(1)),
                  per_side)

    def tagged(arr_col, side_name):
        return F.transform(arr_col, lambda s, i: F.struct(F.lit(side_name).alias("side"),
                                                          (i + 1).alias("rank"),
                                                          s["feature"].alias("feature"),
                                                          s["value"].alias("value"),
                                                          s["impact"].alias("impact")))

    rows = df.select(key, F.explode(F.concat(tagged(pos, "positive"),
                                             tagged(neg, "negative"))).alias("e"))
    return rows.select(key, F.col("e.side").alias("side"),
                       F.col("e.rank").cast("int").alias("rank"),
                       F.col("e.feature").alias("feature"), F.col("e.value").alias("value"),
                       F.col("e.impact").alias("impact"))
