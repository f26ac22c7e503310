"""Profile cleaning: exclusions, imputation, healing, rescaling and codes.

Imputation follows the fit/transform split of MLlib: statistics are computed
by distributed aggregates (only a handful of numbers reach the driver) and
then applied as literals in one projection, so the final plan is a single
pipelined scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from talentgrid import schemas
from talentgrid.functions.expressions import round_half_even
from talentgrid.operators.medians import fit_medians
from talentgrid.operators.versions import latest_per_key

DEFAULT_EXCLUDED_DOMAINS = ("Healthcare",)
UNKNOWN_CATEGORY = "Unknown"


def exclude_domains(df: DataFrame, excluded: Sequence[str] = DEFAULT_EXCLUDED_DOMAINS,
                    column: str = "domain") -> DataFrame:
    """Drop rows whose domain is exactly one of ``excluded``; NULL is kept."""
    if not excluded:
        return df
    return df.filter(~F.coalesce(F.col(column).isin(list(excluded)), F.lit(False)))


# ------------------------------------------------------------- imputation

def impute_with(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    """Replace NULL in each column by its fill value (a literal)."""
    exprs = {}
    for c, v in fills.items():
        if v is None:
            continue
        exprs[c] = F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
    return df.withColumns(exprs) if exprs else df


def impute_median(df: DataFrame, columns: Sequence[str] = schemas.MEDIAN_FILLED,
                  exact: bool = True) -> DataFrame:
    """Fill NULLs with each column's median; the columns become DOUBLE."""
    df = df.withColumns({c: F.col(c).cast("double") for c in columns})
    return impute_with(df, fit_medians(df, columns, exact=exact))


# ------------------------------------------------------------------ modes

def fit_modes(df: DataFrame, columns: Sequence[str] = schemas.CATEGORICALS,
              default: str = UNKNOWN_CATEGORY) -> dict[str, str]:
    """Most frequent non-null value per column; ties to the smallest value
    (code-point order); ``default`` when a column has no value.

    One aggregate with Spark's deterministic ``mode`` for all columns: each
    task keeps a count per distinct value (bounded by the categories of these
    columns, not by the rows), and the counts are merged once.
    """
    row = df.agg(*[F.mode(F.col(c).cast("string"), True).alias(f"m_{i}")
                   for i, c in enumerate(columns)]).first()
    return {c: (row[f"m_{i}"] if row[f"m_{i}"] is not None else default)
            for i, c in enumerate(columns)}


def impute_mode(df: DataFrame, columns: Sequence[str] = schemas.CATEGORICALS,
                default: str = UNKNOWN_CATEGORY) -> DataFrame:
    """Fill NULLs in the categoricals with each column's mode."""
    return impute_with(df, fit_modes(df, columns, default))


# ------------------------------------------------------------ clean view

def clean_latest(latest: DataFrame, excluded: Sequence[str] = DEFAULT_EXCLUDED_DOMAINS,
                 exact_median: bool = True, write_to: str | None = None,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """The clean profile view that analytics and training read, from one row per worker.

    Excluded domains dropped (NULL kept), the ten base features and the score filled with
    exact medians, categoricals with modes. ``projects`` becomes DOUBLE; other columns are
    unchanged. ``latest`` is read several times, a few columns each. With ``write_to``, the
    result is written there as Parquet and the written table is returned.
    """
    current = exclude_domains(latest, excluded)
    current = current.withColumn("projects", F.col("projects").cast("double"))
    medians = fit_medians(current, schemas.MEDIAN_FILLED, exact=exact_median)
    modes = fit_modes(current, schemas.CATEGORICALS)
    clean = impute_with(current, {**medians, **modes})
    if columns is not None:
        clean = clean.select(*columns)
    if write_to is None:
        return clean
    # Rows sorted by region inside every file: Parquet row-group statistics
    # then let a region filter skip most of a file, without one folder per
    # region (and its many small files).
    clean.sortWithinPartitions("state").write.mode("overwrite").parquet(write_to)
    return latest.sparkSession.read.parquet(write_to)


def clean_profiles(raw: DataFrame, excluded: Sequence[str] = DEFAULT_EXCLUDED_DOMAINS,
                   exact_median: bool = True, write_to: str | None = None,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """``clean_latest`` of submissions that may hold several versions of a worker.

    The latest versions are persisted while the fill values are fitted, so the version
    shuffle runs once.
    """
    current = latest_per_key(raw).persist()
    clean = clean_latest(current, excluded, exact_median, write_to, columns)
    if write_to is not None:
        current.unpersist()
    return clean


CLEAN_COLUMNS = [
    "profile_id", "submitted_at", *["state", "domain", "area_type", "opportunity_level",
                                    "digital_access"],
    *schemas.SIGNALS, "learning_hours", "projects", "github_repos", "hackathons",
    "skill_score", "skill_history", *schemas.SOCIO_ECONOMIC,
]


# --------------------------------------------------------------- healing

# Stand-in value ranges for columns a table lacks, by column kind.
HEAL_CATEGORIES = {
    "state": ["Maharashtra", "Karnataka", "Punjab", "Bihar", "Tamil Nadu", "Gujarat", "Kerala",
              "Uttar Pradesh"],
    "domain": ["Retail & Sales", "Manufacturing & Operations", "Agriculture & Allied",
               "Construction & Skilled Trades"],
    "opportunity_level": ["High", "Moderate", "Low"],
    "digital_access": ["High", "Regular", "Limited", "Occasional"],
    "area_type": ["Urban", "Semi-Urban", "Rural"],
}
HEAL_RANGES = {  # column: (low, high, decimals); whole numbers use 0 decimals
    "literacy_rate": (55.0, 98.0, 1),
    "internet_penetration": (20.0, 95.0, 1),
    "urban_population_percent": (15.0, 85.0, 1),
    "per_capita_income": (30000.0, 350000.0, 0),
    "workforce_participation": (30.0, 75.0, 1),
    "unemployment_rate": (2.0, 25.0, 1),
}
HEALED_METADATA_KEY = "healed"


def _heal_unit(column: str, key: str, seed: int):
    h = F.xxhash64(F.lit(int(seed)), F.lit(column), F.col(key))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def heal_expression(column: str, key: str = "profile_id", seed: int = 42):
    """Seeded stand-in for an absent column: a pure function of key and seed."""
    u = _heal_unit(column, key, seed)
    if column in schemas.BASE_FEATURES:
        return F.floor(F.lit(20.0) + u * 70.0).cast("double")
    if column == schemas.TARGET:
        return F.floor(F.lit(30.0) + u * 60.0).cast("double")
    if column in HEAL_CATEGORIES:
        options = HEAL_CATEGORIES[column]
        return F.element_at(F.array(*[F.lit(o) for o in options]),
                            (F.floor(u * len(options)) + 1).cast("int"))
    if column in HEAL_RANGES:
        lo, hi, digits = HEAL_RANGES[column]
        steps = int(round((hi - lo) * 10 ** digits)) + 1
        return (F.lit(lo) + F.floor(u * steps) / F.lit(float(10 ** digits))).cast("double")
    raise ValueError(f"no stand-in rule for column {column}")


def heal_columns(df: DataFrame, required: Sequence[str] = schemas.REQUIRED_PROFILE_COLUMNS,
                 key: str = "profile_id", seed: int = 42) -> DataFrame:
    """Add every absent required column as seeded stand-in values.

    Adds ``healed_columns`` (the names added, the same on every row), and
    marks each healed column in the schema metadata so that training can
    refuse a healed target.
    """
    present = {c.lower() for c in df.columns}
    absent = [c for c in required if c.lower() not in present]
    exprs = {c: heal_expression(c, key, seed).alias(c, metadata={HEALED_METADATA_KEY: True})
             for c in absent}
    healed = F.array(*[F.lit(c) for c in absent]) if absent else \
        F.array().cast(ArrayType(StringType()))
    return df.withColumns(exprs).withColumn("healed_columns", healed)


def is_healed(df: DataFrame, column: str) -> bool:
    """Whether ``column`` was added with stand-in values by heal_columns."""
    return bool(df.schema[column].metadata.get(HEALED_METADATA_KEY)) \
        if column in df.columns else False


# ------------------------------------------------------- rescale and code

def normalize_0_100(df: DataFrame, columns: Sequence[str] = schemas.BASE_FEATURES) -> DataFrame:
    """x -> round-half-even((x - min) / (max - min) x 100, 1); constant columns
    unchanged, NULL stays NULL. min and max come from one aggregate."""
    stats = df.agg(*[F.min(F.col(c).cast("double")).alias(f"mn_{i}")
                     for i, c in enumerate(columns)],
                   *[F.max(F.col(c).cast("double")).alias(f"mx_{i}")
                     for i, c in enumerate(columns)]).first()
    exprs = {}
    for i, c in enumerate(columns):
        lo, hi = stats[f"mn_{i}"], stats[f"mx_{i}"]
        x = F.col(c).cast("double")
        if lo is None or hi is None or lo == hi:
            exprs[c] = x
        else:
            exprs[c] = round_half_even((x - F.lit(lo)) / F.lit(hi - lo) * F.lit(100.0), 1)
    return df.withColumns(exprs)


def label_codes(df: DataFrame, columns: Sequence[str] = ("state", "domain")) -> DataFrame:
    """Integer codes 0..k-1 of each column's distinct values in code-point
    order, with the number of rows per value.

    The per-value counts are a partial aggregate; the numbering runs over the
    distinct values only (k rows per column), not over the table.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("p")).select("p.column", "p.value")
    counts = pairs.filter(F.col("value").isNotNull()).groupBy("column", "value") \
        .agg(F.count(F.lit(1)).alias("profiles"))
    w = Window.partitionBy("column").orderBy("value")
    return counts.select("column", "value",
                         (F.row_number().over(w) - 1).cast("int").alias("code"), "profiles")

