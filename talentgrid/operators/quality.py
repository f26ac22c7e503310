"""Missing and invalid values of profile submissions, per column and month of arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentgrid import schemas
from talentgrid.functions.expressions import count_true, strip_unicode, utc_month
from talentgrid.functions.history import parse_history
from talentgrid.operators.versions import once_per_key

PERCENTAGES = [*schemas.SIGNALS, schemas.TARGET, "infrastructure_score", "internet_penetration",
               "urban_population_percent", "workforce_participation", "literacy_rate", "unemployment_rate"]
CATEGORIES = {
    "area_type": ["Urban", "Semi-Urban", "Rural"],
    "opportunity_level": ["High", "Moderate", "Low"],
    "digital_access": ["High", "Regular", "Limited", "Occasional"],
}


def is_valid(name: str) -> Column:
    """Whether a value that is present keeps the rule of its column."""
    value = F.col(name)
    if name in CATEGORIES:
        return value.isin(CATEGORIES[name])
    if name == "skill_history":
        return parse_history(value).isNotNull()
    if name in ("state", "domain"):
        return value == strip_unicode(value)
    if name in PERCENTAGES:
        return value.between(0, 100)
    return (value >= 0) & (value < float("inf"))


def profile_quality(profiles: DataFrame) -> DataFrame:
    """Submissions, missing and invalid values per column and UTC month of ``received_at``.

    Missing are nulls, NaN and texts of white space only. Repeated deliveries of a version
    count once. All columns are counted in one aggregate per month and then turned into rows.
    """
    types = dict(profiles.dtypes)
    columns = [c for c in profiles.columns if c not in ("profile_id", "submitted_at", "received_at")]

    def missing(c: str) -> Column:
        empty = strip_unicode(c) == "" if types[c] == "string" else F.isnan(c) if types[c] == "double" else F.lit(False)
        return F.col(c).isNull() | empty
    counts = [F.struct(F.lit(c).alias("column_name"), F.count("*").alias("submissions"),
                       count_true(missing(c)).alias("missing"),
                       count_true(~missing(c) & ~is_valid(c)).alias("invalid")) for c in columns]
    return (once_per_key(profiles, ["profile_id", "submitted_at"]).groupBy(utc_month("received_at").alias("month"))
            .agg(F.array(*counts).alias("counts")).select("month", F.inline("counts")))
