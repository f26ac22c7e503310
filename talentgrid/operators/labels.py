"""One common spelling for labels that were typed differently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid import schemas
from talentgrid.functions.expressions import strip_unicode


def common_labels(df: DataFrame, fields: Sequence[str] = schemas.CATEGORICALS) -> DataFrame:
    """Each distinct value of the fields with the label of its group and its number of rows.

    Values are one group when they differ only in case and in white space around them. The
    label is the group's most frequent spelling without that white space, of equals the
    smallest; it is null for a value of white space only.
    """
    values = df.select(F.explode(F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).alias("value"))
                                           for c in fields))).alias("v")).where("v.value is not null")
    counts = (values.groupBy("v.field", "v.value").agg(F.count("*").alias("profiles"))
              .withColumn("spelling", strip_unicode(F.col("value")))
              .withColumn("form", F.lower("spelling")))
    spellings = counts.groupBy("field", "form", "spelling").agg(F.sum("profiles").alias("n"))
    labels = spellings.groupBy("field", "form").agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("label"))
    return counts.join(labels, ["field", "form"]).select(
        "field", "value", F.nullif("label", F.lit("")).alias("label"), "profiles")


def with_common_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """``df`` with every value that ``labels`` names replaced by its label."""
    columns = df.columns
    for (field,) in labels.select("field").distinct().collect():  # one row per field
        typed, common = f"{field} as typed", f"{field} in common"
        known = labels.where(F.col("field") == field).select(F.col("value").alias(typed), F.col("label").alias(common))
        df = df.join(known, F.col(field) == F.col(typed), "left").withColumn(field, F.col(common)).drop(typed, common)
    return df.select(columns)
