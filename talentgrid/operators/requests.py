"""Completing assessment requests from what is known about the worker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentgrid import schemas
from talentgrid.functions.expressions import nan_to_null
from talentgrid.operators.versions import latest_as_of, once_per_key
from talentgrid.sources.tables import nan_as_null


def complete_requests(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each request once, its missing values taken from the worker's profile at that time.

    The profile is the latest version submitted up to ``requested_at``; later ones never
    matter, and where it has no value older ones are not asked. Own values are kept as they
    are. ``filled_fields`` names what came from the profile, ``profile_submitted_at`` tells
    which version it was. Requests without a worker stay as they are.
    """
    known = nan_as_null(profiles).select("profile_id", "submitted_at", *schemas.BASE_FEATURES, *schemas.CATEGORICALS)
    found = latest_as_of(once_per_key(requests, "request_id"), known, "profile_id", "requested_at", "submitted_at")
    own = {c: nan_to_null(f"signals.{c}") for c in schemas.BASE_FEATURES} | \
        {c: F.col(f"context.{c}") for c in schemas.CATEGORICALS}

    def filled(name: str, value: Column) -> Column:
        return F.when(value.isNull() & F.col(f"version.{name}").isNotNull(), F.lit(name))
    return found.select(
        "request_id", "profile_id", "requested_at",
        *(F.coalesce(value, F.col(f"version.{name}").cast("double" if name in schemas.BASE_FEATURES else "string"))
          .alias(name) for name, value in own.items()),
        F.array_compact(F.array(*(filled(*item) for item in own.items()))).alias("filled_fields"),
        F.col("version.submitted_at").alias("profile_submitted_at"))
