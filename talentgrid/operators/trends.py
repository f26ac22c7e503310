"""Score-history velocity, per-domain trends and forecasts, and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.functions.expressions import clamp, r1, r2, unit_hash, utc_month
from talentgrid.functions.history import parse_history, velocity_columns

TREND_BANDS = [(0.5, "Emerging")]
TREND_FALLING = (-0.5, "Declining")
# Forecast outlook: (velocity above, trend, status), tested in order.
FORECAST_RISING = [(1.5, "Exponential", "High Demand"), (0.3, "Rising", "Growing")]
FORECAST_FALLING = (-0.3, "Declining", "Monitor")
FORECAST_FLAT = ("Stable", "Sustainable")
MONTHS_PER_YEAR = 12.0


def history_velocity(clean: DataFrame, key: str = "profile_id",
                     history: str = "skill_history") -> DataFrame:
    """Per worker: history length and its trend and forecast slopes."""
    v = velocity_columns(history)
    return clean.select(key, v["points"].alias("points"),
                        v["trend_slope"].alias("trend_slope"),
                        v["forecast_slope"].alias("forecast_slope"))


def with_velocity(clean: DataFrame, history: str = "skill_history") -> DataFrame:
    v = velocity_columns(history)
    return clean.withColumns({"trend_slope": v["trend_slope"],
                              "forecast_slope": v["forecast_slope"]})


def skill_trends(clean: DataFrame) -> DataFrame:
    """Per domain: Emerging / Stable / Declining from the mean trend slope
    (0 when no profile has one) and the yearly growth rate."""
    v = F.coalesce(F.col("v"), F.lit(0.0))
    per_domain = with_velocity(clean).groupBy("domain").agg(F.avg("trend_slope").alias("v"))
    trend = (F.when(v > F.lit(TREND_BANDS[0][0]), F.lit(TREND_BANDS[0][1]))
             .when(v < F.lit(TREND_FALLING[0]), F.lit(TREND_FALLING[1]))
             .otherwise(F.lit("Stable")))
    return per_domain.select("domain", trend.alias("trend"),
                             r1(F.lit(MONTHS_PER_YEAR) * v).alias("growth_rate"))


def skill_forecast(clean: DataFrame) -> DataFrame:
    """Per domain: outlook trend and status from the mean forecast slope, and
    the yearly velocity. No future values are projected."""
    v = F.coalesce(F.col("v"), F.lit(0.0))
    per_domain = with_velocity(clean).groupBy("domain").agg(F.avg("forecast_slope").alias("v"))
    trend = status = None
    for threshold, t, s in FORECAST_RISING:
        cond = v > F.lit(threshold)
        trend = F.when(cond, F.lit(t)) if trend is None else trend.when(cond, F.lit(t))
        status = F.when(cond, F.lit(s)) if status is None else status.when(cond, F.lit(s))
    falling = v < F.lit(FORECAST_FALLING[0])
    trend = trend.when(falling, F.lit(FORECAST_FALLING[1])).otherwise(F.lit(FORECAST_FLAT[0]))
    status = status.when(falling, F.lit(FORECAST_FALLING[2])).otherwise(F.lit(FORECAST_FLAT[1]))
    return per_domain.select("domain", trend.alias("trend"), status.alias("status"),
                             r2(F.lit(MONTHS_PER_YEAR) * v).alias("velocity"))


ROWS_PER_SAMPLE_BUCKET = 2_000_000
MIN_SAMPLE_BUCKETS = 64


def sample_per_group(df: DataFrame, group: str = "domain", k: int = 100, seed: int = 42,
                     key: str = "profile_id", buckets: int | None = None) -> DataFrame:
    """Exactly min(k, n) distinct rows per group, chosen by a seeded hash of
    the key (so the sample does not depend on partitioning).

    A bottom-k by hash in two stages. A window over a whole group would sort
    a hot group in one task, so rows are first shuffled by (group, hash
    bucket of the key), with about one bucket per two million rows of the
    table (at least 64): even a group holding most rows is spread so that no
    reducer sorts more than a few million, and each keeps its k smallest
    hashes. The final per-group ranking sees at most buckets x k candidates
    per group. The result is exact (the k smallest of a union are among the
    k smallest of each part) and whole: every group gets its min(k, n) rows.
    """
    scored = df.select(key, group, unit_hash(key, seed).alias("_h"))
    if buckets is None:
        buckets = max(MIN_SAMPLE_BUCKETS, -(-df.count() // ROWS_PER_SAMPLE_BUCKET))
    w1 = Window.partitionBy(group, "_b").orderBy("_h", key)
    stage1 = (scored.withColumn("_b", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
              .withColumn("_r", F.row_number().over(w1))
              .filter(F.col("_r") <= k).drop("_r", "_b"))
    w2 = Window.partitionBy(group).orderBy("_h", key)
    return (stage1.withColumn("_r", F.row_number().over(w2))
            .filter(F.col("_r") <= k).select(key, group))


def skill_evolution(clean: DataFrame, months_ahead: int = 60) -> DataFrame:
    """Mean skill per domain and month from score histories, then a forecast for each domain.

    The last score of a history belongs to the UTC month of ``submitted_at`` and every one
    before it to the month before. The forecast starts after the latest month of any
    submission. It goes on from the domain's mean skill score by its mean monthly velocity,
    within 0-100; ``workers`` is null there. Unreadable histories are skipped.
    """
    scores = F.reverse(parse_history("skill_history"))
    past = (clean.select("domain", utc_month("submitted_at").alias("last"), F.posexplode(scores).alias("back", "score"))
            .where("score is not null")
            .groupBy("domain", F.add_months("last", -F.col("back")).alias("month"))
            .agg(F.avg("score").alias("skill"), F.count("*").alias("workers"))
            .select("domain", "month", F.lit(False).alias("is_forecast"), "skill", "workers"))
    now = clean.agg(F.max(utc_month("submitted_at")).alias("now"))  # one row
    domains = clean.groupBy("domain").agg(
        F.avg("skill_score").alias("mean"),
        F.coalesce(F.avg(velocity_columns("skill_history")["forecast_slope"]), F.lit(0.0)).alias("velocity"))
    ahead = (domains.crossJoin(now).select("*", F.explode(F.sequence(F.lit(1), F.lit(months_ahead))).alias("n"))
             .select("domain", F.add_months("now", F.col("n")).alias("month"), F.lit(True).alias("is_forecast"),
                     clamp(F.col("mean") + F.col("n") * F.col("velocity"), 0, 100).alias("skill"),
                     F.lit(None).cast("long").alias("workers")))
    return past.unionByName(ahead)
