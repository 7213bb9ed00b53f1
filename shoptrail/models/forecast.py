"""Forecast a day's hourly event counts for each traffic source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.time import hours, utc_literal
from shoptrail.storage.scratch import materialize

LEVEL_DAYS = 7
PROFILE_DAYS = 28
# Prior strength: at this many events, a source's hourly profile and the global one weigh equally.
PROFILE_PRIOR_EVENTS = 10_000


def traffic_forecast(
    events: DataFrame,
    day: date,
    level_days: int = LEVEL_DAYS,
    profile_days: int = PROFILE_DAYS,
) -> DataFrame:
    """Return forecast and actual counts per source and hour of ``day``, fit only on earlier days.

    The forecast is the source's mean daily volume over the past ``level_days``, distributed by its
    hourly profile over the past ``profile_days``. Profiles of low-volume sources are shrunk heavily
    toward the global profile.
    """
    age = F.datediff(F.lit(day), F.to_date("event_timestamp")).alias("age")
    counts = materialize(
        events.groupBy("utm_source", age, F.hour("event_timestamp").alias("hour"))
        .count()
        .where("age >= 0")
    )
    days_of_history, global_profile = _compute_hourly_profile(counts, profile_days)

    def sum_by_hour(age_filter: str) -> Column:
        sums = (
            f"sum(if(hour = {hour} AND age {age_filter}, count, 0))"
            for hour in range(24)
        )
        return F.expr(f"array({', '.join(sums)})")

    source_stats = (
        counts.groupBy("utm_source")
        .agg(
            F.max("age").alias("oldest"),
            F.expr(f"sum(if(age BETWEEN 1 AND {level_days}, count, 0))").alias(
                "recent"
            ),
            F.expr(f"sum(if(age BETWEEN 1 AND {profile_days}, count, 0))").alias(
                "evidence"
            ),
            sum_by_hour(f"BETWEEN 1 AND {profile_days}").alias("own_profile"),
            sum_by_hour("= 0").alias("actuals"),
        )
        .where("oldest > 0")
    )
    hour = F.col("hour")
    prior_count = PROFILE_PRIOR_EVENTS * F.lit(global_profile)[hour]
    share = (F.col("own_profile")[hour] + prior_count) / (
        F.col("evidence") + PROFILE_PRIOR_EVENTS
    )
    return source_stats.select(
        "*", F.posexplode("actuals").alias("hour", "actual")
    ).select(
        "utm_source",
        (utc_literal(day) + hours(hour)).alias("hr"),
        "actual",
        (F.col("recent") / min(days_of_history, level_days) * share).alias("forecast"),
    )


def _compute_hourly_profile(
    counts: DataFrame, profile_days: int
) -> tuple[int, list[float]]:
    """Return the number of days of history and each hour's share of typical daily volume."""
    hourly_stats = (
        counts.where("age > 0")
        .groupBy("hour")
        .agg(F.max("age"), F.expr(f"sum(if(age <= {profile_days}, count, 0))"))
        .collect()
    )
    volumes = [1] * 24
    for hour, _, volume in hourly_stats:
        volumes[hour] += volume
    days_of_history = max((age for _, age, _ in hourly_stats), default=1)
    return days_of_history, [volume / sum(volumes) for volume in volumes]
