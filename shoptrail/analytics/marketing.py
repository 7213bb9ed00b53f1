"""Traffic and sales breakdowns by campaign, region and the buyer's local hour.

Each function takes sessions (one row each, with attributes from the first event) and purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analytics.orders import order_totals, sales_per_session
from shoptrail.functions.zones import local_hour
from shoptrail.operators.skew import HotKeys, find_hot_keys, join_one_per_key
from shoptrail.storage.scratch import materialize

CAMPAIGN_COLUMNS = ("utm_source", "utm_medium", "utm_campaign")
PLACE_COLUMNS = ("geo_country", "geo_region_name")
UNKNOWN_HOUR = -1


def campaign_conversion(summaries: DataFrame, purchases: DataFrame) -> DataFrame:
    """Aggregate sessions, bounces, sales and conversion rate per campaign."""
    return (
        summaries.join(sales_per_session(purchases), "click_id", "left")
        .groupBy(*CAMPAIGN_COLUMNS)
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("events") == 1).alias("bounces"),
            F.count("orders").alias("buying_sessions"),
            *_sales_aggregates(),
        )
        .withColumn("conversion_rate", F.col("buying_sessions") / F.col("sessions"))
    )


def sales_by_region(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Aggregate sessions and sales per region, ranked by order count within each country."""
    region_sales = materialize(
        sessions.join(sales_per_session(purchases), "click_id", "left")
        .groupBy(*PLACE_COLUMNS)
        .agg(F.count("*").alias("sessions"), *_sales_aggregates())
    )
    # Rank over distinct order counts, which are few even when a country has many regions.
    country_window = Window.partitionBy("geo_country").orderBy(F.desc("orders"))
    rank = 1 + F.sum("count").over(country_window) - F.col("count")
    ranks = (
        region_sales.groupBy("geo_country", "orders")
        .count()
        .withColumn("country_rank", rank.cast("int"))
    )
    return region_sales.join(ranks, ["geo_country", "orders"]).select(
        *region_sales.columns, "country_rank"
    )


def sales_by_local_hour(
    sessions: DataFrame, purchases: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Count orders and items by hour of day in the session's time zone (-1 if unknown)."""
    if hot is None:
        hot = find_hot_keys(purchases, "click_id")
    timezones = sessions.select("click_id", "geo_timezone")
    hour = local_hour(purchases.sparkSession, "confirmation_time", "geo_timezone")
    return (
        join_one_per_key(order_totals(purchases), [timezones], hot)
        .groupBy(F.coalesce(hour, F.lit(UNKNOWN_HOUR)).alias("local_hour"))
        .agg(F.count("*").alias("orders"), F.sum("items").alias("items"))
    )


def _sales_aggregates() -> list[Column]:
    return [F.zeroifnull(F.sum(name)).alias(name) for name in ("orders", "items")]
