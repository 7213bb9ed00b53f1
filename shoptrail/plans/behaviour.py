"""Visitor behaviour queries: events, sessions, pages and returning users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import estimates, navigation, sessions, users
from shoptrail.plans.inputs import ShopInputs
from shoptrail.schemas import BROWSER, CORE_COLUMNS, DEVICE
from shoptrail.sources.tables import read_feed
from shoptrail.storage.warehouse import Warehouse


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the core table to one row per event and add its funnel stage."""
    return ShopInputs(spark, data_dir).events(*CORE_COLUMNS)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per session."""
    return ShopInputs(spark, data_dir).session_summary()


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that reach product, cart, payment and confirmation, by source and device."""
    inputs = ShopInputs(spark, data_dir)
    group_cols = ("utm_source", "device_type")
    return sessions.conversion_funnel(
        inputs.events("page_url_path", *group_cols), group_cols, inputs.hot
    )


def top_paths_to_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common paths to a session's first confirmation."""
    inputs = ShopInputs(spark, data_dir)
    return sessions.top_routes(inputs.events("page_url_path"), hot=inputs.hot)


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page-to-page transitions, with each next page's share."""
    inputs = ShopInputs(spark, data_dir)
    return navigation.page_flow(inputs.events("page_url_path"), inputs.hot)


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, entries, exits, bounces and dwell time per page."""
    inputs = ShopInputs(spark, data_dir)
    return navigation.page_engagement(inputs.events("page_url_path"), inputs.hot)


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank in the page transition graph."""
    inputs = ShopInputs(spark, data_dir)
    return navigation.page_rank(inputs.events("page_url_path"), hot=inputs.hot)


def page_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visitor reaches a confirmation from each page."""
    inputs = ShopInputs(spark, data_dir)
    return navigation.conversion_probability(inputs.events("page_url_path"), inputs.hot)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning users by days since their first visit."""
    return users.retention_cohorts(ShopInputs(spark, data_dir).events("user_custom_id"))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, new and rolling seven-day active users."""
    return users.active_users(ShopInputs(spark, data_dir).events("user_custom_id"))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked user addresses and cookies into identity clusters."""
    return users.identity_clusters(read_feed(spark, data_dir, DEVICE))


def approx_session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sessions per hour, per day and overall from stored hourly sketches."""
    sketch_table = Warehouse.in_scratch(spark).session_sketches
    sketch_table.overwrite(
        estimates.hourly_session_sketches(read_feed(spark, data_dir, BROWSER))
    )
    return estimates.session_rollup(sketch_table.read())


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of dwell time per page type."""
    inputs = ShopInputs(spark, data_dir)
    return estimates.dwell_quantiles(
        navigation.page_dwell_times(inputs.events("page_url_path"), inputs.hot)
    )
