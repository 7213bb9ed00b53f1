"""Queries that run a streaming job over the inputs and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.schemas import BROWSER, LOCATION
from shoptrail.sources.tables import read_feed, stream_archives, stream_feed
from shoptrail.storage.warehouse import Warehouse
from shoptrail.streaming import checkouts, intake, trending, visits


def stream_folder_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each hourly folder had all four archives and how long it took to complete."""
    files = stream_archives(spark, data_dir)
    return intake.track_folder_readiness(files, *_create_stream_warehouse(spark)).read()


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate browser events and count the copies received of each."""
    browser = stream_feed(spark, data_dir, BROWSER)
    return intake.deduplicate_events(browser, *_create_stream_warehouse(spark)).read()


def stream_page_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join browser events to location rows that arrived within two batch hours of them."""
    browser, location = (
        stream_feed(spark, data_dir, feed) for feed in (BROWSER, LOCATION)
    )
    return intake.join_pages(browser, location, *_create_stream_warehouse(spark)).read()


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions into visits at inactivity gaps longer than 30 minutes."""
    return visits.track_visits(
        stream_feed(spark, data_dir, BROWSER), *_create_stream_warehouse(spark)
    ).read()


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed products in each six-hour sliding window."""
    browser = stream_feed(spark, data_dir, BROWSER)
    location = read_feed(spark, data_dir, LOCATION)
    return trending.track_trending_products(
        browser, location, *_create_stream_warehouse(spark)
    ).read()


def stream_checkout_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment page views not followed by a confirmation within 30 minutes."""
    browser = stream_feed(spark, data_dir, BROWSER)
    location = read_feed(spark, data_dir, LOCATION)
    return checkouts.track_checkout_timeouts(
        browser, location, *_create_stream_warehouse(spark)
    ).read()


def _create_stream_warehouse(spark: SparkSession) -> tuple[Warehouse, str]:
    warehouse = Warehouse.in_scratch(spark)
    return warehouse, warehouse.progress("stream")
