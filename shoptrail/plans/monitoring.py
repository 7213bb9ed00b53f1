"""Queries that monitor ingestion health and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import estimates, monitoring
from shoptrail.schemas import BROWSER, GEO
from shoptrail.sources.tables import read_feed, read_raw
from shoptrail.storage.warehouse import Warehouse


def raw_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write row counts per raw table and batch hour, and return them sorted."""
    mart = Warehouse.in_scratch(spark).raw_monitoring
    mart.overwrite(monitoring.raw_counts(read_raw(spark, data_dir)))
    return mart.read().orderBy(*mart.sort_by)


def duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows per table and batch hour, and flag hours that were loaded twice."""
    return monitoring.duplicate_loads(read_raw(spark, data_dir))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with on-time, late, missing or multiple matches per side feed and batch hour."""
    return monitoring.join_coverage(read_raw(spark, data_dir))


def orphan_side_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location, geo and device rows with no matching browser event."""
    return monitoring.orphan_side_rows(read_raw(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of event ingestion lag in hours."""
    return monitoring.late_arrivals(read_feed(spark, data_dir, BROWSER))


def load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed's hourly volume as missing, low, high or normal."""
    return monitoring.load_anomalies(read_raw(spark, data_dir))


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses that account for more than 0.2% of geo rows, with approximate counts."""
    return estimates.frequent_ip_addresses(read_feed(spark, data_dir, GEO))
