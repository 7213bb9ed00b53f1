"""Queries that list, validate and ingest landed archives."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import monitoring
from shoptrail.jobs import ingest
from shoptrail.schemas import BATCH_HOUR, BROWSER, DEVICE, GEO, LOCATION, Feed
from shoptrail.sources import archives, records
from shoptrail.sources.tables import read_archives
from shoptrail.storage.warehouse import Warehouse

SCAN_START = datetime(2025, 4, 3, 1)
SCAN_END = datetime(2025, 4, 3, 5)


def archive_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed path against the layout and parse its root, batch hour and file name."""
    parsed_paths = archives.parse_paths(read_archives(spark, data_dir))
    return parsed_paths.select("path", "valid", "root", BATCH_HOUR, "file_name")


def missing_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected archives that have not landed."""
    return archives.find_missing_archives(read_archives(spark, data_dir))


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archive member with its batch hour, raw table and line count."""
    return archives.build_manifest(read_archives(spark, data_dir))


def archive_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SCAN_START,
    end: datetime = SCAN_END,
) -> DataFrame:
    """Read all lines for batch hours in ``[start, end)`` without opening other archives."""
    return archives.read_text_lines(
        archives.filter_by_hour_range(read_archives(spark, data_dir), start, end)
    )


def bad_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that would fail ingestion and return their source and rejection reason."""
    warehouse = Warehouse.in_scratch(spark)
    ingest.quarantine_bad_lines(read_archives(spark, data_dir), warehouse)
    return warehouse.quarantine.read().drop("line")


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count JSON fields and value types per feed and hour to detect schema drift."""
    return records.count_field_types(
        archives.read_raw_lines(read_archives(spark, data_dir))
    )


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid folders into the four raw tables and report each folder's status."""
    warehouse = Warehouse.in_scratch(spark)
    ingest.load(ingest.inspect_delivery(read_archives(spark, data_dir)), warehouse)
    return warehouse.folder_reports.read()


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archives and reconcile each table's row count against its source line count."""
    warehouse = Warehouse.in_scratch(spark)
    delivery = ingest.inspect_delivery(read_archives(spark, data_dir))
    warehouse.append_raw(delivery.raw())
    return monitoring.reconcile(delivery.line_counts(), warehouse.read_raw())


def load_browser_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the browser feed into a typed raw table."""
    return _load_feed(spark, data_dir, BROWSER)


def load_location_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the location feed (pages and UTM tags) into a typed raw table."""
    return _load_feed(spark, data_dir, LOCATION)


def load_device_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the device feed (devices and users) into a typed raw table."""
    return _load_feed(spark, data_dir, DEVICE)


def load_geo_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the geo feed into a typed raw table."""
    return _load_feed(spark, data_dir, GEO)


def _load_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    table = Warehouse.in_scratch(spark).raw(feed)
    table.append(ingest.inspect_delivery(read_archives(spark, data_dir)).rows(feed))
    return table.read()
