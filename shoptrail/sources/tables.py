"""Input tables, each a Parquet file or folder named ``<name>.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.schemas import ARCHIVE_SCHEMA, FEEDS, FILTER_SCHEMA, Feed, RawTables
from shoptrail.storage.files import FILE_STREAM_OPTIONS, Folder

ARCHIVES_TABLE = "feed_archives"
FILTERS_TABLE = "dashboard_filters"


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return _read(spark, data_dir, feed.table_name, feed.table_schema)


def read_raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(*(read_feed(spark, data_dir, feed) for feed in FEEDS))


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed files that are stored as table rows."""
    return _read(spark, data_dir, ARCHIVES_TABLE, ARCHIVE_SCHEMA)


def read_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved dashboard filter settings."""
    return _read(spark, data_dir, FILTERS_TABLE, FILTER_SCHEMA)


def stream_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return _stream(spark, data_dir, feed.table_name, feed.table_schema)


def stream_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(spark, data_dir, ARCHIVES_TABLE, ARCHIVE_SCHEMA)


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def _stream(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    path = f"{data_dir}/{name}.parquet"
    if not Folder(spark, path).exists():
        # The streaming file source accepts a folder or a glob pattern, but not a single file path.
        path = f"{data_dir}/{{{name}.parquet}}"
    return spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS).parquet(path)
