"""Queries for warehouse operations: scheduled runs, catalog publishing and user erasure."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import erasure, publish, rebuild, schedule
from shoptrail.sources.landing import ArchiveTable
from shoptrail.sources.tables import read_raw
from shoptrail.storage.scratch import new_folder
from shoptrail.storage.warehouse import Warehouse

FIRST_HOUR = datetime(2025, 4, 3, 0)
LAST_HOUR = datetime(2025, 4, 3, 6)
INACTIVE_SINCE = datetime(2025, 3, 27)


def scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    first: datetime = FIRST_HOUR,
    last: datetime = LAST_HOUR,
) -> DataFrame:
    """Process each hour in the range, updating all four marts, and return the run log."""
    warehouse = _initialize_warehouse(Warehouse.in_scratch(spark), data_dir)
    schedule.run_hours(ArchiveTable(spark, data_dir), warehouse, first, last)
    return warehouse.run_log.read().drop("failed", "files", "runs")


def warehouse_publish(
    spark: SparkSession,
    data_dir: str,
    namespace: str = "shoptrail",
    location: str | None = None,
) -> DataFrame:
    """Build a warehouse, publish it to the catalog, and describe it from a new Spark session."""
    warehouse = _initialize_warehouse(
        Warehouse(spark, location or new_folder(spark, "warehouse")), data_dir
    )
    publish.publish(warehouse, namespace)
    catalog_objects = publish.describe_published(
        spark.newSession(), warehouse, namespace
    )
    catalog_objects.write.parquet(report_path := new_folder(spark, "published"))
    return spark.read.parquet(report_path)


def inactive_user_erasure(
    spark: SparkSession, data_dir: str, cutoff: datetime = INACTIVE_SINCE
) -> DataFrame:
    """Erase users inactive since the cutoff and report each table's row count before and after."""
    return erasure.erase_inactive_users(
        _initialize_warehouse(Warehouse.in_scratch(spark), data_dir), cutoff
    )


def _initialize_warehouse(warehouse: Warehouse, data_dir: str) -> Warehouse:
    rebuild.bootstrap(warehouse, read_raw(warehouse.spark, data_dir), all_marts=True)
    return warehouse
