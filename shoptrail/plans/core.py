"""Queries that build, maintain and repair the denormalized core event table."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import core, dashboard
from shoptrail.jobs import ingest, rebuild, repair, views
from shoptrail.plans.inputs import ShopInputs
from shoptrail.schemas import BROWSER, DEVICE, GEO, LOCATION
from shoptrail.session import run_concurrently
from shoptrail.sources.tables import read_archives, read_feed, read_raw, stream_feed
from shoptrail.storage.warehouse import Warehouse
from shoptrail.streaming.core import maintain_core
from shoptrail.streaming.marts import maintain_events_per_hour


def core_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the core table: browser events enriched with page, UTM, geo, device and user data."""
    table = Warehouse.in_scratch(spark).core
    table.overwrite(ShopInputs(spark, data_dir).core_by_hour(), grouped=True)
    return table.read()


def core_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build core by joining each streamed browser event to side rows loaded by its batch hour."""
    warehouse = Warehouse.in_scratch(spark)
    raw = read_raw(spark, data_dir)._replace(
        browser=stream_feed(spark, data_dir, BROWSER)
    )
    maintain_core(raw, warehouse.core, warehouse.progress("core"))
    return warehouse.core.read()


def core_live_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the core view, ingest pending archives, and read the view including the new rows."""
    warehouse = Warehouse.in_scratch(spark)
    _, delivery = run_concurrently(
        spark,
        [
            lambda: rebuild.store_raw(warehouse, read_raw(spark, data_dir)),
            lambda: ingest.inspect_delivery(read_archives(spark, data_dir)),
        ],
    )
    view_name = f"core_events_{uuid4().hex}"
    views.create_core_view(warehouse, view_name)
    warehouse.append_raw(delivery.raw())
    return views.read_view(spark, view_name)


def core_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving side-feed rows into core and report the changes per batch hour."""
    inputs = ShopInputs(spark, data_dir)
    table = Warehouse.in_scratch(spark).core
    table.overwrite(inputs.core_by_hour(as_loaded=True), grouped=True)
    return repair.repair_core(table, inputs.core_by_hour())


def events_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart of core row counts per event-time hour."""
    mart = Warehouse.in_scratch(spark).events_per_hour
    mart.overwrite(dashboard.events_per_hour(ShopInputs(spark, data_dir).core()))
    return mart.read()


def events_per_hour_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly event counts from a stream of new core rows."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.core.append(
        ShopInputs(spark, data_dir).core_by_hour(as_loaded=True), grouped=True
    )
    maintain_events_per_hour(warehouse, warehouse.progress("events_per_hour"))
    return warehouse.events_per_hour.read()


def geo_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's distinct geo records with their earliest batch hour."""
    return core.prepare_side_feed(read_feed(spark, data_dir, GEO), GEO)


def device_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's distinct device and user records with their earliest batch hour."""
    return core.prepare_side_feed(read_feed(spark, data_dir, DEVICE), DEVICE)


def join_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join browser events to the location feed (pages and UTM tags) only."""
    return core.core_events(read_raw(spark, data_dir), sides=[LOCATION])


def join_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join browser events to the geo feed only."""
    return core.core_events(read_raw(spark, data_dir), sides=[GEO])


def join_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join browser events to the device feed (devices and users) only."""
    return core.core_events(read_raw(spark, data_dir), sides=[DEVICE])
