"""Incremental summary tables that let an hourly run avoid scanning the full warehouse history.

Each function refreshes its summary for the hours that have changed and returns its rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from shoptrail.analytics import monitoring, refresh
from shoptrail.functions.time import start_of_hour
from shoptrail.schemas import BATCH_HOUR, Feed
from shoptrail.storage.summary import IncrementalSummary
from shoptrail.storage.table import LOAD_ID, Table, daily_partitioning
from shoptrail.storage.warehouse import Warehouse

_SOURCE_LOAD = "source_load"


def distinct_rows(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the distinct rows per batch hour and load for a feed with many duplicates."""

    def summarise(df: DataFrame) -> DataFrame:
        return df.select(*feed.columns, BATCH_HOUR, LOAD_ID).distinct()

    name = f"distinct_{feed.name}"
    return _summarise_by_load(
        warehouse, name, warehouse.raw(feed), feed.table_schema, summarise
    )


def session_hours(warehouse: Warehouse) -> DataFrame:
    """Return ``refresh.session_hours`` of core for each load."""
    summarise = partial(refresh.session_hours, also_by=[LOAD_ID])
    return _summarise_by_load(
        warehouse, "session_hours", warehouse.core, refresh.HOUR_SCHEMA, summarise
    )


def events_per_batch(warehouse: Warehouse) -> DataFrame:
    """Return core row counts by batch hour and event-time hour."""

    def summarise(core: DataFrame) -> DataFrame:
        counts = core.groupBy(
            BATCH_HOUR, start_of_hour("event_timestamp").alias("hr")
        ).count()
        return counts.withColumnRenamed("count", "cnt")

    schema = f"{BATCH_HOUR} timestamp_ntz, hr timestamp_ntz, cnt bigint"
    table = warehouse.table("state/events_per_batch", schema)
    return IncrementalSummary(warehouse.core, table, summarise).refreshed()


def batch_counts(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return a raw table's row counts by batch hour."""
    schema = f"{BATCH_HOUR} timestamp_ntz, table_name string, cnt bigint"
    table = warehouse.table(f"state/{feed.kind}_counts", schema)
    summarise = partial(monitoring.batch_counts, feed=feed)
    return IncrementalSummary(warehouse.raw(feed), table, summarise).refreshed()


def _summarise_by_load(
    warehouse: Warehouse,
    name: str,
    source: Table,
    schema: str,
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Refresh and return a summary that preserves the load id of its source rows."""

    def summarise_with_source_load(df: DataFrame) -> DataFrame:
        return summarise(df).withColumnRenamed(LOAD_ID, _SOURCE_LOAD)

    partitioning = daily_partitioning(BATCH_HOUR)
    table = warehouse.table(
        f"state/{name}", f"{schema}, {_SOURCE_LOAD} string", partitioning, ["click_id"]
    )
    return (
        IncrementalSummary(source, table, summarise_with_source_load)
        .refreshed()
        .withColumnRenamed(_SOURCE_LOAD, LOAD_ID)
    )
