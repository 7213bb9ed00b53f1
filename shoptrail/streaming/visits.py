"""Streaming sessionization: split unbounded sessions into visits at inactivity gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.time import minutes, period_number
from shoptrail.operators.frames import union_all
from shoptrail.storage.scratch import materialize
from shoptrail.storage.table import Table, daily_partitioning
from shoptrail.storage.warehouse import Warehouse
from shoptrail.streaming.runner import drain

VISIT_GAP_MINUTES = 30


def track_visits(
    browser: DataFrame,
    warehouse: Warehouse,
    progress: str,
    gap_minutes: int = VISIT_GAP_MINUTES,
) -> Table:
    """Maintain a table of visits. A late event can extend an existing visit or merge two."""
    table = warehouse.table(
        "marts/visits",
        "click_id string, started_at timestamp_ntz, ended_at timestamp_ntz, events bigint",
        daily_partitioning("started_at"),
        ["click_id"],
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        if table.has_applied(load_id):
            return
        existing = table.matching(batch.select("click_id").distinct())
        spans = union_all([existing, _preaggregate_spans(batch, gap_minutes)])
        visits = materialize(merge_spans(spans, gap_minutes))
        stale_keys = existing.subtract(visits).select("click_id", "started_at")
        table.replace(
            stale_keys, visits.join(existing, table.columns, "left_anti"), load_id
        )

    events = browser.where((F.col("click_id") != "") & F.isnotnull("event_timestamp"))
    drain(events.select("click_id", "event_timestamp"), progress, process_batch)
    return table


def merge_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each session's time spans that overlap or are at most ``gap_minutes`` apart."""
    window_spec = Window.partitionBy("click_id").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause", F.col("started_at") > max_previous_end + minutes(gap_minutes)
        )
        .withColumn("visit", F.count_if("after_pause").over(window_spec))
        .groupBy("click_id", "visit")
        .agg(*_span_bounds("started_at", "ended_at"), F.sum("events").alias("events"))
        .drop("visit")
    )


def _preaggregate_spans(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate each session's events into ``gap_minutes`` buckets, which never span two visits.

    This reduces even the busiest session to a few dozen rows per day.
    """
    return (
        events.groupBy(
            "click_id", period_number("event_timestamp", gap_minutes).alias("period")
        )
        .agg(
            *_span_bounds("event_timestamp", "event_timestamp"),
            F.count("*").alias("events"),
        )
        .drop("period")
    )


def _span_bounds(start: str, end: str) -> list[Column]:
    return [F.min(start).alias("started_at"), F.max(end).alias("ended_at")]
