"""Incrementally refresh the marts as the raw tables and core change."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics.funnel import prefilter_converted_rows
from shoptrail.analytics.refresh import select_refresh_context, compute_purchase_upserts
from shoptrail.functions.time import utc_literal
from shoptrail.operators.frames import union_all
from shoptrail.schemas import BATCH_HOUR, FEEDS, PURCHASE_KEY
from shoptrail.session import run_concurrently
from shoptrail.storage.scratch import materialize
from shoptrail.storage.warehouse import Warehouse
from shoptrail.streaming import first_purchases, summaries
from shoptrail.streaming.runner import drain


def maintain_purchases(warehouse: Warehouse, progress: str) -> None:
    """Upsert purchases derived from new core rows, as if refreshed after every batch hour.

    Nothing is deleted, so a purchase invalidated by a late event remains until
    ``jobs.repair.repair_purchases`` runs. The stream only supplies the earliest changed batch hour.
    Rows are read from the table, so it does not matter how files are split into micro-batches.
    """

    def process_batch(batch: DataFrame, load_id: str) -> None:
        min_batch_hour = batch.agg(F.min(BATCH_HOUR).cast("string")).first()[0]
        if min_batch_hour is not None:
            refresh_purchases(
                warehouse, F.col(BATCH_HOUR) >= utc_literal(min_batch_hour), load_id
            )

    drain(warehouse.core.stream().select(BATCH_HOUR), progress, process_batch)


def refresh_purchases(
    warehouse: Warehouse, is_new: Column, load_id: str, one_hour: bool = False
) -> None:
    """Refresh purchases from new core rows, along with first purchases if that mart is built.

    ``one_hour`` indicates that all new rows have the same batch hour.
    """
    core = warehouse.core.scan()
    if core.where(~is_new).isEmpty():
        context_df = core.withColumn("may_change", F.lit(True))
    else:
        context_df = materialize(
            select_refresh_context(core, is_new, summaries.session_hours(warehouse))
        )

    if first_purchases.is_built(warehouse):
        first_purchases.refresh_with_purchases(
            warehouse, context_df, is_new, load_id, one_hour
        )
    else:
        upserts = compute_purchase_upserts(
            prefilter_converted_rows(context_df), is_new, one_hour=one_hour
        )
        warehouse.purchases.upsert(materialize(upserts), PURCHASE_KEY, load_id)


def maintain_events_per_hour(warehouse: Warehouse, progress: str) -> None:
    """Refresh the hourly event counts for each micro-batch of new core rows."""
    new_rows = warehouse.core.stream().select(BATCH_HOUR)
    drain(
        new_rows,
        progress,
        lambda _, load_id: refresh_events_per_hour(warehouse, load_id),
    )


def refresh_events_per_hour(warehouse: Warehouse, load_id: str | None = None) -> None:
    """Upsert the event count of every changed hour, however late its events arrived.

    Counts are also stored per batch hour and recomputed when that hour's files change. This avoids
    double-counting a replayed batch and picks up repaired or emptied core partitions.
    """
    mart = warehouse.events_per_hour
    mart.recover()
    totals = (
        summaries.events_per_batch(warehouse)
        .groupBy("hr")
        .agg(F.sum("cnt").alias("cnt"))
    )
    existing = mart.read()
    mart.replace(
        existing.subtract(totals).select("hr"), totals.subtract(existing), load_id
    )


def refresh_counts(warehouse: Warehouse) -> None:
    """Refresh the hourly event counts and the load monitoring table."""
    feed_refreshes = [
        partial(summaries.batch_counts, warehouse, feed) for feed in FEEDS
    ]
    refresh_events = partial(refresh_events_per_hour, warehouse)
    *counts, _ = run_concurrently(warehouse.spark, [*feed_refreshes, refresh_events])
    warehouse.raw_monitoring.overwrite(union_all(counts))
