"""Fully rebuild warehouse tables, overwriting their existing data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from shoptrail.analytics import estimates, funnel
from shoptrail.analytics.core import core_events
from shoptrail.schemas import BATCH_HOUR, GEO, Feed, RawTables
from shoptrail.session import run_concurrently
from shoptrail.storage.scratch import scratch_scope
from shoptrail.storage.table import BY_BATCH_HOUR
from shoptrail.storage.warehouse import Warehouse
from shoptrail.streaming import first_purchases
from shoptrail.streaming.marts import refresh_counts

# A fully rebuilt core has every combination of a session's geo and device rows. Only an event's
# last duplicate can become a purchase, and sorting by these columns does not change its item
# attributes.
_UNUSED_TIE_BREAKERS = (*GEO.attributes, "user_domain_id", BATCH_HOUR)


def store_raw(warehouse: Warehouse, raw: RawTables) -> None:
    """Overwrite the warehouse's raw tables with ``raw``."""

    def write_feed(feed: Feed, df: DataFrame) -> None:
        warehouse.raw(feed).overwrite(df, grouped=BY_BATCH_HOUR.is_grouped(df))

    run_concurrently(
        warehouse.spark, [partial(write_feed, feed, df) for feed, df in raw.by_feed()]
    )


def bootstrap(warehouse: Warehouse, raw: RawTables, *, all_marts: bool = False) -> None:
    """Initialize a warehouse's raw tables, core and purchases from historical data.

    The other marts are built if ``all_marts`` is set or the warehouse already had them.
    """
    writes = [
        partial(write, warehouse, raw)
        for write in (store_raw, _store_core_and_purchases)
    ]
    run_concurrently(warehouse.spark, writes)
    warehouse.mark_in_line()
    if all_marts or first_purchases.is_built(warehouse):
        derive_marts(warehouse)


def rebuild(warehouse: Warehouse) -> None:
    """Recompute core and all batch marts from the warehouse's raw tables."""
    raw = warehouse.read_raw()
    warehouse.session_sketches.overwrite(estimates.hourly_session_sketches(raw.browser))
    _store_core_and_purchases(warehouse, raw)
    warehouse.mark_in_line()
    derive_marts(warehouse)


def derive_marts(warehouse: Warehouse) -> None:
    """Refresh the other marts. The purchases must already match a full recomputation from core."""
    build_first_purchases = partial(
        first_purchases.build, warehouse, warehouse.purchases.read()
    )
    run_concurrently(
        warehouse.spark, [build_first_purchases, partial(refresh_counts, warehouse)]
    )


def _store_core_and_purchases(warehouse: Warehouse, raw: RawTables) -> None:
    """Write core, then derive purchases from the stored table so the feeds are joined only once."""
    with scratch_scope(warehouse.spark):
        warehouse.core.overwrite(core_events(raw, by_hour=True), grouped=True)
        converted_df = funnel.prefilter_converted_rows(
            warehouse.core.read().drop(*_UNUSED_TIE_BREAKERS)
        )
        warehouse.purchases.overwrite(funnel.purchases(converted_df))
