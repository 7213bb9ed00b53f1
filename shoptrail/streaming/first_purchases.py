"""Incrementally maintain the first purchases mart so it matches a full recomputation from core.

The purchases mart retains purchases that late events have invalidated. Their keys are tracked in
a small state table, and first purchases are derived from the remaining purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics import funnel
from shoptrail.analytics.refresh import (
    find_affected_views,
    compute_purchase_upserts,
    recompute_affected_purchases,
)
from shoptrail.operators.lookup import matching, bloom_filter_rows
from shoptrail.schemas import PURCHASE_KEY, schema_of
from shoptrail.session import run_concurrently
from shoptrail.storage.files import JsonStateStore
from shoptrail.storage.scratch import materialize
from shoptrail.storage.table import Table, daily_partitioning
from shoptrail.storage.warehouse import Warehouse

_KEY = list(PURCHASE_KEY)


def is_built(warehouse: Warehouse) -> bool:
    """Return whether the mart has been built. Once built, every purchases refresh updates it."""
    return _note(warehouse).read().get("built", False)


def build(warehouse: Warehouse, bought: DataFrame | None = None) -> None:
    """Fully rebuild the mart. ``bought`` is ``funnel.purchases`` of core, if already computed."""
    if bought is None:
        bought = materialize(funnel.purchases(warehouse.core.read()))
    _note(warehouse).write({"built": False})
    warehouse.first_purchases.overwrite(funnel.first_purchases(bought))
    _undone_purchases_table(warehouse).overwrite(
        _find_stale_keys(warehouse.purchases.read(), bought)
    )
    _note(warehouse).write({"built": True})


def ensure_built(warehouse: Warehouse) -> None:
    if not is_built(warehouse):
        build(warehouse)


def refresh_with_purchases(
    warehouse: Warehouse,
    context_df: DataFrame,
    is_new: Column,
    load_id: str,
    one_hour: bool = False,
) -> None:
    """Upsert purchases and update the mart, given the output of ``select_refresh_context``.

    Safe to retry: neither result depends on which tables an interrupted attempt already changed.
    """
    purchases = warehouse.purchases
    mart = warehouse.first_purchases
    stale_keys_table = _undone_purchases_table(warehouse)
    for table in (purchases, mart, stale_keys_table):
        table.recover()
    views, upserts, recomputed = run_concurrently(
        warehouse.spark,
        [
            lambda: materialize(
                find_affected_views(context_df).select(*_KEY, "page_url").distinct()
            ),
            lambda: materialize(
                compute_purchase_upserts(context_df, is_new, one_hour=one_hour)
            ),
            lambda: (
                None
                if one_hour
                else materialize(recompute_affected_purchases(context_df))
            ),
        ],
    )
    # In a single-hour refresh, no later hour can have invalidated any of the upserts.
    recomputed = upserts if one_hour else recomputed
    keys = views.select(*_KEY)
    products = views.select("click_id", "page_url")

    def compute_first_purchases() -> DataFrame:
        excluded_keys = bloom_filter_rows(
            stale_keys_table.read(), views.select("click_id")
        ).union(keys)
        unaffected = matching(purchases.read(), products).join(
            excluded_keys, _KEY, "left_anti"
        )
        return materialize(funnel.first_purchases(recomputed.unionByName(unaffected)))

    def compute_stale_keys() -> DataFrame:
        upserted = purchases.matching(keys).unionByName(
            upserts.join(keys, _KEY, "left_semi")
        )
        return materialize(_find_stale_keys(upserted, recomputed))

    updated, stale_keys, existing = run_concurrently(
        warehouse.spark,
        [
            compute_first_purchases,
            compute_stale_keys,
            lambda: materialize(matching(mart.read(), products)),
        ],
    )
    run_concurrently(
        warehouse.spark,
        [
            lambda: purchases.upsert(upserts, _KEY, load_id),
            lambda: stale_keys_table.replace(keys, stale_keys),
            lambda: mart.replace(
                existing.subtract(updated), updated.subtract(existing)
            ),
        ],
    )


def _find_stale_keys(existing: DataFrame, bought: DataFrame) -> DataFrame:
    return existing.select(*_KEY).distinct().join(bought, _KEY, "left_anti")


def _undone_purchases_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "state/undone_purchases", schema_of(_KEY), daily_partitioning("event_timestamp")
    )


def _note(warehouse: Warehouse) -> JsonStateStore:
    return JsonStateStore(warehouse.spark, f"{warehouse.root}/state", "first_purchases")
