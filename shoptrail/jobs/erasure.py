"""Erase inactive users and their sessions from the warehouse tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.defaults import with_defaults
from shoptrail.functions.pages import fold_case
from shoptrail.functions.time import utc_literal
from shoptrail.jobs.repair import repair_warehouse
from shoptrail.operators.frames import union_all
from shoptrail.operators.lookup import matching
from shoptrail.schemas import BATCH_HOUR, BROWSER, DEVICE, FEEDS, GEO, LOCATION
from shoptrail.session import run_concurrently
from shoptrail.storage.scratch import materialize, scratch_scope
from shoptrail.storage.warehouse import Warehouse
from shoptrail.streaming import summaries

_USER = "user_custom_id"


def erase_inactive_users(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Erase users last seen before ``cutoff`` and return each table's row count before and after.

    User addresses are compared ignoring surrounding spaces and ASCII case. A user's device rows
    are deleted along with all rows of their sessions, including sessions shared with another user.
    Only partitions with deleted rows are rewritten. Archives and quarantined lines are unchanged.
    """
    counts_before_df = _row_counts(warehouse, "rows_before")
    with scratch_scope(warehouse.spark):
        for feed in FEEDS:
            warehouse.raw(feed).recover()
        inactive_df = materialize(
            _find_inactive_user_sessions(warehouse.raw(DEVICE).read(), cutoff)
        )
        session_ids_df = inactive_df.select("click_id").where("click_id != ''")
        browser_df = warehouse.raw(BROWSER).read()
        event_ids_df = matching(browser_df, session_ids_df).select("event_id")
        event_ids_df = materialize(event_ids_df.where("event_id != ''").distinct())
        # After hourly loads or an interrupted run, any session may be inconsistent, so repair all.
        affected_df = (
            _affected_sessions(browser_df, session_ids_df, event_ids_df)
            if warehouse.is_in_line()
            else None
        )
        # Delete from each table before the table its keys were looked up in, so that a retry
        # after an interruption can still find the remaining rows.
        warehouse.raw(LOCATION).delete(event_ids_df)
        deletions = [
            partial(warehouse.raw(feed).delete, session_ids_df)
            for feed in (BROWSER, GEO)
        ]
        run_concurrently(warehouse.spark, deletions)
        warehouse.raw(DEVICE).delete(session_ids_df)
        warehouse.raw(DEVICE).delete(inactive_df.select(_USER))

        repair_warehouse(warehouse, affected_df)
        refreshes = [
            partial(summaries.distinct_rows, warehouse, feed) for feed in (DEVICE, GEO)
        ]
        run_concurrently(
            warehouse.spark, [*refreshes, partial(summaries.session_hours, warehouse)]
        )
    return counts_before_df.join(_row_counts(warehouse, "rows_after"), "table_name")


def _find_inactive_user_sessions(device_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the unnormalized addresses and the session ids of inactive users."""
    user_sessions_df = materialize(
        device_df.groupBy(_USER, "click_id")
        .agg(F.max(BATCH_HOUR).alias("last_seen"))
        .withColumn("user", fold_case(f"trim({_USER})"))
        .where("user != ''")
    )
    active_users_df = (
        user_sessions_df.where(F.col("last_seen") >= utc_literal(cutoff))
        .select("user")
        .distinct()
    )
    return user_sessions_df.join(active_users_df, "user", "left_anti").select(
        _USER, "click_id"
    )


def _affected_sessions(
    browser_df: DataFrame, session_ids_df: DataFrame, event_ids_df: DataFrame
) -> DataFrame:
    """Return the erased sessions and those that lose location rows through a shared event id."""
    linked_sessions_df = with_defaults(matching(browser_df, event_ids_df), ["click_id"])
    return materialize(session_ids_df.union(linked_sessions_df).distinct())


def _row_counts(warehouse: Warehouse, count_col: str) -> DataFrame:
    tables = {
        **{feed.table_name: warehouse.raw(feed) for feed in FEEDS},
        "core_events": warehouse.core,
        "purchases_mart": warehouse.purchases,
        "purchases_by_product": warehouse.first_purchases,
    }
    count_dfs = (
        table.read().agg(F.lit(name).alias("table_name"), F.count("*").alias(count_col))
        for name, table in tables.items()
    )
    return materialize(union_all(count_dfs))
