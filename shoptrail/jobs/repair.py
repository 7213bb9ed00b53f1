"""Reconcile incrementally built tables with a full recomputation and report the changes.

Hourly loads never update a core row or delete a purchase, so late-arriving data makes both tables
drift slightly. A repair rewrites only the data that differs and is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics import funnel
from shoptrail.analytics.core import core_events
from shoptrail.functions.defaults import with_defaults
from shoptrail.functions.fingerprint import FINGERPRINT, fingerprint
from shoptrail.jobs.rebuild import derive_marts
from shoptrail.operators.frames import union_all
from shoptrail.operators.lookup import matching, bloom_filter_rows
from shoptrail.schemas import BATCH_HOUR, PURCHASE_KEY, SIDE_FEEDS, RawTables
from shoptrail.storage.scratch import materialize, new_folder, scratch_scope
from shoptrail.storage.table import BY_BATCH_HOUR, Table
from shoptrail.storage.warehouse import Warehouse


def repair_warehouse(
    warehouse: Warehouse, session_ids_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Reconcile core and all marts with the raw tables, and return the core and purchase reports.

    If only some sessions can be inconsistent, pass ``session_ids_df`` to recompute just those.
    """
    raw = warehouse.read_raw()
    core = warehouse.core
    mart = warehouse.purchases
    if session_ids_df is None:
        core_report_df = repair_core(core, core_events(raw, by_hour=True))
        purchases_df = funnel.purchases(funnel.prefilter_converted_rows(core.read()))
    else:
        core.recover()
        mart.recover()
        recomputed_df = materialize(
            core_events(_filter_raw_by_sessions(raw, session_ids_df))
        )
        core_report_df = repair_core(
            core, core.replaced(core.read(), session_ids_df, recomputed_df)
        )
        purchases_df = mart.replaced(
            mart.read(), session_ids_df, funnel.purchases(recomputed_df)
        )
    purchase_report_df = repair_purchases(mart, purchases_df)
    warehouse.mark_in_line()
    derive_marts(warehouse)
    return core_report_df, purchase_report_df


def repair_core(core: Table, expected_df: DataFrame) -> DataFrame:
    """Overwrite the core partitions that differ from ``expected_df`` and report on each one."""
    core.recover()
    report_path = new_folder(core.spark, "report")
    with scratch_scope(core.spark):
        expected_df = materialize(expected_df)
        report_df = materialize(
            _find_mismatched_groups(core.read(), expected_df, [BATCH_HOUR]), report_path
        )
        changed_hours = BY_BATCH_HOUR.values_in(report_df)
        if changed_hours:
            empty_hours = BY_BATCH_HOUR.values_in(report_df.where("rows_after = 0"))
            core.overwrite_partitions(
                expected_df.where(BY_BATCH_HOUR.is_among(changed_hours)), empty_hours
            )
    return report_df


def repair_purchases(mart: Table, expected_df: DataFrame) -> DataFrame:
    """Insert, update and delete purchases to match ``expected_df``, and return the changed keys."""
    mart.recover()
    expected_df = materialize(expected_df)
    key_cols = list(PURCHASE_KEY)
    changes_df = materialize(
        _find_mismatched_groups(mart.read(), expected_df, key_cols)
    )
    mart.replace(
        changes_df.select(*key_cols),
        expected_df.join(changes_df, key_cols, "left_semi"),
    )
    action = (
        F.when(F.col("rows_after") == 0, "delete")
        .when(F.col("rows_before") == 0, "insert")
        .otherwise("update")
    )
    return changes_df.select(
        *key_cols, action.alias("action"), "rows_before", "rows_after"
    )


def _filter_raw_by_sessions(raw: RawTables, session_ids_df: DataFrame) -> RawTables:
    """Return the given sessions' browser rows and a superset of the matching side feed rows."""
    browser_df = materialize(
        matching(with_defaults(raw.browser, raw.browser.columns), session_ids_df)
    )
    side_dfs = {
        feed.kind: bloom_filter_rows(raw.of(feed), browser_df.select(feed.key))
        for feed in SIDE_FEEDS
    }
    return RawTables(browser_df, **side_dfs)


def _find_mismatched_groups(
    stored_df: DataFrame, expected_df: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Return row counts for the groups that differ in any column or in the number of duplicates."""
    comparison_cols = [*group_cols, *fingerprint(stored_df.columns)]
    tagged_dfs = [
        stored_df.select(*comparison_cols).selectExpr("*", "1 AS had", "0 AS gets"),
        expected_df.select(*comparison_cols).selectExpr("*", "0 AS had", "1 AS gets"),
    ]
    return (
        union_all(tagged_dfs)
        .groupBy(*group_cols, *FINGERPRINT)
        .agg(F.sum("had").alias("had"), F.sum("gets").alias("gets"))
        .groupBy(*group_cols)
        .agg(
            F.sum("had").alias("rows_before"),
            F.expr("sum(greatest(had - gets, 0))").alias("rows_removed"),
            F.expr("sum(greatest(gets - had, 0))").alias("rows_added"),
            F.sum("gets").alias("rows_after"),
        )
        .where("rows_removed + rows_added > 0")
    )
