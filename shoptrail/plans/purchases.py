"""Queries for each stage of purchase detection and for the resulting marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import funnel
from shoptrail.analytics.core import prefilter_converted_sessions, core_events
from shoptrail.analytics.refresh import compute_purchase_upserts
from shoptrail.jobs import rebuild, repair
from shoptrail.operators.frames import union_all
from shoptrail.plans.inputs import ShopInputs
from shoptrail.sources.landing import ArchiveTable
from shoptrail.sources.tables import read_raw
from shoptrail.storage.warehouse import Warehouse
from shoptrail.streaming.catchup import catch_up
from shoptrail.streaming.marts import maintain_purchases


def purchases_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer purchased items from each session's page sequence and write the purchases mart."""
    mart = Warehouse.in_scratch(spark).purchases
    mart.overwrite(ShopInputs(spark, data_dir).purchases())
    return mart.read()


def purchases_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart of purchases deduplicated by session and product."""
    mart = Warehouse.in_scratch(spark).first_purchases
    mart.overwrite(funnel.first_purchases(ShopInputs(spark, data_dir).purchases()))
    return mart.read()


def purchases_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the purchases mart with hourly upserts from a stream of core rows."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.core.append(
        ShopInputs(spark, data_dir).core_by_hour(as_loaded=True), grouped=True
    )
    maintain_purchases(warehouse, warehouse.progress("purchases"))
    return warehouse.purchases.read()


def hourly_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse from the raw tables, ingest pending archives, and return purchases."""
    warehouse = Warehouse.in_scratch(spark)
    rebuild.bootstrap(warehouse, read_raw(spark, data_dir))
    catch_up(ArchiveTable(spark, data_dir), warehouse, warehouse.progress("catch_up"))
    return warehouse.purchases.read()


def purchases_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a full recomputation into the hourly upserted mart, and list the changed keys."""
    inputs = ShopInputs(spark, data_dir)
    mart = Warehouse.in_scratch(spark).purchases
    upserts = union_all(
        compute_purchase_upserts(
            core_events(raw, hot_ids, as_loaded=True), hot=hot_ids.sessions
        )
        for raw, hot_ids in prefilter_converted_sessions(inputs.raw, inputs.core_ids)
    )
    mart.overwrite(upserts)
    return repair.repair_purchases(mart, inputs.purchases())


def page_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page type assigned to each observed URL path, to help spot misclassifications."""
    return funnel.page_types(ShopInputs(spark, data_dir).core())


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the next page in its session and both page types."""
    inputs = ShopInputs(spark, data_dir)
    return funnel.page_transitions(inputs.core(), inputs.core_hot)


def session_positions(
    spark: SparkSession, data_dir: str, min_events: int = 5
) -> DataFrame:
    """Number the core rows within each session that has at least ``min_events`` events."""
    inputs = ShopInputs(spark, data_dir)
    return funnel.session_positions(inputs.core(), min_events, inputs.core_hot)


def converted_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that reached the confirmation page."""
    return funnel.converted_sessions(ShopInputs(spark, data_dir).core())


def converted_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events in converted sessions, with the columns needed for purchase detection."""
    inputs = ShopInputs(spark, data_dir)
    return funnel.converted_session_events(inputs.core(), inputs.core_hot)


def funnel_step_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all checkout steps in converted sessions, flagging those excluded as abandoned."""
    inputs = ShopInputs(spark, data_dir)
    return funnel.checkout_steps(inputs.core(), inputs.core_hot)


def funnel_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained checkout steps with their lookahead columns and purchase flag."""
    inputs = ShopInputs(spark, data_dir)
    return funnel.funnel_steps(inputs.core(), inputs.core_hot)


def confirmation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confirmation timestamps for each converted session."""
    inputs = ShopInputs(spark, data_dir)
    return funnel.confirmation_times(inputs.core(), inputs.core_hot)
