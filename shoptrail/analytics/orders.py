"""Order totals and timing metrics derived from purchase rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics import funnel
from shoptrail.functions import measures, pages
from shoptrail.functions.time import seconds_between
from shoptrail.operators.ranking import exact_percentiles
from shoptrail.operators.sequences import Sequences
from shoptrail.operators.skew import HotKeys
from shoptrail.schemas import ORDER_KEY, PURCHASE_COLUMNS
from shoptrail.storage.scratch import materialize


def order_totals(purchases: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per order with its item count and user ID, from any item that has one."""
    user_id = F.max("user_custom_id").alias("user_custom_id")
    return purchases.groupBy(*ORDER_KEY).agg(measures.items(), *extra_aggs, user_id)


def sales_per_session(purchases: DataFrame) -> DataFrame:
    """Count orders and items for each session with a purchase."""
    return purchases.groupBy("click_id").agg(measures.orders(), measures.items())


def order_baskets(purchases: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return each order with its sequence number in the session and its pages in viewing order."""
    sorted_views = F.sort_array(F.collect_list(F.struct("event_timestamp", "page_url")))
    baskets = order_totals(
        purchases,
        sorted_views["page_url"].alias("pages"),
        F.min("event_timestamp").alias("first_viewed_at"),
    )
    numbered = Sequences.of(baskets, ["click_id"], ["confirmation_time"], hot).position(
        "order_no"
    )
    return numbered.rows().select(
        *ORDER_KEY, "order_no", *baskets.columns[len(ORDER_KEY) :]
    )


def time_to_purchase(purchases: DataFrame, by: str = "device_type") -> DataFrame:
    """Compute the mean, exact median, p90 and maximum seconds from view to confirmation."""
    duration = seconds_between("event_timestamp", "confirmation_time").cast("double")
    return exact_percentiles(
        materialize(purchases.select(by, duration.alias("wait"))),
        by,
        "wait",
        {"median_seconds": 0.5, "p90_seconds": 0.9, "max_seconds": 1.0},
        measures.items(),
        F.avg("wait").alias("mean_seconds"),
    )


def unpaid_purchases(core: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return purchases whose session has no payment page between the view and the confirmation."""
    payment_time = F.when(pages.is_page(pages.PAYMENT), F.col("event_timestamp"))
    sessions = (
        funnel.sequence_core_by_session(core, funnel.RULE_COLUMNS, hot)
        # A payment page that sorts before the view still counts if their timestamps are equal.
        .running("last_paid", F.max, payment_time)
        .settle()
        .running("next_paid", F.min, payment_time, backwards=True)
    )
    is_paid = F.expr("last_paid = event_timestamp OR next_paid <= confirmation_time")
    purchases = funnel.cart_adds(sessions).where(F.isnotnull("confirmation_time"))
    return (
        purchases.where(~is_paid.eqNullSafe(True)).select(*PURCHASE_COLUMNS).distinct()
    )
