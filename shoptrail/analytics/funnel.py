"""The purchase rule: infer purchased items from the sequence of pages in a session.

No feed records sales. An item counts as purchased when its product page leads directly to the cart,
two more checkout steps follow that each have a next page, and a confirmation comes strictly later.
The rule is applied literally: an item stays in the cart after an abandoned checkout, and can count
as purchased without any payment page (``analytics.orders.unpaid_purchases`` lists those).

Functions take core rows and, optionally, their hot session keys. Pass the keys when core is not a
stored table, since detecting them would recompute it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import pages
from shoptrail.operators.lookup import bloom_filter_rows
from shoptrail.operators.sequences import Sequences
from shoptrail.operators.skew import HotKeys, find_hot_keys, semi_join
from shoptrail.schemas import CORE_COLUMNS, ITEM_ATTRIBUTES, PURCHASE_COLUMNS

# Timestamps can tie and events can repeat, so all other columns break ties to give a total order.
SESSION_ORDER = (
    "event_timestamp",
    *(name for name in CORE_COLUMNS if name not in ("event_timestamp", "click_id")),
)

# Event columns required by the purchase rule.
RULE_COLUMNS = ("event_timestamp", "page_url", "page_url_path", *ITEM_ATTRIBUTES)

_PAGE_COLUMNS = ("click_id", "event_id", "event_timestamp", "page_url", "page_url_path")
_STEP_COLUMNS = (
    "click_id",
    "event_id",
    "event_timestamp",
    "page_url",
    "cur_type",
    "next_type",
)


def sequence_core_by_session(
    core: DataFrame, keep_columns: Sequence[str], hot: HotKeys | None
) -> Sequences:
    """Partition core rows into ordered sessions by click id, with no inactivity timeout."""
    available_columns = set(core.columns)
    order_by = [name for name in SESSION_ORDER if name in available_columns]
    return Sequences.of(core, ["click_id"], order_by, hot, keep_columns)


def page_types(core: DataFrame) -> DataFrame:
    """Return each URL path with its page type and event count."""
    counts = core.groupBy("page_url_path").agg(F.count("*").alias("events"))
    return counts.select(
        "page_url_path", pages.page_type().alias("page_type"), "events"
    )


def converted_sessions(core: DataFrame) -> DataFrame:
    """Return the click ids of sessions that reached the confirmation page."""
    return core.where(pages.is_conversion_page()).select("click_id").distinct()


def prefilter_converted_rows(core: DataFrame) -> DataFrame:
    """Bloom-filter core to converted sessions without a shuffle. False positives may remain.

    Only converted sessions can have purchases. Core is scanned twice, so pass a stored table.
    """
    return bloom_filter_rows(
        core, core.where(pages.is_conversion_page()).select("click_id")
    )


def converted_session_events(core: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return the events of converted sessions, with the columns the purchase rule needs."""
    if hot is None:
        hot = find_hot_keys(core, "click_id")
    return semi_join(
        core.select("click_id", *RULE_COLUMNS), converted_sessions(core), hot
    )


def session_positions(
    core: DataFrame, min_events: int = 1, hot: HotKeys | None = None
) -> DataFrame:
    """Assign row numbers within each session that has at least ``min_events`` rows."""
    columns = ["event_id", "event_timestamp", "page_url_path"]
    return (
        sequence_core_by_session(core, columns, hot)
        .total("row_cnt", F.sum, F.lit(1))
        .where(F.col("row_cnt") >= min_events)
        .position("rnk")
        .rows()
        .select("click_id", "rnk", "row_cnt", *columns)
    )


def page_transitions(core: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return each event with the next path in its session and the types of both pages."""
    transitions = _with_transitions(sequence_core_by_session(core, _PAGE_COLUMNS, hot))
    return transitions.rows().select(
        *_PAGE_COLUMNS, "next_step", "cur_type", "next_type"
    )


def checkout_steps(core: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return all checkout steps of converted sessions, flagging carts with abandoned checkouts."""
    steps = _filter_converted(
        _filter_checkout_steps(sequence_core_by_session(core, _PAGE_COLUMNS, hot))
    )
    return (
        _with_next_step_type(steps)
        .rows()
        .select(*_STEP_COLUMNS, "next_type_in_filt", _is_abandoned().alias("abandoned"))
    )


def funnel_steps(core: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return non-abandoned checkout steps with the look-ahead columns used to flag purchases.

    ``fl_buy`` is 1 for a product that goes straight through checkout, 2 for any other product with
    two subsequent steps, and 0 for all other steps.
    """
    steps = _filter_converted(
        _filter_checkout_steps(sequence_core_by_session(core, _PAGE_COLUMNS, hot))
    )
    flagged = _flag_purchases(steps).rows()
    return flagged.select(
        *_STEP_COLUMNS, "next_type_in_filt", "next_type_in_filt_2", "fl_buy"
    )


def confirmation_times(core: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return the distinct confirmation timestamps of each converted session."""
    confirmations = converted_session_events(
        core.where(pages.is_page(pages.CONFIRMATION)), hot
    )
    return confirmations.selectExpr(
        "click_id", "event_timestamp AS confirmation_time"
    ).distinct()


def purchases(core: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return one row per purchased item, with its confirmation time and product view attributes."""
    steps = _filter_converted(
        _filter_checkout_steps(sequence_core_by_session(core, RULE_COLUMNS, hot))
    )
    purchased_items = _with_confirmation_time(steps).where(
        F.isnotnull("confirmation_time")
    )
    return purchased_items.select(*PURCHASE_COLUMNS).distinct()


def cart_adds(sessions: Sequences, *, all_converted: bool = False) -> DataFrame:
    """Return product views that led to the cart, with a confirmation_time if purchased.

    Set ``all_converted`` for partial sessions already known to have converted.
    """
    if all_converted:
        return _with_confirmation_time(_filter_checkout_steps(sessions))
    return _with_confirmation_time_if_converted(_filter_checkout_steps(sessions))


def product_views(sessions: Sequences) -> DataFrame:
    """Return all product views, with a ``carted`` flag and a confirmation_time if purchased."""
    transitions = _with_transitions(sessions).with_columns(carted=_is_checkout_step())
    # Views that are not checkout steps form a separate group, which never converts.
    groups = (
        transitions.where(F.col("carted") | pages.is_product())
        .settle()
        .split_by("carted")
    )
    return _with_confirmation_time_if_converted(groups)


def first_purchases(purchased_items: DataFrame) -> DataFrame:
    """Deduplicate repeat purchases of a product in a session, keeping the first confirmation."""
    return (
        purchased_items.groupBy("click_id", "page_url", *ITEM_ATTRIBUTES)
        .agg(F.min("confirmation_time").alias("confirmation_time"))
        .select("click_id", "confirmation_time", "page_url", *ITEM_ATTRIBUTES)
    )


def _with_transitions(sessions: Sequences) -> Sequences:
    return sessions.lead("next_step", "page_url_path", default="").with_columns(
        cur_type=pages.page_type(), next_type=pages.page_type("next_step")
    )


def _is_checkout_step() -> Column:
    """Check whether a transition is a checkout step. Only the next path is case-sensitive."""

    def is_transition(page: str, next_page: str) -> Column:
        return (F.col("next_step") == next_page) & pages.is_page(page)

    return (
        ((F.col("next_step") == pages.CART) & pages.is_product())
        | is_transition(pages.CART, pages.PAYMENT)
        | is_transition(pages.PAYMENT, pages.CONFIRMATION)
        | pages.is_page(pages.CONFIRMATION)
    )


def _filter_checkout_steps(sessions: Sequences) -> Sequences:
    return _with_transitions(sessions).where(_is_checkout_step()).settle()


def _with_converted_flag(steps: Sequences) -> Sequences:
    """Flag converted sessions. Checkout steps suffice because they include every confirmation."""
    return steps.total("converted", F.max, pages.is_conversion_page())


def _filter_converted(steps: Sequences) -> Sequences:
    return _with_converted_flag(steps).where(F.col("converted"))


def _with_next_step_type(steps: Sequences) -> Sequences:
    return steps.lead("next_type_in_filt", "next_type", default="")


def _is_abandoned() -> Column:
    return (F.col("cur_type") == "cart") & F.col("next_type_in_filt").isin(
        "payment", "cart"
    )


def _flag_purchases(steps: Sequences) -> Sequences:
    """Add ``fl_buy``. The first look-ahead includes abandoned checkouts; the second does not."""
    first_lead = F.col("next_type_in_filt")
    second_lead = F.col("next_type_in_filt_2")
    purchase_flag = (
        F.when(
            (F.col("cur_type") != "product") | (first_lead == "") | (second_lead == ""),
            0,
        )
        .when((first_lead == "payment") & (second_lead == "confirmation"), 1)
        .otherwise(2)
    )
    return (
        _with_next_step_type(steps)
        .where(~_is_abandoned())
        .lead("next_type_in_filt_2", "next_type", offset=2, default="")
        .with_columns(fl_buy=purchase_flag)
    )


def _with_confirmation_time(steps: Sequences) -> DataFrame:
    """Return product steps, adding the first strictly later confirmation time to flagged ones."""
    return (
        _flag_purchases(steps)
        .where(F.col("cur_type").isin("product", "confirmation"))
        .next_time(
            "confirmation_time", "event_timestamp", F.col("cur_type") == "confirmation"
        )
        .rows()
        .where(F.col("cur_type") == "product")
        .withColumn(
            "confirmation_time", F.expr("if(fl_buy > 0, confirmation_time, NULL)")
        )
    )


def _with_confirmation_time_if_converted(steps: Sequences) -> DataFrame:
    products = _with_confirmation_time(_with_converted_flag(steps))
    return products.withColumn(
        "confirmation_time", F.expr("if(converted, confirmation_time, NULL)")
    )
