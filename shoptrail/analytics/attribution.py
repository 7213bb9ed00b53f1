"""Marketing attribution of sales to the traffic sources of a user's sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics.orders import order_totals
from shoptrail.functions.measures import is_known_user
from shoptrail.functions.time import hours
from shoptrail.operators.frames import scalar_aggregate, union_all
from shoptrail.operators.markov import solve_markov_system
from shoptrail.operators.sequences import Sequences
from shoptrail.operators.skew import find_hot_keys
from shoptrail.schemas import ORDER_KEY
from shoptrail.storage.scratch import materialize

LOOKBACK_HOURS = 168

_USER = "user_custom_id"
# Entry types on a user's timeline, in tie-break order for equal timestamps.
_WINDOW_OPENS, _SESSION_STARTS, _WINDOW_CLOSES = range(3)


def order_attribution(
    sessions: DataFrame, purchases: DataFrame, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution of orders per source.

    Orders with no session in the lookback window are attributed to the empty source. To avoid a
    many-to-many join of a heavy user's orders and sessions, sessions are numbered and each order
    maps to a range of those numbers. Its linear share is added to a running sum at the start of
    the range and subtracted after the end.
    """
    entries = materialize(
        _build_timeline_entries(sessions, order_totals(purchases), lookback_hours)
    )
    hot_users = find_hot_keys(entries, _USER)
    is_session = F.col("kind") == _SESSION_STARTS
    timeline = materialize(
        Sequences.of(entries, [_USER], ["moment", "kind", "click_id"], hot_users)
        .running_sum("number", is_session.cast("int"))
        .rows()
    )
    touch_ranges = (
        timeline.where(~is_session)
        .groupBy(_USER, *ORDER_KEY)
        .agg((F.min("number") + 1).alias("first"), F.max("number").alias("last"))
    )

    numbered_sessions = timeline.where(is_session).select(_USER, "number", "utm_source")
    touch_sums = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("first_touch", "last_touch")
    ]
    per_session = (
        union_all(
            [
                numbered_sessions,
                _explode_range_boundaries(touch_ranges.where("first <= last")),
            ]
        )
        .groupBy(_USER, "number")
        .agg(
            F.max("utm_source").alias("utm_source"),
            F.zeroifnull(F.sum("change")).alias("change"),
            *touch_sums,
        )
    )
    credited = Sequences.of(per_session, [_USER], ["number"], hot_users).running_sum(
        "credit", "change"
    )
    attributed_sessions = credited.rows().where("credit > 0")
    unattributed_orders = touch_ranges.where("first > last").selectExpr(
        "'' AS utm_source", "1 AS first_touch", "1 AS last_touch", "1 AS credit"
    )
    return (
        union_all([attributed_sessions, unattributed_orders])
        .groupBy("utm_source")
        .agg(*touch_sums, F.sum("credit").cast("double").alias("equal_credit"))
    )


def source_removal_effect(summaries: DataFrame) -> DataFrame:
    """Compute each source's Markov removal effect: the share of conversions lost without it.

    A journey is a user's sessions up to and including one that converted. Lost conversions equal
    the number of journeys that reach the source times the conversion probability from that state.
    Both derive from the expected visits between sources, so the chain is solved only once.
    """
    known_user_sessions = materialize(
        summaries.where(is_known_user()).select(
            _USER,
            "started_at",
            "click_id",
            "converted",
            F.col("utm_source").alias("state"),
        )
    )
    transitions = materialize(
        Sequences.of(known_user_sessions, [_USER], ["started_at", "click_id"])
        .lead("next_state", "state")
        .rows()
        .groupBy(
            "state",
            "converted",
            F.expr("if(converted, NULL, next_state)").alias("other"),
        )
        .agg(F.count("*").alias("moves"))
    )
    sources = transitions.groupBy("state").agg(
        F.sum("moves").alias("sessions"),
        F.expr("sum(if(converted, moves, 0))").alias("wins"),
    )
    visits = solve_markov_system(
        transitions.dropna()
        .join(sources, "state")
        .withColumn("weight", F.expr("moves / sessions")),
        sources.selectExpr("state", "state AS system", "1D AS value"),
    )
    state_stats = (
        visits.join(
            sources.selectExpr("state AS system", "wins / sessions AS win_rate"),
            "system",
        )
        .groupBy("state")
        .agg(
            F.expr("sum(value * win_rate)").alias("chance"),
            F.expr("sum(if(state = system, value, 0))").alias("own_visits"),
        )
    )
    losses = materialize(
        sources.join(state_stats, "state").withColumn(
            "lost", F.expr("sessions / own_visits * chance")
        )
    )
    total_conversions = scalar_aggregate(losses, F.sum("wins"))
    total_lost = scalar_aggregate(losses, F.sum("lost"))
    return losses.select(
        F.col("state").alias("utm_source"),
        F.least(
            F.zeroifnull(F.try_divide("lost", total_conversions)), F.lit(1.0)
        ).alias("removal_effect"),
        (F.zeroifnull(F.try_divide("lost", total_lost)) * total_conversions).alias(
            "conversions"
        ),
    )


def _build_timeline_entries(
    sessions: DataFrame, orders: DataFrame, lookback_hours: int
) -> DataFrame:
    def build_entry(timestamp: Column, kind: int) -> Column:
        return F.struct(timestamp.alias("moment"), F.lit(kind).alias("kind"))

    confirmed_at = F.col("confirmation_time")
    window_bounds = F.array(
        build_entry(confirmed_at - hours(lookback_hours), _WINDOW_OPENS),
        build_entry(confirmed_at, _WINDOW_CLOSES),
    )
    session_starts = sessions.where(is_known_user()).selectExpr(
        _USER,
        "click_id",
        "utm_source",
        "started_at AS moment",
        f"{_SESSION_STARTS} AS kind",
    )
    return union_all(
        [session_starts, orders.select(_USER, *ORDER_KEY, F.inline(window_bounds))]
    )


def _explode_range_boundaries(touch_ranges: DataFrame) -> DataFrame:
    def build_boundary(
        number: Column, first_touch: int, last_touch: int, delta: Column
    ) -> Column:
        return F.struct(
            number.alias("number"),
            F.lit(first_touch).alias("first_touch"),
            F.lit(last_touch).alias("last_touch"),
            delta.alias("change"),
        )

    first, last = F.col("first"), F.col("last")
    # Use a decimal so that adding and later subtracting a share cancels exactly.
    share = (1 / (last - first + 1)).cast("decimal(28, 24)")
    boundaries = [
        build_boundary(first, 1, 0, share),
        build_boundary(last, 0, 1, F.lit(0)),
        build_boundary(last + 1, 0, 0, -share),
    ]
    return touch_ranges.select(_USER, F.inline(F.array(*boundaries)))
