"""Compute the result of multiple hourly refreshes of the purchases mart in a single pass.

A refresh applies the purchase rule to all rows loaded so far and upserts the result, so the mart
holds each product view's rows from the last refresh that classified it as purchased. A naive replay
would rescan each session once per hour, which is too expensive for long-running sessions.

Instead, sessions are split into *episodes* at their confirmations. A view's purchase status depends
on nothing beyond the third confirmation after it, so each refresh evaluates only the episodes its
new rows can affect, using a snapshot of those episodes and their look-ahead episodes. Snapshots
exclude non-checkout events unless they are adjacent to a checkout page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analytics import funnel
from shoptrail.functions import pages
from shoptrail.functions.time import epoch, hours_between, start_of_hour
from shoptrail.operators.lookup import bloom_filter_rows
from shoptrail.operators.sequences import POSITION, Sequences
from shoptrail.operators.skew import HotKeys, find_hot_keys, join_one_per_key
from shoptrail.schemas import BATCH_HOUR, PURCHASE_COLUMNS, PURCHASE_KEY
from shoptrail.storage.scratch import materialize
from shoptrail.storage.table import BY_BATCH_HOUR

# A confirmation always counts as a step, so two confirmations cover both look-aheads of any earlier
# view, and the third bounds the page that follows the second.
_MAX_BARRIER_DISTANCE = 3
_MIN_TIME_SENTINEL = -(2**40)
_BLOCK_ROWS = 1000
# Hours are pruned in 10-second buckets, so a session has at most 360 buckets per hour.
_TIME_BUCKET_EXPR = "minute(event_timestamp) * 6 + second(event_timestamp) DIV 10"

HOUR_SCHEMA = (
    f"click_id string, hour timestamp_ntz, {BATCH_HOUR} timestamp_ntz, converts boolean, "
    "checks_out boolean"
)


def compute_purchase_upserts(
    core: DataFrame,
    is_new: Column | None = None,
    hot: HotKeys | None = None,
    *,
    one_hour: bool = False,
) -> DataFrame:
    """Return the rows to upsert, as if refreshing once per new batch hour, oldest first.

    ``is_new`` selects rows not yet reflected in the mart (default: all); the rest are visible to
    every refresh. ``core`` must contain whole sessions, or at least the output of
    ``select_refresh_context``. Set ``one_hour`` if it is that output and the new rows belong to a
    single batch hour. The only refresh then sees every row, so no snapshots need to be built.
    """
    if hot is None:
        hot = find_hot_keys(core, "click_id")
    if one_hour:
        return recompute_affected_purchases(core, hot)
    snapshot_rows = snapshots(core, F.lit(True) if is_new is None else is_new, hot)
    ordered = Sequences.of(
        snapshot_rows, ["click_id", "refresh"], ["event_timestamp", "turn"], hot
    )
    cart_adds = funnel.cart_adds(ordered, all_converted=True)
    purchases = cart_adds.where("judged AND confirmation_time IS NOT NULL")

    last_seen = purchases.groupBy(*PURCHASE_COLUMNS).agg(
        F.max("refresh").alias("refresh")
    )
    latest_first = Window.partitionBy(*PURCHASE_KEY).orderBy(F.desc("refresh"))
    ranked = last_seen.withColumn("age", F.rank().over(latest_first))
    return ranked.where("age = 1").select(*PURCHASE_COLUMNS)


def find_affected_views(context_rows: DataFrame) -> DataFrame:
    """Filter ``select_refresh_context`` output to product views that the new rows may affect."""
    return context_rows.where(F.col("may_change") & pages.is_product())


def recompute_affected_purchases(
    context_rows: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Recompute purchases for ``find_affected_views``, matching a full recompute over core."""
    keys = find_affected_views(context_rows).select(*PURCHASE_KEY)
    purchases = funnel.purchases(context_rows, hot).join(
        keys, keys.columns, "left_semi"
    )
    return purchases.select(*PURCHASE_COLUMNS)


def snapshots(core: DataFrame, is_new: Column, hot: HotKeys) -> DataFrame:
    """Replicate each event for every refresh that needs it and runs at or after its arrival."""
    events = materialize(_episode_events(core, is_new, hot))
    schedule = _build_refresh_schedule(events, hot)
    episode_key = F.struct("click_id", "episode")
    events = events.withColumn("part", episode_key)
    join_keys = ["part"]
    if hot:
        # An episode can span a whole session, so add a block number to the join key to limit skew.
        events = events.withColumn("block", F.expr(f"turn DIV {_BLOCK_ROWS}"))
        join_keys.append("block")
        schedule = schedule.join(events.select(*join_keys).distinct(), "part")
    return (
        events.join(schedule, join_keys)
        .withColumn(
            "refresh", F.expr("explode(filter(seen_at, hour -> hour >= arrival))")
        )
        .select(
            "click_id",
            "refresh",
            "turn",
            *funnel.RULE_COLUMNS,
            F.array_contains("judged_at", F.col("refresh")).alias("judged"),
        )
    )


def session_hours(core: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate conversion and checkout flags per session, event hour and batch hour."""
    hour = start_of_hour("event_timestamp").alias("hour")
    return core.groupBy("click_id", hour, BATCH_HOUR, *also_by).agg(
        F.bool_or(pages.is_conversion_page()).alias("converts"),
        F.bool_or(pages.is_checkout()).alias("checks_out"),
    )


def select_refresh_context(
    core: DataFrame, is_new: Column, hours: DataFrame | None = None
) -> DataFrame:
    """Select the subset of core that refreshes for the new rows can depend on.

    Pruning uses ``hours``, the ``session_hours`` of core, which should ideally be precomputed. Only
    converted sessions with new rows are kept. An hour is dropped if it is separated from every new
    row by more confirmations than the rule can look across, or falls within a browsing-only period.
    Busy sessions confirm many times per hour, so the remaining hours are then pruned by time bucket.
    The added ``may_change`` column marks rows to re-evaluate, as opposed to look-ahead context.
    """
    hours = session_hours(core) if hours is None else hours
    candidate_hours = bloom_filter_rows(hours, hours.where(is_new).select("click_id"))
    has_new = F.bool_or(is_new).alias("has_new")
    barrier = F.max((~is_new & F.col("converts")).cast("int")).alias("barrier")
    summaries = candidate_hours.groupBy("click_id", "hour").agg(
        has_new,
        barrier,
        F.bool_or(is_new | F.col("checks_out")).alias("matters"),
        F.bool_or("converts").alias("converts"),
        F.collect_set(BATCH_HOUR).alias("batch_hours"),
    )
    session_window = Window.partitionBy("click_id")
    is_relevant = F.bool_or("matters").over(
        session_window.orderBy("hour").rowsBetween(-1, 1)
    )
    summaries = summaries.withColumn(
        "counts", is_relevant & F.bool_or("converts").over(session_window)
    )
    required_hours = materialize(
        _filter_nearby_spans(summaries, "hour").where("counts")
    )

    batch_hours = BY_BATCH_HOUR.values_in(
        required_hours.select(F.explode("batch_hours").alias(BATCH_HOUR))
    )
    candidates = core.where(BY_BATCH_HOUR.is_among(batch_hours)).withColumns(
        {
            "hour": start_of_hour("event_timestamp"),
            "moment": F.expr(_TIME_BUCKET_EXPR),
            "converts": pages.is_conversion_page(),
        }
    )
    hour_key = ["click_id", "hour"]
    bucket_key = ["click_id", "hour", "moment"]
    buckets = (
        bloom_filter_rows(candidates, required_hours.select(*hour_key))
        .groupBy(*bucket_key)
        .agg(has_new, barrier)
        .join(required_hours, hour_key, "left_semi")
    )
    required_buckets = materialize(
        _filter_nearby_spans(buckets, "hour", "moment").select(
            *bucket_key, "may_change"
        )
    )
    context_rows = bloom_filter_rows(
        candidates, required_buckets.select(*bucket_key)
    ).join(required_buckets, bucket_key)
    return context_rows.select(*core.columns, "may_change")


def _filter_nearby_spans(spans: DataFrame, *order_by: str) -> DataFrame:
    """Keep each session's spans within ``_MAX_BARRIER_DISTANCE`` barriers of a span with new rows.

    A barrier is a span with a previously processed confirmation. A session without one is newly
    converted, so any of its views may change.
    """
    session_window = Window.partitionBy("click_id")
    for name, direction in (("after_new", F.asc), ("before_new", F.desc)):
        running_window = session_window.orderBy(*map(direction, order_by))
        barriers_at_last_new = F.max(F.when(F.col("has_new"), F.col("passed"))).over(
            running_window
        )
        spans = spans.withColumn(
            "passed", F.sum("barrier").over(running_window)
        ).withColumn(
            name,
            F.col("passed") - F.col("barrier") - barriers_at_last_new
            <= _MAX_BARRIER_DISTANCE,
        )
    may_change = F.col("before_new") | (F.max("barrier").over(session_window) == 0)
    return spans.withColumn("may_change", may_change).where("after_new OR may_change")


def _episode_events(core: DataFrame, is_new: Column, hot: HotKeys) -> DataFrame:
    """Return events of converted sessions with their episode and the first refresh that sees them.

    An episode is identified by the timestamp of its closing confirmation. A session produces no
    output until it converts, so earlier rows are treated as arriving with the conversion.
    """
    arrival = F.when(is_new, hours_between(epoch(), BATCH_HOUR)).otherwise(
        _MIN_TIME_SENTINEL
    )
    columns = [*funnel.RULE_COLUMNS, "arrival"]
    converted = (
        funnel.sequence_core_by_session(
            core.withColumn("arrival", arrival), columns, hot
        )
        .total(
            "converted_at", F.min, F.when(pages.is_conversion_page(), F.col("arrival"))
        )
        .where(F.isnotnull("converted_at"))
        .with_columns(arrival=F.greatest("arrival", "converted_at"))
        .settle(columns)
    )
    return (
        _filter_checkout_context(converted)
        .settle(columns)
        .following(
            "next",
            F.struct("page_url_path", "event_timestamp", "arrival"),
            _MAX_BARRIER_DISTANCE,
        )
        .where(~_is_redundant_repeat())
        .settle(columns)
        .next_time("episode", "event_timestamp", pages.is_page(pages.CONFIRMATION))
        .rows()
        .select("click_id", "episode", F.col(POSITION).alias("turn"), *columns)
    )


def _filter_checkout_context(events: Sequences) -> Sequences:
    """Keep checkout pages and any rows that may be adjacent to one in some refresh.

    In a run of non-checkout pages, a row can come first only if it arrived before all earlier rows.
    It can directly precede a later checkout page only if both arrived before the row's successor.
    """
    is_checkout = pages.is_checkout()
    run_sort_key = F.struct(-F.col("run"), "arrival", POSITION)
    successor = F.struct("arrival", is_checkout.alias("is_checkout"))
    is_run_start = F.col("earliest")[POSITION] == F.col(POSITION)
    is_run_end = F.expr(
        "next.is_checkout OR (next.arrival > arrival AND next.arrival > checkout_at)"
    )
    return (
        events.running_sum("run", is_checkout.cast("int"))
        .running("earliest", F.min, F.when(~is_checkout, run_sort_key))
        .settle()
        .lead("next", successor)
        .running(
            "checkout_at", F.min, F.when(is_checkout, F.col("arrival")), backwards=True
        )
        .where(is_checkout | is_run_start | is_run_end)
    )


def _is_redundant_repeat() -> Column:
    """Match rows followed by enough duplicates in every refresh to have no effect on the result."""
    conditions = (
        f"next[{offset}].page_url_path <=> page_url_path AND next[{offset}].arrival <= arrival "
        f"AND next[{offset}].event_timestamp = event_timestamp"
        for offset in range(_MAX_BARRIER_DISTANCE)
    )
    return F.expr(" AND ".join(conditions))


def _build_refresh_schedule(events: DataFrame, hot: HotKeys) -> DataFrame:
    """For each episode, list the refreshes that evaluate its views and those that read its rows.

    An episode invalidates its neighbours in every hour in which it receives rows, and also while
    its opening confirmation has not arrived, because look-aheads then extend past it.
    """
    opened_at = F.min(
        F.when(pages.is_page(pages.CONFIRMATION), F.col("arrival"))
    ).alias("opened")
    episodes = events.groupBy("click_id", "episode").agg(
        F.struct(F.collect_set("arrival").alias("arrivals"), opened_at).alias("own")
    )
    episodes_with_neighbours = (
        Sequences.of(
            episodes.withColumn("is_last", F.isnull("episode")),
            ["click_id"],
            ["is_last", "episode"],
            hot,
        )
        .following("ahead", "own", _MAX_BARRIER_DISTANCE)
        .preceding("behind", "own", _MAX_BARRIER_DISTANCE)
        .rows()
    )
    # The collected set has at most one value per batch hour, regardless of session size.
    session_refreshes = (
        events.where(F.col("arrival") != _MIN_TIME_SENTINEL)
        .groupBy("click_id")
        .agg(F.collect_set("arrival").alias("refreshes"))
    )

    def get_invalidation_hours(episodes_col: str) -> Column:
        arrival_hours = F.array_remove(
            F.flatten(F.array_compact(f"{episodes_col}.arrivals")), _MIN_TIME_SENTINEL
        )
        last_opened_at = F.col(f"{episodes_col}_open")
        pending_hours = F.filter("refreshes", lambda hour: hour < last_opened_at)
        has_late_confirmation = F.array_min("own.arrivals") < last_opened_at
        return F.array_union(
            arrival_hours,
            F.when(has_late_confirmation, pending_hours).otherwise(F.array()),
        )

    return (
        join_one_per_key(episodes_with_neighbours, [session_refreshes], hot)
        .withColumn("onwards", F.array_prepend("ahead", F.col("own")))
        .withColumn("around", F.concat("behind", "onwards"))
        .withColumn("onwards_open", F.array_max("onwards.opened"))
        .withColumn("around_open", F.array_max("around.opened"))
        # Keep the session's refresh hours only for the few episodes awaiting a late confirmation.
        .withColumn(
            "refreshes",
            F.expr("if(array_min(own.arrivals) < around_open, refreshes, NULL)"),
        )
        .select(
            F.struct("click_id", "episode").alias("part"),
            get_invalidation_hours("onwards").alias("judged_at"),
            get_invalidation_hours("around").alias("seen_at"),
        )
    )
