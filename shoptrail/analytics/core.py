"""Core, the wide event table: browser events enriched with page, geo, device and user columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import pages
from shoptrail.functions.defaults import with_defaults
from shoptrail.operators.copies import collapse_duplicates, expand_duplicates
from shoptrail.operators.frames import union_all
from shoptrail.operators.hourly import TASK, HourlyPartitioner
from shoptrail.operators.lookup import bloom_filter_rows
from shoptrail.operators.skew import (
    HotKeys,
    Lookup,
    select_hot_keys,
    join_one_per_key,
    left_join,
    rows_per_task,
    salted_left_join,
    sample_fraction,
    sample_with_weights,
)
from shoptrail.schemas import (
    BATCH_HOUR,
    BROWSER,
    DEVICE,
    GEO,
    ITEM_ATTRIBUTES,
    LOCATION,
    SIDE_FEEDS,
    Feed,
    RawTables,
)
from shoptrail.session import run_concurrently
from shoptrail.storage.scratch import materialize


class HotIds(NamedTuple):
    """Skewed keys: event ids in the browser and location feeds, and session ids in core."""

    events: HotKeys
    pages: HotKeys
    sessions: HotKeys


def find_hot_keys(raw: RawTables, *, fan_out: bool = False) -> HotIds:
    """Detect hot keys from one sample of the raw tables. They also apply to all derived tables.

    Core also repeats an event for every combination of its session's geo and device rows. With
    ``fan_out``, session sizes are scaled by that factor, which requires a scan of both feeds.
    """
    ids = with_defaults(raw.browser, ["event_id", "click_id"])
    page_ids = raw.location.selectExpr("'pages' AS search", "event_id AS key").where(
        "key != ''"
    )
    unpivot_expr = "stack(2, 'events', event_id, 'sessions', click_id) AS (search, key)"
    sizes = (
        sample_with_weights(ids)
        .selectExpr(unpivot_expr, "size")
        .union(sample_with_weights(page_ids))
    )
    if fan_out:
        sizes = _scale_by_fan_out(sizes, raw)
    key_columns = {"events": "event_id", "pages": "event_id", "sessions": "click_id"}
    hot = HotIds(**select_hot_keys(sizes, key_columns))
    if not hot.pages:
        return hot

    # An event id that is hot in the location feed fans out in the join and skews its session too.
    page_counts = hot.pages.split(raw.location)[1].groupBy("event_id").count()
    fan_out_sizes = hot.pages.split(ids)[1].join(F.broadcast(page_counts), "event_id")
    fan_out_sizes = fan_out_sizes.selectExpr(
        "'sessions' AS search", "click_id AS key", "count AS size"
    )
    return hot._replace(
        **select_hot_keys(sizes.union(fan_out_sizes), {"sessions": "click_id"})
    )


def prefilter_converted_sessions(
    raw: RawTables, hot: HotIds
) -> list[tuple[RawTables, HotIds]]:
    """Bloom-filter the raw tables to converted sessions without shuffling their rows.

    Only converted sessions can have purchases; false positives may remain. Each returned subset
    contains whole sessions and is paired with its hot ids. Hot sessions get their own subset, so
    their separate pass does not reshuffle all side feed rows.
    """
    browser = with_defaults(raw.browser, [*BROWSER.columns, BATCH_HOUR])
    confirmations = bloom_filter_rows(
        browser, raw.location.where(pages.is_conversion_page()).select("event_id")
    )
    converted = materialize(confirmations.select("click_id").distinct())

    def filter_tables(events: DataFrame, sessions: DataFrame) -> RawTables:
        events, device, geo = (
            bloom_filter_rows(df, sessions) for df in (events, raw.device, raw.geo)
        )
        return RawTables(
            events,
            device,
            geo,
            bloom_filter_rows(raw.location, events.select("event_id")),
        )

    if not hot.sessions:
        return [(filter_tables(browser, converted), hot)]
    non_hot_tables, hot_tables = map(
        filter_tables, hot.sessions.split(browser), hot.sessions.split(converted)
    )
    return [
        (non_hot_tables, hot._replace(sessions=HotKeys("click_id"))),
        (hot_tables, hot),
    ]


def prepare_side_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Drop side feed rows without a join key and replace nulls with defaults.

    Geo and device rows are resent with most events, so they are deduplicated, keeping the earliest
    batch hour. Location rows are not deduplicated.
    """
    keyed = with_defaults(df.where(F.col(feed.key) != ""), [*feed.columns, BATCH_HOUR])
    if feed is LOCATION:
        return keyed
    return keyed.groupBy(*feed.columns).agg(F.min(BATCH_HOUR).alias(BATCH_HOUR))


def core_events(
    raw: RawTables,
    hot: HotIds | None = None,
    *,
    as_loaded: bool = False,
    sides: Sequence[Feed] = SIDE_FEEDS,
    by_hour: bool = False,
) -> DataFrame:
    """Left join the browser rows to the side feeds.

    Unmatched events get default values, and events with several matches get one row per match. With
    ``as_loaded``, the join is point-in-time: an event matches only side rows from the same or an
    earlier batch hour, as it would in an hourly load. With ``by_hour``, the output is partitioned
    by batch hour, ready to be written.
    """
    columns = [
        *BROWSER.columns,
        *(name for feed in sides for name in feed.attributes),
        BATCH_HOUR,
    ]
    if by_hour and _should_join_by_hour(raw, hot):
        return with_defaults(_join_by_hour(raw, sides, as_loaded), columns)

    hot = hot or find_hot_keys(raw, fan_out=GEO in sides or DEVICE in sides)
    events, salt_columns = _prepare_browser_rows(raw, hot)
    if LOCATION in sides:
        events = _join_pages(events, raw, hot, salt_columns, as_loaded)
    session_lookups = [
        _build_lookup(prepare_side_feed(raw.of(feed), feed), feed, as_loaded)
        for feed in sides
        if feed is not LOCATION
    ]
    events = salted_left_join(events, session_lookups, hot.sessions, salt_columns)
    events = with_defaults(events, columns)
    return events.hint("rebalance", BATCH_HOUR) if by_hour else events


def compact_core(raw: RawTables, hot: HotIds | None = None) -> DataFrame:
    """Build core without the columns and duplicates that cannot affect purchase detection.

    Core duplicates an event for every combination of its session's geo and device rows. Duplicates
    are adjacent in session order, so only the last one transitions to another page, and it has the
    greatest device row. Duplicate confirmations are all checkout steps, but the purchase rule looks
    only two steps ahead, so they can be capped at three.
    """
    geo = prepare_side_feed(raw.geo, GEO).selectExpr("click_id", "true AS place")
    devices = prepare_side_feed(raw.device, DEVICE).select(
        "click_id", F.struct(*DEVICE.attributes).alias("device")
    )
    device_columns = [name for name in DEVICE.attributes if name in ITEM_ATTRIBUTES]
    sessions = (
        union_all([geo, devices])
        .groupBy("click_id")
        .agg(
            *(F.max("device")[name].alias(name) for name in device_columns),
            F.expr("greatest(count(place), 1) * greatest(count(device), 1)").alias(
                "variants"
            ),
        )
    )

    hot = hot or find_hot_keys(raw)
    events, salt_columns = _prepare_browser_rows(raw, hot)
    events = _join_pages(events, raw, hot, salt_columns, as_loaded=False)
    # A hash join avoids a sort, and one narrow row per session is a few percent of a partition.
    events = join_one_per_key(events, [sessions.hint("shuffle_hash")], hot.sessions)

    is_repeated = (F.col("variants") > 1) & pages.is_page(pages.CONFIRMATION)
    repeat_count = F.when(is_repeated, F.least("variants", F.lit(3))).otherwise(1)
    exploded = events.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), repeat_count))
    )
    return with_defaults(
        exploded, [*BROWSER.columns, *LOCATION.attributes, *device_columns]
    )


def _should_join_by_hour(raw: RawTables, hot: HotIds | None) -> bool:
    """Return whether to partition the joins by batch hour.

    The extra key scans are not worthwhile for small inputs, and hot event ids cannot be split.
    """
    if raw.browser.count() <= 2 * rows_per_task(raw.browser.sparkSession):
        return False
    hot = hot or find_hot_keys(raw)
    return not hot.pages and not any(hot.events.values)


def _join_by_hour(raw: RawTables, sides: Sequence[Feed], as_loaded: bool) -> DataFrame:
    """Run all joins in each event's batch hour partition, so events are shuffled only once."""
    spark = raw.browser.sparkSession
    events = with_defaults(raw.browser, [*BROWSER.columns, BATCH_HOUR])

    def prepare_feed(feed: Feed) -> DataFrame:
        df = prepare_side_feed(raw.of(feed), feed)
        return df if feed is LOCATION else materialize(df)

    side_dfs = dict(
        zip(
            sides,
            run_concurrently(spark, [partial(prepare_feed, feed) for feed in sides]),
        )
    )
    session_feeds = [df for feed, df in side_dfs.items() if feed is not LOCATION]
    partitioner = HourlyPartitioner.of(_compute_joined_sizes(events, session_feeds))
    salt = F.expr("if(event_id != '', hash(event_id), hash(click_id, event_timestamp))")
    events = partitioner.assign(events, salt)

    def copartition_feed(feed: Feed) -> Lookup:
        join_keys = events.where(F.col(feed.key) != "").select(feed.key, TASK)
        join_keys = join_keys if feed is LOCATION else join_keys.distinct()
        return _build_lookup(
            partitioner.supply(side_dfs[feed], feed.key, join_keys).hint("merge"),
            feed,
            as_loaded,
        )

    joined = partitioner.send(events)
    for feed, lookup in zip(
        sides, run_concurrently(spark, [partial(copartition_feed, f) for f in sides])
    ):
        joined = left_join(joined, [lookup], [feed.key, TASK])
    return joined


def _compute_joined_sizes(
    events: DataFrame, session_feeds: Sequence[DataFrame]
) -> DataFrame:
    """Compute the row count (``size``) per session and batch hour after join fan-out."""
    session_hash = F.xxhash64("click_id").alias("session")
    sizes = events.groupBy(session_hash, BATCH_HOUR).agg(F.count("*").alias("size"))
    for df in session_feeds:
        fan_out_counts = df.groupBy(session_hash).count().where("count > 1")
        sizes = sizes.join(fan_out_counts, "session", "left").selectExpr(
            "session", BATCH_HOUR, "size * coalesce(count, 1) AS size"
        )
    return sizes


def _scale_by_fan_out(sizes: DataFrame, raw: RawTables) -> DataFrame:
    """Multiply each session's sampled size by its number of geo and device row combinations."""
    distinct_rows = union_all(
        raw.of(feed)
        .where("click_id != ''")
        .select(
            "click_id",
            F.lit(feed is GEO).alias("geo"),
            F.hash(*feed.attributes).alias("row"),
        )
        for feed in (GEO, DEVICE)
    ).distinct()
    combinations = F.expr("greatest(count_if(geo), 1) * greatest(count_if(NOT geo), 1)")
    variants = (
        distinct_rows.groupBy(
            F.lit("sessions").alias("search"), F.col("click_id").alias("key")
        )
        .agg(combinations.alias("variants"))
        .where("variants > 1")
    )
    # Pad sessions that fan out by the number of events the sample could plausibly have missed.
    sampling_margin = F.lit(1 / sample_fraction(sizes.sparkSession) - 1)
    return (
        union_all([sizes, variants.withColumn("size", sampling_margin)])
        .groupBy("search", "key")
        .agg(F.expr("sum(size) * coalesce(max(variants), 1)").alias("size"))
    )


def _prepare_browser_rows(raw: RawTables, hot: HotIds) -> tuple[DataFrame, list[str]]:
    """Return the browser rows with defaults applied, and the columns used to salt hot keys."""
    events = with_defaults(raw.browser, [*BROWSER.columns, BATCH_HOUR])
    salt_columns = ["event_id", "event_timestamp"]
    if not hot.events:
        return events, salt_columns
    # Rows sharing an event id are usually exact duplicates, so also salt by input partition id.
    return events.withColumn("_split", F.spark_partition_id()), [
        *salt_columns,
        "_split",
    ]


def _join_pages(
    events: DataFrame,
    raw: RawTables,
    hot: HotIds,
    salt_columns: list[str],
    as_loaded: bool,
) -> DataFrame:
    location = prepare_side_feed(raw.location, LOCATION)
    if hot.pages:
        location = collapse_duplicates(location, hot.pages)
    # The location feed is as large as the browser feed, so it is never worth broadcasting.
    lookup = _build_lookup(location.hint("merge"), LOCATION, as_loaded)
    joined = salted_left_join(events, [lookup], hot.events, salt_columns)
    return expand_duplicates(joined, salt_columns) if hot.pages else joined


def _build_lookup(side_df: DataFrame, feed: Feed, as_loaded: bool) -> Lookup:
    batch_column = f"{feed.kind}_batch"
    join_condition = F.col(batch_column) <= F.col(BATCH_HOUR) if as_loaded else None
    return Lookup(side_df.withColumnRenamed(BATCH_HOUR, batch_column), join_condition)
