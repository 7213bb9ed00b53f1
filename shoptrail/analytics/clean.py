"""Clean events: deduplicated to one row per event for the behaviour and marketing reports.

Core contains duplicates from repeated loads and join fan-out. Deduplication keeps the row with the
earliest batch hour, then the earliest timestamp, then the greatest values, so populated values take
precedence over empty ones. Deduplicating each feed first gives the same row without the fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import pages
from shoptrail.functions.defaults import with_defaults
from shoptrail.functions.time import epoch
from shoptrail.operators.ranking import first_per_key
from shoptrail.operators.sequences import Sequences
from shoptrail.operators.skew import HotKeys, find_hot_keys, join_one_per_key
from shoptrail.schemas import (
    BATCH_HOUR,
    BROWSER,
    CORE_COLUMNS,
    DEVICE,
    GEO,
    LOCATION,
    Feed,
    RawTables,
)
from shoptrail.storage.scratch import materialize

EVENT_ORDER = ("event_timestamp", "event_id")


def clean_events(
    raw: RawTables, columns: Sequence[str] = CORE_COLUMNS, hot: HotKeys | None = None
) -> DataFrame:
    """Return one row per event that has an event id, a click id and a timestamp.

    The output has those three columns, the requested core ``columns``, and the funnel ``stage``
    if page_url_path is requested. Joins to feeds with no requested columns are skipped.
    """
    required = {"click_id", *EVENT_ORDER, *columns}
    tie_breakers = _trim_tie_breakers(BROWSER.columns[2:], required)
    has_ids = (F.col("event_id") != "") & (F.col("click_id") != "")
    valid_events = raw.browser.where(has_ids & (F.col("event_timestamp") != epoch()))
    events = first_per_key(
        with_defaults(valid_events, [*EVENT_ORDER, *tie_breakers, BATCH_HOUR]),
        "event_id",
        [BATCH_HOUR, "event_timestamp", *map(F.desc, tie_breakers)],
    )

    if required & set(LOCATION.attributes):
        events = events.join(
            _deduplicate_feed(raw, LOCATION, required), "event_id", "left"
        )
    session_feeds = [
        _deduplicate_feed(raw, feed, required)
        for feed in (GEO, DEVICE)
        if required & set(feed.attributes)
    ]
    if session_feeds:
        hot = find_hot_keys(valid_events, "click_id") if hot is None else hot
        events = join_one_per_key(events, session_feeds, hot)

    events = with_defaults(events, [name for name in CORE_COLUMNS if name in required])
    return (
        events.withColumn("stage", pages.stage())
        if "page_url_path" in required
        else events
    )


def get_session_ip_addresses(raw: RawTables) -> DataFrame:
    """Return the ip_address shared by each session's clean events, for sessions with geo rows."""
    return _deduplicate_feed(raw, GEO, {"ip_address"}).select("click_id", "ip_address")


def sequence_by_session(
    events: DataFrame, keep_columns: Sequence[str], hot: HotKeys | None
) -> Sequences:
    """Partition clean events by session, ordered by timestamp and event id."""
    if hot:
        # An event's session is known only after cleaning. Materialize so that the hot and non-hot
        # branches do not each recompute the cleaning for all events.
        events = materialize(
            events.select(*dict.fromkeys(["click_id", *EVENT_ORDER, *keep_columns]))
        )
    return Sequences.of(events, ["click_id"], EVENT_ORDER, hot, keep_columns)


def _deduplicate_feed(raw: RawTables, feed: Feed, required: set[str]) -> DataFrame:
    attributes = _trim_tie_breakers(feed.attributes, required)
    df = with_defaults(
        raw.of(feed).where(F.col(feed.key) != ""), [feed.key, *attributes]
    )
    return first_per_key(df, feed.key, [F.desc(name) for name in attributes])


def _trim_tie_breakers(columns: Sequence[str], required: set[str]) -> Sequence[str]:
    """Drop tie-breakers after the last required column, since they cannot affect the output."""
    return columns[
        : 1 + max(index for index, name in enumerate(columns) if name in required)
    ]
