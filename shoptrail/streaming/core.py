"""Append to core incrementally by joining new browser rows to the side feeds loaded so far."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics.core import core_events, prepare_side_feed
from shoptrail.operators.lookup import matching, bloom_filter_rows
from shoptrail.schemas import BATCH_HOUR, LOCATION, SIDE_FEEDS, Feed, RawTables
from shoptrail.session import run_concurrently
from shoptrail.storage.scratch import materialize
from shoptrail.storage.table import BY_BATCH_HOUR, Table
from shoptrail.streaming.runner import drain


def maintain_core(raw: RawTables, core: Table, progress: str) -> None:
    """Enrich new browser rows and append them to core. Only ``raw.browser`` is a stream.

    Existing rows are never updated; ``jobs.repair.repair_core`` backfills late-arriving side rows.
    """

    def process_batch(browser: DataFrame, load_id: str) -> None:
        core.append(
            build_core_increment(raw._replace(browser=browser)), load_id, grouped=True
        )

    drain(raw.browser, progress, process_batch)


def build_core_increment(
    raw: RawTables, visible_from: Column | None = None
) -> DataFrame:
    """Build core rows for a batch of browser rows, given side tables with a long history.

    Only side rows matching the batch's join keys are shuffled. ``visible_from`` is the first batch
    hour whose events can join a side row, by default the row's own. Output is grouped by batch hour.
    """

    def load_side_feed(feed: Feed) -> DataFrame:
        keys = raw.browser.select(feed.key).where(F.col(feed.key) != "")
        df = (
            _prune_to_matching_hours(raw.location, keys)
            if feed is LOCATION
            else raw.of(feed)
        )
        df = bloom_filter_rows(
            df if visible_from is None else df.withColumn(BATCH_HOUR, visible_from),
            keys,
        )
        return materialize(prepare_side_feed(df, feed))

    side_dfs = run_concurrently(
        raw.browser.sparkSession, [partial(load_side_feed, feed) for feed in SIDE_FEEDS]
    )
    side_dfs_by_kind = {feed.kind: df for feed, df in zip(SIDE_FEEDS, side_dfs)}
    return core_events(raw._replace(**side_dfs_by_kind), as_loaded=True, by_hour=True)


def _prune_to_matching_hours(side: DataFrame, keys: DataFrame) -> DataFrame:
    """Prune a wide table to the batch hours containing ``keys``, using a key-only scan."""
    key_hash = F.xxhash64(*keys.columns).alias("key")
    matches = matching(side.select(key_hash, BATCH_HOUR), keys.select(key_hash))
    return side.where(BY_BATCH_HOUR.is_among(BY_BATCH_HOUR.values_in(matches)))
