"""Data quality checks on the raw tables: completeness, duplicates and timeliness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analytics.core import prepare_side_feed
from shoptrail.functions.fingerprint import FINGERPRINT, fingerprint
from shoptrail.functions.time import hour_range, hours_between, start_of_hour
from shoptrail.operators.frames import union_all
from shoptrail.schemas import BATCH_HOUR, FEEDS, SIDE_FEEDS, Feed, RawTables

BASELINE_DAYS = 7
LOW_RATIO = 0.5
HIGH_RATIO = 1.5


def batch_counts(rows: DataFrame, feed: Feed) -> DataFrame:
    """Count rows per batch hour in one raw table."""
    counts = rows.groupBy(BATCH_HOUR).agg(F.count("*").alias("cnt"))
    return counts.select(BATCH_HOUR, F.lit(feed.table_name).alias("table_name"), "cnt")


def raw_counts(raw: RawTables) -> DataFrame:
    """Count rows per batch hour and raw table, omitting hours in which a table has no rows."""
    return union_all(batch_counts(rows, feed) for feed, rows in raw.by_feed())


def events_per_batch(browser: DataFrame) -> DataFrame:
    """Count rows and distinct events per batch hour. A 2:1 ratio indicates a duplicate load."""
    return browser.groupBy(BATCH_HOUR).agg(
        F.count("*").alias("cnt"),
        F.expr("count(DISTINCT nullif(event_id, ''))").alias("events"),
    )


def reconcile(line_counts: DataFrame, raw: RawTables) -> DataFrame:
    """Compare ``expected`` line counts with loaded row counts per table and batch hour."""
    return line_counts.join(raw_counts(raw), ["table_name", BATCH_HOUR], "left").select(
        "table_name",
        BATCH_HOUR,
        "expected",
        F.zeroifnull("cnt").alias("loaded"),
        (F.zeroifnull("cnt") >= F.col("expected")).alias("complete"),
    )


def duplicate_loads(raw: RawTables) -> DataFrame:
    """Report duplicate rows per table and batch hour.

    An hour is ``doubled`` if every distinct row occurs an even number of times.
    """

    def count_duplicates(feed: Feed, rows: DataFrame) -> DataFrame:
        counts = rows.groupBy(*fingerprint(feed.columns), BATCH_HOUR).count()
        # After aggregation, each window partition has at most one row per batch hour.
        first_batch = F.min(BATCH_HOUR).over(Window.partitionBy(*FINGERPRINT))
        return counts.select(
            F.lit(feed.table_name).alias("table_name"),
            BATCH_HOUR,
            F.col("count").alias("copies"),
            (first_batch < F.col(BATCH_HOUR)).alias("is_repeat"),
        )

    return (
        union_all(count_duplicates(feed, rows) for feed, rows in raw.by_feed())
        .groupBy("table_name", BATCH_HOUR)
        .agg(
            F.sum("copies").alias("cnt"),
            F.count("*").alias("distinct_rows"),
            F.count_if("is_repeat").alias("seen_earlier"),
            F.bool_and(F.col("copies") % 2 == 0).alias("doubled"),
        )
    )


def join_coverage(raw: RawTables) -> DataFrame:
    """Count events with on-time, late, missing or multiple matches per batch hour and side feed."""

    def join_side_feed(feed: Feed) -> DataFrame:
        event_counts = raw.browser.groupBy(feed.key, BATCH_HOUR).agg(
            F.count("*").alias("events")
        )
        side_stats = (
            prepare_side_feed(raw.of(feed), feed)
            .groupBy(feed.key)
            .agg(F.min(BATCH_HOUR).alias("first_batch"), F.count("*").alias("matches"))
        )
        joined = event_counts.join(side_stats, feed.key, "left").drop(feed.key)
        return joined.withColumn("feed", F.lit(feed.kind))

    match_conditions = {
        "on_time": F.col("first_batch") <= F.col(BATCH_HOUR),
        "late": F.col("first_batch") > F.col(BATCH_HOUR),
        "missing": F.isnull("first_batch"),
        "multiplied": F.col("matches") > 1,
    }
    counts = [
        F.sum(F.when(condition, F.col("events")).otherwise(0)).alias(name)
        for name, condition in match_conditions.items()
    ]
    return (
        union_all(map(join_side_feed, SIDE_FEEDS))
        .groupBy(BATCH_HOUR, "feed")
        .agg(F.sum("events").alias("browser_rows"), *counts)
    )


def orphan_side_rows(raw: RawTables) -> DataFrame:
    """Return side feed join keys that match no browser event, so their rows never reach core."""

    def find_orphan_keys(feed: Feed) -> DataFrame:
        join_key = F.coalesce(feed.key, F.lit("")).alias("join_key")
        browser_keys = (
            raw.browser.where(F.col(feed.key) != "").select(join_key).distinct()
        )
        return (
            raw.of(feed)
            .groupBy(join_key)
            .agg(
                F.count("*").alias("cnt"),
                F.min(BATCH_HOUR).alias("first_batch"),
                F.max(BATCH_HOUR).alias("last_batch"),
            )
            .join(browser_keys, "join_key", "left_anti")
            .select(F.lit(feed.table_name).alias("table_name"), "*")
        )

    return union_all(map(find_orphan_keys, SIDE_FEEDS))


def late_arrivals(browser: DataFrame) -> DataFrame:
    """Build a histogram of ingestion delay in hours, with the cumulative share of events."""
    delay = hours_between(start_of_hour("event_timestamp"), start_of_hour(BATCH_HOUR))
    histogram = (
        browser.where(F.isnotnull("event_timestamp"))
        .groupBy(delay.alias("delay_hours"))
        .agg(F.count("*").alias("cnt"))
    )
    # An unpartitioned window is safe: there is one row per hour of delay, regardless of volume.
    running_window = Window.orderBy("delay_hours")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("cnt").over(running_window) / F.sum("cnt").over(total_window)
    return histogram.withColumn("cumulative_share", share)


def load_anomalies(raw: RawTables) -> DataFrame:
    """Compare each table's hourly row count with its median for the same hour on previous days."""
    counts = raw_counts(raw)
    table_names = F.lit([feed.table_name for feed in FEEDS])
    hour_spine = (
        counts.agg(F.min(BATCH_HOUR).alias("first"), F.max(BATCH_HOUR).alias("last"))
        .select(F.explode(hour_range("first", "last")).alias(BATCH_HOUR))
        .withColumn("table_name", F.explode(table_names))
    )
    baseline_window = (
        Window.partitionBy("table_name", F.hour(BATCH_HOUR))
        .orderBy(BATCH_HOUR)
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    count, baseline = F.col("cnt"), F.col("usual")
    status = (
        F.when(count == 0, "missing")
        .when(baseline.isNull(), "unknown")
        .when(count < LOW_RATIO * baseline, "low")
        .when(count > HIGH_RATIO * baseline, "high")
        .otherwise("ok")
    )
    return (
        hour_spine.join(counts, ["table_name", BATCH_HOUR], "left")
        .withColumn("cnt", F.zeroifnull("cnt"))
        .withColumn("usual", F.percentile("cnt", 0.5).over(baseline_window))
        .withColumn("status", status)
    )
