"""Tests that run cost scales with new rows, not history, and hot keys are spread across tasks."""

import json
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from shoptrail.analytics import refresh
from shoptrail.analytics.core import core_events, find_hot_keys
from shoptrail.jobs import rebuild
from shoptrail.jobs.views import create_core_view
from shoptrail.operators import lookup
from shoptrail.operators.skew import HotKeys
from shoptrail.plans import sales
from shoptrail.schemas import BATCH_HOUR, BROWSER, CORE_COLUMNS, LOCATION, schema_of
from shoptrail.session import scoped_settings
from shoptrail.sources.landing import LandingFolder
from shoptrail.sources.tables import read_feed, stream_feed
from shoptrail.storage.warehouse import Warehouse
from shoptrail.streaming import checkouts, intake, trending
from shoptrail.streaming.catchup import catch_up
from tests import brute_force
from tests.support import (
    SHORT_PATHS,
    FORCE_SHUFFLE_SETTINGS,
    add_feeds,
    assert_rows_equal,
    at,
    make_folder_files,
    create_df,
    write_landing_files,
    create_raw_tables,
)


def make_traffic_feeds(hours, robot_pages="a C Y F h b h c " * 5, visitors=20):
    """Generate feeds with one ongoing robot session and `visitors` new sessions per hour."""
    feeds = {"browser": [], "location": [], "geo": [], "device": []}
    for hour in hours:
        sessions = {"robot": robot_pages} | {
            f"s{hour}-{n}": "h a C Y F" for n in range(visitors)
        }
        for click_id, pages in sessions.items():
            for step, page in enumerate(pages.split()):
                row = {
                    "event_id": f"{click_id}-{hour}-{step}",
                    "click_id": click_id,
                    "event_timestamp": at(hour, step),
                    "page_url": SHORT_PATHS[page],
                    "page_url_path": SHORT_PATHS[page],
                    BATCH_HOUR: at(hour),
                }
                for rows in feeds.values():
                    rows.append(row)
    return feeds


@contextmanager
def event_log(spark, folder):
    """Write the Spark event log for the enclosed block to a new folder."""
    folder.mkdir()
    jvm = spark.sparkContext._jvm
    spark_context = spark.sparkContext._jsc.sc()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()


def count_shuffled_rows(folder):
    events = map(json.loads, (folder / "log").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


def count_shuffled_bytes(folder):
    events = map(json.loads, (folder / "log").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_hourly_shuffle_volume_is_independent_of_history_size(spark, tmp_path):
    def measure_shuffled_rows(history_hours):
        root = tmp_path / str(history_hours)
        warehouse = Warehouse(spark, str(root))
        source = LandingFolder(spark, str(root / "landing"))
        rebuild.bootstrap(
            warehouse,
            create_raw_tables(spark, make_traffic_feeds(range(1 - history_hours, 0))),
        )
        for hour in (0, 1):
            write_landing_files(
                source.folder, make_folder_files(at(hour), **make_traffic_feeds([hour]))
            )
            with event_log(spark, root / f"log{hour}"):
                catch_up(source, warehouse, warehouse.progress("catch_up"))
        assert warehouse.purchases.read().count() == 25 * (history_hours + 1)
        return count_shuffled_rows(root / "log1")

    assert measure_shuffled_rows(60) == pytest.approx(
        measure_shuffled_rows(6), rel=0.15
    )


@pytest.mark.parametrize("hours", [60, 240])
@pytest.mark.parametrize("confirms_in", ["first hour", "last hour"])
def test_browsing_events_are_not_replicated_per_refresh(spark, hours, confirms_in):
    purchase_hour = 0 if confirms_in == "first hour" else hours - 1
    core_rows = [
        row
        for hour in range(hours)
        for row in brute_force.core(
            make_traffic_feeds(
                [hour], "a C Y F" if hour == purchase_hour else "h a " * 25, 0
            )
        )
    ]
    for row in core_rows[7::50]:
        row[BATCH_HOUR] += at(3) - at()
    core_df = create_df(spark, core_rows, schema_of(CORE_COLUMNS))
    assert refresh.snapshots(core_df, F.lit(True), HotKeys("click_id")).count() < 100


def test_robot_with_rotating_ips_and_cookies_is_spread_across_partitions(spark):
    feeds = make_traffic_feeds([0], visitors=0)
    feeds["geo"] = [
        {**feeds["geo"][0], "ip_address": f"192.0.2.{n}"} for n in range(100)
    ]
    feeds["device"] = [
        {**feeds["device"][0], "user_domain_id": f"c{n}"} for n in range(100)
    ]
    raw = create_raw_tables(spark, feeds)
    assert not find_hot_keys(raw).sessions
    with scoped_settings(spark, FORCE_SHUFFLE_SETTINGS):
        assert largest_partition_share(core_events(raw)) < 0.35


def test_existing_view_avoids_skew_from_new_robot_with_null_event_ids(spark, warehouse):
    create_core_view(warehouse, "early_view")
    feeds = make_traffic_feeds(range(12), visitors=0)
    feeds["browser"] = [{**row, "event_id": None} for row in feeds["browser"]]
    warehouse.append_raw(create_raw_tables(spark, feeds))
    with scoped_settings(spark, FORCE_SHUFFLE_SETTINGS):
        assert (
            largest_partition_share(spark.table("early_view").where("os = geo_country"))
            < 0.35
        )


@pytest.mark.parametrize("query", [sales.product_conversion, sales.unpaid_purchases])
def test_each_raw_table_is_scanned_once(spark, data_dir, capsys, query):
    query(spark, data_dir).explain()
    assert capsys.readouterr().out.count("FileScan") == 4


def test_lookup_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    df = spark.range(50_000)
    keys_df = spark.range(0, 50_000, 100).selectExpr("int(id) AS id")
    assert 500 <= lookup.bloom_filter_rows(df, keys_df).count() < 510
    monkeypatch.setattr(lookup, "FILTER_WORDS", 2)
    assert_rows_equal(lookup.matching(df, keys_df), keys_df)


@pytest.mark.parametrize(
    "track",
    [
        lambda browser_stream, _, *args: intake.deduplicate_events(
            browser_stream, *args
        ),
        trending.track_trending_products,
        checkouts.track_checkout_timeouts,
    ],
    ids=["deduplication", "trending", "checkouts"],
)
def test_small_batch_does_not_rewrite_unrelated_partitions(
    spark, tmp_path, warehouse, track
):
    def ingest_and_list_files(hours):
        add_feeds(tmp_path, make_traffic_feeds(hours, "a C Y F b C Y", visitors=1))
        browser_stream = stream_feed(spark, str(tmp_path), BROWSER)
        track(
            browser_stream,
            read_feed(spark, str(tmp_path), LOCATION),
            warehouse,
            warehouse.progress("job"),
        )
        return set((tmp_path / "warehouse").rglob("*.parquet"))

    assert ingest_and_list_files([12, 36]) < ingest_and_list_files([84])
