"""Tests that wide-row shuffles are minimized without changing results. All data is synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from shoptrail.analytics.core import core_events
from shoptrail.jobs import erasure, rebuild
from shoptrail.operators.skew import HOT_KEY_SETTING
from shoptrail.plans.catalog import QUERIES
from shoptrail.schemas import ARCHIVE_SCHEMA, BATCH_HOUR, BROWSER, FILTER_SCHEMA
from shoptrail.session import scoped_settings
from shoptrail.sources.tables import read_raw
from tests import brute_force
from tests.support import (
    add_feeds,
    add_file,
    assert_rows_equal,
    at,
    list_data_files,
    make_folder_files,
    create_raw_tables,
    read_feeds,
    make_session_feeds,
)
from tests.test_scale import event_log, largest_partition_share, make_traffic_feeds

TEXT_BYTES = 4000

# Maximum number of times each query may shuffle the text columns of browse-only sessions.
TEXT_SHUFFLES = {
    "inactive_user_erasure": 1,
    "hourly_catchup": 1,
    "warehouse_publish": 1,
    "core_late_repair": 2,
    "purchases_repair": 0,
    "core_live_view": 2,
    "purchases_incremental": 1,
    "dashboard_refresh": 0,
    "kpi_without_robots": 0,
    "core_incremental": 1,
}


@pytest.fixture(scope="module")
def wide_data(tmp_path_factory):
    """Write browsing events with long random strings; return the folder and total text bytes."""
    folder = str(tmp_path_factory.mktemp("wide"))
    rng = random.Random(0)
    total_text_bytes = 0
    for hour in range(8):
        feeds = make_traffic_feeds([hour], "", visitors=10)
        for row in feeds["browser"]:
            row["page_url_path"] = "/home"
            for column in ("browser_user_agent", "referer_url"):
                row[column] = rng.randbytes(TEXT_BYTES // 2).hex()
                total_text_bytes += TEXT_BYTES
        add_feeds(folder, feeds)
    device_rows = [
        {"click_id": "buyer", "user_custom_id": "old@example.com", BATCH_HOUR: at(-240)}
    ]
    add_feeds(folder, {**make_session_feeds(buyer="a C Y F"), "device": device_rows})
    add_file(
        folder,
        "feed_archives",
        make_folder_files(at(9), **make_session_feeds(late="b C Y F")),
        ARCHIVE_SCHEMA,
    )
    add_file(folder, "dashboard_filters", [{"filter_id": 1}], FILTER_SCHEMA)
    return folder, total_text_bytes


@pytest.mark.parametrize("name", TEXT_SHUFFLES)
def test_wide_row_shuffle_volume_stays_within_limit(spark, tmp_path, wide_data, name):
    folder, total_text_bytes = wide_data
    settings = {HOT_KEY_SETTING: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with scoped_settings(spark, settings), event_log(spark, tmp_path / "events"):
        QUERIES[name](spark, folder).write.format("noop").mode("append").save()
    events = map(json.loads, (tmp_path / "events/log").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    shuffled_bytes = sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )
    assert shuffled_bytes / total_text_bytes < TEXT_SHUFFLES[name] + 0.5


@pytest.mark.parametrize(
    ("task_rows", "as_loaded"), [(60, False), (60, True), (300, False)]
)
def test_join_by_hour_matches_lookup_rows_from_any_hour(
    spark, messy_data_dir, task_rows, as_loaded
):
    raw = read_raw(spark, messy_data_dir)
    raw = raw._replace(browser=raw.browser.where(F.hour(BATCH_HOUR) != 3))
    with scoped_settings(spark, {HOT_KEY_SETTING: str(task_rows)}):
        joined_by_hour_df = core_events(raw, as_loaded=as_loaded, by_hour=True)
    assert_rows_equal(joined_by_hour_df, core_events(raw, as_loaded=as_loaded))


def test_join_by_hour_avoids_skew_from_robot_with_rotating_ips(spark):
    feeds = make_traffic_feeds(range(1, 9), "")
    feeds["browser"] += make_traffic_feeds([0], visitors=0)["browser"]
    feeds["geo"] = [
        {"click_id": "robot", "ip_address": f"192.0.2.{n}", BATCH_HOUR: at()}
        for n in range(50)
    ]
    with scoped_settings(spark, {HOT_KEY_SETTING: "300"}):
        assert (
            largest_partition_share(
                core_events(create_raw_tables(spark, feeds), by_hour=True)
            )
            < 0.35
        )


def test_store_raw_writes_one_file_per_hour_from_mixed_partitions(spark, warehouse):
    raw = create_raw_tables(spark, make_traffic_feeds(range(12)))
    rebuild.store_raw(
        warehouse, raw._replace(browser=raw.browser.repartition(8, "event_id"))
    )
    assert len(list_data_files(warehouse.raw(BROWSER))) == 12
    assert_rows_equal(warehouse.raw(BROWSER).read(), raw.browser)


@pytest.mark.parametrize("loaded_since", [False, True])
def test_erasure_updates_sessions_sharing_an_event_id(
    spark, tmp_path, warehouse, loaded_since
):
    feeds = make_session_feeds(gone="a C Y F", stays="b C Y F")
    shared_event_rows = [
        {**row, "click_id": click_id}
        for row in feeds["browser"][:4]
        for click_id in ("x", None)
    ]
    feeds["browser"] += shared_event_rows
    feeds["device"] = [
        {"click_id": "gone", "user_custom_id": "u@example.com", BATCH_HOUR: at()}
    ]
    rebuild.bootstrap(warehouse, create_raw_tables(spark, feeds))
    add_feeds(
        tmp_path, {**make_session_feeds(stays="b C Y F"), "geo": [], "device": []}
    )
    add_feeds(tmp_path, {"browser": shared_event_rows})
    if loaded_since:
        warehouse.append_raw(
            create_raw_tables(spark, make_session_feeds(new="c C Y F"))
        )
        add_feeds(tmp_path, make_session_feeds(new="c C Y F"))

    assert warehouse.is_in_line() != loaded_since
    erasure.erase_inactive_users(warehouse, at(5))
    expected_core = brute_force.core(read_feeds(tmp_path))
    assert_rows_equal(warehouse.core.read(), expected_core)
    assert_rows_equal(warehouse.purchases.read(), brute_force.purchases(expected_core))
