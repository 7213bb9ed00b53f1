"""End-to-end tests for warehouse scheduling, publishing and erasure. All users are synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.jobs import erasure, publish, rebuild, schedule
from shoptrail.plans import operations
from shoptrail.schemas import ARCHIVE_SCHEMA, BATCH_HOUR
from shoptrail.sources.landing import ArchiveTable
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
    collect_rows,
    make_session_feeds,
)


def test_each_hour_is_logged_with_updated_mart_counts(spark, tmp_path):
    add_feeds(
        tmp_path,
        {
            **make_session_feeds(undone="a C Y F", twice="a C Y F a C Y F"),
            "geo": [],
            "device": [],
        },
    )
    # This late event falls between the product and cart views, invalidating that purchase.
    late_events = [
        {"event_id": "late", "click_id": "undone", "event_timestamp": at(seconds=30)}
    ]
    files = make_folder_files(at(1), "north", browser=late_events) + make_folder_files(
        at(1), "south"
    )
    files += make_folder_files(at(3), "north")[1:] + make_folder_files(
        at(4), "south", browser=late_events
    )
    add_file(tmp_path, "feed_archives", files, ARCHIVE_SCHEMA)
    assert_rows_equal(
        operations.scheduled_runs(spark, str(tmp_path), at(1), at(3)),
        [
            (at(1), "ok", 2, 0, 0, 25, 13, 3, 1),
            (at(2), "missing", 0, 0, 2, 25, 13, 3, 1),
            (at(3), "incomplete", 0, 1, 1, 25, 13, 3, 1),
        ],
    )


def test_rerun_is_idempotent_after_interruption_or_success(
    spark, tmp_path, warehouse, monkeypatch
):
    add_file(
        tmp_path,
        "feed_archives",
        make_folder_files(at(), **make_session_feeds(buyer="a C Y F")),
        ARCHIVE_SCHEMA,
    )

    def run_and_list_files():
        schedule.run_hours(ArchiveTable(spark, str(tmp_path)), warehouse, at(), at())
        return list_data_files(warehouse.core) | list_data_files(warehouse.run_log)

    def interrupt(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(schedule, "refresh_counts", interrupt)
        run_and_list_files()
    assert run_and_list_files() == run_and_list_files()
    assert_rows_equal(
        warehouse.run_log.read(), [(at(), "ok", 1, 0, 0, 8, 4, 1, 1, False, 4, 1)]
    )


def test_published_objects_are_queryable_from_another_spark_session(
    spark, messy_data_dir, warehouse
):
    feeds = read_feeds(messy_data_dir)
    core = brute_force.core(feeds)
    purchases = brute_force.purchases(core)
    result = operations.warehouse_publish(spark, messy_data_dir, "shop", warehouse.root)
    published = {
        row.pop("object_name"): tuple(row.values()) for row in collect_rows(result)
    }
    assert Counter(row[:2] for row in published.values()) == Counter(
        {
            ("raw", "table"): 4,
            ("core", "table"): 1,
            ("core", "view"): 1,
            ("dm", "table"): 4,
        }
    )
    assert (
        published["core_events"][2:]
        == published["core_live_view"][2:]
        == (len(core), at(0), at(5))
    )
    confirmation_times = sorted(purchase[1] for purchase in purchases)
    assert published["purchases_mart"][2:] == (
        len(purchases),
        confirmation_times[0],
        confirmation_times[-1],
    )
    assert published["purchases_by_product"][2] == len(
        brute_force.first_purchases(purchases)
    )
    assert all(
        published[f"raw_{kind}_events"][2] == len(rows) for kind, rows in feeds.items()
    )

    publish.publish(warehouse, "shop")
    other_session = spark.newSession()
    assert_rows_equal(other_session.table("shop.purchases_mart"), purchases)
    assert_rows_equal(other_session.table("shop.core_live_view"), core)
    warehouse.append_raw(create_raw_tables(spark, {"browser": [{BATCH_HOUR: at(9)}]}))
    assert other_session.table("shop.core_live_view").count() == len(core) + 1
    assert (
        other_session.table("shop.raw_browser_events").count()
        == len(feeds["browser"]) + 1
    )


def test_publish_does_not_overwrite_managed_table(spark, warehouse):
    spark.sql("CREATE NAMESPACE taken")
    spark.range(3).write.saveAsTable("taken.raw_browser_events")
    with pytest.raises(ValueError, match="left as it is"):
        publish.publish(warehouse, "taken")
    assert spark.table("taken.raw_browser_events").count() == 3


def test_erasure_purges_inactive_users_and_keeps_unrelated_rows(spark, warehouse):
    feeds = make_session_feeds(
        gone="a C Y F", gone_shared="h", stays="b C Y F", anonymous="h"
    )
    feeds["browser"].append({"click_id": "", BATCH_HOUR: at()})
    user_activity = [
        ("gone", " Gone@example.com", 0),
        ("gone_shared", "gone@example.com", 0),
        (None, "gone@example.com ", 0),
        ("gone_shared", "back@example.com", 5),
        ("stays", "BACK@example.com", 0),
        ("anonymous", "", 0),
    ]
    feeds["device"] = feeds["geo"] = [
        {"click_id": click_id, "user_custom_id": user, BATCH_HOUR: at(hour)}
        for click_id, user, hour in user_activity
    ]
    rebuild.bootstrap(warehouse, create_raw_tables(spark, feeds), all_marts=True)
    assert_rows_equal(
        erasure.erase_inactive_users(warehouse, at(5)),
        [
            ("raw_browser_events", 11, 6),
            ("raw_location_events", 10, 5),
            ("core_events", 12, 6),
        ]
        + [("raw_device_events", 6, 2), ("raw_geo_events", 6, 3)]
        + [("purchases_mart", 2, 1), ("purchases_by_product", 2, 1)],
    )
    for file in Path(warehouse.root).rglob("*.parquet"):
        assert "gone" not in str(pq.ParquetFile(file).read().to_pylist()).lower()
