"""Tests for the denormalized event table: joins, the live view and repairs."""

import pytest

from shoptrail.analytics.core import core_events, find_hot_keys
from shoptrail.jobs.repair import repair_core
from shoptrail.jobs.views import create_core_view
from shoptrail.plans.core import core_live_view
from shoptrail.schemas import BATCH_HOUR
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    at,
    list_data_files,
    make_messy_feeds,
    create_raw_tables,
    read_feeds,
    read_rows,
)


def make_event(event_id, click_id, hour=0):
    return {"event_id": event_id, "click_id": click_id, BATCH_HOUR: at(hour)}


def device(click_id, user_id, hour=0):
    return {"click_id": click_id, "user_custom_id": user_id, BATCH_HOUR: at(hour)}


@pytest.mark.parametrize("as_loaded", [False, True])
def test_core_events_matches_reference(spark, either_path, as_loaded):
    feeds = make_messy_feeds(seed=2)
    feeds["browser"] += [feeds["browser"][0]] * 30
    feeds["location"] += [feeds["location"][-1]] * 30
    result = core_events(create_raw_tables(spark, feeds), as_loaded=as_loaded)
    assert_rows_equal(result, brute_force.core(feeds, as_loaded))


def test_duplicated_event_id_is_detected_as_hot_key(spark, tiny_hot_keys):
    browser = [make_event("copied", "s1")] * 20 + [
        make_event(None, f"s{n}") for n in range(2, 22)
    ]
    hot_keys = find_hot_keys(create_raw_tables(spark, {"browser": browser}))
    assert set(hot_keys.events.values) == {"copied", ""}
    assert hot_keys.sessions.values == ("s1",)


def test_duplicate_location_rows_mark_session_as_hot_key(spark, tiny_hot_keys):
    feeds = {
        "browser": [make_event("e1", "s1"), make_event("e2", "s2")],
        "location": [make_event("e1", "")] * 20,
    }
    hot_keys = find_hot_keys(create_raw_tables(spark, feeds))
    assert (
        hot_keys.events.values,
        hot_keys.pages.values,
        hot_keys.sessions.values,
    ) == ((), ("e1",), ("s1",))


def test_lookup_rows_are_deduplicated_and_empty_join_keys_do_not_match(spark):
    feeds = {
        "browser": [
            make_event("e1", "same"),
            make_event("e2", "two"),
            make_event("", ""),
        ],
        "device": [
            device("same", None),
            device("same", "", hour=1),
            device("two", "ann"),
            device("two", "Ann"),
            device("", "nobody"),
        ],
        "location": [{"event_id": "", "page_url": "nowhere", BATCH_HOUR: at()}],
    }
    result = core_events(create_raw_tables(spark, feeds))
    assert_rows_equal(
        result.select("event_id", "user_custom_id", "page_url", "ip_address"),
        [
            (*ids, "", "0.0.0.0")
            for ids in [("e1", ""), ("e2", "ann"), ("e2", "Ann"), ("", "")]
        ],
    )


def test_view_includes_rows_appended_after_creation(spark, warehouse):
    create_core_view(warehouse, "live_core")
    assert spark.table("live_core").isEmpty()

    feeds = make_messy_feeds(seed=3, sessions=10, robot_moves=10)
    warehouse.append_raw(create_raw_tables(spark, {"browser": feeds["browser"]}))
    assert_rows_equal(
        spark.table("live_core"), brute_force.core({"browser": feeds["browser"]})
    )

    warehouse.append_raw(create_raw_tables(spark, {**feeds, "browser": []}))
    assert_rows_equal(spark.sql("SELECT * FROM live_core"), brute_force.core(feeds))


def test_view_with_salted_sessions(spark, warehouse, tiny_hot_keys):
    feeds = make_messy_feeds(seed=3, sessions=10, robot_moves=30)
    # Use a synthetic SQL injection string as the session ID.
    feeds["browser"] += [make_event(f"q{i}", "'); --\\") for i in range(20)]
    warehouse.append_raw(create_raw_tables(spark, feeds))
    create_core_view(warehouse, "salted_core")
    assert_rows_equal(spark.table("salted_core"), brute_force.core(feeds))


def test_view_combines_history_and_ingested_archives(spark, data_dir):
    _, ingested = brute_force.ingest(read_rows(data_dir, "feed_archives"))
    feeds = {kind: rows + ingested[kind] for kind, rows in read_feeds(data_dir).items()}
    assert_rows_equal(core_live_view(spark, data_dir), brute_force.core(feeds))


def test_repair_rewrites_only_changed_hours_and_is_idempotent(spark, warehouse):
    feeds = {
        "browser": [make_event("e1", "late", 0), make_event("e2", "prompt", 2)],
        "device": [
            device("late", "ann", 1),
            device("late", "bob", 2),
            device("prompt", "cy", 2),
        ],
    }
    raw = create_raw_tables(spark, feeds)
    warehouse.core.overwrite(core_events(raw, as_loaded=True))
    files_before = list_data_files(warehouse.core)

    assert_rows_equal(
        repair_core(warehouse.core, core_events(raw)), [(at(0), 1, 1, 2, 2)]
    )
    assert_rows_equal(warehouse.core.read(), brute_force.core(feeds))
    assert len(files_before & list_data_files(warehouse.core)) == 1
    assert repair_core(warehouse.core, core_events(raw)).isEmpty()


def test_repair_clears_hour_when_raw_rows_are_deleted(spark, warehouse):
    retained_event = make_event("e1", "s1", 0)
    deleted_event = make_event("e2", "s2", 2)
    warehouse.core.overwrite(
        core_events(
            create_raw_tables(spark, {"browser": [retained_event, deleted_event]})
        )
    )
    report = repair_core(
        warehouse.core,
        core_events(create_raw_tables(spark, {"browser": [retained_event]})),
    )
    assert_rows_equal(report, [(at(2), 1, 1, 0, 0)])
    assert_rows_equal(warehouse.core.read().select("event_id"), [("e1",)])
