"""Tests that hourly runs limit reprocessing without missing updates. All traffic is synthetic."""

import random
from contextlib import ExitStack
from threading import Event

import pytest
from pyspark.sql import functions as F

from shoptrail.analytics import refresh
from shoptrail.functions.time import utc_literal
from shoptrail.jobs import schedule
from shoptrail.schemas import (
    ARCHIVE_SCHEMA,
    BATCH_HOUR,
    BROWSER,
    CORE_COLUMNS,
    schema_of,
)
from shoptrail.session import scoped_settings
from shoptrail.sources.landing import ArchiveTable
from tests import brute_force
from tests.support import (
    add_file,
    assert_rows_equal,
    at,
    create_df,
    make_messy_feeds,
    collect_rows,
    make_session_feeds,
)
from tests.test_catchup import make_hour_files


def get_rows_near_hour(spark, core, hour):
    """Return the refresh context for a batch hour and a predicate matching that hour's rows."""
    is_new = F.col(BATCH_HOUR) == utc_literal(hour)
    return (
        refresh.select_refresh_context(
            create_df(spark, core, schema_of(CORE_COLUMNS)), is_new
        ),
        is_new,
    )


@pytest.mark.parametrize("options", [{}, {"one_hour": True}])
def test_late_events_do_not_reprocess_full_hours_of_large_session(spark, options):
    page_sequences = ["a C Y F", "b C Y F", "c C", "a C Y", "h", "F", "/Confirmation"]
    feeds = make_session_feeds(
        robot=" ".join(random.Random(0).choices(page_sequences, k=2000))
    )
    for i, row in enumerate(feeds["browser"]):
        row["event_timestamp"] = at(seconds=4 * i)
    for row in feeds["browser"][100::250]:
        row[BATCH_HOUR] = at(9)
    core = brute_force.core(feeds)

    context_df, is_new = get_rows_near_hour(spark, core, at(9))
    assert context_df.count() < len(core) / 3
    upserts = collect_rows(
        refresh.compute_purchase_upserts(context_df, is_new, **options)
    )
    before = brute_force.purchases([row for row in core if row[BATCH_HOUR] < at(9)])
    after = brute_force.upsert(before, {tuple(row.values()) for row in upserts})
    assert before != after == brute_force.hourly_purchases(core)


def test_late_first_confirmation_affects_views_in_later_hours(spark):
    feeds = make_session_feeds(buyer="F a C Y F b C Y /Confirmation c C h")
    feeds["location"][4]["page_url_path"] = "/Confirmation"
    for i, row in enumerate(feeds["browser"]):
        row["event_timestamp"] = at(i)
    feeds["browser"][0][BATCH_HOUR] = at(20)
    core = brute_force.core(feeds)

    context_df, _ = get_rows_near_hour(spark, core, at(20))
    assert context_df.where("may_change").count() == len(core)
    assert brute_force.purchases(core)
    assert_rows_equal(
        refresh.recompute_affected_purchases(context_df), brute_force.purchases(core)
    )


def test_next_hour_is_prefetched_but_written_in_order(
    spark, tmp_path, warehouse, monkeypatch
):
    feeds = make_messy_feeds(seed=7, hours=2)
    files = make_hour_files(feeds, 0) + make_hour_files(feeds, 1)
    add_file(tmp_path, "feed_archives", files, ARCHIVE_SCHEMA)
    source = ArchiveTable(spark, str(tmp_path))
    original_inspect_hours = schedule.inspect_hours
    second_hour_parsed = Event()

    def inspect_and_signal(source, hours, *args):
        delivery = original_inspect_hours(source, hours, *args)
        if hours == [at(1)]:
            second_hour_parsed.set()
        return delivery

    def interrupt_after_prefetch(_):
        assert second_hour_parsed.wait(120)
        raise InterruptedError

    monkeypatch.setattr(
        refresh, "snapshots", lambda *_: pytest.fail("one hour needs no replay")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(schedule, "inspect_hours", inspect_and_signal)
        patch.setattr(schedule, "refresh_counts", interrupt_after_prefetch)
        schedule.run_hours(source, warehouse, at(0), at(2))
    assert_rows_equal(
        warehouse.raw(BROWSER).read().select(BATCH_HOUR).distinct(), [(at(0),)]
    )
    assert warehouse.run_log.read().isEmpty()

    schedule.run_hours(source, warehouse, at(0), at(1))
    core, purchases = brute_force.catch_up({}, feeds)
    assert_rows_equal(warehouse.core.read(), core)
    assert_rows_equal(warehouse.purchases.read(), purchases)
    first_purchases = brute_force.first_purchases(brute_force.purchases(core))
    assert_rows_equal(warehouse.first_purchases.read(), first_purchases)


def test_scoped_setting_persists_until_last_overlapping_scope_exits(spark):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with ExitStack() as stack:
        with scoped_settings(spark, {key: "3"}):
            stack.enter_context(scoped_settings(spark, {key: "3"}))
        assert spark.conf.get(key, None) == "3"
    assert spark.conf.get(key, None) is None
