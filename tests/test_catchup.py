"""End-to-end tests for the hourly catch-up job, from archives to purchases."""

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.jobs.ingest import rejected_folders
from shoptrail.plans.purchases import hourly_catchup
from shoptrail.schemas import BATCH_HOUR, FEEDS
from shoptrail.sources.landing import LandingFolder
from shoptrail.storage.table import Table
from shoptrail.streaming import catchup, first_purchases
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    at,
    list_data_files,
    make_folder_files,
    write_landing_files,
    make_messy_feeds,
    read_feeds,
    read_rows,
    make_session_feeds,
)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def run(spark, landing, warehouse):
    def catch_up(progress="catch_up"):
        source = LandingFolder(spark, str(landing))
        catchup.catch_up(
            source, warehouse, warehouse.progress(progress), hours_per_load=2
        )

    return catch_up


def make_hour_files(feeds, hour):
    lines_by_kind = {
        kind: brute_force.group_by(rows, BATCH_HOUR)[at(hour)]
        for kind, rows in feeds.items()
    }
    return make_folder_files(at(hour), **lines_by_kind)


def fail_after(func, should_fail=lambda *_: True):
    def wrapper(*args):
        func(*args)
        if should_fail(*args):
            raise InterruptedError

    return wrapper


def fail_at_hour(hour, load_hours=catchup.load_hours):
    def wrapper(source, hours, *args):
        if hour in hours:
            raise InterruptedError
        load_hours(source, hours, *args)

    return wrapper


def test_hourly_catchup_matches_reference(spark, data_dir):
    _, ingested = brute_force.ingest(read_rows(data_dir, "feed_archives"))
    _, expected = brute_force.catch_up(read_feeds(data_dir), ingested)
    assert_rows_equal(hourly_catchup(spark, data_dir), expected)


def test_each_hour_loads_exactly_once_across_failures_and_restarts(
    run, landing, warehouse, monkeypatch
):
    feeds = make_messy_feeds(seed=7, hours=4)
    write_landing_files(landing, make_hour_files(feeds, 0))
    first_purchases.ensure_built(warehouse)
    run()
    for hour in (1, 2, 3):
        write_landing_files(landing, make_hour_files(feeds, hour))

    fail_after_geo_append = fail_after(
        Table.append, lambda table, *_: table.path.endswith("raw_geo_events")
    )
    failure_points = [
        (Table, "append", fail_after_geo_append),
        (catchup, "refresh_purchases", fail_after(catchup.refresh_purchases)),
        (catchup, "load_hours", fail_at_hour(at(3))),
    ]
    for failure_point in failure_points:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException
        ) as exc_info:
            patch.setattr(*failure_point)
            run()
        assert "InterruptedError" in str(exc_info.value)
    committed_files = list_data_files(warehouse.core)
    run()
    assert committed_files < list_data_files(warehouse.core)

    core, purchases = brute_force.catch_up({}, feeds)
    for feed in FEEDS:
        assert warehouse.raw(feed).read().count() == len(feeds[feed.kind])
    assert_rows_equal(warehouse.core.read(), core)
    assert_rows_equal(warehouse.purchases.read(), purchases)
    current_purchases = brute_force.purchases(core)
    assert current_purchases < purchases, "some purchase should have been undone"
    assert_rows_equal(
        warehouse.first_purchases.read(), brute_force.first_purchases(current_purchases)
    )
    assert_rows_equal(
        warehouse.folder_reports.read().select("status"), [("loaded",)] * 4
    )


def test_folder_loads_exactly_once_after_last_archive_arrives(run, landing, warehouse):
    files = make_folder_files(at(), **make_session_feeds(buyer="a C Y F"))
    write_landing_files(landing, files[:3])
    run()
    assert_rows_equal(
        rejected_folders(warehouse).select("status"), [("missing_archive",)]
    )
    assert warehouse.core.read().isEmpty()

    write_landing_files(landing, files[3:])
    run()
    assert rejected_folders(warehouse).isEmpty()
    assert_rows_equal(warehouse.purchases.read().select("page_url"), [("/product_a",)])

    files_before = list_data_files(warehouse.core) | list_data_files(
        warehouse.purchases
    )
    run()
    run(progress="lost_and_begun_anew")
    assert (
        list_data_files(warehouse.core) | list_data_files(warehouse.purchases)
        == files_before
    )
