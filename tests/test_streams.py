"""Tests that streaming jobs match batch results despite arrival order, batching and restarts."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.analytics.core import core_events
from shoptrail.analytics.dashboard import events_per_hour
from shoptrail.jobs.repair import repair_core
from shoptrail.schemas import (
    ARCHIVE_SCHEMA,
    BATCH_HOUR,
    BROWSER,
    CORE_COLUMNS,
    LOCATION,
    schema_of,
)
from shoptrail.sources.tables import read_feed, read_raw, stream_archives, stream_feed
from shoptrail.streaming import checkouts, core, intake, marts, trending, visits
from shoptrail.streaming.runner import drain
from tests import brute_force
from tests.support import (
    add_feeds,
    add_file,
    assert_rows_equal,
    at,
    run_sql_definition,
    make_folder_files,
    create_df,
    make_messy_feeds,
)


@pytest.fixture
def inputs(tmp_path):
    return str(tmp_path / "inputs")


@pytest.fixture
def progress(warehouse):
    return warehouse.progress("job")


@pytest.fixture
def feeds():
    feeds = make_messy_feeds(seed=8)
    # Duplicate some events with a different timestamp.
    feeds["browser"] += [
        {**row, "event_timestamp": at(3)} for row in feeds["browser"][:40]
    ]
    return feeds


@pytest.fixture
def in_steps(monkeypatch):
    """Run a job after each delivery, failing the second batch before commit and then retrying."""

    def process_batches_with_failure(stream, progress, handle, **options):
        def fail_before_commit(batch_df, load_id):
            handle(batch_df, load_id)
            raise InterruptedError

        drain(stream, progress, fail_before_commit, **options)

    def run(module, job, deliveries):
        for index, deliver in enumerate(deliveries):
            deliver()
            if index == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(module, "drain", process_batches_with_failure)
                    with pytest.raises(
                        StreamingQueryException, match="InterruptedError"
                    ):
                        job()
            result = job()
        return result

    return run


def split_randomly(rows, parts=3):
    shuffled_rows = random.Random(0).sample(rows, len(rows))
    return [shuffled_rows[i::parts] for i in range(parts)]


def prepare_deliveries(input_dir, feeds, *streamed_feeds):
    """Write the static feeds and return callables that write streamed feeds in random batches."""
    add_feeds(
        input_dir,
        {name: rows for name, rows in feeds.items() if name not in streamed_feeds},
    )
    batches = zip(*(split_randomly(feeds[name]) for name in streamed_feeds))
    return [
        partial(add_feeds, input_dir, dict(zip(streamed_feeds, batch)))
        for batch in batches
    ]


@pytest.mark.parametrize(
    ("name", "module", "track"),
    [
        ("stream_event_dedup", intake, intake.deduplicate_events),
        ("stream_visits", visits, visits.track_visits),
    ],
)
def test_browser_stream(
    spark, inputs, warehouse, progress, feeds, in_steps, name, module, track
):
    def run_job():
        return track(stream_feed(spark, inputs, BROWSER), warehouse, progress)

    table = in_steps(module, run_job, prepare_deliveries(inputs, feeds, "browser"))
    assert_rows_equal(table.read(), run_sql_definition(inputs, name))


@pytest.mark.parametrize(
    ("name", "module", "track"),
    [
        ("stream_trending_products", trending, trending.track_trending_products),
        ("stream_checkout_timeouts", checkouts, checkouts.track_checkout_timeouts),
    ],
)
def test_page_stream(
    spark, inputs, warehouse, progress, feeds, in_steps, name, module, track
):
    def run_job():
        pages_df = read_feed(spark, inputs, LOCATION)
        return track(stream_feed(spark, inputs, BROWSER), pages_df, warehouse, progress)

    table = in_steps(module, run_job, prepare_deliveries(inputs, feeds, "browser"))
    assert_rows_equal(table.read(), run_sql_definition(inputs, name))


def test_stream_stream_page_join(spark, inputs, warehouse, progress, feeds, in_steps):
    def run_job():
        streams = (stream_feed(spark, inputs, feed) for feed in (BROWSER, LOCATION))
        return intake.join_pages(*streams, warehouse, progress)

    table = in_steps(
        intake, run_job, prepare_deliveries(inputs, feeds, "browser", "location")
    )
    assert_rows_equal(table.read(), run_sql_definition(inputs, "stream_page_join"))


def test_folder_readiness(spark, inputs, warehouse, progress, in_steps):
    files = [file for hour in range(5) for file in make_folder_files(at(hour))][1:]
    deliveries = [
        partial(add_file, inputs, "feed_archives", batch, ARCHIVE_SCHEMA)
        for batch in split_randomly(files)
    ]

    def run_job():
        return intake.track_folder_readiness(
            stream_archives(spark, inputs), warehouse, progress
        )

    assert_rows_equal(
        in_steps(intake, run_job, deliveries).read(),
        run_sql_definition(inputs, "stream_folder_readiness"),
    )


def test_streaming_core_matches_brute_force_reference(
    spark, inputs, warehouse, progress, feeds, in_steps
):
    def run_job():
        raw = read_raw(spark, inputs)._replace(
            browser=stream_feed(spark, inputs, BROWSER)
        )
        core.maintain_core(raw, warehouse.core, progress)

    in_steps(core, run_job, prepare_deliveries(inputs, feeds, "browser"))
    assert_rows_equal(warehouse.core.read(), brute_force.core(feeds, as_loaded=True))


def make_core_appends(warehouse, parts):
    batch_dfs = (
        create_df(warehouse.spark, rows, schema_of(CORE_COLUMNS)) for rows in parts
    )
    return [partial(warehouse.core.append, batch_df) for batch_df in batch_dfs]


def test_streaming_purchases_match_hourly_refreshes(
    warehouse, progress, feeds, in_steps
):
    core_rows = brute_force.core(feeds, as_loaded=True)
    batches = brute_force.group_by(core_rows, lambda row: row[BATCH_HOUR] >= at(2))
    deliveries = make_core_appends(warehouse, [batches[False], batches[True]])
    in_steps(marts, partial(marts.maintain_purchases, warehouse, progress), deliveries)
    assert_rows_equal(
        warehouse.purchases.read(), brute_force.hourly_purchases(core_rows)
    )


def test_hourly_counts_reflect_appends_and_repairs(
    spark, inputs, warehouse, progress, feeds, in_steps
):
    add_feeds(inputs, feeds)
    run_job = partial(marts.maintain_events_per_hour, warehouse, progress)
    batches = split_randomly(brute_force.core(feeds, as_loaded=True), parts=2)
    in_steps(marts, run_job, make_core_appends(warehouse, batches))
    assert_rows_equal(
        warehouse.events_per_hour.read(),
        run_sql_definition(inputs, "events_per_hour_incremental"),
    )

    repair_core(warehouse.core, core_events(read_raw(spark, inputs)))
    run_job()
    assert_rows_equal(
        warehouse.events_per_hour.read(), run_sql_definition(inputs, "events_per_hour")
    )

    filtered_core_df = core_events(read_raw(spark, inputs)).where(
        f"hour({BATCH_HOUR}) != 4"
    )
    repair_core(warehouse.core, filtered_core_df)
    run_job()
    assert_rows_equal(
        warehouse.events_per_hour.read(), events_per_hour(warehouse.core.read())
    )


def test_inactivity_equal_to_gap_threshold_continues_visit(spark):
    times = [at(0), at(0, 30), at(1, 0, 0.000001)]
    schema = (
        "click_id string, started_at timestamp_ntz, ended_at timestamp_ntz, events long"
    )
    merged_df = visits.merge_spans(
        create_df(spark, [("s", t, t, 1) for t in times], schema), 30
    )
    assert_rows_equal(
        merged_df, [("s", times[0], times[1], 2), ("s", times[2], times[2], 1)]
    )


def test_confirmation_counts_only_after_payment_and_by_deadline(spark):
    confirmation_times = {
        "same_time": at(1),
        "at_deadline": at(1, 30),
        "just_late": at(1, 30, 0.000001),
    }
    columns = ["event_id", "click_id", "event_timestamp"]
    payments_df = create_df(
        spark,
        [("e", click_id, at(1)) for click_id in confirmation_times],
        schema_of(columns),
    )
    confirmations_df = create_df(
        spark, list(confirmation_times.items()), schema_of(columns[1:])
    )
    unconfirmed_df = checkouts.find_unconfirmed_payments(
        payments_df, confirmations_df, 30
    )
    assert_rows_equal(
        unconfirmed_df.select("click_id"), [("same_time",), ("just_late",)]
    )
