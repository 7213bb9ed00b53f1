"""Tests for the purchase detection rule."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shoptrail.analytics import funnel
from shoptrail.analytics.core import HotIds, compact_core, core_events
from shoptrail.analytics.refresh import select_refresh_context, compute_purchase_upserts
from shoptrail.functions.time import utc_literal
from shoptrail.jobs.repair import repair_purchases
from shoptrail.operators.skew import HotKeys
from shoptrail.schemas import BATCH_HOUR, CORE_COLUMNS, PURCHASE_COLUMNS, schema_of
from shoptrail.session import scoped_settings
from shoptrail.sources.tables import read_raw
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    make_messy_feeds,
    create_raw_tables,
    collect_rows,
    make_session_feeds,
)

# Hand-traced sessions: (pages, [(view position, confirmation position, buy flag), ...]).
CASES = {
    "plain": ("h a C Y F", [(1, 4, 1)]),
    "two_items": ("a C b C Y F", [(0, 5, 2), (2, 5, 1)]),
    "two_orders": ("a C Y F b C Y F", [(0, 3, 1), (4, 7, 1)]),
    "never_confirmed": ("a C Y", []),
    "viewed_not_carted": ("a h b C Y F", [(2, 5, 1)]),
    "cart_survives_abandoned_checkout": ("a C Y h b C Y F", [(0, 7, 2), (4, 7, 1)]),
    "payment_retried": ("a C Y C Y F", [(0, 5, 1)]),
    "carted_after_last_confirmation": ("a C Y F b C", [(0, 3, 1)]),
    "detour": ("a C h C Y F", [(0, 5, 1)]),
    "no_payment": ("a C F", []),
    "no_payment_two_items": ("a C b C F", []),
    "trailing_page_makes_a_purchase": ("a C b C F h", [(0, 4, 2)]),
    "bought_without_payment": ("a C b C c C F", [(0, 6, 2)]),
    "payment_not_from_cart": ("a C h Y F", []),
    "payment_not_from_cart_then_a_page": ("a C h Y F h", [(0, 4, 2)]),
    "repeat_buy": ("a C Y F a C Y F", [(0, 3, 1), (4, 7, 1)]),
    "own_path_in_other_case": ("/Product_A C Y F", [(0, 3, 1)]),
    "next_path_in_other_case": ("a /Cart Y F", []),
    "confirmation_in_other_case": ("a C Y /Confirmation", []),
    "any_character_after_product": ("/products C Y F", [(0, 3, 1)]),
    "nothing_after_product": ("/product C Y F", []),
    "missing_page_breaks_the_chain": ("a _ C Y F", []),
    "nearest_confirmation_wins": ("a C F h C Y F", [(0, 2, 2)]),
}


def create_core_df(spark, rows):
    return create_df(spark, rows, schema_of(CORE_COLUMNS))


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def traced_core(spark):
    feeds = make_session_feeds(**{name: pages for name, (pages, _) in CASES.items()})
    return core_events(create_raw_tables(spark, feeds))


@pytest.fixture(scope="module")
def traced(traced_core):
    join_keys = ["click_id", "event_timestamp"]
    flags_df = funnel.funnel_steps(traced_core).select(*join_keys, "fl_buy")
    return brute_force.group_by(
        collect_rows(funnel.purchases(traced_core).join(flags_df, join_keys)),
        "click_id",
    )


@pytest.mark.parametrize("name", CASES)
def test_purchases_match_hand_traced_session(traced, name):
    actual = [
        (row["event_timestamp"].minute, row["confirmation_time"].minute, row["fl_buy"])
        for row in traced[name]
    ]
    assert sorted(actual) == CASES[name][1]


def test_first_purchases_deduplicates_repeat_purchases(traced_core):
    first_purchases_df = funnel.first_purchases(
        funnel.purchases(traced_core.where("click_id = 'repeat_buy'"))
    )
    assert_rows_equal(
        first_purchases_df.select("page_url", "confirmation_time"),
        [("/product_a", at(minutes=3))],
    )


def test_confirmation_with_same_timestamp_as_view_is_ignored(spark):
    feeds = make_session_feeds(instant="a C Y F h")
    for row in feeds["browser"]:
        row["event_timestamp"] = at()
    assert funnel.purchases(core_events(create_raw_tables(spark, feeds))).isEmpty()


@pytest.mark.parametrize("build", [core_events, compact_core])
def test_purchases_match_brute_force_reference(spark, either_path, build):
    feeds = make_messy_feeds(seed=4, sessions=300)
    expected = brute_force.purchases(brute_force.core(feeds))
    assert len(expected) > 100
    assert_rows_equal(
        funnel.purchases(build(create_raw_tables(spark, feeds))), expected
    )


def test_single_pass_matches_hourly_refreshes(spark, either_path):
    core_rows = brute_force.core(
        make_messy_feeds(5, sessions=150, robot_moves=600, hours=24), as_loaded=True
    )
    expected = brute_force.hourly_purchases(core_rows)
    assert expected - brute_force.purchases(
        core_rows
    ), "some purchase should have been undone"
    assert_rows_equal(
        compute_purchase_upserts(create_core_df(spark, core_rows)), expected
    )


@pytest.mark.parametrize(("first", "last"), [(53, 57), (70, 71)])
def test_incremental_refresh_needs_only_context_around_new_rows(spark, first, last):
    core_rows = brute_force.core(
        make_messy_feeds(6, robot_moves=600, hours=96), as_loaded=True
    )
    core_rows = [row for row in core_rows if row[BATCH_HOUR] <= at(last)]
    existing_rows = [row for row in core_rows if row[BATCH_HOUR] < at(first)]
    is_new = F.col(BATCH_HOUR) >= utc_literal(at(first))

    context_df = select_refresh_context(create_core_df(spark, core_rows), is_new)
    assert context_df.where("click_id = 'robot'").count() < sum(
        r["click_id"] == "robot" for r in core_rows
    )
    upserts = {
        tuple(row.values())
        for row in collect_rows(compute_purchase_upserts(context_df, is_new))
    }
    mart = brute_force.upsert(brute_force.hourly_purchases(existing_rows), upserts)
    assert mart == brute_force.hourly_purchases(core_rows)


@pytest.fixture(scope="module")
def sparse_core():
    """Return core rows for browse-heavy sessions with 1-2 pages per hour, many out of order."""
    rng = random.Random(0)
    page_sequences = [
        "h",
        "a",
        "b",
        "/",
        "xcart",
        "h h a",
        "C",
        "a C",
        "a C Y F",
        "Y",
        "F",
    ]
    feeds = make_session_feeds(
        **{f"s{n}": " ".join(rng.choices(page_sequences, k=20)) for n in range(150)}
    )
    for row in feeds["browser"]:
        row["event_timestamp"] = at(minutes=40 * row["event_timestamp"].minute)
        event_hour = (row["event_timestamp"] - at()) // (at(1) - at())
        row[BATCH_HOUR] = at(event_hour if rng.random() < 0.7 else rng.randrange(26))
    return brute_force.core(feeds)


def test_skipping_browsing_events_preserves_refresh_results(spark, sparse_core):
    expected = brute_force.hourly_purchases(sparse_core)
    assert_rows_equal(
        compute_purchase_upserts(create_core_df(spark, sparse_core)), expected
    )

    is_new = F.col(BATCH_HOUR) >= utc_literal(at(20))
    context_df = select_refresh_context(create_core_df(spark, sparse_core), is_new)
    upserts = {
        tuple(row.values())
        for row in collect_rows(compute_purchase_upserts(context_df, is_new))
    }
    existing_rows = [row for row in sparse_core if row[BATCH_HOUR] < at(20)]
    assert (
        brute_force.upsert(brute_force.hourly_purchases(existing_rows), upserts)
        == expected
    )


def test_repaired_mart_matches_recomputation(spark, warehouse):
    def make_purchase(click_id, page, day=0):
        return {"click_id": click_id, "page_url": page, "event_timestamp": at(24 * day)}

    schema = schema_of(PURCHASE_COLUMNS)
    existing_rows = [
        make_purchase("same", "a"),
        make_purchase("undone", "a", day=1),
        make_purchase("changed", "a"),
    ]
    expected = [
        make_purchase("same", "a"),
        make_purchase("new", "a"),
        *(make_purchase("changed", p) for p in "ab"),
    ]
    expected = create_df(spark, expected, schema)
    warehouse.purchases.overwrite(create_df(spark, existing_rows, schema))

    report_df = repair_purchases(warehouse.purchases, expected).drop("event_timestamp")
    assert_rows_equal(
        report_df,
        [
            ("undone", "delete", 1, 0),
            ("new", "insert", 0, 1),
            ("changed", "update", 1, 2),
        ],
    )
    assert_rows_equal(warehouse.purchases.read(), expected)
    assert repair_purchases(warehouse.purchases, expected).isEmpty()


def test_purchases_scans_and_shuffles_stored_core_once(warehouse, traced_core, capsys):
    warehouse.core.overwrite(traced_core)
    plan = get_physical_plan(funnel.purchases(warehouse.core.read()), capsys)
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )
    assert "Python" not in plan


def test_hot_sessions_add_no_shuffle_for_regular_sessions(spark, data_dir, capsys):
    raw = read_raw(spark, data_dir)

    def count_shuffles(hot_sessions):
        hot_ids = HotIds(
            HotKeys("event_id"),
            HotKeys("event_id"),
            HotKeys("click_id", hot_sessions, 8),
        )
        sequences = funnel.sequence_core_by_session(
            compact_core(raw, hot_ids), ["page_url"], hot_ids.sessions
        )
        return len(
            re.findall(r"\bExchange", get_physical_plan(sequences.whole, capsys))
        )

    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffles(("one", "another"))
            == count_shuffles(("one",))
            == count_shuffles(())
        )
