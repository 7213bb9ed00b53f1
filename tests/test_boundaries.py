"""Boundary tests for reports, with hand-computed expected results. All users are synthetic."""

from datetime import timedelta
from fractions import Fraction

from shoptrail.analytics import attribution, monitoring, orders, products, users
from shoptrail.schemas import BATCH_HOUR, PURCHASE_COLUMNS, schema_of
from tests.support import assert_rows_equal, at, create_df, create_raw_tables

TICK = timedelta(microseconds=1)


def purchases(spark, rows):
    return create_df(spark, rows, schema_of(PURCHASE_COLUMNS))


def day(offset):
    return at(24 * offset).date()


def test_attribution_lookback_window_is_exactly_168_hours(spark):
    start_times = {
        "too early": at() - TICK,
        "first": at(),
        "last": at(168),
        "too late": at(168) + TICK,
    }
    sessions = create_df(
        spark,
        [("ann", source, source, start) for source, start in start_times.items()],
        "user_custom_id string, click_id string, utm_source string, started_at timestamp_ntz",
    )
    purchase_rows = [
        {"click_id": user, "user_custom_id": user, "confirmation_time": at(168)}
        for user in ("ann", "")
    ]
    assert_rows_equal(
        attribution.order_attribution(sessions, purchases(spark, purchase_rows)),
        [("first", 1, 0, 0.5), ("last", 0, 1, 0.5), ("", 1, 1, 1.0)],
    )


def test_time_to_purchase_interpolates_median_for_even_count(spark):
    purchase_rows = [
        {
            "device_type": "",
            "event_timestamp": at(),
            "confirmation_time": at(seconds=duration),
        }
        for duration in (10, 20, 50, 120)
    ]
    assert_rows_equal(
        orders.time_to_purchase(purchases(spark, purchase_rows)),
        [("", 4, 50.0, 35.0, 99.0, 120.0)],
    )


def test_user_is_weekly_active_on_seventh_day_but_not_eighth(spark):
    event_rows = [
        ("ann", at(24) - TICK),
        ("bob", at()),
        ("bob", at(24 * 6)),
        ("cy", at(24 * 7)),
    ]
    events = create_df(
        spark, event_rows, "user_custom_id string, event_timestamp timestamp_ntz"
    )
    assert_rows_equal(
        users.active_users(events),
        [(day(0), 2, 2, 2), (day(6), 1, 0, 2), (day(7), 1, 1, 2)],
    )
    assert_rows_equal(
        users.retention_cohorts(events),
        [(day(0), 0, 2, 2, 1.0), (day(0), 6, 1, 2, 0.5), (day(7), 0, 1, 1, 1.0)],
    )


def test_frequent_itemsets_require_minimum_support_count_and_share(spark):
    baskets = [*["ab"] * 3, "a", *["c"] * 2, "d", "e"]
    rows = [
        {"click_id": str(n), "page_url": page}
        for n, basket in enumerate(baskets)
        for page in basket
    ]
    # An order containing only an unknown page does not count as a basket.
    purchases_df = purchases(spark, [*rows, {"click_id": "unknown", "page_url": ""}])
    assert_rows_equal(
        products.frequent_baskets(purchases_df),
        [(["a"], 1, 4), (["b"], 1, 3), (["a", "b"], 2, 3)],
    )
    assert_rows_equal(
        products.frequent_baskets(purchases_df, min_share=Fraction(4, 8)),
        [(["a"], 1, 4)],
    )


def test_load_is_anomalous_only_outside_50_to_150_percent_of_median(spark):
    # The same hour had 2 and 6 rows on the previous two days, so the median baseline is 4.
    status_by_count = {1: "low", 2: "ok", 6: "ok", 7: "high", 0: "missing", 4: "ok"}
    browser = [
        {BATCH_HOUR: at(24 * day_offset + hour)}
        for hour, last_day_count in enumerate(status_by_count)
        for day_offset, row_count in enumerate((2, 6, last_day_count))
        for _ in range(row_count)
    ]
    result = monitoring.load_anomalies(create_raw_tables(spark, {"browser": browser}))
    last_day = result.where(
        f"table_name = 'raw_browser_events' AND date({BATCH_HOUR}) = '{day(2)}'"
    )
    assert_rows_equal(
        last_day.select("cnt", "status", "usual"),
        [(*row, 4.0) for row in status_by_count.items()],
    )


def test_duplicate_load_is_flagged_only_if_every_row_has_even_count(spark):
    keys_by_hour = [["a", "a", None, None, None, None], ["a", "a", None, ""]]
    geo = [
        {"click_id": key, BATCH_HOUR: at(hour)}
        for hour, keys in enumerate(keys_by_hour)
        for key in keys
    ]
    result = monitoring.duplicate_loads(create_raw_tables(spark, {"geo": geo})).drop(
        "table_name"
    )
    assert_rows_equal(result, [(at(0), 6, 2, 0, True), (at(1), 4, 3, 2, False)])


def test_join_coverage_counts_on_time_late_missing_and_fan_out_matches(spark):
    def make_row(key, hour, **extra_fields):
        return {"event_id": key, "click_id": key, BATCH_HOUR: at(hour), **extra_fields}

    lookup_rows = [
        make_row("prompt", 1),
        make_row("prompt", 2, geo_country=""),
        make_row("late", 2),
        make_row("", 1),
    ]
    browser = [make_row(key, 1) for key in ("prompt", "prompt", "late", "never", "")]
    raw = create_raw_tables(
        spark, {"browser": browser, "location": lookup_rows, "geo": lookup_rows}
    )
    assert_rows_equal(
        monitoring.join_coverage(raw).drop(BATCH_HOUR),
        [
            ("location", 5, 2, 1, 2, 2),
            ("geo", 5, 2, 1, 2, 0),
            ("device", 5, 0, 0, 5, 0),
        ],
    )
