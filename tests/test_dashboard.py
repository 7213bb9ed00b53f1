"""Tests for dashboard filters and behaviour on empty input."""

import pytest

from shoptrail.analytics import dashboard
from shoptrail.schemas import FILTER_SCHEMA, PURCHASE_COLUMNS, schema_of
from tests.brute_force import fill_defaults
from tests.support import assert_rows_equal, at, create_df


@pytest.fixture
def purchases(spark):
    columns = [
        "click_id",
        "confirmation_time",
        "browser_name",
        "device_type",
        "utm_source",
    ]
    rows = [
        ("s1", at(1), "X", "Mobile", "ads"),
        ("s2", at(2), "Y", "", ""),
        ("s3", at(26), "x"),
    ]
    full_rows = [
        fill_defaults(dict(zip(columns, row)), PURCHASE_COLUMNS) for row in rows
    ]
    return create_df(spark, full_rows, schema_of(PURCHASE_COLUMNS))


# Filter values (start, end, browsers, devices, sources) and the expected session IDs.
FILTER_CASES = [
    ((None, None, None, None, None), "s1 s2 s3"),
    ((None, None, [], [], []), "s1 s2 s3"),
    ((at(1), at(2), None, None, None), "s1"),
    ((at(2), at(2), None, None, None), ""),
    ((None, None, ["X", "X", "Y"], None, ["ads", "ads"]), "s1"),
    ((None, None, None, [""], ["", None]), "s2 s3"),
    ((None, None, None, None, [None]), ""),
    ((None, None, [None], None, None), ""),
]


@pytest.fixture
def filters(spark):
    rows = [
        (filter_id, *setting) for filter_id, (setting, _) in enumerate(FILTER_CASES)
    ]
    return create_df(spark, rows, FILTER_SCHEMA)


@pytest.mark.parametrize(("setting", "passing"), FILTER_CASES)
def test_dashboard_filters_select_matching_sessions(purchases, setting, passing):
    result = dashboard.apply_dashboard_filters(purchases, *setting).select("click_id")
    assert_rows_equal(result, [(click_id,) for click_id in passing.split()])


def test_saved_filters_match_dashboard_filters(purchases, filters):
    result = dashboard.apply_saved_filters(purchases, filters).select(
        "filter_id", "click_id"
    )
    expected = [
        (i, click_id)
        for i, (_, ids) in enumerate(FILTER_CASES)
        for click_id in ids.split()
    ]
    assert_rows_equal(result, expected)


def test_refresh_returns_one_kpi_row_per_filter(purchases, filters):
    kpis = dashboard.refresh_all(purchases, filters).where("chart = 'kpi'")
    expected = [(i, len(ids.split()), 0) for i, (_, ids) in enumerate(FILTER_CASES)]
    assert_rows_equal(kpis.select("filter_id", "items", "buyers"), expected)


def test_sales_by_hour_of_day_aggregates_across_days(purchases):
    assert_rows_equal(
        dashboard.sales_by_hour(purchases, hour_of_day=True), [(1, 1), (2, 2)]
    )


def test_shares_are_null_without_known_buyers(purchases):
    shares = dashboard.buyer_shares(purchases, "browser_name")
    assert_rows_equal(shares, [(name, 0, None) for name in "XYx"])


def test_no_purchases_give_zero_totals_and_an_empty_cube(purchases):
    empty_df = purchases.where("click_id = 'none'")
    assert_rows_equal(dashboard.kpi_summary(empty_df), [(0, 0, 0, 0)])
    assert dashboard.sales_cube(empty_df).isEmpty()
