"""Tests that approximate aggregations stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shoptrail.analytics import estimates
from shoptrail.plans import behaviour, monitoring, sales
from tests.brute_force import group_by
from tests.support import (
    assert_rows_equal,
    at,
    run_sql_definition,
    create_df,
    read_rows,
    collect_rows,
)


@pytest.fixture(params=["large_data_dir", "messy_data_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_session_counts_are_within_five_percent(spark, tables):
    exact = defaultdict(set)
    for row in read_rows(tables, "raw_browser_events"):
        if (ts := row["event_timestamp"]) and row["click_id"]:
            for period in [
                ("hour", f"{ts:%Y-%m-%d %H:00}"),
                ("day", f"{ts:%F}"),
                ("all", ""),
            ]:
                exact[period].add(row["click_id"])
    result = collect_rows(behaviour.approx_session_rollup(spark, tables))
    assert sorted((row["grain"], row["label"]) for row in result) == sorted(exact)
    for row in result:
        count = len(exact[row["grain"], row["label"]])
        assert abs(row["sessions"] - count) <= max(2, 0.05 * count)


def test_sketches_merge_for_any_range_of_hours(spark):
    rows = [
        ("a", at(1)),
        ("a", at(2)),
        ("b", at(2)),
        ("c", at(3)),
        ("", at(1)),
        ("d", None),
    ]
    browser_df = create_df(
        spark, rows, "click_id string, event_timestamp timestamp_ntz"
    )
    sketches = estimates.hourly_session_sketches(browser_df)
    assert_rows_equal(estimates.sessions_between(sketches, at(1), at(3)), [(2,)])
    assert_rows_equal(estimates.sessions_between(sketches, at(7), at(9)), [(0,)])


def test_dwell_quantile_rank_error_is_within_half_a_percent(spark, tables):
    dwell_rows = collect_rows(
        run_sql_definition(tables, "clean_trail").select(["stage", "dwell"]).drop_null()
    )
    by_stage = group_by(dwell_rows, "stage")
    exact = {
        stage: sorted(row["dwell"] for row in rows) for stage, rows in by_stage.items()
    }
    result = collect_rows(behaviour.approx_dwell_quantiles(spark, tables))
    assert len(result) == 3 * len(exact)
    for row in result:
        dwell_times = exact[row["stage"]]
        min_rank = max(1, math.floor(len(dwell_times) * (row["pct"] - 0.5) / 100))
        max_rank = math.ceil(len(dwell_times) * (row["pct"] + 0.5) / 100)
        assert row["dwells"] == len(dwell_times)
        assert (
            dwell_times[min_rank - 1]
            <= row["dwell_seconds"]
            <= dwell_times[max_rank - 1]
        )


def test_heavy_hitters_include_all_frequent_ips_and_exclude_rare_ones(spark, tables):
    addresses = (row["ip_address"] for row in read_rows(tables, "raw_geo_events"))
    exact = Counter(
        address for address in addresses if address not in (None, "", "0.0.0.0")
    )
    estimated = dict(monitoring.approx_heavy_addresses(spark, tables).collect())
    total = exact.total()
    assert estimated.keys() >= {
        address for address, count in exact.items() if count > 0.002 * total
    }
    assert estimated
    for address, count in estimated.items():
        assert exact[address] >= 0.001 * total
        assert abs(count - exact[address]) <= 0.001 * total


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    geo_df = spark.range(500_000).selectExpr(
        "CASE WHEN id % 480 = 0 THEN 'heavy' WHEN id % 1100 = 1 THEN 'light' ELSE string(id) END "
        "AS ip_address"
    )
    assert_rows_equal(
        estimates.frequent_ip_addresses(geo_df).select("ip_address"), [("heavy",)]
    )


def test_audience_overlap_error_is_within_five_percent_of_union_size(spark, tables):
    events = run_sql_definition(tables, "clean_events").select(
        ["utm_source", "user_custom_id"]
    )
    audiences = defaultdict(set)
    for row in collect_rows(events):
        if row["utm_source"] and row["user_custom_id"]:
            audiences[row["utm_source"]].add(row["user_custom_id"])
    result = sales.approx_audience_overlap(spark, tables).collect()
    assert sorted(row[:2] for row in result) == list(combinations(sorted(audiences), 2))
    for a, b, approx_union, approx_overlap in result:
        exact_union = len(audiences[a] | audiences[b])
        assert abs(approx_union - exact_union) <= max(2, 0.05 * exact_union)
        assert abs(approx_overlap - len(audiences[a] & audiences[b])) <= max(
            2, 0.05 * exact_union
        )
        assert 0 <= approx_overlap <= approx_union
