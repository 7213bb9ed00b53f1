"""Tests for timestamp, page and time zone column expressions."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from shoptrail.functions import pages, time
from shoptrail.functions.zones import local_hour
from tests.support import assert_rows_equal, at, create_df


def test_timestamps_in_session_time_zone_dst_gap_are_not_shifted(spark):
    df = create_df(spark, [(at(2, 30, 0.000001),)], "t timestamp_ntz")
    result = df.select(
        time.start_of_hour("t"),
        time.hour_label("t"),
        time.seconds_between(time.utc_literal(at(1)), "t"),
        time.hours_between(time.utc_literal(at(-24)), "t"),
        time.hour_range(time.utc_literal(at(1)), time.utc_literal(at(3))),
    )
    expected = (
        at(2),
        "2025-03-30 02:00",
        Decimal("5400.000001"),
        26,
        [at(1), at(2), at(3)],
    )
    assert_rows_equal(result, [expected])


def test_pre_epoch_timestamps_are_floored(spark):
    df = create_df(
        spark, [(datetime(1969, 12, 31, 23, 59, 59, 999999),)], "t timestamp_ntz"
    )
    result = df.select(
        time.start_of_hour("t"), time.epoch_micros("t"), time.period_number("t", 30)
    )
    assert_rows_equal(result, [(datetime(1969, 12, 31, 23), -1, -1)])


def test_page_types_and_stages(spark):
    expected = [
        ("/product_a", "product", "product"),
        ("/PRODUCTS", "product", "product"),
        ("/Productж", "product", "product"),
        ("/product", "product", "other"),
        ("/Cart", "cart", "cart"),
        ("/cart ", "cart ", "other"),
        ("xcart", "cart", "other"),
        ("/HOME", "home", "home"),
        ("/GUIDE/Ärger", "guide/Ärger", "other"),
        ("/", "", "other"),
        ("", "", "other"),
    ]
    paths = create_df(spark, [row[:1] for row in expected], "page_url_path string")
    assert_rows_equal(paths.select("*", pages.page_type(), pages.stage()), expected)


def test_local_hour_accepts_only_time_zone_names(spark):
    expected = [
        (at(0, 59), "Europe/Paris", 1),
        (at(1), "Europe/Paris", 3),
        (at(2, 15), "Asia/Kathmandu", 8),
        (at(2), "UTC", 2),
        (at(2), "EST", 21),
        *(
            (at(2), zone, None)
            for zone in ["europe/paris", "+02:00", "PST", "Mars/Base", "", None]
        ),
    ]
    df = create_df(spark, [row[:2] for row in expected], "t timestamp_ntz, zone string")
    assert_rows_equal(
        df.select(F.col("*"), local_hour(spark, "t", "zone").alias("hour")), expected
    )
