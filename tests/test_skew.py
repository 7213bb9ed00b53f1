"""Tests for hot-key detection and skewed joins."""

from pyspark.sql import functions as F

from shoptrail.operators.copies import collapse_duplicates, expand_duplicates
from shoptrail.operators.skew import (
    HotKeys,
    Lookup,
    find_hot_keys,
    salted_left_join,
    semi_join,
)
from shoptrail.session import scoped_settings
from shoptrail.storage.scratch import materialize
from tests.support import FORCE_SHUFFLE_SETTINGS, assert_rows_equal, create_df


def test_sampling_detects_only_hot_keys(spark):
    df = spark.range(1_500_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'robot' WHEN 1 THEN string(id % 1000) END AS key"
    )
    assert set(find_hot_keys(df, "key").values) == {"robot", None}
    assert not find_hot_keys(df.where("key != 'robot'"), "key")


def test_hot_key_is_detected_in_highly_compressible_duplicates(spark):
    df = materialize(spark.range(3_000_000).selectExpr("'robot' AS key"))
    assert find_hot_keys(df, "key").values == ("robot",)


def test_all_hot_keys_are_detected_and_sliced_by_row_count(spark, tiny_hot_keys):
    hot_keys = find_hot_keys(spark.range(36_000).selectExpr("id % 1500 AS key"), "key")
    assert (len(hot_keys.values), hot_keys.slices) == (1500, 3000)


def test_split_preserves_rows_with_null_keys(spark):
    df = create_df(spark, [("a",), ("b",), (None,)], "key string")
    regular_df, hot_df = HotKeys("key", ("a",)).split(df)
    assert_rows_equal(regular_df, [("b",), (None,)])
    assert_rows_equal(hot_df, [("a",)])


def test_salted_join_matches_unsalted_join_and_balances_partitions(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 2 = 0, 0, id % 300) AS key")
    lookup_df = create_df(
        spark, [(0, "x"), (0, "y"), (1, "z"), (999, "unused")], "key long, tag string"
    )
    with scoped_settings(spark, FORCE_SHUFFLE_SETTINGS):
        joined_df = salted_left_join(
            df, [Lookup(lookup_df)], HotKeys("key", (0,), 32), ["id"]
        )
        actual = joined_df.withColumn("task", F.spark_partition_id()).toArrow()
    expected = df.join(lookup_df, "key", "left").select("id", "key", "tag")
    assert_rows_equal(actual.drop("task"), expected)
    assert actual["task"].to_pandas().value_counts().max() < actual.num_rows / 4


def test_collapse_and_expand_duplicates_round_trip(spark):
    rows = [("hot", 1)] * 23 + [("hot", 2)] * 5 + [("cold", 1)] * 2 + [(None, None)]
    collapsed_df = collapse_duplicates(
        create_df(spark, rows, "key string, value int"), HotKeys("key", ("hot",))
    )
    assert collapsed_df.count() == 5
    assert_rows_equal(expand_duplicates(collapsed_df, ["key"], block_rows=5), rows)


def test_semi_join_keeps_only_matching_hot_keys(spark):
    df = create_df(spark, [(key,) for key in "aaabbbcd"], "key string")
    keys_df = create_df(spark, [("a",), ("a",), ("c",), (None,)], "key string")
    hot_keys = HotKeys("key", ("a", "b"))
    assert_rows_equal(semi_join(df, keys_df, hot_keys), [(key,) for key in "aaac"])
    assert_rows_equal(
        semi_join(df, keys_df, hot_keys, anti=True), [(key,) for key in "bbbd"]
    )
