"""Tests that window operations return the same results with and without hot-key slicing."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.operators.ranking import exact_percentiles, with_count_below
from shoptrail.operators.sequences import Sequences
from shoptrail.operators.skew import HotKeys
from tests.brute_force import group_by
from tests.support import assert_rows_equal, at, create_df, collect_rows

SCHEMA = "key string, time timestamp_ntz, id int, value int, marked boolean"


def random_rows(mark_share):
    rng = random.Random(0)
    return [
        {
            "key": rng.choice(["big", "big", "big", None, "small", "other"]),
            "time": at(minutes=rng.randrange(12)),
            "id": row_id,
            "value": rng.choice([None, *range(5)]),
            "marked": rng.random() < mark_share,
        }
        for row_id in range(150)
    ]


def ordered_groups(rows):
    return group_by(
        sorted(rows, key=lambda row: (row["time"], row["id"])), "key"
    ).values()


@pytest.fixture(params=[0, 3, 40], ids=["whole", "few slices", "tiny slices"])
def hot(request):
    return (
        HotKeys("key", ("big", None), request.param)
        if request.param
        else HotKeys("key")
    )


def create_sequences(spark, rows, hot_keys):
    return Sequences.of(
        create_df(spark, rows, SCHEMA), ["key"], ["time", "id"], hot_keys
    )


def test_lead_and_lag_skip_filtered_rows_and_preserve_nulls(spark, hot):
    rows = random_rows(0.4)
    result = (
        create_sequences(spark, rows, hot)
        .where(F.col("marked"))
        .following("after", "value", 3)
        .settle()
        .preceding("before", "value", 2)
        .lead("second", "id", offset=2, default=-1)
    )

    expected = []
    for group in ordered_groups([row for row in rows if row["marked"]]):
        values = [None, None, *(row["value"] for row in group), None, None, None]
        ids = [*(row["id"] for row in group), -1, -1]
        for i, row in enumerate(group):
            expected.append(
                (row["id"], values[i + 3 : i + 6], values[i : i + 2][::-1], ids[i + 2])
            )
    assert_rows_equal(result.rows().select("id", "after", "before", "second"), expected)


def test_running_min_and_max_ignore_nulls_in_either_direction(spark, hot):
    rows = random_rows(0.1)
    marked_id = F.when(F.col("marked"), F.col("id"))
    result = create_sequences(spark, rows, hot).running("high", F.max, marked_id)
    result = result.running("low", F.min, marked_id, backwards=True)

    def aggregate_marked_ids(agg_func, window_rows):
        return agg_func(
            (row["id"] for row in window_rows if row["marked"]), default=None
        )

    expected = [
        (
            row["id"],
            aggregate_marked_ids(max, group[: i + 1]),
            aggregate_marked_ids(min, group[i:]),
        )
        for group in ordered_groups(rows)
        for i, row in enumerate(group)
    ]
    assert_rows_equal(result.rows().select("id", "high", "low"), expected)


def test_row_numbers_running_sums_and_group_aggregates(spark, hot):
    rows = random_rows(0)
    result = create_sequences(spark, rows, hot).position("n").running_sum("sum", "id")
    result = result.total("top", F.max, "id")

    expected = []
    for group in ordered_groups(rows):
        ids = [row["id"] for row in group]
        expected += [
            (row_id, n, sum(ids[:n]), max(ids)) for n, row_id in enumerate(ids, 1)
        ]
    assert_rows_equal(result.rows().select("id", "n", "sum", "top"), expected)


@pytest.mark.parametrize("mark_share", [0.05, 0.5])
def test_next_time_is_strictly_later_across_slice_boundaries(spark, hot, mark_share):
    rows = random_rows(mark_share)
    result = create_sequences(spark, rows, hot).next_time(
        "next", "time", F.col("marked")
    )

    expected = []
    for group in ordered_groups(rows):
        marked_times = [row["time"] for row in group if row["marked"]]
        for row in group:
            expected.append(
                (
                    row["id"],
                    min((t for t in marked_times if t > row["time"]), default=None),
                )
            )
    assert_rows_equal(result.rows().select("id", "next"), expected)


def test_concat_preserves_order(spark, hot):
    rows = random_rows(0)
    result = create_sequences(spark, rows, hot).concat("text", F.expr("id || ','"))
    expected = [
        (group[0]["key"], "".join(f"{row['id']}," for row in group))
        for group in ordered_groups(rows)
    ]
    assert_rows_equal(result, expected)


def test_exact_duplicates_are_spread_across_partitions(spark, tiny_hot_keys):
    duplicates_df = spark.range(0, 800, numPartitions=8).selectExpr(
        "'same' AS key", "1 AS value"
    )
    numbered_df = Sequences.of(duplicates_df, ["key"], ["value"]).position("n").rows()
    rows = collect_rows(numbered_df.select("n", F.spark_partition_id().alias("task")))
    assert sorted(row["n"] for row in rows) == list(range(1, 801))
    assert max(map(len, group_by(rows, "task").values())) <= 200


def test_exact_percentiles_interpolate(spark, either_path):
    rng = random.Random(0)
    values_by_key = {
        "many": [float(rng.randrange(30)) for _ in range(98)],
        "one": [4.0],
    }
    rows = [(key, value) for key, group in values_by_key.items() for value in group]
    quantiles = {"low": 0.0, "median": 0.5, "p90": 0.9, "top": 1.0}
    result = exact_percentiles(
        create_df(spark, rows, "key string, x double"), "key", "x", quantiles
    )
    expected = [
        (key, *np.quantile(group, list(quantiles.values())).tolist())
        for key, group in values_by_key.items()
    ]
    assert_rows_equal(result, expected)


def test_count_below_assigns_same_rank_to_ties(spark, either_path):
    values = [i // 3 for i in range(60)]
    result = with_count_below(
        create_df(spark, [(x,) for x in values], "x int"), {"x": "below"}
    )
    assert_rows_equal(result, [(x, 3 * x) for x in values])
