"""Approximate aggregations using mergeable sketches, where exact results need a large shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import is_known_user
from shoptrail.functions.time import hour_label, start_of_hour, utc_literal
from shoptrail.operators.ranking import build_global_sequence
from shoptrail.schemas import UNKNOWN_ADDRESS
from shoptrail.session import shuffle_tasks
from shoptrail.storage.scratch import materialize

# HyperLogLog with 2^14 buckets: at most 16 KB, and a standard error of 0.8%.
SKETCH_BITS = 14
# Quantiles have a relative rank error of at most 1 / 10,000.
QUANTILE_ACCURACY = 10_000


def hourly_session_sketches(browser: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of distinct sessions per hour of event time."""
    return (
        browser.where(F.isnotnull("event_timestamp") & (F.col("click_id") != ""))
        .groupBy(start_of_hour("event_timestamp").alias("hr"))
        .agg(F.hll_sketch_agg("click_id", SKETCH_BITS).alias("sketch"))
    )


def session_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sessions per hour, per day and overall by merging the hourly sketches."""
    labels = {
        "hour": hour_label("hr"),
        "day": F.to_date("hr").cast("string"),
        "all": F.lit(""),
    }
    periods = F.map_from_arrays(F.lit(list(labels)), F.array(*labels.values()))
    period_sketches = sketches.select(
        F.explode(periods).alias("grain", "label"), "sketch"
    )
    return period_sketches.groupBy("grain", "label").agg(_estimate_distinct_sessions())


def sessions_between(sketches: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Estimate distinct sessions for the hours in ``[start, end)``."""
    in_range = (F.col("hr") >= utc_literal(start)) & (F.col("hr") < utc_literal(end))
    return sketches.where(in_range).agg(_estimate_distinct_sessions())


def dwell_quantiles(
    dwell_times: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate dwell time percentiles per stage from ``navigation.page_dwell_times``."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        F.col("dwell").cast("double"), fractions, QUANTILE_ACCURACY
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        dwell_times.where(F.isnotnull("dwell"))
        .groupBy("stage")
        .agg(F.count("*").alias("dwells"), estimates.alias("estimates"))
        .select(
            "stage", "dwells", F.explode(percentile_map).alias("pct", "dwell_seconds")
        )
        .select("stage", "pct", "dwells", "dwell_seconds")
    )


def frequent_ip_addresses(geo: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy-hitter IP addresses in a single pass using a frequent-items sketch.

    The result includes every address with more than ``min_share`` of the geo rows, and none with
    less than half of it. The sketch's error is under a quarter of ``min_share``, so the threshold
    is set midway, at three quarters.
    """
    # At most 2 / min_share addresses can each account for half of min_share.
    top_k_expr = (
        f"approx_top_k(ip_address, {int(2 / min_share)}, {int(20 / min_share)}) AS top"
    )
    return (
        geo.where(~F.col("ip_address").isin("", UNKNOWN_ADDRESS))
        .selectExpr(top_k_expr, "count(*) AS total")
        .select(F.inline("top"), "total")
        .where(F.col("count") >= 0.75 * min_share * F.col("total"))
        .selectExpr("item AS ip_address", "count AS cnt")
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for every pair of sources.

    Users are first aggregated into one sketch per source, so each pair needs only one sketch merge.
    """
    audiences = materialize(
        events.where(is_known_user() & (F.col("utm_source") != ""))
        .groupBy(F.col("utm_source").alias("source"))
        .agg(F.hll_sketch_agg("user_custom_id", SKETCH_BITS).alias("sketch"))
    )
    numbered = build_global_sequence(audiences, ["source"]).position("number").rows()
    pairs = (
        numbered.where("number > 1")
        .selectExpr(
            "explode(sequence(1, number - 1)) AS number_a", "number AS number_b"
        )
        .repartition(shuffle_tasks(events.sparkSession), "number_a", "number_b")
    )
    for side in "ab":
        alias_exprs = [
            f"{name} AS {name}_{side}" for name in ("number", "source", "sketch")
        ]
        pairs = pairs.join(numbered.selectExpr(*alias_exprs), f"number_{side}")

    union_size = F.col("either_users")
    overlap_size = (
        F.hll_sketch_estimate("sketch_a")
        + F.hll_sketch_estimate("sketch_b")
        - union_size
    )
    return (
        pairs.withColumn(
            "either_users", F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b"))
        )
        .withColumn(
            "both_users", F.greatest(F.lit(0), F.least(overlap_size, union_size))
        )
        .select("source_a", "source_b", "either_users", "both_users")
    )


def _estimate_distinct_sessions() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sessions")
