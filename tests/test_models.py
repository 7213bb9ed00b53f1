"""Tests for model quality, with predictions evaluated on held-out data."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from shoptrail.analytics.clean import clean_events
from shoptrail.models import forecast, propensity, recommendations, robots, segments
from shoptrail.plans import models
from tests.support import (
    START,
    assert_rows_equal,
    at,
    run_sql_definition,
    create_df,
    create_raw_tables,
    read_rows,
    collect_rows,
    make_session_feeds,
)

EVENT_SCHEMA = (
    "click_id string, event_id string, event_timestamp timestamp_ntz, page_url_path string, "
    "stage string, ip_address string, user_custom_id string, utm_source string"
)


@pytest.fixture(scope="module")
def trail(large_data_dir):
    return run_sql_definition(large_data_dir, "clean_trail").to_pandas()


def as_pandas(df):
    return df.toArrow().to_pandas()


def test_propensity_meets_auc_and_calibration_thresholds_on_holdout(
    spark, large_data_dir, trail
):
    scored = as_pandas(models.conversion_propensity(spark, large_data_dir)).set_index(
        "click_id"
    )

    first_events = trail[(trail.rnk <= 3) & (trail.stage != "confirmation")].groupby(
        "click_id"
    )
    is_eligible = (first_events.size() == 3) & (
        first_events.event_timestamp.min() >= models.TRAINING_CUTOFF
    )
    assert sorted(scored.index) == sorted(is_eligible.index[is_eligible])
    converted_ids = set(trail.click_id[trail.page_url_path == "/confirmation"])
    assert (scored.converted == scored.index.isin(converted_ids)).all()

    num_positives = scored.converted.sum()
    num_negatives = (~scored.converted).sum()
    auc = (
        scored.score.rank()[scored.converted].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert auc >= 0.72
    assert abs(scored.score.mean() - scored.converted.mean()) <= 0.05
    assert scored.score.between(0, 1).all()


def test_propensity_uses_only_first_three_events(spark):
    feeds = make_session_feeds(
        old="h a C", buys="h a C Y F", leaves="h a C h", short="h a", quick="h F a"
    )
    for row in feeds["browser"][:3]:
        row["event_timestamp"] -= timedelta(days=1)
    result = propensity.conversion_propensity(
        clean_events(create_raw_tables(spark, feeds)), START
    )
    scores = {row["click_id"]: row["score"] for row in collect_rows(result)}
    assert scores.keys() == {"buys", "leaves"}
    assert scores["buys"] == scores["leaves"] < 0.5


def test_segments_have_low_within_cluster_variance(spark, large_data_dir, trail):
    result = as_pandas(models.session_segments(spark, large_data_dir))
    result = result.set_index("click_id").sort_index()
    timestamps = trail.groupby("click_id").event_timestamp
    stage_counts = pd.crosstab(trail.click_id, trail.stage)[
        ["product", "cart", "confirmation"]
    ]
    duration = (timestamps.max() - timestamps.min()).dt.total_seconds()
    features = np.column_stack([timestamps.size(), stage_counts, duration])
    np.testing.assert_allclose(result.drop(columns="segment"), features)

    log_features = np.log1p(features)
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = result.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == segment].mean(0) for segment in range(5)])
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_centroid == labels).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_sessions_with_identical_features_share_a_segment(spark):
    events = clean_events(
        create_raw_tables(spark, make_session_feeds(one="h a", two="h b", three="a h"))
    )
    assert (
        len({row["segment"] for row in collect_rows(segments.segment_sessions(events))})
        == 1
    )


def test_recommendations_outperform_popularity_baseline(spark, large_data_dir, trail):
    result = as_pandas(
        models.product_recommendations(spark, large_data_dir)
    ).sort_values("rnk")
    views = trail[(trail.stage == "product") & (trail.user_custom_id != "")]
    is_train = views.event_timestamp < models.TRAINING_CUTOFF
    seen, held_out = (
        split.groupby("user_custom_id").page_url_path.agg(set).to_dict()
        for split in (views[is_train], views[~is_train])
    )
    viewer_counts = views[is_train].groupby("page_url_path").user_custom_id.nunique()
    popular = list(viewer_counts.sort_values(ascending=False, kind="stable").index)

    assert set(result.user_custom_id) == seen.keys()
    hits = baseline_hits = 0
    for user, rows in result.groupby("user_custom_id"):
        recommended = set(rows.page_url_path)
        relevant = held_out.get(user, set()) - seen[user]
        assert (
            list(rows.rnk) == list(range(1, 11)) and rows.score.is_monotonic_decreasing
        )
        assert len(recommended - seen[user]) == 10
        hits += bool(relevant & recommended)
        baseline_hits += bool(
            relevant & set([p for p in popular if p not in seen[user]][:10])
        )
    assert hits >= 1.4 * baseline_hits > 0


def test_recommendations_return_all_candidates_and_ignore_views_after_cutoff(spark):
    views = [
        ("ann", "a", 0),
        ("bob", "a", 0),
        ("bob", "b", 1),
        ("ann", "c", 9),
        ("", "d", 0),
    ]
    rows = [
        {
            "user_custom_id": u,
            "page_url_path": p,
            "event_timestamp": at(h),
            "stage": "product",
        }
        for u, p, h in views
    ]
    result = recommendations.recommend_products(
        create_df(spark, rows, EVENT_SCHEMA), at(5)
    )
    assert_rows_equal(result.drop("score"), [("ann", 1, "b")])


def test_forecast_outperforms_mean_baseline(spark, large_data_dir, trail):
    result = as_pandas(models.traffic_forecast(spark, large_data_dir))
    age_days = (
        pd.Timestamp(models.FORECAST_DAY) - trail.event_timestamp.dt.normalize()
    ).dt.days
    assert len(result) == 24 * trail.utm_source[age_days > 0].nunique()
    actual = trail.groupby(["utm_source", trail.event_timestamp.dt.floor("h")]).size()
    assert list(result.actual) == [
        actual.get(key, 0) for key in zip(result.utm_source, result.hr)
    ]

    last_week_counts = trail.utm_source[age_days.between(1, 7)].value_counts()
    result["flat"] = result.utm_source.map(last_week_counts).fillna(0) / 168

    def compute_relative_mae(pdf):
        return (pdf.forecast - pdf.actual).abs().sum() / (
            pdf.flat - pdf.actual
        ).abs().sum()

    assert compute_relative_mae(result) <= 1
    assert compute_relative_mae(result.groupby("hr").sum(numeric_only=True)) <= 0.75


def test_forecast_uses_only_events_before_forecast_day(spark):
    def predict(events):
        rows = [
            {"utm_source": source, "event_timestamp": at(hour)}
            for source, hour in events
        ]
        result = forecast.traffic_forecast(
            create_df(spark, rows, EVENT_SCHEMA), START.date()
        )
        return collect_rows(result.drop("actual"))

    history = [("ads", -22), ("ads", -46), ("", -1000)]
    assert len(predict(history)) == 48
    assert_rows_equal(
        predict([*history, ("ads", 2), ("new", 3), ("ads", 30)]), predict(history)
    )


def test_robot_sessions_score_higher_than_human_sessions(spark):
    rng = random.Random(0)

    def make_session(click_id, num_events, sample_dwell):
        offsets = np.cumsum([sample_dwell() for _ in range(num_events)]).tolist()
        return [
            (
                click_id,
                f"{click_id}{n}",
                at(seconds=s),
                f"/product_{n % 7}",
                "product",
                "192.0.2.1",
            )
            for n, s in enumerate(offsets)
        ]

    def sample_human_dwell():
        return rng.lognormvariate(3.5, 1)

    rows = [
        *make_session("bounce", 1, sample_human_dwell),
        *make_session("double_click", 2, lambda: 0.1),
        *make_session("long_read", 60, sample_human_dwell),
        *make_session("scraper", 60, lambda: rng.random()),
        *make_session("metronome", 60, lambda: 60),
        *make_session("day_and_night", 2000, sample_human_dwell),
    ]
    scores = robots.score_robot_sessions(create_df(spark, rows, EVENT_SCHEMA))
    assert all(0 <= row["score"] <= 1 for row in collect_rows(scores))
    human_sessions = robots.exclude_robot_purchases(scores.select("click_id"), scores)
    assert_rows_equal(human_sessions, [("bounce",), ("double_click",), ("long_read",)])


def test_largest_session_is_flagged_as_robot_and_excluded_from_kpis(
    spark, large_data_dir, trail
):
    scores = as_pandas(models.robot_session_scores(spark, large_data_dir)).set_index(
        "click_id"
    )
    assert sorted(scores.index) == sorted(set(trail.click_id))
    assert scores.score.idxmax() == trail.click_id.value_counts().idxmax()
    assert 0 < scores.is_robot.mean() < 0.01
    labels = read_rows(large_data_dir, "robot_labels")
    human_scores = scores[
        scores.index.isin(row["click_id"] for row in labels if row["robot"] is False)
    ]
    assert len(human_scores) > 1000 and human_scores.is_robot.mean() < 0.002

    purchases = run_sql_definition(large_data_dir, "purchases_mart").to_pandas()
    human_purchases = purchases[~purchases.click_id.isin(scores.index[scores.is_robot])]
    totals = models.kpi_without_robots(spark, large_data_dir).select(
        "items", "sessions"
    )
    assert_rows_equal(
        totals, [(len(human_purchases), human_purchases.click_id.nunique())]
    )
