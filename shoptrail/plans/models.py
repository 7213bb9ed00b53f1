"""Queries for model training and scoring."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import dashboard
from shoptrail.analytics.clean import get_session_ip_addresses
from shoptrail.models import forecast, propensity, recommendations, robots, segments
from shoptrail.plans.inputs import ShopInputs

TRAINING_CUTOFF = datetime(2025, 3, 31)
FORECAST_DAY = date(2025, 4, 2)


def conversion_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on sessions before the cutoff and predict conversion probability for later sessions."""
    inputs = ShopInputs(spark, data_dir)
    return propensity.conversion_propensity(
        inputs.events(*propensity.EVENT_INPUTS), cutoff, inputs.hot
    )


def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sessions into five behavioural segments."""
    return segments.segment_sessions(
        ShopInputs(spark, data_dir).events("page_url_path")
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten unseen products per known user, based on views before the cutoff."""
    events = ShopInputs(spark, data_dir).events(*recommendations.EVENT_INPUTS)
    return recommendations.recommend_products(events, cutoff)


def traffic_forecast(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Return forecast and actual hourly event counts per source for the given day."""
    return forecast.traffic_forecast(
        ShopInputs(spark, data_dir).events("utm_source"), day
    )


def robot_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's bot score from its event rate, length, page sequence and IP address."""
    return _compute_robot_scores(ShopInputs(spark, data_dir))


def kpi_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs, excluding purchases from bot sessions."""
    inputs = ShopInputs(spark, data_dir)
    human_purchases = robots.exclude_robot_purchases(
        inputs.purchases(), _compute_robot_scores(inputs), inputs.hot
    )
    return dashboard.kpi_summary(human_purchases)


def _compute_robot_scores(inputs: ShopInputs) -> DataFrame:
    events = inputs.events(*robots.EVENT_INPUTS)
    return robots.score_robot_sessions(
        events, inputs.hot, get_session_ip_addresses(inputs.raw)
    )
