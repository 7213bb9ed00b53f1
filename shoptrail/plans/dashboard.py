"""Queries for the dashboard's KPIs and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import dashboard
from shoptrail.plans.inputs import ShopInputs
from shoptrail.sources.tables import read_filters


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs and all purchase chart metrics for each saved filter."""
    return dashboard.refresh_all(
        ShopInputs(spark, data_dir).purchases(), read_filters(spark, data_dir)
    )


def filtered_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases that match each saved filter."""
    purchases = ShopInputs(spark, data_dir).purchases()
    return dashboard.apply_saved_filters(purchases, read_filters(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total items, orders, buyers and sessions with a purchase."""
    return dashboard.kpi_summary(ShopInputs(spark, data_dir).purchases())


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per calendar hour."""
    return dashboard.sales_by_hour(ShopInputs(spark, data_dir).purchases())


def items_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchased items per calendar hour."""
    return dashboard.items_by_hour(ShopInputs(spark, data_dir).purchases())


def top_purchase_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages by purchase count."""
    return dashboard.top_purchase_pages(ShopInputs(spark, data_dir).purchases())


def purchases_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items and orders per acquisition source."""
    return dashboard.purchases_by(ShopInputs(spark, data_dir).purchases(), "utm_source")


def purchases_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items and orders per advertising campaign."""
    return dashboard.purchases_by(
        ShopInputs(spark, data_dir).purchases(), "utm_campaign"
    )


def purchases_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items and orders per ad."""
    return dashboard.purchases_by(
        ShopInputs(spark, data_dir).purchases(), "utm_content"
    )


def purchases_by_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items and orders per traffic medium."""
    return dashboard.purchases_by(ShopInputs(spark, data_dir).purchases(), "utm_medium")


def buyers_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers per acquisition source."""
    return dashboard.buyers_by(ShopInputs(spark, data_dir).purchases(), "utm_source")


def buyers_by_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each browser's share of buyers for a pie chart."""
    return dashboard.buyer_shares(
        ShopInputs(spark, data_dir).purchases(), "browser_name"
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales cube over day, browser, device and source, including all subtotals."""
    return dashboard.sales_cube(ShopInputs(spark, data_dir).purchases())
