"""Queries for orders, products and marketing attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import (
    attribution,
    estimates,
    marketing,
    orders,
    products,
    users,
)
from shoptrail.plans.inputs import ShopInputs


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group purchased items into numbered orders."""
    inputs = ShopInputs(spark, data_dir)
    return orders.order_baskets(inputs.purchases(), inputs.hot)


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from product view to order confirmation, by device type."""
    return orders.time_to_purchase(ShopInputs(spark, data_dir).purchases())


def unpaid_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchased items with no payment page view before their confirmation."""
    inputs = ShopInputs(spark, data_dir)
    return orders.unpaid_purchases(inputs.compact_core(), inputs.hot)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products in abandoned carts, with the user to remind."""
    inputs = ShopInputs(spark, data_dir)
    return products.abandoned_carts(
        inputs.compact_core(), inputs.raw.device, inputs.hot
    )


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions with a view, add-to-cart and purchase for each product."""
    inputs = ShopInputs(spark, data_dir)
    return products.product_conversion(inputs.compact_core(), inputs.hot)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with their association strength."""
    return products.product_pairs(ShopInputs(spark, data_dir).purchases())


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of products ordered together."""
    return products.frequent_baskets(ShopInputs(spark, data_dir).purchases())


def buyer_recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer by order recency and frequency."""
    return users.recency_frequency(ShopInputs(spark, data_dir).purchases())


def campaign_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic and conversion rate per campaign."""
    inputs = ShopInputs(spark, data_dir)
    return marketing.campaign_conversion(inputs.session_summary(), inputs.purchases())


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and sales by country and town."""
    inputs = ShopInputs(spark, data_dir)
    sessions = inputs.session_starts(*marketing.PLACE_COLUMNS)
    return marketing.sales_by_region(sessions, inputs.purchases())


def sales_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by hour of day in the buyer's local time zone."""
    inputs = ShopInputs(spark, data_dir)
    sessions = inputs.session_starts("geo_timezone")
    return marketing.sales_by_local_hour(sessions, inputs.purchases(), inputs.hot)


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders to sources using first-touch, last-touch and linear models."""
    inputs = ShopInputs(spark, data_dir)
    sessions = inputs.session_starts("user_custom_id", "utm_source")
    return attribution.order_attribution(sessions, inputs.purchases())


def source_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions by removal effect: how many would be lost without each source."""
    return attribution.source_removal_effect(
        ShopInputs(spark, data_dir).session_summary()
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of sources."""
    return estimates.audience_overlap(
        ShopInputs(spark, data_dir).events("utm_source", "user_custom_id")
    )
