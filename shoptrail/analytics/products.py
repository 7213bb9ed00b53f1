"""Product conversion, cart abandonment and market basket analysis.

Products are identified by page URL.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics import funnel
from shoptrail.functions.defaults import or_default
from shoptrail.operators.cooccurrence import find_repeated_pairs
from shoptrail.operators.frames import scalar_aggregate
from shoptrail.operators.skew import HotKeys, find_hot_keys, join_one_per_key
from shoptrail.schemas import ORDER_KEY
from shoptrail.session import shuffle_tasks
from shoptrail.storage.scratch import materialize

_VIEW_COLUMNS = ("event_timestamp", "page_url", "page_url_path")


def product_conversion(core: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Count the sessions that viewed each product, added it to the cart and purchased it."""
    is_purchased = F.bool_or(F.isnotnull("confirmation_time"))
    return (
        funnel.product_views(funnel.sequence_core_by_session(core, _VIEW_COLUMNS, hot))
        .groupBy("page_url", "click_id")
        .agg(F.bool_or("carted").alias("carted"), is_purchased.alias("bought"))
        .groupBy("page_url")
        .agg(
            F.count("*").alias("viewed"),
            F.count_if("carted").alias("carted"),
            F.count_if("bought").alias("bought"),
        )
        .selectExpr(
            "*",
            "carted / viewed AS cart_rate",
            "try_divide(bought, carted) AS buy_rate",
        )
    )


def abandoned_carts(
    core: DataFrame, device: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return products a session did not buy after their last cart add, with the user to remind.

    The user is the session's maximum ``user_custom_id`` in the raw ``device`` table.
    """
    if hot is None:
        hot = find_hot_keys(core, "click_id")
    abandoned = (
        funnel.cart_adds(funnel.sequence_core_by_session(core, _VIEW_COLUMNS, hot))
        .groupBy("click_id", "page_url")
        .agg(
            F.count_distinct("event_timestamp").alias("adds"),
            F.max("event_timestamp").alias("last_added_at"),
            F.max("confirmation_time").alias("last_bought_at"),
        )
        .where("last_bought_at IS NULL OR last_bought_at <= last_added_at")
    )
    users = (
        device.where(F.col("click_id") != "")
        .groupBy("click_id")
        .agg(F.max("user_custom_id").alias("user_custom_id"))
    )
    return join_one_per_key(abandoned, [users], hot).selectExpr(
        "click_id", "page_url", or_default("user_custom_id"), "adds", "last_added_at"
    )


def product_pairs(purchases: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    basket_items = _basket_contents(purchases)
    basket_count = scalar_aggregate(basket_items, F.count_distinct("basket"))
    lift = F.col("together") / F.col("baskets_a") * basket_count / F.col("baskets_b")
    pairs = find_repeated_pairs(basket_items).withColumn("lift", lift)
    return pairs.toDF("page_a", "page_b", "together", "orders_a", "orders_b", "lift")


def frequent_baskets(
    purchases: DataFrame, min_orders: int = 3, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Mine frequent itemsets that meet both ``min_orders`` and ``min_share``, using FP-Growth."""
    basket_items = _basket_contents(purchases)
    min_count = max(
        min_orders, ceil(min_share * basket_items.select("basket").distinct().count())
    )
    frequent_items = (
        basket_items.groupBy("item").count().where(F.col("count") >= min_count)
    )
    baskets = materialize(
        basket_items.join(frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
        .select("items")
    )
    # FPGrowth converts minSupport back to a count; subtract 0.5 to guard against rounding error.
    min_support = (min_count - 0.5) / max(baskets.count(), min_count)
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=shuffle_tasks(purchases.sparkSession)
    )
    return fp_growth.fit(baskets).freqItemsets.selectExpr(
        "sort_array(items) AS pages", "array_size(items) AS set_size", "freq AS orders"
    )


def _basket_contents(purchases: DataFrame) -> DataFrame:
    with_url = purchases.where(F.col("page_url") != "")
    items = with_url.select(
        F.struct(*ORDER_KEY).alias("basket"), F.col("page_url").alias("item")
    )
    return materialize(items.distinct())
