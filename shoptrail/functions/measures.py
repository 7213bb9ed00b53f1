"""Sales measures aggregated over purchase rows. All are counts, as the feeds contain no prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.schemas import ORDER_KEY


def is_known_user() -> Column:
    return F.col("user_custom_id") != ""


def items() -> Column:
    """Count purchased items."""
    return F.count("*").alias("items")


def orders() -> Column:
    """Count distinct orders. Items with the same session and confirmation form one order."""
    return F.count_distinct(*ORDER_KEY).alias("orders")


def buyers() -> Column:
    """Count distinct signed-in users with a purchase."""
    return F.count_distinct(F.when(is_known_user(), F.col("user_custom_id"))).alias(
        "buyers"
    )


def sessions() -> Column:
    """Count distinct sessions with a purchase."""
    return F.count_distinct("click_id").alias("sessions")
