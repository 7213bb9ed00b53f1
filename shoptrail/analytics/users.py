"""User retention, activity, scoring and cross-device identity resolution.

Users are identified by an exact match on a non-empty user_custom_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import measures
from shoptrail.operators.components import connected_components
from shoptrail.operators.frames import union_all
from shoptrail.operators.ranking import with_count_below
from shoptrail.operators.skew import find_hot_keys, join_one_per_key
from shoptrail.storage.scratch import materialize

SCORE_LEVELS = 5
WEEK_DAYS = 7


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts defined by each user's first active date."""
    cohort_date = F.min("event_date").over(Window.partitionBy("user_custom_id"))
    return (
        _active_days(events)
        .withColumn("cohort_date", cohort_date)
        .groupBy(
            "cohort_date", F.datediff("event_date", "cohort_date").alias("day_offset")
        )
        .agg(F.count("*").alias("users"))
        .withColumn(
            "cohort_size", F.max("users").over(Window.partitionBy("cohort_date"))
        )
        .withColumn("retention", F.col("users") / F.col("cohort_size"))
    )


def active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, new and rolling seven-day user counts for each day with activity."""
    user_window = Window.partitionBy("user_custom_id").orderBy("event_date")
    # Each active day counts for a week, or until the user's next one to avoid double counting.
    days_covered = F.least(
        F.datediff(F.lead("event_date").over(user_window), "event_date"),
        F.lit(WEEK_DAYS),
    )
    return (
        _active_days(events)
        .withColumns(
            {"covered": days_covered, "is_new": F.row_number().over(user_window) == 1}
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("covered") - 1)))
        .groupBy(F.date_add("event_date", "age").alias("event_date"))
        .agg(
            F.count_if(F.expr("age = 0")).alias("daily_users"),
            F.count_if(F.expr("age = 0 AND is_new")).alias("new_users"),
            F.count("*").alias("weekly_users"),
        )
        .where("daily_users > 0")
    )


def recency_frequency(purchases: DataFrame) -> DataFrame:
    """Assign buyers recency and frequency scores from 1 to 5 based on percentile rank."""
    user_totals = materialize(
        purchases.groupBy("user_custom_id").agg(
            measures.orders(),
            measures.items(),
            F.max("confirmation_time").alias("last_order_at"),
        )
    )
    buyer_count, last_order_date = user_totals.agg(
        F.count_if(measures.is_known_user()), F.max(F.to_date("last_order_at"))
    ).first()
    buyers = user_totals.where(measures.is_known_user())
    score_columns = {"last_order_at": "recency_score", "orders": "frequency_score"}
    return with_count_below(buyers, score_columns).select(
        *buyers.columns,
        F.datediff(F.lit(last_order_date), F.to_date("last_order_at")).alias(
            "recency_days"
        ),
        *(
            F.expr(f"int(1 + {SCORE_LEVELS} * {name} DIV {buyer_count}) AS {name}")
            for name in score_columns.values()
        ),
    )


def identity_clusters(device: DataFrame) -> DataFrame:
    """Cluster user IDs and cookies that are directly or transitively linked by raw device rows."""
    id_pairs = materialize(
        device.selectExpr(
            "'user:' || nullif(user_custom_id, '') AS address",
            "'cookie:' || nullif(user_domain_id, '') AS cookie",
        ).distinct()
    )
    # Map each cookie to one of its users. This reduces the graph to the small subset of users
    # who share a cookie.
    cookie_nodes = (
        id_pairs.where(F.isnotnull("cookie"))
        .groupBy("cookie")
        .agg(F.coalesce(F.min("address"), "cookie").alias("node"))
    )
    edges = id_pairs.join(cookie_nodes, "cookie").selectExpr(
        "address AS a", "node AS b"
    )
    user_nodes = (
        id_pairs.selectExpr("address AS id", "address AS node").dropna().distinct()
    )
    members = materialize(
        union_all([user_nodes, cookie_nodes.withColumnRenamed("cookie", "id")])
        .join(connected_components(edges), "node", "left")
        .selectExpr("id", "coalesce(component, node) AS component")
    )
    clusters = members.groupBy("component").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    hot = find_hot_keys(members, "component")
    return join_one_per_key(members, [clusters], hot).selectExpr(
        "substring_index(id, ':', 1) AS id_kind",
        "substr(id, instr(id, ':') + 1) AS id_value",
        "cluster_id",
        "cluster_size",
    )


def _active_days(events: DataFrame) -> DataFrame:
    """Deduplicate to one row per user and day, keeping window partitions small even for bots."""
    day = F.to_date("event_timestamp").alias("event_date")
    return (
        events.where(measures.is_known_user()).select("user_custom_id", day).distinct()
    )
