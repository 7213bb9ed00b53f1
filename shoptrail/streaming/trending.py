"""Incrementally maintain the most viewed products per sliding window."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import pages
from shoptrail.functions.time import hour_range, hours, start_of_hour
from shoptrail.operators.frames import union_all
from shoptrail.operators.lookup import matching, bloom_filter_rows
from shoptrail.operators.ranking import top_per_key
from shoptrail.storage.scratch import materialize
from shoptrail.storage.table import LOAD_ID, Table, daily_partitioning
from shoptrail.storage.warehouse import Warehouse
from shoptrail.streaming.runner import drain

WINDOW_HOURS = 6
TOP_PRODUCTS = 5

_VIEW_KEY = ["event_id", "page_url_path"]
_WINDOW_KEY = ["window_start", "page_url_path"]


def track_trending_products(
    browser: DataFrame,
    location: DataFrame,
    warehouse: Warehouse,
    progress: str,
    window_hours: int = WINDOW_HOURS,
    top: int = TOP_PRODUCTS,
) -> Table:
    """Maintain a table of the ``top`` product paths for sliding windows starting on every hour.

    ``browser`` is a stream and ``location`` a static table. Each event is counted once per window,
    even if it is duplicated or arrives late.
    """
    partitioning = daily_partitioning("window_start")
    view_state = warehouse.table(
        "state/product_views",
        "event_id string, page_url_path string, hr timestamp_ntz",
        daily_partitioning("hr"),
    )
    counts = warehouse.table(
        "state/product_window_counts",
        "window_start timestamp_ntz, page_url_path string, page_views bigint",
        partitioning,
    )
    top_products = warehouse.table(
        "marts/trending_products",
        "window_start timestamp_ntz, rnk int, page_url_path string, page_views bigint",
        partitioning,
        ["window_start", "rnk"],
    )
    products = location.where(pages.is_product()).select(*_VIEW_KEY)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        batch = materialize(batch.distinct())
        batch_pages = bloom_filter_rows(products, batch.select("event_id")).distinct()
        views = materialize(batch.join(batch_pages, "event_id"))
        # Duplicate views can only share a window if they are less than one window length apart.
        max_offset = hours(window_hours - 1)
        scan_hours = F.explode(
            hour_range(F.col("hr") - max_offset, F.col("hr") + max_offset)
        ).alias("hr")
        scan_dates = view_state.partitioning.values_in(
            views.select("hr").distinct().select(scan_hours)
        )
        previous_views = (
            view_state.scan(scan_dates)
            .where(F.col(LOAD_ID) != load_id)
            .select(*view_state.columns)
        )
        increments = materialize(
            _count_new_window_views(views, previous_views, window_hours)
        )
        view_state.append(views, load_id)
        if not counts.has_applied(load_id):
            counts.merge(
                increments.select(*_WINDOW_KEY),
                partial(_sum_page_views, increments),
                load_id,
            )

        changed_windows = increments.select("window_start").distinct()
        candidates = counts.matching(changed_windows)
        sort_keys = [F.desc("page_views"), "page_url_path"]
        ranked = top_per_key(candidates, ["window_start"], sort_keys, top, "rnk")
        top_products.replace(changed_windows, ranked, load_id)

    valid_events = browser.where("event_id != '' AND event_timestamp IS NOT NULL")
    drain(
        valid_events.select("event_id", start_of_hour("event_timestamp").alias("hr")),
        progress,
        process_batch,
    )
    return top_products


def _sum_page_views(*counts: DataFrame) -> DataFrame:
    return (
        union_all(counts)
        .groupBy(*_WINDOW_KEY)
        .agg(F.sum("page_views").alias("page_views"))
    )


def _count_new_window_views(
    views: DataFrame, previous_views: DataFrame, window_hours: int
) -> DataFrame:
    """Count views per window and path, excluding events already counted in that window."""

    def get_window_starts(hours_column: str) -> Column:
        starts_per_hour = F.transform(
            hours_column, lambda hr: hour_range(hr - hours(window_hours - 1), hr)
        )
        return F.flatten(starts_per_hour)

    duplicates = matching(previous_views, views.select(*_VIEW_KEY)).withColumnRenamed(
        "hr", "earlier_hr"
    )
    new_windows = F.array_except(
        get_window_starts("new_hours"), get_window_starts("earlier_hours")
    )
    return (
        union_all([views, duplicates])
        .groupBy(*_VIEW_KEY)
        .agg(
            F.collect_set("hr").alias("new_hours"),
            F.collect_set("earlier_hr").alias("earlier_hours"),
        )
        .withColumn("window_start", F.explode(new_windows))
        .groupBy(*_WINDOW_KEY)
        .agg(F.count("*").alias("page_views"))
    )
