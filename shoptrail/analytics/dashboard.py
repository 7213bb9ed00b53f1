"""Dashboard queries: the KPI summary, charts and filters.

All functions except ``events_per_hour`` take purchase rows, which may already be filtered.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import measures
from shoptrail.functions.time import hour_label, start_of_hour, utc_literal
from shoptrail.operators.frames import scalar_aggregate, union_all
from shoptrail.operators.ranking import top_per_key
from shoptrail.operators.skew import rows_per_task
from shoptrail.schemas import ORDER_KEY
from shoptrail.session import task_slots
from shoptrail.storage.scratch import materialize

TOP_PAGES = 10

KPI_CHART = "kpi"
CHART_COLUMNS = (
    "page_url",
    "utm_source",
    "utm_campaign",
    "utm_content",
    "utm_medium",
    "browser_name",
)


def events_per_hour(core: DataFrame) -> DataFrame:
    """Count all events per hour of event time. Dashboard filters do not apply."""
    return core.groupBy(start_of_hour("event_timestamp").alias("hr")).agg(
        F.count("*").alias("cnt")
    )


def apply_dashboard_filters(
    purchases: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    browsers: Sequence[str] = (),
    devices: Sequence[str] = (),
    sources: Sequence[str] = (),
) -> DataFrame:
    """Filter purchases by browser, device, source and confirmation time in ``[start, end)``."""
    if start is not None:
        purchases = purchases.where(F.col("confirmation_time") >= utc_literal(start))
    if end is not None:
        purchases = purchases.where(F.col("confirmation_time") < utc_literal(end))
    filters = {"browser_name": browsers, "device_type": devices, "utm_source": sources}
    for column, values in filters.items():
        if values:
            purchases = purchases.where(F.col(column).isin(*values))
    return purchases


def apply_saved_filters(purchases: DataFrame, filters: DataFrame) -> DataFrame:
    """Return one row per saved filter and matching purchase, with filter_id as the first column.

    This is an equi-join on source. Each filter is exploded to one join key per listed source, or
    null if it lists none. Each purchase is exploded to two join keys: its own source and null.
    """
    any_source = F.lit(None).cast("string")
    sources = F.array_distinct(F.array_compact("sources"))
    keyed_filters = filters.withColumn(
        "wanted",
        F.explode(
            F.when(_is_unfiltered("sources"), F.array(any_source)).otherwise(sources)
        ),
    )
    keyed_purchases = purchases.withColumn(
        "offered", F.explode(F.array("utm_source", any_source))
    )
    confirmed_at = F.col("confirmation_time")
    conditions = [
        F.col("offered").eqNullSafe(F.col("wanted")),
        F.isnull("start_time") | (confirmed_at >= F.col("start_time")),
        F.isnull("end_time") | (confirmed_at < F.col("end_time")),
        _is_unfiltered("browsers")
        | F.array_contains("browsers", F.col("browser_name")),
        _is_unfiltered("devices") | F.array_contains("devices", F.col("device_type")),
    ]
    return keyed_purchases.join(keyed_filters, conditions).select(
        "filter_id", *purchases.columns
    )


def kpi_summary(purchases: DataFrame) -> DataFrame:
    """Return the KPI totals as a single row."""
    return purchases.agg(*_kpi_measures())


def sales_by_hour(purchases: DataFrame, *, hour_of_day: bool = False) -> DataFrame:
    """Count orders per calendar hour of confirmation, or per hour of day (0 to 23)."""
    return purchases.groupBy(_sales_hour(hour_of_day)).agg(measures.orders())


def items_by_hour(purchases: DataFrame, *, hour_of_day: bool = False) -> DataFrame:
    """Count items per calendar hour of confirmation, or per hour of day (0 to 23)."""
    return purchases.groupBy(_sales_hour(hour_of_day)).agg(measures.items())


def top_purchase_pages(purchases: DataFrame, limit: int = TOP_PAGES) -> DataFrame:
    """Return the top pages by purchased items, breaking ties by ascending URL."""
    per_page = purchases.groupBy("page_url").agg(measures.items())
    return per_page.orderBy(F.desc("items"), "page_url").limit(limit)


def purchases_by(purchases: DataFrame, column: str) -> DataFrame:
    """Count items and orders by ``column``. An order spanning several groups counts in each."""
    return purchases.groupBy(column).agg(measures.items(), measures.orders())


def buyers_by(purchases: DataFrame, column: str) -> DataFrame:
    """Count buyers by ``column``. A buyer with items in several groups counts in each."""
    return purchases.groupBy(column).agg(measures.buyers())


def buyer_shares(purchases: DataFrame, column: str) -> DataFrame:
    """Count buyers by ``column`` and add each group's share of the summed counts."""
    counts = materialize(buyers_by(purchases, column))
    return counts.withColumn(
        "share", F.try_divide("buyers", scalar_aggregate(counts, F.sum("buyers")))
    )


def build_charts(purchases: DataFrame) -> dict[str, DataFrame]:
    """Build the KPI summary and the nine purchase charts, keyed by title."""
    return {
        "totals": kpi_summary(purchases),
        "sales by hour": sales_by_hour(purchases).orderBy("hr"),
        "items by hour": items_by_hour(purchases).orderBy("hr"),
        "top pages": top_purchase_pages(purchases),
        **{
            f"purchases by {tag}": purchases_by(purchases, f"utm_{tag}").orderBy(
                F.desc("items")
            )
            for tag in ("source", "campaign", "content", "medium")
        },
        "buyers by source": buyers_by(purchases, "utm_source").orderBy(
            F.desc("buyers")
        ),
        "buyers by browser": buyer_shares(purchases, "browser_name").orderBy(
            F.desc("buyers")
        ),
    }


def sales_cube(purchases: DataFrame) -> DataFrame:
    """Compute a cube of exact totals over day, browser, device and source; null means all."""
    return (
        purchases.withColumn("sale_date", F.to_date("confirmation_time"))
        .cube("sale_date", "browser_name", "device_type", "utm_source")
        .agg(measures.items(), measures.orders(), measures.buyers())
    )


def refresh_all(purchases: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the KPI summary and all charts for every saved filter in one aggregation."""
    labels = {
        KPI_CHART: F.lit(""),
        "hour": hour_label("confirmation_time"),
        **{column: F.col(column) for column in CHART_COLUMNS},
    }
    label_map = F.map_from_arrays(F.lit(list(labels)), F.array(*labels.values()))
    group_keys = ["filter_id", "chart", "label"]
    # Spark sizes partitions before the per-chart explode, so repartition to avoid spilling.
    spark = purchases.sparkSession
    filtered = apply_saved_filters(materialize(purchases), filters)
    num_partitions = max(
        task_slots(spark), filtered.count() * len(labels) // rows_per_task(spark)
    )
    metrics = (
        filtered.repartition(num_partitions, *ORDER_KEY)
        .select("*", F.explode(label_map).alias("chart", "label"))
        .groupBy(*group_keys)
        .agg(*_kpi_measures())
    )

    # A filter that matches no purchases still gets a KPI row of zeros.
    default_kpis = filters.select(
        "filter_id", F.lit(KPI_CHART).alias("chart"), F.lit("").alias("label")
    )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in metrics.columns[len(group_keys) :]
    ]
    filled = materialize(
        union_all([metrics, default_kpis]).groupBy(*group_keys).agg(*totals)
    )

    is_page = F.col("chart") == "page_url"
    rank_order = [F.desc("items"), "label"]
    top_pages = top_per_key(
        filled.where(is_page), ["filter_id"], rank_order, TOP_PAGES, "rank"
    )
    return filled.where(~is_page).unionByName(top_pages.drop("rank"))


def _kpi_measures() -> list[Column]:
    return [measures.items(), measures.orders(), measures.buyers(), measures.sessions()]


def _is_unfiltered(column: str) -> Column:
    return F.zeroifnull(F.array_size(column)) == 0


def _sales_hour(hour_of_day: bool) -> Column:
    return (F.hour if hour_of_day else start_of_hour)("confirmation_time").alias("hr")
