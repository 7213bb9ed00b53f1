"""Ingestion streams: folder readiness, event deduplication and the event-to-page join."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.time import hours, seconds_between
from shoptrail.operators.frames import union_all
from shoptrail.operators.skew import Lookup, find_hot_keys, salted_left_join
from shoptrail.schemas import BATCH_HOUR, BROWSER, FEEDS, schema_of
from shoptrail.sources import archives
from shoptrail.storage.scratch import materialize
from shoptrail.storage.table import BY_BATCH_HOUR, Table, daily_partitioning
from shoptrail.storage.warehouse import Warehouse
from shoptrail.streaming.runner import drain

PAGE_WAIT_HOURS = 2


def track_folder_readiness(
    files: DataFrame, warehouse: Warehouse, progress: str
) -> Table:
    """Maintain a table of when each hourly folder had all four archives, and the arrival delay."""
    folder_key = ["root", BATCH_HOUR]
    table = warehouse.table(
        "intake/folder_readiness",
        f"root string, {BATCH_HOUR} timestamp_ntz, archives int, ready_at timestamp_ntz, "
        "wait_seconds double",
        daily_partitioning(BATCH_HOUR),
    )
    wait_seconds = seconds_between(F.col(BATCH_HOUR) + hours(1), "ready_at").cast(
        "double"
    )
    readiness = (
        archives.parse_paths(files.where(archives.is_archive()))
        .groupBy(*folder_key)
        .agg(
            F.array_size(F.collect_set("file_name")).alias("archives"),
            F.max("modified_at").alias("latest"),
        )
        .withColumn(
            "ready_at", F.when(F.col("archives") == len(FEEDS), F.col("latest"))
        )
        .withColumn("wait_seconds", wait_seconds)
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        table.upsert(materialize(batch), folder_key, load_id)

    drain(readiness, progress, process_batch, mode="update")
    return table


def deduplicate_events(
    browser: DataFrame, warehouse: Warehouse, progress: str
) -> Table:
    """Maintain a table with the first occurrence of each browser event and its occurrence count.

    Duplicates are ordered by batch hour, then event time, then the remaining values, ascending with
    nulls last, so the result does not depend on arrival order.
    """
    schema = f"{BROWSER.table_schema}, copies bigint"
    table = warehouse.table("intake/unique_events", schema, BY_BATCH_HOUR, ["event_id"])
    sort_keys = [
        sort_key
        for name in (BATCH_HOUR, *BROWSER.attributes)
        for sort_key in (F.isnull(name).alias(f"no_{name}"), name)
    ]

    def deduplicate(*dfs: DataFrame) -> DataFrame:
        return materialize(
            union_all(dfs)
            .groupBy("event_id")
            .agg(
                F.min(F.struct(*sort_keys)).alias("first"),
                F.sum("copies").alias("copies"),
            )
            .select("event_id", "first.*", "copies")
        )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        if not table.has_applied(load_id):
            table.merge(
                batch.select("event_id").distinct(),
                partial(deduplicate, batch),
                load_id,
            )

    valid_events = browser.where(F.col("event_id") != "")
    drain(
        valid_events.withColumn("copies", F.lit(1).cast("long")),
        progress,
        process_batch,
    )
    return table


def join_pages(
    browser: DataFrame,
    location: DataFrame,
    warehouse: Warehouse,
    progress: str,
    wait_hours: int = PAGE_WAIT_HOURS,
) -> Table:
    """Maintain a table of events left-joined to pages arriving within ``wait_hours`` batch hours.

    Spark's stream-stream outer join delays an unmatched event until later rows advance the
    watermark, and drops out-of-order rows. Instead, both streams are stored and the batch hours
    near new rows are rejoined, so an event appears immediately and its page is filled in later.
    """
    event_columns = ["event_id", "click_id", "event_timestamp", BATCH_HOUR]
    page_columns = ["page_url_path", "utm_source"]
    schema = schema_of([*event_columns, *page_columns])
    join_state = warehouse.table(
        "state/page_join_inputs",
        f"{schema}, is_page boolean",
        daily_partitioning(BATCH_HOUR),
        [BATCH_HOUR],
    )
    table = warehouse.table(
        "intake/event_pages", f"{schema}, page_batch timestamp_ntz", BY_BATCH_HOUR
    )

    def expand_hours(batch_hours: set[str]) -> set[str]:
        offsets = [timedelta(hours=n) for n in range(-wait_hours, wait_hours + 1)]
        return {
            str(datetime.fromisoformat(hour) + offset)
            for hour in batch_hours
            for offset in offsets
        }

    def process_batch(batch: DataFrame, load_id: str) -> None:
        join_state.append(batch, load_id)
        affected_hours = expand_hours(BY_BATCH_HOUR.values_in(batch))
        state_df = join_state.read().where(
            BY_BATCH_HOUR.is_among(expand_hours(affected_hours))
        )
        events = state_df.where(
            ~F.col("is_page") & BY_BATCH_HOUR.is_among(affected_hours)
        )
        pages = state_df.where("is_page").selectExpr(
            "event_id", *page_columns, f"{BATCH_HOUR} AS page_batch"
        )
        in_join_window = F.abs(F.col("page_batch") - F.col(BATCH_HOUR)) <= hours(
            wait_hours
        )
        joined = salted_left_join(
            events.select(*event_columns),
            [Lookup(pages, in_join_window)],
            find_hot_keys(events, "event_id"),
            ["event_timestamp", F.spark_partition_id()],
        )
        table.overwrite_partitions(joined)

    streams = [
        browser.selectExpr(*event_columns, "false AS is_page"),
        location.where(F.col("event_id") != "").selectExpr(
            "event_id", *page_columns, BATCH_HOUR, "true AS is_page"
        ),
    ]
    drain(union_all(streams), progress, process_batch)
    return table
