"""Run the hourly job for a range of hours and log every run, including hours with no files."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shoptrail.functions.time import list_hours, utc_literal
from shoptrail.jobs.ingest import LOADED
from shoptrail.operators.frames import scalar_aggregate
from shoptrail.schemas import BATCH_HOUR
from shoptrail.session import run_pipelined, task_slots
from shoptrail.sources import archives
from shoptrail.sources.landing import ArchiveSource
from shoptrail.storage.scratch import materialize, scratch_scope
from shoptrail.storage.warehouse import Warehouse
from shoptrail.streaming import first_purchases
from shoptrail.streaming.catchup import (
    inspect_hours,
    load_delivery,
    get_folder_statuses,
)
from shoptrail.streaming.marts import refresh_counts


def run_hours(
    source: ArchiveSource, warehouse: Warehouse, first: datetime, last: datetime
) -> None:
    """Load each hour from ``first`` to ``last``, inclusive, into all four marts, oldest first.

    Every collector that has ever delivered is expected in every hour. ``warehouse.run_log`` marks
    an hour as failed if a folder is missing or rejected, but this does not block later hours. A
    processed hour is rerun only if its file count has changed.

    The next hour's archives are parsed during the current run, but are not written to the
    warehouse until that run is logged.
    """
    spark = warehouse.spark
    hours = list(list_hours(first, last))
    paths_df = materialize(
        archives.parse_paths(source.read().select("path")).where("valid")
    )
    collector_count = paths_df.select("root").distinct().count()
    first_purchases.ensure_built(warehouse)
    run_log = warehouse.run_log
    run_log.recover()
    # Snapshot the statuses, since one run rewrites the table while the next one reads it.
    statuses_df = materialize(get_folder_statuses(warehouse, hours))
    pending_runs = _find_pending_runs(hours, paths_df, run_log.read())

    def run_hour(hour: datetime, wait_for_previous: Callable[[], None]) -> None:
        file_count, run_number = pending_runs[hour]
        load_id = f"run-{hour:%Y%m%d%H}-{run_number}"
        refresh = partial(refresh_counts, warehouse)
        # Spark schedules jobs FIFO, so parsing in all task slots would stall the previous run.
        num_tasks = (
            None if hour == min(pending_runs) else max(1, task_slots(spark) // 2)
        )
        with scratch_scope(spark):
            if file_count:
                hour_paths_df = paths_df.where(F.col(BATCH_HOUR) == utc_literal(hour))
                delivery = inspect_hours(
                    source, [hour], hour_paths_df, statuses_df, load_id, num_tasks
                )
                wait_for_previous()
                load_delivery(delivery, warehouse, load_id, [refresh])
            else:
                wait_for_previous()
                refresh()
            entry_df = _build_log_entry(warehouse, hour, collector_count)
            entry_df = entry_df.withColumns(
                {"files": F.lit(file_count).cast("long"), "runs": F.lit(run_number)}
            )
            run_log.upsert(materialize(entry_df), [BATCH_HOUR])

    run_pipelined(spark, [partial(run_hour, hour) for hour in pending_runs])


def _find_pending_runs(
    hours: list[datetime], paths_df: DataFrame, run_log_df: DataFrame
) -> dict[datetime, tuple[int, int]]:
    """Map each hour that needs to run to its file count and next run number."""

    def collect_by_hour(df: DataFrame) -> dict[str, Row]:
        keyed_df = df.withColumn(BATCH_HOUR, F.col(BATCH_HOUR).cast("string"))
        return {row[BATCH_HOUR]: row for row in keyed_df.collect()}

    file_counts = collect_by_hour(
        paths_df.groupBy(BATCH_HOUR).agg(F.count("*").alias("files"))
    )
    logged_runs = collect_by_hour(run_log_df.select(BATCH_HOUR, "files", "runs"))
    pending_runs = {}
    for hour in hours:
        file_count = file_counts[str(hour)].files if str(hour) in file_counts else 0
        previous_run = logged_runs.get(str(hour))
        if not previous_run or previous_run.files != file_count:
            pending_runs[hour] = file_count, (
                previous_run.runs + 1 if previous_run else 1
            )
    return pending_runs


def _build_log_entry(
    warehouse: Warehouse, hour: datetime, collector_count: int
) -> DataFrame:
    """Build a run log row with the hour's status, its folder counts and current row counts."""
    reports_df = warehouse.folder_reports.scan([hour.date()]).where(
        F.col(BATCH_HOUR) == utc_literal(hour)
    )
    loaded_count = F.count_if(F.col("status") == LOADED)
    delivered_count = F.count("*")
    status = F.when(delivered_count == 0, "missing").when(
        loaded_count >= collector_count, "ok"
    )
    total_rows = F.zeroifnull(F.sum("cnt"))
    return reports_df.agg(
        status.otherwise("incomplete").alias("status"),
        loaded_count.alias("folders_loaded"),
        (delivered_count - loaded_count).alias("folders_rejected"),
        F.greatest(collector_count - delivered_count, F.lit(0)).alias(
            "folders_missing"
        ),
    ).withColumns(
        {
            BATCH_HOUR: utc_literal(hour),
            "raw_rows": scalar_aggregate(warehouse.raw_monitoring.read(), total_rows),
            "core_rows": scalar_aggregate(warehouse.events_per_hour.read(), total_rows),
            "purchases": scalar_aggregate(warehouse.purchases.read(), F.count("*")),
            "first_purchases": scalar_aggregate(
                warehouse.first_purchases.read(), F.count("*")
            ),
            "failed": F.col("status") != "ok",
        }
    )
