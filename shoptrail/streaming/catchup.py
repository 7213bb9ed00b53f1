"""Hourly job that loads landed archives into the raw tables, core and the purchase marts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.time import utc_literal
from shoptrail.jobs import ingest
from shoptrail.operators.frames import union_all
from shoptrail.schemas import BATCH_HOUR, BROWSER, DEVICE, GEO, LOCATION, RawTables
from shoptrail.session import run_concurrently, scoped_settings, task_slots
from shoptrail.sources import archives
from shoptrail.sources.landing import ArchiveSource
from shoptrail.storage.files import JsonStateStore
from shoptrail.storage.scratch import materialize, scratch_scope
from shoptrail.storage.table import BY_BATCH_HOUR, LOAD_ID
from shoptrail.storage.warehouse import Warehouse
from shoptrail.streaming import summaries
from shoptrail.streaming.core import build_core_increment
from shoptrail.streaming.marts import refresh_purchases
from shoptrail.streaming.runner import drain

HOURS_PER_LOAD = 24

_MIN_BATCH_HOUR = "0001-01-01 00:00:00"

_TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_LEAST_TASK_BYTES = 2 << 20
_USUAL_TASK_BYTES = 64 << 20
# Approximate shuffle bytes for one table per input line, counting the lines of all feeds.
_BYTES_PER_LINE = 32


def catch_up(
    source: ArchiveSource,
    warehouse: Warehouse,
    progress: str,
    hours_per_load: int = HOURS_PER_LOAD,
) -> None:
    """Load all pending hours, using a stream of source paths to detect folders with new files.

    Equivalent to loading the hours one at a time, oldest first, but processes up to
    ``hours_per_load`` of them per pass. The job can be stopped at any point and resumes from the
    unfinished load. ``warehouse.folder_reports`` records each folder's status; an incomplete
    folder is loaded by the run that finds its last archive.
    """

    def load_backlog(paths: DataFrame, batch_id: str) -> None:
        offset_store = JsonStateStore(warehouse.spark, progress, "finished")
        paths = materialize(paths.withColumn(BATCH_HOUR, archives.batch_hour_of_path()))
        hours = sorted(map(datetime.fromisoformat, BY_BATCH_HOUR.values_in(paths)))
        paths = paths.select("path", BY_BATCH_HOUR.value())
        for start in range(
            offset_store.read().get(batch_id, 0), len(hours), hours_per_load
        ):
            chunk_hours = hours[start : start + hours_per_load]
            landed = paths.where(BY_BATCH_HOUR.is_among(chunk_hours))
            load_hours(source, chunk_hours, landed, warehouse, f"{batch_id}-{start}")
            offset_store.write({batch_id: start + len(chunk_hours)})

    drain(source.stream().select("path"), progress, load_backlog)


def load_hours(
    source: ArchiveSource,
    hours: Sequence[datetime],
    landed: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    alongside: Sequence[Callable[[], None]] = (),
) -> None:
    """Load the folders of the ``landed`` paths, all within ``hours``, skipping any already loaded.

    Idempotent for a given ``load_id``. The ``alongside`` callbacks run after core is written,
    concurrently with the purchases refresh.
    """
    with scratch_scope(warehouse.spark):
        delivery = inspect_hours(
            source, hours, landed, get_folder_statuses(warehouse, hours), load_id
        )
        load_delivery(delivery, warehouse, load_id, alongside)


def get_folder_statuses(warehouse: Warehouse, hours: Sequence[datetime]) -> DataFrame:
    """Return the folder reports from earlier loads for the dates covered by ``hours``."""
    warehouse.folder_reports.recover()
    return warehouse.folder_reports.scan({hour.date() for hour in hours})


def inspect_hours(
    source: ArchiveSource,
    hours: Sequence[datetime],
    landed: DataFrame,
    verdicts: DataFrame,
    load_id: str,
    tasks: int | None = None,
) -> ingest.Delivery:
    """Run the validation phase of ``load_hours``, which writes only scratch data."""
    pending_files = materialize(_filter_pending_files(verdicts, landed, load_id))
    files = _with_folder(source.read(hours)).join(pending_files, "folder", "left_semi")
    invalid_paths = pending_files.where(archives.batch_hour_of_path().isNull())
    return ingest.inspect_delivery(union_all([files, invalid_paths]), tasks)


def load_delivery(
    delivery: ingest.Delivery,
    warehouse: Warehouse,
    load_id: str,
    alongside: Sequence[Callable[[], None]] = (),
) -> None:
    """Run the write phase of ``load_hours``: update the raw tables, core and the purchase marts."""
    hours = delivery.batch_hours
    core_builders = (
        [partial(_build_new_core_rows, warehouse, delivery, load_id)] if hours else []
    )
    with scoped_settings(warehouse.spark, _get_task_size_settings(delivery)):
        core_increments = ingest.load(delivery, warehouse, load_id, core_builders)
        if hours:
            warehouse.core.append(core_increments[0], load_id, grouped=True)
            is_new = F.col(LOAD_ID) == load_id
            refresh = partial(
                refresh_purchases, warehouse, is_new, load_id, len(hours) == 1
            )
            alongside = [refresh, *alongside]
        run_concurrently(warehouse.spark, alongside)


def _get_task_size_settings(delivery: ingest.Delivery) -> dict[str, str]:
    """Size tasks so reads and writes use all slots, since an hour is a single table partition."""
    spark = delivery.lines.sparkSession
    if spark.conf.get(_TASK_SIZE_SETTING, None):
        return {}
    bytes_per_slot = _BYTES_PER_LINE * delivery.lines.count() // task_slots(spark)
    return {
        _TASK_SIZE_SETTING: str(
            min(max(bytes_per_slot, _LEAST_TASK_BYTES), _USUAL_TASK_BYTES)
        )
    }


def _build_new_core_rows(
    warehouse: Warehouse, delivery: ingest.Delivery, load_id: str
) -> DataFrame:
    is_current_load = F.col(LOAD_ID) == load_id
    # Rows from earlier loads are visible to every hour of this load, whatever their batch hour.
    visible_from = F.when(is_current_load, F.col(BATCH_HOUR)).otherwise(
        utc_literal(_MIN_BATCH_HOUR)
    )
    browser = warehouse.raw(BROWSER).scan(delivery.batch_hours).where(is_current_load)
    readers = [
        partial(summaries.distinct_rows, warehouse, feed) for feed in (DEVICE, GEO)
    ]
    side_dfs = run_concurrently(
        warehouse.spark, [*readers, warehouse.raw(LOCATION).scan]
    )
    return build_core_increment(RawTables(browser, *side_dfs), visible_from)


def _filter_pending_files(
    verdicts: DataFrame, landed: DataFrame, load_id: str
) -> DataFrame:
    """Drop paths in loaded folders, and non-archive files that cannot change a folder's status."""
    can_change_status = (F.col("status") != ingest.LOADED) & archives.is_archive()
    return (
        _with_folder(landed)
        .join(verdicts.where(F.col(LOAD_ID) != load_id), "folder", "left")
        .where(F.isnull("status") | can_change_status)
        .select("folder", "path")
    )


def _with_folder(files: DataFrame) -> DataFrame:
    return files.withColumn("folder", archives.folder_of_path())
