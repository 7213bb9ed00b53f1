"""Load hourly folders of archives into the raw tables.

Each folder is loaded in full or not at all, and an invalid folder never blocks the others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics import monitoring
from shoptrail.schemas import BATCH_HOUR, BROWSER, FEEDS, Feed, RawTables
from shoptrail.session import run_concurrently
from shoptrail.sources import archives, records
from shoptrail.storage.scratch import materialize
from shoptrail.storage.table import BY_BATCH_HOUR, LOAD_ID, new_load_id
from shoptrail.storage.warehouse import Warehouse

T = TypeVar("T")

LOADED = "loaded"
MISSING_ARCHIVE = "missing_archive"
MISSING_FOLDER = "missing_folder"


class InvalidDeliveryError(ValueError):
    """Raised when a folder cannot be loaded in an all-or-nothing load."""


class RowCountMismatchError(RuntimeError):
    """Raised when the row count written to a raw table differs from the source line count."""


@dataclass(frozen=True)
class Delivery:
    """Parsed lines and per-folder validation status from a single pass over the landed files."""

    lines: DataFrame
    folders: DataFrame

    @cached_property
    def batch_hours(self) -> set[str]:
        """The batch hours with at least one valid folder."""
        return BY_BATCH_HOUR.values_in(self.folders.where(F.col("status") == LOADED))

    def require_sound(self) -> None:
        """Raise ``InvalidDeliveryError`` if the delivery is empty or any folder is invalid."""
        rejected = self.folders.where(F.col("status") != LOADED).first()
        if rejected:
            raise InvalidDeliveryError(f"{rejected.folder}: {rejected.status}")
        if not self.batch_hours:
            raise InvalidDeliveryError("there are no archives to load")

    def report(self) -> DataFrame:
        """Return each folder's status and the number of rows it adds to each raw table."""
        is_loaded = F.col("status") == LOADED
        row_counts = [
            F.when(is_loaded, F.zeroifnull(feed.kind))
            .otherwise(0)
            .alias(f"{feed.kind}_rows")
            for feed in FEEDS
        ]
        return self.folders.select("folder", BATCH_HOUR, "status", *row_counts)

    def rows(self, feed: Feed) -> DataFrame:
        """Return a feed's typed rows from the valid folders."""
        rejected_df = self.folders.where(F.col("status") != LOADED).select("folder")
        return records.to_typed_rows(
            self.lines.join(rejected_df, "folder", "left_anti"), feed
        )

    def raw(self) -> RawTables:
        return RawTables(*map(self.rows, FEEDS))

    def line_counts(self, *, only_loaded: bool = False) -> DataFrame:
        """Return the line count per raw table and batch hour in the ``expected`` column."""
        folders_df = (
            self.folders.where(F.col("status") == LOADED)
            if only_loaded
            else self.folders
        )
        count_cols = [F.col(feed.kind).alias(feed.table_name) for feed in FEEDS]
        return (
            folders_df.unpivot(BATCH_HOUR, count_cols, "table_name", "lines")
            .where(F.isnotnull("lines"))
            .groupBy("table_name", BATCH_HOUR)
            .agg(F.sum("lines").alias("expected"))
        )


def inspect_delivery(files_df: DataFrame, num_tasks: int | None = None) -> Delivery:
    """Unzip and parse every archive once, and validate each folder.

    Setting ``num_tasks`` below the cluster's task slot count leaves slots free for another job.
    """
    raw_lines_df = archives.read_raw_lines(files_df)
    parsed_df = records.parse_lines(
        raw_lines_df.coalesce(num_tasks) if num_tasks else raw_lines_df
    )
    error_code = (
        F.when(F.isnull("member"), "bad_zip")
        .when(F.isnull("table_name"), "unknown_member")
        .when(F.isnotnull("reason"), "bad_line")
    )
    lines_df = materialize(
        parsed_df.select(
            "folder",
            BATCH_HOUR,
            "table_name",
            F.isnotnull("line").cast("long").alias("is_line"),
            error_code.alias("fault"),
            *(feed.kind for feed in FEEDS),
        )
    )
    return Delivery(lines_df, materialize(_validate_folders(files_df, lines_df)))


def load(
    delivery: Delivery,
    warehouse: Warehouse,
    load_id: str | None = None,
    concurrent_actions: Sequence[Callable[[], T]] = (),
) -> list[T]:
    """Append valid folders to the raw tables, verify row counts and record every folder's status.

    ``concurrent_actions`` run while the written rows are verified. Their results are returned.
    """
    load_id = load_id or new_load_id()
    warehouse.append_raw(delivery.raw(), load_id)
    verify = partial(_verify_and_report, delivery, warehouse, load_id)
    return run_concurrently(warehouse.spark, [verify, *concurrent_actions])[1:]


def rejected_folders(warehouse: Warehouse) -> DataFrame:
    """Return the folders that have not been loaded, with their batch hour and the reason.

    This includes folders that a known collector never delivered between the first and last hour.
    """
    reports_df = warehouse.folder_reports.read()
    browser_paths_df = reports_df.select(
        F.concat("folder", F.lit(f"/{BROWSER.archive_name}")).alias("path")
    )
    missing_df = archives.find_missing_archives(browser_paths_df).where(
        F.col("file_name") == BROWSER.archive_name
    )
    date_parts = (extract(BATCH_HOUR) for extract in (F.year, F.month, F.day, F.hour))
    folder_path = F.format_string(
        "%syear=%04d/month=%02d/day=%02d/hour=%02d", "root", *date_parts
    )
    rejected_df = reports_df.where(F.col("status") != LOADED).select(
        "folder", BATCH_HOUR, "status"
    )
    return rejected_df.union(
        missing_df.select(folder_path, BATCH_HOUR, F.lit(MISSING_FOLDER))
    )


def quarantine_bad_lines(files_df: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine every line that would fail a load, replacing earlier rows for the same files."""
    bad_lines_df = records.parse_lines(archives.read_raw_lines(files_df)).where(
        F.isnotnull("reason")
    )
    warehouse.quarantine.replace(files_df.select("path"), bad_lines_df)


def reload_hours(
    files_df: DataFrame,
    warehouse: Warehouse,
    batch_hours: Sequence[datetime],
    feeds: Sequence[Feed] = FEEDS,
) -> None:
    """Overwrite the raw table partitions for ``batch_hours`` with the rows from their archives.

    This fixes a duplicate load. Other partitions are unchanged, and their archives are not opened.
    """
    hour_filter = BY_BATCH_HOUR.is_among(batch_hours)
    delivery = inspect_delivery(archives.parse_paths(files_df).where(hour_filter))
    for feed in feeds:
        feed_df = delivery.rows(feed)
        empty_hours = set(map(str, batch_hours)) - BY_BATCH_HOUR.values_in(feed_df)
        warehouse.raw(feed).overwrite_partitions(feed_df, empty_hours)
    if set(feeds) == set(FEEDS):
        warehouse.folder_reports.upsert(delivery.report(), ["folder"])


def _verify_and_report(delivery: Delivery, warehouse: Warehouse, load_id: str) -> None:
    stored_dfs = (warehouse.raw(feed).scan(delivery.batch_hours) for feed in FEEDS)
    appended = RawTables(*(df.where(F.col(LOAD_ID) == load_id) for df in stored_dfs))
    reconciliation_df = monitoring.reconcile(
        delivery.line_counts(only_loaded=True), appended
    )
    mismatch = reconciliation_df.where("loaded != expected").first()
    if mismatch:
        raise RowCountMismatchError(
            f"load {load_id} is incomplete: {mismatch.asDict()}"
        )
    warehouse.folder_reports.upsert(delivery.report(), ["folder"], load_id)


def _validate_folders(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each folder's status and line count per feed (null if the feed has no zip member)."""
    file_stats_df = files_df.groupBy(archives.folder_of_path().alias("folder")).agg(
        F.max(archives.batch_hour_of_path()).alias(BATCH_HOUR),
        F.count_if(archives.is_archive()).alias("archives"),
    )
    line_stats_df = lines_df.groupBy("folder").agg(
        F.collect_set("fault").alias("faults"),
        *(
            F.sum(
                F.when(F.col("table_name") == feed.table_name, F.col("is_line"))
            ).alias(feed.kind)
            for feed in FEEDS
        ),
    )
    status = F.when(F.isnull(BATCH_HOUR), "bad_path")
    status = status.when(F.col("archives") < len(FEEDS), MISSING_ARCHIVE)
    for error_code in ("bad_zip", "unknown_member", "bad_line"):
        status = status.when(F.array_contains("faults", error_code), error_code)
    return (
        file_stats_df.join(line_stats_df, "folder", "left")
        .withColumn("status", status.otherwise(LOADED))
        .drop("archives", "faults")
    )
