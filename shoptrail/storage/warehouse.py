"""Warehouse tables for one shop, in three layers under a root folder: raw, core and marts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from hashlib import sha256

from pyspark.sql import SparkSession

from shoptrail.schemas import (
    BATCH_HOUR,
    BROWSER,
    CORE_COLUMNS,
    FEEDS,
    PURCHASE_COLUMNS,
    SIDE_FEEDS,
    Feed,
    RawTables,
    schema_of,
)
from shoptrail.session import run_concurrently
from shoptrail.storage.files import JsonStateStore
from shoptrail.storage.scratch import new_folder
from shoptrail.storage.table import (
    BY_BATCH_HOUR,
    Partitioning,
    Table,
    daily_partitioning,
)


class Warehouse:
    """Defines the names, schemas and layouts of all tables. Instantiating it writes nothing."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse under the session's checkpoint directory."""
        return cls(spark, new_folder(spark, "warehouse"))

    def table(
        self,
        name: str,
        schema: str,
        partitioning: Partitioning | None = None,
        sort_by: Sequence[str] = (),
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, partitioning, sort_by)

    def progress(self, job_name: str) -> str:
        """Return the default checkpoint location for a streaming job."""
        return f"{self.root}/progress/{job_name}"

    def raw(self, feed: Feed) -> Table:
        name = f"raw/{feed.table_name}"
        return self.table(name, feed.table_schema, BY_BATCH_HOUR, [feed.sort_key])

    def read_raw(self) -> RawTables:
        return RawTables(*(self.raw(feed).read() for feed in FEEDS))

    def append_raw(self, tables: RawTables, load_id: str | None = None) -> None:
        """Append all feeds, side feeds first, so no browser row is visible before its side rows."""
        appends = [
            partial(self.raw(feed).append, tables.of(feed), load_id)
            for feed in SIDE_FEEDS
        ]
        run_concurrently(self.spark, appends)
        self.raw(BROWSER).append(tables.browser, load_id)

    def mark_in_line(self) -> None:
        """Record that core and purchases now match a full recomputation from the raw tables."""
        self._in_line_note().write({"files": self._files_digest()})

    def is_in_line(self) -> bool:
        """Return whether raw, core and purchases have had no writes since ``mark_in_line``."""
        for table in self._in_line_tables():
            table.recover()
        return self._in_line_note().read().get("files") == self._files_digest()

    def _in_line_note(self) -> JsonStateStore:
        return JsonStateStore(self.spark, f"{self.root}/state", "in_line")

    def _in_line_tables(self) -> list[Table]:
        return [*map(self.raw, FEEDS), self.core, self.purchases]

    def _files_digest(self) -> str:
        version_getters = [table.partition_versions for table in self._in_line_tables()]
        return sha256(
            repr(run_concurrently(self.spark, version_getters)).encode()
        ).hexdigest()

    @property
    def folder_reports(self) -> Table:
        """The latest load status of each archive folder."""
        count_cols = ", ".join(f"{feed.kind}_rows bigint" for feed in FEEDS)
        schema = (
            f"folder string, {BATCH_HOUR} timestamp_ntz, status string, {count_cols}"
        )
        return self.table(
            "intake/folder_reports", schema, daily_partitioning(BATCH_HOUR)
        )

    @property
    def run_log(self) -> Table:
        """The latest scheduled run for each batch hour, with the resulting mart row counts."""
        schema = (
            f"{BATCH_HOUR} timestamp_ntz, status string, folders_loaded bigint, "
            "folders_rejected bigint, folders_missing bigint, raw_rows bigint, core_rows bigint, "
            "purchases bigint, first_purchases bigint, failed boolean, files bigint, runs int"
        )
        return self.table("intake/run_log", schema, sort_by=[BATCH_HOUR])

    @property
    def quarantine(self) -> Table:
        """Lines that cannot be loaded, with their original bytes."""
        return self.table(
            "intake/quarantine",
            "path string, member string, line_no bigint, table_name string, reason string, "
            "field string, line binary",
        )

    @property
    def core(self) -> Table:
        schema = schema_of(CORE_COLUMNS)
        return self.table("core/events", schema, BY_BATCH_HOUR, ["event_timestamp"])

    @property
    def purchases(self) -> Table:
        """The purchases mart, partitioned on part of the upsert key.

        This ensures that a purchase never moves between partitions.
        """
        schema = schema_of(PURCHASE_COLUMNS)
        partitioning = daily_partitioning("event_timestamp")
        return self.table(
            "marts/purchases", schema, partitioning, ["confirmation_time"]
        )

    @property
    def first_purchases(self) -> Table:
        schema = schema_of(
            name for name in PURCHASE_COLUMNS if name != "event_timestamp"
        )
        partitioning = daily_partitioning("confirmation_time")
        return self.table(
            "marts/first_purchases", schema, partitioning, ["confirmation_time"]
        )

    @property
    def events_per_hour(self) -> Table:
        return self.table(
            "marts/events_per_hour", "hr timestamp_ntz, cnt bigint", sort_by=["hr"]
        )

    @property
    def raw_monitoring(self) -> Table:
        schema = f"{BATCH_HOUR} timestamp_ntz, table_name string, cnt bigint"
        return self.table(
            "marts/raw_monitoring", schema, sort_by=[BATCH_HOUR, "table_name"]
        )

    @property
    def session_sketches(self) -> Table:
        schema = "hr timestamp_ntz, sketch binary"
        return self.table("marts/session_sketches", schema, sort_by=["hr"])
