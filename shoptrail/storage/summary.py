"""Incrementally maintained summary tables that aggregate a source table by batch hour."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.schemas import BATCH_HOUR
from shoptrail.storage.files import JsonStateStore
from shoptrail.storage.table import Table, new_load_id


@dataclass(frozen=True)
class IncrementalSummary:
    """Maintains ``table`` by applying ``summarise`` to each batch hour partition of ``source``.

    A state store tracks the files each partition had when it was last aggregated. If any writer
    appends to, rewrites or clears a partition, the next refresh detects the change and reads only
    that partition.
    """

    source: Table
    table: Table
    summarise: Callable[[DataFrame], DataFrame]

    def refreshed(self) -> DataFrame:
        """Refresh the summary table and return its rows."""
        spark = self.table.spark
        state_store = JsonStateStore(spark, f"{self.table.path}.journal", "source")
        self.source.recover()
        state = state_store.read()
        versions = self.source.partition_versions()
        previous_versions = state.get("versions", {})
        changed_hours = sorted(
            {hour for hour, _ in previous_versions.items() ^ versions.items()}
        )
        if not state:
            self.table.overwrite(self.summarise(self.source.scan()))
        elif not changed_hours:
            return self.table.read()
        elif self.table.partitioning and previous_versions.keys().isdisjoint(
            changed_hours
        ):
            self.table.append(
                self.summarise(self.source.scan(changed_hours)), state["next_load"]
            )
        else:
            hours = F.explode(F.lit(changed_hours).cast("array<timestamp_ntz>")).alias(
                BATCH_HOUR
            )
            summary_df = self.summarise(self.source.scan(changed_hours))
            self.table.replace(spark.range(1).select(hours), summary_df)
        state_store.write({"versions": versions, "next_load": new_load_id()})
        return self.table.read()
