"""Archive sources: files in hourly landing folders, or the rows of a table."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.schemas import ARCHIVE_SCHEMA
from shoptrail.sources import archives, tables
from shoptrail.storage.files import Folder

_YEAR_FOLDER = re.compile(r"year=([0-9]{4})\Z")
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class LandingFolder:
    spark: SparkSession
    folder: str

    def stream(self) -> DataFrame:
        return archives.stream_landed_files(self.spark, self.folder)

    def read(self, hours: Collection[datetime] | None = None) -> DataFrame:
        """Read all files, or only the given batch hours without listing other hours' folders."""
        if hours is None:
            return archives.read_landed_files(self.spark, self.folder)
        folders = [
            _GLOB_CHARACTER.sub(r"\\\g<0>", path)
            for path in self._find(self.folder, hours)
        ]
        if not folders:
            return self.spark.createDataFrame([], ARCHIVE_SCHEMA)
        return archives.filter_by_batch_hours(
            archives.read_landed_files(self.spark, *folders), hours
        )

    def _find(self, parent: str, hours: Collection[datetime]) -> Iterator[str]:
        for name in Folder(self.spark, parent).subfolders():
            if year_match := _YEAR_FOLDER.search(name):
                year_hours = (hour for hour in hours if hour.year == int(year_match[1]))
                paths = (
                    f"{parent}/{name}/{hour:month=%m/day=%d/hour=%H}"
                    for hour in year_hours
                )
                yield from (path for path in paths if Folder(self.spark, path).exists())
            elif not name.startswith((".", "_")):
                yield from self._find(f"{parent}/{name}", hours)


@dataclass(frozen=True)
class ArchiveTable:
    spark: SparkSession
    data_dir: str

    def stream(self) -> DataFrame:
        return tables.stream_archives(self.spark, self.data_dir)

    def read(self, hours: Collection[datetime] | None = None) -> DataFrame:
        """Read all files, or only those in the given batch hours."""
        files_df = tables.read_archives(self.spark, self.data_dir)
        return (
            files_df
            if hours is None
            else archives.filter_by_batch_hours(files_df, hours)
        )


ArchiveSource = LandingFolder | ArchiveTable
