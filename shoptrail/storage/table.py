"""A Parquet table with idempotent appends and upserts that can be retried after a crash.

Plain Parquet has no transactions, so two mechanisms are used instead. Every row is stamped with its
load ID, which lets a retried append replace the previous attempt's output. Rewrites are first
staged in a journal folder next to the table, so an interrupted one can be completed later. A table
supports one writer at a time, and readers may see a partially applied rewrite.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from hashlib import sha256
from secrets import randbits
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.time import epoch
from shoptrail.operators.lookup import matching, split_by_bloom_filter
from shoptrail.schemas import BATCH_HOUR
from shoptrail.session import scoped_settings, shuffle_tasks, task_slots
from shoptrail.storage.files import COMPRESSION, FILE_STREAM_OPTIONS, Folder, own_folder
from shoptrail.storage.journal import Journal, PartitionRewrite

LOAD_ID = "load_id"

# Skip the pre-write shuffle if the file count is at most this multiple of (partitions + tasks).
_FILES_IN_PLACE = 3


def new_load_id() -> str:
    return uuid4().hex


@dataclass(frozen=True)
class Partitioning:
    """A partition column derived by casting the timestamp column ``source`` to ``data_type``.

    Partitions are time-based, so their number does not grow with data volume.
    """

    column: str
    data_type: str
    source: str

    def value(self) -> Column:
        return F.coalesce(self.source, epoch()).cast(self.data_type).alias(self.column)

    def folder(self, value: object) -> str:
        """Return the folder name that Spark uses for a partition value."""
        return f"{self.column}={quote(str(value), safe=' ')}"

    def is_among(self, values: Iterable[object]) -> Column:
        """Build an IN predicate that supports partition pruning."""
        literals = ", ".join(f"CAST('{value}' AS {self.data_type})" for value in values)
        return F.expr(f"{self.column} IN ({literals})") if literals else F.lit(False)

    def values_in(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df`` as strings."""
        distinct_df = df.select(self.value()).distinct()
        return {
            value
            for (value,) in distinct_df.selectExpr(f"string({self.column})").collect()
        }

    def is_grouped(self, df: DataFrame) -> bool:
        """Return whether writing ``df`` without a shuffle produces few files. Scans one column."""
        with scoped_settings(df.sparkSession, _get_split_settings(df.sparkSession)):
            files_df = df.select(
                self.value(), F.spark_partition_id().alias("task")
            ).distinct()
            min_files = F.count_distinct(self.column) + F.zeroifnull(F.max("task"))
            return files_df.agg(F.count("*") <= _FILES_IN_PLACE * min_files).first()[0]


BY_BATCH_HOUR = Partitioning(BATCH_HOUR, "timestamp_ntz", BATCH_HOUR)


def daily_partitioning(timestamp_col: str) -> Partitioning:
    return Partitioning("day", "date", timestamp_col)


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that run partition discovery with one task per slot, not one per folder."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            task_slots(spark)
        )
    }


def _get_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for as many input splits as shuffle partitions, so tasks sort in memory."""
    return {"spark.sql.files.minPartitionNum": str(shuffle_tasks(spark))}


class Table:
    """A Parquet table with a fixed schema. A table that was never written reads as empty.

    Rows are shuffled by partition column before a write, unless the caller sets ``grouped`` to
    indicate that they are already clustered by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partitioning = partitioning
        self.sort_by = tuple(sort_by)
        self._stored_schema = StructType.fromDDL(schema)
        self.columns = self._stored_schema.fieldNames()
        self._stored_schema.add(LOAD_ID, "string")
        if partitioning and partitioning.column not in self.columns:
            self._stored_schema.add(partitioning.column, partitioning.data_type)
        self._journal = Journal(spark, self.path)

    def exists(self) -> bool:
        return Folder(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        return self.scan().select(*self.columns)

    def scan(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read rows with their load ID and partition column.

        If ``partitions`` is given, only those partitions are listed.
        """
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            root = Folder(self.spark, self.path)
            folder_names = (self.partitioning.folder(value) for value in partitions)
            paths = [f"{self.path}/{name}" for name in folder_names if root.has(name)]
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        with scoped_settings(self.spark, get_listing_settings(self.spark)):
            return reader.parquet(*paths)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return rows that match ``keys`` on its columns. Other partitions are not fully read."""
        partitions = self._partitions_with(keys) if self.partitioning else None
        return matching(self.scan(partitions), keys).select(*self.columns)

    def replaced(
        self, existing_df: DataFrame, keys: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        """Return ``existing_df`` with the rows that match ``keys`` replaced by ``updates_df``.

        Nothing is written. Tables partitioned by batch hour are large, so a Bloom filter lets
        their unaffected rows bypass the join.
        """
        if self.partitioning != BY_BATCH_HOUR:
            return existing_df.join(keys, keys.columns, "left_anti").unionByName(
                updates_df
            )
        candidates_df, unmatched_df = split_by_bloom_filter(existing_df, keys)
        merged_df = candidates_df.join(keys, keys.columns, "left_anti").unionByName(
            updates_df
        )
        return unmatched_df.unionByName(merged_df.hint("rebalance", BATCH_HOUR))

    def partition_versions(self) -> dict[str, str]:
        """Return a digest of each partition's file names, which changes with every write."""
        digests = defaultdict(sha256)
        for file_uri in sorted(self.scan().inputFiles()):
            *_, folder, file_name = file_uri.split("/")
            # The partition value is URL-encoded twice: in the folder name and again in the URI.
            digests[unquote(unquote(folder)).partition("=")[2]].update(
                file_name.encode()
            )
        return {value: digest.hexdigest()[:16] for value, digest in digests.items()}

    def stream(self) -> DataFrame:
        """Stream rows from new files. A rewritten partition is emitted again in full."""
        Folder(self.spark, self.path).create()
        reader = self.spark.readStream.schema(self._stored_schema).options(
            **FILE_STREAM_OPTIONS
        )
        with scoped_settings(self.spark, get_listing_settings(self.spark)):
            return reader.option("ignoreMissingFiles", True).parquet(self.path)

    def overwrite(self, df: DataFrame, *, grouped: bool = False) -> None:
        """Overwrite the whole table with ``df``, which must not be derived from this table."""
        self.recover()
        self._write(self._stamped(df, new_load_id()), "static", grouped)

    def append(
        self, df: DataFrame, load_id: str | None = None, *, grouped: bool = False
    ) -> None:
        """Append rows. Retrying with the same ``load_id`` replaces the previous attempt."""
        self.recover()
        stamped_df = self._stamped(df, load_id or new_load_id())
        if load_id is None or self._journal.begin_append(load_id):
            self._write(stamped_df, None, grouped)
        else:
            self._replace_matches(
                stamped_df, stamped_df.select(LOAD_ID).distinct(), load_id
            )

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], load_id: str | None = None
    ) -> None:
        """Insert ``df``, replacing existing rows with the same key and keeping all others."""
        self.replace(df.select(*key_cols), df, load_id)

    def replace(
        self, keys: DataFrame, df: DataFrame, load_id: str | None = None
    ) -> None:
        """Delete the rows that match ``keys`` on its columns, and insert ``df``.

        Only affected partitions are rewritten. Both DataFrames may be derived from this table.
        Both are evaluated twice, so materialize them first if they are expensive to compute.
        """
        self.recover()
        load_id = load_id or new_load_id()
        self._replace_matches(self._stamped(df, load_id), keys, load_id)

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows that match ``keys`` on its columns."""
        self.replace(keys, self._no_rows())

    def merge(
        self, keys: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], load_id: str
    ) -> None:
        """Replace the rows that match ``keys`` with the result of applying ``merge_fn`` to them.

        The matching partitions are looked up only once.
        """
        self.recover()
        matched_partitions = self._partitions_with(keys)
        merged_df = merge_fn(
            matching(self.scan(matched_partitions), keys).select(*self.columns)
        )
        self._replace_matches(
            self._stamped(merged_df, load_id), keys, load_id, matched_partitions
        )

    def overwrite_partitions(
        self, df: DataFrame, to_clear: Iterable[object] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, and clear those listed in ``to_clear``.

        ``df`` is evaluated twice and must not be derived from this table. To recover from an
        interruption, retry the call.
        """
        self.recover()
        self._write_partitions(self._stamped(df, new_load_id()), to_clear)

    def clear_partition(self, value: object) -> None:
        """Overwrite one partition with an empty DataFrame."""
        folder = f"{self.path}/{self.partitioning.folder(value)}"
        self._no_rows().drop(self.partitioning.column).write.mode("overwrite").parquet(
            folder
        )

    def has_applied(self, load_id: str) -> bool:
        """Complete any pending rewrite, then return whether ``load_id`` has rewritten the table.

        Jobs that increment stored counts check this first to avoid double-counting replays.
        """
        self.recover()
        return self._journal.has_applied(load_id)

    def recover(self) -> None:
        """Complete an interrupted rewrite. Call this before deriving rows from the table."""
        rewrite = self._journal.pending()
        if rewrite is not None:
            self._write_partitions(self._read_staged(rewrite.staged), rewrite.emptied)
            self._journal.complete(rewrite)

    def _replace_matches(
        self,
        stamped_df: DataFrame,
        keys: DataFrame,
        load_id: str,
        matched: set[str] | None = None,
    ) -> None:
        affected = None
        if self.partitioning and self.exists():
            matched = self._partitions_with(keys) if matched is None else matched
            affected = matched | self.partitioning.values_in(stamped_df)
        self._rewrite(
            self.replaced(self.scan(affected), keys, stamped_df),
            affected or set(),
            load_id,
        )

    def _partitions_with(self, keys: DataFrame) -> set[str]:
        """Return the partitions that may contain ``keys``.

        They are derived from the keys when possible, and otherwise from a column-pruned scan.
        """
        if not self.exists():
            return set()
        if self.partitioning.source not in keys.columns:
            keys = matching(self.scan(), keys)
        return self.partitioning.values_in(keys)

    def _rewrite(
        self, stamped_df: DataFrame, partitions: set[str], load_id: str
    ) -> None:
        """Stage ``stamped_df``, overwrite its partitions and clear any others in ``partitions``."""
        with own_folder(
            self.spark, self._journal.path, "staged", keep_on_error=True
        ) as staged:
            stamped_df.write.parquet(staged, compression=COMPRESSION)
            if partitions:
                partitions = partitions - self.partitioning.values_in(
                    self._read_staged(staged)
                )
            self._journal.announce(
                PartitionRewrite(load_id, staged, emptied=sorted(partitions))
            )
            self.recover()

    def _write_partitions(
        self, stamped_df: DataFrame, to_clear: Iterable[object]
    ) -> None:
        grouped = self.partitioning == BY_BATCH_HOUR and BY_BATCH_HOUR.is_grouped(
            stamped_df
        )
        self._write(stamped_df, "dynamic", grouped)
        for value in to_clear:
            self.clear_partition(value)

    def _read_staged(self, path: str) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(path)

    def _stamped(self, df: DataFrame, load_id: str) -> DataFrame:
        stamped_df = df.select(*self.columns, F.lit(load_id).alias(LOAD_ID))
        if self.partitioning and self.partitioning.column not in self.columns:
            stamped_df = stamped_df.select("*", self.partitioning.value())
        return stamped_df

    def _no_rows(self) -> DataFrame:
        nulls = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in self._stored_schema
        ]
        return self.spark.range(1).select(*nulls).limit(0)

    def _write(self, df: DataFrame, overwrite_mode: str | None, grouped: bool) -> None:
        with scoped_settings(
            self.spark, _get_split_settings(self.spark) if grouped else {}
        ):
            self._writer(df, overwrite_mode, grouped).parquet(
                self.path, compression=COMPRESSION
            )

    def _writer(
        self, df: DataFrame, overwrite_mode: str | None, grouped: bool
    ) -> DataFrameWriter:
        """Build the writer. Rebalancing coalesces small partitions and splits large ones."""
        partition_cols = [self.partitioning.column] if self.partitioning else []
        output_df = df if grouped else df.hint("rebalance", *partition_cols)
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(*partition_cols, *self.sort_by)
        writer = output_df.write.partitionBy(*partition_cols)
        if overwrite_mode is None:
            # With the default attempt ID, this job would commit a killed job's leftover output.
            attempt_options = {"mapreduce.job.application.attempt.id": 1 + randbits(30)}
            return writer.mode("append").options(**attempt_options)
        return writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
