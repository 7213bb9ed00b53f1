"""Parse the paths of landed files and read their archive members and lines.

Collectors deliver ``<root>year=YYYY/month=MM/day=DD/hour=HH/<feed>.jsonl.zip``. A ``files``
DataFrame has the columns path, modified_at and content, whether read from a table or a folder.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.functions.time import epoch, hour_range, hours, utc_literal
from shoptrail.operators.frames import scalar_aggregate
from shoptrail.schemas import BATCH_HOUR, FEEDS
from shoptrail.session import shuffle_tasks
from shoptrail.sources import unzip
from shoptrail.storage.files import FILE_STREAM_OPTIONS

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(unzip)

ARCHIVE_NAMES = tuple(feed.archive_name for feed in FEEDS)

_PATH_PATTERN = r"year=(?!0000)[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/hour=([01][0-9]|2[0-3])/[\p{L}\p{Nd}_.]+\z"
_HOUR_FOLDER = "year=YYYY/month=MM/day=DD/hour=HH"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_landed_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Read the folders recursively. Path filters are pushed down before any file is opened."""
    return _normalize_file_columns(
        spark.read.format("binaryFile").load([*folders], recursiveFileLookup=True)
    )


def stream_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files as they land under a folder, reading each file once."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _normalize_file_columns(
        reader.load(folder, recursiveFileLookup=True, **FILE_STREAM_OPTIONS)
    )


def folder_of_path() -> Column:
    """Return the path's parent folder, or an empty string if the path has no slash."""
    return F.left(F.col("path"), F.length("path") - F.length(_file_name()) - 1)


def batch_hour_of_path() -> Column:
    """Parse the batch hour from the path, or return null if the path does not match the layout."""
    path_suffix = F.regexp_extract("path", _PATH_PATTERN, 0)
    timestamp_str = F.regexp_replace(
        path_suffix, r"\D+(\d+)\D+(\d+)\D+(\d+)\D+(\d+).*", "$1-$2-$3 $4:00"
    )
    return timestamp_str.try_cast("timestamp_ntz")


def is_archive() -> Column:
    """Check whether the file is one of the four feed archives in an hourly folder."""
    return _file_name().isin(*ARCHIVE_NAMES) & batch_hour_of_path().isNotNull()


def parse_paths(files: DataFrame) -> DataFrame:
    """Add a ``valid`` flag and, for valid paths, ``root``, the batch hour and ``file_name``."""
    is_valid = F.isnotnull(BATCH_HOUR)
    root = F.left(F.col("path"), F.length(folder_of_path()) - len(_HOUR_FOLDER))
    return files.withColumn(BATCH_HOUR, batch_hour_of_path()).withColumns(
        {
            "valid": is_valid,
            "root": F.when(is_valid, root),
            "file_name": F.when(is_valid, _file_name()),
        }
    )


def filter_by_hour_range(files: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter files to batch hours in ``[start, end)``."""
    hour = batch_hour_of_path()
    return files.where((hour >= utc_literal(start)) & (hour < utc_literal(end)))


def filter_by_batch_hours(
    files: DataFrame, batch_hours: Collection[datetime]
) -> DataFrame:
    """Filter files to the given batch hours. A substring prefilter avoids parsing most other paths."""
    path_fragments = (f"{hour:/month=%m/day=%d/hour=%H/}" for hour in batch_hours)
    substring_matches = F.array(
        F.lit(False), *map(F.col("path").contains, path_fragments)
    )
    is_requested_hour = (
        batch_hour_of_path().cast("string").isin([*map(str, batch_hours)])
    )
    return files.where(F.array_max(substring_matches) & is_requested_hour)


def find_missing_archives(
    files: DataFrame, batch_hours: Collection[datetime] = ()
) -> DataFrame:
    """Find missing archives per known root over the range of ``batch_hours``, or of ``files`` if empty."""
    landed = (
        parse_paths(files)
        .where("valid")
        .groupBy("root", BATCH_HOUR)
        .agg(F.collect_set(F.when(is_archive(), F.col("file_name"))).alias("names"))
    )
    if batch_hours:
        first_hour = utc_literal(min(batch_hours))
        last_hour = utc_literal(max(batch_hours))
    else:
        first_hour = scalar_aggregate(landed, F.min(BATCH_HOUR))
        last_hour = scalar_aggregate(landed, F.max(BATCH_HOUR))
    root_ranges = (
        landed.select("root")
        .distinct()
        .withColumns({"first": first_hour, "last": last_hour})
    )
    # Explode by day first to keep the arrays small even if an outlier path is years out of range.
    days = root_ranges.withColumn(
        "day", F.explode(F.sequence("first", "last", hours(24)))
    )
    day_hours = hour_range("day", F.least(F.col("day") + hours(23), "last"))
    expected = days.select("root", F.explode(day_hours).alias(BATCH_HOUR))
    missing_names = F.array_except(
        F.lit(list(ARCHIVE_NAMES)), F.coalesce("names", F.array())
    )
    return expected.join(landed, ["root", BATCH_HOUR], "left").select(
        "root", BATCH_HOUR, F.explode(missing_names).alias("file_name")
    )


def build_manifest(files: DataFrame) -> DataFrame:
    """List every member of each readable archive with its raw table and line count."""
    return (
        _route_to_tables(_extract_chunks(files, with_lines=False))
        .where(F.isnotnull("member"))
        .groupBy("path", "member", BATCH_HOUR, "table_name")
        .agg(F.sum("line_count").alias("line_count"))
    )


def read_raw_lines(files: DataFrame) -> DataFrame:
    """Return one row per line, as bytes without the line feed, with its source, hour and raw table.

    An empty member yields one row with a null line, and an unreadable archive one with a null
    member. Each archive is unzipped by a single task, so its lines are repartitioned in chunks
    before any expensive processing.
    """
    num_partitions = shuffle_tasks(files.sparkSession)
    chunks = _extract_chunks(files, with_lines=True).repartition(
        num_partitions, "path", "member", "lines_before"
    )
    metadata_columns = ["path", "folder", "member", BATCH_HOUR, "table_name"]
    return (
        _route_to_tables(chunks)
        .select(
            *metadata_columns,
            "lines_before",
            F.posexplode_outer("lines").alias("offset", "line"),
        )
        .selectExpr(*metadata_columns, "lines_before + offset + 1 AS line_no", "line")
    )


def read_text_lines(files: DataFrame) -> DataFrame:
    """Return one row per line, as text without the line ending, or null for invalid UTF-8."""
    text = F.regexp_replace(line_text(), r"\r\z", "").alias("line")
    return (
        read_raw_lines(files)
        .where(F.isnotnull("line"))
        .select("path", "member", "line_no", BATCH_HOUR, "table_name", text)
    )


def line_text() -> Column:
    """Decode a raw line as UTF-8, or return null if the bytes are invalid."""
    return F.try_validate_utf8(F.col("line").cast("string"))


def _file_name() -> Column:
    return F.substring_index("path", "/", -1)


def _normalize_file_columns(binary_files: DataFrame) -> DataFrame:
    since_epoch = F.unix_micros("modificationTime") * F.expr(
        "INTERVAL '0.000001' SECOND"
    )
    return binary_files.select(
        F.col("_metadata.file_path").alias("path"),
        (epoch() + since_epoch).alias("modified_at"),
        "content",
    )


def _extract_chunks(files: DataFrame, with_lines: bool) -> DataFrame:
    archives = files.where(is_archive()).select("path", "content")
    unzip_fn = partial(unzip.unzip_batches, with_lines=with_lines)
    return archives.mapInArrow(unzip_fn, from_arrow_schema(unzip.CHUNK_SCHEMA))


def _route_to_tables(chunks: DataFrame) -> DataFrame:
    """Route each member to a raw table by its own name, regardless of the archive name."""
    table_name_cases = [
        F.when(F.col("member").contains(feed.name), feed.table_name) for feed in FEEDS
    ]
    return chunks.withColumns(
        {
            "folder": folder_of_path(),
            BATCH_HOUR: batch_hour_of_path(),
            "table_name": F.coalesce(*table_name_cases),
        }
    )
