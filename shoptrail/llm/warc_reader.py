"""Read WARC records directly from ZIP packages, such as WACZ files, without extracting them.

Each of the three steps returns a DataFrame: package members, record locations from the indexes,
and records. Filter the locations before the last step to fetch a subset of records. Indexes and
archives are both read by byte range, so one large package is split across many tasks.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.joins import salted_join
from shoptrail.llm.warc_writer import sha1_base32
from shoptrail.llm.zip_ranges import (
    DEFLATED,
    STORED,
    iter_members,
    open_random_access,
    read_range,
)
from shoptrail.session import shuffle_tasks
from shoptrail.storage.scratch import materialize

ARCHIVE_PATTERN = r"\.warc(\.gz)?$"
INDEX_PATTERN = r"\.cdxj?(\.gz)?$"
RANGE_BYTES = 2 << 20

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_DEFLATE_FORMAT = -zlib.MAX_WBITS
_READ_BYTES = 1 << 18
_RECORD_SCHEMA = pa.schema(
    [
        ("package", pa.string()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("http_headers", pa.string()),
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
    ]
)


def find_packages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``.wacz`` and ``.zip`` files in a directory as ``package`` paths."""
    options = {"pathGlobFilter": "*.{wacz,zip}", "recursiveFileLookup": "true"}
    return spark.read.load(input_dir, format="binaryFile", **options).selectExpr(
        "path AS package"
    )


def read_packages(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read all indexed records from the packages. See ``read_records`` for the output."""
    return read_records(
        locate_records(list_members(packages), range_bytes), range_bytes
    )


def list_members(packages: DataFrame) -> DataFrame:
    """Return (package, name, method, offset, size) from each ``package``'s central directory.

    Null and duplicate paths are dropped. A corrupt file fails the job with its path in the error.
    """

    def read_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            with open_random_access(row["package"]) as file:
                try:
                    members = [row | member._asdict() for member in iter_members(file)]
                except ValueError as error:
                    raise ValueError(
                        f"{row['package']} is no sound ZIP file: {error}"
                    ) from error
            if members:
                yield pa.RecordBatch.from_pylist(members)

    paths = packages.select("package").dropna()
    paths = paths.repartition(
        shuffle_tasks(packages.sparkSession), "package"
    ).distinct()
    schema = "package string, name string, method long, offset long, size long"
    return materialize(paths.mapInArrow(read_members, schema))


def locate_records(members: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return (package, url, offset, length) for each record in the CDXJ indexes among ``members``.

    Offsets are relative to the start of the package. An index may be gzipped or deflated. To avoid
    silently dropping records, the job fails if a package has archives but no index, or if an index
    line does not point into an archive stored without ZIP compression.
    """
    is_index, is_archive = (
        F.col("name").rlike(regex) for regex in (INDEX_PATTERN, ARCHIVE_PATTERN)
    )
    flagged = members.withColumn(
        "indexed", F.max(is_index).over(Window.partitionBy("package"))
    )
    if unindexed := flagged.where(is_archive & ~F.col("indexed")).first():
        raise ValueError(f"{unindexed.package} has no CDXJ index")

    entry_schema = "url string, filename string, offset string, length string"
    entry = F.from_json(F.regexp_extract("line", r"^\S+ \S+ (\{.*)", 1), entry_schema)
    lines = _read_index_lines(members.where(is_index), range_bytes)
    lines = lines.where(~F.col("line").rlike(r"^(!|\s*$)"))
    entries = lines.select("package", entry.alias("entry")).select("package", "entry.*")
    archives = members.where(is_archive & (F.col("method") == STORED)).selectExpr(
        "package",
        "regexp_replace(name, '^archive/', '') AS filename",
        "offset AS origin",
        "size",
    )
    offset, length = (F.col(name).try_cast("long") for name in ("offset", "length"))
    in_bounds = (offset >= 0) & (length > 0) & (offset + length <= F.col("size"))
    error = F.raise_error(
        F.concat("package", F.lit(" has an index line outside its archives"))
    )
    return entries.join(archives, ["package", "filename"], "left").select(
        "package",
        "url",
        F.when(in_bounds, F.col("origin") + offset).otherwise(error).alias("offset"),
        length.alias("length"),
    )


def read_records(locations: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Fetch the records at (package, offset, length), coalescing nearby ranges into one read.

    The payload is the raw body for an HTTP message, otherwise the record's whole content block.
    ``payload_digest`` is the base32 SHA-1 of the bytes read. Both are null for a revisit; see
    ``resolve_revisits``. Missing headers are null, and a corrupt record fails the job.
    """

    def fetch_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            spans = [
                (span["offset"], span["offset"] + span["length"])
                for span in row["spans"]
            ]
            base, end = spans[0][0], max(stop for _, stop in spans)
            with open_random_access(row["package"]) as file:
                data = read_range(file, base, end - base)
            records = [
                _parse_record(data[start - base : stop - base]) for start, stop in spans
            ]
            columns = [[row["package"]] * len(records), *map(list, zip(*records))]
            yield pa.record_batch(columns, schema=_RECORD_SCHEMA)

    ranges = (
        locations.withColumn("range", F.floor(F.col("offset") / range_bytes))
        .repartition(shuffle_tasks(locations.sparkSession), "package", "range")
        .groupBy("package", "range")
        .agg(F.sort_array(F.collect_set(F.struct("offset", "length"))).alias("spans"))
    )
    schema = (
        "package string, headers map<string, string>, http_headers string, payload binary, "
        "payload_digest string"
    )
    return ranges.mapInArrow(fetch_ranges, schema).selectExpr(
        "headers['warc-record-id'] AS record_id",
        "headers['warc-type'] AS record_type",
        "headers['warc-refers-to'] AS refers_to",
        "try_cast(headers['warc-page-id'] AS bigint) AS page_id",
        "headers['warc-target-uri'] AS url",
        "*",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record a row ``refers_to``, or null.

    ``records`` is scanned twice, so prune it to the required columns and materialize it first.
    """
    originals = records.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.any_value(F.struct(*columns)).alias("original")
    )
    revisits = records.where("refers_to IS NOT NULL")
    resolved = salted_join(revisits, originals, "refers_to", "record_id", "left")
    return records.where("refers_to IS NULL").unionByName(
        resolved, allowMissingColumns=True
    )


def _read_index_lines(indexes: DataFrame, range_bytes: int) -> DataFrame:
    """Return (package, line), splitting plain indexes by range and streaming compressed ones."""

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in _iter_rows(batches):
            with open_random_access(split["package"]) as file:
                for lines in _read_split_lines(file, split):
                    columns = {
                        "package": [split["package"]] * len(lines),
                        "line": lines,
                    }
                    yield pa.record_batch(
                        columns, pa.schema(dict.fromkeys(columns, pa.string()))
                    )

    is_splittable = (F.col("method") == STORED) & ~F.col("name").endswith(".gz")
    last_start = F.when(is_splittable, F.col("size") - 1).otherwise(0)
    splits = (
        indexes.where("size > 0")
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(range_bytes)))
        )
        .withColumn("stop", F.when(is_splittable, F.col("start") + range_bytes))
        .repartition(shuffle_tasks(indexes.sparkSession), "package", "name", "start")
    )
    return splits.mapInArrow(read_splits, "package string, line string")


def _read_split_lines(file: pa.NativeFile, split: dict) -> Iterator[list[str]]:
    """Yield batches of lines that begin in ``[start, stop)``. A null ``stop`` reads to the end."""
    # Read the preceding byte to tell whether a line begins exactly on the split boundary.
    position = max(0, split["start"] - 1)
    chunks = (
        read_range(
            file, split["offset"] + offset, min(_READ_BYTES, split["size"] - offset)
        )
        for offset in range(position, split["size"], _READ_BYTES)
    )
    if split["method"] == DEFLATED:
        chunks = _decompress_chunks(chunks, _DEFLATE_FORMAT)
    if split["name"].endswith(".gz"):
        chunks = _decompress_chunks(chunks, _GZIP_FORMAT)

    for lines in _split_lines(chunks):
        batch = []
        for line in lines:
            if split["stop"] is not None and position >= split["stop"]:
                yield batch
                return
            if position >= split["start"]:
                batch.append(line.decode(errors="replace"))
            position += len(line) + 1
        yield batch


def _split_lines(chunks: Iterable[bytes]) -> Iterator[list[bytes]]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield lines
    yield [partial_line]


def _decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise ValueError("a compressed index is cut short")


def _parse_record(
    record: bytes,
) -> tuple[list[tuple[str, str]], str | None, bytes | None, str | None]:
    """Return the WARC headers with lowercased names, HTTP headers, payload and payload digest."""
    if record.startswith(_GZIP_MAGIC):
        record = gzip.decompress(record)
    raw_headers, _, body = record.partition(b"\r\n\r\n")
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError(f"no complete WARC record: {record[:80]!r}")

    http_headers, payload = None, body[:length]
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_headers, _, payload = payload.partition(b"\r\n\r\n")
        http_headers = raw_http_headers.decode("latin-1")
    if headers.get("warc-type") == "revisit":
        return list(headers.items()), http_headers, None, None
    return list(headers.items()), http_headers, payload, sha1_base32(payload)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())
