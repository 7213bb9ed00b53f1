"""Write web pages as WARC records into ZIP packages with a WACZ-style layout.

A package contains one archive of individually gzipped records and its CDXJ index. Both are stored
without ZIP compression, so any record can be read by its byte range.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zipfile
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.joins import join_by_id, with_group_aggregates
from shoptrail.llm.zip_ranges import file_system
from shoptrail.storage.scratch import materialize

ARCHIVE_NAME = "data.warc.gz"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Each task buffers the index of its current package in memory.
_RECORDS_PER_PACKAGE = 200_000


def write_packages(
    pages: DataFrame,
    output_dir: str,
    revisit_bytes: int = 0,
    package_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive (page_id, url, html) in ``output_dir`` and return (package, n_records) per file.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the largest ``page_id`` is
    written as a response and the others as revisits of it. Null html becomes an empty payload, and
    a missing URL becomes ``about:blank``. Null IDs rank lowest. Duplicate rows are all written.

    Each task attempt writes separate files. The result is materialized and lists only files from
    successful attempts, so use it as the manifest to avoid reading duplicates after executor loss.
    """
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(nullif(string(url), ''), 'about:blank') AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).withColumn("sha256", F.unhex(F.sha2("payload", 256)))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for first_row in rows:
            package = f"{output_dir}/{uuid.uuid4().hex}.wacz"
            count = _write_package(
                package, chain([first_row], rows), package_bytes, captured_at
            )
            yield pa.record_batch({"package": [package], "n_records": [count]})

    joined = join_by_id(pages, _find_revisits(pages, revisit_bytes), "left", "page_id")
    records = joined.withColumn("original", _original_page_id()).drop("originals")
    return materialize(
        records.mapInArrow(write_partition, "package string, n_records long")
    )


def sha1_base32(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _find_revisits(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """For each page ID with a revisit, map the payload's SHA-256 to the response's page ID.

    SHA-256 is the deduplication key because SHA-1 is vulnerable to collision attacks.
    """
    candidates = pages.where(F.length("payload") >= revisit_bytes)
    digests = materialize(candidates.select("page_id", "sha256"))
    original = F.max("page_id").alias("original")
    groups = with_group_aggregates(
        digests, "sha256", "page_id", original, having=F.count("*") > 1
    )
    originals = F.map_from_entries(F.collect_set(F.struct(F.hex("sha256"), "original")))
    revisits = groups.where("NOT page_id <=> original")
    return revisits.groupBy("page_id").agg(originals.alias("originals"))


def _original_page_id() -> Column:
    return F.try_element_at("originals", F.hex("sha256"))


def _write_package(
    package: str, pages: Iterator[dict], limit: int, captured_at: datetime
) -> int:
    """Write pages until the byte or record limit is reached and return the number written."""
    filesystem, path = file_system(package)
    filesystem.create_dir(path.rpartition("/")[0])
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    cdx_timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index, offset = [], 0
    with filesystem.open_output_stream(path) as stream, zipfile.ZipFile(
        stream, "w"
    ) as zf:
        with zf.open(f"archive/{ARCHIVE_NAME}", "w", force_zip64=True) as archive:
            for page in pages:
                url = quote(page["url"], safe=punctuation)
                length = archive.write(
                    gzip.compress(_serialize_record(page, url, date), 1, mtime=0)
                )
                entry = {
                    "url": url,
                    "offset": offset,
                    "length": length,
                    "filename": ARCHIVE_NAME,
                }
                index.append(f"{_surt_key(url)} {cdx_timestamp} {json.dumps(entry)}\n")
                offset += length
                if offset >= limit or len(index) == _RECORDS_PER_PACKAGE:
                    break
        zf.writestr("indexes/index.cdxj", "".join(sorted(index)))
        resources = [
            {"path": info.filename, "bytes": info.file_size} for info in zf.infolist()
        ]
        manifest = {"profile": "data-package", "created": date, "resources": resources}
        zf.writestr("datapackage.json", json.dumps(manifest))
    return len(index)


def _serialize_record(page: dict, url: str, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["original"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = (
        http
        + b"Content-Length: %d\r\n\r\n" % len(payload)
        + (b"" if is_revisit else payload)
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["sha256"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["original"], page["sha256"])
    head = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (head.encode(), block)


def _record_id(page_id: int | None, sha256: bytes) -> str:
    """Return a deterministic ID, so a task can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {sha256.hex()}').urn}>"


def _surt_key(url: str) -> str:
    """Return the URL in SURT form, with its host reversed, e.g. ``com,example)/path``."""
    host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return ",".join(reversed(host.removeprefix("www.").split("."))) + ")/" + path
