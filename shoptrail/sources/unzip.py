"""Split ZIP members into lines in Python, as Spark has no ZIP reader. Other steps run in the JVM.

This module is shipped to the workers with the task, so it must not import from the package.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa

# One row per chunk of consecutive lines. An empty member yields one row with no lines, and an
# unreadable archive yields one row with a null member.
CHUNK_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("member", pa.string()),
        ("lines_before", pa.int64()),
        ("line_count", pa.int64()),
        ("lines", pa.list_(pa.binary())),
    ]
)
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

# Raised by zipfile and its codecs for truncated, corrupt, encrypted or unsupported archives.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unzip_batches(
    batches: Iterable[pa.RecordBatch], with_lines: bool
) -> Iterator[pa.RecordBatch]:
    """Unzip batches of (path, content) into size-bounded batches of line chunks."""
    chunks, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for member, lines_before, lines in iter_archive_chunks(content.as_py()):
                chunks.append(
                    (
                        path,
                        member,
                        lines_before,
                        len(lines),
                        lines if with_lines else [],
                    )
                )
                buffered_bytes += len(path) + len(lines) + sum(map(len, lines))
                if buffered_bytes >= BATCH_BYTES:
                    yield _to_record_batch(chunks)
                    chunks, buffered_bytes = [], 0
    if chunks:
        yield _to_record_batch(chunks)


def iter_archive_chunks(
    content: bytes,
) -> Iterator[tuple[str | None, int, list[bytes]]]:
    """Yield (member, lines_before, lines). Even a partly corrupt archive yields no lines."""
    archive = _open_if_valid(content)
    if archive is None:
        yield None, 0, []
        return
    for info in archive.infolist():
        lines_before = 0
        with archive.open(info) as member:
            while block := member.read(CHUNK_BYTES) + member.readline():
                lines = block.removesuffix(b"\n").split(b"\n")
                yield info.filename, lines_before, lines
                lines_before += len(lines)
        if lines_before == 0:
            yield info.filename, 0, []


def _open_if_valid(content: bytes) -> zipfile.ZipFile | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for info in archive.infolist():
            # Reading a member to EOF verifies its checksum.
            with archive.open(info) as member:
                while member.read(CHUNK_BYTES):
                    pass
    except _ARCHIVE_READ_ERRORS:
        return None
    return archive


def _to_record_batch(chunks: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*chunks)], schema=CHUNK_SCHEMA
    )
