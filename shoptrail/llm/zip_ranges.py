"""Locate ZIP members using byte-range reads, without reading or extracting their contents."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs

STORED, DEFLATED = 0, 8


class _RecordFormat(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)


# ZIP record signatures and struct layouts. Unused fields are skipped as padding.
_EOCD = _RecordFormat(b"PK\x05\x06", "<4x8xIIH")
_ZIP64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<4x4xQ4x")
_ZIP64_EOCD = _RecordFormat(b"PK\x06\x06", "<4x36xQQ")
_CENTRAL_ENTRY = _RecordFormat(b"PK\x01\x02", "<4x4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<4x22xHH")
_ZIP64_EXTRA = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800


class Member(NamedTuple):
    """A ZIP member with ``size`` bytes of data at ``offset``, using compression ``method``."""

    name: str
    method: int
    offset: int
    size: int


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to a filesystem and a path within it."""
    parts = urlsplit(path)
    if not parts.scheme:
        return fs.LocalFileSystem(), os.path.abspath(path)
    if parts.scheme == "file":
        return fs.LocalFileSystem(), unquote(parts.path)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_random_access(path: str) -> pa.NativeFile:
    filesystem, fs_path = file_system(path)
    return filesystem.open_input_file(fs_path)


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    if offset < 0 or offset + size > file.size():
        raise ValueError(f"bytes {offset} to {offset + size} lie outside the file")
    return file.read_at(size, offset)


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield members from the central directory. Raise ValueError for corrupt or encrypted files."""
    directory = read_range(file, *_locate_central_directory(file))
    pos = 0
    while pos < len(directory):
        flags, method, size, file_size, *lengths, header_pos = _unpack(
            _CENTRAL_ENTRY, directory, pos
        )
        name_pos = pos + _CENTRAL_ENTRY.size
        extra_pos = name_pos + lengths[0]
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"member {name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        _, size, header_pos = _resolve_zip64_values(
            [file_size, size, header_pos], extra
        )

        # The local header's name and extra field lengths can differ from the central directory's.
        local_lengths = _read_record(file, _LOCAL_HEADER, header_pos)
        yield Member(
            name, method, header_pos + _LOCAL_HEADER.size + sum(local_lengths), size
        )
        pos = name_pos + sum(lengths)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's offset and size, using the ZIP64 EOCD record if present."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_size, tail_size)
    pos = max(0, len(tail) - _EOCD.size + len(_EOCD.signature))
    while (pos := tail.rfind(_EOCD.signature, 0, pos)) >= 0:
        size, offset, comment_length = _unpack(_EOCD, tail, pos)
        # The ZIP comment may also contain the signature, but only the real record ends at EOF.
        if pos + _EOCD.size + comment_length == len(tail):
            locator_pos = pos - _ZIP64_LOCATOR.size
            if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
                (zip64_eocd_pos,) = _unpack(_ZIP64_LOCATOR, tail, locator_pos)
                size, offset = _read_record(file, _ZIP64_EOCD, zip64_eocd_pos)
            return offset, size
    raise ValueError("no end of central directory")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the ZIP64 extra field."""
    num_sentinels = values.count(_ZIP64_SENTINEL)
    while num_sentinels and len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA and 8 * num_sentinels <= min(
            length, len(extra) - 4
        ):
            zip64_values = iter(struct.unpack_from(f"<{num_sentinels}Q", extra, 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values


def _read_record(
    file: pa.NativeFile, record_format: _RecordFormat, offset: int
) -> tuple:
    return _unpack(record_format, read_range(file, offset, record_format.size), 0)


def _unpack(record_format: _RecordFormat, data: bytes, pos: int) -> tuple:
    if pos + record_format.size > len(data) or not data.startswith(
        record_format.signature, pos
    ):
        raise ValueError(f"expected the ZIP record {record_format.signature!r}")
    return struct.unpack_from(record_format.layout, data, pos)
