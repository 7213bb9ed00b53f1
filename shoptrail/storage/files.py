"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# By default, a file stream skips new files that are more than a week older than the latest file.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d"}
# Most of the stored data is hexadecimal IDs, which the default codec cannot compress.
COMPRESSION = "zstd"
# Java exceptions raised when reading a partially written file.
_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.hadoop_path = self._path_class(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self.file_system.isDirectory(self.hadoop_path)

    def create(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def has(self, name: str) -> bool:
        return self.file_system.exists(self._child(name))

    def has_match(self, pattern: str) -> bool:
        return len(self.file_system.globStatus(self._child(pattern)) or ()) > 0

    def subfolders(self) -> list[str]:
        entries = self.file_system.listStatus(self.hadoop_path)
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self.file_system.create(self._child(name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self, name: str) -> bytes:
        stream = self.file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def _child(self, name: str):
        return self._path_class(self.hadoop_path, name)


class JsonStateStore:
    """Persists a small JSON object between job runs. The initial state is empty.

    Writes alternate between two files, so an interrupted write leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self._folder = Folder(spark, folder)
        self._files = (f"{name}-even.json", f"{name}-odd.json")

    def read(self) -> dict:
        return self._latest()[1]

    def write(self, state: dict) -> None:
        version = self._latest()[0] + 1
        self._folder.write_bytes(
            self._files[version % 2], json.dumps([version, state]).encode()
        )

    def _latest(self) -> tuple[int, dict]:
        versions = {0: {}}
        for name in filter(self._folder.has, self._files):
            try:
                versions.update([json.loads(self._folder.read_bytes(name))])
            except ValueError:
                continue
            except Py4JJavaError as error:
                if (
                    error.java_exception.getClass().getSimpleName()
                    not in _PARTIAL_WRITE_ERRORS
                ):
                    raise
        return max(versions.items())


def unique_path(parent: str, label: str) -> str:
    return f"{parent}/{label}-{uuid4().hex}"


@contextmanager
def own_folder(
    spark: SparkSession, parent: str, label: str, *, keep_on_error: bool = False
) -> Iterator[str]:
    """Yield a unique temporary folder path under ``parent``, and delete the folder on exit."""
    path = unique_path(parent, label)
    succeeded = False
    try:
        yield path
        succeeded = True
    finally:
        if succeeded or not keep_on_error:
            temp_folder = Folder(spark, path)
            temp_folder.file_system.delete(temp_folder.hadoop_path, True)
