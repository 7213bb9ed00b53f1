"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

The results survive executor loss, so a job never has to recompute them from its inputs.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shoptrail.storage.files import COMPRESSION, own_folder, unique_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path."""
    return unique_path(_scope.get() or _get_checkpoint_dir(spark), prefix)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that it is computed only once.

    This truncates the lineage like ``checkpoint()``, but still allows column pruning and gives
    Spark accurate size statistics for join planning. To use the result after the current scope
    exits, pass a ``path`` obtained from ``new_folder`` outside that scope.
    """
    spark = df.sparkSession
    path = path or new_folder(spark, "rows")
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch data in a temporary folder that is deleted on exit.

    DataFrames built inside the block must not be used after it.
    """
    with own_folder(spark, _scope.get() or _get_checkpoint_dir(spark), "scope") as path:
        token = _scope.set(path)
        try:
            yield
        finally:
            _scope.reset(token)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="shoptrail-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
