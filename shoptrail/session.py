"""Spark session helpers. Jobs also support externally created sessions in any time zone."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON objects may contain duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Recording a Python call site for every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many short queries, so cache generated code and avoid artifact isolation overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Per (session, config key): the original value under None, then each active scope's override.
_scoped_values: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_scopes_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("shoptrail")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the number of task slots."""
    return max(task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    Scopes may overlap across threads: exiting one preserves the overrides of those still active.
    """
    scope_token = object()
    try:
        with _scopes_lock:
            for key, value in settings.items():
                previous_value = spark.conf.get(key, None)
                spark.conf.set(key, value)
                _scoped_values.setdefault((spark, key), {None: previous_value})[
                    scope_token
                ] = value
        yield
    finally:
        with _scopes_lock:
            for key in settings:
                _remove_scoped_setting(spark, key, scope_token)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that they share cluster resources."""
    with ThreadPoolExecutor() as pool:
        futures = [_submit(pool, spark, action) for action in actions]
        return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession, actions: Iterable[Callable[[Callable[[], None]], None]]
) -> None:
    """Run actions in order, overlapping each action's setup with the previous action.

    Each action receives a callable that blocks until the previous one ends and raises if it failed.
    """
    with ThreadPoolExecutor(2) as pool:
        previous = pool.submit(lambda: None)
        for action in actions:
            current = _submit(pool, spark, partial(action, previous.result))
            previous.result()
            previous = current
        previous.result()


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], T]
) -> Future[T]:
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))


def _remove_scoped_setting(spark: SparkSession, key: str, scope_token: object) -> None:
    values = _scoped_values.get((spark, key), {})
    if scope_token not in values:
        return
    del values[scope_token]
    if len(values) == 1:
        del _scoped_values[spark, key]
    *_, value = values.values()
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)
