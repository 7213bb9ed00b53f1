"""Registry of all ready-to-run queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans import (
    behaviour,
    core,
    dashboard,
    intake,
    models,
    monitoring,
    operations,
    purchases,
    sales,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    intake,
    monitoring,
    core,
    purchases,
    operations,
    dashboard,
    sales,
    behaviour,
    streams,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in AREAS
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
