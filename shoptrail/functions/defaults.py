"""Default values for nulls. Core and the marts contain no nulls."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from shoptrail.schemas import BATCH_HOUR, COLUMN_DEFAULTS


def or_default(column: str) -> str:
    """Return a SQL select expression that replaces nulls in the column with its default."""
    if column == BATCH_HOUR:
        return column
    default = COLUMN_DEFAULTS.get(column, "''")
    return f"coalesce({column}, {default}) AS {column}"


def with_defaults(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select feed columns, filling nulls with each column's default."""
    return df.selectExpr(*map(or_default, columns))
