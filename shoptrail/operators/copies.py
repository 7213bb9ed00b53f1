"""Collapse heavily duplicated rows into one row with a count for a join, then expand them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.frames import union_all
from shoptrail.operators.skew import HotKeys
from shoptrail.session import shuffle_tasks

# Number of identical rows that a row represents; null means one.
DUPLICATE_COUNT = "_copies"

_BLOCK_ROWS = 10_000


def collapse_duplicates(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Deduplicate hot-key rows, recording their counts in ``DUPLICATE_COUNT``."""
    regular_df, hot_df = hot_keys.split(df)
    return union_all(
        [
            regular_df,
            hot_df.groupBy(*df.columns).agg(F.count("*").alias(DUPLICATE_COUNT)),
        ]
    )


def expand_duplicates(
    df: DataFrame, partition_cols: Sequence[str], block_rows: int = _BLOCK_ROWS
) -> DataFrame:
    """Repeat each row ``DUPLICATE_COUNT`` times, in blocks distributed across tasks."""
    count = F.coalesce(DUPLICATE_COUNT, F.lit(1))
    block_end = F.least(F.col("_first") + block_rows - 1, count)
    return (
        df.withColumn(
            "_first", F.explode(F.sequence(F.lit(1), count, F.lit(block_rows)))
        )
        .repartition(shuffle_tasks(df.sparkSession), *partition_cols, "_first")
        .withColumn("_copy", F.explode(F.sequence("_first", block_end)))
        .drop(DUPLICATE_COUNT, "_first", "_copy")
    )
