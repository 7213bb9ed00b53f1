"""Top-N rows, ranks and exact percentiles without shuffling a large group into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.sequences import Sequences
from shoptrail.storage.scratch import materialize


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the window group limit before and after the shuffle, so few rows are shuffled even
    for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    return top_per_key(df, [key], order_by, 1, "_rank").drop("_rank")


def build_global_sequence(df: DataFrame, order_by: Sequence[str]) -> Sequences:
    """Order all rows as a single sequence, range-partitioned if it is too large for one task."""
    return Sequences.of(df.withColumn("_all", F.lit(0)), ["_all"], order_by)


def with_count_below(df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
    """For each given column, add the number of rows with a strictly smaller value.

    ``output_cols`` maps each input column to its count column. ``df`` is read several times.
    """
    result_df = df
    for input_col, output_col in output_cols.items():
        counts_below = (
            build_global_sequence(df.groupBy(input_col).count(), [input_col])
            .running_sum(output_col, "count")
            .rows()
            .select(input_col, (F.col(output_col) - F.col("count")).alias(output_col))
        )
        result_df = result_df.join(materialize(counts_below), input_col)
    return result_df


def exact_percentiles(
    df: DataFrame,
    key: str,
    value_col: str,
    fractions: Mapping[str, float],
    *agg_exprs: Column,
) -> DataFrame:
    """Compute linearly interpolated percentiles of ``value_col`` and any ``agg_exprs`` per key.

    Spark's built-in ``percentile`` buffers all values of a key in one task. Here the rows are
    numbered instead, and only the two nearest each percentile contribute.
    """

    def interpolate(fraction: float) -> Column:
        distance = F.abs(F.col("_position") - 1 - fraction * (F.col("_size") - 1))
        return F.sum(F.when(distance < 1, (1 - distance) * F.col(value_col)))

    numbered = Sequences.of(df, [key], [value_col]).position("_position")
    percentiles = [
        interpolate(fraction).alias(name) for name, fraction in fractions.items()
    ]
    sized_df = numbered.total("_size", F.sum, F.lit(1)).rows()
    return sized_df.groupBy(key).agg(*agg_exprs, *percentiles)
