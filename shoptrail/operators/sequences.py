"""Skew-tolerant window functions over groups of any size.

A standard window processes each group in one task, and a single bot session can hold a third of all
events. ``Sequences`` uses standard windows for regular groups, all sharing one shuffle. Hot groups
are range-partitioned into slices instead. The same windows run per slice, and a small per-slice
summary carries the window state across slice boundaries. Both paths give the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.functions.time import epoch_micros
from shoptrail.operators.skew import HotKeys, find_hot_keys
from shoptrail.storage.scratch import materialize

# Increases monotonically in each group's sort order, possibly with gaps.
POSITION = "_place"

_SLICE = "_slice"
_VALUE = "_value"
_CARRY = "_carry"

Aggregate = Callable[[Column | str], Column]

# Merge a slice's running aggregate with the carry from earlier slices (null for the first slice).
_CARRY_COMBINERS = {
    F.sum: lambda slice_sum, carry: slice_sum + F.zeroifnull(carry),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class Sequences:
    """Rows in a fixed order within groups. Every method returns a new instance."""

    keys: tuple[str, ...]
    # The regular groups, their sort columns, and the columns retained only for sorting.
    whole: DataFrame
    order: tuple[str, ...]
    spare: tuple[str, ...]
    # The hot groups, sorted by ``POSITION``, and whether they have been repartitioned by slice.
    sliced: DataFrame | None = None
    slices: int = 1
    is_dealt_out: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot_keys: HotKeys | None = None,
        keep_cols: Sequence[str] | None = None,
    ) -> Sequences:
        """Group ``df`` by ``keys`` and sort each group by ``order_by``, ascending.

        ``hot_keys`` is detected on the first key unless given; pass it when ``df`` is expensive to
        compute. ``keep_cols`` lists the non-key columns to retain, by default all of them.
        """
        if hot_keys is None:
            hot_keys = find_hot_keys(df, keys[0])
        columns = list(
            dict.fromkeys([*keys, *(df.columns if keep_cols is None else keep_cols)])
        )
        sort_only_cols = tuple(name for name in order_by if name not in columns)
        regular_df, hot_df = hot_keys.split(df) if hot_keys else (df, None)
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        unsliced = regular_df.select(
            *columns, *sort_only_cols, row_number.alias(POSITION)
        )
        if not hot_keys:
            return cls(tuple(keys), unsliced, tuple(order_by), sort_only_cols)

        # The source partition ID lets a range boundary fall between exact duplicates. Materializing
        # the slices fixes the boundaries, which Spark would otherwise resample for every job.
        sliced = materialize(
            hot_df.withColumn("_origin", F.spark_partition_id())
            .repartitionByRange(hot_keys.slices, *keys, *order_by, "_origin")
            .sortWithinPartitions(*keys, *order_by)
            .select(
                *columns,
                F.monotonically_increasing_id().alias(POSITION),
                F.spark_partition_id().alias(_SLICE),
            )
        )
        return cls(
            tuple(keys),
            unsliced,
            tuple(order_by),
            sort_only_cols,
            sliced,
            hot_keys.slices,
        )

    def rows(self) -> DataFrame:
        """Return all rows, including ``POSITION`` and the columns added so far."""
        unsliced = self.whole.drop(*self.spare)
        return (
            unsliced
            if self.sliced is None
            else unsliced.unionByName(self.sliced.drop(_SLICE))
        )

    def where(self, condition: Column) -> Sequences:
        """Filter rows. Later steps treat the remaining rows as adjacent."""
        return self._each(lambda df: df.where(condition))

    def settle(self, keep_cols: Sequence[str] | None = None) -> Sequences:
        """Make later steps cheaper after a selective filter, optionally pruning columns.

        Replaces the sort columns with ``POSITION`` and materializes the slices, since every step
        scans them an extra time to compute its summary.
        """
        unused_cols = (
            self.spare
            if keep_cols is None
            else {*self.whole.columns} - {*self.keys, *keep_cols, POSITION}
        )
        sliced = (
            None if self.sliced is None else materialize(self.sliced.drop(*unused_cols))
        )
        return Sequences(
            self.keys,
            self.whole.drop(*unused_cols),
            (POSITION,),
            (),
            sliced,
            self.slices,
        )

    def split_by(self, column: str) -> Sequences:
        """Add ``column`` to the grouping keys. This requires no extra shuffle."""
        return replace(self, keys=(*self.keys, column))

    def with_columns(self, **columns: Column) -> Sequences:
        """Add or replace columns with row-level expressions, leaving keys and order unchanged."""
        return self._each(lambda df: df.withColumns(columns))

    def following(self, name: str, value: Column | str, count: int) -> Sequences:
        """Add an array of ``value`` from the next ``count`` rows, null past the group's end."""
        return self._neighbours(name, value, count, F.asc)

    def preceding(self, name: str, value: Column | str, count: int) -> Sequences:
        """Like ``following``, but for the previous ``count`` rows, nearest first."""
        return self._neighbours(name, value, count, F.desc)

    def lead(
        self, name: str, value: Column | str, offset: int = 1, default: object = None
    ) -> Sequences:
        """Add ``value`` from ``offset`` rows ahead, or ``default`` if it is missing or null."""
        lead_value = F.coalesce(F.col(name)[offset - 1], F.lit(default))
        return self.following(name, value, offset).with_columns(**{name: lead_value})

    def running(
        self,
        name: str,
        agg_func: Aggregate,
        value: Column | str,
        *,
        backwards: bool = False,
    ) -> Sequences:
        """Add the ``F.sum``, ``F.min`` or ``F.max`` of ``value`` up to and including each row.

        A summed value must not be null. ``backwards`` accumulates from the end of the group.
        """
        direction = F.desc if backwards else F.asc

        def running_frame(
            window: WindowSpec, *order_by: str, end: int = Window.currentRow
        ) -> WindowSpec:
            ordered = window.orderBy(*map(direction, order_by))
            return ordered.rowsBetween(Window.unboundedPreceding, end)

        group_agg = agg_func(value).over(running_frame(self._group(), *self.order))
        unsliced = self.whole.withColumn(name, group_agg)
        if self.sliced is None:
            return replace(self, whole=unsliced)
        prior_slices_agg = agg_func(_VALUE).over(
            running_frame(self._group(), _SLICE, end=-1)
        )
        carry_df = self._per_slice(agg_func(value)).withColumn(_CARRY, prior_slices_agg)
        slice_agg = agg_func(value).over(running_frame(self._slice(), POSITION))
        return self._with(
            name, unsliced, carry_df, _CARRY_COMBINERS[agg_func](slice_agg, _CARRY)
        )

    def running_sum(self, name: str, value: Column | str) -> Sequences:
        return self.running(name, F.sum, value)

    def position(self, name: str) -> Sequences:
        """Number each group's rows from 1, without gaps."""
        return self.running_sum(name, F.lit(1))

    def total(self, name: str, agg_func: Aggregate, value: Column | str) -> Sequences:
        """Add the ``F.sum``, ``F.min`` or ``F.max`` of ``value`` over the whole group."""
        unsliced = self.whole.withColumn(name, agg_func(value).over(self._group()))
        if self.sliced is None:
            return replace(self, whole=unsliced)
        summary = self._per_slice(agg_func(value))
        carry_df = summary.withColumn(_CARRY, agg_func(_VALUE).over(self._group()))
        return self._with(name, unsliced, carry_df, F.col(_CARRY))

    def next_time(self, name: str, time_col: str, condition: Column) -> Sequences:
        """Add the earliest strictly later ``time_col`` among rows that match ``condition``.

        This is a forward as-of self-join within each group. The sort order must begin with
        ``time_col``.
        """

        def first_after(
            window: WindowSpec, order_col: str, candidate: Column | str
        ) -> Column:
            # An expanding frame takes linear time; an unbounded following one is recomputed per row.
            latest_first = window.orderBy(epoch_micros(order_col).desc())
            return F.min(candidate).over(
                latest_first.rangeBetween(Window.unboundedPreceding, -1)
            )

        match_time = F.when(condition, F.col(time_col))
        unsliced = self.whole.withColumn(
            name, first_after(self._group(), time_col, match_time)
        )
        if self.sliced is None:
            return replace(self, whole=unsliced)

        # Equal timestamps may span a boundary, so each slice needs the next two matching timestamps.
        next_in_slice = first_after(self._slice(), time_col, match_time)
        time_pair = F.struct(
            F.col(time_col).alias("first"), next_in_slice.alias("second")
        )
        later_slices = (
            self._group()
            .orderBy(F.desc(_SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        next_pair = F.min(
            F.when(F.isnotnull("first"), F.struct("first", "second"))
        ).over(later_slices)
        carry_df = (
            self.sliced.withColumn(_VALUE, F.when(condition, time_pair))
            .groupBy(*self.keys, _SLICE)
            .agg(F.min(_VALUE).alias(_VALUE))
            .select(*self.keys, _SLICE, f"{_VALUE}.*")
            .withColumn("across", first_after(self._group(), "first", "first"))
            .withColumn("second", F.coalesce("second", "across"))
            .withColumn(_CARRY, next_pair)
        )
        first = F.col(_CARRY)["first"]
        second = F.col(_CARRY)["second"]
        next_after_slice = F.when(first > F.col(time_col), first).otherwise(second)
        return self._with(
            name, unsliced, carry_df, F.coalesce(next_in_slice, next_after_slice)
        )

    def concat(self, name: str, text: Column) -> DataFrame:
        """Return one row per group, with its ``text`` values concatenated in order."""

        def concat_sorted(order_col: str) -> Column:
            sorted_values = F.sort_array(F.collect_list(F.struct(order_col, _VALUE)))
            return F.array_join(sorted_values[_VALUE], "")

        with_text = self.with_columns(**{_VALUE: text})
        unsliced = with_text.whole.groupBy(*self.keys).agg(
            concat_sorted(POSITION).alias(name)
        )
        if self.sliced is None:
            return unsliced
        partials = with_text._per_slice(concat_sorted(POSITION))
        return unsliced.unionByName(
            partials.groupBy(*self.keys).agg(concat_sorted(_SLICE).alias(name))
        )

    def _neighbours(
        self,
        name: str,
        value: Column | str,
        count: int,
        direction: Callable[[str], Column],
    ) -> Sequences:
        def build_leads(column: Column | str, window: WindowSpec) -> list[Column]:
            return [F.lead(column, i + 1).over(window) for i in range(count)]

        group_window = self._group().orderBy(*map(direction, self.order))
        unsliced = self.whole.withColumn(
            name, F.array(*build_leads(value, group_window))
        )
        if self.sliced is None:
            return replace(self, whole=unsliced)

        slice_window = self._slice().orderBy(direction(POSITION))
        # Keep the first ``count`` rows per slice, so the last one's leads come from later slices.
        carry_df = (
            self.sliced.withColumn("_rank", F.row_number().over(slice_window))
            .where(F.col("_rank") <= count)
            .withColumn(
                _VALUE,
                F.array(
                    *build_leads(value, self._group().orderBy(direction(POSITION)))
                ),
            )
            .groupBy(*self.keys, _SLICE)
            .agg(F.max_by(_VALUE, "_rank").alias(_CARRY))
        )
        num_remaining = sum(
            pos.isNotNull().cast("int") for pos in build_leads(POSITION, slice_window)
        )
        values = [
            F.when(num_remaining > i, slice_value).otherwise(
                F.get(_CARRY, i - num_remaining)
            )
            for i, slice_value in enumerate(build_leads(value, slice_window))
        ]
        return self._with(name, unsliced, carry_df, F.array(*values))

    def _group(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    def _slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE)

    def _per_slice(self, agg_expr: Column) -> DataFrame:
        return self.sliced.groupBy(*self.keys, _SLICE).agg(agg_expr.alias(_VALUE))

    def _with(
        self, name: str, unsliced: DataFrame, carry_df: DataFrame, value: Column
    ) -> Sequences:
        """Join each slice to the state carried over from other slices, then add ``value``."""
        df = self.sliced
        if not self.is_dealt_out:
            # Hash partitioning would put several slices into one task and leave other tasks idle.
            df = df.repartitionById(self.slices, _SLICE)
        # A struct makes the join null-safe, matching how a window groups null keys.
        join_key = F.struct(*self.keys, _SLICE)
        carry_lookup = materialize(carry_df.select(join_key.alias("_part"), _CARRY))
        joined_df = df.join(carry_lookup, join_key == F.col("_part"), "left")
        sliced = joined_df.withColumn(name, value).drop("_part", _CARRY)
        return replace(self, whole=unsliced, sliced=sliced, is_dealt_out=True)

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> Sequences:
        sliced = None if self.sliced is None else transform(self.sliced)
        return replace(self, whole=transform(self.whole), sliced=sliced)
