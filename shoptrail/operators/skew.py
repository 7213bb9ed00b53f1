"""Detect hot keys and join skewed data without straggler tasks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.session import shuffle_tasks, task_slots

HOT_KEY_SETTING = "spark.shoptrail.hotKeyRows"
# About one standard 128 MB partition of core rows.
DEFAULT_HOT_KEY_ROWS = 200_000

_SAMPLES_PER_HOT_KEY = 200
_SALTS_PER_SLICE = 4
_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a key column, and the number of partitions to spread their rows over.

    The listed keys only affect partitioning, never the results.
    """

    column: str
    values: tuple = ()
    slices: int = 1

    def __bool__(self) -> bool:
        return bool(self.values)

    @property
    def salts(self) -> int:
        """Number of salt values: several per slice, so that hash partitioning stays balanced."""
        return _SALTS_PER_SLICE * self.slices

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into regular-key rows and hot-key rows."""
        non_null_keys = [value for value in self.values if value is not None]
        is_hot = F.coalesce(F.col(self.column).isin(non_null_keys), F.lit(False))
        if None in self.values:
            is_hot |= F.isnull(self.column)
        return df.where(~is_hot), df.where(is_hot)


def find_hot_keys(df: DataFrame, column: str) -> HotKeys:
    """Estimate the hot keys of ``column`` from a sample."""
    sizes = sample_with_weights(df.selectExpr("'' AS search", f"{column} AS key"))
    return select_hot_keys(sizes, {"": column})[""]


def rows_per_task(spark: SparkSession) -> int:
    """Return the target row count per task, which is also the minimum hot-key threshold."""
    return int(spark.conf.get(HOT_KEY_SETTING, None) or DEFAULT_HOT_KEY_ROWS)


def sample_fraction(spark: SparkSession) -> float:
    """Return a sampling fraction large enough to detect hot keys."""
    return min(1.0, _SAMPLES_PER_HOT_KEY / rows_per_task(spark))


def sample_with_weights(df: DataFrame) -> DataFrame:
    """Sample ``df`` and add ``size``, the number of rows that each sampled row represents."""
    fraction = sample_fraction(df.sparkSession)
    return df.sample(fraction, seed=0).withColumn("size", F.lit(1 / fraction))


def select_hot_keys(
    sizes: DataFrame, key_cols: Mapping[str, str]
) -> dict[str, HotKeys]:
    """Aggregate (search, key, size) rows and return the hot keys for each search in ``key_cols``.

    Unless ``HOT_KEY_SETTING`` sets a threshold, a key is hot if its row count exceeds both
    ``DEFAULT_HOT_KEY_ROWS`` and the average shuffle partition size. Splitting a smaller key costs
    more than it saves. This also keeps the number of hot keys below the partition count at any
    data volume.
    """
    spark = sizes.sparkSession
    is_configured = spark.conf.get(HOT_KEY_SETTING, None) is not None
    min_rows = rows_per_task(spark)
    num_partitions = shuffle_tasks(spark)
    candidates = (
        sizes.groupingSets([("search", "key"), ("search",)], "search", "key")
        .agg(F.sum("size").alias("size"), F.grouping("key").alias("is_total"))
        .where(F.col("size") > min_rows)
    )
    if not is_configured:
        rank_window = Window.partitionBy("search").orderBy(
            F.desc("is_total"), F.desc("size")
        )
        candidates = candidates.withColumn("rank", F.row_number().over(rank_window))
        candidates = candidates.where(F.col("rank") <= 1 + num_partitions)
    candidate_rows = candidates.collect()

    def build_hot_keys(search: str, column: str) -> HotKeys:
        search_rows = [row for row in candidate_rows if row.search == search]
        total = sum(row.size for row in search_rows if row.is_total)
        threshold = min_rows if is_configured else max(min_rows, total / num_partitions)
        hot_sizes = {
            row.key: row.size
            for row in search_rows
            if row.size > threshold and not row.is_total
        }
        return HotKeys(
            column,
            tuple(hot_sizes),
            max(task_slots(spark), ceil(sum(hot_sizes.values()) / threshold)),
        )

    return {
        search: build_hot_keys(search, column) for search, column in key_cols.items()
    }


def semi_join(
    df: DataFrame, keys_df: DataFrame, hot_keys: HotKeys, *, anti: bool = False
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` on ``hot_keys.column``, or anti-join if ``anti`` is set.

    Hot keys are looked up beforehand, so their rows bypass the join.
    """
    keys = keys_df.select(hot_keys.column).dropna().distinct()
    how = "anti" if anti else "semi"
    if not hot_keys:
        return df.join(keys, hot_keys.column, how)
    matched_keys = replace(
        hot_keys, values=tuple(value for (value,) in hot_keys.split(keys)[1].collect())
    )
    regular_df, hot_df = hot_keys.split(df)
    unmatched_df, matched_df = matched_keys.split(hot_df)
    return regular_df.join(keys, hot_keys.column, how).unionByName(
        unmatched_df if anti else matched_df
    )


@dataclass(frozen=True)
class Lookup:
    """The right side of a left join, with an optional condition in addition to the join key."""

    rows: DataFrame
    condition: Column | None = None


def salted_left_join(
    df: DataFrame,
    lookups: Sequence[Lookup],
    hot_keys: HotKeys,
    salt_cols: Sequence[Column | str],
) -> DataFrame:
    """Left-join ``df`` to each lookup on ``hot_keys.column``, salting the hot keys.

    Regular keys are joined unsalted, so a later window on the key can reuse their shuffle. Hot-key
    rows are salted with a hash of ``salt_cols``, and only their lookup rows are replicated. Unlike
    a random salt, the hash is deterministic across task retries.
    """
    if not hot_keys or not lookups:
        return left_join(df, lookups, [hot_keys.column])

    regular_df, hot_df = hot_keys.split(df)
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(hot_keys.salts - 1)))
    regular_lookups, hot_lookups = [], []
    for lookup in lookups:
        regular_right_df, hot_right_df = hot_keys.split(lookup.rows)
        regular_lookups.append(Lookup(regular_right_df, lookup.condition))
        hot_lookups.append(
            Lookup(hot_right_df.withColumn(_SALT, all_salts), lookup.condition)
        )

    salted_df = hot_df.withColumn(
        _SALT, F.pmod(F.hash(*salt_cols), F.lit(hot_keys.salts))
    )
    # Repartition explicitly, or Spark would coalesce these partitions when they compress well.
    salted_df = salted_df.repartition(hot_keys.slices, hot_keys.column, _SALT)
    return left_join(regular_df, regular_lookups, [hot_keys.column]).unionByName(
        left_join(salted_df, hot_lookups, [hot_keys.column, _SALT]).drop(_SALT)
    )


def join_one_per_key(
    df: DataFrame, lookup_dfs: Sequence[DataFrame], hot_keys: HotKeys
) -> DataFrame:
    """Left-join ``df`` on ``hot_keys.column`` to lookup tables with at most one row per key.

    The few lookup rows for hot keys are broadcast, so the hot-key rows of ``df`` are never
    shuffled.
    """

    def join_all(left_df: DataFrame, right_dfs: Iterable[DataFrame]) -> DataFrame:
        return left_join(
            left_df, [Lookup(right_df) for right_df in right_dfs], [hot_keys.column]
        )

    if not hot_keys:
        return join_all(df, lookup_dfs)
    regular_df, hot_df = hot_keys.split(df)
    regular_lookup_dfs, hot_lookup_dfs = zip(*map(hot_keys.split, lookup_dfs))
    hot_joined_df = join_all(hot_df, map(F.broadcast, hot_lookup_dfs))
    return join_all(regular_df, regular_lookup_dfs).unionByName(hot_joined_df)


def left_join(
    df: DataFrame, lookups: Sequence[Lookup], join_keys: Sequence[str]
) -> DataFrame:
    """Left-join ``df`` to each lookup on ``join_keys``, without skew handling."""
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    keys_match = F.expr(
        " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
    )
    for lookup in lookups:
        join_condition = (
            keys_match if lookup.condition is None else keys_match & lookup.condition
        )
        right_df = lookup.rows.withColumnsRenamed(key_aliases)
        df = df.join(right_df, join_condition, "left").drop(*key_aliases.values())
    return df
