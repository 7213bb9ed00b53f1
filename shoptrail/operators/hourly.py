"""Co-partition rows by batch hour, so that several joins and a write share one shuffle.

Related rows usually arrive in the same hour. Each lookup row goes to a partition for its own hour,
and a join on hashed keys finds the other partitions that need a replica. Batch hours only affect
partitioning, never the results.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.lookup import bloom_filter_rows
from shoptrail.operators.skew import rows_per_task
from shoptrail.schemas import BATCH_HOUR
from shoptrail.session import task_slots
from shoptrail.storage.scratch import materialize

TASK = "_task"

_NULL_HOUR = -1


@dataclass(frozen=True)
class HourlyPartitioner:
    """Maps batch hours to partitions. Small adjacent hours share one; large hours span several."""

    hours: DataFrame
    count: int

    @classmethod
    def of(cls, sizes: DataFrame) -> HourlyPartitioner:
        """Allocate partitions to hours by row count, given as the sum of ``size``."""
        spark = sizes.sparkSession
        hourly_sizes = sizes.groupBy(_hour_key()).agg(
            F.min(BATCH_HOUR).cast("string"), F.sum("size")
        )
        sorted_hours = sorted(hourly_sizes.collect(), key=lambda row: row[1] or "")
        rows_per_slot = sum(size for *_, size in sorted_hours) / task_slots(spark)
        target_rows = max(1, min(rows_per_task(spark), rows_per_slot))

        hours, total_parts, capacity = [], 0, 0
        for hour, _, size in sorted_hours:
            num_parts = max(1, round(size / target_rows))
            if size > 2 * capacity or num_parts > 1:
                total_parts = total_parts + num_parts
                capacity = target_rows
            capacity -= size
            hours.append(
                {"_hour": hour, "_first": total_parts - num_parts, "_parts": num_parts}
            )
        schema = pa.schema(
            {"_hour": pa.int64(), "_first": pa.int32(), "_parts": pa.int32()}
        )
        return cls(
            spark.createDataFrame(pa.Table.from_pylist(hours, schema)),
            max(1, total_parts),
        )

    def assign(self, df: DataFrame, salt: Column) -> DataFrame:
        """Add the partition ID as ``TASK``.

        ``salt``, a number derived from the row's values, selects among its hour's partitions.
        """
        partition_id = F.coalesce(
            F.col("_first") + F.pmod(salt, "_parts"), F.lit(_NULL_HOUR)
        )
        joined_df = df.select("*", _hour_key()).join(
            F.broadcast(self.hours), "_hour", "left"
        )
        return joined_df.select(*df.columns, partition_id.alias(TASK))

    def send(self, assigned_df: DataFrame) -> DataFrame:
        """Repartition by ``TASK``. Later joins that include ``TASK`` reuse this partitioning."""
        return assigned_df.repartitionById(self.count, TASK)

    def supply(
        self, lookup_df: DataFrame, join_key: str, required_keys: DataFrame
    ) -> DataFrame:
        """Send each lookup row once to every partition that ``required_keys`` lists for its key."""
        key_hash = F.xxhash64(join_key).alias("_key")
        assigned_df = self.assign(lookup_df, F.hash(join_key))
        source_df = assigned_df.withColumnRenamed(TASK, "_home").select("*", key_hash)
        route_cols = ["_key", "_home"]
        matches = source_df.select(*route_cols).join(
            required_keys.select(key_hash, TASK).hint("merge"), "_key"
        )
        routes = materialize(matches.where(F.col("_home") != F.col(TASK)).distinct())
        replicas = (
            bloom_filter_rows(source_df, routes.select(*route_cols))
            .join(routes, route_cols)
            .drop(*route_cols)
        )
        return self.send(
            assigned_df.where(F.col(TASK) != _NULL_HOUR).unionByName(replicas)
        )


def _hour_key() -> Column:
    """Hash the batch hour into a non-null key that does not depend on the time zone."""
    return F.xxhash64(BATCH_HOUR).alias("_hour")
