"""Skew-resistant joins, and id joins that avoid shuffling document text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.storage.scratch import materialize

# Number of salts per key, one per bit of a long. Adaptive query execution further splits any
# partition that is still skewed, since both sides of a salted join are plain shuffles.
NUM_SALTS = 64
# Maximum number of ids to broadcast (about 80 MB).
BROADCAST_IDS = 1_000_000

_SALT = "_salt"
_SALTS_IN_USE = "_salts_in_use"


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_by: str,
    *values: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add per-``key`` aggregates to each row, without shuffling a whole group to one task.

    Rows are dropped if their key is null or their group fails the aggregate condition ``having``.
    """
    salted = _add_salt(rows, salt_by)
    condition = F.lit(True) if having is None else having
    groups = salted.groupBy(key).agg(
        *values, _salts_in_use(), condition.alias("_passes")
    )
    return _join_by_salt(salted, groups.where("_passes").drop("_passes"), key, "inner")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join on a key that may be skewed in ``rows``, replicating ``lookup`` only to salts in use."""
    salted = _add_salt(rows, salt_by)
    salts_by_key = salted.groupBy(key).agg(_salts_in_use())
    return _join_by_salt(salted, lookup.join(salts_by_key, key), key, how)


def join_by_id(
    rows: DataFrame, lookup: DataFrame, how: str, key: str = "doc_id"
) -> DataFrame:
    """Join wide ``rows`` to a narrow lookup table using null-safe equality.

    The lookup table is counted, and broadcast if it is small enough, to avoid shuffling ``rows``.
    """
    lookup = materialize(lookup.withColumnRenamed(key, "_id"))
    if lookup.count() <= BROADCAST_IDS:
        lookup = F.broadcast(lookup)
    return rows.join(lookup, rows[key].eqNullSafe(lookup["_id"]), how).drop(
        lookup["_id"]
    )


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` occurs in ``ids``."""
    return join_by_id(docs, ids.select("doc_id").distinct(), "left_semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` does not occur in ``ids``."""
    return join_by_id(docs, ids.select("doc_id").distinct(), "left_anti")


def apply_dedup_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Filter ``docs`` by deduplication ``results``, which has one (doc_id, kept) per input row.

    Rows that share an id are retained if any of them is kept, then deduplicated by text.
    """
    per_id = results.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    dropped_or_repeated = materialize(per_id.where("NOT kept OR n > 1"))
    unique_docs = join_by_id(docs, dropped_or_repeated.select("doc_id"), "left_anti")
    repeated_ids = dropped_or_repeated.where("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_ids(docs, repeated_ids).dropDuplicates(["doc_id", "text"])
    )


def _add_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    """Add a hash-based salt, which unlike a random salt is deterministic across task retries."""
    return rows.withColumn(
        _SALT, F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)).cast("int")
    )


def _salts_in_use() -> Column:
    return F.bit_or(F.expr(f"shiftleft(1L, {_SALT})")).alias(_SALTS_IN_USE)


def _join_by_salt(
    salted: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    all_salts = F.sequence(F.lit(0), F.lit(NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: F.getbit(_SALTS_IN_USE, salt) == 1)
    replicated = lookup.withColumn(_SALT, F.explode(used_salts)).drop(_SALTS_IN_USE)
    return salted.join(replicated, [key, _SALT], how).drop(_SALT)
