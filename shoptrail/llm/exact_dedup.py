"""Exact deduplication using skew-safe aggregation.

Texts with a unique digest have no duplicates and are not shuffled. The rest are aggregated in three
stages, each grouping by the full content: per task, per (digest, salt), and across salts. The final
stage receives at most one row per salt for each text, regardless of its duplicate count. Digests
are only used to partition rows, so hash collisions cannot merge different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.batches import id_and_text
from shoptrail.llm.joins import (
    NUM_SALTS,
    salted_join,
    apply_dedup_results,
    with_group_aggregates,
    semi_join_ids,
)
from shoptrail.storage.scratch import materialize


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def exact_duplicates(
    docs: DataFrame, digest: Callable[[Column], Column] = _sha256
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, digest) for every row.

    Texts are compared after collapsing each run of ASCII whitespace to one space, with null treated
    as empty. Each duplicate group keeps its smallest id, or a null id only if it has no other.
    Repeated rows are each counted and reported.
    """
    docs = id_and_text(docs)
    digests = materialize(_normalize_and_hash(docs, digest).drop("content"))
    candidates = with_group_aggregates(
        digests, "digest", "doc_id", having=F.count("*") > 1
    )
    contents = _normalize_and_hash(semi_join_ids(docs, candidates), digest)
    canonical_docs = materialize(aggregate_duplicates(contents))

    collisions = canonical_docs.where("content IS NOT NULL")
    groups = salted_join(
        digests, canonical_docs.where("content IS NULL"), "digest", "doc_id", "left"
    )
    if not collisions.isEmpty():
        content_matches = salted_join(
            contents, collisions.drop("digest"), "content", "doc_id"
        )
        groups = groups.join(collisions, "digest", "left_anti").unionByName(
            content_matches
        )

    keep_id = F.coalesce("keep_id", "doc_id")
    return groups.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents kept by ``exact_duplicates``, with repeated rows deduplicated."""
    return apply_dedup_results(docs, exact_duplicates(docs))


def aggregate_duplicates(contents: DataFrame) -> DataFrame:
    """Reduce (doc_id, digest, content) to one (digest, content, keep_id, group_size) per content.

    The content is null unless it is needed to resolve a digest collision.
    """
    aggregates = (
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    )
    df = contents.selectExpr(
        "digest", "content", "doc_id AS keep_id", "1L AS group_size"
    )
    # Each task has a single salt, so partial aggregation deduplicates its rows before the shuffle.
    salt = (F.spark_partition_id() % NUM_SALTS).alias("salt")
    salted_groups = (
        df.select("*", salt).groupBy("digest", "salt", "content").agg(*aggregates)
    )
    groups = (
        salted_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(*aggregates)
    )
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    return groups.withColumn("content", F.when(has_collision, F.col("content")))


def _normalize_and_hash(
    docs: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    content = F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ").alias("content")
    return docs.select("doc_id", content).withColumn("digest", digest(F.col("content")))
