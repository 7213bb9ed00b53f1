"""Near-duplicate detection: circulant MinHash candidates, verified by exact Jaccard similarity.

LSH buckets are never capped or expanded into all their pairs:

1. Documents with identical shingle sets are collapsed to one representative.
2. Every member of a bucket is compared with the bucket's hub, its most central member. This
   connects nearly all duplicate clusters at a cost that is linear in their size.
3. A bucket whose members still span several components is unresolved. Exact bounds select the pairs
   of its members that could still be linked, and those are compared as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.batches import TextFunction, id_and_text, to_list_array, map_texts
from shoptrail.llm.joins import (
    salted_join,
    apply_dedup_results,
    with_group_aggregates,
    semi_join_ids,
)
from shoptrail.llm.minhash import Banding, shingle_sets, compute_sketches
from shoptrail.llm.words import whitespace_alphabet
from shoptrail.operators.components import connected_components
from shoptrail.storage.scratch import materialize

_PARITY_LONGS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for linking two documents: words per shingle and minimum Jaccard similarity."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word at least, and the threshold must be in (0, 1]"
            )

    def reached(self, overlap: int | Column, total_size: int | Column) -> bool | Column:
        """Check whether two sets meet the Jaccard threshold, using integer arithmetic.

        ``overlap`` is the size of their intersection and ``total_size`` is the sum of their sizes.
        """
        numer, denom = (
            Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()
        )
        return overlap * denom >= (total_size - overlap) * numer


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    banding: Banding | None = None,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row.

    Documents are compared by their distinct word shingles. Words are split on ASCII whitespace,
    with A to Z lowercased. ``component_id`` is the smallest id in the connected component, and the
    document with that id is ``kept``.

    Null or blank text has an empty shingle set. Such rows, and rows with a null id, are never
    linked and always kept. Duplicate rows each produce an output row. Different shingle sets that
    share the same smallest id count as linked.
    """
    docs = id_and_text(docs)
    banding = banding or Banding.reaching(similarity.threshold)
    sketches = materialize(compute_sketches(docs, similarity.shingle_words, banding))
    can_link = (F.col("n_shingles") > 0) & F.isnotnull("doc_id")
    linkable = sketches.where(can_link)

    members = _bucket_members(linkable)
    texts = materialize(semi_join_ids(docs, members))
    hub_pairs = (
        members.where("doc_id != hub").selectExpr("doc_id AS a", "hub AS b").distinct()
    )
    edges = _confirmed(hub_pairs, texts, similarity)
    components = _find_components(edges)

    unresolved = texts.join(_find_unresolved_docs(members, components), "doc_id")
    pairs = materialize(_find_candidate_pairs(unresolved, similarity))
    if not pairs.isEmpty():
        components = _find_components(edges.union(_confirmed(pairs, texts, similarity)))

    with_representative = with_group_aggregates(
        linkable.drop("buckets"), "set_digest", "doc_id", F.min("doc_id").alias("node")
    )
    labeled = salted_join(with_representative, components, "node", "doc_id", "left")
    return (
        labeled.selectExpr(
            "doc_id", "n_shingles", "coalesce(component.id, node) AS component_id"
        )
        .union(sketches.where(~can_link).select("doc_id", "n_shingles", "doc_id"))
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``near_duplicates`` keeps, with repeated rows deduplicated."""
    return apply_dedup_results(docs, near_duplicates(docs, similarity))


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, hub) for buckets with more than one distinct shingle set.

    The hub is the member with the most bucket collisions across all bands. In a cluster of edited
    copies, that is the one closest to the original.
    """
    distinct_sets = sketches.groupBy("set_digest").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("buckets").alias("buckets")
    )
    entries = distinct_sets.select("doc_id", F.explode("buckets").alias("bucket"))
    size = F.count("*")
    members = with_group_aggregates(
        entries, "bucket", "doc_id", size.alias("size"), having=size > 1
    )
    members = members.withColumn(
        "mates", F.sum("size").over(Window.partitionBy("doc_id"))
    )
    hub = F.min(F.struct(-F.col("mates"), "doc_id"))["doc_id"].alias("hub")
    members = with_group_aggregates(materialize(members), "bucket", "doc_id", hub)
    return materialize(members.select("bucket", "doc_id", "hub"))


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (a, b) that meet the threshold on unhashed shingles. ``b`` may be skewed."""

    def build_shingles(text: pa.Scalar) -> set[tuple[bytes, ...]]:
        words = text.as_py().lower().split()
        width = min(similarity.shingle_words, len(words))
        return set(zip(*(words[offset:] for offset in range(width))))

    def is_similar(text_a: pa.Scalar, text_b: pa.Scalar) -> bool:
        a = build_shingles(text_a)
        b = build_shingles(text_b)
        return bool(a) and similarity.reached(len(a & b), len(a) + len(b))

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = pa.array(
                map(is_similar, batch["a_text"], batch["b_text"]), pa.bool_()
            )
            yield batch.select(["a", "b"]).filter(mask)

    a, b = (
        texts.selectExpr(f"doc_id AS {side}", f"binary(text) AS {side}_text")
        for side in "ab"
    )
    pairs_with_text = salted_join(pairs.join(a, "a"), b, "b", "a")
    return materialize(pairs_with_text.mapInArrow(verify_pairs, "a long, b long"))


def _find_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for linked documents, where component is a (size, id) struct."""
    labels = materialize(
        connected_components(edges).withColumnRenamed("component", "label")
    )
    component = F.struct(F.count("*").alias("size"), F.min("node").alias("id")).alias(
        "component"
    )
    return materialize(
        with_group_aggregates(labels, "label", "node", component).drop("label")
    )


def _find_unresolved_docs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return (doc_id, component) for members of buckets that span components, ignoring hubs."""
    singleton = F.struct(
        F.lit(1).cast("long").alias("size"), F.col("doc_id").alias("id")
    )
    labeled = (
        members.where("doc_id != hub")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", singleton))
    )
    unresolved = with_group_aggregates(
        labeled, "bucket", "doc_id", having=_spans_components()
    )
    return unresolved.select("doc_id", "component").distinct()


def _find_candidate_pairs(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the pairs (a, b) from different components that no exact bound prunes.

    Shingles are ordered by descending frequency. If the rarest one that two sets share is at
    position p in either, their overlap is at most p (the prefix and position filters of Xiao et
    al., 2008), so a common passage alone produces no candidates. Parity bitmaps then give a lower
    bound on the size of the symmetric difference (Sandes et al., 2020).
    """
    encoded_sets = materialize(_encode_shingle_sets(docs, similarity.shingle_words))
    shared_shingles = with_group_aggregates(
        encoded_sets.select(
            "doc_id", "component", "size", F.explode("shingles").alias("shingle")
        ),
        "shingle",
        "doc_id",
        F.count("*").alias("frequency"),
        F.min("size").alias("least_size"),
        F.max("component")["id"].alias("largest_component"),
        having=_spans_components(),
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), "shingle"
    )
    position, size = F.col("place"), F.col("size")
    postings = materialize(
        shared_shingles.withColumn(
            "place", F.row_number().over(frequency_window).cast("long")
        )
        .where(similarity.reached(position, size + F.greatest(position, "least_size")))
        .join(encoded_sets.select("doc_id", "parity"), "doc_id")
    )

    # Every pair has a document outside the largest component, so that component needs no self-join.
    outside_largest = postings.where("component.id != largest_component")
    other_postings = outside_largest.select("shingle", F.struct("*").alias("other"))
    total_size = size + F.col("other.size")
    hamming_distance = sum(
        F.bit_count(F.col("parity")[index].bitwiseXOR(F.col("other.parity")[index]))
        for index in range(_PARITY_LONGS)
    )
    max_overlap = F.least(
        position, "other.place", F.shiftright(total_size - hamming_distance, 1)
    )
    return (
        salted_join(postings, other_postings, "shingle", "doc_id")
        .where(
            (F.col("component") > F.col("other.component"))
            & similarity.reached(max_overlap, total_size)
        )
        .selectExpr("doc_id AS a", "other.doc_id AS b")
        .distinct()
    )


def _encode_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with its shingle count, hashes and parity bitmap (one flip per shingle)."""

    def make_function() -> TextFunction:
        alphabet = whitespace_alphabet()
        n_bits = 64 * _PARITY_LONGS

        def encode_batch(texts: list[str]) -> list:
            hashes, offsets = shingle_sets(texts, shingle_words, alphabet)
            hashes = hashes.view(np.int64)
            sizes = np.diff(offsets)
            bit_indices = (
                np.repeat(np.arange(len(texts)), sizes) * n_bits + hashes % n_bits
            )
            parity = np.packbits(
                np.bincount(bit_indices, minlength=len(texts) * n_bits) % 2
            )
            bitmaps = to_list_array(
                parity.view(np.int64), np.arange(len(texts) + 1) * _PARITY_LONGS
            )
            return [sizes, to_list_array(hashes, offsets), bitmaps]

        return encode_batch

    return map_texts(
        docs, make_function, "size long, shingles array<long>, parity array<long>"
    )


def _spans_components() -> Column:
    return F.min("component.id") != F.max("component.id")
