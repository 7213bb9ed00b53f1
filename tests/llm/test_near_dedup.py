"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from shoptrail.llm import minhash, near_dedup, queries
from shoptrail.llm.minhash import Banding
from shoptrail.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from shoptrail.operators.components import connected_components
from tests.llm.corpus import (
    index_by_id,
    create_documents_df,
    edit_words,
    random_words,
    run_sql,
    text_of,
)
from tests.support import assert_rows_equal

FOUR_GRAM_SIMILARITY = SimilarityConfig(shingle_words=4)


def brute_force_clusters(rows):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if (
            labels[a] != labels[b]
            and 100 * overlap >= 80 * (len(shingles_a) + len(shingles_b) - overlap) > 0
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


def test_permutations_are_one_to_one():
    for multipliers in (
        minhash.INITIAL_PERMUTATION_MULTIPLIERS,
        minhash.CIRCULANT_MULTIPLIERS,
    ):
        values = np.arange(2**32 - 2**20, 2**32, dtype=np.uint32)
        assert len(np.unique(minhash.permute(values, multipliers))) == 2**20


def test_minhash_and_band_collision_rates_follow_jaccard_similarity():
    shingle_hashes = (
        np.random.default_rng(0).integers(2**63, size=(400, 100)).astype(np.uint64)
    )
    offsets = np.arange(400) * 90
    signatures_a, signatures_b = (
        minhash.compute_signatures(hashes.ravel(), offsets, 175)
        for hashes in (shingle_hashes[:, :90], shingle_hashes[:, 10:])
    )
    assert (signatures_a == signatures_b).mean() == pytest.approx(0.8, abs=0.01)
    assert (signatures_a == signatures_b).reshape(400, 5, 35).all(
        axis=1
    ).mean() == pytest.approx(0.8**5, abs=0.02)
    assert Banding.reaching(0.8) == Banding(bands=35, rows=5)


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, data_dir)
    assert_rows_equal(queries.near_duplicate_groups(spark, data_dir), expected)


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(
    spark, monkeypatch
):
    components_by_contraction = partial(connected_components, single_task_edges=2)
    monkeypatch.setattr(near_dedup, "connected_components", components_by_contraction)
    base_words = random_words(1, 103)
    chain_words = random_words(2, 400)
    long_doc = random_words(3, 150_000)
    texts = [text_of(base_words), text_of(base_words[:83]), text_of(base_words[21:])]
    texts += [text_of(chain_words[start : start + 103]) for start in range(0, 290, 10)]
    texts += [
        text_of(long_doc),
        text_of(edit_words(long_doc, {7, 149_000})),
        text_of(long_doc[:75_000], base_words),
    ]
    texts += [
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "one two",
        "É",
        "é",
        "a a a a a",
        "a a a a",
        "a\xa0b",
    ]
    rows = list(enumerate(texts))
    result = near_duplicates(
        create_documents_df(spark, rows), FOUR_GRAM_SIMILARITY
    ).toArrow()
    assert_rows_equal(result, brute_force_clusters(rows))
    # Sharing 80 of 100 shingles meets the threshold and 79 does not. Transitive matches cluster disjoint texts.
    assert [index_by_id(result)[doc_id]["component_id"] for doc_id in (1, 2, 31)] == [
        0,
        2,
        3,
    ]


def test_skewed_buckets_preserve_clusters_with_few_comparisons(spark, monkeypatch):
    rng = random.Random(0)
    base_words = random_words(4, 150)
    passage = random_words(5, 80)
    texts = [
        text_of(edit_words(base_words, rng.sample(range(150), rng.randint(1, 7))))
        for _ in range(400)
    ]
    for seed in range(200):
        suffix = random_words(100 + seed, 25)
        texts += [
            text_of(passage, suffix),
            text_of(passage, edit_words(suffix, {5, 15})),
        ]
    rows = list(enumerate(texts))
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def count_and_confirm_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_confirm_pairs)
    # Single-row bands put nearly all texts from each of the two groups into the same LSH buckets.
    result_df = near_duplicates(
        create_documents_df(spark, rows), FOUR_GRAM_SIMILARITY, Banding(bands=9, rows=1)
    )
    assert_rows_equal(result_df, brute_force_clusters(rows))
    assert len(pair_counts) == 2 and sum(pair_counts) < 6 * len(rows)


def test_handles_null_ids_and_duplicate_rows(spark):
    text = text_of(random_words(6, 50))
    docs_df = create_documents_df(
        spark, [(None, text), (5, text), (5, text), (9, f"{text} more"), (7, None)]
    )
    assert_rows_equal(
        near_duplicates(docs_df).drop("n_shingles"),
        [(None, None, True), (5, 5, True), (5, 5, True), (9, 5, False), (7, 7, True)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [(None, text), (5, text), (7, None)]
    )


def test_handles_empty_input(spark):
    assert near_duplicates(create_documents_df(spark, [])).isEmpty()
