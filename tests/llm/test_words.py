"""Tests for word encoding, text slicing and salted joins."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.llm import joins
from shoptrail.llm.batches import iter_text_slices
from shoptrail.llm.minhash import shingle_sets
from shoptrail.llm.words import casefolded_alphabet, whitespace_alphabet, split_words
from shoptrail.session import scoped_settings
from tests.llm.corpus import create_documents_df, get_query_plan
from tests.support import FORCE_SHUFFLE_SETTINGS, assert_rows_equal, create_df

SPACED = whitespace_alphabet()
FOLDED = casefolded_alphabet()


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAb \t\n\v\0\x1c\xa0Éé😀", max_size=40), min_size=1),
    st.integers(1, 6),
)
def test_shingle_set_sizes_match_reference(texts, width):
    def count_distinct_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        return len({tuple(words[start : start + width]) for start in starts})

    _, bounds = shingle_sets(texts, width, SPACED)
    assert list(bounds[1:] - bounds[:-1]) == list(map(count_distinct_shingles, texts))


def test_word_codes_are_independent_of_block_boundaries():
    long_word = "x" * 200_000
    words = split_words(["ab " * 50_000 + long_word, f"{long_word} AB"], SPACED)
    assert list(words.bounds) == [0, 50_001, 50_003]
    assert len(set(words.codes)) == 2


def test_casefolded_words_ignore_case_and_punctuation_and_preserve_offsets():
    texts = ["«Ça» va—BIEN… 你好", "ça va bien 你 好"]
    words = split_words(texts, FOLDED)
    assert list(words.codes[:5]) == list(words.codes[5:])
    spans = zip(words.starts[:5], words.ends[:5])
    assert [texts[0][start:end] for start, end in spans] == [
        "Ça",
        "va",
        "BIEN",
        "你",
        "好",
    ]


def test_words_with_same_prefix_share_a_stem():
    texts = ["Walking walked", "", "walk wall"]
    stems, codes = split_words(texts, FOLDED, stem_letters=4).codes.T
    assert list(codes) == list(split_words(texts, FOLDED).codes)
    assert stems[0] == stems[1] == stems[2] != stems[3]
    assert not set(stems) & set(codes)


def test_slicing_keeps_each_text_intact():
    texts = ["a" * 1000, None, "b", "", "c" * 150, "d"]
    slices = list(iter_text_slices(pa.array(texts), 200))
    assert len(slices) > 2
    assert [text for _, slice_texts in slices for text in slice_texts] == [
        text or "" for text in texts
    ]


def test_group_aggregates_spread_hot_key_across_partitions(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    with scoped_settings(spark, FORCE_SHUFFLE_SETTINGS):
        group_size = F.count("*")
        result = joins.with_group_aggregates(
            skewed_df, "key", "id", group_size.alias("n"), having=group_size > 1
        )
        with_partition_ids = result.withColumn("task", F.spark_partition_id()).toArrow()
    assert_rows_equal(
        with_partition_ids.drop("task"),
        [(0, row_id, 1500) for row_id in range(0, 3000, 2)],
    )
    assert with_partition_ids["task"].to_pandas().value_counts().max() < 500


def test_semi_join_falls_back_to_shuffle_above_broadcast_limit(
    spark, monkeypatch, capsys
):
    docs = create_documents_df(spark, [(1, "a"), (2, "b"), (None, "c")])
    monkeypatch.setattr(joins, "BROADCAST_IDS", 1)
    with scoped_settings(spark, FORCE_SHUFFLE_SETTINGS):
        result = joins.semi_join_ids(
            docs, create_df(spark, [(2,), (None,)], "doc_id long")
        )
        assert "Broadcast" not in get_query_plan(result, capsys)
        assert result.columns == docs.columns
        assert_rows_equal(result.select("text"), [("b",), ("c",)])
