"""Tests for chunked token counting against unchunked encoding of each text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm import queries
from shoptrail.llm.token_counts import ChunkedEncoder, count_tokens
from tests.llm.corpus import create_documents_df, random_words, text_of
from tests.support import assert_rows_equal, read_rows

FRAGMENTS = [*"al' \n.7é好😀\xa0\u2003\x1c", "é", "'ll", " the"]
FRAGMENTS += [" " * 9, "x" * 40, "<|endoftext|>", "<|endof"]


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, "word_bpe_49k.json"]
)
def tokenizer(request):
    return Tokenizer.from_file(queries.get_tokenizer_path(request.param))


def whole(tokenizer, text):
    return tokenizer.encode(text, add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=30, max_size=150).map("".join),
    st.integers(40, 90),
    st.integers(1, 40),
)
def test_chunked_encoding_matches_unchunked(
    tokenizer, text, chunk_chars, overlap_chars
):
    chunks = ChunkedEncoder(tokenizer, chunk_chars, overlap_chars).spliced_ids(text)
    assert [token_id for chunk in chunks for token_id in chunk] == whole(
        tokenizer, text
    )


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return ChunkedEncoder(tokenizer, 200, 50)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.text() | st.lists(st.sampled_from([*FRAGMENTS, " ", " "])).map("".join))
)
def test_batched_counts_match_individual_counts(tokenizer, encoder, texts):
    assert encoder.counts(texts) == [len(whole(tokenizer, text)) for text in texts]


def test_chunk_overlap_expands_only_around_oversized_word(tokenizer):
    text = text_of(random_words(1, 2000), ["ab" * 3000], random_words(2, 20_000))
    chunks = list(ChunkedEncoder(tokenizer, 500, 64).spliced_ids(text))
    assert [token_id for chunk in chunks for token_id in chunk] == whole(
        tokenizer, text
    )
    assert len(chunks) > 150


def test_query_counts_tokens_for_every_document(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    expected = [
        (row["doc_id"], len(row["text"].encode()), token_count, token_count > 1024)
        for row in read_rows(data_dir, "documents")
        for token_count in [len(whole(tokenizer, row["text"]))]
    ]
    assert_rows_equal(queries.document_token_counts(spark, data_dir), expected)


def test_handles_edge_case_rows(spark):
    path = queries.get_tokenizer_path(queries.COUNTING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    rows = [
        (None, "é"),
        (1, None),
        (2, ""),
        (3, text_of(random_words(3, 100_000))),
        (4, " " * 100_000),
    ]
    rows += [(5, "<|endoftext|>")] * 2
    expected = [
        (doc_id, len((text or "").encode()), len(whole(tokenizer, text or "")))
        for doc_id, text in rows
    ]
    assert_rows_equal(count_tokens(create_documents_df(spark, rows), path), expected)
    assert count_tokens(create_documents_df(spark, []), path).isEmpty()
