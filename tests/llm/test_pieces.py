"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.piece_model import load_piece_model
from shoptrail.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
    suffix_array,
)
from tests.llm.corpus import (
    create_documents_df,
    random_words,
    text_of,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, read_rows

FRAGMENTS = [*"aeinst .-=*\n\0▁é好😀", "   ", "the", "ing"]
FRAGMENTS += ["<s>", "<0x41>", "====", "ass", "\U0010ffff"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def model_path():
    return queries.get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def encoder(model_path):
    return PieceEncoder(load_piece_model(model_path))


@pytest.fixture(scope="module")
def decoder(encoder):
    return PieceDecoder(encoder.processor)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([1, 2, 300]), min_size=1, max_size=60))
def test_suffix_array_is_sorted(symbols):
    order = suffix_array(np.array(symbols, np.uint16), depth=64)
    assert list(order) == sorted(range(len(symbols)), key=lambda start: symbols[start:])


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, max_size=8))
def test_encoding_matches_sentencepiece(encoder, texts):
    assert encoder.encode(texts).to_pylist() == [
        encoder.processor.encode(text) for text in texts
    ]


def test_merge_ties_in_repeated_characters_match_sentencepiece(encoder):
    texts = [f"x{char * count}y" for char in " a-=" for count in (*range(40), 5000)]
    assert encoder.encode(texts).to_pylist() == encoder.processor.encode(texts)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=8), max_size=5
    )
)
def test_decoding_matches_sentencepiece(encoder, decoder, rows):
    expected = [encoder.processor.decode(ids) if ids else "" for ids in rows]
    assert decoder.decode(pa.array(rows, pa.list_(pa.int32()))) == expected


def test_query_encodes_every_document(spark, data_dir, encoder):
    docs = read_rows(data_dir, "documents")
    encoded = encoder.processor.encode([row["text"] for row in docs])
    expected = [(row["doc_id"], ids, len(ids), True) for row, ids in zip(docs, encoded)]
    assert_rows_equal(queries.document_pieces(spark, data_dir), expected)


def test_edge_case_rows_round_trip(spark, model_path):
    rows = [
        (None, " a  b\n"),
        (1, None),
        (2, ""),
        (3, text_of(random_words(1, 500_000))),
        *[(4, "😀")] * 2,
    ]
    encoded_df = encode_pieces(
        create_documents_df(spark, [*rows, (5, "a▁b")]), model_path
    ).cache()
    assert_rows_equal(encoded_df.where("NOT round_trips").select("doc_id"), [(5,)])
    expected = [(doc_id, text or "") for doc_id, text in rows] + [(5, "a b")]
    assert_rows_equal(
        decode_pieces(with_conflicting_columns(encoded_df), model_path), expected
    )
    encoded_df.unpersist()
    assert encode_pieces(create_documents_df(spark, []), model_path).isEmpty()


def test_decodes_null_and_out_of_range_token_ids(spark, model_path):
    encoded_df = create_df(
        spark, [(1, None), (2, [None, -1, 10**9])], "doc_id long, ids array<int>"
    )
    assert_rows_equal(decode_pieces(encoded_df, model_path), [(1, ""), (2, " ⁇ " * 3)])


def test_rejects_non_bpe_model(spark, encoder, tmp_path):
    # Appending another trainer_spec to the protobuf overrides the model type with "unigram".
    (tmp_path / "other.model").write_bytes(
        encoder.processor.serialized_model_proto() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="BPE"):
        encode_pieces(create_documents_df(spark, []), str(tmp_path / "other.model"))
