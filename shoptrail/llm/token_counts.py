"""Exact token counts, with large documents encoded in overlapping chunks.

A tokenizer needs over a hundred bytes of memory per character, so large texts are encoded in
chunks. Tokens near a chunk edge can be wrong, so adjacent chunks overlap and are spliced at a
provably stable boundary. This relies on the pre-tokenizer: it splits text into words from left to
right with no lookbehind, and no token crosses a word boundary. Any word start far enough from the
end of the left chunk is therefore also a boundary in the full text. If the right chunk starts a
word at the same offset, its encoding matches that of the full text from there. If no such boundary
exists, the overlap is doubled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from shoptrail.llm.batches import TextFunction, id_and_text, map_texts, sizes_to_offsets

# Number of words at the end of a chunk that may be split differently than in the full text.
_UNSTABLE_BOUNDARY_WORDS = 2
_SLICE_BYTES = 8 << 20
_WORDS_PER_CALL = 2048
# Lookup table: true for UTF-8 leading bytes that cannot start a whitespace character.
_IS_NON_WHITESPACE_BYTE = ~np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for every row, using a ``tokenizers`` JSON file.

    No special tokens are added, and padding and truncation are disabled. A special token's string
    in the text counts as that token. Null text is treated as empty and has no tokens. Rows with
    null or duplicate doc_ids are preserved. The file is read on the driver, so executors do not
    need it.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def make_count_fn() -> TextFunction:
        # Disable tokenizer threads, since Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = ChunkedEncoder(
            Tokenizer.from_str(tokenizer_json.value), chunk_chars, overlap_chars
        )
        return lambda texts: [encoder.counts(texts)]

    with_size = id_and_text(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    return map_texts(with_size, make_count_fn, "n_tokens long", _SLICE_BYTES)


class _Chunk(NamedTuple):
    end: int
    ids: list[int]
    # Maps each word's start offset in the full text to the index of its first token.
    word_starts: dict[int, int]


class ChunkedEncoder:
    """Encodes text of any length, with memory usage that depends only on its longest word."""

    def __init__(
        self, tokenizer: Tokenizer, chunk_chars: int, overlap_chars: int
    ) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the post-processor, which would only shift offsets here.
        tokenizer.post_processor = None
        self._tokenizer = tokenizer
        self._chunk_chars = chunk_chars
        self._overlap_chars = overlap_chars
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._longest_special = max(
            (len(token.content) for token in added_tokens), default=0
        )

    def counts(self, texts: list[str]) -> list[int]:
        """Return the token count of each text. Texts that fit in one chunk skip splicing."""
        short_counts = iter(
            self._count_whole(
                [text for text in texts if len(text) <= self._chunk_chars]
            )
        )
        return [
            (
                next(short_counts)
                if len(text) <= self._chunk_chars
                else sum(map(len, self.spliced_ids(text)))
            )
            for text in texts
        ]

    def spliced_ids(self, text: str) -> Iterator[list[int]]:
        """Yield lists of token ids that concatenate to the encoding of the full text."""
        start = splice_offset = first_token = 0
        overlap = self._overlap_chars
        left = self._encode(text, start, self._chunk_chars)
        while left.end < len(text):
            right_start = max(splice_offset, left.end - overlap)
            right = self._encode(text, right_start, left.end + self._chunk_chars)
            boundary = self._stable_boundary(left, right, right_start)
            if boundary is None:
                # Widen the overlap on both sides. Tokens already yielded are unaffected.
                left = self._encode(text, start, left.end + overlap)
                overlap *= 2
                continue
            yield left.ids[first_token : left.word_starts[boundary]]
            start = right_start
            splice_offset = boundary
            first_token = right.word_starts[boundary]
            left, overlap = right, self._overlap_chars
        yield left.ids[first_token:]

    def _stable_boundary(
        self, left: _Chunk, right: _Chunk, right_start: int
    ) -> int | None:
        """Find the end of the last word both chunks encode identically, away from their edges."""
        min_offset = right_start + self._longest_special
        max_offset = left.end - self._longest_special
        stable_starts = [
            start for start in left.word_starts if min_offset < start <= max_offset
        ][:-_UNSTABLE_BOUNDARY_WORDS]
        for start, end in reversed(list(zip(stable_starts, stable_starts[1:]))):
            if start in right.word_starts and end in right.word_starts:
                left_ids, right_ids = (
                    chunk.ids[chunk.word_starts[start] : chunk.word_starts[end]]
                    for chunk in (left, right)
                )
                if left_ids == right_ids:
                    return end
        return None

    def _encode(self, text: str, start: int, end: int) -> _Chunk:
        encoding = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        word_ids = encoding.word_ids
        word_starts: dict[int, int] = {}
        for index, (word_id, prev_id, span) in enumerate(
            zip(word_ids, [None, *word_ids], encoding.offsets)
        ):
            if word_id != prev_id:
                word_starts.setdefault(start + span[0], index)
        return _Chunk(min(end, len(text)), encoding.ids, word_starts)

    def _count_whole(self, texts: list[str]) -> list[int]:
        """Count tokens without chunking. For byte-level BPE, encode each distinct word once."""
        if self._token_bytes is None or not any(texts):
            return [len(self._ids(text)) for text in texts]
        utf8_texts = [text.encode() for text in texts]
        data = b"".join(utf8_texts)
        text_offsets = sizes_to_offsets(list(map(len, utf8_texts)))
        is_boundary = _word_start_mask(data)
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        # Words tokenize the same in any order, but a text's first word must not follow another.
        offsets = sizes_to_offsets(pc.binary_length(words.dictionary).to_numpy())
        distinct_bytes = words.dictionary.buffers()[2][: offsets[-1]].to_pybytes()
        batch_offsets = np.union1d(
            offsets[~_word_start_mask(distinct_bytes)[offsets]],
            offsets[::_WORDS_PER_CALL],
        )
        ids = chain.from_iterable(
            self._ids(distinct_bytes[a:b].decode()) for a, b in pairwise(batch_offsets)
        )
        token_ends = np.cumsum(self._token_bytes[np.fromiter(ids, np.int32)])
        tokens_per_word = np.diff(np.searchsorted(token_ends, offsets, side="right"))
        cumulative_tokens = sizes_to_offsets(tokens_per_word[words.indices.to_numpy()])
        return np.diff(
            cumulative_tokens[np.searchsorted(word_offsets, text_offsets)]
        ).tolist()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        """Token byte lengths for plain byte-level BPE (where a space starts a word), else None."""
        tokenizer = self._tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_plain_byte_bpe = (
            isinstance(pre_tokenizer, ByteLevel)
            and isinstance(model, BPE)
            and pre_tokenizer.use_regex
            and not (tokenizer.normalizer or pre_tokenizer.add_prefix_space)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and all(re.fullmatch("[!-~]+", token.content) for token in added_tokens)
            and not any(token.lstrip or token.rstrip for token in added_tokens)
        )
        if not is_plain_byte_bpe:
            return None
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths


def _word_start_mask(data: bytes) -> np.ndarray:
    """Return a mask over offsets 0..len(data) marking spaces followed by non-whitespace."""
    values = np.frombuffer(data + b"\n\n", np.uint8)
    return (values[:-1] == ord(" ")) & _IS_NON_WHITESPACE_BYTE[values[1:]]
