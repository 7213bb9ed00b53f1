"""Circulant MinHash (Li and Li, "C-MinHash", 2022) over word shingles.

Uses two permutations of the 32-bit integers instead of one per signature value. The first scrambles
the shingle hashes. The second is circularly shifted by k positions to produce signature value k.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from shoptrail.llm.batches import TextFunction, to_list_array, map_texts
from shoptrail.llm.words import (
    distinct_by_text,
    ngrams,
    mix_bits,
    whitespace_alphabet,
    split_words,
)

# Each permutation multiplies by three odd numbers, with xor-shifts in between.
INITIAL_PERMUTATION_MULTIPLIERS = (0xED5AD4BB, 0xAC4C1B51, 0x31848BAB)
CIRCULANT_MULTIPLIERS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)
# Sized so that a slice's shingles stay in the CPU cache while all signature values are computed.
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class Banding:
    """LSH banding: two documents are candidates if all ``rows`` values of any band match."""

    bands: int
    rows: int

    @classmethod
    def reaching(
        cls, threshold: float, max_miss_rate: float = 1e-6, rows: int = 5
    ) -> Banding:
        """Choose enough bands to cap false negatives at ``threshold`` to ``max_miss_rate``."""
        band_miss_rate = 1 - threshold**rows
        return cls(
            ceil(log(max_miss_rate) / log(band_miss_rate)) if band_miss_rate else 1,
            rows,
        )


def compute_sketches(
    docs: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Replace ``text`` with its shingle set's size, 128-bit digest and one LSH bucket per band."""

    def make_function() -> TextFunction:
        alphabet = whitespace_alphabet()

        def sketch_batch(texts: list[str]) -> list:
            hashes, offsets = shingle_sets(texts, shingle_words, alphabet)
            sizes = np.diff(offsets)
            digests = [
                xxhash.xxh3_128_digest(chunk)
                for chunk in np.split(hashes, offsets[1:-1])
            ]
            signatures = compute_signatures(
                hashes, offsets[:-1][sizes > 0], banding.bands * banding.rows
            )
            buckets = np.zeros((len(texts), banding.bands), np.int64)
            buckets[sizes > 0] = _hash_bands(signatures, banding)
            bucket_offsets = np.arange(len(texts) + 1) * banding.bands
            return [sizes, digests, to_list_array(buckets.ravel(), bucket_offsets)]

        return sketch_batch

    output_schema = "n_shingles long, set_digest binary, buckets array<long>"
    return map_texts(docs, make_function, output_schema, _SLICE_BYTES)


def shingle_sets(
    texts: list[str], shingle_words: int, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles, and the per-text offsets."""
    return distinct_by_text(*ngrams(split_words(texts, alphabet), shingle_words))


def compute_signatures(
    hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a signature of ``length`` values for each non-empty set beginning at ``starts``."""
    permuted = permute(hashes.astype(np.uint32), INITIAL_PERMUTATION_MULTIPLIERS)
    signatures = np.empty((length, len(starts)), np.uint32)
    for shift in range(length):
        shifted = permute(permuted - np.uint32(shift + 1), CIRCULANT_MULTIPLIERS)
        np.minimum.reduceat(shifted, starts, out=signatures[shift])
    return signatures.T


def permute(values: np.ndarray, multipliers: tuple[int, ...]) -> np.ndarray:
    """Apply a permutation of the 32-bit integers in place. Every step is invertible."""
    values *= np.uint32(multipliers[0])
    for multiplier in multipliers[1:]:
        values ^= values >> np.uint32(15)
        values *= np.uint32(multiplier)
    return values


def _hash_bands(signatures: np.ndarray, banding: Banding) -> np.ndarray:
    keys = np.tile(
        np.arange(1, banding.bands + 1, dtype=np.uint64), (len(signatures), 1)
    )
    for row in range(banding.rows):
        keys = mix_bits(keys) + signatures[:, row :: banding.rows]
    return mix_bits(keys).view(np.int64)
