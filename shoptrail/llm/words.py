"""Vectorized tokenization of text batches into 64-bit word and n-gram hashes."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from shoptrail.llm.batches import sizes_to_offsets

# An alphabet is a lookup table from code point to character ID, with 0 for word separators.
_SEPARATOR = 0
_SINGLE_CHAR_WORD_FLAG = 1 << 31
# Kana and Han characters, which are written without spaces.
_UNSPACED_RANGES = ((0x3040, 0x3100), (0x3400, 0xA000), (0x20000, 0x32400))
_BLOCK_CHARS = 1 << 16


class Words(NamedTuple):
    """Word hashes and spans. Text ``i`` occupies ``bounds[i]:bounds[i + 1]`` of the other arrays."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def whitespace_alphabet() -> np.ndarray:
    """Build an alphabet that splits on ASCII whitespace and lowercases only A to Z."""
    alphabet = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    alphabet[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    alphabet[list(b" \t\n\v\f\r")] = _SEPARATOR
    return alphabet


def casefolded_alphabet() -> np.ndarray:
    """Build a case-insensitive alphanumeric alphabet where each Han or kana character is a word."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    alphabet = code_points + 1
    uppercase = np.flatnonzero(np.char.isupper(characters))
    alphabet[uppercase] = [
        ord(chr(code_point).lower()[0]) + 1 for code_point in uppercase
    ]
    for start, stop in _UNSPACED_RANGES:
        alphabet[start:stop] |= _SINGLE_CHAR_WORD_FLAG
    alphabet[~np.char.isalnum(characters)] = _SEPARATOR
    return alphabet


def split_words(
    texts: Sequence[str], alphabet: np.ndarray, stem_letters: int | None = None
) -> Words:
    """Tokenize texts into words. ``starts`` and ``ends`` are code point offsets within each text.

    With ``stem_letters``, each word has a row of two hashes: one for its prefix of that length and
    one for the full word.
    """
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    blocks = _iter_word_blocks(" ".join([*texts, ""]), alphabet, stem_letters)
    hashes, starts, ends = map(np.concatenate, zip(*blocks))
    bounds = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(bounds))
    return Words(hashes, starts - base_offsets, ends - base_offsets, bounds)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram hashes in order, and the per-text bounds.

    A text with fewer than ``n`` words, but at least one, yields a single n-gram of all its words.
    """
    counts = np.diff(words.bounds)
    words_left = np.repeat(words.bounds[1:], counts) - np.arange(len(words.codes))
    hashes = words.codes.copy()
    for shift in range(1, n):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes[:-shift] += words.codes[shift:] * (words_left[:-shift] > shift)
    is_valid = words_left >= n
    is_valid[words.bounds[:-1][counts > 0]] = True
    return mix_bits(hashes[is_valid]), sizes_to_offsets(
        np.maximum(counts - n + 1, counts > 0)
    )


def distinct_by_text(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the hashes within each text, and return them with updated bounds."""
    hashes = hashes.copy()
    for start, stop in zip(bounds[:-1], bounds[1:]):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    return hashes[is_first[:-1]], sizes_to_offsets(is_first)[bounds]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values in place with the SplitMix64 finalizer."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _iter_word_blocks(
    text: str, alphabet: np.ndarray, stem_letters: int | None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the words' (hashes, starts, ends) one block at a time for CPU cache locality."""
    offset, block_size = 0, _BLOCK_CHARS
    while offset < len(text):
        block = text[offset : offset + block_size].encode("utf-32-le")
        char_ids = alphabet.take(np.frombuffer(block, np.uint32))
        in_word = char_ids != _SEPARATOR
        is_single_char = char_ids >= _SINGLE_CHAR_WORD_FLAG
        is_boundary = (
            (in_word[1:] != in_word[:-1]) | is_single_char[1:] | is_single_char[:-1]
        )
        boundaries = np.concatenate([[0], np.flatnonzero(is_boundary) + 1])
        if not in_word[-1]:
            boundaries = np.append(boundaries, len(char_ids))
        if len(boundaries) == 1:
            block_size *= 2
            continue

        starts, length = boundaries[:-1], boundaries[-1]
        positions = np.arange(length) - np.repeat(starts, np.diff(boundaries))
        char_hashes = mix_bits((positions << 32 | char_ids[:length]).view(np.uint64))
        hashes = np.add.reduceat(char_hashes, starts)
        if stem_letters:
            # Invert the bits so a stem does not collide with a full word of the same spelling.
            stem_hashes = ~np.add.reduceat(
                char_hashes * (positions < stem_letters), starts
            )
            hashes = np.column_stack([stem_hashes, hashes])
        is_word = in_word[starts]
        yield hashes[is_word], starts[is_word] + offset, boundaries[1:][
            is_word
        ] + offset
        offset, block_size = offset + length, _BLOCK_CHARS
