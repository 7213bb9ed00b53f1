"""A SentencePiece BPE model as lookup tables, for encoding without running its merge loop.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
encoding of its own text (Berglund and van der Merwe, 2023). ``stay_apart`` checks this from the
merge histories of the two pieces, so a lattice search can find the encoding edge by edge.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
# Sentinel rank for a merge that does not exist. Lower ranks merge first.
_NO_MERGE_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PieceModel:
    """BPE lookup tables. Per-piece arrays end in a sentinel row, ``no_piece``, that never merges."""

    proto: bytes
    no_piece: int
    byte_ids: np.ndarray
    # Character id of each code point, or 0 if unknown. Mergeable characters come first.
    letter_of: np.ndarray
    # Whether two characters are adjacent in any piece. The last row covers all higher ids.
    adjoin: np.ndarray
    # The pieces that can appear in an encoding, sorted by their zero-padded character ids.
    ids: np.ndarray
    spellings: np.ndarray
    lengths: np.ndarray
    # (first symbol, last symbol, next merge rank), indexed by piece and number of merges applied.
    histories: np.ndarray
    # The sorted keys of all mergeable piece pairs, and their ranks.
    merge_keys: np.ndarray
    merge_ranks: np.ndarray

    def pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.no_piece + 1) + right

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in rank order and check that none crosses their boundary."""
        is_compatible = np.zeros(len(left), bool)
        active = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(active):
            _, left_symbol, left_rank = self.histories[left[active], left_step].T
            right_symbol, _, right_rank = self.histories[right[active], right_step].T
            keys = self.pair_keys(left_symbol, right_symbol)
            idx = np.searchsorted(self.merge_keys, keys).clip(
                max=len(self.merge_keys) - 1
            )
            boundary_rank = np.where(
                self.merge_keys[idx] == keys, self.merge_ranks[idx], _NO_MERGE_RANK
            )

            # Rank ties are broken in favor of the leftmost merge.
            merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            finished = np.minimum(left_rank, right_rank) == _NO_MERGE_RANK
            is_compatible[active[finished & ~merged]] = True
            still_active = ~(merged | finished)
            advance_left = left_rank <= right_rank
            left_step = (left_step + advance_left)[still_active]
            right_step = (right_step + ~advance_left)[still_active]
            active = active[still_active]
        return is_compatible


def load_piece_model(path: str) -> PieceModel:
    proto = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=proto)
    vocab_size = processor.get_piece_size()
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(processor.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte fallback")

    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    normal_ids = [
        i for i in range(vocab_size) if not any(check(i) for check in special_checks)
    ]
    piece_to_id = {processor.id_to_piece(i): i for i in normal_ids}
    ranks = np.unique(
        [-processor.get_score(i) for i in normal_ids], return_inverse=True
    )[1]
    piece_to_rank = dict(zip(piece_to_id, ranks.tolist()))

    mergeable_chars = sorted(
        {char for piece in piece_to_id if len(piece) > 1 for char in piece}
    )
    standalone_chars = sorted(
        {piece for piece in piece_to_id if len(piece) == 1}.difference(mergeable_chars)
    )
    char_to_id = {
        char: i for i, char in enumerate(mergeable_chars + standalone_chars, 1)
    }
    code_point_to_id = np.zeros(sys.maxunicode + 1, np.uint16)
    code_point_to_id[list(map(ord, char_to_id))] = list(char_to_id.values())

    max_length = max(map(len, piece_to_id))
    adjacency = np.zeros((len(mergeable_chars) + 2,) * 2, bool)
    lengths = np.zeros(vocab_size + 1, np.int32)
    histories = np.full(
        (vocab_size + 1, max_length, 3),
        (vocab_size, vocab_size, _NO_MERGE_RANK),
        np.int32,
    )
    spellings = np.zeros((vocab_size, max_length), np.uint16)
    for piece, piece_id in piece_to_id.items():
        char_ids = [char_to_id[char] for char in piece]
        adjacency[char_ids[:-1], char_ids[1:]] = True
        steps = [
            (piece_to_id[a], piece_to_id[b], rank)
            for a, b, rank in _merge_steps(piece, piece_to_rank)
        ]
        # A piece that is unreachable by merging its own characters never appears in an encoding.
        if len(steps) == len(piece):
            lengths[piece_id] = len(piece)
            histories[piece_id, : len(piece)] = steps
            spellings[piece_id, : len(piece)] = char_ids

    ids = np.flatnonzero(lengths).astype(np.int32)
    ids = ids[np.lexsort(spellings[ids].T[::-1])]
    merges = sorted(
        (
            piece_to_id[piece[:split]] * (vocab_size + 1) + piece_to_id[piece[split:]],
            rank,
        )
        for piece, rank in piece_to_rank.items()
        for split in range(1, len(piece))
        if piece[:split] in piece_to_id and piece[split:] in piece_to_id
    )
    merge_keys, merge_ranks = (np.array(column, np.int64) for column in zip(*merges))
    return PieceModel(
        proto=proto,
        no_piece=vocab_size,
        byte_ids=np.array(byte_ids, np.int32),
        letter_of=code_point_to_id,
        adjoin=adjacency,
        ids=ids,
        spellings=spellings[ids],
        lengths=lengths,
        histories=histories,
        merge_keys=merge_keys,
        merge_ranks=merge_ranks,
    )


def _merge_steps(
    piece: str, piece_to_rank: Mapping[str, int]
) -> Iterator[tuple[str, str, int]]:
    """Yield (first symbol, last symbol, next merge rank) at each BPE merge step of ``piece``."""
    symbols = list(piece)
    while True:
        candidates = (
            (piece_to_rank.get(a + b, _NO_MERGE_RANK), i)
            for i, (a, b) in enumerate(pairwise(symbols))
        )
        rank, i = min(candidates, default=(_NO_MERGE_RANK, 0))
        yield symbols[0], symbols[-1], rank
        if rank == _NO_MERGE_RANK:
            return
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
