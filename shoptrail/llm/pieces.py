"""SentencePiece encoding by suffix-array matching, and decoding.

A task concatenates a batch of text and indexes it with a suffix array. Two binary searches per
vocabulary piece give all its occurrences, which are the edges of a lattice. The edges are sorted by
position and relaxed in that order, for all words of the batch at once. An edge improves its end if
its piece stays apart from the piece chosen at its start, which yields exactly the model's BPE ids.

Text is first cut into words wherever no piece can span two letters, and each distinct word of the
batch is indexed once. A word is never cut, so a giant one costs about a second and up to 100 MB per
100,000 letters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shoptrail.llm.batches import (
    TextFunction,
    expand_ranges,
    id_and_text,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    runs,
)
from shoptrail.llm.piece_model import SPACE_MARK, PieceModel, load_piece_model

_SLICE_BYTES = 2 << 20
_LATTICE_CHARS = 1 << 18
_IDS_PER_BATCH = 1 << 20
# A prime number of slots, in which a task remembers which pairs of pieces stay apart.
_CACHE_SLOTS = 1_048_573
# Python marks each byte of broken UTF-8 with one of these surrogates.
_SURROGATE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Give (doc_id, ids, n_pieces, round_trips) for every row, without begin or end marks.

    The model must be of type BPE with byte fallback. ``round_trips`` says whether decoding the ids
    restores the text, which fails where the model normalises it or it holds the space mark U+2581.
    A null text is empty and has no ids. Null and repeated ids are carried along. The model is read
    where the job is submitted, so executors need not have the file.
    """
    tables = docs.sparkSession.sparkContext.broadcast(
        vars(_validate_model(load_piece_model(model_path)))
    )

    def make_function() -> TextFunction:
        encoder = PieceEncoder(PieceModel(**tables.value))
        decoder = PieceDecoder(encoder.processor)

        def encode(texts: list[str]) -> list:
            ids = encoder.encode(texts)
            restored = [back == text for back, text in zip(decoder.decode(ids), texts)]
            return [ids, pc.list_value_length(ids).cast(pa.int64()), restored]

        return encode

    columns = "ids array<int>, n_pieces long, round_trips boolean"
    return map_texts(id_and_text(docs), make_function, columns, _SLICE_BYTES)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Turn (doc_id, ids) into (doc_id, text).

    A null list gives the empty text. Control ids vanish, null and impossible ids read as the
    unknown piece, and each byte of broken UTF-8 becomes U+FFFD.
    """
    decoder = PieceDecoder(SentencePieceProcessor(model_file=model_path))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in runs(
                pc.list_value_length(batch["ids"]).to_numpy(), _IDS_PER_BATCH
            ):
                texts = pa.array(decoder.decode(batch["ids"][start:stop]), pa.string())
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:stop], "text": texts}
                )

    ids = F.coalesce(F.col("ids").cast("array<long>"), F.array()).alias("ids")
    rows = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), ids)
    return rows.mapInArrow(decode, "doc_id long, text string")


class PieceEncoder:
    """Encodes the batches of one task."""

    def __init__(self, model: PieceModel) -> None:
        self.processor = SentencePieceProcessor(model_proto=model.proto)
        self._model = model
        self._memo = np.full(_CACHE_SLOTS, -1, np.int64)
        # All suffixes that start with a piece sort between these two keys.
        self._lowest = _to_sort_keys(model.spellings)
        self._highest = _to_sort_keys(
            np.where(model.spellings == 0, 0xFFFF, model.spellings)
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        normal = [self.processor.normalize(text) for text in texts]
        text_starts = sizes_to_offsets(list(map(len, normal)))
        points = np.frombuffer("".join(normal).encode("utf-32-le"), np.uint32)
        letters = self._model.letter_of[points].clip(max=len(self._model.adjoin) - 1)
        is_cut = np.ones(len(points) + 1, bool)
        is_cut[1:-1] = ~self._model.adjoin[letters[:-1], letters[1:]]
        is_cut[text_starts] = True
        cuts = np.flatnonzero(is_cut)

        buffers = [None, pa.py_buffer(cuts * points.itemsize), pa.py_buffer(points)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, buffers
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(cuts, text_starts)]
        )

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """The ids of words given in UTF-32, with one lattice of bounded size after the other."""
        bounds = sizes_to_offsets(pc.binary_length(words).to_numpy() // 4)
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for first, stop in runs(np.diff(bounds), _LATTICE_CHARS):
            points = np.frombuffer(words.buffers()[2], np.uint32, bounds[stop])[
                bounds[first] :
            ]
            encoded.append(
                self._encode_block(points, bounds[first : stop + 1] - bounds[first])
            )
        return pa.concat_arrays(encoded)

    def _encode_block(self, points: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        letters = self._model.letter_of[points]
        chosen = self._relax(*self._edges(letters), bounds)
        unknown = np.flatnonzero(letters == 0)
        ends = self._trace_back(chosen, bounds)

        # An unknown character is a word of its own, and is spelled in the pieces of its bytes.
        raw = np.frombuffer(
            points[unknown].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        widths = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], points[unknown], side="right"
        )
        byte_ends = np.repeat(unknown + 1, widths)
        places = np.searchsorted(ends, byte_ends)
        ids = np.insert(chosen[ends], places, self._model.byte_ids[raw])
        return to_list_array(
            ids, np.searchsorted(np.insert(ends, places, byte_ends), bounds, "right")
        )

    def _edges(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The start and the piece of every occurrence of every piece."""
        depth = self._model.spellings.shape[1]
        suffixes = suffix_array(letters, depth)
        prefixes = _to_sort_keys(
            sliding_window_view(np.pad(letters, (0, depth)), depth)
        )[suffixes]
        first = np.searchsorted(prefixes, self._lowest)
        counts = np.searchsorted(prefixes, self._highest, side="right") - first
        return suffixes[expand_ranges(first, counts)], np.repeat(
            self._model.ids, counts
        )

    def _relax(
        self, starts: np.ndarray, pieces: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """For each position, the last piece in the encoding of its word up to there."""
        sizes = np.diff(bounds)
        ends = starts + self._model.lengths[pieces]
        depth_in_word = (
            np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes) + 1
        ).astype(np.min_scalar_type(sizes.max()))
        depths = depth_in_word[ends - 1]
        lengths = ends - starts
        inside = np.flatnonzero(depths >= lengths)
        order = inside[np.argsort(depths[inside], kind="stable")]
        # No edge ends at position 0, so it stands for "no piece" before the first of a word.
        sources = np.where(depths == lengths, 0, starts)

        chosen = np.full(bounds[-1] + 1, self._model.no_piece, np.int32)
        for wave in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
            fitting = wave[self._stay_apart(chosen[sources[wave]], pieces[wave])]
            chosen[ends[fitting]] = pieces[fitting]
        return chosen

    def _trace_back(self, chosen: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The positions at which the pieces of the words' encodings end, in order."""
        is_end = np.zeros(len(chosen), bool)
        known = chosen[bounds[1:]] != self._model.no_piece
        starts = bounds[:-1][known]
        cursors = bounds[1:][known]
        while len(cursors):
            is_end[cursors] = True
            cursors = cursors - self._model.lengths[chosen[cursors]]
            starts, cursors = starts[cursors > starts], cursors[cursors > starts]
        return np.flatnonzero(is_end)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The model's answer, remembered in the lowest bit of a slot, below the pair's key."""
        keys = self._model.pair_keys(left, right)
        entries = self._memo[keys % _CACHE_SLOTS]
        missed = np.flatnonzero(entries >> 1 != keys)
        if len(missed):
            new, which = np.unique(keys[missed], return_inverse=True)
            answers = new << 1 | self._model.stay_apart(
                *np.divmod(new, self._model.no_piece + 1)
            )
            self._memo[new % _CACHE_SLOTS] = answers
            entries[missed] = answers[which]
        return (entries & 1).astype(bool)


class PieceDecoder:
    """Gathers the bytes of all pieces of a batch in one step."""

    def __init__(self, processor: SentencePieceProcessor) -> None:
        surfaces, opens_word = [], []
        for number in range(processor.get_piece_size()):
            piece = processor.id_to_piece(number)
            if processor.is_byte(number):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(number) or processor.is_unknown(number):
                surfaces.append(processor.decode([number]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
            opens_word.append(piece.startswith(SPACE_MARK))
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._unknown = processor.unk_id()
        # Most models put a space before the text, which is to be taken off its first piece.
        self._added_space = np.array(opens_word) & processor.normalize("a").startswith(
            SPACE_MARK
        )

    def decode(self, rows: pa.ListArray) -> list[str]:
        ids = rows.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        surfaces = self._surfaces.take(ids)
        offsets = sizes_to_offsets(pc.binary_length(surfaces).to_numpy())
        bounds = offsets[sizes_to_offsets(pc.list_value_length(rows).to_numpy())]
        first_visible = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        starts = bounds[:-1] + np.append(self._added_space[ids], False)[first_visible]
        data = bytes(surfaces.buffers()[2] or b"")
        return [_decode_utf8(data[start:end]) for start, end in zip(starts, bounds[1:])]


def suffix_array(letters: np.ndarray, depth: int) -> np.ndarray:
    """The positions of a text of 16-bit letters, sorted by at least the next ``depth`` letters.

    Each pass of prefix doubling ranks the suffixes by twice as many letters as the one before.
    """
    size, compared = len(letters), 4
    quads = sliding_window_view(np.pad(letters, (0, compared - 1)), compared)
    keys = np.ascontiguousarray(quads, ">u2").view(">u8").ravel().astype(np.uint64)
    suffixes = np.argsort(keys)
    while compared < depth:
        ordered = keys[suffixes]
        ranks = np.zeros(size + compared, np.int64)
        ranks[suffixes] = 1 + sizes_to_offsets(ordered[1:] != ordered[:-1])
        keys = ranks[:size] << 32 | ranks[compared:]
        suffixes = np.argsort(keys)
        compared *= 2
    return suffixes


def _to_sort_keys(spellings: np.ndarray) -> np.ndarray:
    """Rows of letters as byte strings that sort in the same order."""
    return (
        np.ascontiguousarray(spellings, ">u2")
        .view(f"S{2 * spellings.shape[1]}")
        .ravel()
    )


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(_SURROGATE_REPLACEMENTS)


def _validate_model(model: PieceModel) -> PieceModel:
    """Refuse a model that segments by other rules, as shown by a text of all its own pieces."""
    encoder = PieceEncoder(model)
    text = "".join(encoder.processor.id_to_piece(np.sort(model.ids).tolist()))
    if encoder.encode([text])[0].as_py() != encoder.processor.encode(text):
        raise ValueError("only plain BPE models are supported")
    return model
