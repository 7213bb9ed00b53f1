"""Detect benchmark items in training documents, including edited copies.

Rare word n-grams from the items serve as seeds. A document that shares two seeds with an item is
locally aligned with it at word level around those seeds (Smith and Waterman, 1981).

An n-gram is rare if the product of its words' corpus frequencies is low. Using the frequency of
the n-gram itself would miss the items that leaked most often.

Any number of items may share a passage. Its seeds are joined to those items as a single bundle,
and their alignments with a document reuse cached matrix rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.llm.batches import (
    TextFunction,
    id_and_text,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    iter_text_slices,
)
from shoptrail.llm.joins import (
    salted_join,
    with_group_aggregates,
    semi_join_ids,
    anti_join_ids,
)
from shoptrail.llm.words import (
    Words,
    distinct_by_text,
    casefolded_alphabet,
    ngrams,
    split_words,
)
from shoptrail.storage.scratch import materialize

MATCH, MISMATCH, GAP = 2, -1, -1

_SEEDS_PER_CANDIDATE = 2
# Smoothing term added to the corpus size, so that no word in a tiny corpus counts as frequent.
_PRIOR_WORDS = 10_000
# Hashes are prefiltered with a bitmap of 2 ** 26 bits (8 MB), regardless of benchmark size.
_BITMAP_HASH_BITS = 26
_ITEMS_PER_ROW = 256
# Matrix rows are cached for this many passages, 8 MB each. Evicted rows are recomputed.
_CACHED_PASSAGES = 4
_CACHED_BYTES = 8 << 20
_CACHE_ENTRY_BYTES = 400
_PASSAGE_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("doc_id", "item", "item_words", "points", "start", "end")
)

RowScorer = Callable[[bytes, np.uint64], tuple[bytes, int, int]]
# Returns the row scorer for a passage.
RowScorerFactory = Callable[[bytes], RowScorer]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for seed selection and leak detection."""

    seed_words: int = 3
    # Maximum probability that a seed starts at a given word. If a window of an item has too few
    # such n-grams, all of its n-grams become seeds.
    seed_chance: float = 1e-6
    # A match is a leak if it reaches this fraction of a verbatim copy's score, or the score of this
    # many verbatim words.
    similarity: float = 0.45
    certain_words: int = 13
    # Matches that score less than this many verbatim words are always discarded.
    least_words: int = 5


def find_leaked_passages(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return (doc_id, item_id, similarity, start, end) for the best leak per document and item.

    ``items`` has (item_id, text). Matching ignores case and punctuation. The similarity is 1 for a
    verbatim copy, and ``text[start:end]`` is the aligned passage.

    Null or empty texts and items shorter than ``least_words`` never match. Null ids are treated as
    regular ids. Duplicate items count once, while duplicate documents are each reported.
    """
    docs = id_and_text(docs)
    text = F.col("text").cast("string")
    items = items.select("item_id", text.alias("text"), F.xxhash64(text).alias("item"))
    items = materialize(items.where("text != ''").distinct())
    item_texts = items.select("item", "text").distinct()

    seeds = materialize(_select_seeds(docs, item_texts, config))
    hits = materialize(
        _prefilter_ngrams(docs, _build_bitmap_filter(seeds, "seed"), config.seed_words)
    )
    candidates = materialize(_find_candidates(hits, seeds))

    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("item"))
    items_by_doc = (
        salted_join(candidates, item_texts, "item", "doc_id")
        .withColumn("part", F.floor(row_number / _ITEMS_PER_ROW))
        .groupBy("doc_id", "part")
        .agg(F.collect_list(F.struct("item", "text", "seeds")).alias("items"))
        .withColumnRenamed("doc_id", "suspect_id")
    )
    candidate_docs = semi_join_ids(docs, candidates).join(
        items_by_doc, F.expr("doc_id <=> suspect_id")
    )
    passages = _align_candidates(candidate_docs, config)
    score_in_words = F.col("points") / MATCH
    similarity = score_in_words / F.col("item_words")
    leaks = materialize(
        passages.where(score_in_words >= config.least_words)
        .where(
            (similarity >= config.similarity) | (score_in_words >= config.certain_words)
        )
        .withColumn("similarity", similarity)
    )
    leaks_with_ids = salted_join(
        leaks, items.select("item", "item_id"), "item", "doc_id"
    )
    return leaks_with_ids.select("doc_id", "item_id", "similarity", "start", "end")


def flag_contamination(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return (doc_id, contaminated, n_items) for every row, plus its best match or nulls.

    Rows with the same id get the same result. Similarity ties are broken by the largest item id.
    """
    best_match = F.max(F.struct("similarity", "item_id", "start", "end")).alias("best")
    leaks = find_leaked_passages(docs, items, config).groupBy("doc_id")
    leaks = leaks.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"), best_match
    )
    leaks = leaks.withColumnRenamed("doc_id", "leak_id")
    return (
        id_and_text(docs)
        .join(leaks, F.expr("doc_id <=> leak_id"), "left")
        .selectExpr(
            "doc_id",
            "best IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.*",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a leaked passage, along with all rows that share their id."""
    return anti_join_ids(docs, find_leaked_passages(docs, items, config))


def align(
    item: np.ndarray,
    passage: np.ndarray,
    scorer_factory: RowScorerFactory | None = None,
) -> tuple[int, int, int]:
    """Return (score, start, stop) of the best local alignment, covering ``passage[start:stop]``."""
    scorer_factory = scorer_factory or _make_row_scorer
    score, item_stop, stop = _best_cell(item, passage, scorer_factory)
    _, _, length = _best_cell(
        item[:item_stop][::-1], passage[:stop][::-1], scorer_factory
    )
    return score, stop - length, stop


def _best_cell(
    item: np.ndarray, passage: np.ndarray, scorer_factory: RowScorerFactory
) -> tuple[int, int, int]:
    """Return (score, row, column) of the highest-scoring cell in the Smith-Waterman matrix."""
    score_next_row = scorer_factory(passage.astype(np.uint64).tobytes())
    row = np.zeros(len(passage) + 1, np.int32).tobytes()
    best = (0, 0, 0)
    for row_index, word in enumerate(item.astype(np.uint64), 1):
        row, score, column = score_next_row(row, word)
        if score > best[0]:
            best = (score, row_index, column)
    return best


def _make_row_scorer(passage: bytes) -> RowScorer:
    """Build a function mapping (matrix row, word) to (next row, max score, argmax column).

    A row depends only on these inputs, so it is memoised and reused by items that share words.
    """
    words = np.frombuffer(passage, np.uint64)
    gap_penalties = np.arange(len(words) + 1, dtype=np.int32) * GAP

    @lru_cache(_CACHED_BYTES // (gap_penalties.nbytes + _CACHE_ENTRY_BYTES))
    def score_next_row(previous_row: bytes, word: np.uint64) -> tuple[bytes, int, int]:
        row = np.frombuffer(previous_row, np.int32).copy()
        row[1:] = np.maximum(
            row[:-1] + np.where(words == word, MATCH, MISMATCH), row[1:] + GAP
        )
        # A running maximum propagates scores along the row, with one gap penalty per step.
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        column = int(row.argmax())
        return row.tobytes(), int(row[column]), column

    return score_next_row


def _find_candidates(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return (doc_id, item, seeds) for each document-item pair that shares enough seeds.

    Seeds with the same set of items form a bundle, keyed by those items' hashes, so documents join
    to items once per bundle instead of once per seed. A seed repeated in an item suffices alone.
    """
    bundle_key = F.bit_xor(F.xxhash64("item", "repeats")).alias("bundle")
    seeds = materialize(with_group_aggregates(seeds, "seed", "item", bundle_key))
    doc_bundles = materialize(
        salted_join(hits, seeds.select("seed", "bundle").distinct(), "seed", "doc_id")
        .groupBy("doc_id", "bundle")
        .agg(F.collect_set("seed").alias("seeds"))
    )
    return (
        salted_join(doc_bundles, seeds.drop("seed").distinct(), "bundle", "doc_id")
        .groupBy("doc_id", "item")
        .agg(
            F.flatten(F.collect_list("seeds")).alias("seeds"),
            F.max("repeats").alias("repeats"),
        )
        .where((F.size("seeds") >= _SEEDS_PER_CANDIDATE) | F.col("repeats"))
        .drop("repeats")
    )


def _select_seeds(docs: DataFrame, items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return (item, seed, repeats), where ``repeats`` flags seeds that recur within the item."""

    def make_tokenizer() -> TextFunction:
        alphabet = casefolded_alphabet()

        def tokenize(texts: list[str]) -> list:
            words = split_words(texts, alphabet)
            words_and_ngrams = (words.codes, words.bounds), ngrams(
                words, config.seed_words
            )
            return [
                to_list_array(hashes.view(np.int64), offsets)
                for hashes, offsets in words_and_ngrams
            ]

        return tokenize

    tokenized = map_texts(items, make_tokenizer, "word array<long>, seed array<long>")
    tokens = tokenized.select("item", F.posexplode(F.arrays_zip("word", "seed")))
    tokens = materialize(tokens.select("item", "pos", "col.*"))

    word_counts = materialize(_word_counts(docs, _build_bitmap_filter(tokens, "word")))
    corpus_size = (word_counts.agg(F.sum("count")).first()[0] or 0) + _PRIOR_WORDS
    log_prob = F.log(F.coalesce("count", F.lit(1)) / corpus_size)
    ngram_window = (
        Window.partitionBy("item").orderBy("pos").rowsBetween(0, config.seed_words - 1)
    )
    item_ngrams = (
        salted_join(tokens, word_counts, "word", "item", "left")
        .withColumn(
            "is_rare", F.exp(F.sum(log_prob).over(ngram_window)) <= config.seed_chance
        )
        .withColumn("item_words", F.count("*").over(Window.partitionBy("item")))
        .where("seed IS NOT NULL")
    )
    return (
        _flag_sparse_windows(item_ngrams, config)
        .where("is_rare OR in_sparse_stretch")
        .groupBy("item", "seed")
        .agg((F.count("*") > 1).alias("repeats"))
    )


def _flag_sparse_windows(item_ngrams: DataFrame, config: MatchConfig) -> DataFrame:
    """Add ``in_sparse_stretch`` to the n-grams (item, item_words, pos, seed, is_rare).

    A sliding window starts at every word and spans the item's minimum leak length. It is sparse if
    a single edit could leave it with too few rare n-grams to produce a candidate.
    """
    similarity_words = F.floor(F.col("item_words") * config.similarity)
    min_words = F.lit(max(config.least_words, config.seed_words))
    window_words = F.greatest(
        F.least(similarity_words, F.lit(config.certain_words)), min_words
    ).cast("int")
    window_ngrams = window_words - config.seed_words + 1

    item_window = Window.partitionBy("item").orderBy("pos")
    lookahead = item_window.rowsBetween(
        0, max(config.certain_words, config.least_words)
    )
    lookback = item_window.rowsBetween(Window.unboundedPreceding, 0)
    rare_seeds = F.filter(
        F.slice("ahead", 1, window_ngrams), lambda ngram: ngram["is_rare"]
    )["seed"]
    is_sparse = (
        F.size(F.array_distinct(rare_seeds)) < _SEEDS_PER_CANDIDATE + config.seed_words
    )
    in_bounds = F.col("pos") + window_words <= F.col("item_words")
    return (
        item_ngrams.withColumn(
            "ahead", F.collect_list(F.struct("seed", "is_rare")).over(lookahead)
        )
        .withColumn(
            "sparse_until",
            F.when(in_bounds & is_sparse, F.col("pos") + window_ngrams).otherwise(0),
        )
        .withColumn(
            "in_sparse_stretch", F.col("pos") < F.max("sparse_until").over(lookback)
        )
        .drop("ahead", "sparse_until")
    )


def _word_counts(docs: DataFrame, bitmap_filter: Broadcast) -> DataFrame:
    """Return corpus-wide (word, count). Words rejected by the filter are counted under null."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = casefolded_alphabet()
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                hashes = split_words(texts, alphabet).codes
                words, counts = np.unique(
                    hashes[_bitmap_might_contain(bitmap_filter.value, hashes)],
                    return_counts=True,
                )
                words = pa.concat_arrays(
                    [pa.array(words.view(np.int64)), pa.nulls(1, pa.int64())]
                )
                counts = np.append(counts, len(hashes) - counts.sum())
                yield pa.record_batch({"word": words, "count": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_words, "word long, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _prefilter_ngrams(
    docs: DataFrame, bitmap_filter: Broadcast, ngram_size: int
) -> DataFrame:
    """Return (doc_id, seed) for each document's distinct n-grams that pass the bitmap filter."""

    def make_ngram_filter() -> TextFunction:
        alphabet = casefolded_alphabet()

        def filter_ngrams(texts: list[str]) -> list:
            hashes, offsets = ngrams(split_words(texts, alphabet), ngram_size)
            mask = _bitmap_might_contain(bitmap_filter.value, hashes)
            hashes, offsets = distinct_by_text(
                hashes[mask], sizes_to_offsets(mask)[offsets]
            )
            return [to_list_array(hashes.view(np.int64), offsets)]

        return filter_ngrams

    hits = map_texts(docs, make_ngram_filter, "seeds array<long>")
    return hits.select("doc_id", F.explode("seeds").alias("seed"))


def _build_bitmap_filter(df: DataFrame, column: str) -> Broadcast:
    """Broadcast a bitmap of the column's hash prefixes. Lookups can only err as false positives."""
    bit_positions = df.select(
        F.shiftrightunsigned(column, 64 - _BITMAP_HASH_BITS).alias("bit")
    )
    blocks = bit_positions.groupBy(F.expr("bit DIV 64")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
    )
    indices, values = (column.to_numpy() for column in blocks.toArrow().columns)
    bitmap = np.zeros(2**_BITMAP_HASH_BITS // 64, "<i8")
    bitmap[indices] = values
    return df.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _bitmap_might_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit_positions = (hashes >> np.uint64(64 - _BITMAP_HASH_BITS)).view(np.int64)
    return (bitmap[bit_positions >> 3] >> (bit_positions & 7) & 1).astype(bool)


def _align_candidates(candidates: DataFrame, config: MatchConfig) -> DataFrame:
    """Align each (doc_id, text) with its ``items`` and return the best passage for each item."""

    def align_document(
        row: dict, alphabet: np.ndarray, scorer_factory: RowScorerFactory
    ) -> Iterator[dict]:
        doc_words = split_words([row["text"].decode(errors="replace")], alphabet)
        doc_ngrams = ngrams(doc_words, config.seed_words)[0].view(np.int64)
        item_words = split_words([item["text"] for item in row["items"]], alphabet)
        tokenized_items = zip(
            row["items"], np.split(item_words.codes, item_words.bounds[1:-1])
        )
        # Equal-length items use the same window around shared seeds, so sort to reuse cached rows.
        for item, hashes in sorted(tokenized_items, key=lambda pair: len(pair[1])):
            seed_positions = np.flatnonzero(np.isin(doc_ngrams, item["seeds"]))
            best = _best_passage(hashes, doc_words, seed_positions, scorer_factory)
            yield dict(
                zip(
                    _PASSAGE_SCHEMA.names,
                    (row["doc_id"], item["item"], len(hashes), *best),
                )
            )

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer_factory = lru_cache(_CACHED_PASSAGES)(_make_row_scorer)
        for batch in batches:
            alphabet = casefolded_alphabet()
            rows = (row.as_py() for row in batch.to_struct_array())
            passages = [
                passage
                for row in rows
                for passage in align_document(row, alphabet, scorer_factory)
            ]
            yield pa.RecordBatch.from_pylist(passages, _PASSAGE_SCHEMA)

    input_df = candidates.selectExpr("doc_id", "binary(text) AS text", "items")
    return input_df.mapInArrow(align_batches, from_arrow_schema(_PASSAGE_SCHEMA))


def _best_passage(
    item: np.ndarray,
    doc_words: Words,
    seed_positions: np.ndarray,
    scorer_factory: RowScorerFactory,
) -> tuple[int, int, int]:
    """Return (score, start, end) of the best alignment within two item lengths of a seed."""
    radius = 2 * len(item)
    best = (0, 0, 0)
    for cluster in np.split(
        seed_positions, np.flatnonzero(np.diff(seed_positions) > 2 * radius) + 1
    ):
        if len(cluster) >= _SEEDS_PER_CANDIDATE:
            offset = max(0, cluster[0] - radius)
            score, start, stop = align(
                item, doc_words.codes[offset : cluster[-1] + radius], scorer_factory
            )
            if score > best[0]:
                best = (
                    score,
                    doc_words.starts[offset + start],
                    doc_words.ends[offset + stop - 1],
                )
    return best
