"""Toxicity classification based on compression distance.

One zstandard dictionary is trained on toxic documents and another on non-toxic ones. Each sliding
window of a text is compressed with both, and the text's margin is the maximum number of bytes the
toxic dictionary saves on any window. A calibrated threshold converts the margin into a score.

A few insults are a weak signal in a long text, so two sources of noise are removed. First, text is
compressed as a sequence of 8-byte word hashes, so matches cover whole words rather than accidental
substrings. Second, the dictionaries differ only in words with a large, statistically significant
frequency difference between the classes. Each word hash is preceded by the hash of its stem, so an
unseen inflection of a known insult still produces a half match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    TextFunction,
    id_and_text,
    map_texts,
    iter_text_slices,
    use_small_batches,
)
from shoptrail.llm.joins import join_by_id
from shoptrail.llm.words import casefolded_alphabet, ngrams, split_words
from shoptrail.operators.frames import union_all
from shoptrail.storage.scratch import materialize

_COMPRESSION_LEVEL = 5
# Prepended to every window so that even short ones get compressed and their matches affect size.
_PRIMER = bytes(32)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model."""

    # Maximum number of labeled documents per class used to fit the dictionaries, sampled by
    # hash. The threshold is calibrated on all labeled documents.
    documents_per_class: int = 15_000
    # Maximum number of class-specific words per dictionary, and of common words shared by both.
    own_words: int = 4096
    common_words: int = 1024
    # A word or stem is class-specific if it reaches this log-likelihood ratio (G statistic) and is
    # at least this many times as frequent in that class as in the other.
    significance: float = 24.0
    frequency_ratio: float = 16.0
    window_words: int = 128
    stem_letters: int = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Two raw-content zstandard dictionaries and a threshold margin, in bytes, that scores 0.5."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    window_words: int
    stem_letters: int
    threshold: float = inf
    scale: float = 1.0

    def margin(self, text: Column) -> Column:
        """Return the maximum bytes saved by the toxic dictionary over windows with 50% overlap."""

        @F.arrow_udf("int")
        def margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            alphabet = casefolded_alphabet()
            compressors = _build_compressor(self.toxic_dictionary), _build_compressor(
                self.ordinary_dictionary
            )
            for batch in batches:
                for _, texts in iter_text_slices(batch):
                    words = split_words(texts, alphabet, self.stem_letters)
                    hashes_by_text = np.split(words.codes, words.bounds[1:-1])
                    text_margins = [
                        _compression_margin(hashes, self.window_words, *compressors)
                        for hashes in hashes_by_text
                    ]
                    yield pa.array(text_margins, pa.int32())

        return margins(text.cast("string"))

    def score(self, margin: Column) -> Column:
        """Map a margin to a logistic score between 0 and 1, equal to 0.5 at the threshold."""
        return 1 / (1 + F.exp((self.threshold - margin) / self.scale))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents labeled 1 or 0 in ``labels`` (doc_id, toxic).

    Other labels are ignored, and the toxic label takes precedence if a document has several.
    Near-duplicates are counted once; otherwise every word in a frequently duplicated insult would
    appear toxic. If a class has no examples or the classes are indistinguishable, the model
    predicts every document as non-toxic.
    """
    docs = id_and_text(docs)
    labels = materialize(
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs, "doc_id", "left_semi")
    )
    sampled_labels = union_all(
        labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.documents_per_class)
        for label in (0, 1)
    )
    sample = materialize(join_by_id(docs, sampled_labels, "inner"))
    dictionaries = _train_dictionaries(sample, config)
    model = ToxicityModel(*dictionaries, config.window_words, config.stem_letters)

    # A margin cannot exceed the window size in bytes, so this histogram is safe to collect.
    labeled_docs = join_by_id(docs, labels, "inner")
    histogram = labeled_docs.groupBy(model.margin(F.col("text")), "toxic").count()
    return _calibrate_model(model, histogram.collect())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, margin, score, predicted) for every row, based only on its full text.

    Null or empty text has a margin of 0 and is non-toxic. Null and duplicate doc_ids are preserved.
    """
    use_small_batches(docs.sparkSession)
    margins = id_and_text(docs).select(
        "doc_id", model.margin(F.col("text")).alias("margin")
    )
    scores = margins.withColumn("score", model.score(F.col("margin")))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts as toxic, without a shuffle."""
    use_small_batches(docs.sparkSession)
    return docs.where(model.margin(F.col("text")) < model.threshold)


def _train_dictionaries(
    sample: DataFrame, config: TrainingConfig
) -> tuple[bytes, bytes]:
    """Build the (toxic, non-toxic) dictionaries: class-specific words, then top common words."""
    make_extractor = partial(_make_vocabulary_extractor, config.stem_letters)
    vocabularies = map_texts(sample, make_extractor, "family long, words array<long>")
    deduplicated = vocabularies.groupBy("family", "toxic").agg(
        F.min(F.struct("doc_id", "words"))["words"].alias("words")
    )
    counts = materialize(
        deduplicated.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("total"))
    )
    toxic_share = counts.agg(F.sum("toxic") / F.sum("total")).first()[0] or 0.0

    def g_test_term(observed: Column, share: float) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / (F.col("total") * share))
        ).otherwise(0)

    def pack_top_words(words: DataFrame, sort_key: Column, limit: int) -> bytes:
        top_rows = words.orderBy(sort_key.desc(), "word").select("word").take(limit)
        return np.array([word for (word,) in reversed(top_rows)], np.int64).tobytes()

    toxic, total = F.col("toxic"), F.col("total")
    g_statistic = g_test_term(toxic, toxic_share) + g_test_term(
        total - toxic, 1 - toxic_share
    )
    rates = toxic * (1 - toxic_share), (total - toxic) * toxic_share
    meets_ratio = F.greatest(*rates) >= config.frequency_ratio * F.least(*rates)
    is_class_specific = meets_ratio & (g_statistic >= config.significance)
    favors_toxic = rates[0] > rates[1]
    class_words = [
        pack_top_words(
            counts.where(is_class_specific & class_filter),
            g_statistic,
            config.own_words,
        )
        for class_filter in (favors_toxic, ~favors_toxic)
    ]
    common_words = pack_top_words(
        counts.where(~is_class_specific), total, config.common_words
    )
    # Pad to equal length so that matching a common word costs the same in both dictionaries.
    return tuple(
        words.rjust(max(map(len, class_words)), b"\xff") + common_words + _PRIMER
        for words in class_words
    )


def _make_vocabulary_extractor(stem_letters: int) -> TextFunction:
    """Build a function that returns each text's trigram MinHash and its distinct words.

    Near-duplicates usually share the MinHash. Each word is emitted with its stem, so a stem is
    counted once per word form.
    """
    alphabet = casefolded_alphabet()

    def extract_vocabularies(texts: list[str]) -> list:
        words = split_words(texts, alphabet, stem_letters)
        trigrams, offsets = ngrams(words._replace(codes=words.codes[:, 1]), 3)
        trigrams_by_text = np.split(trigrams.view(np.int64), offsets[1:-1])
        min_hashes = [
            hashes.min() if len(hashes) else None for hashes in trigrams_by_text
        ]
        distinct_words = [
            hashes[np.unique(hashes[:, 1], return_index=True)[1]].ravel()
            for hashes in np.split(words.codes.view(np.int64), words.bounds[1:-1])
        ]
        return [min_hashes, pa.array(distinct_words, pa.list_(pa.int64()))]

    return extract_vocabularies


def _calibrate_model(
    model: ToxicityModel, histogram: Sequence[tuple[int, int, int]]
) -> ToxicityModel:
    """Fit the threshold by accuracy and the scale by log loss on (margin, label, count) rows."""
    margin, label, weight = np.array(sorted(histogram), float).reshape(-1, 3).T
    unique_margins = np.unique([0, *margin[margin > 0]])
    thresholds = [inf, *((unique_margins[1:] + unique_margins[:-1]) / 2)]
    threshold = min(
        thresholds, key=lambda cutoff: weight[(margin >= cutoff) != label].sum()
    )
    if threshold == inf:
        return model
    signed_error = np.where(label == 1, threshold - margin, margin - threshold)
    scale = min(
        np.geomspace(0.5, 64, 43),
        key=lambda s: weight @ np.logaddexp(0, signed_error / s),
    )
    return replace(model, threshold=float(threshold), scale=float(scale))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that uses lazy matching regardless of dictionary size.

    Above 16 KB, the compression level alone would select a greedier strategy. Those strategies pick
    entropy tables heuristically, so a single match can change a window's size by dozens of bytes.
    """
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL, dict_size=len(content), strategy=zstandard.STRATEGY_LAZY
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(compression_params=params, dict_data=dictionary)


def _compression_margin(
    hashes: np.ndarray,
    window_words: int,
    toxic_compressor: zstandard.ZstdCompressor,
    non_toxic_compressor: zstandard.ZstdCompressor,
) -> int:
    stride = max(1, window_words // 2)
    starts = range(0, max(1, len(hashes) - window_words + stride), stride)
    # zstd leaves a block uncompressed unless it shrinks by 1/64, so the prefix saves twice that.
    # Otherwise the one match that crosses that threshold would be credited with all the savings.
    prefix = _PRIMER + bytes(hashes[:window_words].nbytes // 32)
    windows = (
        prefix + hashes[start : start + window_words].tobytes() for start in starts
    )
    return max(
        len(non_toxic_compressor.compress(window))
        - len(toxic_compressor.compress(window))
        for window in windows
    )
