"""Preprocessing pipeline that turns raw documents into token ids for training.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
``sf_dir`` is the directory containing the documents, labels and benchmark tables. Every stage but
the last only filters rows and preserves the input schema. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.exact_dedup import drop_exact_duplicates
from shoptrail.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from shoptrail.llm.pieces import encode_pieces
from shoptrail.llm.queries import (
    PIECE_MODEL,
    read_table,
    get_tokenizer_path,
    build_toxicity_model,
)
from shoptrail.llm.toxicity import drop_toxic
from shoptrail.storage.scratch import new_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and drop toxic documents. Null and empty texts are kept."""
    return drop_toxic(docs, build_toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the smallest id. Null and empty texts are equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Rows without words or an id are kept."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row with a round-trip check. Null and empty texts produce no token ids."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage writes its output as Parquet to the shared checkpoint directory, where the next stage
    reads it. A stage's intermediate data is deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
