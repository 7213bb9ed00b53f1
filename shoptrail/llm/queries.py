"""Ready-to-run queries over a directory with the documents, pages, benchmark and labels tables.

Each ``*_SQL`` constant is a DuckDB SQL reference implementation of the preceding query.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.decontamination import flag_contamination
from shoptrail.llm.exact_dedup import exact_duplicates
from shoptrail.llm.licenses import scan_licenses
from shoptrail.llm.main_text import extract_main_text
from shoptrail.llm.near_dedup import SimilarityConfig, near_duplicates
from shoptrail.llm.pieces import encode_pieces
from shoptrail.llm.token_counts import count_tokens
from shoptrail.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from shoptrail.llm.warc_reader import read_packages, resolve_revisits
from shoptrail.llm.warc_writer import write_packages
from shoptrail.storage.scratch import materialize, new_folder

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a tokenizer file under TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out of training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled documents, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.where(~is_held_out()))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs, SimilarityConfig(shingle_words=4, threshold=0.8))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i:i + 3], ' ') FOR i IN generate_series(1, greatest(len(w) - 3, 1))]
    ) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization."""
    docs = read_table(spark, data_dir, "documents")
    return exact_duplicates(docs).withColumnRenamed("digest", "text_sha256")


EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
WINDOW copies AS (PARTITION BY content)
"""


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC (in scratch space by default) and read back the record metadata."""
    pages = read_table(spark, data_dir, "pages")
    records = read_packages(
        write_packages(pages, output_dir or new_folder(spark, "packages"))
    )
    with_size = records.withColumn("payload_bytes", F.length("payload").cast("long"))
    payload_cols = ("payload_bytes", "payload_digest")
    metadata = materialize(
        with_size.select(
            "record_id", "record_type", "refers_to", "page_id", *payload_cols
        )
    )
    return resolve_revisits(metadata, "page_id", *payload_cols).select(
        "page_id",
        *(F.coalesce(name, f"original.{name}").alias(name) for name in payload_cols),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[5 * i + 1:5 * i + 5])::INT]
        FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY payload) AS response
    FROM pages
)
"""


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and locate the strongest match in each."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known license texts and notices in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, build_toxicity_model(docs, data_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "margin"
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether it round-trips."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, max_tokens: int = 1024
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the ``max_tokens`` context length."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)
