"""Tests for exact deduplication."""

import re

from pyspark.sql import functions as F

from shoptrail.llm import queries
from shoptrail.llm.exact_dedup import (
    aggregate_duplicates,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.llm.corpus import DOCS_SCHEMA, create_documents_df, get_query_plan, run_sql
from tests.support import create_arrow_table, assert_rows_equal

LONG_TEXT = "word " * 400_000
TEXTS = [
    None,
    "",
    " ",
    "\t\n",
    "a b",
    "a \r\n b",
    " a b",
    "A b",
    "a\xa0b",
    LONG_TEXT,
    LONG_TEXT,
    f"{LONG_TEXT}!",
]
ROWS = [(100 - index, text) for index, text in enumerate([*TEXTS, *["hot"] * 50])]


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(queries.EXACT_DUPLICATE_GROUPS_SQL, data_dir)
    result_df = queries.exact_duplicate_groups(spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected)


def test_groups_edge_case_texts_despite_hash_collisions(spark):
    docs_df = create_documents_df(spark, ROWS).repartition(5)
    expected = run_sql(
        queries.EXACT_DUPLICATE_GROUPS_SQL,
        documents=create_arrow_table(ROWS, DOCS_SCHEMA),
    )
    assert_rows_equal(exact_duplicates(docs_df), expected)
    colliding_df = exact_duplicates(
        docs_df, digest=lambda content: F.least(F.length(content), F.lit(3))
    )
    assert_rows_equal(colliding_df.drop("digest"), expected.drop("text_sha256"))


def test_content_is_compared_before_and_after_each_shuffle(spark, capsys):
    contents_df = spark.range(100).selectExpr(
        "id AS doc_id", "id % 2 AS digest", "string(id) AS content"
    )
    stages = get_query_plan(aggregate_duplicates(contents_df), capsys).split("Exchange")
    assert len(stages) == 3
    assert all(
        re.search(r"HashAggregate\(keys=\[digest[^\]]*content", stage)
        for stage in stages
    )


def test_handles_null_ids_and_duplicate_rows(spark):
    docs_df = create_documents_df(
        spark, [(None, "a"), (3, "a"), (3, "a"), (4, "a"), (5, None), (6, "")]
    )
    assert_rows_equal(
        exact_duplicates(docs_df).drop("digest"),
        [(None, 3, 4, False), (3, 3, 4, True), (3, 3, 4, True), (4, 3, 4, False)]
        + [(5, 5, 2, True), (6, 5, 2, False)],
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), [(3, "a"), (5, None)])


def test_handles_empty_input(spark):
    assert exact_duplicates(create_documents_df(spark, [])).isEmpty()
