"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from tests.support import create_df, collect_rows

DOCS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """_id _salt a b branch bucket component content digest hub ids item items keep_id kept
license lines margin n n_bytes n_chars n_tokens node original payload position score seed size
toxic""".split()


def random_words(seed, count):
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(count)]


def text_of(*parts):
    return " ".join(word for part in parts for word in part)


def edit_words(words, positions):
    return [
        f"{word}x{index}" if index in positions else word
        for index, word in enumerate(words)
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(create_df(spark, list(rows), DOCS_SCHEMA))


def index_by_id(result, key="doc_id"):
    return {row[key]: row for row in collect_rows(result)}


def run_sql(statement, data_dir=None, **tables):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet") if data_dir else ():
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out
