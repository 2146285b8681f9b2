"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.comparing import assert_rows_equal

TEXTS_SCHEMA = "doc_id long, text string"
SOURCED_TEXTS_SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    " Two\x0bWORDS\x0c",
    "É é\u00a0İ 悲しい \U0001f600 a\x00b",
]
VOCABULARY = [
    a + b + c
    for a in "bdfgklmnprst"
    for b in "aeiouäé"
    for c in ["", "n", "st", "ling"]
]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate exactly ``n_words`` synthetic words with random punctuation and line breaks."""
    words = rng.choices(VOCABULARY, k=n_words)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return "".join(
        word + sep for word, sep in zip(words, separators, strict=True)
    ).strip()


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names, lit("mine")))


def assert_query_matches_sql(
    result: DataFrame, sql: str, data_dir: str, table_name: str
) -> None:
    """Assert that columns, types and rows match DuckDB's output for ``sql`` on ``table_name``."""
    with duckdb.connect() as conn:
        conn.read_parquet(str(Path(data_dir, f"{table_name}.parquet"))).create_view(
            table_name
        )
        expected = conn.sql(sql)
        actual = conn.from_arrow(result.toArrow())
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert_rows_equal(actual.fetchall(), expected.fetchall())
