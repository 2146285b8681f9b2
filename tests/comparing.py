"""Helpers for comparing results, ignoring row order and floating-point error."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("reviews", "review_files", "review_feed", "answers", "target_users")


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    collected = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (collected, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row!r} != {expected_row!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows of ``result`` match DuckDB's output for ``sql``."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
                table
            )
        expected = conn.sql(sql)
        actual = conn.from_arrow(result)
        assert actual.columns == expected.columns
        assert actual.types == expected.types
        assert_rows_equal(
            *(relation.to_arrow_table().to_pylist() for relation in (actual, expected))
        )


def rank_top_n(
    scores: Mapping[str, float], n: int, digits: int = 12
) -> list[tuple[int, str, float]]:
    """Return the top ``n`` as (rank, key, score), breaking ties after rounding by ascending key."""
    top_keys = sorted(scores, key=lambda key: (-round(scores[key], digits), key))[:n]
    return [(rank, key, scores[key]) for rank, key in enumerate(top_keys, 1)]


def features_by_key(factors: DataFrame) -> dict[str, np.ndarray]:
    """Collect a model's user or product factors into a dict of feature vectors."""
    return {row[0]: np.array(row.features) for row in factors.collect()}


def solve_ridge(
    item_factors: list[np.ndarray], targets: Iterable, regularization: float
) -> np.ndarray:
    """Solve the ridge regression for one user's factors."""
    matrix = np.array(item_factors)
    penalty = regularization * len(matrix) * np.eye(matrix.shape[1])
    return np.linalg.solve(
        matrix.T @ matrix + penalty, matrix.T @ np.array(list(targets))
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.timestamp()
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_numeric = [repr(value) for value in row if not isinstance(value, int | float)]
    return non_numeric, [
        round(value + math.pi, 5) for value in row if isinstance(value, int | float)
    ]


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        pairs = zip(left, right, strict=False)
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
