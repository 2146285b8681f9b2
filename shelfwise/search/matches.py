"""Scored query-item pairs and per-query top-k selection within a task."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.search.measures import Measure
from shelfwise.search.vectors import enumerate_within_groups

SCORES_AT_ONCE = 2**20


class Matches(NamedTuple):
    """Parallel arrays of query indices, item indices and scores within a tile."""

    rows: np.ndarray = np.zeros(0, int)
    columns: np.ndarray = np.zeros(0, int)
    scores: np.ndarray = np.zeros(0)

    @classmethod
    def joined(cls, chunks: Sequence["Matches"]) -> "Matches":
        """Concatenate ``chunks`` in order."""
        return cls(*map(np.concatenate, zip(cls(), *chunks, strict=True)))


def select_top_k_matches(measure: Measure, k: int, candidates: Matches) -> Matches:
    """Return each row's top ``k``, sorted by row and rank, breaking ties by lowest column index."""
    order = np.lexsort(
        (candidates.columns, -candidates.scores.round(measure.digits), candidates.rows)
    )
    top_indices = order[enumerate_within_groups(candidates.rows[order]) < k]
    return Matches(*(array[top_indices] for array in candidates))


def relax_thresholds(thresholds: np.ndarray) -> np.ndarray:
    """Lower score thresholds by more than the rounding error so that ties are not pruned."""
    return thresholds - 1e-8 * (1 + np.abs(thresholds))


def build_match_schema(queries: DataFrame) -> str:
    """Return the DDL schema for the output of :func:`build_match_table`."""
    query_type = queries.schema["query"].dataType.simpleString()
    return f"query {query_type}, item string, score double, grade double, rank long"


def build_match_table(
    measure: Measure, top_matches: Matches, queries: pa.Table, items: pa.Table
) -> pa.Table:
    """Convert a tile's :func:`select_top_k_matches` result to a table with query and item keys."""
    return pa.table(
        {
            "query": queries["query"].take(top_matches.rows),
            "item": items["item"].take(top_matches.columns),
            "score": top_matches.scores,
            "grade": top_matches.scores.round(measure.digits),
            "rank": enumerate_within_groups(top_matches.rows) + 1,
        }
    )
