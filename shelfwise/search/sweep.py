"""All-pairs cosine similarity for vectors too high-dimensional for bounding-box pruning.

Each side is materialized once, in pages of bounded size. A task holds one query page and streams
through one partition (strip) of item pages. Only runtime grows with the number of pairs, not
memory or disk usage.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, size, sort_array, struct

from shelfwise.functions.hashing import hash_bucket
from shelfwise.scaling import materialize
from shelfwise.search.matches import (
    SCORES_AT_ONCE,
    Matches,
    select_top_k_matches,
    relax_thresholds,
    build_match_schema,
    build_match_table,
)
from shelfwise.search.measures import Measure
from shelfwise.search.vectors import Vectors, split_by_size, enumerate_within_groups

PAGE_ENTRIES = 2**18
MIN_STRIPS = 4
# Dimensions shared by more than this fraction of a tile's pairs use dense matrix multiplication,
# up to COMMON_DIMS of them. All others are multiplied entry by entry.
FREQUENT_DIM_FRACTION = 0.001
COMMON_DIMS = 512


def search_by_pages(
    queries: DataFrame, items: DataFrame, measure: Measure, k: int, page_rows: int
) -> DataFrame:
    """Return a superset of each query's top ``k`` matches, with the ``score_tiles`` schema."""
    query_pages, n_query_pages = _pages(queries, "query", page_rows)
    item_pages, _ = _pages(items, "item", page_rows)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    item_strips = item_pages.select("item").coalesce(
        max(MIN_STRIPS, math.ceil(cores / n_query_pages))
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = None
        for tile in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            query_table = pa.Table.from_struct_array(tile["query"].flatten())
            item_table = pa.Table.from_struct_array(tile["item"].flatten())
            if tile["page"][0].as_py() != page:
                page = tile["page"][0].as_py()
                top_scores = np.full((len(query_table), k), -np.inf)
            cosines = _PageCosines(Vectors.of(query_table), Vectors.of(item_table))
            matches = cosines.best(measure, k, floors=top_scores[:, 0])
            new_scores = np.full_like(top_scores, -np.inf)
            new_scores[matches.rows, enumerate_within_groups(matches.rows)] = (
                matches.scores
            )
            top_scores = np.sort(np.hstack([top_scores, new_scores]))[:, k:]
            yield from build_match_table(
                measure, matches, query_table, item_table
            ).to_batches()

    tiles = item_strips.crossJoin(query_pages.hint("shuffle_replicate_nl"))
    return tiles.mapInArrow(score_batches, build_match_schema(queries))


def _pages(vectors: DataFrame, key: str, page_rows: int) -> tuple[DataFrame, int]:
    """Hash-partition vectors into pages and return them with the page count.

    Each ``page`` is one row in its own partition, with its sorted vectors in the ``key`` column.
    """
    n_rows, n_entries = vectors.agg(count("*"), F.sum(size("values"))).first()
    n_pages = max(math.ceil(n_rows / page_rows), math.ceil(n_entries / PAGE_ENTRIES))
    pages = (
        vectors.withColumn("page", hash_bucket(n_pages, key).cast("int"))
        .repartitionById(n_pages, "page")
        .groupBy("page")
        .agg(sort_array(collect_list(struct(key, "dims", "values"))).alias(key))
    )
    return materialize(pages), n_pages


class _PageCosines:
    """Cosine similarities between two pages of sparse positive vectors."""

    def __init__(self, queries: Vectors, items: Vectors):
        item_dims = pc.unique(items.dims)
        queries, items = (
            replace(
                side.unit(),
                dims=np.asarray(pc.index_in(side.dims, item_dims).fill_null(-1)) + 1,
            )
            for side in (queries, items)
        )
        item_counts = np.bincount(items.dims, minlength=len(item_dims) + 1)
        pair_counts = item_counts * np.bincount(
            queries.dims, minlength=len(item_counts)
        )
        common_dims = np.argsort(-pair_counts)[:COMMON_DIMS]
        common_dims = common_dims[
            pair_counts[common_dims] > FREQUENT_DIM_FRACTION * queries.size * items.size
        ]
        self._left = queries.columns(common_dims)
        self._right = items.columns(common_dims)
        self._rough_right = self._right.astype(np.float32)
        self._slack = (np.bincount(queries.rows, minlength=queries.size) + 4) * 2.0**-23

        item_counts[common_dims] = 0
        rare_idx = np.flatnonzero(item_counts[items.dims])
        self._holders = item_counts
        self._first_holder = np.cumsum(item_counts) - item_counts
        self._postings = items.entries(rare_idx[np.argsort(items.dims[rare_idx])])
        self._rare = queries.entries(np.flatnonzero(item_counts[queries.dims]))

    def best(self, measure: Measure, k: int, floors: np.ndarray) -> Matches:
        """Return each query's top ``k`` items that meet its minimum score in ``floors``."""
        chunk_size = max(1, SCORES_AT_ONCE // len(self._right))
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(self._left), chunk_size)
        )
        return Matches.joined(
            [
                select_top_k_matches(
                    measure, k, self._contenders(chunk, k, floors[chunk])
                )
                for chunk in chunks
            ]
        )

    def _contenders(self, chunk: slice, k: int, floors: np.ndarray) -> Matches:
        """Compute exact scores for all pairs that could be in the top ``k``.

        Candidates are pruned in single precision, which is twice as fast and safe because its
        error is below the per-query tolerance in ``_slack``.
        """
        left = self._left[chunk]
        tolerance = self._slack[chunk]
        approx_scores = left.astype(np.float32) @ self._rough_right.T
        rare_scores = np.zeros(approx_scores.size)
        for pair_idx, products in self._rare_products(chunk):
            np.add.at(rare_scores, pair_idx, products)
            np.add.at(approx_scores.reshape(-1), pair_idx, products.astype(np.float32))

        def exceeds(thresholds: np.ndarray) -> np.ndarray:
            return (
                approx_scores
                > relax_thresholds(thresholds).clip(min=0).astype(np.float32)[:, None]
            )

        is_candidate = exceeds(floors - tolerance)
        if np.count_nonzero(is_candidate) > 2 * k * len(left):
            is_candidate &= exceeds(
                np.partition(approx_scores, -k, axis=1)[:, -k] - 2 * tolerance
            )
        pair_idx = np.flatnonzero(is_candidate)
        rows, columns = np.divmod(pair_idx, len(self._right))
        scores = self._common_products(left, rows, columns) + rare_scores[pair_idx]
        return Matches(rows + chunk.start, columns, scores.clip(max=1))

    def _common_products(
        self, left: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        # With many ties, one matrix multiplication is cheaper than per-pair dot products.
        if len(rows) > SCORES_AT_ONCE // 32:
            return (left @ self._right.T)[rows, columns]
        products = np.empty(len(rows))
        for chunk in (slice(start, start + 64) for start in range(0, len(rows), 64)):
            products[chunk] = np.einsum(
                "ij,ij->i", left[rows[chunk]], self._right[columns[chunk]]
            )
        return products

    def _rare_products(self, chunk: slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield flat pair indices and value products for the rare dimensions each pair shares."""
        query_entries = self._rare.entries(
            slice(*np.searchsorted(self._rare.rows, [chunk.start, chunk.stop]))
        )
        for batch in map(
            query_entries.entries,
            split_by_size(self._holders[query_entries.dims], SCORES_AT_ONCE // 8),
        ):
            entry_idx = np.repeat(np.arange(len(batch.dims)), self._holders[batch.dims])
            posting_idx = self._first_holder[batch.dims][
                entry_idx
            ] + enumerate_within_groups(entry_idx)
            row_offsets = (batch.rows - chunk.start) * len(self._right)
            pair_idx = row_offsets[entry_idx] + self._postings.rows[posting_idx]
            yield pair_idx, batch.values[entry_idx] * self._postings.values[posting_idx]
