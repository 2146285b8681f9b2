"""Vector index that implements the top-k similarity join."""

import math
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
)

from shelfwise.scaling import (
    materialize,
    materialize_with_metric,
    get_target_parallelism,
    top_n_per_group,
)
from shelfwise.search.cells import (
    OUTLIER_CELL,
    BoundingBoxes,
    Cells,
    sample,
    sample_points,
)
from shelfwise.search.measures import Measure
from shelfwise.search.sweep import search_by_pages
from shelfwise.search.tiles import assign_blocks, score_tiles, build_exclusion_lists

# Target number of items and queries per tile.
BLOCK_ITEMS = 8192
SHARD_QUERIES = 2048
# Multiplier applied to both targets when tiles use tree search.
TREE_TILE_SCALE = 8
# Clustering pays off only when both row counts and the pair count exceed these thresholds.
FEW_ROWS = 512
FEW_PAIRS = 2**29
QUERY_SAMPLE_SIZE = 400


class VectorIndex:
    """A reusable search index over vectors with a unique string key ``item``.

    Searches take vectors with a unique key ``query``. They return ``query``, ``rank``, ``item``,
    ``score`` and ``grade``, the rounded score used for ranking. Ties are broken by ascending item.
    """

    def __init__(self, items: DataFrame, measure: Measure):
        self._items, self._n_items = materialize_with_metric(items, count("*"))
        self._measure = measure
        self._grouped: _GroupedItems | None = None

    def search(
        self, queries: DataFrame, k: int, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Return the exact top ``k`` items for each query, omitting the ``excluded`` pairs."""
        queries, n_queries = _prepare_queries(queries)
        has_few_rows = min(n_queries, self._n_items) <= FEW_ROWS
        if not (has_few_rows or self._measure.prunable) and excluded is None:
            return _rank_top_k(
                search_by_pages(queries, self._items, self._measure, k, BLOCK_ITEMS), k
            )
        if has_few_rows or n_queries * self._n_items <= FEW_PAIRS:
            return _rank_top_k(
                self._score_as_one_cell(queries, n_queries, k, excluded), k
            )
        return _rank_top_k(
            self._group_for(queries, n_queries).contenders(queries, k, excluded), k
        )

    def search_nearby(self, queries: DataFrame, k: int, recall: float) -> DataFrame:
        """Return the approximate top ``k`` items for each query by probing its nearest cells.

        An exact search on a sample of the queries estimates how many cells must be probed to
        reach the target ``recall``. Queries with fewer than ``k`` matches fall back to exact
        search, so no result list is truncated.
        """
        if not self._measure.scale_free:
            raise ValueError(
                "Nearby cells hold the best items only for a scale-free measure."
            )
        queries, n_queries = _prepare_queries(queries)
        if min(n_queries, self._n_items) <= FEW_ROWS:
            return _rank_top_k(self._score_as_one_cell(queries, n_queries, k, None), k)
        grouped = self._group_for(queries, n_queries)
        query_sample = materialize(
            sample(queries, "query", n_queries, QUERY_SAMPLE_SIZE)
        )
        exact_matches = _rank_top_k(
            self._score_as_one_cell(query_sample, QUERY_SAMPLE_SIZE, k, None), k
        )
        ground_truth = (
            grouped.cells_of(exact_matches).join(query_sample, "query").toArrow()
        )
        probes = grouped.cells.promising(
            queries, grouped.cells.needed_for(recall, ground_truth)
        )
        matches = materialize(_rank_top_k(grouped.score(probes, k, None), k))

        fallback_queries = materialize(
            queries.join(matches.filter(col("rank") == k), "query", "left_anti")
        )
        if fallback_queries.isEmpty():
            return matches
        return matches.join(fallback_queries, "query", "left_anti").unionByName(
            self.search(fallback_queries, k)
        )

    def _group_for(self, queries: DataFrame, n_queries: int) -> "_GroupedItems":
        """Cluster the items on first use, tuned to that search's queries, and cache the result."""
        if self._grouped is None:
            project = self._measure.query_points
            query_points = sample_points(
                queries, "query", n_queries, QUERY_SAMPLE_SIZE, project
            )
            measure = self._measure.tuned_to(query_points)
            self._grouped = _GroupedItems(
                self._items, Cells(self._items, self._n_items, measure)
            )
        return self._grouped

    def _score_as_one_cell(
        self, queries: DataFrame, n_queries: int, k: int, excluded: DataFrame | None
    ) -> DataFrame:
        n_blocks = max(1, math.ceil(self._n_items / BLOCK_ITEMS))
        min_shards = min(
            2 * get_target_parallelism(queries.sparkSession) // n_blocks,
            n_queries // FEW_ROWS,
        )
        n_shards = max(1, math.ceil(n_queries / SHARD_QUERIES), min_shards)
        tile_columns = {
            "cell": lit(0),
            "blocks": lit(n_blocks),
            "shards": lit(n_shards),
        }
        items = assign_blocks(self._items.withColumns(tile_columns))
        exclusion_lists = (
            None if excluded is None else build_exclusion_lists(excluded, items)
        )
        return score_tiles(
            queries.withColumns(tile_columns), items, self._measure, k, exclusion_lists
        )


class _GroupedItems:
    """Items clustered into cells. Broadcasts are limited to a sample or one row per cell."""

    def __init__(self, items: DataFrame, cells: Cells):
        self.cells = cells
        self._placed = materialize(cells.place(items))
        self._scale = TREE_TILE_SCALE if cells.measure.by_tree else 1
        self._blocks = _count_partitions_per_cell(
            self._placed, self._scale * BLOCK_ITEMS, "blocks"
        )
        self._items = assign_blocks(self._placed.join(self._blocks, "cell"))

    def contenders(
        self, queries: DataFrame, k: int, excluded: DataFrame | None
    ) -> DataFrame:
        """Return candidate matches that include every query's top ``k``.

        Probing a query's most promising cell sets its score threshold. Other cells are probed
        only if the upper bound from their bounding box reaches that threshold.
        """
        exclusion_lists = (
            None
            if excluded is None
            else materialize(build_exclusion_lists(excluded, self._items))
        )
        initial_probes = materialize(self.cells.promising(queries))
        if self._rim_index is None:
            initial_matches = materialize(
                self.score(initial_probes, k, exclusion_lists)
            )
        else:
            initial_matches = materialize(self._rim_index.search(queries, k, excluded))
        kth_matches = initial_matches.filter(col("rank") == k)
        thresholds = kth_matches.groupBy("query").agg(F.max("grade").alias("floor"))
        pending_queries = (
            initial_probes.withColumnRenamed("cell", "visited")
            .drop("floor")
            .join(thresholds, "query", "left")
            .withColumn("floor", coalesce("floor", lit(-math.inf)))
        )
        remaining_probes = materialize(
            self.cells.within_reach(pending_queries, self._boxes)
        )
        return initial_matches.unionByName(
            self.score(remaining_probes, k, exclusion_lists)
        )

    def score(
        self, probes: DataFrame, k: int, exclusion_lists: DataFrame | None
    ) -> DataFrame:
        """Return each probe's top ``k`` matches in every block of its ``cell``."""
        shard_counts = _count_partitions_per_cell(
            probes, self._scale * SHARD_QUERIES, "shards"
        )
        probes = probes.join(shard_counts, "cell").join(self._blocks, "cell")
        return score_tiles(
            probes,
            self._items.join(shard_counts, "cell"),
            self.cells.measure,
            k,
            exclusion_lists,
        )

    def cells_of(self, matches: DataFrame) -> DataFrame:
        """Collect the ``cells`` of the matched items for each query in a sample's ``matches``."""
        matched_items = self._items.join(broadcast(matches), "item")
        return matched_items.groupBy("query").agg(collect_list("cell").alias("cells"))

    @cached_property
    def _boxes(self) -> BoundingBoxes:
        return self.cells.boxes(self._items)

    @cached_property
    def _rim_index(self) -> VectorIndex | None:
        """A nested index for an outlier cell that spans many blocks, as every query probes it."""
        is_outlier = col("cell") == OUTLIER_CELL
        n_outliers, n_inliers = self._placed.agg(
            count_if(is_outlier), count_if(~is_outlier)
        ).first()
        if not 2 * BLOCK_ITEMS < n_outliers < n_inliers:
            return None
        return VectorIndex(
            self._placed.filter(is_outlier).drop("cell"), self.cells.measure
        )


def _prepare_queries(queries: DataFrame) -> tuple[DataFrame, int]:
    queries, n_queries = materialize_with_metric(queries, count("*"))
    return queries.withColumn("floor", lit(-math.inf)), n_queries


def _count_partitions_per_cell(
    rows: DataFrame, partition_size: int, output_col: str
) -> DataFrame:
    counts = rows.groupBy("cell").agg(
        ceil(count("*") / partition_size).alias(output_col)
    )
    return broadcast(materialize(counts))


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    top_matches = top_n_per_group(matches, "query", [desc("grade"), "item"], k)
    return top_matches.select("query", "rank", "item", "score", "grade")
