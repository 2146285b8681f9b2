"""Cluster items into cells of similar vectors and select the cells that each query probes.

The number of cells roughly equals the number of items per cell, capped so that the centroids
and bounding boxes are small enough to send to every task. Tree search uses large cells instead,
so that each query is shuffled to only a few.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from shelfwise.functions.hashing import hash_bucket
from shelfwise.search.matches import SCORES_AT_ONCE, relax_thresholds
from shelfwise.search.measures import Measure
from shelfwise.search.vectors import Vectors, split_by_size

# Cell for outlier items, which account for most top matches unless the measure is scale-invariant.
OUTLIER_CELL = -1
MAX_CELLS = 2**14
MAX_CENTROID_ELEMENTS = 2**20
SAMPLE_PER_CELL = 16
TREE_CELL_ITEMS = 2**15
KMEANS_ITERATIONS = 5
# Ranks in the sample that set the outlier thresholds, by norm and at either end of each axis.
OUTLIERS_BY_NORM = 64
OUTLIERS_PER_AXIS = 3
# Approximate number of elements per batch when a task replicates vectors to their cells.
REPLICATION_BATCH_SIZE = 2**16

CellSelector = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class BoundingBoxes:
    """Per-axis ``low`` and ``high`` bounds of the item points in each of ``cells``."""

    cells: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Cells:
    """K-means centroids fitted on a bounded sample. The sample affects speed, not exact results."""

    def __init__(self, items: DataFrame, n_items: int, measure: Measure):
        n_cells = min(
            math.isqrt(n_items), MAX_CELLS, MAX_CENTROID_ELEMENTS // measure.axes
        )
        points = sample_points(
            items, "item", n_items, n_cells * SAMPLE_PER_CELL, measure.item_points
        )
        if measure.by_tree:
            n_cells = min(n_cells, math.ceil(n_items / TREE_CELL_ITEMS))
        self.measure = measure
        self.centers = points[:n_cells]
        extents = -np.sort(-_compute_extents(points), axis=0)
        self.rim_limits = extents[min(OUTLIERS_PER_AXIS, len(points)) - 1].copy()
        self.rim_limits[0] = extents[min(OUTLIERS_BY_NORM, len(points) // 4), 0]
        for _ in range(KMEANS_ITERATIONS):
            self._move_centers(points)

    def place(self, items: DataFrame) -> DataFrame:
        """Assign each item to a ``cell``."""

        def select_cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            points = self.measure.item_points(Vectors.of(batch))
            cells = self._closeness(points).argmax(axis=1)
            if not self.measure.scale_free:
                cells[(_compute_extents(points) > self.rim_limits).any(axis=1)] = (
                    OUTLIER_CELL
                )
            return np.arange(len(batch)), cells

        return self._with_cells(items, select_cells)

    def promising(self, queries: DataFrame, n_probes: int = 1) -> DataFrame:
        """Route queries to their ``n_probes`` nearest cells, or the outlier cell if norms matter."""
        if not self.measure.scale_free:
            return queries.withColumn("cell", lit(OUTLIER_CELL).cast("long"))

        def select_cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            closeness = self._closeness(self.measure.query_points(Vectors.of(batch)))
            nearest = np.argpartition(closeness, -n_probes, axis=1)[:, -n_probes:]
            return np.repeat(np.arange(len(batch)), n_probes), nearest.ravel()

        return self._with_cells(queries, select_cells)

    def needed_for(self, recall: float, ground_truth: pa.Table) -> int:
        """Return the number of nearest cells to probe to reach ``recall`` on ``ground_truth``.

        Each row contains a query vector and the ``cells`` of its exact top-k items.
        """
        closeness = self._closeness(self.measure.query_points(Vectors.of(ground_truth)))
        ranks = np.argsort(np.argsort(-closeness, axis=1), axis=1) + 1
        cells = ground_truth["cells"].combine_chunks()
        probe_ranks = ranks[
            np.asarray(cells.value_parent_indices()), np.asarray(cells.flatten())
        ]
        return (
            int(np.quantile(probe_ranks, recall, method="higher"))
            if len(probe_ranks)
            else 1
        )

    def within_reach(self, queries: DataFrame, boxes: BoundingBoxes) -> DataFrame:
        """Route each query to all unvisited cells whose score upper bound reaches its ``floor``."""

        def select_cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            points = self.measure.query_points(Vectors.of(batch))
            thresholds = np.maximum(
                relax_thresholds(np.asarray(batch["floor"])), self.measure.threshold
            )
            is_candidate = (
                self.measure.ceilings(points, boxes.low, boxes.high)
                > thresholds[:, None]
            )
            if self.measure.by_tree:
                is_candidate &= (
                    1 - self._gaps(points)[:, boxes.cells] ** 2 / 2
                    > thresholds[:, None]
                )
            is_unvisited = boxes.cells != np.asarray(batch["visited"])[:, None]
            rows, columns = np.nonzero(is_candidate & is_unvisited)
            return rows, boxes.cells[columns]

        return self._with_cells(queries, select_cells).drop("visited")

    def boxes(self, assigned_items: DataFrame) -> BoundingBoxes:
        """Compute each cell's bounding box from items with ``cell`` and ``block`` columns."""
        n_axes = self.measure.axes

        def compute_block_bounds(block: pa.Table) -> pa.Table:
            points = self.measure.item_points(Vectors.of(block))
            block_bounds = {"low": points.min(axis=0), "high": points.max(axis=0)}
            cell = np.full(n_axes, block["cell"][0].as_py())
            return pa.table({"cell": cell, "axis": np.arange(n_axes), **block_bounds})

        bounds = (
            assigned_items.groupBy("cell", "block")
            .applyInArrow(
                compute_block_bounds, "cell long, axis long, low double, high double"
            )
            .groupBy("cell", "axis")
            .agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .toArrow()
            .sort_by([("cell", "ascending"), ("axis", "ascending")])
        )
        cells, low, high = (
            np.asarray(bounds[c]).reshape(-1, n_axes) for c in ("cell", "low", "high")
        )
        return BoundingBoxes(cells[:, 0], low, high)

    def _closeness(self, points: np.ndarray) -> np.ndarray:
        """Score every centroid for each point so that nearer centroids score higher."""
        return (
            points @ self.centers.T
            - np.einsum("ij,ij->i", self.centers, self.centers) / 2
        )

    def _gaps(self, points: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each point to the items in each cell.

        A cell's items lie beyond the hyperplane halfway between its centroid and the centroid
        nearest to the point.
        """
        closeness = self._closeness(points)
        nearest = self.centers[closeness.argmax(axis=1)]
        squared_distances = np.einsum("ij,ij->i", nearest, nearest)[
            :, None
        ] - 2 * self._closeness(nearest)
        margins = closeness.max(axis=1, keepdims=True) - closeness
        return margins / np.sqrt(squared_distances.clip(min=0) + 1e-12)

    def _move_centers(self, points: np.ndarray) -> None:
        chunks = np.array_split(points, math.ceil(len(points) / self._rows_at_once()))
        nearest = np.concatenate(
            [self._closeness(chunk).argmax(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(self.centers)
        np.add.at(sums, nearest, points)
        nonempty_cells, sizes = np.unique(nearest, return_counts=True)
        self.centers = sums[nonempty_cells] / sizes[:, None]

    def _rows_at_once(self) -> int:
        return SCORES_AT_ONCE // max(self.centers.shape)

    def _with_cells(self, frame: DataFrame, select_cells: CellSelector) -> DataFrame:
        """Replicate each row once per ``cell`` that ``select_cells`` assigns to it."""

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), self._rows_at_once()):
                    chunk = batch.slice(start, self._rows_at_once())
                    yield from _replicate_rows(chunk, *select_cells(chunk))

        return frame.mapInArrow(
            route_batches, StructType([*frame.schema, StructField("cell", LongType())])
        )


def sample(frame: DataFrame, key: str, n_rows: int, size: int) -> DataFrame:
    """Sample up to ``size`` of a table's ``n_rows``, selected and ordered by a hash of ``key``."""
    return (
        _oversample_by_hash(frame, key, n_rows, size)
        .orderBy("ticket")
        .limit(size)
        .drop("ticket")
    )


def sample_points(
    frame: DataFrame,
    key: str,
    n_rows: int,
    size: int,
    project: Callable[[Vectors], np.ndarray],
) -> np.ndarray:
    """Collect a :func:`sample` as points, projecting in each task to avoid moving full vectors."""

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = pa.array(list(project(Vectors.of(batch))), pa.list_(pa.float64()))
            yield pa.record_batch({"ticket": batch["ticket"], "point": points})

    points = _oversample_by_hash(frame, key, n_rows, size).mapInArrow(
        project_batches, "ticket long, point array<double>"
    )
    return np.stack(points.orderBy("ticket").limit(size).toArrow()["point"].to_numpy())


def _replicate_rows(
    batch: pa.RecordBatch, rows: np.ndarray, cells: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the selected ``rows`` with their ``cells`` in batches of bounded size."""
    row_sizes = np.asarray(pc.list_value_length(batch["values"])) + batch.num_columns
    for chunk in split_by_size(row_sizes[rows], REPLICATION_BATCH_SIZE):
        yield batch.take(rows[chunk]).append_column(
            "cell", pa.array(cells[chunk], pa.int64())
        )


def _oversample_by_hash(
    frame: DataFrame, key: str, n_rows: int, size: int
) -> DataFrame:
    """Sample about ``2 * size`` rows by keeping those with the lowest key hash (``ticket``)."""
    n_buckets = 2**48
    hashed = frame.withColumn("ticket", hash_bucket(n_buckets, key))
    return hashed.filter(col("ticket") < n_buckets * min(1, 2 * size / n_rows))


def _compute_extents(points: np.ndarray) -> np.ndarray:
    """Return each point's norm, followed by its positive and negative extent on every axis."""
    return np.column_stack([np.linalg.norm(points, axis=1), points, -points]).clip(
        min=0
    )
