"""Similarity measures and their score upper bounds over bounding boxes."""

from abc import ABC, abstractmethod

import numpy as np

from shelfwise.search.vectors import Vectors, enumerate_within_groups


class Measure(ABC):
    """A similarity measure with a projection to dense *points* for clustering and score bounds.

    The defaults suit sparse vectors of positive counts or weights.
    """

    # Round scores to this many decimals before ranking so floating-point noise cannot break ties.
    digits = 9
    # Only scores above this threshold count as matches.
    threshold = 0.0
    # Whether the measure is scale-invariant. If not, high-norm items rank first for most queries.
    scale_free = False
    # Whether bounding boxes can prune items. If not, an exact search scores every pair.
    prunable = True
    # Whether scores are dot products of low-dimensional unit points, which enables tree search.
    by_tree = False
    axes = 256

    @abstractmethod
    def scores(self, queries: Vectors, items: Vectors) -> np.ndarray:
        """Return the query-by-item score matrix."""

    @abstractmethod
    def item_points(self, items: Vectors) -> np.ndarray:
        """Project item vectors to dense points."""

    def query_points(self, queries: Vectors) -> np.ndarray:
        """Project query vectors to dense points."""
        return self.item_points(queries)

    def ceilings(
        self, points: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on item scores for each query point and bounding box."""
        return points @ high.T

    def tuned_to(self, query_points: np.ndarray) -> "Measure":
        """Return an equivalent measure with bounds optimized for queries like these."""
        return self


class RootOverlap(Measure):
    """sum(A*B) / sqrt(s*t), where s sums sqrt(A) over shared dimensions and t sums all sqrt(B).

    By the Cauchy-Schwarz inequality, its square is at most the dot product of A**1.5 and B**2/t.
    """

    def scores(self, queries: Vectors, items: Vectors) -> np.ndarray:
        sqrt_sums = items.with_values(items.row_sums(np.sqrt(items.values))[items.rows])
        norms = queries.with_values(np.sqrt(queries.values)).dot(sqrt_sums)
        scores = queries.dot(items)
        scores /= np.sqrt(norms.clip(min=np.finfo(float).tiny, out=norms), out=norms)
        return scores

    def item_points(self, items: Vectors) -> np.ndarray:
        return items.with_values(self._strengths(items)).folded(self.axes)

    def query_points(self, queries: Vectors) -> np.ndarray:
        return queries.with_values(queries.values**1.5).folded(self.axes)

    def ceilings(
        self, points: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return np.sqrt(super().ceilings(points, low, high))

    def leaders(self, items: Vectors, k: int) -> np.ndarray:
        """Return indices of likely top matches: the ``k`` highest-weight items per dimension."""
        _, dims = np.unique(items.dims, return_inverse=True)
        order = np.lexsort((-self._strengths(items), dims))
        return np.unique(items.rows[order][enumerate_within_groups(dims[order]) < k])

    def rivals(
        self, queries: Vectors, items: Vectors, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the indices of all items that may reach any query's score threshold.

        A pair's bound, divided by the squared threshold, must be at least 1. Taking the maximum
        normalized query weight on each axis bounds all queries at once.
        """
        query_weights = (
            queries.values**1.5 / thresholds.clip(min=1e-50)[queries.rows] ** 2
        )
        max_weights = np.zeros(self.axes)
        np.maximum.at(max_weights, queries.dims % self.axes, query_weights)
        bounds = items.row_sums(
            self._strengths(items) * max_weights[items.dims % self.axes]
        )
        return np.flatnonzero(bounds >= 1)

    def _strengths(self, items: Vectors) -> np.ndarray:
        """Return the weight B**2/t of every entry."""
        return items.values**2 / items.row_sums(np.sqrt(items.values))[items.rows]


class SparseCosine(Measure):
    """Cosine similarity of sparse positive vectors; those with no shared dimension do not match."""

    scale_free = True

    def scores(self, queries: Vectors, items: Vectors) -> np.ndarray:
        return queries.unit().dot(items.unit()).clip(max=1)

    def item_points(self, items: Vectors) -> np.ndarray:
        return items.unit().folded(self.axes)


class HighDimSparseCosine(SparseCosine):
    """:class:`SparseCosine` for high-dimensional vectors, such as bag-of-words features."""

    prunable = False


class SparseDotProduct(Measure):
    """Dot product of sparse positive vectors; for sets, the size of their intersection."""

    def scores(self, queries: Vectors, items: Vectors) -> np.ndarray:
        return queries.dot(items)

    def item_points(self, items: Vectors) -> np.ndarray:
        return items.folded(self.axes)


class DenseCosine(Measure):
    """Cosine similarity of low-dimensional dense vectors, or 0 if either is a zero vector."""

    digits = 12
    threshold = -np.inf
    scale_free = True

    def __init__(self, n_dims: int):
        self.axes = n_dims

    def scores(self, queries: Vectors, items: Vectors) -> np.ndarray:
        return self.item_points(queries) @ self.item_points(items).T

    def item_points(self, items: Vectors) -> np.ndarray:
        return items.unit().folded(self.axes)

    def ceilings(
        self, points: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        columns = zip(points.T[:, :, None], low.T, high.T, strict=True)
        squared_distance = sum(
            (x - np.clip(x, lower, upper)) ** 2 for x, lower, upper in columns
        )
        return 1 - squared_distance / 2


class LowDimSparseCosine(DenseCosine):
    """:class:`SparseCosine` for low-dimensional vectors with all indices below ``n_dims``."""

    digits = SparseCosine.digits
    threshold = SparseCosine.threshold
    by_tree = True

    def scores(self, queries: Vectors, items: Vectors) -> np.ndarray:
        return super().scores(queries, items).clip(max=1)


class DotProduct(Measure):
    """Dot product of low-dimensional dense vectors.

    Points are the vectors in another ``basis``, chosen so that cells are narrow along the
    principal query directions. This tightens the upper bounds without changing any score.
    """

    digits = 12
    threshold = -np.inf

    def __init__(self, n_dims: int, basis: np.ndarray | None = None):
        self.axes = n_dims
        self.basis = np.eye(n_dims) if basis is None else basis

    def scores(self, queries: Vectors, items: Vectors) -> np.ndarray:
        return queries.folded(self.axes) @ items.folded(self.axes).T

    def item_points(self, items: Vectors) -> np.ndarray:
        return items.folded(self.axes) @ self.basis

    def query_points(self, queries: Vectors) -> np.ndarray:
        return queries.folded(self.axes) @ np.linalg.inv(self.basis).T

    def ceilings(
        self, points: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return points.clip(min=0) @ high.T + points.clip(max=0) @ low.T

    def tuned_to(self, query_points: np.ndarray) -> "DotProduct":
        queries = query_points @ self.basis.T
        directions = queries / np.linalg.norm(queries, axis=1, keepdims=True).clip(
            min=1e-100
        )
        eigenvalues, principal_axes = np.linalg.eigh(
            directions.T @ directions / max(len(queries), 1)
        )
        return DotProduct(
            self.axes, principal_axes * np.sqrt(eigenvalues.clip(min=1e-6))
        )
