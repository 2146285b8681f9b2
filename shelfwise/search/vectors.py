"""Task-local NumPy representation of the vectors in an Arrow batch."""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sparse vectors are multiplied this many dimensions at a time to bound memory usage.
DIMS_AT_ONCE = 512


@dataclass(frozen=True)
class Vectors:
    """``size`` vectors in COO format: parallel arrays of row index, dimension and value."""

    size: int
    rows: np.ndarray
    dims: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> "Vectors":
        """Read vectors from the ``values`` column, plus ``dims`` if they are sparse."""
        lengths = np.asarray(pc.list_value_length(batch["values"]))
        rows = np.repeat(np.arange(len(batch)), lengths)
        is_sparse = "dims" in batch.column_names
        dims = (
            np.asarray(pc.list_flatten(batch["dims"]))
            if is_sparse
            else enumerate_within_groups(rows)
        )
        return cls(len(batch), rows, dims, np.asarray(pc.list_flatten(batch["values"])))

    def with_values(self, values: np.ndarray) -> "Vectors":
        """Return a copy with the same indices and new ``values``."""
        return replace(self, values=values)

    def entries(self, indices: np.ndarray | slice) -> "Vectors":
        """Select the entries at ``indices``, in that order."""
        return Vectors(
            self.size, self.rows[indices], self.dims[indices], self.values[indices]
        )

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum the per-entry ``terms`` for each vector."""
        return np.bincount(self.rows, terms, minlength=self.size)

    def unit(self) -> "Vectors":
        """Return the L2-normalized vectors; zero vectors stay zero."""
        norms = np.sqrt(self.row_sums(self.values**2))
        return self.with_values(self.values / np.where(norms > 0, norms, 1)[self.rows])

    def folded(self, n_columns: int) -> np.ndarray:
        """Return a dense matrix with dimensions mapped modulo ``n_columns``, summing collisions."""
        flat_idx = self.rows * n_columns + self.dims % n_columns
        return np.bincount(
            flat_idx, self.values, minlength=self.size * n_columns
        ).reshape(-1, n_columns)

    def dot(self, other: "Vectors") -> np.ndarray:
        """Return the matrix of dot products between these vectors and ``other``."""
        dims = np.sort(pc.unique(self.dims))
        first, *rest = np.split(dims, range(DIMS_AT_ONCE, len(dims), DIMS_AT_ONCE))
        products = self.columns(first) @ other.columns(first).T
        for chunk in rest:
            products += self.columns(chunk) @ other.columns(chunk).T
        return products

    def columns(self, dims: np.ndarray) -> np.ndarray:
        """Return a dense matrix with one column for each of ``dims``."""
        n_dims = len(dims)
        columns = pc.index_in(self.dims, pa.array(dims)).fill_null(n_dims)
        matrix = np.zeros((self.size, n_dims + 1))
        matrix[self.rows, np.asarray(columns)] = self.values
        return matrix[:, :n_dims]


def enumerate_within_groups(sorted_groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given sorted group IDs."""
    sizes = np.bincount(sorted_groups)
    return np.arange(len(sorted_groups)) - (np.cumsum(sizes) - sizes)[sorted_groups]


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose total size exceeds ``limit`` by at most one element."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]
