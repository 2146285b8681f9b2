"""Helpers for processing Arrow batches with NumPy in size-bounded chunks of text."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2**18
# Per-row overhead added to the text size, so that a chunk of empty texts is bounded too.
ROW_BYTES = 256


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, pa.LargeStringArray]]:
    """Yield ``(row slice, texts)`` chunks of about ``CHUNK_BYTES`` each.

    Nulls become empty strings, and a text is never split across chunks.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
    ):
        # Copy, because some of Arrow's string functions misread a slice of a larger array.
        chunk = pa.concat_arrays([texts[start:end]])
        yield slice(start, end), chunk.cast(pa.large_string()).fill_null("")


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to each chunk of texts in an Arrow UDF of Spark type ``return_type``."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in iter_text_chunks(texts)])

    return arrow_udf(apply, return_type)(text)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a null-free large string or large binary array."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_non_empty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten ``lists`` and return the non-empty strings with their parent row indices."""
    values = lists.flatten()
    non_empty = pc.not_equal(pc.binary_length(values), 0)
    return (
        values.filter(non_empty),
        pc.list_parent_indices(lists).filter(non_empty).to_numpy(),
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
