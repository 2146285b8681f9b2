"""Top-k search over a large tile of low-dimensional unit vectors, using a k-d tree of its items."""

from dataclasses import dataclass

import numpy as np

from shelfwise.search.matches import (
    SCORES_AT_ONCE,
    Matches,
    select_top_k_matches,
    relax_thresholds,
)
from shelfwise.search.measures import Measure
from shelfwise.search.vectors import enumerate_within_groups

LEAF_ITEMS = 256
# A query with no minimum score gets an initial one from the nearest node of up to this many items.
HOME_ITEMS = 2048
PENDING_MATCHES = 2**18


@dataclass(frozen=True)
class _Box:
    columns: np.ndarray
    low: np.ndarray
    high: np.ndarray
    axis: int
    halves: tuple["_Box", ...]


def top_k_by_tree(
    measure: Measure, k: int, queries: np.ndarray, items: np.ndarray, floors: np.ndarray
) -> Matches:
    """Return each query's top ``k`` items by cosine that meet its minimum score in ``floors``."""
    root = _build_tree(items, np.arange(len(items)))
    floors = floors.copy()
    chunk_size = SCORES_AT_ONCE // HOME_ITEMS

    stack = [(root, np.flatnonzero(np.isinf(floors)))]
    while stack:
        node, rows = stack.pop()
        if node.halves and len(node.columns) > HOME_ITEMS:
            is_left = queries[rows, node.axis] <= node.halves[0].high[node.axis]
            stack += zip(node.halves, [rows[is_left], rows[~is_left]], strict=True)
        elif len(node.columns) >= k:
            for chunk in np.split(rows, range(chunk_size, len(rows), chunk_size)):
                floors[chunk] = np.partition(
                    queries[chunk] @ items[node.columns].T, -k
                )[:, -k]

    stack = [(root, np.arange(len(queries)))]
    matches = []
    n_pending = 0
    while stack:
        node, rows = stack.pop()
        thresholds = np.maximum(relax_thresholds(floors[rows]), measure.threshold)
        deltas = queries[rows]
        deltas -= deltas.clip(node.low, node.high)
        active_idx = np.flatnonzero(
            1 - np.einsum("ij,ij->i", deltas, deltas) / 2 > relax_thresholds(thresholds)
        )
        if node.halves:
            stack += [
                (child, rows[active_idx]) for child in node.halves if len(active_idx)
            ]
            continue
        points = items[node.columns].T
        for chunk in np.split(
            active_idx, range(chunk_size, len(active_idx), chunk_size)
        ):
            scores = queries[rows[chunk]] @ points
            i, j = np.divmod(
                np.flatnonzero(scores > thresholds[chunk, None]), len(node.columns)
            )
            matches.append(
                Matches(rows[chunk[i]], node.columns[j], scores[i, j].clip(max=1))
            )
            n_pending += len(i)
            if n_pending > PENDING_MATCHES:
                top_matches = select_top_k_matches(measure, k, Matches.joined(matches))
                is_kth = enumerate_within_groups(top_matches.rows) == k - 1
                floors[top_matches.rows[is_kth]] = top_matches.scores[is_kth]
                matches, n_pending = [top_matches], 0
    return select_top_k_matches(measure, k, Matches.joined(matches))


def _build_tree(items: np.ndarray, columns: np.ndarray) -> _Box:
    """Build a k-d tree by recursively splitting at the median of the highest-variance axis."""
    points, children = items[columns], ()
    axis = points.var(axis=0).argmax()
    if len(columns) > LEAF_ITEMS:
        sorted_columns = columns[np.argsort(points[:, axis])]
        children = tuple(
            _build_tree(items, half) for half in np.array_split(sorted_columns, 2)
        )
    return _Box(columns, points.min(axis=0), points.max(axis=0), axis, children)
