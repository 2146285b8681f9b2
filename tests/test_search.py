"""Tests that the pruned top-k join matches brute-force scoring of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.search import cells, index, sweep, tiles, tree, vectors
from shelfwise.search.index import VectorIndex
from shelfwise.search.measures import (
    DenseCosine,
    DotProduct,
    LowDimSparseCosine,
    RootOverlap,
    SparseCosine,
    HighDimSparseCosine,
)
from shelfwise.search.peers import PeerIndex
from shelfwise.search.vectors import Vectors
from tests.comparing import assert_rows_equal, rank_top_n


@pytest.fixture
def dense_table(table):
    def create_df(matrix, key_col):
        rows = [(str(row_id), row.tolist()) for row_id, row in enumerate(matrix)]
        return table(rows, f"{key_col} string, values array<double>")

    return create_df


def reference_top_k(scores, k, excluded=frozenset()):
    """Return the expected top-k (query, rank, item, score) rows for a full score matrix."""
    return [
        (str(query), *match)
        for query, row in enumerate(scores.tolist())
        for match in rank_top_n(
            {str(i): x for i, x in enumerate(row) if (query, i) not in excluded}, k
        )
    ]


def factors(rng, size):
    """Generate clustered vectors, including duplicates, a scalar multiple and a zero vector."""
    matrix = rng.normal([0.5, -0.5, 0.2, 0], 0.4, (size, 4))
    matrix[: size // 3] = matrix[np.linalg.norm(matrix, axis=1).argmax()]
    matrix[-2], matrix[-1] = 2 * matrix[-3], 0
    return matrix


@pytest.mark.usefixtures("small_tiles")
def test_dot_products_with_exclusions(table, dense_table):
    rng = np.random.default_rng(1)
    queries = factors(rng, 240)
    items = factors(rng, 420)
    scores = queries @ items.T
    excluded = {
        (q, int(i)) for q in range(240) for i in np.argsort(-scores[q])[: q % 5 * 40]
    }
    excluded |= {(7, i) for i in range(420)} | {(8, i) for i in range(2, 420)}
    pairs = [(str(query), str(item)) for query, item in excluded]
    pairs = table([*pairs, *pairs[:50], ("0", "unknown")], "query string, item string")

    vector_index = VectorIndex(dense_table(items, "item"), DotProduct(4))
    result_df = vector_index.search(dense_table(queries, "query"), 5, pairs)
    assert_rows_equal(result_df.drop("grade"), reference_top_k(scores, 5, excluded))


@pytest.mark.usefixtures("small_tiles")
def test_large_boundary_set_uses_secondary_index(table, dense_table, monkeypatch):
    index_sizes, original_cells = [], index.Cells

    def spy_cells(items, n_items, measure):
        index_sizes.append(n_items)
        return original_cells(items, n_items, measure)

    monkeypatch.setattr(index, "Cells", spy_cells)
    queries, items = np.split(np.random.default_rng(6).normal(size=(1560, 4)), [60])
    scores = queries @ items.T
    excluded = set(enumerate(scores.argmax(axis=1).tolist()))
    excluded_df = table(
        [map(str, pair) for pair in excluded], "query string, item string"
    )
    vector_index = VectorIndex(dense_table(items, "item"), DotProduct(4))
    result_df = vector_index.search(dense_table(queries, "query"), 5, excluded_df)
    assert_rows_equal(result_df.drop("grade"), reference_top_k(scores, 5, excluded))
    assert index_sizes[0] == 1500 and index_sizes[1] < 500


@pytest.mark.usefixtures("small_tiles")
def test_cosine_neighbors_exclude_only_self_matches(dense_table):
    matrix = factors(np.random.default_rng(2), 450)
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-30)
    result_df = PeerIndex(dense_table(matrix, "key"), DenseCosine(4), 5).peers()
    assert_rows_equal(
        result_df.drop("grade"),
        reference_top_k(normalized @ normalized.T, 5, {(i, i) for i in range(450)}),
    )


def test_search_prunes_most_pairs(dense_table, monkeypatch):
    monkeypatch.setattr(index, "FEW_PAIRS", 0)
    pair_counts = []
    original_score_tiles = index.score_tiles

    def spy_score_tiles(probes, items, *args):
        cell_sizes = dict(items.groupBy("cell").count().collect())
        pair_counts.extend(
            cell_sizes[cell] * n for cell, n in probes.groupBy("cell").count().collect()
        )
        return original_score_tiles(probes, items, *args)

    monkeypatch.setattr(index, "score_tiles", spy_score_tiles)
    matrix = np.random.default_rng(3).normal(0.5, 0.3, (11_000, 4))
    vector_index = VectorIndex(dense_table(matrix[1000:], "item"), DotProduct(4))
    assert (
        vector_index.search(dense_table(matrix[:1000], "query"), 10).count() == 10_000
    )
    assert sum(pair_counts) < 0.15 * 1000 * 10_000


@pytest.mark.parametrize(
    "measure", [RootOverlap(), SparseCosine()], ids=lambda m: type(m).__name__
)
def test_upper_bounds_hold_when_dimensions_collide(measure):
    rng = np.random.default_rng(4)
    dims = [
        rng.choice(24, rng.integers(1, 9), replace=False) * 64 - 700 for _ in range(300)
    ]
    values = [np.ceil(rng.pareto(1, len(row))) for row in dims]
    sparse = Vectors.of(pa.table({"dims": dims, "values": values}))
    item_points = measure.item_points(sparse)
    upper_bounds = measure.ceilings(
        measure.query_points(sparse), item_points, item_points
    )
    assert (measure.scores(sparse, sparse) <= upper_bounds * (1 + 1e-12)).all()


def test_chunked_sparse_dot_product_matches_dense(monkeypatch):
    monkeypatch.setattr(vectors, "DIMS_AT_ONCE", 3)
    matrix = np.random.default_rng(5).integers(0, 3, (20, 11)).astype(float)
    columns = {
        "dims": [np.flatnonzero(r) for r in matrix],
        "values": [r[r > 0] for r in matrix],
    }
    sparse = Vectors.of(pa.table(columns))
    assert (sparse.dot(sparse) == matrix @ matrix.T).all()


@pytest.mark.parametrize("common_dims", [0, 7, 512])
def test_sweep_distinguishes_scores_beyond_float32_precision(monkeypatch, common_dims):
    monkeypatch.setattr(sweep, "COMMON_DIMS", common_dims)
    monkeypatch.setattr(sweep, "SCORES_AT_ONCE", 2**13)
    rng = np.random.default_rng(8)
    matrix = rng.random((300, 60)) * (rng.random((300, 60)) < 2 / np.arange(2, 62))
    matrix[:90] = rng.random(60) + 3e-4 * rng.random((90, 60))
    columns = {
        "dims": [np.flatnonzero(r) for r in matrix],
        "values": [r[r > 0] for r in matrix],
    }
    sparse = Vectors.of(pa.table(columns))
    matches = sweep._PageCosines(sparse, sparse).best(
        HighDimSparseCosine(), 5, np.full(300, -np.inf)
    )
    scores = SparseCosine().scores(sparse, sparse)
    expected = np.argsort(-scores.round(9), kind="stable")[:, :5]
    assert matches.columns.tolist() == expected.ravel().tolist()
    np.testing.assert_allclose(
        matches.scores, scores[matches.rows, matches.columns], rtol=1e-14
    )


@pytest.mark.usefixtures("small_tiles")
def test_low_dim_search_probes_few_cells_and_returns_exact_neighbors(
    dense_table, monkeypatch
):
    monkeypatch.setattr(cells, "TREE_CELL_ITEMS", 100)
    probe_counts = []
    original_score_tiles = index.score_tiles

    def spy_score_tiles(probes, *args):
        probe_counts.append(probes.count())
        return original_score_tiles(probes, *args)

    monkeypatch.setattr(index, "score_tiles", spy_score_tiles)
    matrix = (
        np.random.default_rng(9).poisson(4 / np.arange(1, 9), (800, 8)).astype(float)
    )
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-30)
    result_df = PeerIndex(dense_table(matrix, "key"), LowDimSparseCosine(8), 5).peers()
    expected = [
        (str(query), *match)
        for query, row in enumerate((normalized @ normalized.T).tolist())
        for match in rank_top_n(
            {str(i): x for i, x in enumerate(row) if i != query and x}, 5, digits=9
        )
    ]
    assert_rows_equal(result_df.drop("grade"), expected)
    assert sum(probe_counts) < 6 * 800


@pytest.mark.parametrize("k", [1, 11, 70])
def test_tree_top_k_matches_brute_force_with_ties_and_thresholds(monkeypatch, k):
    for name, value in {
        "LEAF_ITEMS": 16,
        "HOME_ITEMS": 64,
        "PENDING_MATCHES": 5000,
    }.items():
        monkeypatch.setattr(tree, name, value)
    matrix = np.random.default_rng(10).poisson(0.3, (900, 9))
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-30)
    thresholds = np.where(np.arange(900) % 3, -np.inf, round(0.5**0.5, 9))
    matches = tree.top_k_by_tree(
        LowDimSparseCosine(9), k, normalized, normalized, thresholds
    )
    expected = [
        (row, column)
        for row, scores in enumerate((normalized @ normalized.T).round(9))
        for column in np.argsort(-scores, kind="stable")[:k]
        if scores[column] > 0 and scores[column] >= thresholds[row]
    ]
    assert list(zip(matches.rows, matches.columns, strict=True)) == expected


def test_replicate_rows_limits_batch_size():
    batch = pa.record_batch(
        {"query": range(100), "values": [np.ones(n) for n in range(100)]}
    )
    row_indices, cell_ids = np.divmod(np.arange(100 * 500), 500)
    output_batches = list(cells._replicate_rows(batch, row_indices, cell_ids))
    assert max(output_batch.nbytes for output_batch in output_batches) < 2**20
    expected = batch.take(row_indices).append_column("cell", pa.array(cell_ids))
    assert pa.Table.from_batches(output_batches) == pa.table(expected)


def test_routing_limits_batch_size_when_queries_fan_out_to_all_cells(
    dense_table, monkeypatch
):
    matrix = np.random.default_rng(11).normal(size=(2500, 4))
    partitioner = cells.Cells(dense_table(matrix, "item"), 2500, DotProduct(4))
    boxes = cells.BoundingBoxes(np.arange(50), -np.ones((50, 4)), np.ones((50, 4)))
    queries_df = dense_table(matrix, "query").selectExpr(
        "*", "-1e9 AS floor", "-1 AS visited"
    )
    input_batches = queries_df.toArrow().combine_chunks().to_batches()
    output_batches = []

    def local_map_in_arrow(df, func, _):
        output_batches.extend(func(input_batches))
        return df

    monkeypatch.setattr(type(queries_df), "mapInArrow", local_map_in_arrow)
    partitioner.within_reach(queries_df, boxes)
    assert (
        sum(map(len, output_batches)) == 2500 * 50
        and max(batch.nbytes for batch in output_batches) < 2**20
    )


def make_interest_counts(size, n_dims, key_col):
    """Generate skewed counts: a few heavy users and many light ones, with duplicate and empty vectors."""
    rng = np.random.default_rng(size)
    counts = rng.poisson(rng.pareto(1.2, (size, 1)) / np.arange(1, n_dims + 1))
    dims = [np.flatnonzero(row) * 96 - 1000 for row in counts]
    values = [row[row > 0].astype(float) for row in counts]
    return pa.table(
        {key_col: [f"u{n:04}" for n in range(size)], "dims": dims, "values": values}
    )


@pytest.mark.parametrize(("k", "n_dims"), [(1, 1), (11, 8), (11, 700), (600, 8)])
def test_tile_top_k_matches_brute_force_with_ties_and_thresholds(
    monkeypatch, k, n_dims
):
    monkeypatch.setattr(tiles, "SCORES_AT_ONCE", 20_000)
    items, probes = make_interest_counts(500, n_dims, "item"), make_interest_counts(
        200, n_dims + 2, "query"
    )
    duplicates = items.set_column(0, "item", pa.array([f"a{n:04}" for n in range(500)]))
    items = pa.concat_tables([duplicates, items])
    keys = [None, "twice", "twice", *map(str, range(197))]
    scores = RootOverlap().scores(Vectors.of(probes), Vectors.of(items)).round(9)
    thresholds = np.where(np.arange(200) % 3, -np.inf, np.sort(scores)[:, -5])
    probes = probes.set_column(0, "query", pa.array(keys)).append_column(
        "floor", pa.array(thresholds)
    )

    matches = tiles._top_k_in_tile(RootOverlap(), k, probes, items)
    expected = [
        {"query": keys[row], "item": items["item"][column].as_py(), "rank": rank}
        for row in range(200)
        for rank, column in enumerate(np.argsort(-scores[row], kind="stable")[:k], 1)
        if scores[row, column] > 0 and scores[row, column] >= thresholds[row]
    ]
    assert matches.select(["query", "item", "rank"]).to_pylist() == expected
    assert len(tiles._top_k_in_tile(RootOverlap(), k, probes, items.slice(0, 0))) == 0
    assert len(tiles._top_k_in_tile(RootOverlap(), k, probes.slice(0, 0), items)) == 0


def test_low_activity_candidates_are_pruned_before_scoring(monkeypatch):
    pair_counts = []
    original_scores = RootOverlap.scores

    def spy_scores(measure, queries, items):
        pair_counts.append(queries.size * items.size)
        return original_scores(measure, queries, items)

    monkeypatch.setattr(RootOverlap, "scores", spy_scores)
    probes = make_interest_counts(400, 12, "query").append_column(
        "floor", pa.repeat(-np.inf, 400)
    )
    tiles._top_k_in_tile(
        RootOverlap(), 11, probes, make_interest_counts(5000, 12, "item")
    )
    assert 0 < sum(pair_counts) < 400 * 5000 / 5
