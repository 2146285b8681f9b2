"""Tests for impact-ordered search against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest

from shelfwise.llm import impact_search
from shelfwise.llm.impact_search import (
    build_impact_index,
    quantize_embeddings,
    search_impact_index,
)
from shelfwise.llm.queries import TOP_INNER_PRODUCTS_SQL, top_inner_products
from tests.comparing import assert_rows_equal
from tests.llm.corpora import assert_query_matches_sql, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_search(vectors, queries, k):
    for query_id, query in queries:
        scores = {
            vec_id: sum(a * b for a, b in zip(query, v, strict=False))
            for vec_id, v in vectors
        }
        top_k = sorted(
            (-score, vec_id) for vec_id, score in scores.items() if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def test_top_inner_products_matches_sql(spark, sample_shop):
    actual = top_inner_products(spark, sample_shop)
    assert_query_matches_sql(actual, TOP_INNER_PRODUCTS_SQL, sample_shop, "embeddings")


def test_search_across_shards_and_blocks_matches_brute_force(table):
    rng = random.Random(8)
    values = [[round(rng.gauss(0, 300)) for _ in range(12)] for _ in range(1200)]
    values += [values[0]] * 600 + [
        [],
        [0] * 12,
        [5],
        [-(2**29)] * 14,
        [2**29 + 1, 3] * 7,
    ]
    vectors = list(zip(rng.sample(range(-900, 2000), len(values)), values, strict=True))
    queries = [*vectors[:40], *vectors[-6:], (5000, [1] * 30)]
    edge_cases = [vectors[1], (None, values[0]), (6000, None), (6001, [9999, None])]
    index = build_impact_index(
        with_conflicting_columns(table(vectors + edge_cases, VECTORS_SCHEMA), "shard"),
        700,
    )
    queries_df = with_conflicting_columns(
        table(queries + edge_cases, VECTORS_SCHEMA), "block", "score"
    )
    actual = search_impact_index(index, queries_df, k=3, block_queries=20)
    assert_rows_equal(actual, reference_search(vectors, queries, 3))


def test_search_terminates_early_before_low_impact_postings(table):
    vectors = np.random.default_rng(0).standard_t(2, (2000, 32)).clip(-30, 30) * 100
    rows = list(enumerate(vectors.astype(int).tolist()))
    shard = impact_search._Shard(
        build_impact_index(table(rows, VECTORS_SCHEMA)).toArrow()
    )
    del shard.stretches[impact_search.PRUNING_CHECKS // 2 :]
    candidates = dict(shard.possible_members(shard.ids[:20], shard.vectors[:20], 5))
    assert len(candidates) == 20
    assert all(
        vec_id in candidates[query_id]
        for query_id, _, vec_id, _ in reference_search(rows, rows[:20], 5)
    )


def test_returns_all_candidates_when_fewer_than_k_and_clamps_overflowing_scores(table):
    vectors = table([(1, [2**62]), (2, [8]), (3, [-8]), (4, [1])], VECTORS_SCHEMA)
    actual = search_impact_index(
        build_impact_index(vectors), vectors.filter("vec_id = 1")
    )
    assert_rows_equal(
        actual, [(1, 1, 2, 2**63 - 1), (1, 2, 4, 2**62), (1, 3, 3, -(2**63))]
    )


def test_quantization_drops_null_and_non_finite_embeddings(table):
    rows = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    embeddings = table(list(enumerate(rows)), "vec_id long, embedding array<float>")
    assert_rows_equal(quantize_embeddings(embeddings), [(0, [512, -1]), (1, [])])


@pytest.mark.parametrize("vectors, queries", [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_index_or_queries_return_no_rows(table, vectors, queries):
    index = build_impact_index(table(vectors, VECTORS_SCHEMA))
    assert search_impact_index(index, table(queries, VECTORS_SCHEMA)).collect() == []
