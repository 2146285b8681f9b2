"""Compare the rating graph's connected components and k-cores with plain Python references."""

from collections import defaultdict

import pytest

from shelfwise.operators.graph import connected_components, k_core
from shelfwise.operators.onboarding import seed_ratings
from shelfwise.queries.factors import rating_graph_components, rating_graph_core
from shelfwise.queries.shop import Shop
from tests.comparing import assert_rows_equal

EDGES_SCHEMA = "username string, asins string"


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for user, product, *_ in edges:
        adjacency["user", user].add(("product", product))
        adjacency["product", product].add(("user", user))
    return adjacency


def reference_components(edges):
    adjacency = build_adjacency(edges)
    unvisited = set(adjacency)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        unvisited -= component
        products = [key for side, key in component if side == "product"]
        for node in component:
            yield (*node, min(products), len(component) - len(products), len(products))


def reference_k_core(edges, min_degree):
    adjacency = build_adjacency(edges)
    core = set(adjacency)
    while low_degree_nodes := {
        node for node in core if len(adjacency[node] & core) < min_degree
    }:
        core -= low_degree_nodes
    return [(*node, len(adjacency[node]), len(adjacency[node] & core)) for node in core]


def make_path_graph(n_users):
    return [(f"{i:04d}", f"{i + step:04d}") for i in range(n_users) for step in (0, 1)]


def test_components_of_reviews_and_answers_match_reference(spark, odd_shop):
    shop = Shop(spark, odd_shop)
    edges = shop.ratings.collect() + seed_ratings(shop.answers).collect()
    assert_rows_equal(
        rating_graph_components(spark, odd_shop), reference_components(edges)
    )


def test_components_handle_long_paths_and_user_product_key_collisions(table):
    edges = [*make_path_graph(1500), ("a", "b"), ("b", "a"), ("", ""), ("", "")]
    assert_rows_equal(
        connected_components(table(edges, EDGES_SCHEMA)), reference_components(edges)
    )


def test_k_core_of_reviews_matches_reference(spark, odd_shop):
    expected = reference_k_core(Shop(spark, odd_shop).ratings.collect(), 4)
    assert expected
    assert_rows_equal(rating_graph_core(spark, odd_shop), expected)


@pytest.mark.parametrize("anchored", [True, False])
def test_k_core_pruning_cascades_along_path(table, anchored):
    cycle = [(user, product) for user in "ab" for product in ("0000", "x")]
    edges = make_path_graph(5) + (cycle * 2 if anchored else [])
    expected = reference_k_core(edges, 2)
    assert len(expected) == (4 if anchored else 0)
    assert_rows_equal(k_core(table(edges, EDGES_SCHEMA), min_links=2), expected)


def test_k_core_retains_ring_and_biclique_after_long_pruning_cascade(table):
    band = [(f"u{i}", f"p{i + step}") for i in range(600) for step in range(4)]
    ring = [(f"ring{i}", f"r{(i + step) % 30}") for i in range(30) for step in range(4)]
    biclique = [
        (user, product) for user in "abcd" for product in ("p0", "p1", "p2", "x")
    ]
    edges = band + ring + biclique
    expected = reference_k_core(edges, 4)
    assert len(expected) == 68
    assert_rows_equal(k_core(table(edges, EDGES_SCHEMA)), expected)
