"""Tests for interest vectors, user similarity and neighbor-based recommendations.

Expected values are computed by hand or by plain Python reference implementations.
"""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfwise import scaling
from shelfwise.operators import neighbor_products
from shelfwise.operators.interests import Interests, query_vectors
from shelfwise.operators.neighbor_products import recommend_from_neighbors
from shelfwise.operators.neighbors import (
    NeighborIndex,
    NeighborSettings,
    approximate_cosine_neighbors,
    nearest_users,
    user_similarity,
)
from tests.comparing import assert_rows_equal, rank_top_n
from tests.running import collect_shuffle_stats
from tests.shops import CATALOG_SCHEMA, EDGE_CASE_KEYS, RATINGS_SCHEMA, VECTORS_SCHEMA

NEIGHBORS_SCHEMA = "query_user string, username string, similarity double"


@pytest.fixture(scope="module")
def tiny(tiny_ratings, tiny_catalog):
    return Interests.build(tiny_ratings, tiny_catalog)


def root_overlap(a, b):
    shared = a.keys() & b.keys()
    sqrt_sum_product = sum(math.sqrt(a[c]) for c in shared) * sum(
        map(math.sqrt, b.values())
    )
    return sum(a[c] * b[c] for c in shared) / math.sqrt(sqrt_sum_product)


def cosine(a, b):
    dot_product = sum(a[c] * b[c] for c in a.keys() & b.keys())
    return dot_product / math.hypot(*a.values()) / math.hypot(*b.values())


def make_random_vectors(size):
    """Generate skewed interest vectors.

    A third of the users share one vector, a few have large weights, and some like rare categories.
    """
    rng = random.Random(size)
    categories = [*EDGE_CASE_KEYS, *"bcdefghijklmn"]
    vectors = {}
    for user_index in range(size):
        liked = rng.choices(
            categories, [1 / (i + 1) for i in range(24)], k=rng.randint(1, 6)
        )
        random_vector = {
            category: math.ceil(rng.paretovariate(1.5) - 0.8) for category in liked
        }
        vectors[f"u{user_index}"] = random_vector if user_index % 3 else {"": 1}
    duplicate_vectors = dict.fromkeys(["\U0001f600", "\uff5e"], {"rare": 2})
    return vectors | duplicate_vectors | {"": {"rare": 1}, "x": {"x": 1}}


def entries(vectors):
    return [
        (user, *entry) for user, vector in vectors.items() for entry in vector.items()
    ]


def similarities(vectors, query, measure, include_self):
    return {
        user: measure(vectors[query], vector)
        for user, vector in vectors.items()
        if vectors[query].keys() & vector.keys() and (include_self or user != query)
    }


def test_interest_vectors_count_categories_of_liked_ratings(tiny):
    expected = {
        "1": {"Electronics": 2, "Media": 1},
        "2": {"Electronics": 3, "Office": 1},
        "3": {"Electronics": 1, "Health": 1, "Media": 1},
        "4": {"Pets": 1},
    }
    assert_rows_equal(tiny.vectors, entries(expected))


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20], ids=["salted", "broadcast"])
def test_similarities_match_hand_computed_values(tiny, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", broadcast_bytes)
    expected = [
        ("1", "1", 2, 2.071068, 1.0),
        ("1", "2", 1, 3.052456, 0.848528),
        ("1", "3", 2, 1.114738, 0.774597),
        ("2", "1", 1, 2.934155, 0.848528),
        ("2", "2", 2, 3.660254, 1.0),
        ("2", "3", 1, 1.316074, 0.547723),
        ("3", "1", 2, 1.365270, 0.774597),
        ("3", "2", 1, 1.815001, 0.547723),
        ("3", "3", 3, 1.0, 1.0),
        ("4", "4", 1, 1.0, 1.0),
    ]
    assert_rows_equal(
        user_similarity(query_vectors(tiny.vectors), tiny.vectors), expected, 1e-6
    )


def test_recommendations_match_hand_computed_values(table, tiny):
    queries = query_vectors(
        tiny.vectors, table([("1",), ("nobody",)], "username string")
    )
    neighbors = nearest_users(queries, tiny.vectors, NeighborSettings(k=3))
    columns = ["rank", "product_name", "score"]
    actual = recommend_from_neighbors(neighbors, tiny.liked, tiny.catalog).select(
        columns
    )
    tied = [(1, "Battery", 5), (2, "Stand", 5)]
    assert_rows_equal(
        actual, [*tied, (3, "Reader", 4.349908), (4, "Tablet", 4.253311)], 1e-6
    )
    unseen = recommend_from_neighbors(
        neighbors, tiny.liked, tiny.catalog, seen=tiny.ratings
    )
    assert_rows_equal(unseen.select(columns), [(1, "Stand", 5)])


def test_rejects_unknown_similarity_measure():
    with pytest.raises(ValueError, match="jaccard"):
        NeighborSettings(measure="jaccard")


@pytest.mark.usefixtures("small_tiles")
@pytest.mark.parametrize(
    ("measure", "include_self"),
    [(root_overlap, True), (root_overlap, False), (cosine, False)],
)
def test_neighbor_index_matches_brute_force_search(table, measure, include_self):
    vectors = make_random_vectors(600)
    settings = NeighborSettings(4, measure.__name__, include_self)
    expected = [
        (query, *row)
        for query in vectors
        for row in rank_top_n(
            similarities(vectors, query, measure, include_self), 4, digits=9
        )
    ]
    assert_rows_equal(
        NeighborIndex(table(entries(vectors), VECTORS_SCHEMA), settings).nearest(),
        expected,
    )


def test_approximate_neighbors_have_exact_cosines_and_are_near_optimal(table):
    vectors = make_random_vectors(9000)
    neighbors = defaultdict(list)
    for query, *row in approximate_cosine_neighbors(
        table(entries(vectors), VECTORS_SCHEMA)
    ).collect():
        neighbors[query].append(row)
    n_hits = n_expected = 0
    for query in list(vectors)[::-61]:
        exact = similarities(vectors, query, cosine, include_self=False)
        assert_rows_equal(
            neighbors[query],
            rank_top_n({user: exact[user] for _, user, _ in neighbors[query]}, 10, 9),
        )
        exact_top_k = rank_top_n(exact, 10)
        n_expected += len(exact_top_k)
        n_hits += sum(
            score >= exact_top_k[-1][2] - 0.01 for _, _, score in neighbors[query]
        )
    assert n_hits >= 0.95 * n_expected


@pytest.mark.parametrize("exclude_seen", [False, True])
def test_shortlist_scoring_matches_full_scoring(table, monkeypatch, exclude_seen):
    monkeypatch.setattr(neighbor_products, "FEW_BALLOTS", 0)
    monkeypatch.setattr(neighbor_products, "SHORTLIST_FACTORS", (2, 5))
    rng = random.Random(8)
    products = [*EDGE_CASE_KEYS, *(f"P{i}" for i in range(150))]
    liked = [
        (f"v{neighbor}", rng.choice(products), rng.choice([0, 4, 4.5, 5, 5, 5]))
        for neighbor, n_ratings in enumerate([600, 120, 90, 60, 40, 40, 3, 2, 1, 0])
        for _ in range(n_ratings)
    ]
    weights = {
        f"q{query}": {
            f"v{neighbor}": rng.uniform(0.1, 9) for neighbor in rng.sample(range(10), 3)
        }
        for query in range(200)
    } | {"sparse": {"v7": 1.0, "v8": 2.0}, "none": {"v9": 1.0}}
    seen = {
        (q, p) for q in weights for p in rng.sample(products, rng.choice([0, 30, 159]))
    }
    expected = []
    for query, weight in weights.items():
        votes_by_product = defaultdict(list)
        for neighbor, product, rating in liked:
            is_excluded = product == "P1" or (exclude_seen and (query, product) in seen)
            if neighbor in weight and not is_excluded:
                votes_by_product[product].append((neighbor, rating))
        scores = {
            product: sum(weight[u] * r for u, r in votes)
            / sum(weight[u] for u, _ in votes)
            for product, votes in votes_by_product.items()
        }
        for rank, product, score in rank_top_n(scores, 3, digits=6):
            expected.append(
                (
                    query,
                    rank,
                    product,
                    "Widget",
                    score,
                    len(dict(votes_by_product[product])),
                )
            )

    actual = recommend_from_neighbors(
        table(
            entries(weights), "query_user string, username string, similarity double"
        ),
        table(liked, RATINGS_SCHEMA),
        table(
            [(product, "Widget", []) for product in products if product != "P1"],
            CATALOG_SCHEMA,
        ),
        n=3,
        seen=(
            table([*seen, *seen], "username string, asins string")
            if exclude_seen
            else None
        ),
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("ballots_per_salt", [150, 1000])
def test_skewed_neighbor_is_salted_across_tasks(
    table, monkeypatch, configure, ballots_per_salt
):
    liked = [("hot", f"P{n:03}", 3 + n / 200) for n in range(400)]
    liked += [(f"v{n}", f"P{n:03}", 5) for n in range(200)]
    weights = {f"q{n}": {"hot": 1.0, f"v{n}": 999.0} for n in range(200)}
    neighbors = table(
        entries(weights), "query_user string, username string, similarity double"
    )
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(neighbor_products, "SHORTLIST_FACTORS", ())
    monkeypatch.setattr(neighbor_products, "BALLOTS_PER_SALT", ballots_per_salt)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    joined = neighbor_products.join_neighbor_votes(
        neighbors, table(liked, RATINGS_SCHEMA), vote_bytes=1
    )
    rows_per_task = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(rows_per_task) == 200 * 401 and max(rows_per_task) < sum(rows_per_task) / 4
    )

    catalog = table(
        [(product, "Widget", []) for _, product, _ in liked[:400]], CATALOG_SCHEMA
    )
    actual = recommend_from_neighbors(
        neighbors, table(liked, RATINGS_SCHEMA), catalog, n=2
    )
    expected = [
        (f"q{n}", 1, f"P{n:03}", (4998 + n / 200) / 1000, 2) for n in range(200)
    ]
    expected += [(f"q{n}", 2, "P399", 4.995, 1) for n in range(200)]
    assert_rows_equal(actual.drop("product_name"), expected)


def test_shortlists_avoid_full_rating_and_candidate_shuffles(
    spark, table, monkeypatch, configure
):
    monkeypatch.setattr(neighbor_products, "FEW_BALLOTS", 0)
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    products = [f"P{n:03}" for n in range(100)]
    users = [f"q{n}" for n in range(200)]
    rating_rows = [(neighbor, product, 5) for neighbor in "ab" for product in products]
    rating_rows += [(user, product, 4) for user in users for product in products[50:]]
    ratings = table(rating_rows, RATINGS_SCHEMA)
    neighbors = table(
        [(user, neighbor, 1) for user in users for neighbor in "ab"], NEIGHBORS_SCHEMA
    )
    catalog = table([(product, "Widget", []) for product in products], CATALOG_SCHEMA)

    shuffles = collect_shuffle_stats(
        spark,
        lambda: recommend_from_neighbors(neighbors, ratings, catalog, seen=ratings),
    )
    assert max(n_rows for _, n_rows in shuffles) == neighbors.count()
    assert not any(
        n_rows for columns, n_rows in shuffles if {"query_user", "seats"} <= columns
    )


@pytest.mark.parametrize("common_picks", [1, 100])
def test_shortlists_preserve_null_and_duplicate_keys(table, monkeypatch, common_picks):
    monkeypatch.setattr(neighbor_products, "FEW_BALLOTS", 0)
    monkeypatch.setattr(neighbor_products, "SHORTLIST_FACTORS", (2,))
    monkeypatch.setattr(neighbor_products, "COMMON_PICKS", common_picks)
    liked = [("b", f"P{n}", 5) for n in range(9)]
    liked += [("b", None, 5), (None, "P8", 9), ("c", "P0", 8), ("c", "P0", 8)]
    neighbors = [
        ("twice", "b", 1),
        ("twice", "b", 1),
        ("twice", "c", 1),
        (None, "b", 1),
    ]
    neighbors += [
        ("gaps", None, 7),
        ("gaps", "a", 9),
        ("gaps", "b", 4),
        ("gaps", "c", 1),
    ]
    neighbors += [("sated", "b", 1), ("unserved", "a", 1), ("unweighted", "b", None)]
    seen = [("sated", f"P{n // 2}") for n in range(10)] + [(None, "P0"), ("gaps", None)]
    catalog = [(f"P{n}", "Widget", []) for n in range(9)] + [
        ("P1", None, []),
        (None, "Odd", []),
    ]

    actual = recommend_from_neighbors(
        table(neighbors, NEIGHBORS_SCHEMA),
        table(liked, RATINGS_SCHEMA),
        table(catalog, CATALOG_SCHEMA),
        n=2,
        seen=table(seen, "username string, asins string"),
    )
    expected = [("sated", 1, "P5", "Widget", 5, 1), ("sated", 2, "P6", "Widget", 5, 1)]
    for user, score, n_neighbors in [("twice", 6.5, 3), ("gaps", 6, 2), (None, 5, 1)]:
        expected.append((user, 1, "P0", "Widget", score, n_neighbors))
        expected += [
            (user, 2, "P1", name, 5, max(1, n_neighbors - 1))
            for name in ("Widget", None)
        ]
    assert_rows_equal(actual, expected)


def test_null_query_user_unresolved_by_shortlists_falls_back_to_full_scoring(
    table, monkeypatch
):
    monkeypatch.setattr(neighbor_products, "FEW_BALLOTS", 0)
    monkeypatch.setattr(neighbor_products, "SHORTLIST_FACTORS", (1,))
    liked = table([("a", "P", 5), ("b", "P", 1), ("a", "Q", 4)], RATINGS_SCHEMA)
    catalog = table([("P", "Widget", []), ("Q", "Widget", [])], CATALOG_SCHEMA)
    neighbors = table([(None, "a", 1), (None, "b", 1)], NEIGHBORS_SCHEMA)
    actual = recommend_from_neighbors(neighbors, liked, catalog, n=1)
    assert_rows_equal(actual, [(None, 1, "Q", "Widget", 4, 1)])
    assert_rows_equal(
        recommend_from_neighbors(neighbors.limit(0), liked, catalog, seen=liked), []
    )
