"""Tests that co-liked product counts match a brute-force count, regardless of partitioning."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import co_likes
from tests.comparing import assert_rows_equal, rank_top_n
from tests.shops import EDGE_CASE_KEYS, RATINGS_SCHEMA


@pytest.mark.parametrize(
    "limits",
    [
        pytest.param({"SHORT_LIST": 20}, id="hubs"),
        pytest.param(
            {"SHORT_LIST": 10, "MAX_HUBS": 2, "PAIRS_PER_TILE": 15}, id="all at once"
        ),
        pytest.param({"SHORT_LIST": 1000, "PAIRS_PER_TILE": 150}, id="tiles only"),
    ],
)
def test_counts_are_exact(table, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(co_likes, name, value)
    rng = random.Random(3)
    products = [*EDGE_CASE_KEYS, *(f"P{i}" for i in range(140))]
    likes_by_user = {
        f"heavy{size}": rng.sample(products, size) for size in (145, 120, 60, 40, 25)
    }
    likes_by_user |= {
        f"u{i}": ["P0", *rng.sample(products[:70], rng.randrange(5))]
        for i in range(120)
    }
    likes_by_user |= {"loner": ["solo"], "hub alone": [f"Q{i}" for i in range(130)]}
    assert_exact_co_likes(table, likes_by_user)


@pytest.mark.parametrize("max_hubs, share_sent", [(1024, 0.04), (1, 0.15)])
def test_heavy_user_likes_are_not_shuffled_as_pairs(
    table, monkeypatch, max_hubs, share_sent
):
    monkeypatch.setattr(co_likes, "MAX_HUBS", max_hubs)
    monkeypatch.setattr(co_likes, "PAIRS_PER_TILE", 20_000)
    rng = random.Random(4)
    products = [f"P{i}" for i in range(600)]
    likes_by_user = {f"heavy{i}": rng.sample(products, 150 + i) for i in range(100)}
    likes_by_user |= {f"u{i}": rng.sample(products, 4) for i in range(300)}
    shuffle_sizes = []
    original_tile_inputs = co_likes.tile_inputs

    def spy_tile_inputs(*args):
        parts_df, members_df = original_tile_inputs(*args)
        shuffle_sizes.append(
            parts_df.agg(F.sum(F.size("owned") + F.size("partners"))).first()[0]
        )
        shuffle_sizes.append(members_df.agg(F.sum(F.size("hubs") + 1)).first()[0] or 0)
        return parts_df, members_df

    monkeypatch.setattr(co_likes, "tile_inputs", spy_tile_inputs)
    assert_exact_co_likes(table, likes_by_user)
    assert sum(shuffle_sizes) < share_sent * sum(
        len(liked) ** 2 for liked in likes_by_user.values()
    )


def assert_exact_co_likes(table, likes_by_user):
    counts = defaultdict(Counter)
    for liked in map(set, likes_by_user.values()):
        for product in liked:
            counts[product].update(liked - {product})

    rows = [
        (user, product, 5) for user, liked in likes_by_user.items() for product in liked
    ]
    result_df = co_likes.co_liked_products(table(rows + rows[::3], RATINGS_SCHEMA), n=4)
    assert_rows_equal(
        result_df, [(key, *row) for key in counts for row in rank_top_n(counts[key], 4)]
    )
