"""Tests for queries on a synthetic shop dataset small enough to verify by hand.

Mean ratings are 4 for ann, 3 for bob and 4 for cy, so ann likes Aa twice, bob likes Aa twice and
BB once, and cy likes BB twice and C once. Categories are Aa: [x, y], BB: [x, x] and C: ["", z].
"""

import math
from collections import defaultdict
from hashlib import md5
from statistics import fmean

import numpy as np
import pytest

from shelfwise.operators.interests import interest_list_pages, interest_lists
from shelfwise.plans.audience import build_interest_profiles
from shelfwise.plans.audits import audit_key_hashes
from shelfwise.queries.factors import holdout_baseline_report
from shelfwise.queries.shop import Shop
from shelfwise.sources.store import Store
from tests.comparing import assert_rows_equal
from tests.shops import (
    CATALOG_SCHEMA,
    RATINGS_SCHEMA,
    csv_text,
    message,
    timestamp_at_minute,
    review,
    write_shop_dataset,
)

MINUTES_PER_DAY = 24 * 60
REVIEWS = [
    review("ann", "Aa", "5", "Lamp", "x,y"),
    review("ann", "Aa", "5.0", "Lamp", "x,y,"),
    review("ann", "C", "2", "Mug", ",z"),
    review("bob", "Aa", "3", "Light", "x"),
    review("bob", "Aa", "4", "Lamp", "x,y"),
    review("bob", "BB", "4", "Desk", "x,x"),
    review("bob", "D", "1", None, "w"),
    review("cy", "BB", "4", "Desk", "x,x"),
    review("cy", "BB", " 4", "Desk", "x,x"),
    review("cy", "C", "4", "Mug", ",z"),
    review(None, "E", "five", "Pen", ",", id="L1"),
]
FEED = [
    message(1, 0, "dee", "C", "3", reviews_date="2024-12-30T10:00:00Z"),
    message(1, 0, "dee", "C", "3", reviews_date="2024-12-30T10:00:00Z"),
    message(2, 3 * MINUTES_PER_DAY, "eve", "C", "4", reviews_date="2024-12-30"),
    message(3, MINUTES_PER_DAY, "dee", "Aa", "5", reviews_date="2024-02-30"),
    message(4, MINUTES_PER_DAY, "eve", "new", "4"),
    message(5, MINUTES_PER_DAY, None, "C", "x"),
    message(6, MINUTES_PER_DAY, "eve", "C", "x"),
]
ANSWERS = [
    *((n, "fay", f"P{n}", 2, "4", timestamp_at_minute(n)) for n in range(5)),
    *[(5, "fay", "P0", 1, "six", timestamp_at_minute(0))] * 2,
    (6, "fay", "P1", 1, "+1", timestamp_at_minute(9)),
    (7, "gus", "P0", 1, None, timestamp_at_minute(0)),
]
LAMP = ["x", "y"]
DESK = ["x", "x"]
MUG = ["", "z"]
# ann's vector is {x: 2, y: 2}, bob's {x: 4, y: 2} and cy's {x: 4, "": 1, z: 1}.
TO_ANN = 8**0.5
TO_BOB = 12 / math.sqrt(8**0.5 * (2 + 2**0.5))
TO_CY = 8 / math.sqrt(2**0.5 * 4)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    data_dir = write_shop_dataset(
        tmp_path_factory.mktemp("small"),
        reviews=REVIEWS,
        review_files=[
            (n, timestamp_at_minute(n), csv_text(REVIEWS[n::2])) for n in range(2)
        ],
        review_feed=FEED,
        answers=ANSWERS,
        target_users=[(name, None) for name in ("ann", "ann", "nobody", None)],
    )
    return Shop(spark, data_dir)


def test_colliding_keys_are_written(spark, shop, tmp_path):
    audit_key_hashes(spark, shop.location("reviews"), str(tmp_path))
    collisions_df = Store(spark, str(tmp_path)).read("collisions")
    assert_rows_equal(
        collisions_df, [("product", "Aa", 2112, 2), ("product", "BB", 2112, 2)]
    )


def test_liked_ratings_are_written(spark, shop, tmp_path):
    build_interest_profiles(spark, shop.location("review_files"), str(tmp_path))
    expected = [("ann", "Aa", 5, 4), ("cy", "BB", 4, 4)] * 2 + [("cy", "C", 4, 4)]
    expected += [("bob", "Aa", 3, 3), ("bob", "Aa", 4, 3), ("bob", "BB", 4, 3)]
    assert_rows_equal(Store(spark, str(tmp_path)).read("liked_ratings"), expected)


def test_baseline_rmse_matches_python_reference(spark, sample_shop):
    ratings = Shop(spark, sample_shop).ratings.collect()
    ratings_by_user = defaultdict(list)
    ratings_by_product = defaultdict(list)
    train_users = set()
    held_out = []
    for user, _, rating in ratings:
        ratings_by_user[user].append(rating)
    user_means = {user: fmean(values) for user, values in ratings_by_user.items()}
    for user, product, rating in (row for row in ratings if user_means[row.username]):
        if md5(f"42:{user}:{product}".encode()).hexdigest() < "cccd":
            train_users.add(user)
            ratings_by_product[product].append(rating / user_means[user])
        else:
            held_out.append((user, product, rating / user_means[user]))
    errors = defaultdict(list)
    for user, product, actual in held_out:
        segments = [["both_new", "new_user"], ["new_product", "known"]]
        prediction = fmean(ratings_by_product.get(product, [1]))
        errors[segments[user in train_users][product in ratings_by_product]].append(
            (actual - 1, actual - prediction)
        )
    expected = [
        (segment, len(rows), *np.sqrt(np.mean(np.square(rows), axis=0)))
        for segment, rows in errors.items()
    ]
    assert_rows_equal(holdout_baseline_report(spark, sample_shop), expected)


def test_hot_user_interest_lists_are_complete_in_one_row_and_in_bounded_pages(table):
    catalog_df = table(
        [(f"P{n}", "Widget", [f"c{n % 200}"]) for n in range(600)], CATALOG_SCHEMA
    )
    liked_df = table(
        [("ann", "P0", 5), *(("hot", f"P{n}", 5) for n in range(600))], RATINGS_SCHEMA
    )
    expected_lists = sorted([f"c{n % 200}"] for n in range(600))
    assert_rows_equal(
        interest_lists(liked_df, catalog_df),
        [("ann", [["c0"]]), ("hot", expected_lists)],
    )
    pages = interest_list_pages(liked_df, catalog_df, page_size=20).collect()
    assert max(len(page.category_lists) for page in pages) < 40
    entries = [
        (page.username, *entry) for page in pages for entry in page.category_lists
    ]
    assert_rows_equal(
        entries,
        [
            ("ann", ["c0"], 1),
            *(("hot", categories, 3) for categories in expected_lists[::3]),
        ],
    )
