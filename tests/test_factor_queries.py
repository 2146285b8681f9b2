"""Compare the ALS queries with plain Python references built on the ``als_fit`` factors.

Each query trains its own model, so these tests also verify that training is deterministic.
"""

from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pytest

from shelfwise.operators.onboarding import seed_ratings
from shelfwise.operators.ratings import normalize_ratings, split_ratings
from shelfwise.queries.shop import Shop
from tests.comparing import assert_rows_equal, solve_ridge, rank_top_n
from tests.running import QUERIES, run_queries

TOLERANCE = 1e-5


@pytest.fixture(scope="module")
def result(spark, odd_shop):
    results = run_queries(
        spark, odd_shop, [name for name in QUERIES if name.startswith("als_")]
    )
    return lambda name: results[name].result().to_pylist()


@pytest.fixture(scope="module")
def known(spark, odd_shop, result):
    shop = Shop(spark, odd_shop)
    factors = defaultdict(dict)
    for row in result("als_fit"):
        factors[row["side"]][row["key_text"]] = np.array(row["features"])
    split = split_ratings(normalize_ratings(shop.ratings)).toPandas()
    return SimpleNamespace(
        shop=shop,
        users=factors["user"],
        products=factors["product"],
        catalog={asins: details for asins, *details in shop.catalog.collect()},
        train=split[split["split"] == "train"],
        test=split[split["split"] == "test"],
        rated=set(zip(split.username, split.asins, strict=True)),
    )


def rank_top_ten(vector, candidates):
    return rank_top_n(
        {key: float(vector @ other) for key, other in candidates.items()}, 10
    )


def get_candidate_products(known, user, rated_pairs):
    in_catalog = known.products.keys() & known.catalog.keys()
    return {
        key: known.products[key] for key in in_catalog if (user, key) not in rated_pairs
    }


def compute_residuals(known, ratings):
    scorable = ratings[
        ratings.username.isin(known.users) & ratings.asins.isin(known.products)
    ]
    pairs = zip(scorable.username, scorable.asins, strict=True)
    predictions = [
        known.users[user] @ known.products[product] for user, product in pairs
    ]
    return predictions - scorable.normalized


def rms(values):
    return float(np.sqrt(np.mean(np.square(values))))


def test_train_rmse_beats_product_mean_baseline(known):
    baseline = known.train.normalized - known.train.groupby(
        "asins"
    ).normalized.transform("mean")
    assert known.users.keys() == set(known.train.username)
    assert rms(compute_residuals(known, known.train)) < rms(baseline)


def test_predict_scores_user_product_pairs_in_feed(known, result):
    means = dict(zip(known.train.username, known.train.mean_rating, strict=True))
    expected = []
    for user, product in set(
        known.shop.feed.select("reviews_username", "asins").collect()
    ):
        if user in known.users and product in known.products:
            score = known.users[user] @ known.products[product]
            expected.append((user, product, means[user], score, score * means[user]))
    assert_rows_equal(result("als_predict"), expected, TOLERANCE)


def test_waiting_users_get_catalog_products_with_details(known, result):
    waiting = {
        row.username for row in known.shop.waiting_users.collect()
    } & known.users.keys()
    expected = [
        (user, rank, product, score, *known.catalog[product])
        for user in waiting
        for rank, product, score in rank_top_ten(
            known.users[user], get_candidate_products(known, user, ())
        )
    ]
    assert_rows_equal(result("als_recommend"), expected, TOLERANCE)


def test_recommend_all_unseen_excludes_rated_products(known, result):
    expected = [
        (user, *row)
        for user, vector in known.users.items()
        for row in rank_top_ten(
            vector, get_candidate_products(known, user, known.rated)
        )
    ]
    assert_rows_equal(result("als_recommend_all_unseen"), expected, TOLERANCE)


def test_product_audience_excludes_existing_raters(known, result):
    expected = []
    for product, vector in known.products.items():
        non_raters = {
            u: known.users[u] for u in known.users if (u, product) not in known.rated
        }
        expected += [(product, *row) for row in rank_top_ten(vector, non_raters)]
    assert_rows_equal(result("als_product_audience"), expected, TOLERANCE)


def test_similar_products_by_cosine(known, result):
    unit = {
        key: vector / (np.linalg.norm(vector) or 1)
        for key, vector in known.products.items()
    }
    expected = [
        (product, *row)
        for product in unit
        for row in rank_top_ten(
            unit[product], {key: unit[key] for key in unit if key != product}
        )
    ]
    assert_rows_equal(result("als_similar_products"), expected, TOLERANCE)


def test_new_user_fold_in_uses_only_seed_ratings(known, result):
    expected = []
    for user, seeds in seed_ratings(known.shop.answers).toPandas().groupby("username"):
        used = seeds[seeds.asins.isin(known.products)]
        product_factors = [known.products[key] for key in used.asins]
        vector = solve_ridge(product_factors, used.rating / seeds.rating.mean(), 0.01)
        unrated = {
            key: known.products[key] for key in known.products.keys() - set(seeds.asins)
        }
        expected += [
            (user, *row, len(used), vector.tolist())
            for row in rank_top_ten(vector, unrated)
        ]
    assert_rows_equal(result("als_new_user_fold_in"), expected, TOLERANCE)


def test_ranking_quality_counts_held_out_likes(known, result):
    means = known.train.groupby("username").rating.mean()
    train_pairs = set(zip(known.train.username, known.train.asins, strict=True))
    liked = known.test[known.test.rating >= known.test.username.map(means)]
    expected = []
    for user, relevant in liked.groupby("username").asins.agg(set).items():
        recommended = [
            key
            for _, key, _ in rank_top_ten(
                known.users[user], get_candidate_products(known, user, train_pairs)
            )
        ]
        hits = len(relevant.intersection(recommended))
        expected.append((user, len(relevant), recommended, hits, hits / len(relevant)))
    assert_rows_equal(result("als_ranking_quality"), expected)


def test_parameter_search_reports_error_metrics_and_flags_best_trial(known, result):
    trials = {
        (t["model_rank"], t["regularization"]): t
        for t in result("als_parameter_search")
    }
    assert trials.keys() == {
        (rank, reg) for rank in (4, 8) for reg in (0.01, 0.03, 0.1)
    }
    test_residuals = compute_residuals(known, known.test)
    expected = {
        "n_train": len(known.train),
        "n_scored": len(test_residuals),
        "constant_rmse": rms(known.test.normalized[test_residuals.index] - 1),
        "train_rmse": rms(compute_residuals(known, known.train)),
        "test_rmse": rms(test_residuals),
        "test_mae": test_residuals.abs().mean(),
    }
    assert {name: trials[4, 0.01][name] for name in expected} == pytest.approx(
        expected, TOLERANCE
    )
    assert all(
        trials[r, 0.01]["train_rmse"] < trials[r, 0.1]["train_rmse"] for r in (4, 8)
    )
    best = min(trials.values(), key=lambda trial: trial["test_rmse"])
    assert [trial for trial in trials.values() if trial["is_best"]] == [best]
