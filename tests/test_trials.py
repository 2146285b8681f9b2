"""Tests backtesting, model refresh and training data comparison against plain Python references."""

import math
from collections import defaultdict
from hashlib import md5
from statistics import fmean

import pytest

from shelfwise.operators.factorization import AlsSettings, FactorModel
from shelfwise.operators.ratings import extract_ratings
from shelfwise.plans import trials
from shelfwise.plans.models import load_model, train_model
from shelfwise.queries.ratings import ratings_upsert
from shelfwise.queries.shop import Shop
from shelfwise.sources.store import Store
from tests.comparing import assert_rows_equal, features_by_key

FAST_ALS_SETTINGS = AlsSettings(iterations=2)


@pytest.fixture
def shop(spark, odd_shop):
    return Shop(spark, odd_shop)


def compute_user_means(ratings):
    ratings_by_user = defaultdict(list)
    for user, _, rating in ratings:
        ratings_by_user[user].append(rating)
    return {user: fmean(user_ratings) for user, user_ratings in ratings_by_user.items()}


def reference_split(ratings, seed=42, below="cccd", distinct=False):
    means = compute_user_means(ratings)
    splits = ([], [])
    for user, product, rating in set(ratings) if distinct else ratings:
        if means[user]:
            is_holdout = md5(f"{seed}:{user}:{product}".encode()).hexdigest() >= below
            splits[is_holdout].append((user, product, rating / means[user]))
    return splits


def vectors(model):
    return features_by_key(model.users), features_by_key(model.products)


def filter_scorable(rows, users, products):
    return [row for row in rows if row[0] in users and row[1] in products]


def compute_rmse(rows, users=None, products=None):
    residuals = [
        (users[u] @ products[p] if users else 1) - value for u, p, value in rows
    ]
    return math.hypot(*residuals) / math.sqrt(len(residuals))


def test_backtest_metrics_match_persisted_recommendations(spark, shop, tmp_path):
    paths = shop.location("reviews"), shop.location("review_feed"), str(tmp_path)
    report_df = trials.backtest_recommenders(spark, *paths, FAST_ALS_SETTINGS)
    ratings = shop.ratings.collect()
    means = compute_user_means(ratings)
    rated = {row[:2] for row in ratings}
    relevant = defaultdict(set)
    for user, product, rating in extract_ratings(shop.feed).collect():
        if rating >= means.get(user, math.inf) and (user, product) not in rated:
            relevant[user].add(product)
    recommendations = Store(spark, str(tmp_path)).read("judged_lists").collect()
    assert all(
        row.username in relevant and (row.username, row.asins) not in rated
        for row in recommendations
    )

    def compute_metrics(name):
        entries = [row for row in recommendations if row.recommender == name]
        relevant_entries = [
            entry for entry in entries if entry.asins in relevant[entry.username]
        ]
        hits = [
            (entry.rank, len(relevant[entry.username])) for entry in relevant_entries
        ]
        gains = [1 / math.log2(rank + 1) for rank in range(1, 11)]
        recall = sum(1 / n_relevant for _, n_relevant in hits) / len(relevant)
        ndcg = sum(
            gains[rank - 1] / sum(gains[:n_relevant]) for rank, n_relevant in hits
        ) / len(relevant)
        served_users = {e.username for e in entries}
        products = {e.asins for e in entries}
        assert served_users
        return (
            name,
            len(relevant),
            len(served_users),
            len(products),
            len(hits),
            recall,
            ndcg,
        )

    assert_rows_equal(
        report_df, map(compute_metrics, ["model", "neighbors", "hybrid", "popular"])
    )


def test_refresh_promotes_candidate_only_if_no_worse(
    spark, shop, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    poor_settings, good_settings = (
        AlsSettings(iterations=1, regularization=value) for value in (50.0, 0.05)
    )
    current_factors = vectors(
        train_model(spark, shop.location("reviews"), store.location, poor_settings)
    )

    def refresh(settings):
        input_paths = shop.location("reviews"), shop.location("review_feed")
        return trials.refresh_model(spark, *input_paths, store.location, settings)

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(trials, "model_size", raise_connection_error)
        refresh(good_settings)
    assert load_model(spark, store.location).settings == poor_settings

    report_df = refresh(good_settings)
    assert (
        FactorModel.read(store.snapshot(), trials.STANDBY_PREFIX).settings
        == poor_settings
    )
    candidate_factors = vectors(load_model(spark, store.location))
    merged = (
        ratings_upsert(spark, shop.data_dir)
        .select("username", "asins", "rating")
        .collect()
    )
    (current_train, _), (candidate_train, holdout) = reference_split(
        shop.ratings.collect()
    ), reference_split(merged)
    test = filter_scorable(
        filter_scorable(holdout, *current_factors), *candidate_factors
    )
    expected = [
        (
            name,
            len(rows),
            *map(len, model),
            len(test),
            compute_rmse(test),
            compute_rmse(test, *model),
            is_active,
        )
        for name, rows, model, is_active in [
            ("stored", current_train, current_factors, False),
            ("fresh", candidate_train, candidate_factors, True),
        ]
    ]
    assert_rows_equal(report_df, expected)

    assert_rows_equal(
        refresh(poor_settings).select("model", "in_service"),
        [("stored", True), ("fresh", False)],
    )
    assert load_model(spark, store.location).settings == good_settings


def test_each_training_variant_changes_one_parameter(spark, shop, tmp_path):
    report_df = trials.compare_training_data(
        spark, shop.location("reviews"), str(tmp_path), FAST_ALS_SETTINGS
    )
    ratings = shop.ratings.collect()
    snapshot = Store(spark, str(tmp_path)).snapshot()
    splits = {
        "default": reference_split(ratings),
        "listing_key": reference_split(
            extract_ratings(shop.reviews, user_column="id").collect()
        ),
        "distinct": reference_split(ratings, distinct=True),
        "share_50": reference_split(ratings, below="8000"),
        "seed_7": reference_split(ratings, seed=7),
    }
    expected = []
    for name, (train, holdout) in splits.items():
        model = vectors(FactorModel.read(snapshot, f"{name}_"))
        test = filter_scorable(holdout, *model)
        key_counts = [len({row[n] for row in train}) for n in (0, 1)]
        rmse_values = (
            compute_rmse(test),
            compute_rmse(train, *model),
            compute_rmse(test, *model),
        )
        expected.append(
            (name, *key_counts, len(train), len(holdout), len(test), *rmse_values)
        )
    assert_rows_equal(report_df, expected)
    assert snapshot.properties["seed_7_training"]["split_seed"] == 7


def test_training_variants_read_ratings_once_per_user_column(
    spark, shop, tmp_path, monkeypatch
):
    user_columns = []
    original_export = trials.ReviewExport

    def spy_export(spark, reviews, user_column):
        user_columns.append(user_column)
        return original_export(spark, reviews, user_column)

    monkeypatch.setattr(trials, "ReviewExport", spy_export)
    report_df = trials.compare_training_data(
        spark, shop.location("reviews"), str(tmp_path), FAST_ALS_SETTINGS
    )
    assert report_df.count() == 5 and sorted(user_columns) == ["id", "reviews_username"]


def test_initial_refresh_scores_each_model_once(spark, shop, tmp_path, monkeypatch):
    scored_models = []
    original_predict = FactorModel.predict

    def spy_predict(model, pairs):
        scored_models.append(model)
        return original_predict(model, pairs)

    def refresh(output_name):
        input_paths = shop.location("reviews"), shop.location("review_feed")
        return trials.refresh_model(
            spark, *input_paths, str(tmp_path / output_name), FAST_ALS_SETTINGS
        )

    train_model(
        spark, shop.location("reviews"), str(tmp_path / "trained"), FAST_ALS_SETTINGS
    )
    expected = [tuple(row) for row in refresh("trained").collect()]
    monkeypatch.setattr(FactorModel, "predict", spy_predict)
    assert_rows_equal(refresh("empty"), expected)
    assert len(scored_models) == 2
