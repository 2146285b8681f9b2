"""Tests for popularity rankings, questionnaire sampling and approximate popularity metrics."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from shelfwise.operators import onboarding, popularity, sketches
from shelfwise.queries import popularity as queries
from shelfwise.queries.shop import Shop
from tests.comparing import assert_rows_equal, rank_top_n
from tests.shops import CATALOG_SCHEMA, RATINGS_SCHEMA

POOL_SCHEMA = "asins string, rank int, product_name string"


def test_product_missing_from_catalog_leaves_rank_gap(tiny_ratings, tiny_catalog):
    pool = popularity.most_rated_with_names(
        tiny_ratings, tiny_catalog.where("asins <> '30'"), n=3
    )
    assert_rows_equal(pool, [("10", 1, "Tablet", 3), ("20", 3, "Reader", 2)])


@pytest.mark.parametrize("best_sellers", [1, 8, 5000])
def test_popular_unseen_backfills_when_best_sellers_are_already_rated(
    table, best_sellers
):
    products = [f"P{i:04d}" for i in range(1300)]
    rated = {
        "all": products,
        "most": products[:-2],
        "many": products[:1100],
        "few": products[1:9:2],
    }
    rows = [
        (user, product, 3) for user, history in rated.items() for product in history
    ]
    counts = Counter(product for _, product, _ in rows)
    expected = [
        (user, rank, product, "Widget", count)
        for user in [*rated, "stranger"]
        for rank, product, count in rank_top_n(
            {
                product: counts[product]
                for product in set(products) - set(rated.get(user, ()))
            },
            3,
        )
    ]
    actual = popularity.popular_unseen(
        table(
            [(user,) for user in [*rated, "few", "stranger", None]], "username string"
        ),
        table(rows, RATINGS_SCHEMA),
        table(
            [(product, "Widget", []) for product in [*products, "unrated"]],
            CATALOG_SCHEMA,
        ),
        n=3,
        best_sellers=best_sellers,
    )
    assert_rows_equal(actual, expected)


def test_questionnaire_sample_respects_size_and_seed(table):
    pool = table([(f"P{rank}", rank, "Widget") for rank in range(1, 101)], POOL_SCHEMA)
    sample = onboarding.sample_questionnaire(pool, size=7, seed=1).collect()
    assert len(set(sample)) == 7
    assert (
        onboarding.sample_questionnaire(pool.repartition(3), size=7, seed=1).collect()
        == sample
    )
    assert onboarding.sample_questionnaire(pool, size=7, seed=2).collect() != sample


def test_user_questionnaire_samples_are_uniform_and_independent(spark, table):
    pool = table(
        [(f"P{rank}", rank, "Widget") for rank in range(1, 101) if rank != 7],
        POOL_SCHEMA,
    )
    users = spark.range(8000).select(col("id").cast("string").alias("username"))
    samples = onboarding.sample_user_questionnaires(users, pool).toPandas()
    products_by_user = samples.groupby("username")["asins"].agg(frozenset)
    assert products_by_user.map(len).tolist() == [5] * 8000
    assert products_by_user.nunique() > 7990
    counts = samples["asins"].value_counts()
    mean = len(samples) / 99
    assert len(counts) == 99
    assert (counts - mean).abs().max() < 4.5 * math.sqrt(mean)


def test_small_pool_is_sampled_in_full(table):
    pool = table([("P", 1, "Widget"), ("Q", 3, "Widget")], POOL_SCHEMA)
    samples = onboarding.sample_user_questionnaires(
        table([("ann",)], "username string"), pool
    )
    assert_rows_equal(samples.select("position"), [(1,), (2,)])


def test_seed_product_sample_covers_only_new_users_and_is_deterministic(
    spark, odd_shop
):
    samples = queries.seed_product_sample(spark, odd_shop)
    assert_rows_equal(
        samples.select("username", "position"), [("fresh", i) for i in range(1, 6)]
    )
    assert_rows_equal(queries.seed_product_sample(spark, odd_shop), samples.collect())


@pytest.mark.parametrize("steepness", [0, 4])
def test_most_rated_estimates_stay_within_error_bound_on_sketch_overflow(
    spark, steepness
):
    size, error = 60_000, 0.005
    product = floor(col("id") * F.pow(col("id") / size, steepness)).cast("string")
    ratings = spark.range(0, size, numPartitions=5).select(product.alias("asins"))
    exact = dict(ratings.groupBy("asins").count().collect())
    actual = sketches.estimate_most_rated(ratings, 100, error).collect()
    estimates = {row.asins: row.est_ratings for row in actual}
    assert len(estimates) == 100
    assert_rows_equal(actual, rank_top_n(estimates, 100))
    assert all(
        abs(estimate - exact[key]) <= error * size
        for key, estimate in estimates.items()
    )
    max_omitted_count = max(
        count for key, count in exact.items() if key not in estimates
    )
    assert max_omitted_count - min(exact[key] for key in estimates) <= 2 * error * size


@pytest.mark.parametrize("shop", ["odd_shop", "sample_shop"])
def test_category_audience_estimates_are_close_to_exact_counts(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    dataset = Shop(spark, data_dir)
    pdf = dataset.ratings.toPandas()
    means = pdf.groupby("username").rating.transform("mean")
    pdf["liker"] = pdf.username.where(pdf.rating >= means)
    pdf = pdf.merge(dataset.catalog.toPandas())
    groups = (
        pdf.assign(category=pdf.categories.map(set))
        .explode("category")
        .groupby("category")
    )
    actual = queries.approx_category_audience(spark, data_dir).collect()
    assert {row.category: row.n_ratings for row in actual} == groups.size().to_dict()
    for row in actual:
        group = groups.get_group(row.category)
        assert row.est_raters == pytest.approx(group.username.nunique(), rel=0.03)
        assert row.est_likers == pytest.approx(group.liker.nunique(), rel=0.03)


def test_activity_quantiles_stay_within_rank_error_bound(spark, sample_shop):
    pdf = Shop(spark, sample_shop).ratings.toPandas()
    actual = queries.approx_activity_quantiles(spark, sample_shop).collect()
    assert len({(row.side, row.percentile) for row in actual}) == len(actual) == 10
    for row in actual:
        counts = np.sort(
            pdf["username" if row.side == "user" else "asins"].value_counts()
        )
        assert (row.n_keys, row.max_ratings) == (len(counts), counts[-1])
        ranks = np.flatnonzero(counts == row.est_ratings) + 1
        target_rank = len(counts) * row.percentile / 100
        assert np.abs(ranks - target_rank).min() <= len(counts) / 1000 + 1


def test_products_evicted_from_sketch_get_exact_counts(spark):
    # The sketch's capacity is 768 products, so it evicts nearly all of them late in the input.
    product = when(col("id") < 10, 99_000 + col("id") % 5).otherwise(col("id"))
    ratings = spark.range(0, 780, numPartitions=1).select(
        product.cast("string").alias("asins")
    )
    exact = dict(ratings.groupBy("asins").count().collect())
    assert_rows_equal(
        sketches.estimate_most_rated(ratings, 100, error=0.01), rank_top_n(exact, 100)
    )
