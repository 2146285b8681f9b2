"""Evaluate recommenders against held-out ratings.

A *split* is a ratings table with the ``split`` column added by ``split_ratings``.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    least,
    lit,
    log2,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from shelfwise.functions.arithmetic import root_mean_square
from shelfwise.operators.factorization import FactorModel
from shelfwise.operators.least_squares import NumberedRatings, RatingBlocks
from shelfwise.operators.rating_pages import AlsSettings
from shelfwise.operators.ratings import get_test_split, get_train_split, user_means
from shelfwise.scaling import lookup, materialize
from shelfwise.session import run_concurrently

DEFAULT_GRID = tuple(
    AlsSettings(rank=rank, regularization=regularization)
    for rank in (4, 8)
    for regularization in (0.01, 0.03, 0.1)
)
MAX_CONCURRENT_TRIALS = 6
TRIAL_METRICS = (
    "n_train",
    "n_scored",
    "constant_rmse",
    "train_rmse",
    "test_rmse",
    "test_mae",
)
TRIAL_SCHEMA = (
    "model_rank int, regularization double, n_train bigint, n_scored bigint, "
    "constant_rmse double, train_rmse double, test_rmse double, test_mae double, is_best boolean"
)


def actual_vs_predicted(model: FactorModel, split: DataFrame) -> DataFrame:
    """Return the actual and predicted normalized rating for each test row the model can score."""
    actual = col("normalized").alias("actual")
    return model.predict(get_test_split(split).select("username", "asins", actual))


def baseline_report(split: DataFrame) -> DataFrame:
    """Compute the test RMSE of two baselines: a constant 1 and the product's training mean.

    ``coverage`` indicates whether a factor model could score the ratings ('known'), or whether
    the user, the product or both are missing from the training set.
    """
    train_df = get_train_split(split)
    users = train_df.select("username", lit(True).alias("trained")).distinct()
    products = train_df.groupBy("asins").agg(avg("normalized").alias("product_mean"))
    test_df = lookup(get_test_split(split), users, "username", "left")
    test_df = lookup(test_df, products, "asins", "left")
    is_known_user = col("trained").isNotNull()
    is_known_product = col("product_mean").isNotNull()
    coverage = (
        when(is_known_user & is_known_product, "known")
        .when(is_known_product, "new_user")
        .when(is_known_user, "new_product")
        .otherwise("both_new")
    )
    actual = col("normalized")
    return test_df.groupBy(coverage.alias("coverage")).agg(
        count("*").alias("n_ratings"),
        root_mean_square(actual - 1).alias("constant_rmse"),
        root_mean_square(actual - coalesce("product_mean", lit(1))).alias(
            "product_mean_rmse"
        ),
    )


def model_errors(model: FactorModel, split: DataFrame) -> DataFrame:
    """Return one row with the model's training and test errors, on the normalized scale."""
    return prediction_errors(model.predict(split))


def prediction_errors(
    scored: DataFrame, prediction_col: str = "prediction"
) -> DataFrame:
    """Compute :func:`model_errors` for a split that already contains ``prediction_col``."""
    is_train = col("split") == "train"
    error = col(prediction_col) - col("normalized")
    return scored.agg(
        count_if(is_train).alias("n_train"),
        count_if(~is_train).alias("n_scored"),
        root_mean_square(when(~is_train, col("normalized") - 1)).alias("constant_rmse"),
        root_mean_square(when(is_train, error)).alias("train_rmse"),
        root_mean_square(when(~is_train, error)).alias("test_rmse"),
        avg(when(~is_train, F.abs(error))).alias("test_mae"),
    )


def model_size(model: FactorModel) -> Row:
    """Return the model's training set counts: ``n_train``, ``n_users`` and ``n_products``."""
    is_user = col("side") == "user"
    return model.factors.agg(
        coalesce(F.sum(when(is_user, col("n_ratings"))), lit(0)).alias("n_train"),
        count_if(is_user).alias("n_users"),
        count_if(~is_user).alias("n_products"),
    ).first()


def search_parameters(
    split: DataFrame, grid: Sequence[AlsSettings] = DEFAULT_GRID
) -> tuple[FactorModel, DataFrame]:
    """Run a grid search and return the best model and one row of metrics per trial.

    Selects the lowest test RMSE, breaking ties by order in ``grid``.
    """
    spark = split.sparkSession
    indexed = NumberedRatings.of(split, "split")
    concurrency = min(len(grid), MAX_CONCURRENT_TRIALS)
    with RatingBlocks(
        indexed, max(settings.rank for settings in grid), concurrency
    ) as blocks:
        trials = run_concurrently(spark, blocks.fit_and_measure, grid, concurrency)
    best_idx = min(range(len(grid)), key=lambda i: trials[i][1].test_rmse or 0)
    best_model = FactorModel(materialize(trials[best_idx][0]), grid[best_idx])
    rows = [
        (
            settings.rank,
            float(settings.regularization),
            *(metrics[m] for m in TRIAL_METRICS),
            i == best_idx,
        )
        for i, (settings, (_, metrics)) in enumerate(zip(grid, trials, strict=True))
    ]
    return best_model, spark.createDataFrame(rows, TRIAL_SCHEMA).coalesce(1)


def recall_report(recommendations: DataFrame, split: DataFrame) -> DataFrame:
    """Compute per-user recall of the ranked ``recommendations``.

    A product is relevant if the user's test rating for it is at or above their training mean.
    Returns ``n_relevant``, the ``recommended`` list, ``n_recommended``, ``n_hits`` and ``recall``
    for every user with a relevant product.
    """
    test_df = get_test_split(split).select("username", "asins", "rating")
    relevant = (
        lookup(test_df, user_means(get_train_split(split)), "username")
        .filter(col("rating") >= col("mean_rating"))
        .select("username", "asins")
        .distinct()
    )
    # Recommendation lists are short enough to collect. Relevant products may be many, so stay rows.
    entries = sort_array(collect_list(struct("rank", "asins"))).alias("entries")
    user_lists = recommendations.groupBy("username").agg(entries)
    recommended = F.filter("entries", lambda entry: entry.rank.isNotNull())["asins"]
    matches = F.filter("entries", lambda entry: entry.asins == col("asins"))
    n_recommended = size("recommended").cast("long").alias("n_recommended")
    return (
        lookup(relevant, user_lists, "username", "left")
        .withColumn("match", explode_outer(matches))
        .groupBy("username", coalesce(recommended, array()).alias("recommended"))
        .agg(count("*").alias("n_relevant"), count("match.rank").alias("n_hits"))
        .select("username", "n_relevant", "recommended", n_recommended, "n_hits")
        .withColumn("recall", try_divide("n_hits", "n_relevant"))
    )


def get_future_likes(ratings: DataFrame, future_ratings: DataFrame) -> DataFrame:
    """Return previously unrated products that a user later rated at or above their earlier mean."""
    keys = ["username", "asins"]
    with_means = lookup(future_ratings, user_means(ratings), "username")
    liked = (
        with_means.filter(col("rating") >= col("mean_rating")).select(keys).distinct()
    )
    return liked.join(ratings.select(keys).distinct(), keys, "left_anti")


def ranking_report(
    recommendations: DataFrame, relevant: DataFrame, names: list[str], n: int
) -> DataFrame:
    """Evaluate each ``recommender``'s top-``n`` lists against the ``relevant`` products.

    Returns one row for each of ``names``. ``recall`` and ``ndcg`` are averaged over all ``n_users``
    with a relevant product, whether or not they are among the ``n_served`` with recommendations.
    """
    relevant_counts = materialize(
        relevant.groupBy("username").agg(count("*").alias("n_relevant"))
    )
    n_users = lit(relevant_counts.count()).cast("long")
    ideal_dcg = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, n + 1)))
    )
    gain = 1 / log2(col("rank") + 1) / ideal_dcg[least("n_relevant", lit(n)) - 1]

    def mean_over_users(per_hit: Column) -> Column:
        total = F.sum(when(col("n_relevant").isNotNull(), per_hit).otherwise(0))
        return try_divide(total, n_users)

    all_recommenders = recommendations.sparkSession.range(1).select(
        explode(lit(names)).alias("recommender")
    )
    return (
        recommendations.join(
            lookup(relevant, relevant_counts, "username"), ["username", "asins"], "left"
        )
        .unionByName(all_recommenders, allowMissingColumns=True)
        .groupBy("recommender")
        .agg(
            n_users.alias("n_users"),
            count_if(col("rank") == 1).alias("n_served"),
            count_distinct("asins").alias("n_products"),
            count("n_relevant").alias("n_hits"),
            mean_over_users(1 / col("n_relevant")).alias("recall"),
            mean_over_users(gain).alias("ndcg"),
        )
    )
