"""Jobs that train and evaluate the factor model and publish its recommendations."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.evaluation import actual_vs_predicted, search_parameters
from shelfwise.operators.factor_ranking import recommend_products
from shelfwise.operators.factorization import (
    DEFAULT_ALS,
    AlsSettings,
    FactorModel,
    fit_factors,
)
from shelfwise.operators.hybrid import DEFAULT_BLEND, BlendSettings, recommend_hybrid
from shelfwise.operators.interests import Interests
from shelfwise.operators.onboarding import seed_ratings
from shelfwise.operators.ratings import (
    DEFAULT_SPLIT,
    SplitSettings,
    normalize_ratings,
    get_train_split,
    union_ratings,
)
from shelfwise.plans.export import USERNAME_COLUMN, ReviewExport
from shelfwise.scaling import materialize
from shelfwise.sources import schemas
from shelfwise.sources.store import Store
from shelfwise.sources.tables import read_table


def train_model(
    spark: SparkSession,
    reviews: str,
    output: str,
    settings: AlsSettings = DEFAULT_ALS,
    splitting: SplitSettings = DEFAULT_SPLIT,
    user_column: str = USERNAME_COLUMN,
    at_once: int = 1,
) -> FactorModel:
    """Fit the factor model to the normalized training ratings and publish its ``factors``.

    ``at_once`` is the number of concurrent fits sharing the cores; it affects only performance.
    """
    split_df = splitting.apply(ReviewExport(spark, reviews, user_column).ratings)
    with Store(spark, output).commit() as txn:
        txn.properties["training"] = {"user_column": user_column, **asdict(splitting)}
        return fit_factors(get_train_split(split_df), settings, at_once).write(txn)


def load_model(spark: SparkSession, location: str) -> FactorModel:
    """Load a previously published factor model."""
    return FactorModel.read(Store(spark, location).snapshot())


def compare_held_out(
    spark: SparkSession,
    reviews: str,
    answers: str,
    output: str,
    settings: AlsSettings = DEFAULT_ALS,
    splitting: SplitSettings = DEFAULT_SPLIT,
    user_column: str = USERNAME_COLUMN,
) -> DataFrame:
    """Train on reviews and answers, and pair each held-out rating with its prediction.

    Publishes the ``factors`` and the returned ``held_out_predictions``.
    """
    answer_ratings = seed_ratings(read_table(spark, answers, schemas.ANSWERS))
    split_df = splitting.apply(
        union_ratings(ReviewExport(spark, reviews, user_column).ratings, answer_ratings)
    )
    with Store(spark, output).commit() as txn:
        model = fit_factors(get_train_split(split_df), settings).write(txn)
        return txn.replace("held_out_predictions", actual_vs_predicted(model, split_df))


def tune_model(
    spark: SparkSession,
    reviews: str,
    output: str,
    splitting: SplitSettings = DEFAULT_SPLIT,
    user_column: str = USERNAME_COLUMN,
) -> DataFrame:
    """Run a hyperparameter search and keep the model with the lowest held-out error.

    Publishes that model's ``factors`` and the returned ``trials``.
    """
    split_df = splitting.apply(ReviewExport(spark, reviews, user_column).ratings)
    best_model, trials = search_parameters(split_df)
    with Store(spark, output).commit() as txn:
        best_model.write(txn)
        return txn.replace("trials", trials)


def publish_model_recommendations(
    spark: SparkSession,
    reviews: str,
    model: str,
    output: str,
    n: int = 10,
    user_column: str = USERNAME_COLUMN,
) -> DataFrame:
    """Publish the top ``n`` unrated catalog products for every user in a stored model."""
    export = ReviewExport(spark, reviews, user_column)
    factor_model = load_model(spark, model)
    recommendations = recommend_products(
        factor_model, n, catalog=export.catalog, seen=export.ratings
    )
    return Store(spark, output).publish("recommendations", recommendations)


def publish_hybrid_recommendations(
    spark: SparkSession,
    reviews: str,
    answers: str,
    output: str,
    settings: AlsSettings = DEFAULT_ALS,
    n: int = 10,
    blending: BlendSettings = DEFAULT_BLEND,
    user_column: str = USERNAME_COLUMN,
) -> DataFrame:
    """Publish blended ALS and neighbor recommendations for every user with a review or answer.

    Both recommenders train on all ratings and recommend unrated products. Any remaining slots
    are filled with popular products.
    """
    export = ReviewExport(spark, reviews, user_column)
    answers_df = read_table(spark, answers, schemas.ANSWERS)
    ratings = materialize(
        union_ratings(export.ratings, seed_ratings(answers_df)).drop("source")
    )
    interests = Interests.build(ratings, export.catalog)
    all_users = export.users.unionByName(answers_df.select("username"))
    with Store(spark, output).commit() as txn:
        model = fit_factors(normalize_ratings(ratings), settings).write(txn)
        recommendations = recommend_hybrid(all_users, interests, model, n, blending)
        return txn.replace("recommendations", recommendations)
