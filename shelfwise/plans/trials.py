"""Model selection jobs that compare recommenders, retrained models and training data configurations."""

from dataclasses import asdict, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfwise.operators import merges
from shelfwise.operators.evaluation import (
    get_future_likes,
    model_size,
    prediction_errors,
    ranking_report,
)
from shelfwise.operators.factor_ranking import recommend_products
from shelfwise.operators.factorization import (
    DEFAULT_ALS,
    AlsSettings,
    FactorModel,
    fit_factors,
)
from shelfwise.operators.hybrid import DEFAULT_BLEND, BlendSettings, generate_candidates
from shelfwise.operators.interests import Interests
from shelfwise.operators.least_squares import NumberedRatings, RatingBlocks
from shelfwise.operators.ratings import (
    DEFAULT_SPLIT,
    SplitSettings,
    extract_ratings,
    normalize_ratings,
    get_train_split,
)
from shelfwise.plans.export import USERNAME_COLUMN, ReviewExport
from shelfwise.plans.models import train_model
from shelfwise.scaling import materialize
from shelfwise.session import run_concurrently
from shelfwise.sources import schemas
from shelfwise.sources.store import Transaction, Store
from shelfwise.sources.tables import read_table

STANDBY_PREFIX = "standby_"
# User key column and split settings per setup. Each variant changes one setting from the default.
SETUPS = {
    "default": (USERNAME_COLUMN, DEFAULT_SPLIT),
    "listing_key": ("id", DEFAULT_SPLIT),
    "distinct": (USERNAME_COLUMN, SplitSettings(distinct=True)),
    "share_50": (USERNAME_COLUMN, SplitSettings(train_share=0.5)),
    "seed_7": (USERNAME_COLUMN, SplitSettings(split_seed=7)),
}
REFRESH_REPORT_SCHEMA = """model string, n_train bigint, n_users bigint, n_products bigint, n_test bigint,
    constant_rmse double, test_rmse double, in_service boolean"""
SETUP_REPORT_SCHEMA = """setup string, n_users bigint, n_products bigint, n_train bigint,
    n_held_out bigint, n_scored bigint,
    constant_rmse double, train_rmse double, test_rmse double"""


def backtest_recommenders(
    spark: SparkSession,
    reviews: str,
    feed: str,
    output: str,
    settings: AlsSettings = DEFAULT_ALS,
    n: int = 10,
    blending: BlendSettings = DEFAULT_BLEND,
) -> DataFrame:
    """Build four recommenders from the export and evaluate them against later likes in the feed.

    Publishes ``factors``, ``judged_lists`` and ``comparison``, and returns ``comparison``.
    Recommendations are generated only for users with ground truth to evaluate against.
    """
    export = ReviewExport(spark, reviews)
    ratings = materialize(export.ratings)
    feed_ratings = extract_ratings(read_table(spark, feed, schemas.REVIEW_FEED))
    ground_truth = materialize(get_future_likes(ratings, feed_ratings))
    interests = Interests.build(ratings, export.catalog)
    with Store(spark, output).commit() as txn:
        model = fit_factors(
            get_train_split(DEFAULT_SPLIT.apply(ratings)), settings
        ).write(txn)
        candidates = generate_candidates(ground_truth, interests, model, n, blending)
        filters = {"users": ground_truth, "catalog": interests.catalog, "seen": ratings}
        recommendations = {
            "model": recommend_products(model, n, **filters),
            "neighbors": candidates.neighbors,
            "hybrid": candidates.blend(n, blending),
            "popular": candidates.popular,
        }
        labeled_dfs = (
            ranked.select(lit(name).alias("recommender"), "username", "rank", "asins")
            for name, ranked in recommendations.items()
        )
        combined = txn.replace("judged_lists", reduce(DataFrame.union, labeled_dfs))
        return txn.replace(
            "comparison",
            ranking_report(combined, ground_truth, list(recommendations), n),
        )


def refresh_model(
    spark: SparkSession,
    reviews: str,
    feed: str,
    output: str,
    settings: AlsSettings = DEFAULT_ALS,
) -> DataFrame:
    """Retrain with the feed's ratings and promote the new model only if its test RMSE is no worse.

    ``output`` is the output location of ``train_model``, which runs first if no model exists there.
    The new model reuses the stored model's user key and split, so both are evaluated on ratings
    that neither was trained on. Afterwards, ``factors`` holds the serving model and
    ``standby_factors`` the other. Both are committed atomically with the returned
    ``refresh_report``.
    """

    def retrain(
        user_column: str, split_settings: SplitSettings, at_once: int
    ) -> tuple[FactorModel, DataFrame]:
        existing = merges.prepare_ratings_for_merge(
            ReviewExport(spark, reviews, user_column).ratings
        )
        messages = read_table(spark, feed, schemas.REVIEW_FEED)
        merged = merges.merge_ratings(
            existing, messages.withColumn(USERNAME_COLUMN, col(user_column))
        )
        split = split_settings.apply(materialize(merged.drop("message", "change")))
        return fit_factors(get_train_split(split), settings, at_once), split

    store, retrain_result = Store(spark, output), None
    if "factors" not in store.snapshot():
        training_jobs = [
            partial(
                train_model,
                spark,
                reviews,
                output,
                settings,
                DEFAULT_SPLIT,
                USERNAME_COLUMN,
            ),
            partial(retrain, USERNAME_COLUMN, DEFAULT_SPLIT),
        ]
        _, retrain_result = run_concurrently(
            spark, lambda job: job(at_once=len(training_jobs)), training_jobs
        )
    with store.commit() as txn:
        if "training" not in txn.properties:
            raise LookupError(
                f"The model at {output} does not say what it was trained on"
            )
        training_metadata = dict(txn.properties["training"])
        training_config = training_metadata.pop("user_column"), SplitSettings(
            **training_metadata
        )
        if retrain_result is None or training_config != (
            USERNAME_COLUMN,
            DEFAULT_SPLIT,
        ):
            retrain_result = retrain(*training_config, at_once=1)
        retrained_model, split = retrain_result

        champion = FactorModel.read(txn)
        challenger = retrained_model.write(txn, STANDBY_PREFIX)
        champion_scored = champion.predict(
            split.filter(col("split") == "test").drop("rating")
        )
        scored = materialize(
            challenger.predict(
                champion_scored.withColumnRenamed("prediction", "earlier")
            )
        )
        old_metrics, new_metrics = (
            prediction_errors(scored, column).first()
            for column in ("earlier", "prediction")
        )
        should_promote = (
            new_metrics.n_scored > 0 and new_metrics.test_rmse <= old_metrics.test_rmse
        )
        if should_promote:
            _promote_standby(txn)
        shared_metrics = new_metrics.n_scored, new_metrics.constant_rmse
        rows = [
            (
                "stored",
                *model_size(champion),
                *shared_metrics,
                old_metrics.test_rmse,
                not should_promote,
            ),
            (
                "fresh",
                *model_size(challenger),
                *shared_metrics,
                new_metrics.test_rmse,
                should_promote,
            ),
        ]
        report = spark.createDataFrame(rows, REFRESH_REPORT_SCHEMA).coalesce(1)
        return txn.replace("refresh_report", report)


def compare_training_data(
    spark: SparkSession, reviews: str, output: str, settings: AlsSettings = DEFAULT_ALS
) -> DataFrame:
    """Measure how the user key, deduplication and train/test split affect coverage and error.

    Publishes a ``<setup>_factors`` table and its settings for each entry in ``SETUPS``, and
    publishes and returns a ``setups`` report of model sizes and errors. Ratings are normalized
    and indexed once per user key and reused across setups.
    """

    def build_indexed_ratings(user_column: str) -> tuple[str, NumberedRatings]:
        ratings = normalize_ratings(ReviewExport(spark, reviews, user_column).ratings)
        indexed = NumberedRatings.of(ratings, "rating")
        return user_column, replace(indexed, rows=materialize(indexed.rows))

    ratings_by_key = dict(
        run_concurrently(
            spark, build_indexed_ratings, {column for column, _ in SETUPS.values()}
        )
    )
    with Store(spark, output).commit() as txn:

        def run_trial(name: str) -> tuple:
            user_column, split_settings = SETUPS[name]
            ratings = ratings_by_key[user_column]
            split = replace(ratings, rows=split_settings.apply_to_counted(ratings.rows))
            with RatingBlocks(split, settings.rank, at_once=len(SETUPS)) as blocks:
                factors, metrics = blocks.fit_and_measure(settings)
            model = FactorModel(factors, settings).write(txn, f"{name}_")
            txn.properties[f"{name}_training"] = {
                "user_column": user_column,
                **asdict(split_settings),
            }
            size = model_size(model)
            counts = (
                size.n_users,
                size.n_products,
                size.n_train,
                metrics.n_held_out,
                metrics.n_scored,
            )
            return (
                name,
                *counts,
                metrics.constant_rmse,
                metrics.train_rmse,
                metrics.test_rmse,
            )

        rows = run_concurrently(spark, run_trial, SETUPS, at_once=len(SETUPS))
        return txn.replace(
            "setups", spark.createDataFrame(rows, SETUP_REPORT_SCHEMA).coalesce(1)
        )


def _promote_standby(txn: Transaction) -> None:
    """Swap the serving and standby models in the metadata, without copying any factors."""
    for entries, name in [(txn.tables, "factors"), (txn.properties, "als")]:
        entries[name], entries[STANDBY_PREFIX + name] = (
            entries[STANDBY_PREFIX + name],
            entries[name],
        )
