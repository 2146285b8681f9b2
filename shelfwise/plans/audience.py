"""Batch jobs over all users: interest profiles, segments, neighbors and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.hashing import DEFAULT_SEED
from shelfwise.operators.interests import interest_profiles, count_mentions_by_rating
from shelfwise.operators.neighbor_products import recommend_unseen_to_all
from shelfwise.operators.neighbors import (
    DEFAULT_NEIGHBORS,
    NEIGHBORS_EXCLUDING_SELF,
    NeighborIndex,
    NeighborSettings,
)
from shelfwise.operators.ratings import liked_ratings
from shelfwise.operators.segments import segment_users
from shelfwise.plans.export import USERNAME_COLUMN, ReviewExport
from shelfwise.plans.intake import (
    DEFAULT_INGEST_SETTINGS,
    IngestSettings,
    ingest_reviews,
)
from shelfwise.sources.store import Store


def build_interest_profiles(
    spark: SparkSession,
    review_files: str,
    output: str,
    rules: IngestSettings = DEFAULT_INGEST_SETTINGS,
) -> DataFrame:
    """Compute each user's mean rating and liked-category counts from review CSV files.

    Publishes the ingested and rejected input, ``liked_ratings`` and the returned ``profiles``.
    """
    with Store(spark, output).commit() as txn:
        ingested = ingest_reviews(txn, review_files, rules)
        txn.replace("liked_ratings", liked_ratings(ingested.ratings))
        mention_counts = count_mentions_by_rating(ingested.ratings, ingested.catalog)
        return txn.replace("profiles", interest_profiles(mention_counts))


def publish_neighbors(
    spark: SparkSession,
    reviews: str,
    output: str,
    settings: NeighborSettings = DEFAULT_NEIGHBORS,
    user_column: str = USERNAME_COLUMN,
) -> DataFrame:
    """Publish each user's nearest neighbors as ``neighbors``."""
    index = NeighborIndex(ReviewExport(spark, reviews, user_column).vectors, settings)
    return Store(spark, output).publish("neighbors", index.nearest())


def publish_neighbor_recommendations(
    spark: SparkSession,
    reviews: str,
    output: str,
    settings: NeighborSettings = NEIGHBORS_EXCLUDING_SELF,
    n: int = 10,
    user_column: str = USERNAME_COLUMN,
) -> DataFrame:
    """Publish each user's top ``n`` unrated products, based on what their neighbors liked."""
    interests = ReviewExport(spark, reviews, user_column).compute_interests()
    recommendations = recommend_unseen_to_all(interests, settings, n)
    return Store(spark, output).publish("recommendations", recommendations)


def publish_segments(
    spark: SparkSession,
    reviews: str,
    output: str,
    n_segments: int = 8,
    seed: int = DEFAULT_SEED,
    user_column: str = USERNAME_COLUMN,
) -> DataFrame:
    """Cluster users by their normalized interest vectors.

    Publishes ``segment_means`` and the returned ``segment_members``.
    """
    vectors = ReviewExport(spark, reviews, user_column).vectors
    segmentation = segment_users(vectors, n_segments, seed)
    with Store(spark, output).commit() as txn:
        txn.replace("segment_means", segmentation.means)
        return txn.replace("segment_members", segmentation.members)
