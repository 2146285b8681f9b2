"""Incremental updates to stored tables from the review feed.

Each job bootstraps its table from the review export if it does not exist in ``output``, then
applies the feed in a separate commit. Updates are idempotent, so replaying a message has no effect.
Only new ids are written to the key index, and only changed rating and vector buckets are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfwise.operators import merges
from shelfwise.operators.interests import (
    COUNT_KEYS,
    merge_mention_counts,
    count_mentions_by_rating,
    vectors_from_counts,
)
from shelfwise.operators.keys import index_keys
from shelfwise.operators.ratings import extract_ratings
from shelfwise.plans.export import ReviewExport
from shelfwise.sources import schemas
from shelfwise.sources.store import Store
from shelfwise.sources.tables import read_table

VECTOR_KEYS = ("username", "category")


def publish_catalog(spark: SparkSession, reviews: str, output: str) -> DataFrame:
    """Publish the export's ``catalog`` as the merge target for :func:`update_catalog`."""
    catalog = merges.prepare_catalog_for_merge(ReviewExport(spark, reviews).catalog)
    return Store(spark, output).publish("catalog", catalog).drop("message", "change")


def update_catalog(
    spark: SparkSession, reviews: str, feed: str, output: str
) -> DataFrame:
    """Upsert new and changed product listings from the feed into the stored ``catalog``."""
    store = Store(spark, output)
    if "catalog" not in store.snapshot():
        publish_catalog(spark, reviews, output)
    merged = merges.merge_catalog(store.read("catalog"), _read_review_feed(spark, feed))
    return store.publish("catalog", merged).drop("message")


def update_ratings(
    spark: SparkSession, reviews: str, feed: str, output: str
) -> DataFrame:
    """Upsert the latest rating for each user-product pair into the stored ``ratings``."""
    store = Store(spark, output)
    if "ratings" not in store.snapshot():
        initial_ratings = merges.prepare_ratings_for_merge(
            ReviewExport(spark, reviews).ratings
        )
        with store.commit() as txn:
            txn.upsert("ratings", initial_ratings, merges.RATING_MERGE_KEYS)
    with store.commit() as txn:
        updates = merges.rating_updates(
            txn.read("ratings"), _read_review_feed(spark, feed)
        )
        txn.upsert("ratings", updates, merges.RATING_MERGE_KEYS)
        return txn.read("ratings").drop("message")


def update_key_index(
    spark: SparkSession, reviews: str, feed: str, output: str
) -> DataFrame:
    """Append the feed's new users and products to ``key_index`` with the next available ids.

    Existing ids never change. ``is_new`` flags keys that were added from a feed.
    """
    store = Store(spark, output)
    if "key_index" not in store.snapshot():
        initial_index = index_keys(ReviewExport(spark, reviews).reviews)
        store.publish("key_index", initial_index.withColumn("is_new", lit(False)))
    with store.commit() as txn:
        new_keys = index_keys(
            _read_review_feed(spark, feed), known=txn.read("key_index")
        )
        txn.append("key_index", new_keys.withColumn("is_new", lit(True)))
        return txn.read("key_index")


def update_interest_vectors(
    spark: SparkSession, reviews: str, feed: str, output: str
) -> DataFrame:
    """Incrementally update the stored ``vectors`` with the feed's ratings.

    Vectors are recomputed only for users with new ratings, using the counts stored in ``tallies``.
    Publishes and returns the changed entries as ``vector_changes``.
    """
    store = Store(spark, output)
    new_ratings = extract_ratings(
        _read_review_feed(spark, feed), keep=["message_id"]
    ).distinct()
    if "vectors" not in store.snapshot():
        export = ReviewExport(spark, reviews)
        with store.commit() as txn:
            categories = txn.replace("categories", export.catalog.drop("product_name"))
            txn.upsert(
                "tallies",
                count_mentions_by_rating(export.ratings, categories),
                COUNT_KEYS,
            )
            txn.upsert("vectors", vectors_from_counts(txn.read("tallies")), VECTOR_KEYS)

    with store.commit() as txn:
        if "applied_messages" in txn:
            new_ratings = new_ratings.join(
                txn.read("applied_messages"), "message_id", "left_anti"
            )
        new_ratings = txn.append("applied_messages", new_ratings)
        counts = count_mentions_by_rating(new_ratings, txn.read("categories"))
        counts = txn.upsert(
            "tallies", merge_mention_counts(txn.read("tallies"), counts), COUNT_KEYS
        )

        vectors = txn.read("vectors")
        previous_vectors = vectors.join(
            new_ratings.select("username").distinct(), "username", "left_semi"
        )
        changes = merges.vector_changes(previous_vectors, vectors_from_counts(counts))
        changes = txn.replace("vector_changes", changes)
        updates = changes.select("username", "category", col("n_after").alias("n"))
        txn.upsert("vectors", updates, VECTOR_KEYS, removes=col("n") == 0)
        return changes


def _read_review_feed(spark: SparkSession, feed: str) -> DataFrame:
    return read_table(spark, feed, schemas.REVIEW_FEED)
