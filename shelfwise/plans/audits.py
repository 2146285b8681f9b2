"""Data quality reports for a review export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.operators.keys import hash_keys
from shelfwise.operators.ratings import rejected_reviews
from shelfwise.plans.export import ReviewExport
from shelfwise.sources.store import Store


def quarantine_reviews(spark: SparkSession, reviews: str, output: str) -> DataFrame:
    """Publish invalid reviews, with all their columns and failure reasons, as ``quarantine``."""
    rejected = rejected_reviews(ReviewExport(spark, reviews).reviews)
    return Store(spark, output).publish("quarantine", rejected)


def audit_key_hashes(spark: SparkSession, reviews: str, output: str) -> DataFrame:
    """Hash every key to 32 bits and report hash collisions.

    Publishes ``collisions`` and the returned ``hashed_keys``.
    """
    with Store(spark, output).commit() as txn:
        hashed_keys = txn.replace(
            "hashed_keys", hash_keys(ReviewExport(spark, reviews).reviews)
        )
        txn.replace("collisions", hashed_keys.filter(col("n_sharing") > 1))
        return hashed_keys
