"""Upsert feed messages into stored tables.

Each stored row records the ``message`` that last wrote it, and only a newer message overwrites it,
so late, duplicate and out-of-order messages are safe. ``change`` records that message's effect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from shelfwise.operators.catalog import extract_products
from shelfwise.operators.ratings import extract_ratings
from shelfwise.scaling import lookup, materialize

RATING_MERGE_KEYS = ["username", "asins"]
MESSAGE_ORDER = ("received_at", "message_id")
MESSAGE_TYPE = "struct<received_at: timestamp, message_id: bigint>"


def prepare_catalog_for_merge(catalog: DataFrame) -> DataFrame:
    """Add the initial merge metadata columns to a catalog."""
    return _with_merge_metadata(catalog, "unchanged")


def prepare_ratings_for_merge(ratings: DataFrame) -> DataFrame:
    """Add the initial merge metadata columns to ratings."""
    return _with_merge_metadata(ratings, "kept")


def merge_catalog(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert each product's name and categories from its latest listing in the feed."""
    value_columns = ["product_name", "categories"]
    latest = _get_latest_per_key(
        extract_products(feed, keep=MESSAGE_ORDER), ["asins"], value_columns
    )
    is_unchanged = struct(*value_columns) == struct(
        *(f"latest.{column}" for column in value_columns)
    )
    change_type = (
        when(~_is_newer_than_stored(), col("change"))
        .when(col("change").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    merged_columns = [
        when(_is_newer_than_stored(), col(f"latest.{column}"))
        .otherwise(col(column))
        .alias(column)
        for column in [*value_columns, "message"]
    ]
    return stored.join(latest, "asins", "full").select(
        "asins", *merged_columns, change_type.alias("change")
    )


def rating_updates(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the feed's latest valid rating per user and product, if newer than any stored one."""
    latest = _get_latest_per_key(
        extract_ratings(feed, keep=MESSAGE_ORDER), RATING_MERGE_KEYS, ["rating"]
    )
    existing = (
        lookup(stored, latest, RATING_MERGE_KEYS, "left_semi")
        .select(*RATING_MERGE_KEYS, "message", "change")
        .distinct()
    )
    change_type = when(col("change").isNull(), "inserted").otherwise("replaced")
    return (
        latest.join(existing, RATING_MERGE_KEYS, "left")
        .filter(_is_newer_than_stored())
        .select(
            *RATING_MERGE_KEYS,
            "latest.rating",
            "latest.message",
            change_type.alias("change"),
        )
    )


def merge_ratings(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the latest valid rating per user and product, replacing all the pair's stored rows."""
    updates = materialize(rating_updates(stored, feed))
    return lookup(
        stored, updates.select(RATING_MERGE_KEYS), RATING_MERGE_KEYS, "left_anti"
    ).unionByName(updates)


def vector_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return changed vector entries with ``n_before`` and ``n_after``; missing entries are 0."""
    joined = before.withColumnRenamed("n", "n_before").join(
        after.withColumnRenamed("n", "n_after"), ["username", "category"], "full"
    )
    return joined.fillna(0).filter(col("n_before") != col("n_after"))


def _with_merge_metadata(df: DataFrame, change_type: str) -> DataFrame:
    return df.withColumns(
        {"message": lit(None).cast(MESSAGE_TYPE), "change": lit(change_type)}
    )


def _get_latest_per_key(
    messages: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    versioned = struct(struct(*MESSAGE_ORDER).alias("message"), *value_columns)
    return messages.groupBy(*keys).agg(F.max(versioned).alias("latest"))


def _is_newer_than_stored() -> Column:
    stored = col("message")
    latest = col("latest.message")
    return latest.isNotNull() & (stored.isNull() | (latest > stored))
