"""Integer IDs for string keys: hashes, which may collide, and indexes, which are unique."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from shelfwise.functions.hashing import string_hash
from shelfwise.scaling import lookup, materialize, with_row_index

# The column that holds each kind of key.
REVIEW_KEYS = {"user": "reviews_username", "product": "asins"}
RATING_KEYS = {"user": "username", "product": "asins"}


def unpivot_keys(
    df: DataFrame, columns: Mapping[str, str], kind_col: str = "kind"
) -> DataFrame:
    """Unpivot non-null keys in ``columns`` into ``kind_col``, ``key_text`` rows in one scan."""
    keys = [
        struct(lit(kind).alias(kind_col), col(column).alias("key_text"))
        for kind, column in columns.items()
    ]
    return df.select(inline(array(*keys))).filter(col("key_text").isNotNull())


def count_ratings_by_key(ratings: DataFrame) -> DataFrame:
    """Return ``n_ratings`` for every user and product, keyed by ``side`` and ``key_text``."""
    keys = unpivot_keys(ratings, RATING_KEYS, "side")
    return keys.groupBy("side", "key_text").agg(count("*").alias("n_ratings"))


def with_hashed_ids(ratings: DataFrame) -> DataFrame:
    """Add the 32-bit hashes ``user_id`` and ``product_id``."""
    return ratings.withColumns(
        {
            "user_id": string_hash(col("username")),
            "product_id": string_hash(col("asins")),
        }
    )


def hash_keys(reviews: DataFrame) -> DataFrame:
    """Return every distinct user, product and listing key with its hash, ``key_id``.

    ``n_sharing`` counts the keys with the same kind and hash; a value above 1 marks a collision.
    """
    keys = unpivot_keys(reviews, REVIEW_KEYS | {"listing": "id"}).distinct()
    hashed = materialize(keys.withColumn("key_id", string_hash(col("key_text"))))
    hash_counts = hashed.groupBy("kind", "key_id").agg(count("*").alias("n_sharing"))
    return lookup(hashed, hash_counts, ["kind", "key_id"]).select(
        *hashed.columns, "n_sharing"
    )


def index_keys(reviews: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Assign a sequential ``key_index`` to each user and product not already in ``known``.

    Indexes for each kind start at 0 or continue after its known keys. Only new keys are returned.
    """
    keys = unpivot_keys(reviews, REVIEW_KEYS).distinct()
    offset = lit(0)
    if known is not None:
        keys = keys.join(known, ["kind", "key_text"], "left_anti")
        for kind, n_known in known.groupBy("kind").count().collect():
            offset = when(col("kind") == kind, n_known).otherwise(offset)
    indexed = with_row_index(keys, ["key_text"], within=["kind"])
    return indexed.select(
        "kind", "key_text", (col("position") + offset).alias("key_index")
    )
