"""User interests, derived from the categories of the products each user liked."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from shelfwise.functions.arithmetic import weighted_mean
from shelfwise.functions.hashing import hash_bucket
from shelfwise.operators.catalog import with_details
from shelfwise.operators.ratings import liked_ratings
from shelfwise.scaling import (
    lookup,
    materialize,
    materialize_lookup,
    collect_sorted_lists,
)
from shelfwise.session import run_concurrently

COUNT_KEYS = ("username", "rating", "category")


@dataclass(frozen=True)
class Interests:
    """Input tables for the neighborhood recommender."""

    ratings: DataFrame
    catalog: DataFrame
    liked: DataFrame
    vectors: DataFrame

    @classmethod
    def build(cls, ratings: DataFrame, catalog: DataFrame) -> "Interests":
        """Build the tables, materializing those that are read repeatedly."""
        ratings = ratings.select("username", "asins", "rating")
        liked = liked_ratings(ratings).drop("mean_rating")
        catalog, liked = run_concurrently(
            ratings.sparkSession, materialize, [catalog, liked]
        )
        return cls(
            ratings, catalog, liked, materialize(interest_vectors(liked, catalog))
        )


def liked_categories(liked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each liked rating of a catalog product to that product's ``categories``."""
    return with_details(liked, catalog).select("username", "asins", "categories")


def category_mentions(liked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode each liked rating into one ``username``, ``category`` row per product category."""
    with_categories = liked_categories(liked, catalog)
    return with_categories.select("username", explode("categories").alias("category"))


def interest_lists(liked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per user with the sorted ``category_lists`` of their liked products.

    Row size grows with the user's history; use :func:`interest_list_pages` to avoid oversized rows.
    """
    with_categories = liked_categories(liked, catalog)
    return collect_sorted_lists(
        with_categories, "username", col("categories"), "category_lists"
    )


def interest_list_pages(
    liked: DataFrame, catalog: DataFrame, page_size: int = 1000
) -> DataFrame:
    """Paginate each user's ``category_lists`` into rows of about ``page_size`` entries.

    An entry is a distinct list of ``categories`` with its count, ``n_copies``.
    """
    with_categories = liked_categories(liked, catalog)
    entries = materialize(
        with_categories.groupBy("username", "categories").agg(
            count("*").alias("n_copies")
        )
    )
    users = entries.groupBy("username").agg(
        ceil(count("*") / page_size).alias("n_pages")
    )
    page = sort_array(collect_list(struct("categories", "n_copies")))
    return (
        lookup(entries, users, "username")
        .groupBy("username", hash_bucket(col("n_pages"), "categories").alias("page"))
        .agg(page.alias("category_lists"))
    )


def interest_vectors(liked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count, as ``n``, the occurrences of each category among each user's liked products."""
    mentions = category_mentions(liked, catalog)
    return mentions.groupBy("username", "category").agg(count("*").alias("n"))


def interest_vectors_for_users(
    users: DataFrame, ratings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute interest vectors for ``users`` only."""
    user_ratings = lookup(
        ratings, users.select("username").distinct(), "username", "left_semi"
    )
    return interest_vectors(liked_ratings(materialize(user_ratings)), catalog)


def query_vectors(vectors: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Filter ``vectors`` to ``users``, if given, and rename ``username`` to ``query_user``."""
    if users is not None:
        vectors = vectors.join(
            users.select("username").distinct(), "username", "left_semi"
        )
    return vectors.withColumnRenamed("username", "query_user")


def count_mentions_by_rating(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count, as ``n``, each user's category mentions per rating value.

    Rows with a null category count the ratings themselves. The counts are additive, and are
    sufficient to recompute which ratings count as liked when new ones shift the user's mean.
    """
    with_categories = lookup(
        ratings, catalog.select("asins", "categories"), "asins", "left"
    )
    categories_with_null = array_append(
        coalesce("categories", array()), lit(None).cast("string")
    )
    mentions = with_categories.withColumn("category", explode(categories_with_null))
    return mentions.groupBy(*COUNT_KEYS).agg(count("*").alias("n"))


def merge_mention_counts(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``updates`` to the ``stored`` counts and return full totals for the affected users."""
    existing = stored.join(
        updates.select("username").distinct(), "username", "left_semi"
    )
    return existing.unionByName(updates).groupBy(*COUNT_KEYS).agg(F.sum("n").alias("n"))


def vectors_from_counts(mention_counts: DataFrame) -> DataFrame:
    """Derive interest vectors from the output of :func:`count_mentions_by_rating`."""
    category_counts = _liked_counts(mention_counts).filter(col("category").isNotNull())
    return category_counts.select("username", "category", "n")


def interest_profiles(mention_counts: DataFrame) -> DataFrame:
    """Return each user's ``n_ratings``, ``mean_rating``, ``n_liked`` and ``interests`` vector."""
    is_rating_count = col("category").isNull()
    entries = collect_list(when(~is_rating_count, struct("category", "n")))
    return (
        _liked_counts(mention_counts)
        .groupBy("username", "n_ratings", "mean_rating")
        .agg(
            F.sum(when(is_rating_count, col("n"))).alias("n_liked"),
            sort_array(entries).alias("interests"),
        )
    )


def _liked_counts(mention_counts: DataFrame) -> DataFrame:
    means = materialize_lookup(
        mention_counts.filter(col("category").isNull())
        .groupBy("username")
        .agg(
            F.sum("n").alias("n_ratings"),
            weighted_mean(col("rating"), col("n")).alias("mean_rating"),
        )
    )
    return (
        lookup(mention_counts, means, "username")
        .filter(col("rating") >= col("mean_rating"))
        .groupBy("username", "n_ratings", "mean_rating", "category")
        .agg(F.sum("n").alias("n"))
    )
