"""Popularity-based recommendations: overall, per category, and as a cold-start fallback."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    asc,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    size,
)

from shelfwise.operators.catalog import with_details, with_names
from shelfwise.operators.ratings import with_user_mean
from shelfwise.scaling import (
    lookup,
    materialize,
    get_target_parallelism,
    top_n_overall,
    top_n_per_group,
    with_row_index,
)

POOL_SIZE = 100
# Number of top products to broadcast, so that nearly all users need no join to the full ranking.
BEST_SELLER_LIMIT = 1000


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Count the ratings per product as ``n_ratings``, including duplicates."""
    return ratings.groupBy("asins").agg(count("*").alias("n_ratings"))


def most_rated(counts: DataFrame, n: int = POOL_SIZE) -> DataFrame:
    """Return the top ``n`` products by ``n_ratings``, with their ``rank``."""
    return top_n_overall(counts, _popularity_order(), n)


def most_rated_with_names(
    ratings: DataFrame, catalog: DataFrame, n: int = POOL_SIZE
) -> DataFrame:
    """Return the ``n`` most rated products with their names.

    Products missing from the catalog are dropped, leaving gaps in ``rank``.
    """
    pool = most_rated(rating_counts(ratings), n)
    joined = catalog.join(broadcast(pool), "asins")
    return joined.select("asins", "rank", "product_name", "n_ratings")


def category_top_products(
    ratings: DataFrame, catalog: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products per category by number of liked ratings."""
    counts = (
        with_user_mean(ratings)
        .groupBy("asins")
        .agg(
            count_if(col("rating") >= col("mean_rating")).alias("n_liked"),
            count("*").alias("n_ratings"),
        )
    )
    candidates = with_details(counts.filter(col("n_liked") > 0), catalog).withColumn(
        "category", explode(array_distinct("categories"))
    )
    top_products = top_n_per_group(
        candidates, "category", [desc("n_liked"), "asins"], n
    )
    return top_products.select(
        "category", "rank", "asins", "product_name", "n_liked", "n_ratings"
    )


def popular_unseen(
    users: DataFrame,
    ratings: DataFrame,
    catalog: DataFrame,
    n: int = 10,
    best_sellers: int = BEST_SELLER_LIMIT,
) -> DataFrame:
    """Return the ``n`` most rated catalog products that each of ``users`` has not rated.

    The top ``best_sellers`` products are broadcast and cover every user with at least ``n`` of
    them unrated. The full catalog is ranked only if some user is not covered.
    """
    best_sellers = max(best_sellers, n)
    products = with_names(rating_counts(ratings), catalog)
    top_products = top_n_overall(
        products, _popularity_order(), best_sellers
    ).withColumnRenamed("rank", "place")
    top_products = broadcast(materialize(top_products))
    rated = ratings.join(top_products, "asins").select("username", "place")
    rated_ranks = materialize(
        users.select("username", lit(True).alias("wanted"))
        .filter(col("username").isNotNull())
        .unionByName(rated, allowMissingColumns=True)
        .groupBy("username")
        .agg(collect_set("place").alias("rated"), F.max("wanted").alias("wanted"))
        .filter("wanted")
    )
    search_depth = size("rated") + n
    unrated_ranks = F.slice(array_except(sequence(lit(1), search_depth), "rated"), 1, n)
    recommendations = (
        rated_ranks.filter(search_depth <= best_sellers)
        .select("username", posexplode(unrated_ranks).alias("index", "place"))
        .join(top_products, "place")
        .withColumn("rank", col("index") + 1)
    )
    columns = ["username", "rank", *products.columns]
    heavy_raters = rated_ranks.filter(search_depth > best_sellers).select("username")
    if heavy_raters.isEmpty():
        return recommendations.select(*columns)
    fallback_recommendations = _top_unrated_products(
        lookup(ratings, heavy_raters, "username"), products, n
    )
    return recommendations.select(*columns).unionByName(
        fallback_recommendations.select(*columns)
    )


def _top_unrated_products(ratings: DataFrame, products: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` unrated products from the full ranking.

    For a user who rated m products, only the first m + n positions need to be searched.
    """
    chunk_size = 1024
    rated = ratings.select("username", "asins").distinct()
    search_bounds = rated.groupBy("username").agg((count("*") + n - 1).alias("last"))
    chunk_starts = sequence(lit(0), "last", lit(chunk_size).cast("long"))
    positions = sequence("start", least(col("start") + chunk_size - 1, "last"))
    user_positions = (
        search_bounds.withColumn("start", explode(chunk_starts))
        .repartition(get_target_parallelism(ratings.sparkSession), "username", "start")
        .select("username", explode(positions).alias("position"))
    )
    candidates = lookup(
        user_positions, with_row_index(products, _popularity_order()), "position"
    )
    unrated = candidates.join(rated, ["username", "asins"], "left_anti")
    return top_n_per_group(unrated, "username", ["position"], n)


def _popularity_order() -> list[Column]:
    return [desc("n_ratings"), asc("asins")]
