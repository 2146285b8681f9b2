"""Queries about the categories that users like."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import interests
from shelfwise.plans import audience, upkeep
from shelfwise.queries import shared_sql as sql
from shelfwise.queries.shop import Shop


def liked_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each liked rating to its product's category list."""
    shop = Shop(spark, data_dir)
    return interests.liked_categories(shop.liked, shop.catalog)


LIKED_CATEGORIES_SQL = f"""WITH {sql.INTERESTS}
SELECT username, asins, categories FROM liked JOIN catalog USING (asins)"""


def user_category_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each liked rating into one row per category, preserving duplicates."""
    shop = Shop(spark, data_dir)
    return interests.category_mentions(shop.liked, shop.catalog)


USER_CATEGORY_EXPLODE_SQL = f"WITH {sql.INTERESTS} SELECT * FROM mentions"


def user_interest_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the category lists of liked products into one row per user."""
    shop = Shop(spark, data_dir)
    return interests.interest_lists(shop.liked, shop.catalog)


USER_INTEREST_LISTS_SQL = f"""WITH {sql.INTERESTS}
SELECT username, list(categories ORDER BY categories) AS category_lists
FROM liked JOIN catalog USING (asins) GROUP BY ALL"""


def user_interest_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the category lists of each user's liked products, paginated to bound row size."""
    shop = Shop(spark, data_dir)
    return interests.interest_list_pages(shop.liked, shop.catalog)


def user_interest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each category among each user's liked products."""
    return Shop(spark, data_dir).vectors


USER_INTEREST_VECTORS_SQL = f"WITH {sql.INTERESTS} SELECT * FROM vectors"


def vector_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interest vectors of the target users."""
    shop = Shop(spark, data_dir)
    vectors = interests.interest_vectors_for_users(
        shop.waiting_users, shop.ratings, shop.catalog
    )
    return interests.query_vectors(vectors)


VECTOR_LOOKUP_SQL = (
    f"WITH {sql.INTERESTS}, {sql.TARGET_USER_QUERIES} SELECT * FROM queries"
)


def interest_vectors_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored interest vectors from the feed and return the changed entries."""
    return Shop(spark, data_dir).run(
        upkeep.update_interest_vectors, "reviews", "review_feed"
    )


INTEREST_VECTORS_REFRESH_SQL = f"""WITH {sql.CATALOG}, {sql.FEED_RATINGS},
old AS (WITH {sql.RATINGS}, {sql.LIKED}, {sql.VECTORS} SELECT * FROM vectors),
new AS (
    WITH ratings AS ({sql.select_ratings("reviews")}
                     UNION ALL SELECT username, asins, rating FROM feed_ratings),
    {sql.LIKED}, {sql.VECTORS} SELECT * FROM vectors)
SELECT username, category, coalesce(old.n, 0) AS n_before, coalesce(new.n, 0) AS n_after
FROM old FULL JOIN new USING (username, category) WHERE n_before <> n_after"""


def interest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments with similar interests."""
    return Shop(spark, data_dir).run(audience.publish_segments, "reviews")
