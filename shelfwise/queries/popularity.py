"""Exact and approximate popularity queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import catalog, co_likes, onboarding, popularity, sketches
from shelfwise.queries import shared_sql as sql
from shelfwise.queries.shop import Shop


def product_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings for each product."""
    return popularity.rating_counts(Shop(spark, data_dir).ratings)


PRODUCT_RATING_COUNTS_SQL = (
    f"WITH {sql.RATINGS}, {sql.RATING_COUNTS} SELECT * FROM counts"
)


def product_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical name and rating count of each rated catalog product."""
    shop = Shop(spark, data_dir)
    return catalog.with_names(popularity.rating_counts(shop.ratings), shop.catalog)


PRODUCT_NAME_LOOKUP_SQL = f"""WITH {sql.RATINGS}, {sql.CATALOG}, {sql.RATING_COUNTS}
SELECT asins, product_name, n_ratings FROM counts JOIN catalog USING (asins)"""


def most_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 products by rating count, with ranks and names."""
    shop = Shop(spark, data_dir)
    return popularity.most_rated_with_names(shop.ratings, shop.catalog)


MOST_RATED_PRODUCTS_SQL = f"""WITH {sql.RATINGS}, {sql.CATALOG}, {sql.RATING_COUNTS}
SELECT asins, rank, product_name, n_ratings
FROM (SELECT *, row_number() OVER (ORDER BY n_ratings DESC, asins)::INTEGER AS rank FROM counts)
JOIN catalog USING (asins) WHERE rank <= 100"""


def seed_product_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five of the 100 most rated products separately for each new user's questionnaire."""
    shop = Shop(spark, data_dir)
    candidates = popularity.most_rated_with_names(shop.ratings, shop.catalog)
    new_users = onboarding.find_new_users(shop.feed, shop.ratings)
    return onboarding.sample_user_questionnaires(new_users, candidates)


def popular_unseen_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most rated products that each existing or target user has not rated."""
    shop = Shop(spark, data_dir)
    users = shop.users.unionByName(shop.waiting_users.select("username"))
    return popularity.popular_unseen(users, shop.ratings, shop.catalog)


POPULAR_UNSEEN_FALLBACK_SQL = f"""WITH {sql.RATINGS}, {sql.CATALOG}, {sql.RATING_COUNTS},
users AS (
    SELECT reviews_username AS username FROM reviews UNION SELECT username FROM target_users),
ranking AS (
    SELECT *, row_number() OVER (ORDER BY n_ratings DESC, asins) AS place
    FROM counts JOIN catalog USING (asins)),
within_reach AS (
    SELECT username, unnest(generate_series(1, count(asins) + 10)) AS place
    FROM users LEFT JOIN ratings USING (username) WHERE username IS NOT NULL GROUP BY username)
SELECT username, row_number() OVER (PARTITION BY username ORDER BY place)::INTEGER AS rank,
       asins, product_name, n_ratings
FROM within_reach JOIN ranking USING (place) ANTI JOIN ratings USING (username, asins)
QUALIFY rank <= 10"""


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most liked products in each category."""
    shop = Shop(spark, data_dir)
    return popularity.category_top_products(shop.ratings, shop.catalog)


CATEGORY_TOP_PRODUCTS_SQL = f"""WITH {sql.RATINGS}, {sql.CATALOG}, {sql.LIKED}, {sql.RATING_COUNTS}
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY n_liked DESC, asins)::INTEGER AS rank,
       asins, product_name, n_liked, n_ratings
FROM (SELECT DISTINCT asins, product_name, unnest(categories) AS category FROM catalog)
JOIN (SELECT asins, count(*) AS n_liked FROM liked GROUP BY ALL) USING (asins)
JOIN counts USING (asins)
QUALIFY rank <= 10"""


def co_liked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the ten products most often liked by the same users."""
    return co_likes.co_liked_products(Shop(spark, data_dir).liked)


CO_LIKED_PRODUCTS_SQL = f"""WITH {sql.RATINGS}, {sql.LIKED},
likes AS (SELECT DISTINCT username, asins FROM liked)
SELECT a.asins,
       row_number() OVER (PARTITION BY a.asins ORDER BY count(*) DESC, b.asins)::INTEGER AS rank,
       b.asins AS other_asins, count(*) AS n_users
FROM likes a JOIN likes b ON a.username = b.username AND a.asins <> b.asins
GROUP BY a.asins, b.asins QUALIFY rank <= 10"""


def approx_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 100 most rated products, with count errors within 0.01% of total ratings."""
    return sketches.estimate_most_rated(Shop(spark, data_dir).ratings)


def approx_category_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated, and who liked, each category."""
    shop = Shop(spark, data_dir)
    return sketches.estimate_category_audience(shop.ratings, shop.catalog)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of rating counts per user and per product, to assess sparsity and skew."""
    return sketches.estimate_activity_quantiles(Shop(spark, data_dir).ratings)
