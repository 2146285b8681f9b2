"""Queries that prepare ratings."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import keys, onboarding, ratings
from shelfwise.plans import audits, upkeep
from shelfwise.queries import shared_sql as sql
from shelfwise.queries.shop import Shop


def ratings_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed ratings with 32-bit user and product ids, preserving duplicates."""
    hashed = keys.with_hashed_ids(Shop(spark, data_dir).ratings)
    return hashed.select("username", "asins", "user_id", "product_id", "rating")


RATINGS_EXTRACT_SQL = f"""WITH {sql.RATINGS}
SELECT username, asins, {sql.build_string_hash_expr("username")} AS user_id,
       {sql.build_string_hash_expr("asins")} AS product_id, rating
FROM ratings"""


def listing_ratings_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed ratings using the listing id as the user key, for exports without usernames."""
    listing_ratings = ratings.extract_ratings(
        Shop(spark, data_dir).reviews, user_column="id"
    )
    return keys.with_hashed_ids(listing_ratings).withColumnRenamed("username", "id")


LISTING_RATINGS_EXTRACT_SQL = f"""
SELECT id, asins, TRY_CAST(reviews_rating AS DOUBLE) AS rating,
       {sql.build_string_hash_expr("id")} AS user_id, {sql.build_string_hash_expr("asins")} AS product_id
FROM reviews WHERE id IS NOT NULL AND asins IS NOT NULL AND {sql.IS_VALID_RATING}"""


def review_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return reviews that fail rating or product validation, with all reasons."""
    rejected = Shop(spark, data_dir).run(audits.quarantine_reviews, "reviews")
    return rejected.select(
        "id", "asins", "reviews_username", "reviews_rating", "reasons"
    )


REVIEW_REJECTS_SQL = f"""
SELECT id, asins, reviews_username, reviews_rating, list_filter([
    CASE WHEN reviews_username IS NULL THEN 'no_user' END,
    CASE WHEN asins IS NULL THEN 'no_product' END,
    CASE WHEN reviews_rating IS NULL THEN 'no_rating'
         WHEN NOT {sql.IS_VALID_RATING} THEN 'bad_rating' END,
    CASE WHEN product_name IS NULL THEN 'no_name' END,
    CASE WHEN primary_categories IS NULL THEN 'no_categories' END
], lambda reason: reason IS NOT NULL) AS reasons
FROM reviews WHERE len(reasons) > 0"""


def seed_ratings_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each new user's first valid answer for each product into a rating."""
    return onboarding.seed_ratings(Shop(spark, data_dir).answers)


SEED_RATINGS_VALIDATE_SQL = f"WITH {sql.SEED_RATINGS} SELECT * FROM seeds"


def ratings_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ratings from reviews and answers into the input table for both recommenders."""
    shop = Shop(spark, data_dir)
    return ratings.union_ratings(shop.ratings, onboarding.seed_ratings(shop.answers))


RATINGS_UNION_SQL = f"""WITH {sql.RATINGS}, {sql.SEED_RATINGS}
SELECT *, 'review' AS source FROM ratings
UNION ALL SELECT username, asins, rating, 'answer' FROM seeds"""


def ratings_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by user, product and rating, counting the occurrences of each combination."""
    return ratings.distinct_ratings(Shop(spark, data_dir).ratings)


RATINGS_DISTINCT_SQL = f"""WITH {sql.RATINGS}
SELECT *, count(*) AS n_copies FROM ratings GROUP BY ALL"""


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count and mean rating."""
    return ratings.user_means(Shop(spark, data_dir).ratings)


USER_MEAN_RATING_SQL = f"""WITH {sql.RATINGS}
SELECT username, count(*) AS n_ratings, avg(rating) AS mean_rating FROM ratings GROUP BY ALL"""


def user_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's full rating history and mean rating into one row."""
    return ratings.rating_histories(Shop(spark, data_dir).ratings)


USER_RATING_HISTORY_SQL = f"""WITH {sql.RATINGS}
SELECT username, avg(rating) AS mean_rating,
       list({{asins: asins, rating: rating}} ORDER BY asins, rating) AS ratings
FROM ratings GROUP BY ALL"""


def user_rating_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each user's full rating history to bound row size for highly active users."""
    return ratings.rating_history_pages(Shop(spark, data_dir).ratings)


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each rating by the user's mean to correct for per-user rating bias."""
    return ratings.normalize_ratings(Shop(spark, data_dir).ratings)


NORMALIZE_RATINGS_SQL = (
    f"WITH {sql.RATINGS}, {sql.NORMALIZED} SELECT * FROM normalized_ratings"
)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings roughly 80/20 into train and test sets, deterministically across runs and jobs."""
    return ratings.split_ratings(Shop(spark, data_dir).ratings)


TRAIN_TEST_SPLIT_SQL = f"""WITH {sql.RATINGS}
SELECT *, CASE WHEN {sql.IS_TRAIN_ROW} THEN 'train' ELSE 'test' END AS split FROM ratings"""


def liked_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings at or above the user's mean."""
    return Shop(spark, data_dir).liked


LIKED_RATINGS_SQL = f"WITH {sql.RATINGS}, {sql.LIKED} SELECT * FROM liked"


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest rating for each user-product pair and return the stored ratings."""
    return Shop(spark, data_dir).run(upkeep.update_ratings, "reviews", "review_feed")


RATINGS_UPSERT_SQL = f"""WITH {sql.RATINGS}, {sql.FEED_RATINGS},
latest AS (
    SELECT username, asins, rating FROM feed_ratings
    QUALIFY row_number() OVER (PARTITION BY username, asins
                               ORDER BY received_at DESC, message_id DESC) = 1)
SELECT *, 'kept' AS change FROM ratings ANTI JOIN latest USING (username, asins)
UNION ALL SELECT *, 'replaced' FROM latest SEMI JOIN ratings USING (username, asins)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN ratings USING (username, asins)"""
