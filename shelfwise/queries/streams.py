"""Queries that return each streaming job's output after all input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.queries import shared_sql as sql
from shelfwise.queries.shop import Shop
from shelfwise.streaming import answers, review_feed, review_files


def stream_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rating count, mean rating and file count from the CSV stream."""
    store = Shop(spark, data_dir).replay(
        review_files.follow_review_files, "review_files"
    )
    return store.read("product_totals").select(
        "asins", "n_ratings", "mean_rating", "n_files"
    )


STREAM_REVIEW_FILES_SQL = f"""WITH {sql.RECORDS}
SELECT asins, count(*) AS n_ratings, avg(rating) AS mean_rating, count(DISTINCT file_id) AS n_files
FROM ({sql.select_ratings("records", "file_id")}) GROUP BY ALL"""


def stream_feed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated feed messages, each accepted as a rating or quarantined."""
    store = Shop(spark, data_dir).replay(review_feed.follow_feed_ratings, "review_feed")
    return store.read("ratings").unionByName(
        store.read("quarantine").drop("reviews_rating")
    )


STREAM_FEED_RATINGS_SQL = f"""
SELECT DISTINCT message_id, received_at, reviews_username AS username, asins,
       CASE WHEN status = 'accepted' THEN TRY_CAST(reviews_rating AS DOUBLE) END AS rating, status
FROM (SELECT *, CASE WHEN reviews_username IS NULL THEN 'no_user'
                     WHEN asins IS NULL THEN 'no_product'
                     WHEN reviews_rating IS NULL THEN 'no_rating'
                     WHEN NOT {sql.IS_VALID_RATING} THEN 'bad_rating'
                     ELSE 'accepted' END AS status
      FROM review_feed)"""


def stream_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most-rated products, updated incrementally from the feed."""
    store = Shop(spark, data_dir).replay(
        review_feed.follow_most_rated, "reviews", "review_feed"
    )
    return store.read("pool").select("asins", "rank", "n_ratings", "n_new")


STREAM_MOST_RATED_SQL = f"""WITH {sql.RATINGS}, {sql.FEED_RATINGS}
SELECT asins, row_number() OVER (ORDER BY count(*) DESC, asins)::INTEGER AS rank,
       count(*) AS n_ratings, count(message_id) AS n_new
FROM (SELECT asins, message_id FROM feed_ratings UNION ALL SELECT asins, NULL FROM ratings)
GROUP BY asins QUALIFY rank <= 100"""


def stream_daily_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating aggregates by product and review date, including all late-arriving data."""
    store = Shop(spark, data_dir).replay(
        review_feed.follow_daily_ratings, "review_feed"
    )
    return store.read("daily_ratings")


STREAM_DAILY_PRODUCT_RATINGS_SQL = rf"""WITH {sql.FEED_RATINGS},
dated AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_day,
           TRY_CAST(regexp_extract(reviews_date, '^\d\d\d\d-\d\d-\d\d') AS DATE) AS stated_day,
           if(year(stated_day) > 0, stated_day, received_day) AS review_day
    FROM feed_ratings)
SELECT review_day, asins, count(*) AS n_ratings, avg(rating) AS mean_rating,
       max(received_day - review_day)::INTEGER AS max_delay_days
FROM dated GROUP BY ALL"""


def stream_interest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed user's mean rating and liked categories, recomputed as the mean changes."""
    job = review_feed.follow_interest_profiles
    return Shop(spark, data_dir).replay(job, "reviews", "review_feed").read("profiles")


STREAM_INTEREST_PROFILES_SQL = f"""WITH {sql.FEED_RATINGS}, ratings AS (FROM feed_ratings),
{sql.CATALOG}, {sql.LIKED}, {sql.VECTORS}, {sql.PROFILES}
SELECT * FROM profiles"""


def stream_questionnaire_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new user's questionnaire progress, updated as answers arrive."""
    return (
        Shop(spark, data_dir)
        .replay(answers.follow_questionnaires, "answers")
        .read("progress")
    )


STREAM_QUESTIONNAIRE_PROGRESS_SQL = f"""WITH {sql.SEED_RATINGS}
SELECT username, n_asked, count(rating) AS n_rated, n_invalid, avg(rating) AS mean_rating,
       count(rating) >= 5 AS finished
FROM (SELECT username, count(DISTINCT asins) AS n_asked,
             count(DISTINCT answer_id) FILTER (NOT {sql.IS_VALID_ANSWER}) AS n_invalid
      FROM answers GROUP BY username)
LEFT JOIN seeds USING (username) GROUP BY username, n_asked, n_invalid"""


def stream_new_user_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per new user from existing users' interests as answers arrive."""
    store = Shop(spark, data_dir).replay(answers.follow_new_users, "reviews", "answers")
    return answers.read_current_recommendations(store)


STREAM_NEW_USER_RECOMMEND_SQL = f"""WITH {sql.INTERESTS}, {sql.SEED_RATINGS},
queries AS (
    WITH ratings AS (FROM seeds), {sql.LIKED}, {sql.VECTORS}
    SELECT username AS query_user, category, n FROM vectors),
{sql.SIMILARITIES}, {sql.build_neighbors_cte("root_overlap", include_self=False)}, {sql.SCORES},
{sql.recommended(unless_in="seeds")}
SELECT * EXCLUDE (liked_by) FROM recommended"""
