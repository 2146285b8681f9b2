"""Onboarding questionnaire that collects a new user's first ratings, the *seed ratings*."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwise.functions.hashing import DEFAULT_SEED
from shelfwise.functions.parsing import answer_stars
from shelfwise.scaling import materialize

QUESTIONNAIRE_SIZE = 5


def sample_questionnaire(
    pool: DataFrame, size: int = QUESTIONNAIRE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` products uniformly from the pool, deterministically for a given seed."""
    return pool.orderBy(xxhash64(lit(seed), "asins"), "asins").limit(size)


def sample_user_questionnaires(
    users: DataFrame,
    pool: DataFrame,
    size: int = QUESTIONNAIRE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``size`` products independently for each user.

    ``pool`` is a ranking from ``most_rated_with_names``. Its ranks are sorted per user by a hash of
    the seed, username and rank, so sampling needs no shuffle.
    """
    pool = materialize(pool)
    ranks = lit([row.rank for row in pool.select("rank").collect()]).cast("array<int>")

    def build_sort_key(rank: Column) -> Column:
        return struct(
            xxhash64(lit(seed), "username", rank).alias("lot"), rank.alias("rank")
        )

    sampled_ranks = F.slice(sort_array(transform(ranks, build_sort_key)), 1, size)[
        "rank"
    ]
    return (
        users.select("username", posexplode(sampled_ranks).alias("index", "rank"))
        .join(broadcast(pool), "rank")
        .select(
            "username", (col("index") + 1).alias("position"), "asins", "product_name"
        )
    )


def find_new_users(feed: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the users who appear in the feed but have no stored rating."""
    feed_users = (
        feed.select(col("reviews_username").alias("username")).dropna().distinct()
    )
    return feed_users.join(
        ratings.select("username").distinct(), "username", "left_anti"
    )


def question_outcomes(answers: DataFrame) -> DataFrame:
    """Return the first valid ``rating``, its ``attempt`` and ``n_invalid`` per user and product.

    ``rating`` is null until a valid answer arrives. Supports batch and streaming DataFrames.
    """
    parsed = answers.withColumn("rating", answer_stars(col("answer")))
    is_valid = col("rating").isNotNull()
    sort_key = struct("attempt", "answered_at", "answer_id", "rating")
    outcomes = parsed.groupBy("username", "asins").agg(
        F.min(when(is_valid, sort_key)).alias("first"),
        count_if(~is_valid).alias("n_invalid"),
    )
    return outcomes.select(
        "username", "asins", "first.rating", "first.attempt", "n_invalid"
    )


def extract_seed_ratings(outcomes: DataFrame) -> DataFrame:
    """Extract the seed ratings from the output of :func:`question_outcomes`."""
    return outcomes.filter(col("rating").isNotNull()).drop("n_invalid")


def seed_ratings(answers: DataFrame) -> DataFrame:
    """Return each user's first valid answer per product, as ``rating`` and ``attempt``."""
    return extract_seed_ratings(question_outcomes(answers))


def invalid_answers(answers: DataFrame) -> DataFrame:
    """Return the distinct answers that are not an integer star rating from 1 to 5."""
    return answers.filter(answer_stars(col("answer")).isNull()).distinct()


def questionnaire_progress(
    outcomes: DataFrame, size: int = QUESTIONNAIRE_SIZE
) -> DataFrame:
    """Aggregate :func:`question_outcomes` per user; ``finished`` requires ``size`` seed ratings."""
    return outcomes.groupBy("username").agg(
        count("*").alias("n_asked"),
        count("rating").alias("n_rated"),
        F.sum("n_invalid").alias("n_invalid"),
        avg("rating").alias("mean_rating"),
        (count("rating") >= size).alias("finished"),
    )
