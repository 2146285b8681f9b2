"""Extract ratings from raw reviews, normalize them per user, and split them for training."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    assert_true,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from shelfwise.functions.arithmetic import weighted_mean
from shelfwise.functions.hashing import DEFAULT_SEED, hash_bucket, in_hash_sample
from shelfwise.functions.validation import (
    all_failed_checks,
    first_failed_check,
    any_check_failed,
    listing_checks,
    rating_checks,
)
from shelfwise.scaling import lookup, materialize_lookup, collect_sorted_lists

TRAIN_FRACTION = 0.8


@dataclass(frozen=True)
class SplitSettings:
    """Train/test split settings for the factor model.

    If ``distinct`` is set, both splits are deduplicated on user, product and rating.
    """

    train_share: float = TRAIN_FRACTION
    split_seed: int = DEFAULT_SEED
    distinct: bool = False

    def apply(self, ratings: DataFrame) -> DataFrame:
        """Normalize by user means computed over the full dataset, then split."""
        split_df = split_ratings(
            normalize_ratings(ratings), self.train_share, self.split_seed
        )
        split_df = split_df.select("username", "asins", "rating", "normalized", "split")
        return split_df.distinct() if self.distinct else split_df

    def apply_to_counted(self, counted_ratings: DataFrame) -> DataFrame:
        """Split normalized, deduplicated ratings that carry their occurrence count in ``n``."""
        split_df = split_ratings(counted_ratings, self.train_share, self.split_seed)
        return split_df.withColumn("n", lit(1)) if self.distinct else split_df


DEFAULT_SPLIT = SplitSettings()


def extract_ratings(
    reviews: DataFrame,
    *,
    user_column: str = "reviews_username",
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one rating per review that has a user, a product and a finite decimal rating.

    ``user_column`` names the user key, for example ``id``. Invalid reviews are dropped, or fail
    the job if ``strict`` is set. The columns in ``keep`` are passed through.
    """
    checks = rating_checks(user_column)
    is_valid = ~any_check_failed(checks)
    if strict:
        review_json = to_json(struct(user_column, "asins", "reviews_rating"))
        message = concat_ws(
            " ", lit("Invalid review:"), first_failed_check(checks), review_json
        )
        is_valid = assert_true(is_valid, message).isNull()
    return reviews.filter(is_valid).select(
        col(user_column).alias("username"),
        "asins",
        col("reviews_rating").try_cast("double").alias("rating"),
        *keep,
    )


def rejected_reviews(reviews: DataFrame) -> DataFrame:
    """Return the full reviews that fail a rating or listing check, with all failure ``reasons``."""
    checks = rating_checks() | listing_checks()
    return reviews.filter(any_check_failed(checks)).withColumn(
        "reasons", all_failed_checks(checks)
    )


def union_ratings(ratings: DataFrame, seed_ratings: DataFrame) -> DataFrame:
    """Union review and questionnaire ratings, tagged by ``source``, without deduplicating."""
    columns = ["username", "asins", "rating"]
    review_ratings = ratings.select(*columns, lit("review").alias("source"))
    return review_ratings.unionByName(
        seed_ratings.select(*columns, lit("answer").alias("source"))
    )


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate on user, product and rating, counting occurrences in ``n_copies``."""
    return ratings.groupBy("username", "asins", "rating").agg(
        count("*").alias("n_copies")
    )


def user_means(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_rating`` for each user."""
    return ratings.groupBy("username").agg(
        count("*").alias("n_ratings"), weighted_mean(col("rating")).alias("mean_rating")
    )


def with_user_mean(ratings: DataFrame) -> DataFrame:
    """Add the user's ``mean_rating`` to every rating. The means are computed eagerly."""
    return lookup(
        ratings, materialize_lookup(user_means(ratings).drop("n_ratings")), "username"
    )


def normalize_ratings(ratings: DataFrame) -> DataFrame:
    """Add ``mean_rating`` and ``normalized`` (rating / mean) to correct for per-user rating
    bias. Users whose mean is 0 are dropped.
    """
    nonzero_mean_ratings = with_user_mean(ratings).filter(col("mean_rating") != 0)
    return nonzero_mean_ratings.withColumn(
        "normalized", try_divide("rating", "mean_rating")
    )


def liked_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings at or above their user's ``mean_rating``."""
    return with_user_mean(ratings).filter(col("rating") >= col("mean_rating"))


def split_ratings(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``split`` column, 'train' or 'test', based on a hash of the user and product.

    The split is deterministic across runs and jobs, and duplicate pairs cannot leak between sets.
    Ratings whose ``source`` is 'answer' always go to training, since a new user has no others.
    """
    is_train = in_hash_sample(train_fraction, seed, "username", "asins")
    if "source" in ratings.columns:
        is_train |= col("source") == "answer"
    return ratings.withColumn("split", when(is_train, "train").otherwise("test"))


def get_train_split(split_df: DataFrame) -> DataFrame:
    """Return the rows that :func:`split_ratings` assigned to the training set."""
    return split_df.filter(col("split") == "train").drop("split")


def get_test_split(split_df: DataFrame) -> DataFrame:
    """Return the rows that :func:`split_ratings` assigned to the test set."""
    return split_df.filter(col("split") == "test").drop("split")


def rating_histories(ratings: DataFrame) -> DataFrame:
    """Return one row per user with ``mean_rating`` and a sorted array of all their ``ratings``.

    Row size grows with the user's history; use :func:`rating_history_pages` for long histories.
    """
    histories = collect_sorted_lists(
        ratings, "username", struct("asins", "rating"), "ratings"
    )
    total = aggregate("ratings.rating", lit(0.0), lambda acc, rating: acc + rating)
    return histories.select(
        "username", (total / size("ratings")).alias("mean_rating"), "ratings"
    )


def rating_history_pages(ratings: DataFrame, page_size: int = 1000) -> DataFrame:
    """Hash-bucket each user's history into rows of approximately ``page_size`` entries.

    An entry is a distinct ``asins`` and ``rating`` with its ``n_copies``.
    """
    entries = distinct_ratings(ratings)
    user_stats = entries.groupBy("username").agg(
        ceil(count("*") / page_size).alias("n_pages"),
        weighted_mean(col("rating"), col("n_copies")).alias("mean_rating"),
    )
    page = hash_bucket(col("n_pages"), "asins", "rating").alias("page")
    return (
        lookup(entries, user_stats, "username")
        .groupBy("username", page, "mean_rating")
        .agg(
            sort_array(collect_list(struct("asins", "rating", "n_copies"))).alias(
                "ratings"
            )
        )
    )
