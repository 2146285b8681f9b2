"""Streaming jobs for the review feed, deduplicated by ``message_id`` with no lateness limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, datediff, lit, when
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.parsing import leading_day, utc_day
from shelfwise.functions.validation import first_failed_check, rating_checks
from shelfwise.operators.interests import (
    COUNT_KEYS,
    merge_mention_counts,
    interest_profiles,
    count_mentions_by_rating,
)
from shelfwise.operators.popularity import POOL_SIZE, most_rated, rating_counts
from shelfwise.operators.ratings import extract_ratings
from shelfwise.plans.export import ReviewExport
from shelfwise.scaling import materialize
from shelfwise.sources import schemas
from shelfwise.sources.store import Transaction, Store
from shelfwise.sources.tables import stream_table
from shelfwise.streaming.runner import start_stream


def follow_feed_ratings(
    spark: SparkSession, feed: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append each message exactly once to ``ratings``, or to ``quarantine`` with a reason."""
    failed_check = first_failed_check(rating_checks())
    messages = stream_table(spark, feed, schemas.REVIEW_FEED).select(
        "message_id",
        "received_at",
        col("reviews_username").alias("username"),
        "asins",
        when(failed_check.isNull(), col("reviews_rating").try_cast("double")).alias(
            "rating"
        ),
        coalesce(failed_check, lit("accepted")).alias("status"),
        "reviews_rating",
    )

    def route_messages(batch_df: DataFrame, txn: Transaction) -> None:
        batch_df = materialize(batch_df)
        is_accepted = col("status") == "accepted"
        txn.append("ratings", batch_df.filter(is_accepted).drop("reviews_rating"))
        txn.append("quarantine", batch_df.filter(~is_accepted))

    deduplicated = messages.dropDuplicates(["message_id"])
    return start_stream(deduplicated, Store(spark, output), route_messages, interval)


def follow_most_rated(
    spark: SparkSession,
    reviews: str,
    feed: str,
    output: str,
    n: int = POOL_SIZE,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the most rated products to ``pool`` per batch, with initial counts from ``reviews``.

    Counts never decrease, so only products in the previous pool or the batch need to be ranked.
    """
    store = Store(spark, output)
    if "pool" not in store.snapshot():
        with store.commit() as txn:
            counts = rating_counts(ReviewExport(spark, reviews).ratings)
            counts = txn.replace("starting_counts", counts)
            txn.replace(
                "pool", most_rated(counts.withColumn("n_new", lit(0).cast("long")), n)
            )

    def publish_pool(batch_df: DataFrame, txn: Transaction) -> None:
        total = coalesce("n_ratings", lit(0)) + col("n_new")
        updated_counts = batch_df.join(txn.read("starting_counts"), "asins", "left")
        candidates = (
            updated_counts.withColumn("n_ratings", total)
            .unionByName(txn.read("pool").drop("rank"))
            .groupBy("asins")
            .agg(F.max("n_ratings").alias("n_ratings"), F.max("n_new").alias("n_new"))
        )
        txn.replace("pool", most_rated(candidates, n))

    new_counts = rating_counts(_read_feed_ratings(spark, feed)).toDF("asins", "n_new")
    return start_stream(new_counts, store, publish_pool, interval)


def follow_daily_ratings(
    spark: SparkSession, feed: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate ``daily_ratings`` by product and review date, updating past days for late data.

    Reviews without a valid date fall back to the date they were received.
    """
    received_day = utc_day(col("received_at"))
    review_day = coalesce(leading_day(col("reviews_date")), received_day)
    keys = ["review_day", "asins"]
    daily_ratings = (
        _read_feed_ratings(spark, feed, "received_at", "reviews_date")
        .withColumn("review_day", review_day)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_ratings"),
            avg("rating").alias("mean_rating"),
            F.max(datediff(received_day, "review_day")).alias("max_delay_days"),
        )
    )

    def upsert_daily_ratings(batch_df: DataFrame, txn: Transaction) -> None:
        txn.upsert("daily_ratings", batch_df, keys)

    return start_stream(
        daily_ratings, Store(spark, output), upsert_daily_ratings, interval
    )


def follow_interest_profiles(
    spark: SparkSession,
    reviews: str,
    feed: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one up-to-date row in ``profiles`` for each user in the feed.

    A new rating changes the user's mean, so all their ratings are re-evaluated from ``tallies``,
    whose size is independent of their rating count. Categories come from ``reviews``.
    """
    store = Store(spark, output)
    if "catalog" not in store.snapshot():
        store.publish("catalog", ReviewExport(spark, reviews).catalog)

    def update_profiles(ratings: DataFrame, txn: Transaction) -> None:
        mention_counts = count_mentions_by_rating(
            txn.append("ratings", ratings), txn.read("catalog")
        )
        if "tallies" in txn:
            mention_counts = merge_mention_counts(txn.read("tallies"), mention_counts)
        mention_counts = txn.upsert("tallies", mention_counts, COUNT_KEYS)
        txn.upsert("profiles", interest_profiles(mention_counts), ["username"])

    return start_stream(
        _read_feed_ratings(spark, feed), store, update_profiles, interval
    )


def _read_feed_ratings(
    spark: SparkSession, feed: str, *extra_columns: str
) -> DataFrame:
    messages = stream_table(spark, feed, schemas.REVIEW_FEED)
    return extract_ratings(
        messages, keep=["message_id", *extra_columns]
    ).dropDuplicates(["message_id"])
