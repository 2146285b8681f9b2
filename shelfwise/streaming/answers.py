"""Streaming jobs for new users' questionnaire answers. Each ``answer_id`` is counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, inline, sort_array, struct
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.interests import interest_vectors, query_vectors
from shelfwise.operators.neighbor_products import recommend_from_neighbors
from shelfwise.operators.neighbors import (
    NEIGHBORS_EXCLUDING_SELF,
    NeighborIndex,
    NeighborSettings,
)
from shelfwise.operators.onboarding import (
    QUESTIONNAIRE_SIZE,
    question_outcomes,
    questionnaire_progress,
    seed_ratings,
)
from shelfwise.operators.ratings import liked_ratings
from shelfwise.plans.export import ReviewExport
from shelfwise.scaling import lookup
from shelfwise.sources import schemas
from shelfwise.sources.store import Transaction, Store
from shelfwise.sources.tables import stream_table
from shelfwise.streaming.runner import start_stream

QUESTION_KEYS = ("username", "asins")


def follow_questionnaires(
    spark: SparkSession,
    answers: str,
    output: str,
    size: int = QUESTIONNAIRE_SIZE,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each new user's ``seed_ratings`` and questionnaire ``progress``.

    ``seed_ratings`` has one row per question asked, with a null rating until a valid answer
    arrives. The earliest answer takes precedence, even if it arrives out of order.
    """

    def update_progress(batch_df: DataFrame, txn: Transaction) -> None:
        outcomes = _upsert_seed_ratings(batch_df, txn)
        txn.upsert("progress", questionnaire_progress(outcomes, size), ["username"])

    answer_stream = stream_table(spark, answers, schemas.ANSWERS).dropDuplicates(
        ["answer_id"]
    )
    return start_stream(
        question_outcomes(answer_stream),
        Store(spark, output),
        update_progress,
        interval,
    )


def follow_new_users(
    spark: SparkSession,
    reviews: str,
    answers: str,
    output: str,
    settings: NeighborSettings = NEIGHBORS_EXCLUDING_SELF,
    n: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Update new users' recommendations as answers arrive, using interests from ``reviews``.

    ``lists`` has one row per user, which is overwritten when their seed ratings change. Read it
    with :func:`read_current_recommendations`.
    """
    store = Store(spark, output)
    if "vectors" not in store.snapshot():
        export = ReviewExport(spark, reviews)
        with store.commit() as txn:
            txn.replace_all(catalog=export.catalog, liked=export.liked)
            txn.replace(
                "vectors", interest_vectors(txn.read("liked"), txn.read("catalog"))
            )
    catalog = store.read("catalog")
    liked = store.read("liked")
    index = NeighborIndex(store.read("vectors"), settings)

    def upsert_recommendations(batch_df: DataFrame, txn: Transaction) -> None:
        seeds = _upsert_seed_ratings(batch_df, txn)
        neighbors = index.nearest(
            query_vectors(interest_vectors(liked_ratings(seeds), catalog))
        )
        top_n = recommend_from_neighbors(neighbors, liked, catalog, n, seen=seeds)
        entry = struct("rank", "asins", "product_name", "score")
        product_lists = top_n.groupBy("username").agg(
            sort_array(collect_list(entry)).alias("products")
        )
        affected_users = seeds.select("username").distinct()
        txn.upsert(
            "lists",
            affected_users.join(product_lists, "username", "left"),
            ["username"],
        )

    # Redelivery cannot change which answer is earliest, so no deduplication state is needed.
    answer_stream = stream_table(spark, answers, schemas.ANSWERS)
    return start_stream(
        seed_ratings(answer_stream), store, upsert_recommendations, interval
    )


def read_current_recommendations(store: Store) -> DataFrame:
    """Return the recommendations from :func:`follow_new_users`, one row per user and rank."""
    return store.read("lists").select("username", inline("products"))


def _upsert_seed_ratings(batch_df: DataFrame, txn: Transaction) -> DataFrame:
    """Upsert the batch into ``seed_ratings`` and return all rows for the affected users."""
    affected_users = (
        txn.upsert("seed_ratings", batch_df, QUESTION_KEYS)
        .select("username")
        .distinct()
    )
    return lookup(txn.read("seed_ratings"), affected_users, "username", "left_semi")
