"""Cold-start jobs: build a questionnaire of popular products and recommend from the answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwise.functions.hashing import DEFAULT_SEED
from shelfwise.operators.catalog import with_details
from shelfwise.operators.evaluation import actual_vs_predicted
from shelfwise.operators.factor_ranking import recommend_products
from shelfwise.operators.factorization import DEFAULT_ALS, AlsSettings, fit_factors
from shelfwise.operators.interests import Interests, query_vectors
from shelfwise.operators.neighbor_products import recommend_from_neighbors
from shelfwise.operators.neighbors import (
    DEFAULT_NEIGHBORS,
    NeighborSettings,
    nearest_users,
)
from shelfwise.operators.onboarding import QUESTIONNAIRE_SIZE, sample_questionnaire
from shelfwise.operators.popularity import most_rated_with_names
from shelfwise.operators.ratings import (
    DEFAULT_SPLIT,
    SplitSettings,
    get_train_split,
    union_ratings,
)
from shelfwise.plans.intake import (
    DEFAULT_INGEST_SETTINGS,
    IngestSettings,
    ingest_answers,
    ingest_reviews,
)
from shelfwise.sources.store import Store


def build_questionnaire(
    spark: SparkSession,
    review_files: str,
    output: str,
    size: int = QUESTIONNAIRE_SIZE,
    seed: int = DEFAULT_SEED,
    rules: IngestSettings = DEFAULT_INGEST_SETTINGS,
) -> DataFrame:
    """Sample a questionnaire from the 100 most rated products in the review CSV files.

    Publishes the ``pool`` and the sampled ``questionnaire``. Returns the pool, with ``asked``
    flagging the sampled products.
    """
    with Store(spark, output).commit() as txn:
        ingested = ingest_reviews(txn, review_files, rules)
        pool = txn.replace(
            "pool", most_rated_with_names(ingested.ratings, ingested.catalog)
        )
        questionnaire = txn.replace(
            "questionnaire", sample_questionnaire(pool, size, seed)
        )
    asked_flags = questionnaire.select("asins", lit(True).alias("asked"))
    return pool.join(asked_flags, "asins", "left").fillna(False)


def run_model_recommender(
    spark: SparkSession,
    review_files: str,
    answers: str,
    output: str,
    settings: AlsSettings = DEFAULT_ALS,
    n: int = 10,
    rules: IngestSettings = DEFAULT_INGEST_SETTINGS,
    splitting: SplitSettings = DEFAULT_SPLIT,
) -> DataFrame:
    """Train the factor model on review CSV files and answers, and recommend products to new users.

    Publishes, in one commit, the ingested and rejected input, the ``questionnaire``, the model's
    ``factors``, the ``held_out_predictions`` and the returned ``recommendations``.
    """
    with Store(spark, output).commit() as txn:
        ingested = ingest_reviews(txn, review_files, rules)
        answer_ratings = ingest_answers(txn, answers)
        pool = most_rated_with_names(ingested.ratings, ingested.catalog)
        txn.replace("questionnaire", sample_questionnaire(pool, seed=settings.seed))

        split_df = splitting.apply(union_ratings(ingested.ratings, answer_ratings))
        model = fit_factors(get_train_split(split_df), settings).write(txn)
        txn.replace("held_out_predictions", actual_vs_predicted(model, split_df))
        recommendations = recommend_products(
            model, n, users=answer_ratings, catalog=ingested.catalog
        )
        return txn.replace(
            "recommendations", with_details(recommendations, ingested.catalog)
        )


def run_neighbor_recommender(
    spark: SparkSession,
    review_files: str,
    answers: str,
    output: str,
    settings: NeighborSettings = DEFAULT_NEIGHBORS,
    n: int = 10,
    rules: IngestSettings = DEFAULT_INGEST_SETTINGS,
) -> DataFrame:
    """Ingest review CSV files and answers, and recommend products liked by new users' neighbors.

    Publishes, in one commit, the ingested and rejected input, the new users' ``neighbors`` and
    the returned ``recommendations``.
    """
    with Store(spark, output).commit() as txn:
        ingested = ingest_reviews(txn, review_files, rules)
        answer_ratings = ingest_answers(txn, answers)
        interests = Interests.build(
            union_ratings(ingested.ratings, answer_ratings), ingested.catalog
        )
        queries = query_vectors(interests.vectors, answer_ratings)
        neighbors = txn.replace(
            "neighbors", nearest_users(queries, interests.vectors, settings)
        )
        recommendations = recommend_from_neighbors(
            neighbors, interests.liked, interests.catalog, n
        )
        return txn.replace("recommendations", recommendations.drop("n_neighbors"))
