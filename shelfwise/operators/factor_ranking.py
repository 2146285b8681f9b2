"""Exact top-N ranking from a factor model, without scoring every user against every product."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, transform

from shelfwise.operators.catalog import filter_to_catalog
from shelfwise.operators.factorization import FactorModel
from shelfwise.operators.ratings import normalize_ratings
from shelfwise.search.index import VectorIndex
from shelfwise.search.measures import DenseCosine, DotProduct
from shelfwise.search.peers import PeerIndex


def recommend_products(
    model: FactorModel,
    n: int = 10,
    *,
    users: DataFrame | None = None,
    catalog: DataFrame | None = None,
    seen: DataFrame | None = None,
    damping: float = 0,
) -> DataFrame:
    """Return each user's top ``n`` products as ``username``, ``rank``, ``asins`` and ``score``.

    If given, ``users`` and ``catalog`` restrict the users and candidate products, and the pairs in
    ``seen`` are excluded. Products with very few ratings tend to get extreme scores; ``damping``
    scales the score of one with m ratings by m / (m + damping). Users not in the model get no rows.
    """
    shrinkage = col("n_ratings") / (col("n_ratings") + damping)
    target_users = model.users
    candidates = model.products.withColumn(
        "features", transform("features", lambda x: x * shrinkage)
    )
    if users is not None:
        target_users = target_users.join(
            users.select("username").distinct(), "username", "left_semi"
        )
    if catalog is not None:
        candidates = filter_to_catalog(candidates, catalog)
    return _rank_by_factors(model, target_users, candidates, n, seen)


def product_audience(
    model: FactorModel, n: int = 10, seen: DataFrame | None = None
) -> DataFrame:
    """Return each product's ``n`` highest-scoring users, excluding the pairs in ``seen``."""
    return _rank_by_factors(model, model.products, model.users, n, seen)


def similar_products(model: FactorModel, n: int = 10) -> DataFrame:
    """Return each product's ``n`` nearest neighbors by cosine similarity of their factors."""
    vectors = model.products.select("asins", "features").toDF("key", "values")
    peers = PeerIndex(vectors, DenseCosine(model.settings.rank), n).peers()
    return peers.drop("score").toDF("asins", "rank", "other_asins", "similarity")


def recommend_to_new_users(
    model: FactorModel, seed_ratings: DataFrame, n: int = 10
) -> DataFrame:
    """Recommend unrated products from seed ratings alone, without retraining.

    Each row includes the user's fitted ``features`` and ``n_used``, the count of seed ratings used.
    """
    fold_in_model = model.fold_in(normalize_ratings(seed_ratings))
    user_factors = fold_in_model.users.withColumnRenamed("n_ratings", "n_used")
    return recommend_products(fold_in_model, n, seen=seed_ratings).join(
        user_factors, "username"
    )


def _rank_by_factors(
    model: FactorModel,
    query_factors: DataFrame,
    item_factors: DataFrame,
    n: int,
    seen: DataFrame | None,
) -> DataFrame:
    query_key = query_factors.columns[0]
    item_key = item_factors.columns[0]
    queries = query_factors.select(query_key, "features").toDF("query", "values")
    items = item_factors.select(item_key, "features").toDF("item", "values")
    excluded = (
        None if seen is None else seen.select(query_key, item_key).toDF("query", "item")
    )
    matches = VectorIndex(items, DotProduct(model.settings.rank)).search(
        queries, n, excluded
    )
    return matches.drop("score").toDF(query_key, "rank", item_key, "score")
