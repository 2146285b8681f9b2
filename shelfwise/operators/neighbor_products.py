"""User-based collaborative filtering: recommend products that a user's neighbors liked.

A product's ``score`` is the mean of the neighbors' liked ratings of it, weighted by similarity.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sequence,
    sort_array,
)

from shelfwise.functions.arithmetic import weighted_mean
from shelfwise.functions.hashing import hash_bucket
from shelfwise.operators.catalog import filter_to_catalog, with_names
from shelfwise.operators.interests import Interests, query_vectors
from shelfwise.operators.neighbors import (
    NEIGHBORS_EXCLUDING_SELF,
    NeighborIndex,
    NeighborSettings,
)
from shelfwise.operators.shortlists import (
    top_products_by_score,
    recommend_from_shortlists,
)
from shelfwise.scaling import (
    is_broadcast_size,
    lookup,
    materialize,
    materialize_with_metric,
    prefilter_by_keys,
    get_target_parallelism,
    estimate_size_bytes,
)

# Lengths of the successive shortlists, as multiples of the number of products requested.
SHORTLIST_FACTORS = (3, 30)
# Below this many rows in the neighbor-vote join, shortlists cost more than they save.
FEW_BALLOTS = 2_000_000
# Target join output rows per salt; determines how often a neighbor's votes are replicated.
BALLOTS_PER_SALT = 500_000
# Number of most frequently recommended products whose names are broadcast.
COMMON_PICKS = 10_000


def neighbor_scores(neighbors: DataFrame, liked: DataFrame) -> DataFrame:
    """Compute ``n_votes`` and ``score`` per ``query_user`` and product liked by any neighbor."""
    neighbors = _positive_neighbor_weights(neighbors)
    votes = _aggregate_votes(neighbors, liked)
    votes, n_bytes = materialize_with_metric(votes, estimate_size_bytes(votes))
    return _aggregate_scores(join_neighbor_votes(neighbors, votes, n_bytes)).drop(
        "n_neighbors"
    )


def recommend_from_neighbors(
    neighbors: DataFrame,
    liked: DataFrame,
    catalog: DataFrame,
    n: int = 10,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``n`` catalog products per query, by score to 6 decimals and then by key.

    Pairs of ``username`` and ``asins`` in ``seen`` are excluded. The result has the query user as
    ``username``, with ``rank``, ``asins``, ``product_name``, ``score`` and ``n_neighbors``.

    Heavy raters are neighbors of nearly every user, so scoring all their liked products for every
    query would scale quadratically. Most queries are therefore resolved from a shortlist guaranteed
    to contain their top products, and only the remaining queries are scored in full.
    """
    pending = _positive_neighbor_weights(neighbors)
    votes = filter_to_catalog(_aggregate_votes(pending, liked), catalog)
    votes, n_bytes = materialize_with_metric(votes, estimate_size_bytes(votes))
    if seen is not None:
        seen = seen.select(col("username").alias("query_user"), "asins")
    shortlist_results = []
    for factor in SHORTLIST_FACTORS:
        if not _should_use_shortlists(pending, votes, factor * n):
            break
        resolved, pending = recommend_from_shortlists(
            pending, votes, seen, n, factor * n
        )
        shortlist_results.append(resolved)

    scores = _aggregate_scores(join_neighbor_votes(pending, votes, n_bytes)).drop(
        "n_votes"
    )
    if seen is not None:
        queries = pending.select("query_user").distinct()
        seen_pairs = lookup(
            prefilter_by_keys(seen, pending, "query_user"),
            queries,
            "query_user",
            "left_semi",
        )
        scores = scores.join(
            seen_pairs.distinct(), ["query_user", "asins"], "left_anti"
        )
    recommendations = _union_with_product_names(
        shortlist_results,
        top_products_by_score("score", scores, "query_user", n),
        catalog,
    )
    username = col("query_user").alias("username")
    return recommendations.select(
        username, "rank", "asins", "product_name", "score", "n_neighbors"
    )


def recommend_unseen_to_all(
    interests: Interests,
    settings: NeighborSettings = NEIGHBORS_EXCLUDING_SELF,
    n: int = 10,
    users: DataFrame | None = None,
) -> DataFrame:
    """Recommend to each of ``users`` (default: all) the top neighbor products they never rated."""
    queries = None if users is None else query_vectors(interests.vectors, users)
    neighbors = NeighborIndex(interests.vectors, settings).nearest(queries)
    return recommend_from_neighbors(
        neighbors, interests.liked, interests.catalog, n, seen=interests.ratings
    )


def with_liked_by(
    recommendations: DataFrame, neighbors: DataFrame, liked: DataFrame
) -> DataFrame:
    """Add ``liked_by``, the sorted list of neighbors who liked each recommended product."""
    neighbor_pairs = neighbors.select("query_user", "username").toDF(
        "username", "backer"
    )
    likes = _aggregate_votes(neighbors, liked).select(
        col("username").alias("backer"), "asins"
    )
    return (
        lookup(
            recommendations.join(neighbor_pairs, "username"), likes, ["backer", "asins"]
        )
        .groupBy(*recommendations.columns)
        .agg(sort_array(collect_list("backer")).alias("liked_by"))
    )


def join_neighbor_votes(
    neighbors: DataFrame, votes: DataFrame, vote_bytes: int
) -> DataFrame:
    """Join each query's neighbors to their ``votes``, distributing rows evenly across tasks.

    Votes too large to broadcast are shuffle-joined by neighbor. Heavy raters are neighbors of
    nearly every user and skew that join, so their queries are salted and only their votes are
    replicated per salt.
    """
    n_partitions = get_target_parallelism(neighbors.sparkSession)
    if is_broadcast_size(vote_bytes):
        return neighbors.repartition(n_partitions, "query_user").join(
            broadcast(votes), "username"
        )
    # A neighbor with too many votes for one task is also split by product.
    n_slices = ceil(col("count") / BALLOTS_PER_SALT)
    n_salts = ceil(col("seats") * col("count") / n_slices / BALLOTS_PER_SALT)
    bucket_counts = materialize(
        _neighbor_join_stats(neighbors, votes).select(
            "username", n_salts.alias("salt"), n_slices.alias("slice")
        )
    )
    join_keys = ["username", "salt", "slice"]

    def salt_and_replicate(
        df: DataFrame, key: str, bucket_column: str, replica_column: str
    ) -> DataFrame:
        return (
            lookup(df, bucket_counts, "username")
            .withColumn(bucket_column, hash_bucket(col(bucket_column), key))
            .withColumn(
                replica_column,
                explode(sequence(lit(0).cast("long"), col(replica_column) - 1)),
            )
            .repartition(n_partitions, *join_keys)
        )

    queries = salt_and_replicate(neighbors, "query_user", "salt", "slice")
    return queries.join(
        salt_and_replicate(votes, "asins", "slice", "salt").hint("merge"), join_keys
    )


def _positive_neighbor_weights(neighbors: DataFrame) -> DataFrame:
    """Filter to neighbors with a positive similarity and materialize the result."""
    positive_neighbors = neighbors.filter(col("similarity") > 0)
    return materialize(
        positive_neighbors.select("query_user", "username", "similarity")
    )


def _aggregate_votes(neighbors: DataFrame, liked: DataFrame) -> DataFrame:
    """Compute rating count (``n_votes``) and mean (``stars``) per neighbor and liked product."""
    neighbor_users = neighbors.select("username").distinct()
    return (
        lookup(
            prefilter_by_keys(liked, neighbors, "username"),
            neighbor_users,
            "username",
            "left_semi",
        )
        .groupBy("username", "asins")
        .agg(count("*").alias("n_votes"), weighted_mean(col("rating")).alias("stars"))
    )


def _aggregate_scores(neighbor_votes: DataFrame) -> DataFrame:
    score = weighted_mean(col("stars"), col("similarity") * col("n_votes"))
    scores = neighbor_votes.groupBy("query_user", "asins").agg(
        F.sum("n_votes"), score, count("*")
    )
    return scores.toDF("query_user", "asins", "n_votes", "score", "n_neighbors")


def _union_with_product_names(
    shortlist_results: list[DataFrame], fully_scored: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Union ``shortlist_results`` with the ``fully_scored`` results and add ``product_name``.

    Shared shortlists give many queries the same products. The most common ones get their names
    from a broadcast join, so only the remaining rows are shuffled for the catalog join.
    """
    if not shortlist_results:
        return with_names(fully_scored, catalog)
    resolved = reduce(DataFrame.unionByName, shortlist_results)
    top_products = (
        resolved.groupBy("asins")
        .count()
        .orderBy(desc("count"), "asins")
        .limit(COMMON_PICKS)
    )
    top_names = broadcast(
        materialize(with_names(broadcast(top_products.select("asins")), catalog))
    )
    remaining = resolved.join(top_names, "asins", "left_anti").unionByName(fully_scored)
    return resolved.join(top_names, "asins").unionByName(with_names(remaining, catalog))


def _neighbor_join_stats(neighbors: DataFrame, votes: DataFrame) -> DataFrame:
    """Count each neighbor's queries (``seats``) and votes (``count``)."""
    query_counts = neighbors.groupBy("username").agg(
        count("*").cast("double").alias("seats")
    )
    return query_counts.join(votes.groupBy("username").count(), "username")


def _should_use_shortlists(
    neighbors: DataFrame, votes: DataFrame, shortlist_size: int
) -> bool:
    """Return whether the full join is large and neighbors average over half a shortlist of votes."""
    totals = F.sum("seats"), F.sum(col("seats") * col("count"))
    n_pairs, n_joined_rows = _neighbor_join_stats(neighbors, votes).agg(*totals).first()
    return n_joined_rows is not None and n_joined_rows > max(
        FEW_BALLOTS, n_pairs * shortlist_size / 2
    )
