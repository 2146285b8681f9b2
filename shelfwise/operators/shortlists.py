"""Top-N neighbor recommendations, using upper-bound pruning to avoid scoring every liked product.

A weighted mean never exceeds its largest input, so a product's score is bounded by its highest
rating from any one neighbor. Queries with the same neighbor set (keyed by ``panel``) share a
shortlist of the products with the highest upper bounds; the last bound is the pruning threshold
(``bar``). If a query's Nth result ranks at or above the threshold, no product outside the shortlist
can displace it. Array sizes are bounded by the number of neighbors times the shortlist size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_position,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from shelfwise.functions.arithmetic import grade
from shelfwise.functions.hashing import fingerprint
from shelfwise.scaling import (
    broadcast_if_small,
    lookup,
    materialize,
    prefilter_by_keys,
    get_target_parallelism,
    top_n_per_group,
)

SCORE_DIGITS = 6


def top_products_by_score(
    score_column: str, df: DataFrame, group_column: str, n: int
) -> DataFrame:
    """Return the top ``n`` products per group by score to 6 decimals, breaking ties by key."""
    return top_n_per_group(
        df, group_column, [grade(col(score_column), SCORE_DIGITS).desc(), "asins"], n
    )


def recommend_from_shortlists(
    neighbors: DataFrame,
    votes: DataFrame,
    seen: DataFrame | None,
    n: int,
    shortlist_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the top ``n`` products for resolved queries, and the neighbors of unresolved queries.

    ``votes`` has each neighbor's ``n_votes`` and mean ``stars`` per product. The pairs of
    ``query_user`` and ``asins`` in ``seen`` are excluded.
    """
    sorted_neighbors = sort_array(collect_list(struct("username", "similarity")))
    queries = materialize(
        neighbors.repartition(
            get_target_parallelism(neighbors.sparkSession), "query_user"
        )
        .groupBy("query_user")
        .agg(sorted_neighbors.alias("seats"))
        .withColumn("panel", fingerprint("seats.username"))
    )
    neighbor_sets = queries.select(
        "panel", col("seats.username").alias("members")
    ).distinct()
    shortlists = materialize(
        _with_votes(_build_shortlists(neighbor_sets, votes, shortlist_size), votes)
    )
    # The join key already identifies the neighbors, so carry only their similarities into the join.
    query_similarities = queries.select(
        "query_user", "panel", col("seats.similarity").alias("similarities")
    )
    candidates = lookup(query_similarities, shortlists, "panel")
    if seen is not None:
        rated = _rated_on_shortlist(seen, queries, shortlists)
        candidates = lookup(
            query_similarities.join(rated, "query_user", "left"), shortlists, "panel"
        ).withColumn(
            "shortlist",
            F.filter(
                "shortlist",
                lambda p: ~array_contains("rated", p.asins).eqNullSafe(True),
            ),
        )
    top_products = F.slice(
        sort_array(transform(transform("shortlist", _score_product), _with_sort_key)),
        1,
        n,
    )
    meets_threshold = (get("picks", n - 1)["standing"] <= col("bar")).eqNullSafe(True)
    is_resolved = (col("bar").isNull() | meets_threshold).alias("is_settled")
    results = materialize(
        candidates.withColumn("picks", top_products).select(
            "query_user", is_resolved, "picks.product"
        )
    )
    recommendations = (
        results.filter("is_settled")
        .select("query_user", posexplode("product").alias("index", "product"))
        .select("query_user", (col("index") + 1).alias("rank"), "product.*")
    )
    return recommendations, materialize(
        _unresolved_query_neighbors(results.filter("NOT is_settled"), queries)
    )


def _unresolved_query_neighbors(unresolved: DataFrame, queries: DataFrame) -> DataFrame:
    """Explode the neighbor arrays of the ``unresolved`` queries back into one row per neighbor."""
    users = unresolved.select(col("query_user").alias("user"))
    return (
        prefilter_by_keys(queries, unresolved, "query_user")
        .join(users, col("query_user").eqNullSafe(col("user")), "left_semi")
        .select("query_user", inline("seats"))
    )


def _build_shortlists(
    neighbor_sets: DataFrame, votes: DataFrame, shortlist_size: int
) -> DataFrame:
    """Build each neighbor set's ``voters``, ``shortlist`` and pruning threshold ``bar``.

    A null threshold means that no products were pruned.
    """
    sort_key = _sort_key(col("stars"), col("asins"))
    top_products = (
        top_products_by_score("stars", votes, "username", shortlist_size)
        .groupBy("username")
        .agg(collect_list(sort_key).alias("favorites"))
    )
    threshold_position = array_position(
        "merged.asins", get("shortlist", shortlist_size - 1)
    ).cast("int")
    indexed_neighbors = neighbor_sets.select(
        "panel", posexplode("members").alias("seat", "username")
    )
    return (
        lookup(indexed_neighbors, top_products, "username")
        .repartition(get_target_parallelism(neighbor_sets.sparkSession), "panel")
        .groupBy("panel")
        .agg(
            collect_list(struct("seat", "username")).alias("voters"),
            sort_array(flatten(collect_list("favorites"))).alias("merged"),
        )
        .withColumn(
            "shortlist", F.slice(array_distinct("merged.asins"), 1, shortlist_size)
        )
        .select(
            "panel",
            "voters",
            "shortlist",
            get("merged", threshold_position - 1).alias("bar"),
        )
    )


def _with_votes(shortlists: DataFrame, votes: DataFrame) -> DataFrame:
    """Attach all neighbors' votes to each shortlisted product, with the neighbor index ``seat``."""
    return (
        shortlists.withColumn("asins", explode("shortlist"))
        .select("panel", "bar", "asins", inline("voters"))
        .join(broadcast_if_small(votes), ["username", "asins"])
        .repartition(get_target_parallelism(votes.sparkSession), "panel")
        .groupBy("panel", "bar", "asins")
        .agg(
            sort_array(collect_list(struct("stars", "seat", "n_votes"))).alias("votes")
        )
        .groupBy("panel", "bar")
        .agg(collect_list(struct("asins", "votes")).alias("shortlist"))
    )


def _rated_on_shortlist(
    seen: DataFrame, queries: DataFrame, shortlists: DataFrame
) -> DataFrame:
    shortlisted_asins = shortlists.select(
        "panel", col("shortlist.asins").alias("listed")
    )
    seen = prefilter_by_keys(
        seen, shortlisted_asins.select(explode("listed").alias("asins")), "asins"
    )
    return (
        lookup(
            seen,
            broadcast_if_small(queries.select("query_user", "panel")),
            "query_user",
        )
        .transform(lookup, shortlisted_asins, "panel")
        .filter(array_contains("listed", col("asins")))
        .groupBy("query_user")
        .agg(collect_set("asins").alias("rated"))
    )


def _score_product(product: Column) -> Column:
    """Score a product as the mean of its votes, weighted by the query's ``similarities``."""

    def weight(vote: Column) -> Column:
        return col("similarities")[vote.seat] * vote.n_votes

    votes, zero = product.votes, lit(0.0)
    mean = try_divide(
        aggregate(votes, zero, lambda acc, vote: acc + weight(vote) * vote.stars),
        aggregate(votes, zero, lambda acc, vote: acc + weight(vote)),
    )
    min_stars = votes[0].stars
    max_stars = element_at(votes, -1).stars
    score = when(min_stars == max_stars, max_stars).otherwise(
        least(greatest(mean, min_stars), max_stars)
    )
    return struct(
        product.asins.alias("asins"),
        score.alias("score"),
        size(votes).alias("n_neighbors"),
    )


def _with_sort_key(product: Column) -> Column:
    sort_key = _sort_key(product.score, product.asins)
    return struct(sort_key.alias("standing"), product.alias("product"))


def _sort_key(score: Column, asins: Column) -> Column:
    """Build a key that sorts by descending score, matching :func:`top_products_by_score`."""
    return struct(
        (0 - grade(score, SCORE_DIGITS)).alias("shortfall"), asins.alias("asins")
    )
