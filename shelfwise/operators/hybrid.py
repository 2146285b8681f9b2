"""Blend the ranked lists of several recommenders using reciprocal rank fusion."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lit,
    when,
)

from shelfwise.operators.catalog import with_names
from shelfwise.operators.factor_ranking import recommend_products
from shelfwise.operators.factorization import FactorModel
from shelfwise.operators.interests import Interests
from shelfwise.operators.neighbor_products import recommend_unseen_to_all
from shelfwise.operators.popularity import popular_unseen
from shelfwise.scaling import materialize, top_n_per_group
from shelfwise.session import run_concurrently

# The standard constant of reciprocal rank fusion (Cormack, Clarke and Büttcher, 2009).
RANK_DAMPING = 60
# Over-fetch factor model candidates by this multiple, so neighbors can promote lower-ranked ones.
FACTOR_DEPTH = 2


@dataclass(frozen=True)
class BlendSettings:
    """Settings for blending the factor and neighborhood recommenders.

    The factor score of a product with ``damping`` ratings is halved, but no product is excluded.
    ``neighbor_weight`` is the weight of the neighborhood ranking relative to the factor model's.
    """

    damping: float = 200.0
    neighbor_weight: float = 0.2


DEFAULT_BLEND = BlendSettings()


@dataclass(frozen=True)
class BlendCandidates:
    """Ranked lists of unrated candidate products to blend."""

    factors: DataFrame
    neighbors: DataFrame
    popular: DataFrame

    def blend(self, n: int, settings: BlendSettings) -> DataFrame:
        """Return each user's top ``n`` products using :func:`blend_recommendations`."""
        rankings = {"factors": self.factors, "neighbors": self.neighbors}
        weights = {"neighbors": settings.neighbor_weight}
        return blend_recommendations(rankings, self.popular, n, weights)


def generate_candidates(
    users: DataFrame,
    interests: Interests,
    model: FactorModel,
    n: int,
    settings: BlendSettings,
) -> BlendCandidates:
    """Generate factor, neighborhood and popularity candidates for a top-``n`` blend."""
    ratings = interests.ratings
    catalog = interests.catalog
    factor_kwargs = {
        "users": users,
        "catalog": catalog,
        "seen": ratings,
        "damping": settings.damping,
    }
    recommenders = [
        partial(recommend_products, model, FACTOR_DEPTH * n, **factor_kwargs),
        partial(recommend_unseen_to_all, interests, n=n, users=users),
        partial(popular_unseen, users, ratings, catalog, n),
    ]
    rankings = run_concurrently(
        users.sparkSession, lambda fn: materialize(fn()), recommenders
    )
    return BlendCandidates(*rankings)


def recommend_hybrid(
    users: DataFrame,
    interests: Interests,
    model: FactorModel,
    n: int = 10,
    settings: BlendSettings = DEFAULT_BLEND,
) -> DataFrame:
    """Blend both recommenders into ``n`` unrated products per user, with a popularity fallback."""
    blended = generate_candidates(users, interests, model, n, settings).blend(
        n, settings
    )
    return with_names(blended, interests.catalog)


def blend_recommendations(
    rankings: Mapping[str, DataFrame],
    fallback: DataFrame,
    n: int = 10,
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Merge named rankings of ``username``, ``rank`` and ``asins`` into each user's top ``n``.

    The recommenders' scores are on different scales, so ranks are blended: each ranking adds its
    weight (default 1) / (60 + rank) to a product's ``score``, and ``sources`` lists the rankings
    that contributed. Remaining slots are filled from ``fallback``, in order, with score 0 and
    source 'popular'.
    """
    candidate_dfs = [
        ranking.select("username", "asins", "rank").withColumns(
            {"source": lit(name), "weight": lit(float((weights or {}).get(name, 1)))}
        )
        for name, ranking in rankings.items()
    ]
    candidate_dfs.append(
        fallback.select("username", "asins", col("rank").alias("fallback_rank"))
    )
    candidates = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), candidate_dfs
    )
    source_names = [
        when(bool_or(col("source") == name), name) for name in sorted(rankings)
    ]
    sources = when(count("rank") > 0, array_compact(array(*source_names)))
    rrf_score = col("weight") / (RANK_DAMPING + col("rank"))
    blended = candidates.groupBy("username", "asins").agg(
        coalesce(F.sum(rrf_score), lit(0.0)).alias("score"),
        sources.otherwise(lit(["popular"])).alias("sources"),
        F.min("fallback_rank").alias("fallback_rank"),
    )
    order = [desc("score"), asc_nulls_last("fallback_rank"), "asins"]
    top_products = top_n_per_group(blended, "username", order, n)
    return top_products.select("username", "rank", "asins", "score", "sources")
