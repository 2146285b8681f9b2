"""Approximate aggregations using fixed-size sketches, for queries run too often to count exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfwise.operators.catalog import with_details
from shelfwise.operators.keys import count_ratings_by_key
from shelfwise.operators.popularity import POOL_SIZE, rating_counts
from shelfwise.operators.ratings import with_user_mean
from shelfwise.scaling import materialize_with_metric, top_n_overall

# A frequent-items sketch tracking m items miscounts or omits at most this many rows per m rows.
FREQUENT_ITEMS_ERROR = 7
SKETCH_MERGE_TASKS = 64
# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
PERCENTILES = (25, 50, 75, 90, 99)


def estimate_most_rated(
    ratings: DataFrame, n: int = POOL_SIZE, error: float = 0.0001
) -> DataFrame:
    """Return the approximate top ``n`` products by rating count, with ``est_ratings``.

    An estimate is off by at most ``error`` times the total rating count. Only sketches are
    shuffled, and they are merged in two stages so that no single task receives them all.
    """
    max_items_tracked = max(n, math.ceil(FREQUENT_ITEMS_ERROR / error))
    partial_sketches = ratings.groupBy(
        (spark_partition_id() % SKETCH_MERGE_TASKS).alias("merger")
    ).agg(expr(f"approx_top_k_accumulate(asins, {max_items_tracked})").alias("sketch"))
    # Grouping by a constant skips empty partitions, on which combining would fail.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch")
    )
    top_products = inline(expr(f"approx_top_k_estimate(sketch, {n})")).alias(
        "asins", "est_ratings"
    )
    estimates, n_found = materialize_with_metric(
        merged_sketch.select(top_products), count("*")
    )
    if n_found < n:
        # The sketch evicts infrequent products, so fall back to exact counts.
        estimates = rating_counts(ratings).withColumnRenamed("n_ratings", "est_ratings")
    ranked = top_n_overall(estimates, [desc("est_ratings"), "asins"], n)
    return ranked.select("rank", "asins", "est_ratings")


def estimate_category_audience(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the distinct users who rated and liked each category. ``n_ratings`` is exact."""
    enriched_ratings = with_details(with_user_mean(ratings), catalog)
    category_ratings = enriched_ratings.select(
        explode(array_distinct("categories")).alias("category"),
        # Hash the username because the sketch ignores empty strings.
        xxhash64("username").alias("rater"),
        (col("rating") >= col("mean_rating")).alias("likes"),
    )
    est_raters, est_likers = (
        hll_sketch_estimate(hll_sketch_agg(user, HLL_PRECISION))
        for user in (col("rater"), when(col("likes"), col("rater")))
    )
    return category_ratings.groupBy("category").agg(
        count("*").alias("n_ratings"),
        est_raters.alias("est_raters"),
        est_likers.alias("est_likers"),
    )


def estimate_activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of the number of ratings per user and per product.

    The relative rank error is at most ``1 / accuracy``. ``n_keys`` and
    ``max_ratings`` are exact.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    stats_by_key_type = (
        count_ratings_by_key(ratings)
        .groupBy("side")
        .agg(
            lit(list(percentiles)).alias("percentile"),
            percentile_approx("n_ratings", probabilities, accuracy).alias(
                "est_ratings"
            ),
            count("*").alias("n_keys"),
            F.max("n_ratings").alias("max_ratings"),
        )
    )
    quantiles = inline(arrays_zip("percentile", "est_ratings"))
    return stats_by_key_type.select("side", quantiles, "n_keys", "max_ratings")
