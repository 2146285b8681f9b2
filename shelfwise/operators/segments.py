"""Audience segmentation using k-means on L2-normalized user interest vectors."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import StructType

from shelfwise.functions.hashing import DEFAULT_SEED, fingerprint
from shelfwise.scaling import (
    lookup,
    materialize,
    get_target_parallelism,
    with_row_index,
)
from shelfwise.session import run_concurrently, new_scratch_location

# K-means finds only a local optimum, so run it with several seeds and keep the lowest-cost model.
KMEANS_RUNS = 3


@dataclass(frozen=True)
class Segmentation:
    """Segment assignments and centroids returned by :func:`segment_users`.

    ``members`` has ``username``, ``top_category``, ``segment`` and ``distance`` to the centroid.
    ``means`` has ``segment``, its size ``n_users``, and the ``mean`` for each ``category``.
    """

    members: DataFrame
    means: DataFrame


def segment_users(
    vectors: DataFrame, n_segments: int = 8, seed: int = DEFAULT_SEED
) -> Segmentation:
    """Cluster users by their L2-normalized interest vectors.

    No segment is empty. There are fewer than ``n_segments`` only if there are fewer distinct
    normalized vectors.
    """
    users = materialize(_normalize_vectors(vectors))
    distinct_vectors = materialize(
        users.groupBy("mix", "entries").agg(count("*").alias("n_users"))
    )
    assignments = _cluster(users, distinct_vectors, n_segments, seed)
    while assignments is not None:
        assignments = materialize(assignments)
        centroids = materialize(_compute_centroids(assignments))
        distances = _centroid_distances(assignments, centroids)
        assignments = _fill_empty_segment(assignments, distances, n_segments)
    members = lookup(users, distances, "mix")
    return Segmentation(
        members.select("username", "top_category", "segment", "distance"), centroids
    )


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Return each user's ``top_category``, unit vector ``entries`` and their hash, ``mix``."""
    ordered_window = Window.partitionBy("username").orderBy("category")
    user_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    l2_norm = sqrt(F.sum(col("share") * col("share")).over(user_window))
    return (
        vectors.repartition(get_target_parallelism(vectors.sparkSession), "username")
        # Divide by the total first so that scalar multiples normalize to bitwise-identical vectors.
        .withColumn("share", col("n") / F.sum("n").over(user_window))
        .withColumn("value", col("share") / l2_norm)
        .groupBy("username")
        .agg(
            F.min(struct(-col("n"), "category"))["category"].alias("top_category"),
            sort_array(collect_list(struct("category", "value"))).alias("entries"),
        )
        .withColumn("mix", fingerprint("entries"))
    )


def _cluster(
    users: DataFrame, distinct_vectors: DataFrame, n_segments: int, seed: int
) -> DataFrame:
    """Assign a ``segment`` to each distinct vector."""
    if n_segments == 1 or distinct_vectors.count() <= n_segments:
        segment = (col("position") % n_segments).cast("int").alias("segment")
        return with_row_index(distinct_vectors, ["mix"]).select(
            *distinct_vectors.columns, segment
        )
    features = _to_sparse_features(distinct_vectors)
    # Use one point per user instead of weighted vectors: k-means initialization ignores weights.
    points = materialize(lookup(users, features, "mix").select("features"))

    def fit(run_index: int) -> KMeansModel:
        k_means = KMeans(k=n_segments, seed=seed + run_index, maxIter=50, tol=1e-3)
        return k_means.setPredictionCol("segment").fit(points)

    models = run_concurrently(users.sparkSession, fit, range(KMEANS_RUNS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return distinct_vectors.join(
        best_model.transform(features).select("mix", "segment"), "mix"
    )


def _to_sparse_features(distinct_vectors: DataFrame) -> DataFrame:
    """Build a sparse MLlib vector for each ``mix``, with one dimension per category."""
    spark = distinct_vectors.sparkSession
    entries = distinct_vectors.select("mix", inline("entries"))
    category_index = with_row_index(entries.select("category").distinct(), ["category"])
    sorted_entries = sort_array(collect_list(struct("position", "value")))
    sparse_vector = struct(
        lit(0),
        lit(category_index.count()),
        sorted_entries["position"],
        sorted_entries["value"],
    )
    vector_sql_type = VectorUDT.sqlType().simpleString()
    # No built-in function creates a sparse vector, so write its underlying struct to Parquet and
    # read it back as a VectorUDT.
    location = new_scratch_location(spark, "features")
    indexed_entries = lookup(entries, category_index, "category").repartition(
        get_target_parallelism(spark), "mix"
    )
    indexed_entries.groupBy("mix").agg(
        sparse_vector.cast(vector_sql_type).alias("features")
    ).write.parquet(location)
    schema = StructType.fromDDL("mix binary").add("features", VectorUDT())
    return spark.read.schema(schema).parquet(location)


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    sizes = assignments.groupBy("segment").agg(F.sum("n_users").alias("n_users"))
    totals = (
        assignments.select("segment", "n_users", inline("entries"))
        .groupBy("segment", "category")
        .agg(F.sum(col("value") * col("n_users")).alias("total"))
    )
    mean = (col("total") / col("n_users")).alias("mean")
    return totals.join(broadcast(sizes), "segment").select(
        "segment", "n_users", "category", mean
    )


def _centroid_distances(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each vector's Euclidean ``distance`` to its centroid.

    Categories absent from the vector contribute the remainder of the centroid's squared norm.
    """
    squared_mean = col("mean") * col("mean")
    centroid_stats = centroids.groupBy("segment").agg(
        F.sum(squared_mean).alias("all_squares"), count("*").alias("n_categories")
    )
    diff = col("value") - col("mean")
    remaining_squares = greatest(F.max("all_squares") - F.sum(squared_mean), lit(0.0))
    absent_category_squares = when(
        count("*") < F.max("n_categories"), remaining_squares
    ).otherwise(0.0)
    return (
        assignments.select("mix", "segment", inline("entries"))
        .transform(lookup, centroids, ["segment", "category"])
        .join(broadcast(centroid_stats), "segment")
        .groupBy("mix", "segment")
        .agg(sqrt(F.sum(diff * diff) + absent_category_squares).alias("distance"))
    )


def _fill_empty_segment(
    assignments: DataFrame, distances: DataFrame, n_segments: int
) -> DataFrame | None:
    """Reassign the vector farthest from its centroid to an empty segment.

    Only segments with multiple vectors can give one up. Returns None if there is no such segment
    or no empty segment.
    """
    sizes = dict(assignments.groupBy("segment").count().collect())
    empty_segments = [segment for segment in range(n_segments) if segment not in sizes]
    splittable_segments = [segment for segment, size in sizes.items() if size > 1]
    if not (empty_segments and splittable_segments):
        return None
    candidates = distances.filter(col("segment").isin(splittable_segments))
    is_outlier = col("mix") == lit(
        candidates.orderBy(desc("distance"), "mix").first().mix
    )
    return assignments.withColumn(
        "segment", when(is_outlier, empty_segments[0]).otherwise(col("segment"))
    )
