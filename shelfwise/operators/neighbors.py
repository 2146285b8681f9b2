"""Nearest-neighbor search over user interest vectors.

``root_overlap``, the default measure, scores a query vector A against a user's vector B as
sum(A*B) / sqrt(s*t), where s sums sqrt(A) over their shared categories and t sums sqrt(B) over all
of B. It is asymmetric, unbounded and favors users with many likes. ``cosine`` ignores vector
magnitude. Users who share no category are never neighbors.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from shelfwise.functions.arithmetic import grade
from shelfwise.functions.hashing import hash_bucket
from shelfwise.scaling import (
    is_broadcast_size,
    materialize_with_metric,
    get_target_parallelism,
    top_n_per_group,
    estimate_size_bytes,
)
from shelfwise.search.measures import RootOverlap, SparseCosine
from shelfwise.search.peers import PeerIndex, pack_vectors

MEASURES = {"root_overlap": RootOverlap(), "cosine": SparseCosine()}
# Up to this many queries, a brute-force search is cheaper than building an index.
SMALL_QUERY_THRESHOLD = 64
TARGET_RECALL = 0.96


@dataclass(frozen=True)
class NeighborSettings:
    """Search settings: neighbor count, similarity measure and whether to allow self-matches."""

    k: int = 10
    measure: str = "root_overlap"
    include_self: bool = True

    def __post_init__(self) -> None:
        if self.measure not in MEASURES:
            raise ValueError(
                f"measure must be one of {sorted(MEASURES)}, not {self.measure!r}"
            )
        if self.k < 1:
            raise ValueError(f"k must be at least 1, not {self.k}")


DEFAULT_NEIGHBORS = NeighborSettings()
NEIGHBORS_EXCLUDING_SELF = NeighborSettings(include_self=False)


class NeighborIndex:
    """Reusable index of interest vectors for exact neighbor searches of any size."""

    def __init__(
        self, vectors: DataFrame, settings: NeighborSettings = DEFAULT_NEIGHBORS
    ):
        packed = _pack_interest_vectors(vectors, "username")
        self._settings = settings
        self._index = PeerIndex(packed, MEASURES[settings.measure], settings.k)

    def nearest(self, queries: DataFrame | None = None) -> DataFrame:
        """Return the nearest neighbors of ``queries``, or of every indexed user if omitted."""
        packed = (
            None if queries is None else _pack_interest_vectors(queries, "query_user")
        )
        return to_neighbor_table(
            self._index.peers(packed, include_self=self._settings.include_self)
        )


def user_similarity(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute ``n_shared``, ``root_overlap`` and ``cosine`` per query and user sharing a category.

    The result has up to one row per query and user, so it is meant for a batch of queries.
    """
    return _compute_similarities(*_prepare_queries(queries), vectors)


def nearest_users(
    queries: DataFrame,
    vectors: DataFrame,
    settings: NeighborSettings = DEFAULT_NEIGHBORS,
) -> DataFrame:
    """Return each query's nearest users, ranked by similarity to 9 decimals and then by name."""
    queries, query_stats = _prepare_queries(queries)
    if query_stats.n_queries > SMALL_QUERY_THRESHOLD:
        return NeighborIndex(vectors, settings).nearest(queries)
    pairs = _compute_similarities(queries, query_stats, vectors).withColumnRenamed(
        settings.measure, "similarity"
    )
    if not settings.include_self:
        pairs = pairs.filter(col("query_user") != col("username"))
    order = [
        grade(col("similarity"), MEASURES[settings.measure].digits).desc(),
        "username",
    ]
    nearest = top_n_per_group(pairs, "query_user", order, settings.k)
    return nearest.select("query_user", "rank", "username", "similarity")


def approximate_cosine_neighbors(
    vectors: DataFrame, k: int = 10, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return each user's ``k`` approximate nearest neighbors with their exact cosine similarity.

    Each user is compared only with the nearest clusters of similar vectors, as many as needed to
    reach the target ``recall``. Self-matches are excluded.
    """
    index = PeerIndex(
        _pack_interest_vectors(vectors, "username"), MEASURES["cosine"], k
    )
    return to_neighbor_table(index.peers(recall=recall))


def to_neighbor_table(peers: DataFrame) -> DataFrame:
    """Rename the columns of a peer search result to match the neighbor table schema."""
    return peers.select("key", "rank", "peer", "score").toDF(
        "query_user", "rank", "username", "similarity"
    )


def _prepare_queries(queries: DataFrame) -> tuple[DataFrame, Row]:
    """Return the materialized queries with squared norms, plus ``n_queries`` and ``n_bytes``."""
    query_window = Window.partitionBy("query_user")
    queries = queries.select(
        *("query_user", "category", "n"),
        F.sum(F.pow("n", 2)).over(query_window).alias("query_squares"),
        (col("category") == F.min("category").over(query_window)).alias("leads"),
    )
    query_stats = struct(
        count_if("leads").alias("n_queries"),
        estimate_size_bytes(queries).alias("n_bytes"),
    )
    return materialize_with_metric(queries, query_stats)


def _compute_similarities(
    queries: DataFrame, query_stats: Row, vectors: DataFrame
) -> DataFrame:
    n_partitions = get_target_parallelism(vectors.sparkSession)
    user_window = Window.partitionBy("username")
    queries = queries.withColumn("wish", col("n").cast("double")).drop("n")
    users = vectors.repartition(n_partitions, "username").withColumns(
        {
            "squares": F.sum(F.pow("n", 2)).over(user_window),
            "roots": F.sum(sqrt("n")).over(user_window),
        }
    )
    if is_broadcast_size(query_stats.n_bytes or 0):
        joined = users.join(broadcast(queries), "category")
    else:
        # The join key has low cardinality, so salt each category across all partitions.
        salts = explode(sequence(lit(0), lit(n_partitions - 1)))
        salted = users.withColumn("salt", hash_bucket(n_partitions, "username"))
        joined = salted.join(queries.withColumn("salt", salts), ["category", "salt"])
    dot_product = F.sum(col("wish") * col("n"))
    return joined.groupBy("query_user", "username").agg(
        count("*").alias("n_shared"),
        (dot_product / sqrt(F.sum(sqrt("wish")) * F.max("roots"))).alias(
            "root_overlap"
        ),
        (dot_product / sqrt(F.max("query_squares") * F.max("squares"))).alias("cosine"),
    )


def _pack_interest_vectors(vectors: DataFrame, user_column: str) -> DataFrame:
    return pack_vectors(vectors, user_column, xxhash64("category"), col("n"))
