"""Nearest-neighbor search over keyed vectors that may contain many duplicates.

Identical vectors have identical matches, so queries are deduplicated before the search. Among
identical candidates, only the smallest keys can rank in the top k, so the rest are not indexed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    zip_with,
)

from shelfwise.functions.hashing import fingerprint
from shelfwise.scaling import lookup, materialize, top_n_per_group
from shelfwise.search.index import VectorIndex
from shelfwise.search.measures import Measure


def pack_vectors(entries: DataFrame, key: str, dim: Column, value: Column) -> DataFrame:
    """Aggregate long-format entries into sparse vectors: ``key``, ``dims`` and ``values``."""
    entry = struct(dim.alias("dims"), value.cast("double").alias("values"))
    packed = entries.groupBy(col(key).alias("key")).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return packed.select("key", "entries.dims", "entries.values")


class PeerIndex:
    """A k-nearest-neighbor index over vectors with a unique string ``key``."""

    def __init__(self, vectors: DataFrame, measure: Measure, k: int):
        self._measure = measure
        self._k = k
        self._members = self._with_shapes(vectors)
        candidates = top_n_per_group(self._members, "shape", ["key"], k + 1)
        items = candidates.drop("shape", "rank").withColumnRenamed("key", "item")
        self._index = VectorIndex(items, measure)

    def peers(
        self,
        queries: DataFrame | None = None,
        *,
        include_self: bool = False,
        recall: float = 1,
    ) -> DataFrame:
        """Return the nearest neighbors of ``queries``, or of all members by default.

        The output columns are ``key, rank, peer, score, grade``. The search is exact unless
        ``recall`` is below 1, in which case it may miss some true neighbors.
        """
        queries = self._members if queries is None else self._with_shapes(queries)
        distinct_queries = (
            queries.drop("key").distinct().withColumnRenamed("shape", "query")
        )
        n_neighbors = self._k if include_self else self._k + 1
        if recall == 1:
            matches = self._index.search(distinct_queries, n_neighbors)
        else:
            matches = self._index.search_nearby(distinct_queries, n_neighbors, recall)

        match = struct("rank", col("item").alias("peer"), "score", "grade")
        match_lists = matches.groupBy(col("query").alias("shape")).agg(
            sort_array(collect_list(match)).alias("matches")
        )
        eligible_matches = F.filter(
            "matches", lambda m: lit(include_self) | (m.peer != col("key"))
        )
        exploded = lookup(queries.select("key", "shape"), match_lists, "shape").select(
            "key",
            posexplode(F.slice(eligible_matches, 1, self._k)).alias("index", "match"),
        )
        rank = (col("index") + 1).alias("rank")
        return exploded.select("key", rank, "match.peer", "match.score", "match.grade")

    def _with_shapes(self, vectors: DataFrame) -> DataFrame:
        """Add a ``shape`` fingerprint, first rescaling vectors if the measure is scale-invariant."""
        if self._measure.scale_free:
            max_abs = greatest(array_max("values"), -array_min("values"))
            scaled = zip_with(
                "values",
                array_repeat(max_abs, size("values")),
                lambda value, scale: coalesce(try_divide(value, scale), value),
            )
            vectors = vectors.withColumn("values", scaled)
        return materialize(
            vectors.withColumn("shape", fingerprint(*vectors.drop("key").columns))
        )
