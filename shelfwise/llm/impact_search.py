"""Exact top-k search by integer inner product, over an impact-ordered, score-at-a-time index.

A component's *impact* is its value quantized relative to the shard's largest magnitude. A *segment*
is the posting list for one (dimension, impact) pair. Segments are stored by descending absolute
impact, and a search accumulates scores for a batch of queries in that order. By Cauchy-Schwarz, a
vector's unprocessed residual changes its score by at most the residual norm times the query norm.
A query terminates early once these bounds leave only a few candidates, which are rescored exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from shelfwise.llm.batches import to_list_array
from shelfwise.scaling import (
    materialize_as_table,
    get_target_parallelism,
    top_n_per_group,
)

SHARD_VECTORS = 8192
BLOCK_QUERIES = 16384
BATCH_QUERIES = 128
IMPACT_LEVELS = 64
# Postings are split into this many equal chunks, with a pruning check after each.
PRUNING_CHECKS = 8
# A query terminates early when at most this many candidates per result remain.
RESCORED_PER_RESULT = 32
INDEX_SCHEMA = """shard int, step double, ids array<long>, components array<long>, postings array<int>,
    segment_starts array<long>, segment_dimensions array<long>, segment_impacts array<tinyint>"""


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)``, dropping non-finite embeddings."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def build_impact_index(
    vectors: DataFrame, vectors_per_shard: int = SHARD_VECTORS
) -> DataFrame:
    """Index the integer ``vector`` column, with one row per shard of about ``vectors_per_shard``.

    Rows with a null ``vec_id``, vector or component are dropped. Duplicate ids keep the smallest
    vector. Shorter vectors are zero-padded.
    """
    n_shards = -(-vectors.count() // vectors_per_shard) or 1
    return (
        _deduplicate_vectors(vectors)
        .withColumn("shard", _vector_bucket(n_shards))
        .groupBy("shard")
        .applyInArrow(_build_shard_index, INDEX_SCHEMA)
    )


def search_impact_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    ``queries`` has the same schema and cleaning rules as the indexed vectors. A query's own id is
    excluded, ties go to the smaller id, and scores saturate at the int64 limits. With fewer than
    ``k`` candidates all are returned, so the result is empty if either input is.

    Each query block is cogrouped with each shard once. Nothing is broadcast, and a task holds one
    block and one shard at a time.
    """
    index = materialize_as_table(index)
    queries = materialize_as_table(_deduplicate_vectors(queries))
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    n_blocks = -(-queries.count() // block_queries) or 1
    n_tasks = min(n_shards * n_blocks, get_target_parallelism(index.sparkSession))

    def replicate_and_group(df: DataFrame, replica_col: str, n_replicas: int):
        replicated = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        replicated = replicated.withColumn(
            "task", expr(f"int((block * {n_shards}L + shard) % {n_tasks})")
        )
        return replicated.repartitionById(n_tasks, "task").groupBy(
            "task", "shard", "block"
        )

    def search_shard(shard_rows: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if len(shard_rows) and len(query_block):
            results.extend(_Shard(shard_rows).best(query_block, k))
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    query_blocks = queries.withColumn("block", _vector_bucket(n_blocks))
    cogrouped = replicate_and_group(index, "block", n_blocks).cogroup(
        replicate_and_group(query_blocks, "shard", n_shards)
    )
    shard_results = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    top_k = top_n_per_group(shard_results, "query_id", [desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    grouped = valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return grouped.agg(F.min(col("vector").cast("array<long>")).alias("vector"))


def _vector_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(min_width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _build_shard_index(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = _to_matrix(rows["vector"])
    step = max(1.0, np.abs(vectors.astype(float)).max(initial=0) / IMPACT_LEVELS)
    impacts = np.rint(vectors / step).astype(np.int8)
    postings, dimensions = np.nonzero(impacts)
    impacts = impacts[postings, dimensions]
    order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
    postings = postings[order]
    dimensions = dimensions[order]
    impacts = impacts[order]
    starts = np.flatnonzero(
        np.diff(dimensions, prepend=-1) | np.diff(impacts, prepend=0)
    )
    arrays = {
        "ids": rows["vec_id"].to_numpy(),
        "components": vectors.ravel(),
        "postings": postings.astype(np.int32),
        "segment_starts": starts,
        "segment_dimensions": dimensions[starts],
        "segment_impacts": impacts[starts],
    }
    list_columns = {
        name: to_list_array(values, [len(values)]) for name, values in arrays.items()
    }
    return pa.table({"shard": rows["shard"][:1], "step": [step], **list_columns})


class _Shard:
    """One row of the index, with its segments grouped into one chunk per pruning check."""

    def __init__(self, row: pa.Table):
        ids, components, postings, starts, dimensions, impacts = (
            row[name][0].values.to_numpy()
            for name in ("ids", "components", "postings")
            + ("segment_starts", "segment_dimensions", "segment_impacts")
        )
        self.ids = ids
        self.vectors = components.reshape(len(ids), len(components) // len(ids))
        values = impacts * row["step"][0].as_py()
        segments = list(
            zip(np.split(postings, starts)[1:], dimensions, values, strict=True)
        )
        residuals = self.vectors.astype(float)
        # Safety margin, well above the rounding error of floating-point sums.
        tolerance = 1e-9 * np.linalg.norm(residuals, axis=1)
        chunk_ids = starts * PRUNING_CHECKS // max(len(postings), 1)
        self.stretches = []
        for chunk_id in range(PRUNING_CHECKS):
            chunk = [segments[i] for i in np.flatnonzero(chunk_ids == chunk_id)]
            for row_indices, dimension, value in chunk:
                residuals[row_indices, dimension] -= value
            self.stretches.append(
                (chunk, np.linalg.norm(residuals, axis=1) + tolerance)
            )

    def best(self, query_block: pa.Table, k: int) -> Iterator[np.ndarray]:
        """Yield each query's id with the ids and scores of its top ``k`` vectors in this shard."""
        width = self.vectors.shape[1]
        limits = np.iinfo(np.int64)
        for offset in range(0, len(query_block), BATCH_QUERIES):
            batch = query_block.slice(offset, BATCH_QUERIES)
            query_ids = batch["vec_id"].to_numpy()
            queries = _to_matrix(batch["vector"], width)[:, :width]
            for query_index, candidates in self.possible_members(query_ids, queries, k):
                scores = self.vectors[candidates] @ queries[query_index]
                overflow = (
                    self.vectors[candidates] @ queries[query_index].astype(float)
                    - scores
                )
                scores[overflow > 2.0**63], scores[overflow < -(2.0**63)] = (
                    limits.max,
                    limits.min,
                )
                top_k = np.argsort(~scores, kind="stable")[:k]
                top_ids = self.ids[candidates[top_k]]
                yield np.stack(
                    [
                        np.full(len(top_k), query_ids[query_index]),
                        top_ids,
                        scores[top_k],
                    ]
                )

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and the row indices of its top-``k`` candidates after pruning."""
        active_queries, weights = np.arange(len(query_ids)), queries.T.astype(
            float, order="C"
        )
        scores = np.where(self.ids[:, None] == query_ids, -np.inf, 0.0)
        kth = max(len(self.ids) - k, 0)
        for check_number, (chunk, residual_norms) in enumerate(self.stretches, 1):
            for row_indices, dimension, value in chunk:
                scores[row_indices] += value * weights[dimension]
            error_bound = residual_norms[:, None] * np.linalg.norm(weights, axis=0)
            threshold = np.partition(scores - error_bound, kth, axis=0)[kth]
            is_candidate = (scores + error_bound >= threshold) & (scores > -np.inf)
            is_done = (is_candidate.sum(axis=0) <= RESCORED_PER_RESULT * k) | (
                check_number == PRUNING_CHECKS
            )
            for column in np.flatnonzero(is_done):
                yield active_queries[column], np.flatnonzero(is_candidate[:, column])
            if is_done.all():
                return
            active_queries, weights, scores = (
                values.compress(~is_done, axis=-1)
                for values in (active_queries, weights, scores)
            )
