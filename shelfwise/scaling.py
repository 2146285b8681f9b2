"""DataFrame utilities that keep jobs parallel under data skew."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)
from pyspark.sql.types import NumericType

from shelfwise.functions.hashing import hash_bucket
from shelfwise.session import new_scratch_location, get_shared_dir

BROADCAST_BYTES = 32 * 2**20
# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20
# Maximum number of hash buckets a prefilter broadcasts, regardless of key cardinality.
PREFILTER_BUCKETS = 2**18

Ordering = Sequence[Column | str]


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metric(frame: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``frame`` and compute the aggregate ``metric`` (0 if null) in the same pass."""
    observation = Observation()
    materialized = materialize(frame.observe(observation, metric.alias("total")))
    # The metric is delivered by a listener event, which a busy application may delay or drop.
    has_metric = observation._jo.getRowOrEmpty().isDefined()
    return (
        materialized,
        (
            observation.get["total"]
            if has_metric
            else materialized.agg(metric).first()[0]
        )
        or 0,
    )


def materialize_lookup(frame: DataFrame) -> DataFrame:
    """Combine :func:`materialize` and :func:`broadcast_if_small` in a single pass."""
    materialized, size_bytes = materialize_with_metric(
        frame, estimate_size_bytes(frame)
    )
    return broadcast(materialized) if is_broadcast_size(size_bytes) else materialized


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet so that Spark has accurate size statistics.

    A checkpoint from :func:`materialize` inherits its plan's size estimate. In iterative
    self-joins, the estimate's digit count grows exponentially until planning takes longer than
    execution.
    """
    spark = frame.sparkSession
    path = new_scratch_location(spark, "step")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the target task count for a compute-heavy stage, regardless of input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_scan_if_needed(scan: DataFrame) -> DataFrame:
    """Repartition a file scan only if it has too few splits to use every core."""
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    is_small = (
        scan._jdf.queryExecution().analyzed().stats().sizeInBytes()
        < n_cores * MIN_SPLIT_BYTES
    )
    return (
        scan.repartition(n_cores)
        if is_small and len(scan.inputFiles()) < n_cores
        else scan
    )


def lookup(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition across tasks, but only if both sides
    come directly from a shuffle. A table that was just aggregated by ``key`` does not. Adding the
    key's hash to the join keys forces a separate shuffle, whose runtime statistics also let Spark
    broadcast the table when it is small.
    """
    join_keys = [key] if isinstance(key, str) else key
    left, right = (
        side.withColumn("_key_hash", F.hash(*join_keys)) for side in (rows, table)
    )
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def prefilter_by_keys(rows: DataFrame, target_keys: DataFrame, key: str) -> DataFrame:
    """Prefilter ``rows`` without shuffling them, ahead of a join that keeps only ``target_keys``.

    A row is kept if its ``key`` shares a hash bucket with a target key. There are no false
    negatives, but the join is still needed to remove false positives. The filter is more
    selective with fewer target keys.
    """
    bucket = hash_bucket(PREFILTER_BUCKETS, key)
    target_buckets = target_keys.select(bucket.alias("_bucket")).distinct()
    return rows.join(broadcast(target_buckets), bucket == col("_bucket"), "left_semi")


def estimate_size_bytes(frame: DataFrame) -> Column:
    """Return an aggregate expression estimating the in-memory size of ``frame`` in bytes."""
    row_bytes = lit(8 * (len(frame.columns) + 1))
    for field in frame.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return F.sum(row_bytes)


def is_broadcast_size(size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast threshold."""
    return size_bytes <= BROADCAST_BYTES


def fits_broadcast(frame: DataFrame) -> bool:
    """Scan a materialized table to check whether it is small enough to broadcast."""
    return is_broadcast_size(frame.agg(estimate_size_bytes(frame)).first()[0] or 0)


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits; larger tables use a shuffle join.

    Without the hint, Spark may broadcast the other side, whose compressed files look smaller.
    """
    return broadcast(frame) if fits_broadcast(frame) else frame


def top_n_per_group(
    frame: DataFrame, group_key: str, order: Ordering, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    For ``n`` up to 1,000, Spark applies the group limit before the shuffle, so the task for a
    skewed group receives only ``n`` rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(group_key).orderBy(*order))
    return frame.withColumn("rank", rank).filter(col("rank") <= n)


def top_n_overall(frame: DataFrame, order: Ordering, n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``rank``, ranking only those rows in one task."""
    rank = row_number().over(Window.orderBy(*order))
    return frame.orderBy(*order).limit(n).withColumn("rank", rank)


def with_row_index(
    frame: DataFrame, order: Ordering, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based ``position`` column that follows ``order`` in each ``within`` group.

    Rows are numbered locally in each range partition, then shifted using an offset table with
    one row per partition and ``within`` value. ``within`` must have low cardinality.
    """
    numbered = materialize(
        frame.orderBy(*within, *order).withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    group_keys = ["_part", *within]
    stats = numbered.groupBy(*group_keys).agg(
        count("*").alias("rows"), F.min("_serial").alias("first")
    )
    rows_before = F.sum("rows").over(
        Window.partitionBy(*within).orderBy("_part")
    ) - col("rows")
    offsets = materialize(
        stats.select(*group_keys, (rows_before - col("first")).alias("_shift"))
    )
    position = (col("_serial") + col("_shift")).alias("position")
    return numbered.join(broadcast(offsets), group_keys).select(
        *frame.columns, position
    )


def collect_sorted_lists(
    frame: DataFrame, group_key: str, entry: Column, output_col: str
) -> DataFrame:
    """Collect each group's entries into a sorted array, for reports that need the full list.

    Duplicate entries are counted in parallel, and each task collects its share as a sorted run.
    The final task for a group only merges the runs and expands the counts back into duplicates.
    """
    merged = sort_array(collect_list(struct("entry", "copies")))
    expanded = flatten(transform(merged, lambda x: array_repeat(x.entry, x.copies)))
    return (
        frame.groupBy(group_key, entry.alias("entry"))
        .agg(count("*").cast("int").alias("copies"))
        .sortWithinPartitions(group_key, "entry")
        .groupBy(group_key)
        .agg(expanded.alias(output_col))
    )
