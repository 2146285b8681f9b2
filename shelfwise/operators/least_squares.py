"""Alternating least squares (ALS) that shuffles only the factors, never the cached ratings.

The ratings are partitioned once by user and once by product into cached pages of bounded size. Each
task processes one block of pages, deserializing one page at a time. In a half step, each block
receives the other side's factor vectors, solves for its own keys, and sends each new vector once to
every block that needs it. The block count is therefore kept as low as parallelism and task memory
allow. A skewed key with too many ratings for one page is split across several pages, which send
partial sums of its normal equations to all blocks to be added up and solved.

Spark passes each group to Python in full, and a task's groups in ascending order. A block is thus
processed as a sequence of groups: first its messages, then one group per page. Only the received
vectors are retained between groups; a page's output is emitted before the next page is read.

The block count affects only performance: initial vectors depend only on the key and the seed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    lit,
    log2,
    monotonically_increasing_id,
    sqrt,
    stack,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfwise.functions.hashing import hash_bucket
from shelfwise.operators import rating_pages as pages
from shelfwise.operators.keys import RATING_KEYS
from shelfwise.operators.rating_pages import AlsSettings
from shelfwise.scaling import lookup, materialize, materialize_with_metric

# Lower and upper targets for rated pairs per block, subject to core count and data size.
SMALL_BLOCK_PAIRS = 20_000
BLOCK_PAIRS = 2**25
# Approximate limit on the bytes a block receives in a half step.
MESSAGE_BUFFER_BYTES = 2**29
PAGE_PAIRS = 2**16
# Approximate limit on the pairs a single key contributes to one page.
KEY_PAIRS = 100_000
PAGES_PER_TASK = 8
STEPS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class NumberedRatings:
    """Deduplicated ratings with numeric user and product IDs.

    ``rows`` holds ``size`` distinct ratings with their occurrence count ``n``, and ``keys`` maps
    users and products to IDs. Rows whose ``split`` is 'test' are held out.
    """

    rows: DataFrame
    keys: DataFrame
    size: int

    @classmethod
    def of(cls, ratings: DataFrame, *extra_columns: str) -> "NumberedRatings":
        """Deduplicate ``normalized`` ratings and assign IDs, also retaining ``extra_columns``."""
        value = col("normalized").cast("double").alias("normalized")
        counts = ratings.groupBy("username", "asins", value, *extra_columns).agg(
            count("*").alias("n")
        )
        rows, size = materialize_with_metric(counts, count("*"))
        stacked_keys = stack(lit(2), lit("user"), "username", lit("product"), "asins")
        keys = materialize(
            rows.select(stacked_keys.alias("side", "key_text"))
            .groupBy("side", "key_text")
            .agg(count("*").alias("n_pairs"))
            .withColumn("id", monotonically_increasing_id())
        )
        for side, key in reversed(RATING_KEYS.items()):
            id_mapping = keys.filter(col("side") == side).select(
                col("key_text").alias(key),
                col("id").alias(f"{side}_id"),
                ceil(col("n_pairs") / KEY_PAIRS).alias(f"{side}_parts"),
            )
            rows = lookup(rows, id_mapping, key)
        return cls(rows, keys, size)


class RatingBlocks:
    """Context manager that partitions and caches ``normalized`` ratings for repeated ALS fits.

    Blocks are sized for ``at_once`` concurrent fits with vectors of up to ``rank`` dimensions.
    """

    def __init__(
        self,
        ratings: DataFrame | NumberedRatings,
        rank: int = AlsSettings.rank,
        at_once: int = 1,
    ):
        if isinstance(ratings, DataFrame):
            ratings = NumberedRatings.of(ratings)
        cores = ratings.rows.sparkSession.sparkContext.defaultParallelism
        self._keys = ratings.keys
        self._n_blocks = n_blocks = _block_count(
            ratings, rank, max(2, cores // at_once)
        )
        n_pages = n_blocks * max(1, math.ceil(ratings.size / n_blocks / PAGE_PAIRS))
        packed_pages = (
            self._entries(ratings.rows, n_pages)
            .repartitionById(
                max(min(n_pages, cores), n_pages // PAGES_PER_TASK), "page"
            )
            .groupBy("page", "side")
            .applyInArrow(
                lambda entries: pages.pack_page(entries, n_blocks), pages.PAGE_SCHEMA
            )
        )
        self._blocks = (
            materialize(packed_pages).repartitionById(n_blocks, "turn").persist()
        )
        # Populate the cache so that Spark knows its partitioning and does not reshuffle the blocks.
        self._blocks.count()

    def __enter__(self) -> "RatingBlocks":
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def fit(self, settings: AlsSettings) -> DataFrame:
        """Fit the factors, solving for users last.

        Returns ``side``, ``key_text``, ``n_ratings`` and ``features``.
        """
        return self._factors(self._last_messages(settings), settings)

    def fit_and_measure(self, settings: AlsSettings) -> tuple[DataFrame, Row]:
        """Return the factors from :meth:`fit` and their ``model_errors`` plus ``n_held_out``.

        The metrics are computed without shuffling the ratings.
        """
        messages = self._last_messages(settings)
        buffer = pages.MessageBuffer(settings)
        sums = (
            self._pages("user")
            .cogroup(self._inboxes(messages))
            .applyInArrow(
                lambda page, incoming: pages.error_sums(page, incoming, buffer),
                pages.ERROR_SUMS_SCHEMA,
            )
        )

        def mean(sum_column: str, count_column: str = "n_scored") -> Column:
            return try_divide(F.sum(sum_column), F.sum(count_column))

        errors = sums.agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("n_train", "n_held_out", "n_scored")
            ),
            sqrt(mean("constant")).alias("constant_rmse"),
            sqrt(mean("train", "n_train")).alias("train_rmse"),
            sqrt(mean("test")).alias("test_rmse"),
            mean("absolute").alias("test_mae"),
        )
        return self._factors(messages, settings), errors.first()

    def half_step(
        self,
        side: str,
        messages: DataFrame | None,
        settings: AlsSettings,
        last: bool = False,
    ) -> DataFrame:
        """Solve for one side's factors and return its outgoing messages.

        Uses the other side's ``messages``, or initial vectors if ``None``. After the ``last``
        iteration, each user block holds the vectors of its users and of their products.
        """
        if messages is None:
            return self._pages(side, "lots").applyInArrow(
                lambda page: pages.build_initial_messages(page, settings, last),
                pages.MESSAGE_SCHEMA,
            )
        keep_local = last and side == "user"
        buffer = pages.MessageBuffer(settings)
        cogrouped = self._pages(side).cogroup(self._inboxes(messages))
        return cogrouped.applyInArrow(
            lambda page, incoming: pages.answers(
                page, incoming, buffer, last, keep_local
            ),
            pages.MESSAGE_SCHEMA,
        )

    def _last_messages(self, settings: AlsSettings) -> DataFrame:
        messages, n_steps = None, 2 * settings.iterations
        for step in range(1, n_steps + 1):
            side = "product" if step % 2 else "user"
            messages = self.half_step(
                side, messages, settings, last=step >= n_steps - 1
            )
            if step % STEPS_PER_CHECKPOINT == 0 or step == n_steps:
                messages = materialize(messages)
        return messages

    def _factors(self, messages: DataFrame, settings: AlsSettings) -> DataFrame:
        def unpack_factors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return pages.iter_factor_batches(batches, settings)

        block_factors = self._inboxes(messages).applyInArrow(
            unpack_factors, pages.FACTOR_SCHEMA
        )
        factors = self._keys.join(block_factors.dropDuplicates(["id"]), "id")
        return factors.select("side", "key_text", "n_ratings", "features")

    def _entries(self, rows: DataFrame, n_pages: int) -> DataFrame:
        """Emit two entries per rating: one for its user's page and one for its product's page."""
        held_out = col("split") == "test" if "split" in rows.columns else lit(False)

        def assign_page(side: str, other_side: str) -> Column:
            salt = hash_bucket(
                col(f"{side}_parts"), lit(side), f"{other_side}_id", "normalized"
            )
            return ((hash_bucket(n_pages, f"{side}_id") + salt) % n_pages).cast("int")

        def build_entry(
            side: str, other_side: str, init_hash: Column
        ) -> list[Column | str]:
            key_columns = (
                assign_page(side, other_side),
                lit(side),
                f"{side}_id",
                col(f"{side}_parts") == 1,
            )
            return [
                *key_columns,
                f"{other_side}_id",
                assign_page(other_side, side) % self._n_blocks,
                init_hash.cast("long"),
            ]

        init_hash = when(held_out, 0).otherwise(xxhash64("username"))
        entries = stack(
            lit(2),
            *build_entry("user", "product", lit(0)),
            *build_entry("product", "user", init_hash),
        )
        names = "page", "side", "id", "whole", "other_id", "other_block", "lot"
        return rows.select(
            entries.alias(*names), "n", "normalized", held_out.alias("held_out")
        )

    def _pages(self, side: str, *extra_columns: str) -> GroupedData:
        side_pages = self._blocks.filter(col("side") == side)
        return side_pages.select("turn", "ratings", *extra_columns).groupBy("turn")

    def _inboxes(self, messages: DataFrame) -> GroupedData:
        return messages.repartitionById(self._n_blocks, "block").groupBy("block")


def _block_count(ratings: NumberedRatings, rank: int, cores: int) -> int:
    """Estimate the fewest blocks that use all ``cores`` and whose pages and messages fit a task."""
    parallelism = min(cores, ratings.size // SMALL_BLOCK_PAIRS)
    n_blocks = max(1, parallelism, math.ceil(ratings.size / BLOCK_PAIRS))
    max_vectors = MESSAGE_BUFFER_BYTES / (8 * rank + 24)
    if ratings.size <= n_blocks * max_vectors:
        return n_blocks
    size_buckets = ratings.keys.groupBy("side", ceil(4 * log2("n_pairs")))
    histogram = size_buckets.agg(
        count("*").alias("n_keys"), avg("n_pairs").alias("n_pairs")
    ).collect()

    def estimate_vectors_per_block(side: str) -> float:
        return sum(
            row.n_keys * (1 - (1 - 1 / n_blocks) ** row.n_pairs)
            for row in histogram
            if row.side == side
        )

    while max(map(estimate_vectors_per_block, RATING_KEYS)) > max_vectors:
        n_blocks += 1 + n_blocks // 8
    return n_blocks
