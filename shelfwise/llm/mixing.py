"""Mixing sources to target weights, in fixed-length blocks of words.

Each source's documents are concatenated and split into blocks. Every output shard samples its slot
count per source from a multinomial distribution. A source's n-th slot gets the block at index n of
a keyed permutation of its block numbers, with a new permutation per epoch, so blocks are sampled
without replacement within an epoch. Slots and blocks are then joined on block number.

These steps shuffle only metadata. Text is joined last, and only for outputs that need it.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwise.functions.hashing import splitmix64
from shelfwise.llm.batches import concat_ranges
from shelfwise.scaling import materialize_as_table, get_target_parallelism

# Multinomial sampling needs one value per source in a single process's memory.
MAX_SOURCES = 1_000_000
# Shards are sampled in independent runs, each with an even share of every source's blocks.
RUN_SHARDS = 256
FEISTEL_ROUNDS = 4
SLOT_SCHEMA = (
    "shard long, slot long, source_number long, epoch long, block long, slot_words long"
)

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``share`` times the corpus word count, up to ``max_epochs`` per source."""

    share: float = 1.0
    max_epochs: float = 3.0
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 42


@dataclass(frozen=True)
class Mixture:
    """A mix of ``docs``, described by two tables with the join key ``document``.

    ``sizes`` has every document's ``doc_id``, ``source`` and ``size``, and its source's
    ``source_size`` and ``target``. Each row of ``spans`` maps ``n_words`` of a document, starting at
    ``first_word``, to word offset ``place`` in a ``shard``'s ``slot``, for one source ``epoch``.
    """

    docs: DataFrame
    sizes: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``sizes`` with ``taken``, each document's sampled word count including repeats."""
        sampled_words = self.spans.groupBy("document").agg(
            F.sum("n_words").alias("taken")
        )
        return (
            self.sizes.join(sampled_words, "document", "left")
            .drop("document")
            .fillna(0, "taken")
        )

    def blocks(self) -> DataFrame:
        """Return the packed blocks: ``shard``, ``slot``, ``source``, ``doc_ids`` and ``text``.

        Documents are newline-separated. Only a source's last block and last sample may be partial.
        """
        sorted_spans = sort_array(
            collect_list(struct("span.place", "row.doc_id", "text"))
        )
        text = array_join(sorted_spans["text"], "\n")
        return (
            self._with_texts(self.spans, "shard", "slot", "place")
            .groupBy("span.shard", "span.slot", "row.source")
            .agg(sorted_spans["doc_id"].alias("doc_ids"), text.alias("text"))
        )

    def documents(self) -> DataFrame:
        """Return the mix in the schema of ``docs``, one row per contiguous word range and epoch.

        A document sampled in full keeps its exact text, and one sampled twice has two rows.
        """
        window = Window.partitionBy("document").orderBy("epoch", "first_word")
        skipped_words = (
            col("first_word") + col("n_words") - F.sum("n_words").over(window)
        )
        merged_spans = (
            self.spans.withColumn("skipped", skipped_words)
            .groupBy("document", "size", "epoch", "skipped")
            .agg(
                F.min("first_word").alias("first_word"),
                F.sum("n_words").alias("n_words"),
            )
        )
        row = col("row").withField("text", col("text"))
        return self._with_texts(merged_spans).select(row.alias("row")).select("row.*")

    def _with_texts(self, spans: DataFrame, *extra_cols: str) -> DataFrame:
        """Return each ``span`` with its document ``row`` and ``text``, shuffling each document once."""
        is_partial = col("n_words") < col("size")
        span = struct("first_word", "n_words", is_partial.alias("cut"), *extra_cols)
        spans_by_doc = spans.groupBy("document").agg(collect_list(span).alias("spans"))
        keyed_docs = self.docs.select(_document_key(), struct("*").alias("row"))
        words_with_whitespace = regexp_extract_all("row.text", lit(r"\s*+\S++\s*+"), 0)

        def attach_text(span: Column) -> Column:
            sliced_text = array_join(
                F.slice("words", span.first_word + 1, span.n_words), ""
            )
            text = when(span.cut, sliced_text).otherwise(col("row.text"))
            return struct(span.alias("span"), text.alias("text"))

        return (
            keyed_docs.dropDuplicates(["document"])
            .join(spans_by_doc, "document")
            .withColumn(
                "words", when(array_contains("spans.cut", True), words_with_whitespace)
            )
            .withColumn("bare", col("row").withField("text", lit("")))
            .select(col("bare"), inline(transform("spans", attach_text)))
            .withColumnRenamed("bare", "row")
        )


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> Mixture:
    """Mix ``docs`` so that each ``source`` meets its target, to the nearest word.

    ``weights`` maps sources to weights, defaulting to 0. A sequence is instead cycled over the
    sources in code point order, nulls last. Words are delimited by ASCII whitespace.
    The mix is deterministic for the same rows and seed, regardless of order or partitioning.

    Null sources and null ids are valid values. Null and empty texts have size 0, and a long text
    spans multiple blocks. Rows are deduplicated by id, source and text. Empty input produces an
    empty mix.
    """
    spark = docs.sparkSession
    word_count = coalesce(regexp_count("text", lit(r"\S++")), lit(0)).cast("long")
    doc_sizes = materialize_as_table(
        docs.select(_document_key(), "source", word_count.alias("size")).distinct()
    )
    sources = _source_targets(doc_sizes, weights, settings)
    source_lookup = spark.createDataFrame(sources).withColumnRenamed("source", "name")
    sizes = doc_sizes.join(
        broadcast(source_lookup), col("source").eqNullSafe(col("name"))
    )
    sizes = sizes.withColumn("doc_id", col("document.doc_id"))

    block_words = settings.block_words
    doc_start = col("offset")
    doc_end = col("offset") + col("size")
    blocks = expr(
        f"sequence(`offset` div {block_words}, (`offset` + size - 1) div {block_words})"
    )
    block_start = col("block") * block_words
    span_start = greatest(doc_start, block_start)
    span_end = least(doc_end, block_start + col("slot_words"))
    # Force a sort-merge join: Spark would estimate size from the few input rows and broadcast slots.
    slots = _build_slots(spark, sources, settings).hint("merge")
    spans = (
        _with_offsets(sizes.filter(col("size") > 0), settings.seed)
        .withColumn("block", explode(blocks))
        .join(slots, ["source_number", "block"])
        .filter(span_end > span_start)
        .select(
            *(
                "shard",
                "slot",
                "source",
                "epoch",
                "block",
                "document",
                "doc_id",
                "size",
            ),
            (span_start - block_start).alias("place"),
            (span_start - doc_start).alias("first_word"),
            (span_end - span_start).alias("n_words"),
        )
    )
    columns = ("document", "doc_id", "source", "size", "source_size", "target")
    return Mixture(docs, sizes.select(*columns), spans)


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap to uncapped entries."""
    is_capped = np.zeros(len(caps), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum() or 1.0
        targets = np.where(
            is_capped, caps, (total - caps[is_capped].sum()) * weights / uncapped_weight
        )
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` determined by its ``key``.

    A Feistel network permutes a domain of the next power of four, with cycle walking until the
    value is in range. No lookup table is needed, so any task can compute any index.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(FEISTEL_ROUNDS):
            key = splitmix64(key)
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _document_key() -> Column:
    """Build a join key that distinguishes rows with duplicate or null ids."""
    digest = xxhash64(isnull("source"), "source", "text")
    # Match the stored key's type, or the join adds a cast and shuffles the texts again.
    return (
        struct("doc_id", digest)
        .cast("struct<doc_id: long, digest: long>")
        .alias("document")
    )


def _source_targets(
    doc_sizes: DataFrame, weights: Weights, settings: MixSettings
) -> pa.Table:
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"Cannot weigh more than {MAX_SOURCES:,} sources; group them first."
        )
    if isinstance(weights, Mapping):
        weights = [weights.get(source, 0.0) for source in sources["source"].to_pylist()]
    source_weights = np.resize(np.array(weights, float), len(sources))
    if not (np.isfinite(source_weights) & (source_weights >= 0)).all():
        raise ValueError("Weights must be finite and not negative.")
    sizes = sources["source_size"].to_numpy().astype(float)
    targets = allocate_capped_targets(
        source_weights, settings.max_epochs * sizes, settings.share * sizes.sum()
    )
    sources = sources.append_column("target", pa.array(targets))
    return sources.append_column("source_number", pa.array(np.arange(len(sources))))


def _with_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's word ``offset`` within its source, in a pseudorandom order.

    The sort key's leading bits split every source into buckets, which are summed separately.
    """
    bucket_bits = (16 * get_target_parallelism(sizes.sparkSession)).bit_length()
    sort_key = xxhash64(lit(seed), "document")
    bucketed = sizes.withColumns(
        {"lot": sort_key, "lane": shiftright(sort_key, 64 - bucket_bits)}
    )
    bucket_cols = ["source_number", "lane"]

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("size").over(window) - col("size")

    bucket_sizes = bucketed.groupBy(bucket_cols).agg(F.sum("size").alias("size"))
    base_offset = exclusive_prefix_sum(
        Window.partitionBy("source_number").orderBy("lane")
    ).alias("base")
    local_offset = exclusive_prefix_sum(
        Window.partitionBy(bucket_cols).orderBy("lot", "document")
    )
    return bucketed.join(
        bucket_sizes.select(*bucket_cols, base_offset), bucket_cols
    ).withColumn("offset", col("base") + local_offset)


def _build_slots(
    spark: SparkSession, sources: pa.Table, settings: MixSettings
) -> DataFrame:
    """Build one row per slot of every shard, with its assigned block."""
    sizes = sources["source_size"].to_numpy()
    caps = np.floor(settings.max_epochs * sizes)
    target_words = np.minimum(np.rint(sources["target"].to_numpy()), caps).astype(
        np.int64
    )
    full_epochs, remainder = np.divmod(target_words, np.maximum(sizes, 1))
    quotas = full_epochs * -(-sizes // settings.block_words) + -(
        -remainder // settings.block_words
    )
    n_shards = -(-int(quotas.sum()) // settings.shard_blocks)
    n_runs = max(1, -(-n_shards // RUN_SHARDS))
    shards_per_run = -(-n_shards // n_runs)
    fill_shard = partial(_fill_shard, sizes, target_words, settings)

    def sample_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (run for batch in batches for run in batch["id"].to_pylist()):
            rng = np.random.default_rng([settings.seed, run])
            offsets = quotas * run // n_runs
            end_offsets = quotas * (run + 1) // n_runs
            for shard in range(shards_per_run):
                n_slots = (end_offsets - offsets).sum() // (shards_per_run - shard)
                counts = _sample_source_counts(rng, n_slots, end_offsets - offsets)
                yield fill_shard(rng, run * shards_per_run + shard, offsets, counts)
                offsets = offsets + counts

    runs = spark.range(n_runs, numPartitions=min(n_runs, get_target_parallelism(spark)))
    return runs.mapInArrow(sample_slots, SLOT_SCHEMA)


def _sample_source_counts(
    random: np.random.Generator, n_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts weighted by each source's remaining quota, resampling any excess."""
    counts = np.zeros_like(quotas)
    while n_unfilled := n_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            random.multinomial(n_unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def _fill_shard(
    sizes: np.ndarray,
    words: np.ndarray,
    settings: MixSettings,
    random: np.random.Generator,
    shard: int,
    drawn: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Assign each source's next ``counts`` blocks to the slots of one shard."""
    block_words = settings.block_words
    source = np.repeat(np.arange(len(counts)), counts)
    size = sizes[source]
    epoch, position = np.divmod(concat_ranges(drawn, counts), -(-size // block_words))
    keys = splitmix64(splitmix64(source << 32 | epoch) + settings.seed)
    # Keep a source's partial block last in every epoch, so each position's word offset is known.
    block = position.copy()
    is_full = position < size // block_words
    block[is_full] = permute_indices(
        position[is_full], size[is_full] // block_words, keys[is_full]
    )
    remaining_words = (
        np.minimum(size, words[source] - epoch * size) - position * block_words
    )
    return pa.record_batch(
        {
            "shard": np.full(len(source), shard),
            "slot": random.permutation(len(source)),
            "source_number": source,
            "epoch": epoch,
            "block": block,
            "slot_words": np.minimum(remaining_words, block_words),
        }
    )
