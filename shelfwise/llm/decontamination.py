"""Detect benchmark items in documents, even with reordered passages, using greedy string tiling.

1. A *seed* is the hash of an n-gram of ``min_match`` words. One pass over the corpus reduces each
   document to an *excerpt*: the words covered by seeds that pass a Bloom filter of benchmark seeds.
   Every tile lies within the excerpt. The filter's size is capped; exceeding its capacity only adds
   false positives.
2. Excerpts are joined to items on seeds. Prefix filtering drops each item's most frequent seeds as
   long as they cannot reach the threshold together, so boilerplate phrases generate no candidate
   pairs and no match is missed.
3. Each candidate pair is tiled, and is a match if the tiles cover enough of the item.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    bit_or,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfwise.llm.batches import to_list_array, apply_text_udf, iter_text_chunks
from shelfwise.llm.selection import exclude_doc_ids
from shelfwise.llm.tiling import greedy_string_tiling, hash_words, hash_ngrams
from shelfwise.scaling import broadcast_if_small, lookup, materialize_as_table

MAX_FILTER_WORDS = 2**22
# A seed's low bits select a 64-bit filter word; the six bits at each offset select a bit within it.
FILTER_PROBES = (40, 46, 52, 58)
EXCERPT_SCHEMA = "doc_id long, words array<long>, starts array<int>, ends array<int>, seeds array<long>"
TILES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["start", "end", "item_word", "n_words"], pa.int32()))
)


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Find document and ``benchmark`` item pairs with a coverage of at least ``min_coverage``.

    ``benchmark`` has the columns ``item_id`` and ``text``.

    Returns ``doc_id``, ``item_id``, ``coverage`` (the fraction of the item's words in tiles of at
    least ``min_match`` words) and ``tiles``. Each tile has its zero-based code point range
    ``[start, end)`` in the document, its first ``item_word`` and its ``n_words``. Case and
    punctuation are ignored, and matches of equal length are tiled from left to right.

    Texts are never truncated. Null texts and texts shorter than ``min_match`` words match nothing.
    Duplicate rows on either side produce duplicate matches, and null ids are preserved. If either
    table is empty, so is the result.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    return_type = "struct<item_words: array<long>, seeds: array<long>>"
    hashed = benchmark.withColumn(
        "parts",
        apply_text_udf(partial(_hash_benchmark_items, min_match), "text", return_type),
    )
    items = materialize_as_table(
        hashed.select("item_id", "parts.*", monotonically_increasing_id().alias("item"))
    )
    seed_filter = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))
    excerpts = materialize_as_table(
        docs.select(col("doc_id").cast("long"), "text")
        .mapInArrow(partial(_extract_excerpts, seed_filter, min_match), EXCERPT_SCHEMA)
        .withColumn("excerpt", monotonically_increasing_id())
    )
    seen = excerpts.select("excerpt", explode(array_distinct("seeds")).alias("seed"))
    keys = materialize_as_table(
        _select_signature_seeds(items, seen, min_match, min_coverage)
    )
    pairs = (
        lookup(seen, broadcast_if_small(keys), "seed")
        .select("excerpt", "item")
        .distinct()
    )
    pairs = lookup(pairs, excerpts.drop("seeds"), "excerpt")
    pairs = lookup(pairs, broadcast_if_small(items.drop("seeds")), "item")

    schema = pairs.select(
        "doc_id", "item_id", F.size("item_words").alias("item_size")
    ).schema
    schema = schema[:].add("tiles", from_arrow_type(TILES_TYPE))
    n_covered = aggregate("tiles.n_words", lit(0), lambda acc, n_words: acc + n_words)
    return (
        pairs.mapInArrow(partial(_compute_tiles, min_match), schema)
        .select(
            "doc_id",
            "item_id",
            (n_covered / col("item_size")).alias("coverage"),
            "tiles",
        )
        .where(col("coverage") >= min_coverage)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop documents matching a benchmark item. Rows sharing an id are kept or dropped together."""
    return exclude_doc_ids(
        docs, find_benchmark_matches(docs, benchmark, min_match, min_coverage)
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of item seeds, capped at ``MAX_FILTER_WORDS`` 64-bit words."""
    seeds = items.select(explode("seeds").alias("seed"))
    size = min(MAX_FILTER_WORDS, 4 << seeds.count().bit_length())
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in FILTER_PROBES
    )
    blocks = seeds.groupBy(col("seed").bitwiseAND(size - 1)).agg(bit_or(expr(mask)))
    indices, values = (column.to_numpy() for column in blocks.toArrow().columns)
    bloom = np.zeros(size, np.int64)
    bloom[indices] = values
    return bloom


def _select_signature_seeds(
    items: DataFrame, seen: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select each item's signature seeds, at least one of which occurs in any matching document.

    Words are ranked in descending order by the frequency of the most common seed covering them. The
    cutoff is the frequency at the word where ``min_coverage`` is reached. Seeds above the cutoff
    are dropped, because even together they cover too few words to match.
    """
    per_word = posexplode(arrays_zip("item_words", "seeds")["seeds"]).alias(
        "place", "seed"
    )
    words = items.select("item", F.size("item_words").alias("size"), per_word)
    item_window = Window.partitionBy("item")
    ngram_window = item_window.orderBy("place").rowsBetween(1 - min_match, 0)
    meets_coverage = (
        row_number().over(item_window.orderBy(desc("commonest"))) / col("size")
        >= min_coverage
    )
    return (
        lookup(words, seen.groupBy("seed").count(), "seed", "left")
        .withColumn("commonest", F.max("count").over(ngram_window))
        .withColumn("deciding", when(meets_coverage, col("commonest")))
        .withColumn("limit", F.max("deciding").over(item_window))
        .where(col("count") <= col("limit"))
        .select("item", "seed")
        .distinct()
    )


def _hash_benchmark_items(min_match: int, texts: pa.Array) -> pa.Array:
    words = hash_words(texts)
    seed_starts, seeds = hash_ngrams(words, min_match)
    lists = [
        to_list_array(values, np.bincount(row_ids, minlength=len(texts)))
        for values, row_ids in [
            (words.hashes, words.owners),
            (seeds, words.owners[seed_starts]),
        ]
    ]
    return pa.StructArray.from_arrays(lists, ["item_words", "seeds"])


def _extract_excerpts(
    seed_filter: Broadcast, min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bloom = seed_filter.value
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"]):
            words = hash_words(texts)
            seed_starts, seeds = hash_ngrams(words, min_match)
            for shift in FILTER_PROBES:
                is_hit = (
                    bloom[seeds & (len(bloom) - 1)] >> (seeds >> shift & 63) & 1 == 1
                )
                seed_starts = seed_starts[is_hit]
                seeds = seeds[is_hit]
            covered = np.zeros(len(words.hashes), bool)
            covered[seed_starts[:, None] + np.arange(min_match)] = True
            # Keep the word after each covered run as a zero sentinel, so no tile can span a gap.
            word_indices = np.flatnonzero(covered | np.r_[False, covered[:-1]])
            n_words = np.bincount(words.owners[word_indices], minlength=len(texts))
            n_seeds = np.bincount(words.owners[seed_starts], minlength=len(texts))
            excerpts = {
                "doc_id": batch["doc_id"][row_slice],
                "words": to_list_array(
                    words.hashes[word_indices] * covered[word_indices], n_words
                ),
                "starts": to_list_array(
                    words.starts[word_indices].astype(np.int32), n_words
                ),
                "ends": to_list_array(
                    words.ends[word_indices].astype(np.int32), n_words
                ),
                "seeds": to_list_array(seeds, n_seeds),
            }
            yield pa.record_batch(excerpts).filter(n_seeds > 0)


def _compute_tiles(
    min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = []
        columns = batch.select(["item_words", "words", "starts", "ends"]).columns
        for row in zip(*columns, strict=True):
            item_words, doc_words, starts, ends = (
                cell.values.to_numpy() for cell in row
            )
            matches = greedy_string_tiling(item_words, doc_words, min_match)
            tiles.append(
                sorted(
                    (starts[pos], ends[pos + n - 1], item_pos, n)
                    for item_pos, pos, n in matches
                )
            )
        yield (
            batch.select(["doc_id", "item_id"])
            .append_column("item_size", batch["item_words"].value_lengths())
            .append_column("tiles", pa.array(tiles, TILES_TYPE))
        )
