"""Near-duplicate detection with SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``r`` if and only if some *variant* is within ``r / 2``
bits of both, rounded up for one and down for the other. Each distinct fingerprint is therefore
expanded to all variants in its half-radius Hamming ball, and fingerprints match on shared variants.

Variants are partitioned by *cell*, the XOR of their bit groups. A ball's 2,081 variants (for
``r = 3``) map to a few dozen cells, so a fingerprint is shuffled once per cell and its variants are
enumerated after the shuffle. Every bit affects the cell, which spreads a large cluster of near
duplicates over many cells. Exact duplicates share a fingerprint and are deduplicated first.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    min_by,
    struct,
)

from shelfwise.llm.batches import flatten_non_empty, apply_text_udf, concat_ranges
from shelfwise.llm.components import (
    find_component_roots,
    replace_with_roots,
    find_local_roots,
)
from shelfwise.llm.selection import exclude_doc_ids
from shelfwise.scaling import lookup, materialize_as_table, get_target_parallelism

# Target variants per cell; the cell count scales with the corpus. Affects cost, not results.
VARIANTS_PER_CELL = 2**22
MIN_CELL_BITS = 10
PREFILTER_BITS = 21


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words is one shingle, and a null text or one without
    words has fingerprint zero.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, width=shingle_words), text, "long"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_bits`` are linked, and each connected component is
    identified by its smallest id. Texts are never truncated; null and empty ones are linked like
    any other. Duplicate rows are preserved. A row with a null id belongs to a component but never
    supplies its id. Empty input returns no rows.
    """
    fingerprints = materialize_as_table(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    roots = find_component_roots(build_fingerprint_edges(fingerprints, max_bits))
    with_roots = replace_with_roots(
        fingerprints.withColumn("root", col("fingerprint")), "root", roots
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup(with_roots, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows that share an id, including null, are treated as one document. If that id represents any
    group, its row with the smallest text is kept.
    """
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    duplicates = materialize_as_table(
        near_duplicate_groups(docs, shingle_words, max_bits)
        .groupBy("doc_id")
        .agg(bool_or(is_representative).alias("leads"), count("*").alias("n_rows"))
        .filter(~col("leads") | (col("n_rows") > 1))
    )
    unique_docs = exclude_doc_ids(docs, duplicates)
    repeated_ids = duplicates.filter("leads")
    if repeated_ids.isEmpty():
        return unique_docs
    versions = docs.join(
        repeated_ids, docs["doc_id"].eqNullSafe(repeated_ids["doc_id"]), "left_semi"
    )
    deduped = versions.groupBy("doc_id").agg(
        min_by(struct("*"), struct("text")).alias("row")
    )
    return unique_docs.union(deduped.select("row.*"))


def build_fingerprint_edges(df: DataFrame, max_bits: int) -> DataFrame:
    """Build ``fingerprint`` edges with the same connectivity as all pairs within ``max_bits``.

    Each cell returns a spanning forest of its verified pairs, so the edge count grows with the
    number of fingerprints rather than quadratically with cluster size.
    """
    radii = range((max_bits + 1) // 2 + 1)
    masks = [
        sum(1 << bit for bit in bits)
        for n in radii
        for bits in combinations(range(64), n)
    ]
    ball = np.array(masks, np.uint64)
    cell_bits = max(
        MIN_CELL_BITS, (df.count() * len(ball) // VARIANTS_PER_CELL).bit_length()
    )
    shifts = range(0, 64, cell_bits)
    cell_mask = 2**cell_bits - 1

    cell_deltas = np.bitwise_xor.reduce([ball >> shift for shift in shifts]) & cell_mask
    masks_by_delta = {
        int(delta): ball[cell_deltas == delta] for delta in np.unique(cell_deltas)
    }
    xor_fold_sql = " ^ ".join(
        f"shiftrightunsigned(fingerprint, {shift})" for shift in shifts
    )

    def build_cell_edges(cell_rows: pa.Table) -> pa.Table:
        groups = [
            (members.values.to_numpy().view(np.uint64), masks_by_delta[delta.as_py()])
            for delta, members in zip(
                cell_rows["move"], cell_rows["members"], strict=True
            )
        ]
        nodes, roots = find_local_roots(
            *_find_verified_pairs(groups, max_bits).view(np.int64)
        )
        return pa.table({"node": nodes, "other": roots}).filter(nodes != roots)

    return (
        df.groupBy(expr(f"({xor_fold_sql}) & {cell_mask}").alias("home"))
        .agg(collect_set("fingerprint").alias("members"))
        .withColumn("move", explode(lit(np.array(list(masks_by_delta)))))
        .select(col("home").bitwiseXOR(col("move")).alias("cell"), "move", "members")
        .repartition(get_target_parallelism(df.sparkSession), "cell")
        .groupBy("cell")
        .applyInArrow(build_cell_edges, "node long, other long")
    )


def _find_verified_pairs(
    groups: list[tuple[np.ndarray, np.ndarray]], max_bits: int
) -> np.ndarray:
    """Return a cell's distinct verified pairs, given its (fingerprints, XOR masks) groups.

    A *hub* is a fingerprint within ``max_bits // 2`` bits of a variant. It is within ``max_bits``
    of every fingerprint sharing that variant, so pairing them with one hub preserves connectivity.
    """
    inner = [
        (members, masks[np.bitwise_count(masks) <= max_bits // 2])
        for members, masks in groups
    ]
    hubs = np.concatenate([np.repeat(members, len(masks)) for members, masks in inner])
    hub_variants = np.concatenate(
        [(members[:, None] ^ masks).ravel() for members, masks in inner]
    )
    hub_variants, first_indices = np.unique(hub_variants, return_index=True)
    hubs = hubs[first_indices]
    prefilter = np.zeros(2**PREFILTER_BITS, bool)
    prefilter[_prefilter_slots(hub_variants)] = True

    matches = []
    for members, masks in groups:
        variants = (members[:, None] ^ masks).ravel()
        hits = np.flatnonzero(prefilter[_prefilter_slots(variants)])
        hub_idx = np.minimum(
            np.searchsorted(hub_variants, variants[hits]), len(hub_variants) - 1
        )
        pairs = np.stack([members[hits // len(masks)], hubs[hub_idx]])
        matches.append(
            pairs[:, (hub_variants[hub_idx] == variants[hits]) & (pairs[0] != pairs[1])]
        )
    pairs = np.unique(np.concatenate(matches, axis=1), axis=1)
    return np.ascontiguousarray(
        pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_bits]
    )


def _prefilter_slots(variants: np.ndarray) -> np.ndarray:
    return ((variants * 0x9E3779B97F4A7C15) >> (64 - PREFILTER_BITS)).view(np.int64)


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words, row_ids = flatten_non_empty(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    n_words = np.bincount(row_ids, minlength=len(texts))
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    starts = concat_ranges(np.cumsum(n_words) - n_words, n_shingles)
    row_ids = row_ids[starts]
    parts = [
        words.take(pa.array(starts + n, mask=n >= n_words[row_ids]))
        for n in range(width)
    ]
    shingles = pc.binary_join_element_wise(
        *parts, pa.scalar(" ", words.type), null_handling="skip"
    )
    encoded = shingles.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(42)), "<u8", len(encoded)
    )

    # A histogram per byte takes eight passes, whereas counting each bit would take 64.
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    bit_counts = [
        np.bincount(row_ids * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ bit_table
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority, axis=1).view("<i8").ravel())
