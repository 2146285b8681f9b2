"""Score queries against the items of a cell, in tiles sized to fit a single task.

A cell's items are salted into *blocks*, and the queries routed to it (its *probes*) into *shards*.
Each block-shard pair forms a separate tile, so tiles stay bounded even for skewed cells.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, collect_set, explode, lit, sequence

from shelfwise.functions.hashing import hash_bucket
from shelfwise.scaling import lookup, get_target_parallelism
from shelfwise.search.matches import (
    SCORES_AT_ONCE,
    Matches,
    select_top_k_matches,
    relax_thresholds,
    build_match_schema,
    build_match_table,
)
from shelfwise.search.measures import Measure, RootOverlap
from shelfwise.search.tree import top_k_by_tree
from shelfwise.search.vectors import Vectors, enumerate_within_groups

TILE_KEYS = ("cell", "block", "shard")


def assign_blocks(items: DataFrame) -> DataFrame:
    """Hash each item to a ``block``, given the number of ``blocks`` in its cell."""
    return items.withColumn("block", hash_bucket(col("blocks"), "item")).drop("blocks")


def build_exclusion_lists(excluded: DataFrame, items: DataFrame) -> DataFrame:
    """Collect excluded items into ``skip`` lists, one per query and block to bound their size."""
    return (
        lookup(excluded, items.select("item", "cell", "block"), "item")
        .groupBy("query", "cell", "block")
        .agg(collect_set("item").alias("skip"))
    )


def score_tiles(
    probes: DataFrame,
    items: DataFrame,
    measure: Measure,
    k: int,
    skips: DataFrame | None,
) -> DataFrame:
    """Find each probe's top ``k`` items in every block of its cell.

    Both inputs need ``cell`` and its number of ``shards``; probes also need its number of
    ``blocks``. Scores below a probe's ``floor`` and items listed for it in ``skips`` are excluded.
    Returns ``query``, ``item``, ``score``, the rounded score ``grade``, and ``rank`` in the tile.
    """
    probes = probes.withColumn("shard", hash_bucket(col("shards"), "query"))
    probes = probes.withColumn("block", _explode_range("blocks"))
    if skips is not None:
        probes = probes.join(skips, ["query", "cell", "block"], "left")
    items = items.withColumn("shard", _explode_range("shards"))

    schema = build_match_schema(probes)
    tiles = _group_by_tile(probes).cogroup(_group_by_tile(items))
    return tiles.applyInArrow(
        lambda left, right: _top_k_in_tile(measure, k, left, right), schema
    )


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count_col) - 1))


def _group_by_tile(side: DataFrame) -> GroupedData:
    # Re-alias every column: Spark loses the columns of a cogroup whose two sides share a source.
    columns = [col(name).alias(name) for name in side.drop("blocks", "shards").columns]
    return (
        side.select(*columns)
        .repartition(get_target_parallelism(side.sparkSession), *TILE_KEYS)
        .groupBy(*TILE_KEYS)
    )


def _top_k_in_tile(
    measure: Measure, k: int, probes: pa.Table, items: pa.Table
) -> pa.Table:
    items = items.sort_by("item")
    floors = np.asarray(probes["floor"])
    n_pairs = len(probes) * len(items)
    has_exclusions = "skip" in probes.column_names
    step = max(1, SCORES_AT_ONCE // max(1, len(items)))
    if measure.by_tree and n_pairs and not has_exclusions:
        points = measure.query_points(Vectors.of(probes)), measure.item_points(
            Vectors.of(items)
        )
        top_matches = top_k_by_tree(measure, k, *points, floors)
    elif (
        isinstance(measure, RootOverlap)
        and n_pairs > SCORES_AT_ONCE
        and not has_exclusions
    ):
        top_matches = _top_k_with_pruning(measure, k, probes, items, floors, step)
    else:
        top_matches = _top_k_brute_force(measure, k, probes, items, floors, step)
    return build_match_table(measure, top_matches, probes, items)


def _top_k_with_pruning(
    measure: RootOverlap,
    k: int,
    probes: pa.Table,
    items: pa.Table,
    floors: np.ndarray,
    step: int,
) -> Matches:
    """Score the most promising items first, then only those that could still make the top ``k``."""

    def find_top_k(columns: np.ndarray, floors: np.ndarray) -> Matches:
        top_matches = _top_k_brute_force(
            measure, k, probes, items.take(columns), floors, step
        )
        return top_matches._replace(columns=columns[top_matches.columns])

    item_vectors = Vectors.of(items)
    seed_idx = measure.leaders(item_vectors, k)
    seed_matches = find_top_k(seed_idx, floors)
    is_kth = enumerate_within_groups(seed_matches.rows) == k - 1
    updated_floors = floors.copy()
    updated_floors[seed_matches.rows[is_kth]] = seed_matches.scores[is_kth]
    candidate_idx = measure.rivals(
        Vectors.of(probes), item_vectors, relax_thresholds(updated_floors)
    )
    remaining_matches = find_top_k(
        np.setdiff1d(candidate_idx, seed_idx), updated_floors
    )
    return select_top_k_matches(
        measure, k, Matches.joined([seed_matches, remaining_matches])
    )


def _top_k_brute_force(
    measure: Measure,
    k: int,
    probes: pa.Table,
    items: pa.Table,
    floors: np.ndarray,
    step: int,
) -> Matches:
    """Find each probe's top ``k`` by scoring every pair, in chunks of ``step`` probes."""
    item_vectors, matches = Vectors.of(items), []
    for start in range(0, len(probes) if len(items) else 0, step):
        chunk = probes.slice(start, step)
        scores = measure.scores(Vectors.of(chunk), item_vectors)
        if "skip" in chunk.column_names:
            exclusions = chunk["skip"].combine_chunks()
            columns = pc.index_in(exclusions.flatten(), items["item"])
            scores[
                np.asarray(pc.list_parent_indices(exclusions)), np.asarray(columns)
            ] = -np.inf
        top_matches = _top_k_per_row(measure, k, scores, floors[start : start + step])
        matches.append(top_matches._replace(rows=top_matches.rows + start))
    return Matches.joined(matches)


def _top_k_per_row(
    measure: Measure, k: int, scores: np.ndarray, floors: np.ndarray
) -> Matches:
    """Return each row's top ``k`` matches that meet its minimum score in ``floors``."""
    if scores.shape[1] > k:
        floors = np.maximum(floors, np.partition(scores, -k, axis=1)[:, -k])
    thresholds = np.maximum(relax_thresholds(floors), measure.threshold)
    rows, columns = np.divmod(
        np.flatnonzero(scores > thresholds[:, None]), scores.shape[1]
    )
    return select_top_k_matches(
        measure, k, Matches(rows, columns, scores[rows, columns])
    )
