"""Exact co-occurrence counts of liked products, without exploding each user's pairs into rows.

Products are hashed into groups, and each pair of groups forms a *tile* of roughly equal cost. A
tile receives only the slices of each user's list that fall in its two groups, counts its pairs in
memory and returns the top N. Each entry is thus shuffled once per group, not once per pair or tile.

* Identical lists are deduplicated into a single weighted list.
* A product too skewed for one group is salted by user, and Spark sums the partial counts.
* Users who would dominate the cost, the *hubs*, are excluded from pair generation. Their counts
  are added only for pairs that could reach the top N, and pairs that share only hubs come from a
  top-k search over the products' hub sets.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_xor,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from shelfwise.functions.hashing import hash_bucket
from shelfwise.scaling import (
    lookup,
    materialize,
    materialize_with_metric,
    get_target_parallelism,
    top_n_overall,
    top_n_per_group,
)
from shelfwise.search.measures import SparseDotProduct
from shelfwise.search.peers import PeerIndex
from shelfwise.search.vectors import enumerate_within_groups

# A hub has a list longer than SHORT_LIST and accounts for at least 1 / MAX_HUBS of the pairs
# generated by all users whose lists are no longer than its own.
SHORT_LIST = 128
MAX_HUBS = 1024
PAIRS_PER_TILE = 2_000_000
TILE_KEYS = ("row", "column")


def co_liked_products(liked: DataFrame, n: int = 10) -> DataFrame:
    """Return each product's top ``n`` others by ``n_users``, the number of users who like both."""
    likes = materialize(liked.select("username", "asins").distinct())
    users, n_hubs = _weighted_users(likes)
    likes = lookup(likes, users, "username")
    is_non_hub = col("hub").isNull()
    products, total_work = materialize_with_metric(
        likes.groupBy("asins").agg(
            sort_array(collect_list("hub")).alias("hubs"),
            F.sum(when(is_non_hub, col("length")).otherwise(0)).alias("work"),
        ),
        F.sum(col("work").cast("double")),
    )
    n_groups = math.ceil(
        math.sqrt(
            max(get_target_parallelism(liked.sparkSession), total_work / PAIRS_PER_TILE)
        )
    )
    products = products.withColumn(
        "parts", ceil(col("work") / (n_groups * PAIRS_PER_TILE))
    )

    user_lists, tile_products = tile_inputs(
        likes.filter(is_non_hub), products, n_groups
    )
    user_lists, tile_products = (
        df.repartition(get_target_parallelism(liked.sparkSession), *TILE_KEYS).groupBy(
            *TILE_KEYS
        )
        for df in (user_lists, tile_products)
    )
    pair_counts = user_lists.cogroup(tile_products).applyInArrow(
        lambda user_lists, tile_products: _count_cooccurrences(
            user_lists, tile_products, n
        ),
        "asins string, other_asins string, n_ordinary long, n_hubs long",
    )
    if n_hubs:
        pair_counts = pair_counts.union(_top_partners_by_hubs(products, n))
    totals = pair_counts.groupBy("asins", "other_asins").agg(
        (F.sum("n_ordinary") + F.max("n_hubs")).alias("n_users")
    )
    top_pairs = top_n_per_group(totals, "asins", [desc("n_users"), "other_asins"], n)
    return top_pairs.select("asins", "rank", "other_asins", "n_users")


def tile_inputs(
    likes: DataFrame, products: DataFrame, n_groups: int
) -> tuple[DataFrame, DataFrame]:
    """Build each tile's inputs: its slices of the users' lists, and its products' hubs."""
    group = (
        hash_bucket(n_groups, "asins") + hash_bucket(col("parts"), "username")
    ) % n_groups
    slices = materialize(
        lookup(likes, products.select("asins", "parts"), "asins")
        .groupBy("username", "weight", group.alias("group"))
        .agg(collect_list("asins").alias("products"))
    )
    left = slices.toDF("username", "weight", "row", "owned")
    user_lists = left.join(
        slices.drop("weight").toDF("username", "column", "partners"), "username"
    )

    other_group = explode(sequence(lit(0).cast("long"), lit(n_groups - 1)))
    tile_products = (
        slices.select("group", explode("products").alias("asins"))
        .distinct()
        .join(products.filter((size("hubs") > 0) | (col("parts") > 1)), "asins")
        .withColumn("other", other_group)
        .select(
            stack(lit(2), "group", "other", "other", "group").alias(*TILE_KEYS), "*"
        )
    )
    return user_lists.drop("username"), tile_products.select(
        *TILE_KEYS, "asins", "hubs", "parts"
    )


def _weighted_users(likes: DataFrame) -> tuple[DataFrame, int]:
    """Return the users with at least two likes, and the number of hubs among them.

    Hubs have their index in ``hub``. Other users are deduplicated by list, with ``weight``
    counting the users who share it.
    """
    list_hash = struct(*(bit_xor(xxhash64(lit(seed), "asins")) for seed in range(2)))
    n_pairs = F.pow("length", 2)
    user_lists, total_pairs = materialize_with_metric(
        likes.groupBy("username")
        .agg(count("*").alias("length"), list_hash.alias("content"))
        .filter(col("length") > 1),
        F.sum(n_pairs),
    )
    long_lists = user_lists.filter(col("length") > SHORT_LIST)
    longest = top_n_overall(long_lists, [desc("length"), "username"], MAX_HUBS)
    tail_pairs = total_pairs - F.sum(n_pairs).over(Window.orderBy("rank")) + n_pairs
    hubs = longest.select(
        "username", when(n_pairs * MAX_HUBS >= tail_pairs, col("rank") - 1)
    )
    return materialize_with_metric(
        user_lists.join(broadcast(hubs.toDF("username", "hub")), "username", "left")
        .groupBy("length", "content", "hub")
        .agg(F.min("username").alias("username"), count("*").alias("weight"))
        .drop("content"),
        count("hub"),
    )


def _count_cooccurrences(
    user_lists: pa.Table, tile_products: pa.Table, n: int
) -> pa.Table:
    """Count co-occurrences of the ``owned`` and ``partners`` products within one tile.

    Keeps each product's top ``n`` pairs, plus every pair whose count is partial because one of its
    products is salted across tiles.
    """
    left_lists = user_lists["owned"].combine_chunks()
    right_lists = user_lists["partners"].combine_chunks()
    key_arrays = [
        left_lists.flatten(),
        right_lists.flatten(),
        tile_products["asins"].combine_chunks(),
    ]
    keys = pa.concat_arrays(key_arrays).unique().sort()
    left, right, product_idx = (
        np.asarray(pc.index_in(arr, keys), dtype=np.int64) for arr in key_arrays
    )

    lengths = np.asarray(right_lists.value_lengths())
    row = np.asarray(left_lists.value_parent_indices())
    left_idx = np.repeat(np.arange(len(row)), lengths[row])
    row = row[left_idx]
    left = left[left_idx]
    right = right[
        (np.cumsum(lengths) - lengths)[row] + enumerate_within_groups(left_idx)
    ]
    pairs, pair_idx = np.unique(
        (left * len(keys) + right)[left != right], return_inverse=True
    )
    weights = user_lists["weight"].to_numpy()[row[left != right]]
    n_ordinary = np.bincount(pair_idx, weights).astype(np.int64)
    product, other = np.divmod(pairs, len(keys))

    is_salted = np.zeros(len(keys), bool)
    is_salted[product_idx] = tile_products["parts"].to_numpy() > 1
    is_partial = is_salted[product] | is_salted[other]
    position = enumerate_within_groups(product)
    masks = _hub_bitmasks(
        tile_products["hubs"].combine_chunks(), product_idx, len(keys)
    )
    hub_counts = np.bitwise_count(masks).sum(axis=0, dtype=np.int64)
    thresholds = np.zeros(len(keys), np.int64)
    cutoff_idx = np.lexsort((-n_ordinary, product))[position == n - 1]
    thresholds[product[cutoff_idx]] = n_ordinary[cutoff_idx]
    upper_bound = n_ordinary + np.minimum(hub_counts[product], hub_counts[other])
    candidates = np.flatnonzero(is_partial | (upper_bound >= thresholds[product]))
    n_hubs = np.zeros(len(pairs), np.int64)
    for word in masks:
        n_hubs[candidates] += np.bitwise_count(
            word[product[candidates]] & word[other[candidates]]
        )

    order = np.lexsort((-(n_ordinary + n_hubs), product))
    selected = order[(position < n) | is_partial[order]]
    columns = [
        keys.take(product[selected]),
        keys.take(other[selected]),
        n_ordinary[selected],
        n_hubs[selected],
    ]
    return pa.table(columns, ["asins", "other_asins", "n_ordinary", "n_hubs"])


def _hub_bitmasks(
    hubs: pa.ListArray, product_idx: np.ndarray, n_products: int
) -> np.ndarray:
    """Encode each product's hubs as a bitmask, with one row of 64-bit words per 64 hubs."""
    word, bit = np.divmod(np.asarray(hubs.flatten()), 64)
    masks = np.zeros((word.max(initial=0) + 1, n_products), np.uint64)
    col_idx = product_idx[np.asarray(hubs.value_parent_indices())]
    np.bitwise_or.at(masks, (word, col_idx), np.uint64(1) << bit.astype(np.uint64))
    return masks


def _top_partners_by_hubs(products: DataFrame, n: int) -> DataFrame:
    """Return each product's top ``n`` co-liked products, counting shared hubs only.

    A pair with no non-hub user in common can reach the overall top ``n`` only if it appears here.
    """
    ones = array_repeat(lit(1.0), size("hubs"))
    hub_vectors = products.filter(size("hubs") > 0).select("asins", "hubs", ones)
    peers = PeerIndex(
        hub_vectors.toDF("key", "dims", "values"), SparseDotProduct(), n
    ).peers()
    return peers.select("key", "peer", lit(0), col("score").cast("long"))
