"""Algorithms on the bipartite user-product graph, in which every rating is an edge.

Nodes are keyed by ``side`` and ``key_text``. Every iteration is materialized to shared storage,
so losing an executor costs at most one iteration.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    stack,
    struct,
    when,
    xxhash64,
)

from shelfwise.scaling import (
    broadcast_if_small,
    lookup,
    materialize,
    materialize_as_table,
)

NODE_KEYS = ["side", "key_text"]
NEIGHBOR_KEYS = ["partner_side", "partner"]
# k_core prunes chains at this iteration, and again each time the iteration count doubles.
LONG_CASCADE_STEPS = 8


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return each node's ``component``, labeled by its smallest product key, and its size."""
    pairs = materialize(ratings.select("username", "asins").distinct())
    tier = (-floor(log2(count("*")))).alias("tier")
    products = materialize(
        pairs.groupBy("asins").agg(struct(tier, "asins").alias("node"))
    )
    user_edges = lookup(pairs, broadcast_if_small(products), "asins")
    # Connect each user's products to their most popular one, giving a product-only graph.
    users = materialize(user_edges.groupBy("username").agg(F.min("node").alias("node")))
    edges = lookup(user_edges.withColumnRenamed("node", "other"), users, "username")

    nodes = users.select(lit("user"), "*").union(products.select(lit("product"), "*"))
    nodes = materialize(
        _remap_nodes(nodes.toDF("side", "key_text", "node"), "node", _find_roots(edges))
    )
    is_product = col("side") == "product"
    components = nodes.groupBy("node").agg(
        F.min(when(is_product, col("key_text"))).alias("component"),
        count_if(~is_product).alias("n_users"),
        count_if(is_product).alias("n_products"),
    )
    return lookup(nodes, components, "node").drop("node")


def k_core(ratings: DataFrame, min_links: int = 4) -> DataFrame:
    """Find the largest subgraph in which every node has a degree of at least ``min_links``.

    Returns its nodes with their total degree ``n_links`` and in-core degree ``n_core_links``. Each
    iteration drops the nodes below the threshold and decrements only their neighbors' degrees.
    """
    user = (lit("user"), col("username"))
    product = (lit("product"), col("asins"))
    bidirectional = stack(lit(2), *user, *product, *product, *user).alias(
        *NODE_KEYS, *NEIGHBOR_KEYS
    )
    edges = materialize(
        ratings.select("username", "asins").distinct().select(bidirectional)
    )
    nodes = materialize(
        edges.groupBy(NODE_KEYS).agg(
            count("*").alias("n_links"), count("*").alias("n_core_links")
        )
    )
    has_min_degree = col("n_core_links") >= min_links
    step = 0
    while not nodes.filter(~has_min_degree).isEmpty():
        step += 1
        if step >= LONG_CASCADE_STEPS and step.bit_count() == 1:
            nodes = _prune_chains(nodes, edges, min_links)
        pruned_nodes = broadcast_if_small(
            nodes.filter(~has_min_degree).select(NODE_KEYS)
        )
        degree_deltas = (
            edges.join(pruned_nodes, NODE_KEYS)
            .select(*NEIGHBOR_KEYS, lit(-1))
            .toDF(*NODE_KEYS, "n_core_links")
        )
        nodes = materialize(
            nodes.filter(has_min_degree)
            .unionByName(degree_deltas, allowMissingColumns=True)
            .groupBy(NODE_KEYS)
            .agg(
                F.max("n_links").alias("n_links"),
                F.sum("n_core_links").alias("n_core_links"),
            )
            .filter(col("n_links").isNotNull())
        )
    return nodes


def _prune_chains(nodes: DataFrame, edges: DataFrame, min_links: int) -> DataFrame:
    """Zero ``n_core_links`` for whole chains that would otherwise lose one node per iteration.

    A node with degree at most ``min_links`` leaves the core if any neighbor does, so a connected
    component of such nodes can be pruned as soon as one of them is below the threshold.
    """
    candidates = nodes.filter(col("n_core_links") <= min_links)
    subgraph = lookup(edges, candidates.select(NODE_KEYS), NODE_KEYS, "left_semi")
    subgraph = lookup(
        subgraph,
        candidates.select(NODE_KEYS).toDF(*NEIGHBOR_KEYS),
        NEIGHBOR_KEYS,
        "left_semi",
    )
    node, other = (
        struct(lit(0), *key_cols).cast(
            "struct<tier: int, side: string, key_text: string>"
        )
        for key_cols in (NODE_KEYS, NEIGHBOR_KEYS)
    )
    roots = _find_roots(subgraph.select(node.alias("node"), other.alias("other")))
    chains = materialize(
        _remap_nodes(candidates.withColumn("node", node), "node", roots)
    )
    prune_flags = chains.groupBy("node").agg(
        (F.min("n_core_links") < min_links).alias("falls")
    )
    core_degree = (
        when(col("falls"), 0).otherwise(col("n_core_links")).alias("n_core_links")
    )
    updated = lookup(chains, prune_flags, "node").select(
        *NODE_KEYS, "n_links", core_degree
    )
    return materialize_as_table(
        nodes.filter(col("n_core_links") > min_links).unionByName(updated)
    )


def _find_roots(edges: DataFrame) -> DataFrame:
    """Map every ``node`` in ``edges`` to ``target``, the root of its connected component.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    highest-priority node among itself and its neighbors, so the graph shrinks by a constant
    fraction per iteration regardless of its diameter. Popular products take priority, so their
    neighbors merge into them immediately.
    """
    mappings = []
    while not (edges := materialize_as_table(_simplify_edges(edges))).isEmpty():
        priority = least(
            _contraction_priority("node", len(mappings)),
            _contraction_priority("other", len(mappings)),
        )
        mapping = materialize(
            edges.select(
                explode(array("node", "other")).alias("node"), priority.alias("ticket")
            )
            .groupBy("node")
            .agg(F.min("ticket")["holder"].alias("target"))
        )
        mappings.append(mapping)
        edges = _remap_nodes(_remap_nodes(edges, "node", mapping), "other", mapping)
    if not mappings:
        return edges.toDF("node", "target")
    return reduce(
        lambda acc, mapping: _remap_nodes(mapping, "target", acc), reversed(mappings)
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.select(least("node", "other"), greatest("node", "other"))
    return ordered.toDF("node", "other").filter(col("node") != col("other")).distinct()


def _contraction_priority(column: str, step: int) -> Column:
    node = col(column)
    node_hash = xxhash64(lit(step), node)
    return struct(node.tier.alias("tier"), node_hash.alias("lot"), node.alias("holder"))


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``target``, leaving unmapped nodes unchanged."""
    targets = mapping.select(col("node").alias(column), col("target").alias("_moved"))
    joined = lookup(df, targets, column, "left")
    return joined.withColumn(column, coalesce("_moved", column)).select(*df.columns)
