"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from shelfwise.llm.components import find_component_roots
from shelfwise.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_prose,
    with_conflicting_columns,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[n : n + 3]), 42) for n in shingle_starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def components(edges):
    component_by_node = {}
    for src, dst in edges:
        if dst not in component_by_node.get(src, ()):
            merged = frozenset(
                {
                    src,
                    dst,
                    *component_by_node.get(src, ()),
                    *component_by_node.get(dst, ()),
                }
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def test_groups_match_brute_force(table):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A B  C\nD",
        generate_prose(rng, 30_000),
        "x " * 700_000 + "end",
    ]
    for _ in range(20):
        words = generate_prose(rng, 300).split(" ")
        for _ in range(rng.randrange(1, 9)):
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
            words[rng.randrange(len(words))] = "changed"
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    rows += [rows[-1], (None, "one"), (None, "only without an id")]
    short_equivalents = {"x " * 700_000 + "end": "x x x"}
    fingerprints = [
        (doc_id, reference_simhash(short_equivalents.get(text, text)))
        for doc_id, text in rows
    ]
    group_by_fingerprint = components(
        (a, b) for _, a in fingerprints for _, b in fingerprints if distance(a, b) <= 3
    )
    assert max(map(len, group_by_fingerprint.values())) > 3

    def get_group_id(fingerprint):
        return min(
            (
                n
                for n, v in fingerprints
                if v in group_by_fingerprint[fingerprint] and n is not None
            ),
            default=None,
        )

    result_df = near_duplicate_groups(
        with_conflicting_columns(table(rows, TEXTS_SCHEMA), "fingerprint", "root")
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, fingerprint, get_group_id(fingerprint))
            for doc_id, fingerprint in fingerprints
        ],
    )


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4])
def test_edge_components_match_pairs_within_hamming_distance(table, max_bits):
    rng = random.Random(max_bits)
    fingerprints = set()
    for center in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]:
        flipped_bits = rng.sample(range(64), max_bits + rng.randrange(2))
        fingerprints |= {
            to_signed_int64(center),
            to_signed_int64(center ^ sum(1 << bit for bit in flipped_bits)),
        }
    edges_df = build_fingerprint_edges(
        table([(v,) for v in fingerprints], "fingerprint long"), max_bits
    )
    similar_pairs = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= max_bits
    ]
    assert components(edges_df.collect()) == components(similar_pairs)


def test_dense_cluster_produces_few_edges(table):
    cluster = [0] + [
        to_signed_int64(1 << a | 1 << b) for a in range(64) for b in range(a + 1)
    ]
    edges_df = build_fingerprint_edges(
        table([(v,) for v in cluster], "fingerprint long"), 3
    ).distinct()
    assert edges_df.count() < 20 * len(cluster)
    assert find_component_roots(edges_df).groupBy("root").count().first()[
        "count"
    ] == len(cluster)


def test_contracts_chain_and_star_graphs_across_many_tasks(table):
    chain = random.Random(2).sample(range(1000, 9000), 400)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((0, n) for n in range(1, 300)),
        (-1, -2),
    ]
    roots = find_component_roots(
        table(edges, "a long, b long"), task_arcs=200
    ).collect()
    assert len(roots) == 702
    assert len({row.root for row in roots}) == 3
    assert components(roots) == components(edges)


def test_deduplication_keeps_one_row_per_group_with_all_columns(table):
    rows = [(4, "a b c"), (2, "A b  c"), (2, "A b  c"), (None, "a b c")]
    rows += [(7, None), (8, ""), (9, "z")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(table(rows, TEXTS_SCHEMA), "leads", "row")
    )
    assert_rows_equal(
        deduplicated_df,
        [(*row, "mine", "mine") for row in [(2, "A b  c"), (7, None), (9, "z")]],
    )


def test_empty_table_has_no_groups(table):
    assert near_duplicate_groups(table([], TEXTS_SCHEMA)).collect() == []


def test_sample_data_groups_match_brute_force(spark, sample_shop):
    docs_df = spark.read.parquet(f"{sample_shop}/documents.parquet")
    fingerprints = {
        row.doc_id: reference_simhash(row.text) for row in docs_df.collect()
    }
    similar_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    expected = [
        (n, fingerprints[n], min(group))
        for n, group in components(similar_pairs).items()
    ]
    assert_rows_equal(near_duplicate_groups(docs_df), expected)
