"""Tests that source mixing meets its word targets and packs the expected words into full blocks."""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from shelfwise.llm import mixing
from shelfwise.llm.mixing import (
    MixSettings,
    allocate_capped_targets,
    mix_sources,
    permute_indices,
)
from shelfwise.scaling import materialize
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SOURCED_TEXTS_SCHEMA,
    with_conflicting_columns,
)

SMALL_MIX_SETTINGS = MixSettings(block_words=16, shard_blocks=20)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Build documents of ``doc_id:position`` words, with one dominant and one tiny source."""
    rng = random.Random(6)
    sizes = [3000, *(rng.randrange(1, 70) for _ in range(150))]
    sources = ["hot", *rng.choices(["hot", "Z", "\uff5e", "\U0001f600", None], k=150)]
    texts = [
        " \n".join(f"{doc_id}:{pos}" for pos in range(size))
        for doc_id, size in enumerate(sizes)
    ]
    edge_cases = [
        (doc_id, text, "") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 200)
    ]
    edge_cases += [(None, "no id", ""), (300, "", "mute")]
    return [*zip(range(151), texts, sources, strict=True), *edge_cases]


@pytest.fixture(scope="module")
def mixture(table, rows):
    docs = with_conflicting_columns(
        table(rows + rows[5:9], SOURCED_TEXTS_SCHEMA), "size", "row", "document"
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "RUN_SHARDS", 8)
        mixed = mix_sources(docs, (5, 2, 1), SMALL_MIX_SETTINGS)
    return replace(mixed, spans=materialize(mixed.spans))


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    targets = allocate_capped_targets(
        np.array([5.0, 2, 1, 1]), np.array([3.0, 30, 500, 500]), 100
    )
    assert targets.tolist() == [3, 30, 33.5, 33.5]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_indices_returns_valid_permutation_for_each_key(size):
    first, second = (
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or sorted(first) != first != second


def test_sources_meet_targets_and_sample_documents_evenly(mixture, rows):
    usage = mixture.usage().collect()
    assert_rows_equal(
        [(r.doc_id, r.size) for r in usage],
        [(doc_id, len(split_words(text))) for doc_id, text, _ in rows],
    )
    source_targets = {row.source: row.target for row in usage}
    source_sizes = {row.source: row.source_size for row in usage}
    # The three sources with weight 5 hit their caps, so the excess is redistributed to the others.
    capped_targets = {source: 3 * source_sizes[source] for source in ("", "mute", None)}
    words_per_weight = (
        sum(row.size for row in usage) - sum(capped_targets.values())
    ) / 6
    weights = {"Z": 2, "hot": 1, "\uff5e": 2, "\U0001f600": 1}
    assert source_targets == pytest.approx(
        capped_targets
        | {source: weight * words_per_weight for source, weight in weights.items()}
    )
    for source, target in source_targets.items():
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target) <= 0.5
        )
    for row in usage:
        epochs = row.target / max(row.source_size, 1)
        assert (
            np.floor(epochs) * row.size
            <= row.taken
            <= min(np.ceil(epochs), 3) * row.size
        )


def test_blocks_are_full_and_match_their_spans(mixture, rows):
    words_by_doc = {doc_id: split_words(text) for doc_id, text, _ in rows}
    expected = defaultdict(list)
    for span in sorted(mixture.spans.collect(), key=lambda span: span.place):
        assert span.place == len(expected[span.shard, span.slot])
        expected[span.shard, span.slot] += words_by_doc[span.doc_id][span.first_word :][
            : span.n_words
        ]
    blocks = mixture.blocks().collect()
    assert_rows_equal(
        [((b.shard, b.slot), split_words(b.text)) for b in blocks], expected.items()
    )
    partial_block_counts = Counter(
        block.source for block in blocks if len(split_words(block.text)) != 16
    )
    assert max(partial_block_counts.values()) <= 3
    shard_sizes = Counter(block.shard for block in blocks)
    assert set(expected) == {
        (s, n) for s in range(len(shard_sizes)) for n in range(shard_sizes[s])
    }
    assert len(set(Counter(b.shard for b in blocks if b.source == "Z").values())) > 2


def test_mixed_documents_are_contiguous_substrings_and_preserve_columns(mixture, rows):
    texts = {doc_id: text for doc_id, text, _ in rows}
    mixed = mixture.documents()
    assert mixed.dtypes == mixture.docs.dtypes
    word_counts = Counter()
    for row in mixed.collect():
        assert row.text in texts[row.doc_id] and row.row == row.size == "mine"
        assert row.source != "" or row.text == texts[row.doc_id]
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == Counter(
        {row.doc_id: row.taken for row in mixture.usage().collect()}
    )


def test_mix_is_independent_of_row_order_and_partitioning(
    mixture, table, rows, configure, monkeypatch
):
    monkeypatch.setattr(mixing, "RUN_SHARDS", 8)
    configure({"spark.sql.shuffle.partitions": "19"})
    reordered_mix = mix_sources(
        table(rows[::-1], SOURCED_TEXTS_SCHEMA).repartition(3),
        (5, 2, 1),
        SMALL_MIX_SETTINGS,
    )
    assert_rows_equal(reordered_mix.spans, mixture.spans.collect())


def test_named_weights_exclude_unlisted_sources(table):
    docs = table([(1, "a b c d", "x"), (2, "e f", "y")], SOURCED_TEXTS_SCHEMA)
    mixed = mix_sources(docs, {"x": 1}).documents()
    assert_rows_equal(mixed, [(1, "a b c d", "x"), (1, "a b ", "x")])


def test_empty_input_returns_empty_mix(table):
    assert mix_sources(table([], SOURCED_TEXTS_SCHEMA), (1,)).usage().collect() == []
