"""Tests for benchmark matching against brute-force tiling of all document-item pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise import scaling
from shelfwise.llm import decontamination
from shelfwise.llm.decontamination import find_benchmark_matches, drop_contaminated
from shelfwise.llm.tiling import greedy_string_tiling, hash_words
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_tiles(item, text, min_match):
    item, text, tiles = [*item, "end of item"], [*text, "end of text"], []
    while True:
        longest = (0, 0, 0)
        for item_start, word in enumerate(item):
            for text_start in (
                pos for pos, text_word in enumerate(text) if text_word == word
            ):
                length = 1
                while item[item_start + length] == text[text_start + length]:
                    length += 1
                longest = max(
                    longest, (item_start, text_start, length), key=lambda tile: tile[2]
                )
        item_start, text_start, length = longest
        if length < min_match:
            return tiles
        tiles.append(longest)
        item[item_start : item_start + length] = ["marked in item"] * length
        text[text_start : text_start + length] = ["marked in text"] * length


def reference_matches(docs, items):
    for doc_id, text in docs:
        words = list(re.finditer(r"[^\W_]+", text or ""))
        for item_id, item in items:
            item_words = re.findall(r"[^\W_]+", (item or "").lower())
            tiles = reference_tiles(item_words, [word[0].lower() for word in words], 4)
            if (
                tiles
                and (coverage := sum(tile[2] for tile in tiles) / len(item_words))
                >= 0.5
            ):
                spans = [
                    (
                        words[text_start].start(),
                        words[text_start + n - 1].end(),
                        item_start,
                        n,
                    )
                    for item_start, text_start, n in tiles
                ]
                yield doc_id, item_id, coverage, sorted(spans)


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(1, 3), max_size=30)] * 2, st.integers(1, 4))
def test_greedy_string_tiling_matches_reference(item, text, min_match):
    actual = greedy_string_tiling(
        np.array(item, np.int64), np.array(text, np.int64), min_match
    )
    assert actual == reference_tiles(item, text, min_match)


def test_hash_words_ignores_case_and_punctuation_and_splits_ideographs():
    words = hash_words(pa.array(["“Été”—été", "", "\U0001f600中文x"]))
    assert words.hashes[0] == words.hashes[1] != words.hashes[2]
    actual = list(zip(words.owners, words.starts, words.ends, strict=True))
    assert actual == [(0, 1, 4), (0, 6, 9), (2, 1, 2), (2, 2, 3), (2, 3, 4)]


@pytest.mark.parametrize(
    "benchmark_size", ["small", "too large to filter or broadcast"]
)
def test_benchmark_matches_agree_with_brute_force(
    table, monkeypatch, configure, benchmark_size
):
    if benchmark_size != "small":
        monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
        monkeypatch.setattr(scaling, "BROADCAST_BYTES", 0)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(4)
    boilerplate = "which of the following is true of"
    texts = [
        f"{boilerplate} {generate_prose(rng, size)}" for size in (3, 7, 8, 20, 30, 45)
    ] + ["la " * 12]
    items = [
        *enumerate([*texts, texts[4], None, "", "too short"]),
        (None, generate_prose(rng, 9)),
    ]
    docs = [*EDGE_CASE_TEXTS, "too short", "la " * 40, boilerplate, items[-1][1]]
    for _ in range(60):
        words, chunk_size = rng.choice(texts).split(), rng.randrange(3, 12)
        chunks = [
            " ".join(words[n : n + chunk_size])
            for n in range(0, len(words), chunk_size)
        ]
        chunks = rng.sample(chunks, rng.randint(len(chunks) // 2, len(chunks)))
        docs.append(
            f" {generate_prose(rng, rng.randrange(3))}! ".join(
                [generate_prose(rng, 9), *chunks]
            ).upper()
        )
    docs = [*enumerate(docs), (8, boilerplate), (None, texts[5])]

    expected = list(reference_matches(docs, items))
    assert sum(len(match[3]) > 2 for match in expected) > 5
    docs_df = with_conflicting_columns(
        table(docs, TEXTS_SCHEMA), "item_id", "seeds", "words"
    )
    assert_rows_equal(
        find_benchmark_matches(
            docs_df, with_conflicting_columns(table(items, ITEMS_SCHEMA), "item")
        ),
        expected,
    )


def test_match_at_end_of_long_text_drops_only_contaminated_documents(table):
    rng = random.Random(5)
    item = generate_prose(rng, 20)
    filler = generate_prose(rng, 300_000)
    docs = table(
        [(1, f"{filler} {item}"), (2, filler), (3, None), (3, None), (None, item)],
        TEXTS_SCHEMA,
    )
    clean_docs = drop_contaminated(
        with_conflicting_columns(docs, "coverage"), table([(0, item)], ITEMS_SCHEMA)
    )
    assert_rows_equal(clean_docs.drop("text"), [(2, "mine"), (3, "mine"), (3, "mine")])


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_docs_or_items_return_no_matches(table, docs, items):
    assert (
        find_benchmark_matches(
            table(docs, TEXTS_SCHEMA), table(items, ITEMS_SCHEMA)
        ).collect()
        == []
    )
