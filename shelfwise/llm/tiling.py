"""Word hashing, Karp-Rabin rolling hashes and greedy string tiling (Wise, 1993)."""

import unicodedata
from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.functions.hashing import splitmix64

# Must be odd to be invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Parallel arrays of each word's odd 64-bit hash, source row index and code point range."""

    hashes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class RollingHash:
    """Computes the Karp-Rabin hash of any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values.astype(np.uint64) * _powers(HASH_BASE, len(values)),
            out=self._sums[1:],
        )
        self._rewind = _powers(pow(HASH_BASE, -1, 2**64), len(values))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hashes of the slices from ``starts`` to ``ends`` (exclusive)."""
        return ((self._sums[ends] - self._sums[starts]) * self._rewind[starts]).view(
            np.int64
        )


def hash_words(texts: pa.Array) -> Words:
    """Split texts into case-folded alphanumeric words and hash them; each ideograph is one word."""
    code_points = np.frombuffer(
        f" {' '.join(texts.to_pylist())} ".encode("utf-32-le"), "<u4"
    )
    alphabet = np.flatnonzero(np.bincount(code_points))
    casefolded = np.zeros(alphabet[-1] + 1, np.uint32)
    is_wide = np.zeros(alphabet[-1] + 1, bool)
    for code_point, character in zip(alphabet, map(chr, alphabet), strict=True):
        if unicodedata.category(character)[0] in "LMN":
            casefolded[code_point] = ord(character.casefold()[0])
            is_wide[code_point] = unicodedata.east_asian_width(character) == "W"
    normalized = casefolded[code_points]
    in_word = normalized > 0
    can_join = ((casefolded > 0) & ~is_wide)[code_points]
    is_break = ~(can_join[1:] & can_join[:-1])
    starts = np.flatnonzero(is_break & in_word[1:]) + 1
    ends = np.flatnonzero(is_break & in_word[:-1]) + 1

    text_offsets = np.cumsum(np.r_[1, pc.utf8_length(texts).to_numpy() + 1])
    row_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
    )
    hashes = (
        splitmix64(RollingHash(normalized).between(starts, ends)).view(np.int64) | 1
    )
    return Words(
        hashes, row_ids, starts - text_offsets[row_ids], ends - text_offsets[row_ids]
    )


def hash_ngrams(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every n-gram of ``length`` words within a single text."""
    end_row_ids = words.owners[length - 1 :]
    starts = np.flatnonzero(words.owners[: len(end_row_ids)] == end_row_ids)
    return starts, splitmix64(
        RollingHash(words.hashes).between(starts, starts + length)
    ).view(np.int64)


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return (pattern start, text start, length) tiles, taking the longest unmarked match first.

    Tiles never overlap. Ties are broken by the earliest pattern word, then the earliest text word.
    """
    hashes = RollingHash(pattern), RollingHash(text)
    pattern_marks, text_marks = marks = np.zeros(len(pattern), bool), np.zeros(
        len(text), bool
    )

    def hash_unmarked_windows(side: int, length: int) -> tuple[list[int], list[int]]:
        marked_counts = np.concatenate([[0], marks[side].cumsum()])
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return hashes[side].between(starts, starts + length).tolist(), starts.tolist()

    def has_no_match(length: int) -> bool:
        return set(hash_unmarked_windows(0, length)[0]).isdisjoint(
            hash_unmarked_windows(1, length)[0]
        )

    tiles = []
    length = min(len(pattern), len(text))
    while length >= min_match:
        if has_no_match(length):
            length = (
                min_match
                - 1
                + bisect_left(range(min_match, length), True, key=has_no_match)
            )
            continue
        starts_by_hash = defaultdict(deque)
        for window_hash, text_start in zip(
            *hash_unmarked_windows(1, length), strict=True
        ):
            starts_by_hash[window_hash].append(text_start)
        for window_hash, pattern_start in zip(
            *hash_unmarked_windows(0, length), strict=True
        ):
            pattern_span = slice(pattern_start, pattern_start + length)
            while (
                starts_by_hash.get(window_hash)
                and not pattern_marks[pattern_span].any()
            ):
                text_span = slice(
                    text_start := starts_by_hash[window_hash].popleft(),
                    text_start + length,
                )
                if not text_marks[text_span].any() and np.array_equal(
                    pattern[pattern_span], text[text_span]
                ):
                    pattern_marks[pattern_span] = text_marks[text_span] = True
                    tiles.append((pattern_start, text_start, length))
        length = min(length - 1, len(pattern) - int(pattern_marks.sum()))
    return tiles


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
