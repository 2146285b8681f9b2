"""A quality classifier: gradient-boosted trees over document-level text features.

Scoring is one pass without a shuffle. The model is a few kilobytes and ships in the task closure.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from shelfwise.functions.hashing import splitmix64
from shelfwise.llm.batches import (
    to_list_array,
    flatten_non_empty,
    apply_text_udf,
    get_bytes_and_offsets,
)
from shelfwise.llm.boosting import BoostedTrees, BoostingSettings, fit_trees

MAX_EXAMPLES = 50_000
# Classes of UTF-8 bytes; the fraction of a text in each class is a feature.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
FEATURE_NAMES = (
    *BYTE_CLASSES,
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "top_word",
    "stutters",
    "distinct_triples",
    "line_words",
    "distinct_lines",
    "finished_lines",
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Train a model to predict ``labels.quality`` (0 or 1, keyed by ``doc_id``) from text alone.

    At most ``max_examples`` labelled documents are sampled by id hash. Features are extracted on the
    executors, so no text is collected to the driver. Null ids and labels are skipped. Duplicate ids
    count once, with their mean label. With no training examples, every text scores 0.5.
    """
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(settings.seed)), "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn(
            "statistics",
            apply_text_udf(_extract_feature_lists, "text", "array<double>"),
        )
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(examples["statistics"])
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_trees(features, examples["label"].to_numpy(), settings)


def quality_score(text: Column | str, model: BoostedTrees) -> Column:
    """Return the probability that the full text is high quality. Null is treated as empty."""
    return apply_text_udf(
        lambda texts: pa.array(model.probabilities(measure(texts))), text, "double"
    )


def score_documents(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates and null ids."""
    return docs.select("doc_id", quality_score("text", model).alias("score"))


def filter_by_quality_score(
    docs: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Return the rows scoring at least ``min_score``, unchanged. Empty input gives empty output."""
    return docs.filter(quality_score("text", model) >= min_score)


def measure(texts: pa.LargeStringArray) -> np.ndarray:
    """Compute one row of ``FEATURE_NAMES`` per text. Ratios with a zero denominator are zero."""
    n_texts = len(texts)

    def mean_per_text(text_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        counts = np.bincount(text_ids, minlength=n_texts)
        return np.bincount(text_ids, values, n_texts) / np.maximum(counts, 1)

    def repetition_stats(
        text_ids: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct-code ratio and its most common code's relative frequency."""
        keys, counts = np.unique(
            text_ids << 40 | codes & (2**40 - 1), return_counts=True
        )
        max_counts = np.zeros(n_texts, np.int64)
        np.maximum.at(max_counts, keys >> 40, counts)
        total = np.maximum(np.bincount(text_ids, minlength=n_texts), 1)
        return np.bincount(keys >> 40, minlength=n_texts) / total, max_counts / total

    words, text_ids = flatten_non_empty(pc.ascii_split_whitespace(texts))
    lengths = pc.utf8_length(words).to_numpy()
    codes = _dictionary_encode(words)
    n_words = np.bincount(text_ids, minlength=n_texts)
    bigram_mask = text_ids[1:] == text_ids[:-1]
    trigram_mask = text_ids[2:] == text_ids[:-2]
    trigram_hashes = splitmix64(
        (codes[2:] << 42) + (codes[1:-1] << 21) + codes[:-2]
    ).view(np.int64)
    lines, line_text_ids = flatten_non_empty(pc.split_pattern(texts, "\n"))
    has_terminal_punct = pc.match_substring_regex(lines, r"""[.?"”。]\s*$""").to_numpy(
        zero_copy_only=False
    )
    return np.column_stack(
        [
            _byte_class_fractions(texts),
            np.log1p(n_words),
            mean_per_text(text_ids, lengths),
            mean_per_text(text_ids, lengths <= 3),
            mean_per_text(text_ids, lengths >= 15),
            *repetition_stats(text_ids, codes),
            mean_per_text(
                text_ids[1:][bigram_mask], (codes[1:] == codes[:-1])[bigram_mask]
            ),
            repetition_stats(text_ids[2:][trigram_mask], trigram_hashes[trigram_mask])[
                0
            ],
            np.log1p(
                n_words / np.maximum(np.bincount(line_text_ids, minlength=n_texts), 1)
            ),
            repetition_stats(line_text_ids, _dictionary_encode(lines))[0],
            mean_per_text(line_text_ids, has_terminal_punct),
        ]
    )


def _byte_class_fractions(texts: pa.LargeStringArray) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(texts)
    sizes = np.diff(offsets)
    bins = np.repeat(np.arange(len(texts)) * 256, sizes) + data
    counts = np.bincount(bins, minlength=len(texts) * 256).reshape(-1, 256)
    class_counts = np.column_stack(
        [
            counts[:, list(byte_class)].sum(axis=1)
            for byte_class in BYTE_CLASSES.values()
        ]
    )
    return class_counts / np.maximum(sizes, 1)[:, None]


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _extract_feature_lists(texts: pa.LargeStringArray) -> pa.Array:
    return to_list_array(
        measure(texts).ravel(), np.full(len(texts), len(FEATURE_NAMES))
    )
