"""Tests for the quality classifier and its array-based boosted trees."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelfwise.llm.boosting import BoostingSettings, fit_trees
from shelfwise.llm.quality import (
    FEATURE_NAMES,
    filter_by_quality_score,
    measure,
    score_documents,
    train_quality_model,
)
from shelfwise.llm.queries import quality_scores
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_prose,
    with_conflicting_columns,
)
from tests.shops import write_table

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_corpus():
    """Return synthetic documents and labels: prose for even IDs, corrupted text for odd IDs."""
    rng = random.Random(3)
    texts = [generate_prose(rng, rng.randrange(40, 200)) for _ in range(120)]
    docs = [
        (n, text.replace(" ", "### ") if n % 2 else text)
        for n, text in enumerate(texts)
    ]
    return docs, [(n, 1 - n % 2) for n in range(120)]


def test_features_match_hand_computed_values():
    texts = pa.array(["", "aa aa B!\naa aa B!\nlong word."], pa.large_string())
    empty_features, features = measure(texts)
    assert not empty_features.any()
    char_ratios = [16 / 28, 2 / 28, 0, 1 / 28, 2 / 28, 0, 2 / 28, 0]
    word_features = [np.log(9), 21 / 8, 6 / 8, 0, 4 / 8, 4 / 8, 2 / 7, 5 / 6]
    line_features = [np.log1p(8 / 3), 2 / 3, 1 / 3]
    assert len(features) == len(FEATURE_NAMES)
    assert features == pytest.approx(char_ratios + word_features + line_features)


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (features[:, 0] ** 2 + features[:, 1] * features[:, 2] > 0.5).astype(float)
    model = fit_trees(features[:2000], labels[:2000], BoostingSettings(feature_share=1))
    scores = model.probabilities(features[2000:])
    assert np.mean((scores >= 0.5) == labels[2000:]) > 0.93
    for row, score in zip(features[2000:2020], scores, strict=False):
        margin = model.prior
        trees = zip(model.feature, model.threshold, model.leaf, strict=True)
        for feature, threshold, leaf in trees:
            node = 1
            while node < len(leaf):
                node = 2 * node + int(row[feature[node]] > threshold[node])
            margin += leaf[node - len(leaf)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_predicts_held_out_labels(spark, sample_shop):
    scores = quality_scores(spark, sample_shop).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{sample_shop}/labels.parquet")
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs, labels = make_labelled_corpus()
    flipped_labels = [
        (n, 1 - label if zlib.crc32(b"%d" % n) % 3 == 1 else label)
        for n, label in labels
    ]
    for name, rows in {"true": labels, "flipped": flipped_labels}.items():
        write_table(tmp_path / name / "documents.parquet", docs, TEXTS_SCHEMA)
        write_table(tmp_path / name / "labels.parquet", rows, LABELS_SCHEMA)
    assert_rows_equal(
        *(
            quality_scores(spark, tmp_path / name).collect()
            for name in ("true", "flipped")
        )
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(table):
    rows, labels = make_labelled_corpus()
    trailing_spam_row = (
        200,
        generate_prose(random.Random(1), 2000) + " spam###" * 200_000,
    )
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 300),
        trailing_spam_row,
        rows[0],
        (None, rows[0][1]),
    ]
    labels += [(0, 1), (1, None), (None, 1), (999, 0)]
    docs_df = with_conflicting_columns(
        table(rows, TEXTS_SCHEMA), "score", "label", "statistics"
    )
    model = train_quality_model(docs_df, table(labels, LABELS_SCHEMA), max_examples=80)
    scores = score_documents(docs_df, model).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    score_by_id = dict(scores)
    assert score_by_id[200] < 0.5 < score_by_id[None] == score_by_id[0]
    assert score_by_id[300] == score_by_id[301]
    assert all((score_by_id[n] >= 0.5) == (n % 2 == 0) for n in range(120))
    expected = [
        (*row, "mine", "mine", "mine") for row in rows if score_by_id[row[0]] >= 0.5
    ]
    assert_rows_equal(filter_by_quality_score(docs_df, model), expected)


def test_keeps_all_documents_when_training_set_is_empty(table):
    docs_df = table([(1, "text")], TEXTS_SCHEMA)
    empty_df = table([], TEXTS_SCHEMA)
    model = train_quality_model(empty_df, table([(1, 0)], LABELS_SCHEMA))
    assert score_documents(empty_df, model).collect() == []
    assert_rows_equal(score_documents(docs_df, model), [(1, 0.5)])
    assert filter_by_quality_score(docs_df, model).count() == 1
