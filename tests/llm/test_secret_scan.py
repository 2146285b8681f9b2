"""Tests for secret span detection and classification. All credentials here are fake."""

import random
import re
import string

import pytest
from pyspark.sql.functions import col

from shelfwise.llm.secret_scan import (
    SecretForest,
    find_candidates,
    classify_candidates,
    scan_secrets,
    train_secret_forest,
)
from shelfwise.scaling import materialize
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SOURCED_TEXTS_SCHEMA,
    generate_prose,
    with_conflicting_columns,
)
from tests.running import get_final_plan

KEEP_ALL = SecretForest(("1",))


def generate_snippet(rng, is_secret):
    random_token = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randrange(22, 40))
    )
    placeholder = "_".join(
        rng.sample(["your", "api", "key", "here", "insert", "default", "value"], 3)
    )
    if is_secret:
        return (
            rng.choice(["password={}", 'token: "{}"', "the key is {}"]).format(
                random_token
            ),
            "app.py",
        )
    return rng.choice(
        [
            (f"password={placeholder}", "app.py"),
            (f'token: "{"x" * len(random_token)}"', "app.py"),
            (f"commit {random_token}", "app.py"),
            (f"password={random_token}", "tests/fixtures.py"),
        ]
    )


@pytest.fixture(scope="module")
def findings(table):
    """Return labelled candidates, where those with an even document ID are secrets."""
    rng = random.Random(11)
    snippets = (generate_snippet(rng, n % 2 == 0) for n in range(900))
    rows = [
        (n, f"{generate_prose(rng, 9)} {text} so", path)
        for n, (text, path) in enumerate(snippets)
    ]
    candidates_df = find_candidates(table(rows, SOURCED_TEXTS_SCHEMA))
    return materialize(candidates_df.withColumn("is_secret", col("doc_id") % 2 == 0))


def test_forest_removes_false_positives_from_held_out_findings(findings):
    forest = train_secret_forest(findings.where("doc_id < 600"), max_findings=500)
    predictions = classify_candidates(
        findings.where("doc_id >= 600"), forest
    ).toPandas()
    positive_rate = predictions.is_secret.groupby(predictions.doc_id % 2 == 0).mean()
    assert (
        len(predictions) == 300
        and positive_rate[True] > 0.97
        and positive_rate[False] < 0.03
    )


@pytest.mark.parametrize(
    "chosen, vote", [("false", "1"), ("is_secret", "1"), ("!is_secret", "0")]
)
def test_single_class_or_empty_training_set_gives_constant_vote(findings, chosen, vote):
    assert train_secret_forest(findings.where(chosen)).trees == (vote,)


def test_finds_exact_spans_at_any_offset_in_edge_case_rows(table):
    pem_boundary = "-----%s PRIVATE KEY-----"
    fake_secrets = [
        ("aws_access_key", "", "AKIA" + "MADEUPXX" * 2, ""),
        ("assignment", 'AWS_SECRET_ACCESS_KEY_2 = "', "m4de-up", '"'),
        ("github_token", "token=", "ghp_" + "Made1Up" * 6, ""),
        ("bearer_token", "Bearer ", "made.up.for.this", ""),
        ("url_password", "db://ann:", "madeUp9", "@host"),
        ("opaque", "(", "0123456789abcdef" * 2, ")"),
        (
            "private_key",
            "",
            f"{pem_boundary % 'BEGIN'}\n{'A' * 64}\nAA==\n{pem_boundary % 'END'}",
            "",
        ),
    ]
    text = (
        "\U0001f600 " + generate_prose(random.Random(12), 100_000) + " " + "z" * 50_000
    )
    spans = []
    for kind, prefix, value, suffix in fake_secrets:
        text += f" é {prefix}"
        spans.append((kind, len(text), len(text) + len(value), 1.0))
        text += value + suffix
    rows = [(1, text, None), (1, text, None), (None, "pwd=madeup", "a")]
    rows += [
        (n, edge_case_text, "a") for n, edge_case_text in enumerate(EDGE_CASE_TEXTS, 2)
    ]
    result_df = scan_secrets(
        with_conflicting_columns(
            table(rows, SOURCED_TEXTS_SCHEMA), "path", "value", "score"
        ),
        KEEP_ALL,
    )
    assert_rows_equal(
        result_df, [(None, "assignment", 4, 10, 1.0), *((1, *span) for span in spans)]
    )
    assert not re.search("Python|InArrow", get_final_plan(result_df))


def test_empty_table_has_no_secrets(table):
    assert scan_secrets(table([], SOURCED_TEXTS_SCHEMA), KEEP_ALL).collect() == []
