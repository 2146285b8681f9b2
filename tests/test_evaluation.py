"""Tests for recommendation recall, covering hand-computed results and shuffle size."""

from shelfwise.operators.evaluation import recall_report
from tests.comparing import assert_rows_equal
from tests.running import collect_shuffle_stats
from tests.shops import RATINGS_SCHEMA

RECOMMENDATIONS_SCHEMA = "username string, rank int, asins string"
SPLIT_SCHEMA = f"{RATINGS_SCHEMA}, split string"


def test_recall_shuffles_one_row_per_user(spark, table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    users = [f"u{n}" for n in range(200)]
    recommendations_df = table(
        [(user, n, f"P{n}") for user in users for n in range(1, 11)],
        RECOMMENDATIONS_SCHEMA,
    ).coalesce(1)
    ratings = [("P0", 3, "train"), ("P2", 4, "test")]
    split_df = table(
        [(user, *rating) for user in users for rating in ratings], SPLIT_SCHEMA
    )
    shuffles = collect_shuffle_stats(
        spark, lambda: recall_report(recommendations_df, split_df)
    )
    assert max(n_rows for _, n_rows in shuffles) == len(users)


def test_recall_with_nulls_duplicates_and_missing_recommendations(table):
    users = ["plain", "repeats", "unranked", "unserved", None]
    ratings = [("T", 3, "train"), ("P", 3, "test"), ("P", 5, "test"), ("Q", 2, "test")]
    ratings += [(None, 4, "test"), ("R", None, "test")]
    rows = [(user, *rating) for user in users for rating in ratings]
    split_df = table(
        [*rows, ("untrained", "P", 5, "test"), ("untested", "P", 5, "train")],
        SPLIT_SCHEMA,
    )
    recommendations = [
        ("plain", 3, None),
        ("plain", 2, "P"),
        ("plain", 1, "Q"),
        ("unranked", None, "P"),
    ]
    recommendations += [
        ("repeats", 1, "P"),
        ("repeats", 1, "P"),
        ("repeats", None, "P"),
    ]
    recommendations += [(user, 1, "P") for user in ("untrained", "untested", None)]
    recommendations_df = table(recommendations, RECOMMENDATIONS_SCHEMA)

    expected = [
        ("plain", 2, ["Q", "P", None], 3, 1, 0.5),
        ("repeats", 4, ["P", "P"], 2, 2, 0.5),
        ("unranked", 2, [], 0, 0, 0),
        ("unserved", 2, [], 0, 0, 0),
    ]
    assert_rows_equal(recall_report(recommendations_df, split_df), expected)
    assert_rows_equal(
        recall_report(recommendations_df.limit(0), split_df),
        [(u, 2, [], 0, 0, 0) for u in users[:4]],
    )
    assert_rows_equal(recall_report(recommendations_df, split_df.limit(0)), [])
