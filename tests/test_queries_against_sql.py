"""Check that queries with a SQL equivalent match DuckDB and all queries handle empty tables."""

import pytest

from tests.comparing import assert_matches_sql
from tests.running import QUERIES, SQL_STATEMENTS, run_queries

# Report name -> (fixed row count, metric column that is null when there is no data to evaluate).
REPORTS = {
    "als_parameter_search": (6, "test_rmse"),
    "model_refresh_run": (2, "test_rmse"),
    "recommender_backtest": (4, "recall"),
    "training_data_ablation": (5, "test_rmse"),
}


@pytest.fixture(scope="module", params=["sample_shop", "odd_shop"])
def shop_results(spark, request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, run_queries(spark, data_dir, SQL_STATEMENTS)


@pytest.fixture(scope="module")
def empty_results(spark, empty_shop):
    return run_queries(spark, empty_shop, QUERIES)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(shop_results, name):
    data_dir, results = shop_results
    assert len(results[name].result()) > 0
    assert_matches_sql(results[name].result(), SQL_STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in REPORTS])
def test_query_returns_no_rows_on_empty_input(empty_results, name):
    assert len(empty_results[name].result()) == 0


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_null_metrics_on_empty_input(empty_results, name):
    n_rows, metric_column = REPORTS[name]
    assert empty_results[name].result()[metric_column].to_pylist() == [None] * n_rows


def test_parameter_search_without_ratings_has_null_rmse_and_selects_first_trial(
    empty_results,
):
    trials = empty_results["als_parameter_search"].result().to_pylist()
    assert [(t["n_train"], t["test_rmse"]) for t in trials] == [(0, None)] * 6
    assert [(t["model_rank"], t["regularization"]) for t in trials if t["is_best"]] == [
        (4, 0.01)
    ]
