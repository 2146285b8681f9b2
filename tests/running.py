"""Helpers to discover the built-in queries, run them concurrently and inspect their plans."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

import shelfwise.queries

# Queries on small tables mostly wait for the scheduler, so they benefit from running concurrently.
MAX_CONCURRENT_QUERIES = 6

_MODULES = [
    importlib.import_module(module.name)
    for module in pkgutil.iter_modules(shelfwise.queries.__path__, "shelfwise.queries.")
]
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
SQL_STATEMENTS: dict[str, str] = {
    name.removesuffix("_SQL").lower(): statement
    for module in _MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}


def run_queries(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Run queries to completion. Each future holds an Arrow table or the query's exception."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {name: pool.submit(run_query, name) for name in names}


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_shuffle_stats(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> list[tuple[set[str], int]]:
    """Run ``job`` and return each shuffle's columns and row count, including checkpointed plans."""
    dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_and_checkpoint(df: DataFrame) -> DataFrame:
        dfs.append(df)
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", record_and_checkpoint)
        dfs.append(job())
    dfs[-1].collect()
    plans = [df._jdf.queryExecution().executedPlan() for df in dfs]
    return [shuffle for plan in plans for shuffle in _iter_shuffles(plan)]


def _iter_shuffles(node: JavaObject) -> Iterator[tuple[set[str], int]]:
    name = node.nodeName()
    if name == "Exchange":
        n_rows = node.metrics().apply("shuffleRecordsWritten").value()
        yield set(node.schema().fieldNames()), n_rows
    if name == "AdaptiveSparkPlan":
        yield from _iter_shuffles(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_shuffles(node.plan())
    for index in range(node.children().size()):
        yield from _iter_shuffles(node.children().apply(index))
