"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from shelfwise.session import build_session
from tests import shops


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "shelfwise tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds DataFrames from tuples, using Arrow to avoid Python tasks."""
    return lambda rows, schema: spark.createDataFrame(
        shops.to_arrow_table(rows, schema), schema
    )


@pytest.fixture(scope="session")
def sample_shop():
    """Return the path to the sample dataset of 10,000 reviews."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_shop(spark, tmp_path_factory):
    """Write a small dataset with nulls, duplicates, ties, near-identical keys and hot keys."""
    return shops.write_shop_dataset(
        tmp_path_factory.mktemp("odd"), **shops.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory):
    """Write a dataset of empty tables."""
    return shops.write_shop_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tiny_ratings(table):
    """Return eleven ratings, few enough to verify results by hand."""
    ratings_by_user = {
        "1": [("10", 5), ("20", 4), ("30", 3)],
        "2": [("10", 4), ("10", 4), ("30", 3), ("40", 5)],
        "3": [("20", 5), ("30", 5), ("40", 2)],
        "4": [("50", 2)],
    }
    return table(
        [(user, *row) for user, rows in ratings_by_user.items() for row in rows],
        shops.RATINGS_SCHEMA,
    )


@pytest.fixture(scope="session")
def tiny_catalog(table):
    """Return the products in ``tiny_ratings`` plus one unrated product."""
    products = [
        ("10", "Tablet", ["Electronics"]),
        ("20", "Reader", ["Electronics", "Media"]),
        ("30", "Battery", ["Health"]),
        ("40", "Stand", ["Office", "Electronics"]),
        ("50", "Crate", ["Pets"]),
        ("60", "Album", ["Media"]),
    ]
    return table(products, shops.CATALOG_SCHEMA)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def small_tiles(monkeypatch):
    """Lower the search thresholds so a few hundred vectors exercise cells, blocks and shards."""
    limits = {"FEW_ROWS": 16, "FEW_PAIRS": 0, "BLOCK_ITEMS": 48, "SHARD_QUERIES": 96}
    for name, value in limits.items():
        monkeypatch.setattr(f"shelfwise.search.index.{name}", value)
