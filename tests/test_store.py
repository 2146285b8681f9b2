"""Tests that published tables are updated atomically."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from shelfwise.sources import store as store_module
from shelfwise.sources.store import Store
from tests.comparing import assert_rows_equal
from tests.running import get_final_plan


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_read_before_first_commit_raises_lookup_error(store):
    with pytest.raises(LookupError, match="numbers"):
        store.read("numbers")


def test_failed_commit_preserves_tables_and_retry_adds_no_duplicates(spark, store):
    original_df = store.publish("numbers", spark.range(2))
    with pytest.raises(PySparkException), store.commit() as txn:
        txn.replace("numbers", spark.range(5, 7))
        txn.replace("broken", spark.range(1).filter(raise_error("stop").isNull()))
    assert_rows_equal(store.read("numbers"), [(0,), (1,)])
    assert "broken" not in store.snapshot()

    store.publish("numbers", spark.range(5, 7))
    assert_rows_equal(store.read("numbers"), [(5,), (6,)])
    assert_rows_equal(original_df, [(0,), (1,)])


def test_publish_preserves_unrelated_files(spark, store, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    store.publish("numbers", spark.range(1))
    store.publish("numbers", spark.range(2))
    assert (tmp_path / "notes.txt").read_text() == "keep"
    (unused,) = store.unused_folders()
    assert Path(unused).name.startswith("numbers-000001")


def test_concurrent_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.commit() as txn:
        txn.replace("numbers", spark.range(1))
        store.publish("numbers", spark.range(7, 8))
    assert_rows_equal(store.read("numbers"), [(7,)])


def test_appends_accumulate(spark, store):
    for _ in range(2):
        with store.commit() as txn:
            assert txn.append("numbers", spark.range(1)).count() == 1
    assert_rows_equal(store.read("numbers"), [(0,), (0,)])


def test_repeated_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    store.publish("numbers", spark.range(1))
    for number in range(1, 7):
        with store.commit() as txn:
            assert_rows_equal(
                txn.append("numbers", spark.range(number, number + 1)), [(number,)]
            )
        assert len(txn.tables["numbers"]["folders"]) == 1 + number.bit_count()
    assert_rows_equal(store.read("numbers"), [(number,) for number in range(7)])


def test_upserts_keep_latest_row_across_compactions(table, store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 3)
    expected = {}
    for version in range(6):
        rows = {"always": version, f"key{version % 4}": version}
        with store.commit() as txn:
            txn.upsert("values", table(rows.items(), "key string, value int"), ["key"])
        expected |= rows
        assert_rows_equal(store.read("values"), expected.items())
        assert len(store.snapshot().tables["values"]["folders"]) <= 3


def test_small_upserts_and_deletes_avoid_full_table_rewrite(table, store, monkeypatch):
    monkeypatch.setattr(store_module, "BUCKET_ROWS", 4)
    schema = "key int, value int"
    initial_rows = [(key, 1) for key in [None, *range(20)]] * 2
    with store.commit() as txn:
        txn.upsert("values", table(initial_rows, schema), ["key"])
    (folder,) = store.snapshot().tables["values"]["folders"]
    for changes in [[(0, 0), (1, 0)], [(None, 2)], [(1, 3)], [(2, 0)]]:
        with store.commit() as txn:
            txn.upsert(
                "values", table(changes, schema), ["key"], removes=col("value") == 0
            )
    assert txn.tables["values"]["folders"][0] == folder
    assert_rows_equal(
        store.read("values"), [(None, 2), (1, 3), *initial_rows[4:21] * 2]
    )


def test_upserted_table_files_contain_only_current_rows(spark, table, store):
    schema = "key int, value int"
    store.publish("values", table([(1, 1), (1, 1), (2, 1), (3, 1), (3, 1)], schema))
    with store.commit() as txn:
        changes_df = table([(1, 2), (2, 0), (4, None)], schema)
        txn.upsert("values", changes_df, ["key"], removes=col("value") == 0)
    files = store.read("values").inputFiles()
    assert_rows_equal(
        spark.read.schema(schema).parquet(*files), [(1, 2), (3, 1), (3, 1), (4, None)]
    )
    assert "Exchange" not in get_final_plan(store.read("values"))


def test_bucket_count_scales_and_single_key_upsert_rewrites_one_bucket(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "BUCKET_ROWS", 16)
    layouts = []
    for n_keys in (10, 100, 1, 0):
        with store.commit() as txn:
            txn.upsert("numbers", spark.range(n_keys), ["id"])
        layouts.append(set(txn.tables["numbers"]["buckets"]))
    initial, resized, changed, unchanged = layouts
    assert (len(initial), len(resized)) == (1, 8)
    (replaced,) = resized - changed
    assert unchanged == changed
    unused = {
        folder.removeprefix(f"{store.location}/data/")
        for folder in store.unused_folders()
    }
    assert replaced in unused and unused.isdisjoint(
        [*changed, *txn.tables["numbers"]["folders"]]
    )
    assert_rows_equal(store.read("numbers"), [(number,) for number in range(100)])


def test_upsert_matches_keys_across_types_and_can_delete_all_rows(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "BUCKET_ROWS", 4)
    with store.commit() as txn:
        txn.upsert("numbers", spark.range(20), ["id"])
        txn.upsert(
            "numbers", spark.range(2).select(col("id").cast("int")), ["id"], True
        )
        assert_rows_equal(txn.read("numbers"), [(number,) for number in range(2, 20)])
        txn.upsert("numbers", spark.range(20), ["id"], removes=True)
    assert store.read("numbers").collect() == []


def test_read_rejects_table_with_unmerged_deltas(spark, store):
    with store.commit() as txn:
        txn.replace("numbers", spark.range(1))
        txn.tables["numbers"]["keys"] = ["id"]
    with pytest.raises(ValueError, match="rebuild"):
        store.read("numbers")
