"""Check that physical plans are suitable for large and skewed tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, md5, spark_partition_id, when

from shelfwise import scaling
from shelfwise.operators.ratings import normalize_ratings, user_means
from shelfwise.scaling import (
    fits_broadcast,
    lookup,
    collect_sorted_lists,
    top_n_per_group,
    with_row_index,
)
from shelfwise.session import get_shared_dir
from tests.comparing import assert_rows_equal
from tests.running import QUERIES, get_final_plan


def join_to_fresh_aggregate(ratings):
    return lookup(ratings, user_means(ratings), "username")


@pytest.mark.parametrize("join", [normalize_ratings, join_to_fresh_aggregate])
def test_skewed_join_key_is_split_across_tasks(spark, configure, monkeypatch, join):
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 0)
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    ratings = spark.range(0, 60_000, numPartitions=12).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000).alias("username"),
        md5(col("id").cast("string")).alias("asins"),
        (col("id") % 5 + 1.0).alias("rating"),
    )
    partition_ids = (
        join(ratings).withColumn("task", spark_partition_id()).toPandas()["task"]
    )
    assert len(partition_ids) == 60_000
    assert partition_ids.value_counts().max() < 4_000


@pytest.mark.parametrize("buckets", [1, 16, 2**18])
def test_prefilter_retains_all_matching_rows_with_bounded_broadcast(
    table, monkeypatch, buckets
):
    monkeypatch.setattr(scaling, "PREFILTER_BUCKETS", buckets)
    keys = [None, "", *(f"k{n}" for n in range(398))]
    df = table([(key,) for key in keys * 2], "key string")
    keys_df = table([(key,) for key in keys[:3] * 2], "key string")
    retained_keys = [
        key for (key,) in scaling.prefilter_by_keys(df, keys_df, "key").collect()
    ]
    assert [retained_keys.count(key) for key in keys[:3]] == [2, 2, 2]
    assert len(retained_keys) <= 6 + 800 * 4 / buckets
    assert scaling.prefilter_by_keys(df, keys_df.limit(0), "key").isEmpty()


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("group", col("id") % 2)
    top_n_df = top_n_per_group(df, "group", [desc("id")], 2)
    assert re.search(r"WindowGroupLimit .* Partial", get_final_plan(top_n_df))
    assert_rows_equal(top_n_df, [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)])


def test_row_index_is_contiguous_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).withColumn("kind", col("id") % 3)
    indexed_df = with_row_index(df, [desc("id")], within=["kind"])
    assert indexed_df.rdd.getNumPartitions() > 1
    assert_rows_equal(indexed_df, [(i, i % 3, 999 - i // 3) for i in range(3000)])


def test_skewed_group_is_collected_in_sorted_runs_before_final_shuffle(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(900).withColumn("group", col("id") < 1000)
    lists_df = collect_sorted_lists(df, "group", col("id") % 400, "entries")
    plan = get_final_plan(lists_df)
    assert len(re.findall("Exchange", plan)) == 2
    assert re.search(r"partial_collect_list.*\n.*Sort \[", plan)
    assert_rows_equal(lists_df, [(True, sorted(n % 400 for n in range(900)))])


def test_fits_broadcast_accounts_for_string_bytes(table, monkeypatch):
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 1000)
    assert fits_broadcast(table([("short",), (None,)], "text string"))
    assert not fits_broadcast(table([("long" * 300,)], "text string"))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "name",
    [
        "ratings_extract",
        "most_rated_products",
        "user_interest_vectors",
        "category_top_products",
    ],
)
def test_table_queries_avoid_python_udfs_and_prune_review_text(spark, odd_shop, name):
    plan = get_final_plan(QUERIES[name](spark, odd_shop))
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|reviews_text", plan)
    assert "PushedFilters: [IsNotNull" in plan
