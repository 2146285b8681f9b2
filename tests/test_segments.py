"""Tests that interest segments form a valid k-means clustering."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfwise.operators import segments
from shelfwise.plans.audience import publish_segments
from shelfwise.queries.shop import Shop
from shelfwise.sources.store import Store
from tests.shops import VECTORS_SCHEMA


def test_users_are_assigned_to_nearest_centroid(spark, sample_shop, tmp_path):
    shop = Shop(spark, sample_shop)
    vectors = shop.vectors.toPandas()
    counts = vectors.pivot(index="username", columns="category", values="n").fillna(0)
    normalized = counts.div(np.linalg.norm(counts, axis=1), axis=0)
    members = publish_segments(
        spark, shop.location("reviews"), str(tmp_path)
    ).toPandas()
    members = members.set_index("username").sort_index()
    assert members.index.equals(normalized.index)
    assert members.top_category.equals(counts.idxmax(axis=1))

    centroids = normalized.groupby(members.segment).mean()
    assert centroids.index.tolist() == list(range(8))
    distances = np.linalg.norm(
        normalized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(normalized)), members.segment]
    np.testing.assert_allclose(members.distance, assigned_distances, atol=1e-7)
    assert np.mean(assigned_distances <= distances.min(axis=1)) > 0.98

    centroid_rows = Store(spark, str(tmp_path)).read("segment_means").collect()
    assert len(centroid_rows) == np.count_nonzero(centroids)
    for row in centroid_rows:
        assert row.n_users == (members.segment == row.segment).sum()
        assert row.mean == pytest.approx(centroids.loc[row.segment, row.category])


def test_proportional_vectors_share_a_segment(table):
    rows = [
        (f"u{k}", category, k * n)
        for k in (1, 3, 7)
        for category, n in [("a", 1), ("b", 2)]
    ]
    members = segments.segment_users(
        table([*rows, ("other", "a", 5)], VECTORS_SCHEMA)
    ).members.collect()
    assignments = {row.username: row.segment for row in members}
    assert (
        assignments["u1"]
        == assignments["u3"]
        == assignments["u7"]
        == 1 - assignments["other"]
    )
    assert [row.distance for row in members] == pytest.approx([0] * 4, abs=1e-7)


def test_empty_clusters_are_populated(table, monkeypatch):
    def assign_single_cluster(users, distinct_vectors_df, *_):
        return distinct_vectors_df.withColumn("segment", lit(1))

    monkeypatch.setattr(segments, "_cluster", assign_single_cluster)
    vectors = table([(f"u{i}", f"c{i % 5}", 1) for i in range(20)], VECTORS_SCHEMA)
    members = segments.segment_users(vectors, n_segments=3).members
    assert {row.segment for row in members.collect()} == {0, 1, 2}


def test_categories_map_to_distinct_dimensions(table):
    rows = [(f"{category}{i}", category, 1) for category in "AZ" for i in range(1000)]
    for user, rare_category, n in (
        (f"u{c}/{n}", f"C{c}", n) for c in range(1023) for n in (1, 2)
    ):
        rows += [(user, "A", 50), (user, rare_category, n)]
    members = segments.segment_users(table(rows, VECTORS_SCHEMA)).members.toPandas()
    is_category_z = members.top_category == "Z"
    assert set(members.segment[is_category_z]).isdisjoint(
        members.segment[~is_category_z]
    )
    assert (members.distance**2).sum() < 2.1
