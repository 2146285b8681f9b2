"""Tests that incremental table updates are idempotent and handle out-of-order feeds."""

import pytest

from shelfwise.plans import upkeep
from shelfwise.plans.export import ReviewExport
from shelfwise.sources.schemas import REVIEW_FEED, REVIEWS
from shelfwise.sources.store import Store
from tests.comparing import assert_rows_equal
from tests.shops import message, review, write_table

EXPORTED_REVIEWS = [
    review("ann", "P", "3", "Lamp", "Light"),
    review("ann", "P", "3", "Lamp", "Light"),
    review("bob", "Q", "4", "Mop", "Home"),
    review("bob", "Q", "4", "Mop", "Home"),
]


@pytest.fixture
def apply(spark, tmp_path):
    """Return a helper that runs an update job on feed messages, reusing one store across calls."""
    reviews_path = write_table(tmp_path / "reviews.parquet", EXPORTED_REVIEWS, REVIEWS)

    def run_update(job, *messages):
        feed_path = tmp_path / f"feed{len(list(tmp_path.iterdir()))}.parquet"
        output_dir = str(tmp_path / "output")
        return job(
            spark,
            reviews_path,
            write_table(feed_path, messages, REVIEW_FEED),
            output_dir,
        ).collect()

    return run_update


def test_catalog_update_ignores_stale_listings(apply):
    newer_messages = [
        message(5, 10, None, "P", None, "Lantern", "Light,"),
        message(4, 10, None, "P", None, "Torch", "Light"),
        message(6, 10, None, "Q", None, "Mop", "Home,"),
        message(7, 10, None, "R", None, "Rug", ""),
    ]
    expected = [
        ("P", "Lantern", ["Light"], "updated"),
        ("Q", "Mop", ["Home"], "unchanged"),
        ("R", "Rug", [], "inserted"),
    ]
    assert_rows_equal(apply(upkeep.update_catalog, *newer_messages), expected)
    stale_messages = [
        message(8, 9, None, "P", None, "Candle"),
        message(9, 9, None, "Q", None, "Broom"),
    ]
    assert_rows_equal(apply(upkeep.update_catalog, *stale_messages), expected)
    assert_rows_equal(apply(upkeep.update_catalog, *newer_messages), expected)


def test_only_newer_ratings_replace_stored_ratings(apply):
    first_batch = [message(1, 10, "ann", "P", "5"), message(2, 10, "cy", "P", "1")]
    unchanged_rows = [("bob", "Q", 4, "kept")] * 2
    expected = [
        *unchanged_rows,
        ("ann", "P", 5, "replaced"),
        ("cy", "P", 1, "inserted"),
    ]
    assert_rows_equal(
        apply(upkeep.update_ratings, *first_batch, message(3, 11, "bob", "Q", "x")),
        expected,
    )
    assert_rows_equal(apply(upkeep.update_ratings, *first_batch), expected)
    second_batch = [message(4, 9, "ann", "P", "2"), message(5, 11, "cy", "P", "2")]
    expected = [
        *unchanged_rows,
        ("ann", "P", 5, "replaced"),
        ("cy", "P", 2, "replaced"),
    ]
    assert_rows_equal(apply(upkeep.update_ratings, *second_batch), expected)


def test_stored_ids_are_stable_across_updates(apply):
    initial_rows = apply(upkeep.update_key_index, message(1, 0, "zoe", "P", None))
    assert ("user", "zoe", 2, True) in initial_rows
    second_batch = [message(1, 0, "zoe", "P", None), message(2, 0, "abe", "ann", None)]
    expected = [*initial_rows, ("user", "abe", 3, True), ("product", "ann", 2, True)]
    assert_rows_equal(apply(upkeep.update_key_index, *second_batch), expected)
    assert_rows_equal(apply(upkeep.update_key_index, *second_batch), expected)


def test_incremental_vector_updates_match_full_rebuild(spark, apply, tmp_path):
    first = message(1, 0, "ann", "Q", "5", None)
    second = message(2, 0, "cy", "P", "1", None)
    changes = apply(upkeep.update_interest_vectors, first, first)
    assert_rows_equal(changes, [("ann", "Light", 2, 0), ("ann", "Home", 0, 1)])
    assert_rows_equal(
        apply(upkeep.update_interest_vectors, first, second), [("cy", "Light", 0, 1)]
    )

    all_reviews_path = write_table(
        tmp_path / "all.parquet", [*EXPORTED_REVIEWS, first[2:], second[2:]], REVIEWS
    )
    stored_df = Store(spark, str(tmp_path / "output")).read("vectors")
    assert_rows_equal(
        stored_df, ReviewExport(spark, all_reviews_path).vectors.collect()
    )
