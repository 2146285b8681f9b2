"""Tests that streaming results match batch results across micro-batches, crashes and replays."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfwise.queries.shop import Shop
from shelfwise.sources.folder import HadoopFolder
from shelfwise.sources.schemas import ANSWERS, REVIEWS
from shelfwise.sources.store import Store
from shelfwise.streaming.answers import read_current_recommendations, follow_new_users
from shelfwise.streaming.review_files import follow_review_files
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.running import SQL_STATEMENTS, run_queries
from tests.shops import csv_text, timestamp_at_minute, review, write_table

STREAMING_QUERIES = [name for name in SQL_STATEMENTS if name.startswith("stream_")]


@pytest.fixture(scope="module")
def interrupted_results(spark, odd_shop, tmp_path_factory):
    """Run each stream in three micro-batches, crashing just before one commit and just after another."""
    pending_crashes = {}
    original_create = HadoopFolder.create

    def create_or_crash(folder, name, text):
        crash_point = pending_crashes.pop(folder.location, None)
        if crash_point != "before":
            original_create(folder, name, text)
        if crash_point:
            raise ConnectionError(f"crash {crash_point} the commit")

    def replay_in_batches(shop, job, *tables):
        *static_paths, stream_path = map(shop.location, tables)
        work_dir = work_dirs.pop()
        input_dir = work_dir / "inbox.parquet"
        output_dir = str(work_dir / "output")
        input_dir.mkdir()
        rows = pq.read_table(stream_path)

        def run_stream():
            job(spark, *static_paths, str(input_dir), output_dir).awaitTermination()

        for batch_id, crash_point in enumerate([None, "before", "after"]):
            pq.write_table(
                rows.take(list(range(batch_id, len(rows), 3))),
                input_dir / f"{batch_id}.parquet",
            )
            if crash_point:
                pending_crashes[f"{output_dir}/commits"] = crash_point
                with pytest.raises(StreamingQueryException, match="crash"):
                    run_stream()
            run_stream()
        assert Store(spark, output_dir).snapshot().properties["batch"] == 2
        return Store(spark, output_dir)

    work_dirs = [tmp_path_factory.mktemp("stream") for _ in STREAMING_QUERIES]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFolder, "create", create_or_crash)
        patch.setattr(Shop, "replay", replay_in_batches)
        return run_queries(spark, odd_shop, STREAMING_QUERIES)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_records_are_processed_exactly_once(interrupted_results, odd_shop, name):
    assert_matches_sql(
        interrupted_results[name].result(), SQL_STATEMENTS[name], odd_shop
    )


def test_running_stream_ingests_csv_files_regardless_of_age(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store = Store(spark, str(tmp_path / "output"))
    input_dir.mkdir()
    stream = follow_review_files(
        spark, str(input_dir), store.location, interval="100 milliseconds"
    )
    try:
        for name, rating, mtime in [
            ("new", "5", 1_700_000_000),
            ("old", "2", 1_600_000_000),
        ]:
            records = [
                review("ann", "P", rating),
                review("bob", "P", rating),
                ("short",),
            ]
            (tmp_path / name).write_text(csv_text(records))
            os.utime(tmp_path / name, (mtime, mtime))
            (tmp_path / name).rename(input_dir / f"{name}.csv")
            stream.processAllAvailable()
    finally:
        stream.stop()
    totals_df = store.read("product_totals").select(
        "asins", "n_ratings", "mean_rating", "n_files"
    )
    assert_rows_equal(totals_df, [("P", 4, 3.5, 2)])
    assert_rows_equal(
        store.read("malformed_records").select("malformed_text"), [("short",)] * 2
    )


def test_out_of_order_answer_retracts_user_recommendations(spark, tmp_path):
    review_rows = [review("old", "P", "5"), review("old", "Q", "5")]
    reviews_path = write_table(tmp_path / "reviews.parquet", review_rows, REVIEWS)
    store = Store(spark, str(tmp_path / "output"))

    def ingest_answers(filename, *answers):
        write_table(tmp_path / "inbox" / filename, answers, ANSWERS)
        follow_new_users(
            spark, reviews_path, str(tmp_path / "inbox"), store.location
        ).awaitTermination()
        return read_current_recommendations(store)

    answers = [
        (1, "new", "P", 2, "5", timestamp_at_minute(1)),
        (2, "new", "unlisted", 1, "3", timestamp_at_minute(2)),
    ]
    assert_rows_equal(ingest_answers("first", *answers), [("new", 1, "Q", "Widget", 5)])
    assert_rows_equal(
        ingest_answers("late", (3, "new", "P", 1, "1", timestamp_at_minute(0))), []
    )
