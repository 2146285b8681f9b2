"""Streaming ingestion of review CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.ratings import extract_ratings
from shelfwise.scaling import materialize
from shelfwise.sources.review_csv import (
    malformed,
    parse_records,
    stream_review_text,
    filter_well_formed,
)
from shelfwise.sources.store import Transaction, Store
from shelfwise.streaming.runner import start_stream

SUM_COLUMNS = ("n_ratings", "rating_sum", "n_files")


def follow_review_files(
    spark: SparkSession, review_files: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates each product's rating count, mean rating and file count.

    Upserts into ``product_totals`` and appends to ``malformed_records``.
    """
    text = stream_review_text(spark, review_files)
    return start_stream(text, Store(spark, output), _add_to_totals, interval)


def _add_to_totals(text: DataFrame, draft: Transaction) -> None:
    """Merge a batch into ``product_totals`` and append its malformed records.

    A file never spans batches, so distinct file counts can be summed like the other totals.
    """
    required_columns = (
        "file_id",
        "malformed_text",
        "reviews_username",
        "asins",
        "reviews_rating",
    )
    records = materialize(parse_records(text).select(*required_columns))
    draft.append("malformed_records", malformed(records))
    totals = (
        extract_ratings(filter_well_formed(records), keep=["file_id"])
        .groupBy("asins")
        .agg(count("*"), F.sum("rating"), count_distinct("file_id"))
        .toDF("asins", *SUM_COLUMNS)
    )
    if "product_totals" in draft:
        previous_totals = draft.read("product_totals").join(
            totals, "asins", "left_semi"
        )
        combined = totals.unionByName(previous_totals.select("asins", *SUM_COLUMNS))
        totals = combined.groupBy("asins").agg(
            *(F.sum(name).alias(name) for name in SUM_COLUMNS)
        )
    mean_rating = col("rating_sum") / col("n_ratings")
    draft.upsert(
        "product_totals", totals.withColumn("mean_rating", mean_rating), ["asins"]
    )
