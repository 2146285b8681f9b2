"""Ingest review CSV files and questionnaire answers, quarantining invalid records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from shelfwise.functions.validation import (
    all_failed_checks,
    any_check_failed,
    listing_checks,
    rating_checks,
)
from shelfwise.operators.catalog import build_catalog, extract_products
from shelfwise.operators.onboarding import invalid_answers, seed_ratings
from shelfwise.operators.ratings import extract_ratings
from shelfwise.scaling import materialize
from shelfwise.sources import schemas
from shelfwise.sources.review_csv import (
    list_files,
    malformed,
    read_records,
    filter_well_formed,
)
from shelfwise.sources.store import Transaction, Store
from shelfwise.sources.tables import read_table

USED_FIELDS = ("asins", "reviews_rating", "product_name", "primary_categories")


@dataclass(frozen=True)
class IngestSettings:
    """Settings for ingesting review files.

    ``user_column`` is the user key. If ``strict`` is set, an invalid record fails the job instead
    of being quarantined.
    """

    user_column: str = "reviews_username"
    strict: bool = False


DEFAULT_INGEST_SETTINGS = IngestSettings()


class InvalidInputError(ValueError):
    """Raised in strict mode for a record that would otherwise be quarantined."""


@dataclass(frozen=True)
class IngestResult:
    """The ingested ``ratings`` and ``catalog``, and source ``records`` with validation results."""

    records: DataFrame
    ratings: DataFrame
    catalog: DataFrame


def convert_review_files(
    spark: SparkSession, review_files: str, output: str
) -> DataFrame:
    """Convert review CSV files to Parquet, giving downstream jobs splittable, columnar input.

    Publishes all ``records`` and a separate ``malformed_records`` table. Returns the well-formed
    records.
    """
    with Store(spark, output).commit() as txn:
        records = txn.replace("records", read_records(spark, review_files))
        txn.replace("malformed_records", malformed(records))
        return filter_well_formed(records)


def load_review_files(
    spark: SparkSession,
    review_files: str,
    output: str,
    rules: IngestSettings = DEFAULT_INGEST_SETTINGS,
) -> DataFrame:
    """Load review CSV files into ratings and a catalog, and report record counts for every file.

    Publishes ``ratings``, ``catalog``, ``rejected_records`` and the returned ``file_report``.
    """
    with Store(spark, output).commit() as txn:
        ingested = ingest_reviews(txn, review_files, rules)
        report = _file_report(
            list_files(spark, review_files), ingested.records, rules.user_column
        )
        return txn.replace("file_report", report)


def ingest_reviews(
    txn: Transaction, review_files: str, rules: IngestSettings = DEFAULT_INGEST_SETTINGS
) -> IngestResult:
    """Parse the files once, and write ``ratings``, ``catalog`` and ``rejected_records``."""
    parsed = read_records(txn.spark, review_files)
    records = materialize(_validate_records(parsed, rules.user_column))
    rejected = records.filter(col("reasons").isNotNull())
    if rules.strict and (bad_record := rejected.select("file_id", "reasons").first()):
        raise InvalidInputError(
            f"File {bad_record.file_id} has a bad record: {', '.join(bad_record.reasons)}"
        )
    txn.replace_all(
        ratings=extract_ratings(
            filter_well_formed(records), user_column=rules.user_column
        ),
        catalog=build_catalog(extract_products(filter_well_formed(records))),
        rejected_records=rejected.select(
            "file_id", "reasons", "malformed_text", "review.*"
        ),
    )
    return IngestResult(records, txn.read("ratings"), txn.read("catalog"))


def ingest_answers(txn: Transaction, answers: str) -> DataFrame:
    """Write ``rejected_answers`` and ``seed_ratings``, and return the latter."""
    answers_df = read_table(txn.spark, answers, schemas.ANSWERS)
    txn.replace_all(
        seed_ratings=seed_ratings(answers_df),
        rejected_answers=invalid_answers(answers_df),
    )
    return txn.read("seed_ratings")


def _validate_records(records: DataFrame, user_column: str) -> DataFrame:
    """Select the required columns, adding ``reasons`` and the full ``review`` for invalid rows."""
    checks = rating_checks(user_column) | listing_checks()
    is_malformed = col("malformed_text").isNotNull()
    is_invalid = ~is_malformed & any_check_failed(checks)
    reasons = when(is_malformed, lit(["malformed"])).when(
        is_invalid, all_failed_checks(checks)
    )
    review = when(is_invalid, struct(*schemas.REVIEW_COLUMNS))
    required_columns = ["file_id", user_column, *USED_FIELDS, "malformed_text"]
    return records.select(
        *required_columns, reasons.alias("reasons"), review.alias("review")
    )


def _file_report(files: DataFrame, records: DataFrame, user_column: str) -> DataFrame:
    is_well_formed = col("malformed_text").isNull()
    has_invalid_rating = any_check_failed(rating_checks(user_column))
    valid_product_key = when(
        is_well_formed & ~any_check_failed(listing_checks()), col("asins")
    )
    counts = records.groupBy("file_id").agg(
        count("*").alias("n_records"),
        count_if(~is_well_formed).alias("n_malformed"),
        count_if(is_well_formed & ~has_invalid_rating).alias("n_ratings"),
        count_if(is_well_formed & has_invalid_rating).alias("n_unrated"),
        count_distinct(valid_product_key).alias("n_products"),
    )
    return files.join(counts, "file_id", "left").fillna(0)
