"""Round-trip tests for review CSV files read from a directory or from a table."""

import csv
import random

import pytest

from shelfwise.sources import schemas
from shelfwise.sources.review_csv import (
    list_files,
    malformed,
    read_records,
    filter_well_formed,
)
from shelfwise.sources.store import Store
from shelfwise.streaming.review_files import follow_review_files
from tests.comparing import assert_rows_equal
from tests.shops import csv_text, timestamp_at_minute, review, write_table


@pytest.fixture(params=["folder", "table"])
def deliver(spark, request, tmp_path):
    """Provide a function that writes CSV contents to a directory or table and returns its path."""

    def write_files(*contents):
        if request.param == "table":
            rows = [
                (index, timestamp_at_minute(0), text)
                for index, text in enumerate(contents)
            ]
            return write_table(tmp_path / "files.parquet", rows, schemas.REVIEW_FILES)
        for index, text in enumerate(contents):
            (tmp_path / f"export {index}.csv").write_bytes(text.encode())
        return str(tmp_path)

    return write_files


def test_special_characters_round_trip(spark, deliver):
    # Synthetic test data, garbled on purpose.
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "null",
        "é",
        "\U0001f600",
    ]
    rng = random.Random(1)
    records = [
        tuple(
            "".join(rng.choices(tokens, k=rng.randrange(4))) or None for _ in range(24)
        )
        for _ in range(400)
    ]
    location = deliver(
        csv_text(records[:100]),
        csv_text(records[100:200], "\r\n"),
        "\ufeff"
        + csv_text(records[200:300], "\r\n", csv.QUOTE_ALL).removesuffix("\r\n"),
        "\r\n\n" + csv_text(records[300:]) + "\n\r\n",
    )
    assert_rows_equal(
        read_records(spark, location).drop("file_id"), [(*r, None) for r in records]
    )


def test_long_fields_are_not_truncated(spark, deliver):
    record = review("ann", "P1", "5", reviews_text='a "quoted",\nline ' * 60_000)
    actual = filter_well_formed(read_records(spark, deliver(csv_text([record]))))
    assert_rows_equal(actual.drop("file_id"), [record])


def test_wrong_field_count_is_flagged_malformed_despite_column_pruning(spark, deliver):
    first = review("ann", "P1", "5")
    last = review("bob", "P2", "4")
    text = csv_text([first, first[:-1], (*first, "x"), (" ",), [""] * 30_001, last])
    records = read_records(spark, deliver(text))
    assert_rows_equal(filter_well_formed(records).select("asins"), [("P1",), ("P2",)])
    comma_counts = [
        row.malformed_text.count(",") for row in malformed(records).collect()
    ]
    assert sorted(comma_counts) == [0, 22, 24, 30_000]


def test_quote_in_unquoted_field_is_read_literally(spark, deliver):
    text = csv_text([review("ann", "P1", "5", "7 inch"), review("bob", "P2", "4")])
    records = filter_well_formed(
        read_records(spark, deliver(text.replace(" inch", '"')))
    )
    assert_rows_equal(records.select("product_name"), [('7"',), ("Widget",)])


def test_files_without_records_are_still_listed(spark, deliver):
    location = deliver("", csv_text([]), csv_text([review("ann", "P1", "5")]))
    files = list_files(spark, location)
    assert files.count() == 3
    assert read_records(spark, location).join(files, "file_id").count() == 1


def test_header_is_detected_by_position_in_batch_and_streaming(
    spark, deliver, tmp_path_factory
):
    plain = review("ann", "P", "5")
    last = review("bob", "Q", "4", source_urls="x\r")
    header = tuple(csv_text([]).strip().split(","))
    location = deliver(
        csv_text([plain]) * 2,
        "\r\n" + csv_text([plain], "\r\n").replace("reviews.", "reviews_"),
        "\r\n"
        + csv_text([review("header", "H", "1"), last], "\r\n").partition("\n")[2],
    )
    actual = filter_well_formed(read_records(spark, location)).drop("file_id")
    assert_rows_equal(actual, [plain, header, plain, plain, last])
    store = Store(spark, str(tmp_path_factory.mktemp("totals")))
    follow_review_files(spark, location, store.location).awaitTermination()
    assert_rows_equal(
        store.read("product_totals").select("asins", "n_ratings"), [("P", 3), ("Q", 1)]
    )


@pytest.mark.parametrize("split_bytes", ["300", "4k"])
def test_quoted_newlines_are_parsed_across_input_splits(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    # Synthetic test data, garbled on purpose.
    rng = random.Random(2)
    texts = [
        "".join(rng.choices('",\n\ra', k=rng.choice([1, 5, 5, 900]))) for _ in range(90)
    ]
    reviews = [
        review("ann", 'a,"b"', "5", id=text[:3], source_urls=text) for text in texts
    ]
    text = "\r\n" * 400 + csv_text(
        [*reviews[:50], ("short",), (), *reviews[50:]], "\r\n"
    )
    (tmp_path / "large.csv").write_bytes(text.encode())
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
    records = read_records(spark, str(tmp_path)).drop("file_id")
    assert_rows_equal(
        records, [*((*r, None) for r in reviews), ("short", *[None] * 23, "short")]
    )
