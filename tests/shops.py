"""Helpers to build test input tables. All names, reviews and answers are synthetic."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.sources import schemas

RATINGS_SCHEMA = "username string, asins string, rating double"
CATALOG_SCHEMA = "asins string, product_name string, categories array<string>"
VECTORS_SCHEMA = "username string, category string, n bigint"
SCHEMAS = {
    "reviews": schemas.REVIEWS,
    "review_files": schemas.REVIEW_FILES,
    "review_feed": schemas.REVIEW_FEED,
    "answers": schemas.ANSWERS,
    "target_users": schemas.TARGET_USERS,
    "feeling_words": schemas.FEELING_WORDS,
}

# U+FF5E sorts before U+1F600 by code point, but after it by UTF-16 code unit.
EDGE_CASE_KEYS = [
    "",
    " ",
    "Aa",
    "BB",
    "aa",
    "aa ",
    "é",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
    'a,"b"',
]
EDGE_CASE_RATINGS = [
    "",
    "x",
    "NaN",
    "Infinity",
    "1e999",
    "4d",
    "4\n",
    "\t4",
    "4,5",
    "0",
    "10",
    " +4.0 ",
]
EDGE_CASE_CATEGORIES = ["", ",", ",a", "a,", "a,,b", "a,a", "a, b", "A"]
EDGE_CASE_DATES = [
    "",
    "2025-02-30",
    "2025-1-5",
    "2024-02-29",
    "2025-01-0912",
    "2025-03-01T23:00-05:00",
]
EDGE_CASE_TEXTS = ['so "happy",\r\nyes\\', "not pleased", "sad, 悲しい", "!", None]
EDGE_CASE_ANSWERS = [
    "",
    "0",
    "6",
    "4.5",
    "3.0",
    " 4",
    "5\n",
    "+5",
    "005",
    "-1",
    "abc",
    None,
]


def timestamp_at_minute(minutes: int) -> datetime:
    """Return the UTC timestamp ``minutes`` minutes after the start of 2025."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def review(
    user, asins, rating, name="Widget", categories="Gadgets", **overrides
) -> tuple:
    """Build a review row with all 24 fields."""
    fields = {
        "reviews_username": user,
        "asins": asins,
        "reviews_rating": rating,
        "product_name": name,
        "primary_categories": categories,
    }
    return tuple((fields | overrides).get(column) for column in schemas.REVIEW_COLUMNS)


def message(message_id: int, received_minute: int, *fields, **overrides) -> tuple:
    """Build a review feed row received at the given minute."""
    return (
        message_id,
        timestamp_at_minute(received_minute),
        *review(*fields, **overrides),
    )


def csv_text(records, line_end: str = "\n", quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize review records as CSV text with a header row."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
    writer.writerows(
        [[name.replace("reviews_", "reviews.") for name in schemas.REVIEW_COLUMNS]]
    )
    writer.writerows(records)
    return buffer.getvalue()


def to_arrow_table(rows, schema: str) -> pa.Table:
    """Convert tuples to an Arrow table using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_table(path: Path, rows, schema: str) -> str:
    """Write one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)
    return str(path)


def write_shop_dataset(directory: Path, **tables) -> str:
    """Write all shop tables as Parquet, leaving any that are not provided empty."""
    for name, schema in SCHEMAS.items():
        write_table(directory / f"{name}.parquet", tables.get(name, []), schema)
    return str(directory)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build dirty, skewed tables in which one user and one product each have a third of the reviews."""
    rng = random.Random(5)
    users = [*EDGE_CASE_KEYS, *(f"user{i}" for i in range(50))]
    products = [*EDGE_CASE_KEYS, *(f"P{i}" for i in range(125))]

    def sample_value(special_probability, special_values, regular_values):
        return rng.choice(
            special_values if rng.random() < special_probability else regular_values
        )

    def generate_review(new_keys=()):
        return review(
            sample_value(1 / 3, ["guest"], [*users, *new_keys, None]),
            sample_value(1 / 3, ["P0"], [*products, *new_keys, None]),
            sample_value(
                0.15,
                [*EDGE_CASE_RATINGS, None],
                ["1", "2.5", "3", "4", "4.5", "5", "5"],
            ),
            sample_value(0.3, ["", "\U0001f600", "\uff5e", None], ["Widget"]),
            sample_value(
                0.3, [*EDGE_CASE_CATEGORIES, None], ["a", "b", "c,d", "e", "f,a", "g"]
            ),
            id=rng.choice(["Aa", "BB", None]),
            reviews_date=sample_value(
                0.5, [*EDGE_CASE_DATES, None], ["2025-01-02T00:00:00.000Z"]
            ),
            reviews_text=rng.choice(EDGE_CASE_TEXTS),
        )

    def add_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 5)
        return rng.sample(rows, len(rows))

    def generate_csv(**csv_options):
        records = [generate_review() for _ in range(120)]
        records[60:60] = [(), ("short",), (*records[0], "long")]
        return csv_text(records, **csv_options)

    duplicate_file = generate_csv()
    files = [
        duplicate_file,
        duplicate_file,
        "\ufeff" + generate_csv(line_end="\r\n", quoting=csv.QUOTE_ALL).rstrip(),
        "\r\n" + generate_csv(line_end="\r\n"),
        csv_text([]),
        "",
    ]
    answers = [
        (
            rng.getrandbits(62),
            rng.choice(["guest", "", "user1", *(f"new{i}" for i in range(12))]),
            rng.choice([*products[:20], "unknown"]),
            rng.randint(1, 3),
            sample_value(0.4, EDGE_CASE_ANSWERS, list("12345")),
            timestamp_at_minute(rng.randrange(3)),
        )
        for _ in range(160)
    ]
    one_time_user_reviews = [
        review("zero", "P1", "0"),
        review("island", "islet", "3", None),
        review("mute", "P1", ""),
    ]
    return {
        "reviews": add_duplicates(
            [generate_review() for _ in range(900)] + one_time_user_reviews
        ),
        "review_files": [
            (file_id, timestamp_at_minute(file_id), text)
            for file_id, text in enumerate(files)
        ],
        "review_feed": add_duplicates(
            [
                (
                    i,
                    timestamp_at_minute(700 * rng.randrange(6)),
                    *generate_review(["fresh"] * 9),
                )
                for i in range(250)
            ]
        ),
        "answers": add_duplicates(
            [*answers, (1, "quitter", "P0", 1, "no", timestamp_at_minute(0))]
        ),
        "target_users": [
            (name, None) for name in [*users[:20], "Aa", "guest", "nobody", None]
        ],
        "feeling_words": [
            ("happy", "joy"),
            ("pleased", "joy"),
            ("sad", "sadness"),
            (None, None),
        ],
    }
