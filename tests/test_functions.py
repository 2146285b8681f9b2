"""Edge case tests for column expressions."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfwise.functions.hashing import in_hash_sample, string_hash
from shelfwise.functions.parsing import (
    answer_stars,
    is_finite_decimal,
    leading_day,
    split_categories,
    utc_day,
)
from tests.shops import timestamp_at_minute


@pytest.fixture(scope="module")
def evaluate(table):
    def apply_to_values(column_fn, values, data_type="string"):
        df = table([(value,) for value in values], f"value {data_type}")
        return dict(df.select("value", column_fn(col("value"))).collect())

    return apply_to_values


def test_string_hash_matches_known_values(evaluate):
    expected = {
        "": 0,
        "Aa": 2112,
        "BB": 2112,
        "f5a5a608": 0,
        "polygenelubricants": -(2**31),
        "ş": 351,
        "\U0001f600": 1772899,
        None: None,
    }
    assert evaluate(string_hash, expected) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(), min_size=40, unique=True))
def test_string_hash_uses_utf16_code_units(evaluate, texts):
    def reference_hash(text):
        encoded, acc = text.encode("utf-16-be"), 0
        for start in range(0, len(encoded), 2):
            acc = acc * 31 + int.from_bytes(encoded[start : start + 2])
        return (acc + 2**31) % 2**32 - 2**31

    assert evaluate(string_hash, texts) == {
        text: reference_hash(text) for text in texts
    }


def test_only_trailing_empty_categories_are_dropped(evaluate):
    expected = {
        "a, b": ["a", " b"],
        "a,b,,": ["a", "b"],
        ",a": ["", "a"],
        "a,,b": ["a", "", "b"],
        "a,a": ["a", "a"],
        "a,\n": ["a", "\n"],
        ",": [],
        "": [],
        None: None,
    }
    assert evaluate(split_categories, expected) == expected


def test_ratings_must_be_finite_ascii_decimals(evaluate):
    valid = ["4", "4.", ".5", "+4", "-1", "04.00", " 4.5  ", "0", "10", "4e0", "1E-2"]
    invalid = ["", " ", ".", "five", "NaN", "Infinity", "1e999", "4,5", "4d", "0x1p2"]
    invalid += ["4\n", "\t4", "\uff15"]
    assert evaluate(is_finite_decimal, valid + invalid) == {
        s: s in valid for s in valid + invalid
    }


def test_answer_stars_accepts_only_integers_from_one_to_five(evaluate):
    invalid = ["0", "6", "-1", "4.5", "3.0", "15", "abc", "", " 4", "4\n", "++4", None]
    expected = {"5": 5, "+5": 5, "05": 5, "0" * 5000 + "1": 1} | dict.fromkeys(invalid)
    assert evaluate(answer_stars, expected) == expected


def test_leading_day_requires_valid_date(evaluate):
    invalid = [
        "2025-02-30",
        "2025-1-5",
        " 2025-01-05",
        "0000-01-01",
        "31/12/2024",
        "",
        None,
    ]
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "2025-01-05T23:00:00-09:00": date(2025, 1, 5),
    }
    assert evaluate(leading_day, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_utc_day_ignores_session_time_zone(evaluate, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    days = evaluate(
        utc_day, [timestamp_at_minute(-1), timestamp_at_minute(0)], "timestamp"
    )
    assert sorted(days.values()) == [date(2024, 12, 31), date(2025, 1, 1)]


@pytest.mark.parametrize("share", [0, 0.3, 0.8, 1])
def test_hash_sample_size_matches_requested_fraction(spark, share):
    sample_size = spark.range(20_000).filter(in_hash_sample(share, 42, "id")).count()
    assert sample_size == pytest.approx(20_000 * share, rel=0.03)
