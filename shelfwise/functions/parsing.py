"""Parse typed values from the raw text of reviews and questionnaire answers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    right,
    rtrim,
    split,
    unix_seconds,
    when,
)

# A decimal number in ASCII digits, with optional sign, point, exponent and surrounding spaces.
DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
# An integer star rating from 1 to 5, such as "5", "+5" or "05".
ANSWER_PATTERN = r"^\+?0*+[1-5]\z"
DAY_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_finite_decimal(text: Column) -> Column:
    """Return whether ``text`` is a finite decimal. A plain cast also accepts "NaN" and "4d"."""
    return text.rlike(DECIMAL_PATTERN) & (F.abs(text.try_cast("double")) < math.inf)


def answer_stars(text: Column) -> Column:
    """Parse a questionnaire answer as a star rating, or return null if it is invalid."""
    return when(text.rlike(ANSWER_PATTERN), right(text, lit(1)).try_cast("double"))


def split_categories(text: Column) -> Column:
    """Split on commas without trimming whitespace; only trailing empty elements are dropped."""
    stripped = rtrim(text, lit(","))
    return when(stripped == "", array()).otherwise(split(stripped, ","))


def leading_day(text: Column) -> Column:
    """Parse the YYYY-MM-DD date at the start of ``text``, or return null if missing or invalid."""
    return regexp_extract(text, DAY_PATTERN, 0).try_cast("date")


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
