"""Validation checks that a raw review must pass to produce a rating or a product row."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, col, when

from shelfwise.functions.parsing import is_finite_decimal

ValidationChecks = dict[str, Column]


def rating_checks(user_column: str = "reviews_username") -> ValidationChecks:
    """Map each rejection reason for ratings to its failure condition, in reporting order."""
    rating = col("reviews_rating")
    return {
        "no_user": col(user_column).isNull(),
        "no_product": col("asins").isNull(),
        "no_rating": rating.isNull(),
        "bad_rating": rating.isNotNull() & ~is_finite_decimal(rating),
    }


def listing_checks() -> ValidationChecks:
    """Map each rejection reason for product rows to its failure condition, in reporting order."""
    return {
        "no_product": col("asins").isNull(),
        "no_name": col("product_name").isNull(),
        "no_categories": col("primary_categories").isNull(),
    }


def any_check_failed(checks: ValidationChecks) -> Column:
    """Return whether a row fails any of ``checks``."""
    return reduce(or_, checks.values())


def first_failed_check(checks: ValidationChecks) -> Column:
    """Return the name of the first failed check, or null if none failed."""
    return coalesce(*(when(failed, name) for name, failed in checks.items()))


def all_failed_checks(checks: ValidationChecks) -> Column:
    """Return an array with the names of all failed checks."""
    return array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
