"""Means, error metrics and vector products."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    try_divide,
    when,
)


def weighted_mean(value: Column, weight: Column | int = 1) -> Column:
    """Aggregate to a weighted mean, clamped to the range of the values.

    Without clamping, floating-point error can put the mean of three ratings of 0.1 above 0.1, so
    none of them would count as liked.
    """
    mean = try_divide(F.sum(value * weight), F.sum(lit(weight)))
    return when(mean.isNotNull(), least(greatest(mean, F.min(value)), F.max(value)))


def root_mean_square(error: Column) -> Column:
    """Aggregate to the root mean square of the non-null errors."""
    return sqrt(avg(error * error))


def dot_product(left: Column, right: Column, length: int) -> Column:
    """Return the dot product of two arrays, unrolled so that it stays in whole-stage codegen."""
    return sum((left[i] * right[i] for i in range(1, length)), left[0] * right[0])


def grade(score: Column, digits: int) -> Column:
    """Return a sort key for ``score`` rounded to ``digits`` decimal places.

    Uses ``rint`` to avoid the decimal conversion that ``round`` performs.
    """
    return rint(score * 10.0**digits)
