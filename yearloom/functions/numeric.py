"""Arithmetic on doubles with explicit handling of zero, infinity and floating-point error."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

# Differences below this tolerance are treated as floating-point error.
EPSILON = 1e-9


def ieee_divide(dividend: Column, divisor: Column) -> Column:
    """Divide so that x/0 is infinity with the sign of x and 0/0 is NaN, where Spark would raise."""
    return when(divisor == 0, dividend * math.inf).otherwise(
        try_divide(dividend, divisor)
    )


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return F.abs(value) < math.inf


def snap_to_zero(difference: Column) -> Column:
    """Return the difference, or 0 if its absolute value is below ``EPSILON``."""
    return when(F.abs(difference) < EPSILON, 0.0).otherwise(difference)


def positive_part(difference: Column) -> Column:
    """Return the difference, or 0 if it is negative or below ``EPSILON``."""
    return when(difference < EPSILON, 0.0).otherwise(difference)


def safe_share(part: Column, total: Column) -> Column:
    """Return ``part / total``, or 0 if ``total`` is 0."""
    return when(total == 0, 0.0).otherwise(try_divide(part, total))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Add columns from left to right."""
    return reduce(add, columns)
