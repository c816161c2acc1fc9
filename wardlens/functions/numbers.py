"""Numeric helpers for exact half-up rounding and safe handling of NaN, infinity and zero."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROUNDING_TIE_FACTOR = 1 + 4e-15


def is_finite(column: str) -> Column:
    """Test for finite values. Spark orders NaN above infinity, so the bounds also exclude NaN."""
    return (F.col(column) > -math.inf) & (F.col(column) < math.inf)


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(column), F.col(column))


def round_half_up(value: Column | str, digits: int) -> Column:
    """Round a double that approximates a low-precision decimal, with ties going away from zero.

    Floating-point error can leave a product just below an exact tie, as in 28 * 0.0125. To correct
    this, the value is scaled up by more than that error but far less than its last decimal place.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.rint(value * (10**digits * _ROUNDING_TIE_FACTOR)) / 10**digits


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide integers or decimals and return a double, with ties rounded away from zero.

    Floating-point division can miss an exact tie, so integer division truncates the quotient to
    one extra digit, which determines the rounding. A zero denominator returns null.
    """
    scale = 10 ** (digits + 1)
    truncated = F.call_function(
        "div", numerator * F.lit(Decimal(scale)), F.nullifzero(denominator)
    )
    return F.round(truncated, -1) / scale


def rounded_mean(int_values: Column, digits: int) -> Column:
    """Aggregate function: return the exactly rounded mean of the non-null integer values."""
    return rounded_ratio(F.sum(int_values), F.count(int_values), digits)
