"""Numeric expressions that return null for invalid values instead of failing a job or corrupting an aggregate."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_CHARS_PATTERN = r"\A[ \d.eE+-]*+\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces, or return null if invalid.

    A plain cast is too lenient: it also accepts ``1d``, ``0x1p3`` and ``nan``.
    """
    return finite_or_null(
        F.when(text.rlike(_DECIMAL_CHARS_PATTERN), text.try_cast("double"))
    )


def truncate_to_int(value: Column) -> Column:
    """Truncate ``value`` to a 32-bit integer, returning null on overflow."""
    return value.try_cast("int")


def utilisation_rate(bikes: Column | str, capacity: Column | str) -> Column:
    """Return bikes as a percentage of capacity, or null if capacity is 0. The result is not clamped."""
    return F.try_divide(bikes, capacity) * 100
