"""Zero-safe division and helpers for small arrays of counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    lit,
    try_divide,
    when,
)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if the total is 0 or either value is null."""
    return safe_divide(part, total) * 100


def argmax_position(counts: Column | str) -> Column:
    """Return the 1-based index of the largest count in an array (the first on a tie), or null if all are 0."""
    max_count = array_max(counts)
    return when(max_count > 0, array_position(counts, max_count).cast("int"))
