"""Numeric aggregation, scaling and formatting helpers. A ``measure`` is a column name or a SQL expression."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, format_number, lit, try_divide


def sum_or_zero(measure: str) -> Column:
    """Sum a measure, treating nulls as 0 so the result is never null."""
    return expr(f"coalesce(sum({measure}), 0)")


def totals_of(*measures: str) -> list[Column]:
    """Return ``sum_or_zero`` of each measure, aliased to the measure's name."""
    return [sum_or_zero(name).alias(name) for name in measures]


def has_multiple_values(measure: str) -> Column:
    """Return whether a group has at least two distinct values. Unlike a variance check, this has no rounding error."""
    return expr(f"min({measure}) < max({measure})")


def rescale(
    value: Column,
    source_min: Column,
    source_max: Column,
    target_min: float,
    target_max: float,
) -> Column:
    """Min-max scale a value from the source range to the target range. A zero-width source gives ``target_min``."""
    origin = source_min.cast("double")
    fraction = try_divide(value - origin, source_max - origin)
    return target_min + (target_max - target_min) * coalesce(fraction, lit(0.0))


def format_thousands(number: Column | str) -> Column:
    """Format a number as an integer with thousands separators, e.g. ``1,234,567`` or ``-1,200``."""
    return format_number(number, 0)
