"""Null-preserving numeric expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, rint, when

from permitscape.functions.sql_text import quoted


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    value = quoted(column)
    return expr(f"CASE WHEN abs({value}) < double('inf') THEN {value} END")


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip ``value`` at ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower_bound, lower_bound).otherwise(value)


def clip_upper(value: Column, upper_bound: float | None) -> Column:
    """Clip ``value`` at ``upper_bound``, if given. Nulls are preserved."""
    return (
        value
        if upper_bound is None
        else when(value > upper_bound, upper_bound).otherwise(value)
    )


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    divisor = quoted(denominator)
    return expr(f"CASE WHEN {divisor} > 0 THEN {quoted(numerator)} / {divisor} END")


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def band_number(value: Column, upper_bounds: Iterable[float]) -> Column:
    """Return the 1-based index of the first band whose upper bound is at least ``value``."""
    return coalesce(
        *[when(value <= bound, i) for i, bound in enumerate(upper_bounds, 1)]
    )


def round_half_even(value: Column, decimals: int) -> Column:
    """Round by scaling, rounding to the nearest integer (ties to even) and scaling back."""
    return rint(value * 10**decimals) / 10**decimals
