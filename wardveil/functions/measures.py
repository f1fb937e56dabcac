"""Aggregates and ratios for reports.

Monetary values stay decimal until display, so totals and rankings do not depend on row order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardveil.functions import ColumnOrName, as_column

# 2**14 registers give a standard error of 0.8 percent in at most 16 KB per sketch.
HLL_LG_CONFIG_K = 14


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Return the exact sum over rows matching ``where``; 0 if there are no non-null values."""
    value = as_column(value)
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double; null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def change_pct(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change from ``previous``; null if it is 0 or either input is null."""
    return safe_divide(100 * (as_column(current) - as_column(previous)), previous)


def _integer_divide(numerator: Column, denominator: Column, round_up: Column) -> Column:
    abs_quotient = F.call_function(
        "div", F.abs(numerator), F.abs(denominator)
    ) + round_up.cast("bigint")
    is_negative = (numerator < 0) != (denominator < 0)
    return F.when(
        denominator != 0, F.when(is_negative, -abs_quotient).otherwise(abs_quotient)
    )


def divide_rounding_up(numerator: Column, denominator: Column) -> Column:
    """Round the exact quotient away from zero to an integer; null on division by zero."""
    return _integer_divide(
        numerator, denominator, F.try_mod(numerator, denominator) != 0
    )


def divide_rounding_half_up(numerator: Column, denominator: Column) -> Column:
    """Round the exact quotient to the nearest integer, ties away from 0; null if dividing by 0."""
    remainder = F.abs(F.try_mod(numerator, denominator))
    return _integer_divide(numerator, denominator, 2 * remainder >= F.abs(denominator))


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(value, HLL_LG_CONFIG_K)
