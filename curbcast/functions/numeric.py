"""Guards against NaN, infinity and division by zero, with or without ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expm1, format_string, lit, try_divide, when


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is neither NaN nor infinite.

    Spark orders NaN above infinity, so two comparisons suffice. Both support predicate pushdown.
    """
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Return whether ``value`` is finite and greater than zero, or null for null input."""
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def round_float_sum(total: Column) -> Column:
    """Round a sum of doubles to 12 significant digits, as further digits depend on row order."""
    return format_string("%.11e", total.cast("double")).cast("double")


def sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))


def percent_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(100 * numerator, denominator), lit(0.0))


def percent_change(value: Column, baseline: Column) -> Column:
    """Return the percentage change from ``baseline`` to ``value``, or null if ``baseline`` is 0."""
    return 100 * (try_divide(value, baseline) - 1)


def percent_effect(log_change: Column) -> Column:
    """Convert a change in a log-transformed outcome to a percentage change."""
    return 100 * expm1(log_change)
