"""Exact, mergeable means of decimal amounts stored as doubles.

Rounding a floating-point mean mishandles ties (the mean of 1.00 and 1.01 must round to 1.01) and
depends on row order. Decimal sums are exact but allocate objects for every row and overflow on
extreme meter readings. Instead, each amount is split into integer hundredths and a remainder in
integer billionths, and both are summed as doubles. These sums are exact in any order until a
group's total reaches 9e13; beyond that they lose precision gradually instead of failing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, floor, rint, when

_LARGEST_EXACT_SUM = float(2**53)
_BILLIONTHS_PER_HALF_HUNDREDTH = 5_000_000
# Hundredths are scaled by this power of two, which is lossless and prevents sums from overflowing.
_SCALE = 2.0**-72


def sum_column_names(measure: str) -> list[str]:
    """Return the two exact-sum column names for ``measure``. Partial sums merge by addition."""
    return [f"{measure}_scaled_hundredths", f"{measure}_billionths"]


def exact_sums(amount: Column, measure: str) -> list[Column]:
    """Return sum aggregates for a finite, positive amount with up to nine decimal places."""
    hundredths = rint(amount * 100)
    billionths = rint((amount - hundredths / 100) * 1e9)
    is_large_integer = amount >= _LARGEST_EXACT_SUM
    scaled = when(is_large_integer, amount * (100 * _SCALE)).otherwise(
        hundredths * _SCALE
    )
    parts = zip(
        (scaled, when(is_large_integer, 0.0).otherwise(billionths)),
        sum_column_names(measure),
    )
    return [F.sum(part).alias(name) for part, name in parts]


def rounded_mean(measure: str, count: Column) -> Column:
    """Compute the mean from :func:`exact_sums` and ``count``, rounded half up to two decimals."""
    scaled, billionths = map(col, sum_column_names(measure))
    hundredths = scaled / _SCALE
    half_hundredths = 2 * hundredths.cast("long") + floor(
        billionths / _BILLIONTHS_PER_HALF_HUNDREDTH
    )
    mean_hundredths = call_function("div", half_hundredths + count, 2 * count)
    approx_mean = F.round(scaled / count / (100 * _SCALE), 2)
    return when(hundredths < _LARGEST_EXACT_SUM, mean_hundredths / 100).otherwise(
        approx_mean
    )
