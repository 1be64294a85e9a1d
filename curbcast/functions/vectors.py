"""Expressions over arrays that hold one value per hour or per sample."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    ceil,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions across array lambdas, so an expensive
    expression such as a sort would otherwise be recomputed for each reference.
    """
    return transform(array(value), lambda x: func(x))[0]


def collect_dense(
    index: Column, value: Column, length: int, filler: Column | int = 0
) -> Column:
    """Aggregate into a dense array of ``length`` elements, filling gaps with ``filler``.

    Each ``value`` is placed at its zero-based ``index``. Indices must be unique within a group,
    and those out of range are ignored, so a group never holds more than ``length`` entries. The
    cost is linear, unlike looking up each index in a Spark map.
    """
    entry = struct(index.cast("int").alias("slot"), value.alias("value"))
    sorted_entries = sort_array(collect_list(when(index.between(0, length - 1), entry)))

    def fill_gaps(entries: Column) -> Column:
        indices = entries["slot"]
        fill_value = lit(filler)
        gaps = zip_with(
            concat(array(lit(-1)), indices),
            concat(indices, array(lit(length))),
            lambda previous, current: current - previous - 1,
        )
        segments = zip_with(
            gaps,
            concat(entries["value"], array(fill_value)),
            lambda gap, x: concat(array_repeat(fill_value, gap), array(x)),
        )
        return F.slice(flatten(segments), 1, length)

    return evaluate_once(sorted_entries, fill_gaps)


def repeat_last_season(values: Column, season: int, length: int) -> Column:
    """Repeat the last ``season`` values, oldest first, to fill ``length`` elements.

    Returns an empty array if there are fewer than ``season`` values.
    """
    cycles = array_repeat(F.slice(values, -season, season), math.ceil(length / season))
    return F.slice(flatten(cycles), 1, length)


def drop_last(values: Column, count: int) -> Column:
    return F.slice(values, 1, greatest(size(values) - count, lit(0)))


def manhattan_distance(left: Column, right: Column) -> Column:
    """Return the sum of absolute differences between two vectors of equal length."""
    differences = zip_with(left, right, lambda a, b: F.abs(a - b))
    return aggregate(differences, lit(0.0), lambda acc, x: acc + x)


def transpose(rows: Column) -> Column:
    """Transpose a non-empty array of arrays, padding short rows with nulls."""

    def to_columns(matrix: Column) -> Column:
        width = array_max(transform(matrix, lambda row: size(row)))
        return transform(
            sequence(lit(0), width - 1),
            lambda index: transform(matrix, lambda row: get(row, index)),
        )

    return evaluate_once(rows, to_columns)


def sorted_quantile(sorted_values: Column, q: float) -> Column:
    """Return quantile ``q`` of an ascending array, interpolating linearly at ``q * (n - 1)``."""
    position = q * (size(sorted_values) - 1)
    lower = get(sorted_values, floor(position).cast("int"))
    upper = get(sorted_values, ceil(position).cast("int"))
    weight = position - floor(position)
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)
