"""Build and transform histories, the one-row-per-series input to every forecasting model.

A history DataFrame has ``unique_id``, ``history`` (the values, oldest first) and ``last_ds`` (the
hour of the last value). For backtests it also has ``actuals``, the held-out values. Array length
is bounded by the hours in the span, so the data scales by row count, which Spark distributes.
Splitting, lagging, forecasting and scoring are then row-local and need no further shuffle.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from curbcast.functions.times import add_hours, wall_clock
from curbcast.functions.vectors import collect_dense, drop_last
from curbcast.operators.panel import hour_index
from curbcast.period import DAY_HOURS, Period
from curbcast.session import repartition_for_compute

# Maps a horizon to an expression that forecasts that many values from a history DataFrame.
Forecaster = Callable[[int], Column]


def build_dense_histories(reports: DataFrame, span: Period) -> DataFrame:
    """Build each series' history over ``span`` from the maximum ``y`` per hour, filling gaps with 0.

    ``reports`` may be a panel or raw reports. It is first pivoted to one row per series and day,
    with a column per hour. This fixed-size aggregation runs map-side, so duplicates never
    accumulate in memory and the shuffles move daily rather than hourly rows. Reports outside the
    span collapse into one row per series, which preserves series with no data in the span.
    """
    hour_offset = when(span.contains(col("ds")), hour_index(span))
    indexed_df = reports.select(
        "unique_id",
        floor(hour_offset / DAY_HOURS).alias("day"),
        (hour_offset % DAY_HOURS).alias("hour"),
        "y",
    )
    hourly_aggs = (
        expr(f"coalesce(max(y) FILTER (WHERE hour = {h}), 0)") for h in range(DAY_HOURS)
    )
    daily_df = indexed_df.groupBy("unique_id", "day").agg(
        array(*hourly_aggs).alias("hours")
    )
    daily_arrays = collect_dense(
        col("day"),
        col("hours"),
        math.ceil(span.hours / DAY_HOURS),
        filler=array_repeat(lit(0.0), DAY_HOURS),
    )
    return (
        repartition_for_compute(daily_df, "unique_id")
        .groupBy("unique_id")
        .agg(
            wall_clock(span.last_hour).alias("last_ds"),
            F.slice(flatten(daily_arrays), 1, span.hours).alias("history"),
        )
    )


def build_observed_histories(panel: DataFrame) -> DataFrame:
    """Build histories without filling gaps; ``last_ds`` is each series' last observed hour."""
    sorted_observations = sort_array(collect_list(struct("ds", "y")))
    return (
        repartition_for_compute(panel, "unique_id")
        .groupBy("unique_id")
        .agg(F.max("ds").alias("last_ds"), sorted_observations["y"].alias("history"))
    )


def filter_by_min_length(histories: DataFrame, min_length: int) -> DataFrame:
    """Keep series whose history has at least ``min_length`` values."""
    return histories.filter(size("history") >= min_length)


def split_holdout(
    dense_histories: DataFrame, horizon: int, min_training: int
) -> DataFrame:
    """Move the last ``horizon`` hours into ``actuals``, which no model reads."""
    return filter_by_min_length(dense_histories, horizon + min_training).withColumns(
        {
            "last_ds": add_hours(col("last_ds"), -horizon),
            "history": drop_last(col("history"), horizon),
            "actuals": F.slice("history", -horizon, horizon),
        }
    )


def keep_last_hours(dense_histories: DataFrame, hours: int) -> DataFrame:
    """Truncate each history to its last ``hours`` values, dropping shorter series."""
    return filter_by_min_length(dense_histories, hours).withColumn(
        "history", F.slice("history", -hours, hours)
    )


def forecast(
    histories: DataFrame, models: Mapping[str, Forecaster], horizon: int
) -> DataFrame:
    """Return forecasts with one row per series and future hour, and one column per model."""
    return explode_forecasts(
        histories, {name: model(horizon) for name, model in models.items()}
    )


def explode_forecasts(
    histories: DataFrame,
    vectors: Mapping[str, Column],
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Explode ``vectors`` into rows, with the ``k``-th value at ``step`` ``k``, ``last_ds`` + ``k`` hours.

    Any held-out ``actuals`` are included as ``y``. The ``keep`` columns are repeated on every row.
    """
    if "actuals" in histories.columns:
        vectors = {**vectors, "y": col("actuals")}
    zipped = arrays_zip(*(vector.alias(name) for name, vector in vectors.items()))
    step = col("position") + 1
    return histories.select("*", posexplode(zipped).alias("position", "values")).select(
        "unique_id",
        add_hours(col("last_ds"), step).alias("ds"),
        step.alias("step"),
        *keep,
        "values.*",
    )
