"""Hierarchical forecasting and reconciliation at the zone, borough and city levels."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    hour,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from curbcast.functions.times import add_hours, wall_clock
from curbcast.functions.vectors import evaluate_once, collect_dense, sorted_quantile
from curbcast.period import DAY_HOURS, WEEK_HOURS, Period

NODE_KEY = ["level", "borough", "zone_id"]


def hour_of_week(timestamp: Column | str) -> Column:
    return F.weekday(timestamp) * DAY_HOURS + hour(timestamp)


def count_hour_of_week_occurrences(week_hour: Column, days: Sequence[date]) -> Column:
    """Count the occurrences of an :func:`hour_of_week` value in ``days``."""
    counts = [sum(day.weekday() == weekday for day in days) for weekday in range(7)]
    return get(lit(counts), floor(week_hour / DAY_HOURS).cast("int"))


def weekly_median_forecast(
    nodes: DataFrame, days: Sequence[date], forecast_period: Period
) -> DataFrame:
    """Forecast each hour ``ds`` in ``forecast_period`` as the node's hour-of-week median count.

    ``nodes`` holds hourly ``total_trips`` for ``days``; missing hours count as 0. Each output row
    contains the ``base_forecast`` and the node's total ``volume``.
    """
    week_hour = col("slot")
    zeros = array_repeat(
        lit(0.0), count_hour_of_week_occurrences(week_hour, days) - size("counts")
    )
    median = evaluate_once(
        concat(zeros, "counts"),
        lambda sorted_counts: sorted_quantile(sorted_counts, 0.5),
    )
    weekly_profiles = (
        nodes.groupBy(*NODE_KEY, hour_of_week("pickup_hour").alias("slot"))
        .agg(
            sort_array(collect_list(col("total_trips").cast("double"))).alias("counts"),
            F.sum("total_trips").alias("trips"),
        )
        .groupBy(*NODE_KEY)
        .agg(
            collect_dense(week_hour, median, WEEK_HOURS).alias("week"),
            F.sum("trips").alias("volume"),
        )
    )
    ds = add_hours(wall_clock(forecast_period.start), col("ahead"))
    hourly_df = weekly_profiles.withColumn(
        "ahead", explode(sequence(lit(0), lit(forecast_period.hours - 1)))
    )
    base_forecast = get("week", hour_of_week(ds)).alias("base_forecast")
    return hourly_df.select(*NODE_KEY, ds.alias("ds"), base_forecast, "volume")


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Add ``reconciled``, the coherent forecasts closest to ``base_forecast`` by weighted least squares.

    Weights are 1 / ``volume``, which assumes that a count's variance grows with its size. On a
    tree this has a closed form. The bottom-up pass takes the precision-weighted mean of a node's
    forecast and the sum of its children's. The top-down pass allocates each parent's adjustment
    by volume. Each window partition has one row per borough; zones are only summed and joined.
    """
    level = col("level")
    base_forecast = col("base_forecast")
    volume = col("volume")
    # Wrap the borough in a struct to make the join key null-safe.
    forecasts = forecasts.withColumn("parent", struct("borough"))
    boroughs = forecasts.groupBy("ds", "parent").agg(
        F.sum(when(level == "zone", base_forecast)).alias("zone_sum"),
        F.sum(when(level == "borough", base_forecast)).alias("borough_base"),
        F.sum(when(level == "borough", volume)).alias("borough_volume"),
        F.sum(when(level == "city", base_forecast)).alias("city_base"),
    )

    def sum_citywide(column: Column | str) -> Column:
        return F.sum(column).over(Window.partitionBy("ds"))

    # A borough and the sum of its zones have equal variance, so their mean has twice the precision.
    blended = (col("zone_sum") + col("borough_base")) / 2
    city = (2 * sum_citywide(blended) + sum_citywide("city_base")) / 3
    borough = blended + (city - sum_citywide(blended)) * col(
        "borough_volume"
    ) / sum_citywide("borough_volume")
    boroughs = boroughs.withColumns({"of_city": city, "of_borough": borough})

    adjustment = col("of_borough") - col("zone_sum")
    value = (
        when(level == "city", col("of_city"))
        .when(level == "borough", col("of_borough"))
        .otherwise(base_forecast + adjustment * volume / col("borough_volume"))
    )
    reconciled = when(F.abs(value) > 1e-9, value).otherwise(0.0).alias("reconciled")
    return forecasts.join(boroughs, ["ds", "parent"]).select(
        *NODE_KEY, "ds", base_forecast, reconciled
    )
