"""Lag and calendar features for global models trained across all series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    get,
    hour,
    inline_outer,
    lit,
    pmod,
    posexplode,
    size,
    stddev_pop,
    struct,
    try_divide,
    weekday,
    when,
)

from curbcast.functions.times import add_hours
from curbcast.period import DAY_HOURS, WEEK_HOURS
from curbcast.study import LAGS


def feature_names(lags: Sequence[int] = LAGS) -> list[str]:
    return [*(f"lag_{lag}" for lag in lags), "hour_of_day", "day_of_week"]


def build_lag_features(
    dense_histories: DataFrame, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Explode dense histories into one row per series and hour, with ``y`` and its features.

    Lags that precede the start of the history are null. Monday is ``day_of_week`` 0.
    """
    position = col("position")
    ds = add_hours(col("last_ds"), position + 1 - size("history"))
    # Calendar functions are expensive, so evaluate them once per series and offset by position.
    start_offset = (
        DAY_HOURS * weekday("last_ds") + hour("last_ds") + 1 - size("history")
    )
    offset_df = dense_histories.withColumn("start_in_week", start_offset)
    hour_of_week = pmod(col("start_in_week") + position, WEEK_HOURS)
    return offset_df.select("*", posexplode("history").alias("position", "y")).select(
        "unique_id",
        ds.alias("ds"),
        "y",
        *(get("history", position - lag).alias(f"lag_{lag}") for lag in lags),
        (hour_of_week % DAY_HOURS).alias("hour_of_day"),
        (hour_of_week / DAY_HOURS).cast("int").alias("day_of_week"),
    )


def build_feature_matrix(
    dense_histories: DataFrame, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Return the rows of :func:`build_lag_features` for which all lags are available."""
    return build_lag_features(dense_histories, lags).filter(
        col(f"lag_{max(lags)}").isNotNull()
    )


def autocorrelations(
    dense_histories: DataFrame, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Compute the Pearson autocorrelation per series and lag; null if either input is constant."""

    def compute_lag_stats(lag: int):
        lagged = col(f"lag_{lag}")
        current = when(lagged.isNotNull(), col("y"))
        both_vary = (F.min(lagged) < F.max(lagged)) & (F.min(current) < F.max(current))
        # Computed manually because ``corr`` raises on a constant series in ANSI mode.
        correlation = try_divide(
            covar_pop(current, lagged), stddev_pop(current) * stddev_pop(lagged)
        )
        clamped = (
            when(correlation > 1, 1.0)
            .when(correlation < -1, -1.0)
            .otherwise(correlation)
        )
        return struct(
            lit(lag).alias("lag_hours"),
            count(lagged).alias("n_pairs"),
            when(both_vary, clamped).alias("correlation"),
        )

    return (
        build_lag_features(dense_histories, lags)
        .groupBy("unique_id")
        .agg(array(*map(compute_lag_stats, lags)).alias("lags"))
        .select("unique_id", inline_outer("lags"))
    )
