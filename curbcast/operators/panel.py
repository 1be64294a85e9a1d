"""Operators for panels: hourly series in long format, one row per ``unique_id`` and hour ``ds``.

Because hours are unique, a series' row count is bounded by the hours in its period, regardless
of the number of source trips or reports. This bound makes it safe to window or group a panel by
series. Raw input is first reduced to this grain with a map-side aggregation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    nvl2,
    row_number,
    sequence,
    when,
)

from curbcast.functions.numeric import round_float_sum, is_finite, sum_or_zero
from curbcast.functions.times import (
    add_hours,
    hour_number,
    hour_start,
    hours_between,
    wall_clock,
)
from curbcast.period import HOUR, Period
from curbcast.session import repartition_for_compute

KEY = ["unique_id", "ds"]


def to_panel(fact_df: DataFrame, key: str, time_col: str, target_col: str) -> DataFrame:
    """Convert an hourly fact table to a panel, dropping rows with a null key."""
    return fact_df.filter(col(key).isNotNull()).select(
        col(key).cast("string").alias("unique_id"),
        col(time_col).alias("ds"),
        col(target_col).cast("double").alias("y"),
    )


def zone_panel(hourly_demand: DataFrame) -> DataFrame:
    return to_panel(hourly_demand, "pickup_zone_id", "pickup_hour", "total_trips")


def filter_valid_reports(feed: DataFrame, period: Period) -> DataFrame:
    return feed.filter(period.contains(col("ds")) & is_finite(col("y")))


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep the maximum ``y`` per series and hour, since corrections only ever increase a count."""
    return (
        reports.groupBy("unique_id", hour_number(col("ds")).alias("ds"))
        .agg(F.max("y").alias("y"))
        .withColumn("ds", hour_start(col("ds")))
    )


def observed_span(df: DataFrame) -> Period:
    """Return the hour-aligned period covering the earliest through the latest ``ds`` in ``df``."""
    first_hour, last_hour = df.agg(
        hour_start(hour_number(F.min("ds"))), hour_start(hour_number(F.max("ds")))
    ).first()
    return (
        Period.empty() if first_hour is None else Period(first_hour, last_hour + HOUR)
    )


def hour_index(span: Period) -> Column:
    """Return the zero-based hour offset of ``ds`` within ``span``."""
    return hours_between(wall_clock(span.start), col("ds"))


def series_totals(fact_df: DataFrame, key: str, target_col: str) -> DataFrame:
    return (
        fact_df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            sum_or_zero(col(target_col)).alias("total"),
            count(target_col).alias("n_hours"),
        )
    )


def rank_top_series(totals: DataFrame, key: str, k: int) -> DataFrame:
    """Rank the top ``k`` series from :func:`series_totals`, breaking ties by ascending key.

    Each task keeps only its local top ``k``, and the global window processes at most ``k`` rows.
    """
    sort_cols = [desc("comparable"), key]
    top_series = (
        totals.withColumn("comparable", round_float_sum(col("total")))
        .orderBy(*sort_cols)
        .limit(k)
    )
    return top_series.withColumn(
        "ranking", row_number().over(Window.orderBy(*sort_cols))
    ).drop("comparable")


def keep_top_series(fact_df: DataFrame, key: str, target_col: str, k: int) -> DataFrame:
    top_series = rank_top_series(series_totals(fact_df, key, target_col), key, k)
    return fact_df.join(top_series, key, "left_semi")


def fill_gaps(panel: DataFrame, span: Period) -> DataFrame:
    """Fill each series' missing hours over ``span``, which must cover the panel.

    Added rows have ``y`` 0 and ``is_filled`` true; existing nulls are preserved. Each row generates
    its preceding gap, and the last row the trailing hours, so no grid is built, shuffled or joined.
    """
    series_window = Window.partitionBy("unique_id").orderBy("slot")
    slot = col("slot")
    first_slot = coalesce(lag(slot).over(series_window) + 1, lit(0))
    last_slot = when(lead(slot).over(series_window).isNull(), span.hours - 1).otherwise(
        slot
    )
    is_filled = col("grid_slot") != slot
    return (
        panel.withColumn("slot", hour_index(span))
        .withColumns({"first": first_slot, "last": last_slot})
        .withColumn("grid_slot", explode(sequence("first", "last")))
        .select(
            "unique_id",
            add_hours(wall_clock(span.start), col("grid_slot")).alias("ds"),
            when(is_filled, 0.0).otherwise(col("y")).alias("y"),
            is_filled.alias("is_filled"),
        )
    )


def mark_holdout(panel: DataFrame, test_size: int) -> DataFrame:
    """Add a 1-based chronological ``row_index`` and ``is_test`` for each series' last ``test_size`` rows."""
    series_window = Window.partitionBy("unique_id").orderBy("ds")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_index = row_number().over(series_window)
    return repartition_for_compute(panel, "unique_id").withColumns(
        {
            "row_index": row_index,
            "is_test": row_index > count("*").over(unbounded_window) - test_size,
        }
    )


def split_sizes(split_df: DataFrame) -> DataFrame:
    """Count ``train_rows`` and ``test_rows`` per series in a panel with an ``is_test`` column."""
    return split_df.groupBy("unique_id").agg(
        count_if(~col("is_test")).alias("train_rows"),
        count_if("is_test").alias("test_rows"),
    )


def summarize_split_sizes(sizes: DataFrame, min_training: int) -> dict[str, int]:
    """Aggregate :func:`split_sizes` into summary counts for a job report."""
    summary_df = sizes.agg(
        count("*").alias("n_series"),
        sum_or_zero(col("train_rows")).alias("train_rows"),
        sum_or_zero(col("test_rows")).alias("test_rows"),
        count_if(col("train_rows") < min_training).alias("series_too_short"),
    )
    return summary_df.first().asDict()


def validate_series(feed: DataFrame, period: Period, min_hours: int) -> DataFrame:
    """Compute data quality metrics per series: row counts by status and gaps between valid hours."""
    in_period = period.contains(col("ds")).eqNullSafe(True)
    valid_hour = when(in_period & is_finite(col("y")), hour_number(col("ds")))
    # Each series' invalid rows are grouped under a null hour.
    hourly_counts = feed.groupBy("unique_id", valid_hour.alias("hour")).agg(
        count("*").alias("rows"), count_if(~in_period).alias("strays")
    )
    hour = col("hour")
    row_count = col("rows")
    zero = lit(0)
    gap = hour - lag(hour).over(Window.partitionBy("unique_id").orderBy(hour)) - 1
    return (
        hourly_counts.withColumn("gap", coalesce(gap, zero))
        .groupBy("unique_id")
        .agg(
            F.sum(row_count).alias("raw_rows"),
            F.sum("strays").alias("stray_rows"),
            F.sum(nvl2(hour, zero, row_count - col("strays"))).alias("missing_rows"),
            count(hour).alias("n_hours"),
            F.sum(nvl2(hour, row_count - 1, zero)).alias("surplus_rows"),
            hour_start(F.min(hour)).alias("first_ds"),
            hour_start(F.max(hour)).alias("last_ds"),
            F.sum("gap").alias("gap_hours"),
            F.max("gap").alias("longest_gap"),
            (count(hour) >= min_hours).alias("can_backtest"),
        )
    )
