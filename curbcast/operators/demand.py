"""Aggregate trips into hourly or daily demand by zone or borough.

Aggregates are stored as *totals*: ``total_trips`` and exact sums of the amounts. Totals are
additive across batches, zones and days, and are converted to rounded means only when published.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, when

from curbcast.functions.amounts import exact_sums, rounded_mean, sum_column_names
from curbcast.functions.numeric import is_positive
from curbcast.functions.times import day_start, hour_number, hour_start
from curbcast.period import Period
from curbcast.sources.schemas import DISTANCE, FARE, PICKUP_TIME, PICKUP_ZONE

HOURLY_KEY = ["pickup_hour", "pickup_zone_id"]
DAILY_KEY = ["ride_date", "borough"]
VALID = "valid"

_MEASURES = ("fare", "distance")


def filter_paid_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive fare, which excludes refunds and meter errors."""
    return trips.filter(is_positive(col(FARE)))


def filter_paid_trips_with_distance(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive fare and a positive distance."""
    return filter_paid_trips(trips).filter(is_positive(col(DISTANCE)))


def trip_status(period: Period) -> Column:
    """Return the first validation rule that a raw trip fails, or ``valid``."""

    def is_invalid_amount(col_name: str) -> Column:
        return ~is_positive(col(col_name)).eqNullSafe(True)

    return (
        when(col(PICKUP_TIME).isNull(), "missing_time")
        .when(~period.contains(col(PICKUP_TIME)), "outside_month")
        .when(is_invalid_amount(FARE), "bad_fare")
        .when(is_invalid_amount(DISTANCE), "bad_distance")
        .otherwise(VALID)
    )


def with_borough(
    rows: DataFrame, zones: DataFrame, zone_col: str, how: str = "inner"
) -> DataFrame:
    """Add ``borough`` from the zone lookup. An inner join drops null and unknown zones.

    The join hint is omitted deliberately: Spark broadcasts the lookup when its measured size is
    below the broadcast threshold, and shuffles it otherwise.
    """
    return rows.join(
        zones.select(col("locationid").alias(zone_col), "borough"), zone_col, how
    )


def filter_by_boroughs(
    rows: DataFrame, zones: DataFrame, zone_col: str, boroughs: Sequence[str]
) -> DataFrame:
    """Keep rows whose zone is in one of ``boroughs`` (exact match) and add ``borough``."""
    return with_borough(rows, zones.filter(col("borough").isin(*boroughs)), zone_col)


def aggregate_hourly_totals(trips: DataFrame) -> DataFrame:
    """Aggregate paid trips with a positive distance by hour and pickup zone, keeping null zones."""
    return (
        filter_paid_trips_with_distance(trips)
        .groupBy(
            hour_number(col(PICKUP_TIME)).alias("pickup_hour"),
            col(PICKUP_ZONE).alias("pickup_zone_id"),
        )
        .agg(
            count("*").alias("total_trips"),
            *exact_sums(col(FARE), "fare"),
            *exact_sums(col(DISTANCE), "distance"),
        )
        .withColumn("pickup_hour", hour_start(col("pickup_hour")))
    )


def aggregate_daily_totals(trips: DataFrame, *key: Column | str) -> DataFrame:
    """Aggregate paid trips by day and ``key``.

    No distance filter is applied, so this is not a rollup of :func:`aggregate_hourly_totals`.
    """
    return (
        filter_paid_trips(trips)
        .groupBy(col(PICKUP_TIME).cast("date").alias("ride_date"), *key)
        .agg(count("*").alias("total_trips"), *exact_sums(col(FARE), "fare"))
        .withColumn("ride_date", day_start(col("ride_date")))
    )


def aggregate_daily_zone_totals(
    trips: DataFrame, zones: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate paid trips by day, known ``zone_id`` and the ``by`` columns, and add ``borough``.

    Trips are aggregated before the join so that high-volume zones do not skew it.
    """
    totals = aggregate_daily_totals(trips, col(PICKUP_ZONE).alias("zone_id"), *by)
    return with_borough(totals, zones, "zone_id")


def aggregate_daily_borough_totals(
    trips: DataFrame,
    zones: DataFrame,
    boroughs: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate daily totals for ``boroughs``, or for every non-null borough by default."""
    borough = col("borough")
    borough_filter = (
        borough.isNotNull() if boroughs is None else borough.isin(*boroughs)
    )
    return add_totals(
        aggregate_daily_zone_totals(trips, zones, by).filter(borough_filter),
        [*DAILY_KEY, *by],
    )


def add_totals(totals: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum finer-grained or partial totals into one row per ``key``."""
    return totals.groupBy(*key).agg(*sum_aggregates(totals))


def sum_aggregates(totals: DataFrame) -> list[Column]:
    sum_cols = [
        name
        for measure in _get_available_measures(totals)
        for name in sum_column_names(measure)
    ]
    return [F.sum(name).alias(name) for name in ["total_trips", *sum_cols]]


def with_means(totals: DataFrame) -> DataFrame:
    """Replace the exact sums with ``avg_fare`` and, if distance was summed, ``avg_distance``."""
    measures = _get_available_measures(totals)
    means = {f"avg_{name}": rounded_mean(name, col("total_trips")) for name in measures}
    return totals.withColumns(means).drop(
        *(sum_col for name in measures for sum_col in sum_column_names(name))
    )


def roll_up(zone_df: DataFrame, time_col: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``time_col`` at the zone, borough and city ``level`` in a single shuffle."""
    grouping_sets = [
        [time_col, "borough", "zone_id"],
        [time_col, "borough"],
        [time_col],
    ]
    level = (
        when(grouping("borough") == 1, "city")
        .when(grouping("zone_id") == 1, "borough")
        .otherwise("zone")
    )
    rollup_df = zone_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level.alias("level"), *aggregates
    )
    return rollup_df.select(
        "level", *(name for name in rollup_df.columns if name != "level")
    )


def _get_available_measures(totals: DataFrame) -> list[str]:
    columns = set(totals.columns)
    return [
        measure
        for measure in _MEASURES
        if columns.issuperset(sum_column_names(measure))
    ]
