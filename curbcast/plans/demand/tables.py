"""Full-refresh builds of the demand tables used for forecasting and causal analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, posexplode, try_divide

from curbcast.functions.times import day_start
from curbcast.functions.vectors import collect_dense
from curbcast.operators import demand
from curbcast.operators.demand import DAILY_KEY, HOURLY_KEY
from curbcast.operators.hierarchy import hour_of_week, count_hour_of_week_occurrences
from curbcast.period import DAY_HOURS, WEEK_HOURS
from curbcast.sources.inputs import Inputs
from curbcast.sources.warehouse import Warehouse
from curbcast.study import DEFAULT_STUDY, Study

HOURLY_TABLE = "hourly_zone_demand"
DAILY_TABLE = "daily_borough_demand"


def store_hourly_demand(
    trips: DataFrame, warehouse: Warehouse, table: str = HOURLY_TABLE
) -> DataFrame:
    hourly = demand.with_means(demand.aggregate_hourly_totals(trips))
    return warehouse.replace(table, hourly.orderBy(*HOURLY_KEY))


def report_hourly_demand(
    hourly: DataFrame, warehouse: Warehouse, table: str = HOURLY_TABLE
) -> None:
    first_rows = [row.asDict() for row in hourly.orderBy(*HOURLY_KEY).take(5)]
    warehouse.report(table, rows=hourly.count(), first_rows=first_rows)


def store_daily_demand(
    inputs: Inputs, warehouse: Warehouse, table: str = DAILY_TABLE
) -> DataFrame:
    boroughs = inputs.study.intervention.boroughs
    totals = demand.aggregate_daily_borough_totals(
        inputs.trips(), inputs.zones(), boroughs
    )
    return warehouse.replace(table, demand.with_means(totals).orderBy(*DAILY_KEY))


def build_hourly_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    table: str = HOURLY_TABLE,
) -> DataFrame:
    """Write trip count, mean fare and mean distance per hour and zone for the first trip file.

    This table is the input to all zone forecasts. Hours without trips have no row, and trips
    with a null zone are grouped separately.
    """
    warehouse = Warehouse(spark, out_dir)
    trips = Inputs(spark, data_dir, study).first_month_trips()
    hourly = store_hourly_demand(trips, warehouse, table)
    report_hourly_demand(hourly, warehouse, table)
    return hourly


def build_daily_borough_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    table: str = DAILY_TABLE,
) -> DataFrame:
    """Write daily trip count and mean fare for the treated and control boroughs.

    This panel is the input to the causal estimate. Trips with null or unknown zones are dropped;
    ``zone_join_audit`` reports how many.
    """
    return store_daily_demand(
        Inputs(spark, data_dir, study), Warehouse(spark, out_dir), table
    )


def demand_hierarchy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write a rollup of hourly demand at the zone, borough and city levels.

    Trips with null or unknown zones are grouped under a null borough, so totals match across levels.
    """
    inputs = Inputs(spark, data_dir, study)
    hourly = demand.aggregate_hourly_totals(inputs.trips()).withColumnRenamed(
        "pickup_zone_id", "zone_id"
    )
    hourly_with_borough = demand.with_borough(hourly, inputs.zones(), "zone_id", "left")
    rollup = demand.roll_up(
        hourly_with_borough, "pickup_hour", *demand.sum_aggregates(hourly)
    )
    hierarchy = demand.with_means(rollup).drop("avg_distance")
    return Warehouse(spark, out_dir).replace("demand_hierarchy", hierarchy)


def demand_layers_reconcile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the daily and hourly tables and reconcile their trip counts by day and borough.

    ``difference`` counts paid trips without a positive distance, which only the daily table includes.
    """
    inputs = Inputs(spark, data_dir, study)
    warehouse = Warehouse(spark, out_dir)
    daily = store_daily_demand(inputs, warehouse)
    hourly = store_hourly_demand(inputs.trips(), warehouse)
    daily_from_hourly = (
        demand.filter_by_boroughs(
            hourly, inputs.zones(), "pickup_zone_id", study.intervention.boroughs
        )
        .groupBy(day_start(col("pickup_hour")).alias("ride_date"), "borough")
        .agg(
            F.sum("total_trips").alias("hourly_trips"), count("*").alias("hourly_rows")
        )
    )
    return (
        daily.select(*DAILY_KEY, col("total_trips").alias("daily_trips"))
        .join(daily_from_hourly, DAILY_KEY, "left")
        .fillna(0)
        .withColumn("difference", col("daily_trips") - col("hourly_trips"))
    )


def zone_weekly_profile(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return total and mean trip counts for each zone and hour of the week."""
    hourly = demand.aggregate_hourly_totals(Inputs(spark, data_dir, study).trips())
    week_hour = hour_of_week("pickup_hour").alias("slot")
    profiles = (
        hourly.filter(col("pickup_zone_id").isNotNull())
        .groupBy(col("pickup_zone_id").alias("zone_id"), week_hour)
        .agg(F.sum("total_trips").alias("trips"))
        .groupBy("zone_id")
        .agg(collect_dense(col("slot"), col("trips"), WEEK_HOURS).alias("week"))
    )
    return profiles.select("zone_id", posexplode("week").alias("slot", "trips")).select(
        "zone_id",
        floor(col("slot") / DAY_HOURS).cast("int").alias("day_of_week"),
        (col("slot") % DAY_HOURS).alias("hour_of_day"),
        "trips",
        try_divide(
            "trips", count_hour_of_week_occurrences(col("slot"), study.trip_days)
        ).alias("mean_trips"),
    )
