"""Data quality jobs for trips: quarantine, zone join audit and distribution profiling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx, when

from curbcast.operators import demand
from curbcast.session import unsorted_writes
from curbcast.sources.inputs import Inputs
from curbcast.sources.schemas import DISTANCE, FARE, PICKUP_ZONE
from curbcast.sources.trips import read_raw_trips, union_by_name
from curbcast.sources.warehouse import Warehouse
from curbcast.study import DEFAULT_STUDY, Study

# The relative rank error of percentile_approx is at most 1 / accuracy.
_SKETCH_ACCURACY = 1000


def trip_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Split raw trips into clean and quarantined partitions, and count rows by status.

    Writes ``checked_trips/part=clean`` and ``checked_trips/part=quarantined`` in a single pass.
    Counts are computed from the written output, so they confirm that every row was persisted.
    """
    warehouse = Warehouse(spark, out_dir)
    trips = union_by_name(
        read_raw_trips(spark, file).withColumn(
            "status", demand.trip_status(file.period)
        )
        for file in Inputs(spark, data_dir, study).trip_files
    )
    partition_col = when(col("status") == demand.VALID, "clean").otherwise(
        "quarantined"
    )
    with unsorted_writes(spark, folders=2):
        checked_trips = warehouse.replace(
            "checked_trips", trips.withColumn("part", partition_col), ["part"]
        )
    source_row_count = F.sum("trips").over(Window.partitionBy("source_table"))
    return (
        checked_trips.groupBy("source_table", "status")
        .agg(count("*").alias("trips"))
        .withColumn("share", col("trips") / source_row_count)
    )


def zone_join_audit(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the paid trip count and borough join status per zone ID, including unused zones."""
    inputs = Inputs(spark, data_dir, study)
    trip_counts = demand.filter_paid_trips(inputs.trips()).groupBy(PICKUP_ZONE).count()
    zone_id = coalesce(PICKUP_ZONE, "locationid")
    status = (
        when(zone_id.isNull(), "no_id")
        .when(col("locationid").isNull(), "unmatched")
        .when(col("count").isNull(), "unused")
        .when(col("borough").isin(study.intervention.boroughs), "studied")
        .otherwise("other")
    )
    zones = inputs.zones().select("locationid", "borough")
    return trip_counts.join(
        zones, col(PICKUP_ZONE) == col("locationid"), "full"
    ).select(
        zone_id.alias("zone_id"),
        "borough",
        coalesce("count", lit(0)).alias("trips"),
        status.alias("status"),
    )


def approx_trip_quantiles(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate p50 and p95 of fare and distance per zone; both are robust to meter errors."""
    quantiles = [
        percentile_approx(column, [0.5, 0.95], _SKETCH_ACCURACY)[index].alias(
            f"{measure}_{suffix}"
        )
        for measure, column in (("fare", FARE), ("distance", DISTANCE))
        for index, suffix in enumerate(("p50", "p95"))
    ]
    return (
        demand.filter_paid_trips_with_distance(Inputs(spark, data_dir, study).trips())
        .groupBy(col(PICKUP_ZONE).alias("zone_id"))
        .agg(count("*").alias("trips"), *quantiles)
    )
