"""Streaming updates of the demand tables and the causal estimate from incoming trip files.

Spark's state store holds each group's running totals. Micro-batches emit those totals rather than
increments, so writes are idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators import demand, did
from curbcast.operators.changes import upsert
from curbcast.operators.demand import DAILY_KEY, HOURLY_KEY
from curbcast.sources.inputs import Inputs
from curbcast.sources.schemas import PICKUP_ZONE
from curbcast.sources.versioned import (
    VersionedTable,
    partition_by_day,
    partition_by_month,
)
from curbcast.sources.warehouse import Warehouse
from curbcast.streaming.runtime import (
    AVAILABLE_NOW,
    StreamSettings,
    read_trip_stream,
    run_stream,
)
from curbcast.study import DEFAULT_STUDY, Study


def stream_hourly_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    study: Study = DEFAULT_STUDY,
    settings: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert hourly demand per zone, rewriting only the daily partitions that a batch affects."""
    trips = read_trip_stream(spark, Inputs(spark, data_dir, study).trip_files, settings)
    hourly = demand.with_means(demand.aggregate_hourly_totals(trips))
    path = Warehouse(spark, out_dir).path("live_hourly_demand")
    table = VersionedTable(spark, path, partition_by_day("pickup_hour"))
    return _upsert_batches(hourly, HOURLY_KEY, table, settings)


def stream_daily_borough_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    study: Study = DEFAULT_STUDY,
    settings: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the daily demand panel for the treated and control boroughs."""
    daily = demand.with_means(_borough_totals(Inputs(spark, data_dir, study), settings))
    path = Warehouse(spark, out_dir).path("live_daily_demand")
    table = VersionedTable(spark, path, partition_by_month("ride_date"))
    return _upsert_batches(daily, DAILY_KEY, table, settings)


def stream_did_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    study: Study = DEFAULT_STUDY,
    settings: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the difference-in-differences estimate as of each day after the price change.

    A late-arriving trip revises every estimate from its date onward. The state is only two rows
    per day, so each batch simply recomputes all estimates from it.
    """
    daily = _borough_totals(Inputs(spark, data_dir, study), settings)
    design = did.build_design_matrix(daily, study.intervention)
    table = VersionedTable(spark, Warehouse(spark, out_dir).path("live_effect"))
    table.create_if_missing(did.estimate_running_effect(design).schema)

    def write_batch(batch_df: DataFrame) -> None:
        table.put(did.estimate_running_effect(batch_df))

    run_stream(design, "complete", write_batch, table.path, settings)
    return table.read()


def _borough_totals(inputs: Inputs, settings: StreamSettings) -> DataFrame:
    """Aggregate the trip stream into daily totals for the treated and control boroughs.

    Only one streaming aggregation is allowed here, so trips are joined to the zone lookup first.
    """
    trips = read_trip_stream(inputs.spark, inputs.trip_files, settings)
    boroughs = inputs.study.intervention.boroughs
    borough_trips = demand.filter_by_boroughs(
        trips, inputs.zones(), PICKUP_ZONE, boroughs
    )
    return demand.aggregate_daily_totals(borough_trips, "borough")


def _upsert_batches(
    rows: DataFrame, key: list[str], table: VersionedTable, settings: StreamSettings
) -> DataFrame:
    table.create_if_missing(rows.schema)
    write_batch = partial(table.merge, combine=partial(upsert, key=key))
    run_stream(rows, "update", write_batch, table.path, settings)
    return table.read()
