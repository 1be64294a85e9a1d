"""Streaming jobs that refresh forecasts as counts arrive and score forecasts as trips arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, struct

from curbcast.functions.times import day_start, hours_between
from curbcast.functions.vectors import collect_dense
from curbcast.models.baselines import seasonal_naive
from curbcast.operators import accuracy, demand, histories, panel
from curbcast.period import DAY_HOURS
from curbcast.session import create_small_dataframe
from curbcast.sources.inputs import Inputs
from curbcast.sources.latest import MergeOnReadTable
from curbcast.sources.results import BASELINE
from curbcast.sources.schemas import FEED_COLUMNS, PICKUP_TIME, InputError, to_ddl
from curbcast.sources.versioned import VersionedTable
from curbcast.sources.warehouse import Warehouse
from curbcast.streaming.runtime import (
    AVAILABLE_NOW,
    StreamSettings,
    read_parquet_stream,
    read_trip_stream,
    run_stream,
)
from curbcast.study import DEFAULT_STUDY, Study


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    study: Study = DEFAULT_STUDY,
    settings: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Refresh a series' seasonal forecast whenever new or corrected counts arrive for it.

    The table acts as the state store: one row per series holds its last day of counts and the
    resulting forecast, so both are updated in one commit. Unlike a per-series stateful function,
    this allows partial aggregation before any shuffle, however skewed a batch is toward one
    series. Each batch writes only the rows of the series that it changes.
    """
    feed_dir = Inputs(spark, data_dir, study).locate(study.feed_file)
    feed = read_parquet_stream(spark, feed_dir, FEED_COLUMNS, settings)
    path = Warehouse(spark, out_dir).path("live_forecasts")
    table = MergeOnReadTable(
        spark, path, "unique_id", _forecast_from_last_day(feed, study.horizon).schema
    )

    def write_batch(reports: DataFrame) -> None:
        changed_ids = reports.select("unique_id").distinct()
        existing_counts = table.read(changed_ids, ["recent"]).select(
            "unique_id", inline("recent")
        )
        hourly_counts = panel.deduplicate_reports(existing_counts.unionByName(reports))
        table.update(_forecast_from_last_day(hourly_counts, study.horizon))

    run_stream(
        panel.filter_valid_reports(feed, study.feed_period),
        "append",
        write_batch,
        path,
        settings,
    )
    forecasts = histories.explode_forecasts(
        table.read(), {BASELINE: col("forecast")}, keep=["last_ds"]
    )
    return forecasts.drop("step")


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    study: Study = DEFAULT_STUDY,
    settings: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Forecast from the complete first month and update daily scores as later trips arrive.

    Hours with no trips yet are filled with 0, so scores are available from the start.
    """
    inputs = Inputs(spark, data_dir, study)
    warehouse = Warehouse(spark, out_dir)
    first_file, *later_files = inputs.trip_files
    if not later_files:
        raise InputError(
            "tracking a forecast needs a folder for the next month's trips"
        )
    forecasts = _get_or_create_forecast(inputs, warehouse)
    table = VersionedTable(spark, warehouse.path("live_accuracy"))

    def write_batch(actuals: DataFrame) -> None:
        # Force a sort-merge join to prevent a broadcast: Spark estimates a batch's size from its
        # new input files, but this batch contains the entire state.
        results = accuracy.attach_actuals(forecasts, actuals.hint("merge")).fillna(
            {"y": 0.0}
        )
        results_with_date = results.withColumn("ride_date", day_start(col("ds")))
        scores = accuracy.score(results_with_date, [BASELINE], by=["ride_date"])
        table.put(
            scores.select("ride_date", "n_scored", "sum_actual", "abs_error", "wape")
        )

    if not table.exists():
        write_batch(create_small_dataframe(spark, [], to_ddl(FEED_COLUMNS)))
    in_horizon = first_file.period.following(study.horizon).contains(col(PICKUP_TIME))
    trips = read_trip_stream(spark, later_files, settings).filter(in_horizon)
    counts = panel.zone_panel(demand.aggregate_hourly_totals(trips))
    run_stream(counts, "complete", write_batch, table.path, settings)
    return table.read()


def _get_or_create_forecast(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Return the stored forecast, creating it if missing, so that restarts score the same one."""
    if warehouse.is_complete("tracked_forecast"):
        return warehouse.read("tracked_forecast")
    zone_counts = panel.zone_panel(
        demand.aggregate_hourly_totals(inputs.first_month_trips())
    )
    last_day = histories.build_dense_histories(
        zone_counts, inputs.trip_files[0].period.last(DAY_HOURS)
    )
    forecasts = histories.forecast(
        last_day, {BASELINE: seasonal_naive()}, inputs.study.horizon
    )
    return warehouse.replace("tracked_forecast", forecasts)


def _forecast_from_last_day(hours: DataFrame, horizon: int) -> DataFrame:
    """Return each series' ``last_ds``, its last 24 hours of counts (``recent``) and its forecast.

    Older counts can be dropped, because a series' latest timestamp never decreases.
    """
    age_hours = hours_between(
        col("ds"), F.max("ds").over(Window.partitionBy("unique_id"))
    )
    return (
        hours.withColumn("slot", DAY_HOURS - 1 - age_hours)
        .filter(col("slot") >= 0)
        .groupBy("unique_id")
        .agg(
            F.max("ds").alias("last_ds"),
            collect_list(struct("ds", "y")).alias("recent"),
            collect_dense(col("slot"), col("y"), DAY_HOURS).alias("history"),
        )
        .withColumn("forecast", seasonal_naive()(horizon))
        .drop("history")
    )
