"""Backtests and forecasts for all pickup zones, including sparse ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbcast.models import boosted
from curbcast.models.baselines import seasonal_naive
from curbcast.operators import accuracy, demand, hierarchy
from curbcast.operators.histories import (
    filter_by_min_length,
    build_dense_histories,
    forecast,
    split_holdout,
)
from curbcast.operators.panel import KEY, zone_panel
from curbcast.plans.backtests.stages import build_filled_holdout
from curbcast.session import materialize
from curbcast.sources.inputs import Inputs
from curbcast.sources.results import BASELINE
from curbcast.sources.schemas import PICKUP_TIME, InputError
from curbcast.sources.trips import read_trips
from curbcast.sources.warehouse import Warehouse
from curbcast.study import DEFAULT_STUDY, Study


def all_zones_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Score the seasonal naive baseline per zone on the last week of the first month."""
    warehouse = Warehouse(spark, out_dir)
    zones = materialize(
        _build_hourly_panel(Inputs(spark, data_dir, study).first_month_trips())
    )
    training = build_filled_holdout(zones, study.horizon, study.season)
    forecasts = forecast(
        training, {BASELINE: seasonal_naive(study.season)}, study.horizon
    )
    results = warehouse.replace("all_zones_forecasts", forecasts.drop("step"))
    warehouse.report(
        "all_zones_backtest", **accuracy.compute_overall_metrics(results, [BASELINE])
    )
    scores = accuracy.score(results, [BASELINE], by=["unique_id"])
    return scores.select("unique_id", "sum_actual", "abs_error", "wape")


def hierarchy_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Roll up seasonal naive zone forecasts to borough and city level, and score each level.

    Errors cancel out under aggregation, so this shows at which level a forecast is usable.
    """
    inputs = Inputs(spark, data_dir, study)
    backtest_period = study.trip_files[0].period.last(study.horizon + study.season)
    dense = build_dense_histories(
        _build_hourly_panel(inputs.first_month_trips()), backtest_period
    )
    training = split_holdout(dense, study.horizon, study.season)
    forecasts = forecast(
        training, {BASELINE: seasonal_naive(study.season)}, study.horizon
    )
    zone_forecasts = forecasts.withColumn("zone_id", col("unique_id").cast("bigint"))
    level_forecasts = demand.roll_up(
        demand.with_borough(zone_forecasts, inputs.zones(), "zone_id"),
        "ds",
        F.sum(BASELINE).alias(BASELINE),
        F.sum("y").alias("y"),
    )
    results = Warehouse(spark, out_dir).replace("hierarchy_forecasts", level_forecasts)
    n_series = (col("n_rows") / study.horizon).cast("bigint")
    return accuracy.score(results, [BASELINE], by=["level"]).select(
        "level", n_series.alias("n_series"), "sum_actual", "abs_error", "wape"
    )


def hierarchy_reconciled_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Forecast zones, boroughs and the city independently, then reconcile the forecasts.

    A node's base forecast is its hour-of-week median. Medians of sparse zones sum to less than
    their borough's, so all levels get the smallest size-weighted adjustment that makes them coherent.
    """
    inputs = Inputs(spark, data_dir, study)
    hourly = demand.aggregate_hourly_totals(inputs.trips()).withColumnRenamed(
        "pickup_zone_id", "zone_id"
    )
    hourly_with_borough = demand.with_borough(hourly, inputs.zones(), "zone_id")
    nodes = demand.roll_up(
        hourly_with_borough, "pickup_hour", F.sum("total_trips").alias("total_trips")
    )
    forecast_period = study.trip_period.following(study.horizon)
    base_forecasts = materialize(
        hierarchy.weekly_median_forecast(nodes, study.trip_days, forecast_period)
    )
    return Warehouse(spark, out_dir).replace(
        "reconciled_forecast", hierarchy.reconcile(base_forecasts)
    )


def boosted_next_month_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Train the boosted model on the whole first month and test it on the start of the next.

    Forecasts are written before any later file is read, to prevent data leakage.
    """
    inputs = Inputs(spark, data_dir, study)
    warehouse = Warehouse(spark, out_dir)
    train_file, *test_files = inputs.trip_files
    if not test_files:
        raise InputError("testing on the next month needs a second trip file")
    dense = build_dense_histories(
        _build_hourly_panel(inputs.first_month_trips()), train_file.period
    )
    training = materialize(filter_by_min_length(dense, study.min_training_hours))
    model = boosted.train_forecaster(training, warehouse, study)
    forecasts = forecast(training, {"boosted": model}, study.horizon)
    stored_forecasts = warehouse.replace("next_month_forecasts", forecasts)

    in_horizon = train_file.period.following(study.horizon).contains(col(PICKUP_TIME))
    actuals = _build_hourly_panel(read_trips(spark, test_files).filter(in_horizon))
    with_actuals = accuracy.attach_actuals(stored_forecasts, actuals).fillna({"y": 0.0})
    results = warehouse.replace(
        "next_month_results", with_actuals.select(*KEY, "y", "boosted")
    )
    warehouse.report(
        "next_month_backtest", **accuracy.compute_overall_metrics(results, ["boosted"])
    )
    return results


def _build_hourly_panel(trips: DataFrame) -> DataFrame:
    return zone_panel(demand.aggregate_hourly_totals(trips))
