"""Backtests on the busiest zones of the study's first month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from curbcast.models import arima, boosted
from curbcast.models.baselines import seasonal_naive
from curbcast.models.zero_shot import PredictorLoader, ZeroShot, load_seasonal_draws
from curbcast.operators import accuracy, panel
from curbcast.operators.histories import forecast
from curbcast.plans.backtests import stages
from curbcast.plans.demand.tables import store_hourly_demand
from curbcast.sources.inputs import Inputs
from curbcast.sources.results import BASELINE
from curbcast.sources.warehouse import Warehouse
from curbcast.study import DEFAULT_STUDY, Study


def top_zone_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the busiest zones' gap-filled panel, with holdout hours flagged as ``is_test``.

    Zones are ranked over the whole month, and only the selected zones determine the panel's span.
    """
    zones, warehouse = _prepare_top_zones(spark, data_dir, out_dir, study)
    span = panel.observed_span(zones)
    is_test = span.last(study.horizon).contains(col("ds"))
    stored_panel = warehouse.replace(
        "top_zone_panel", panel.fill_gaps(zones, span).withColumn("is_test", is_test)
    )
    metrics = panel.summarize_split_sizes(panel.split_sizes(stored_panel), study.season)
    warehouse.report("top_zone_panel", span=span if span.hours else None, **metrics)
    return stored_panel


def baseline_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Backtest seasonal naive and auto-ARIMA without filling gaps, and publish the results.

    Each zone trains on all but its last ``horizon`` non-empty hours. Zones with less than a season
    of training data are listed in ``series_too_short`` instead. ``y`` is null for hours without trips.
    Each zone's ARIMA order and status are written to ``arima_orders``, and fallbacks are reported.
    """
    zones, warehouse = _prepare_top_zones(spark, data_dir, out_dir, study)
    return stages.run_baseline_stage(zones, warehouse, study)


def boosted_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Backtest a global boosted-tree model with lag and calendar features on the busiest zones.

    The holdout is forecast recursively, using the model's own predictions for held-out lags.
    Returns no rows unless more than a week of data precedes the holdout.
    """
    zones, warehouse = _prepare_top_zones(spark, data_dir, out_dir, study)
    return stages.run_boosted_stage(zones, warehouse, study)


def zero_shot_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    load_predictor: PredictorLoader = load_seasonal_draws,
) -> DataFrame:
    """Publish the seasonal baseline's results, then add and score a zero-shot forecast.

    The output has the same rows as the baseline. For zones with gaps, some rows fall outside the
    gap-filled holdout that the predictor forecasts, so their ``zero_shot`` is null.
    """
    zones, warehouse = _prepare_top_zones(spark, data_dir, out_dir, study)
    baseline_results = stages.run_baseline_stage(
        zones, warehouse, study, with_arima=False
    )
    return stages.zero_shot_stage(
        zones, baseline_results, warehouse, study, load_predictor
    )


def four_model_benchmark(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    load_predictor: PredictorLoader = load_seasonal_draws,
) -> DataFrame:
    """Rank seasonal naive, ARIMA, boosted trees and zero-shot on one shared holdout.

    Unlike the separate backtests, these scores are directly comparable. The hourly forecasts are
    written to ``benchmark_results``.
    """
    zones, warehouse = _prepare_top_zones(spark, data_dir, out_dir, study)
    min_training = max(study.min_training_hours, study.season)
    training = stages.build_filled_holdout(zones, study.horizon, min_training)
    training = arima.fit_and_record(training, warehouse, study)
    warehouse.report("four_model_benchmark", **arima.fallback_metrics(training))
    models = stages.statistical_models(study) | {
        "boosted": boosted.train_forecaster(training, warehouse, study),
        "zero_shot": ZeroShot(load_predictor, study.n_samples, study.seed).median,
    }
    forecasts = forecast(training, models, study.horizon).drop("step")
    results = warehouse.replace("benchmark_results", forecasts)
    scores = accuracy.leaderboard(results, list(models), BASELINE).filter(
        col("n_rows") > 0
    )
    return warehouse.replace(
        "leaderboard",
        scores.select("model", "n_scored", "sum_actual", "wape", "change_pct"),
    )


def gap_fill_sensitivity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Score the seasonal baseline with and without gap filling. The two test sets differ."""
    zones, _ = _prepare_top_zones(spark, data_dir, out_dir, study)
    models = {BASELINE: seasonal_naive(study.season)}
    horizon = study.horizon

    def summarize_errors(results: DataFrame, filled: bool) -> DataFrame:
        n_series = count_distinct("unique_id").alias("n_series")
        return results.agg(n_series, *accuracy.error_aggregates(BASELINE)).select(
            lit(filled).alias("filled"),
            "n_series",
            "n_scored",
            "sum_actual",
            "abs_error",
            accuracy.wape().alias("wape"),
        )

    split = panel.mark_holdout(zones, horizon)
    unfilled_results = stages.run_unfilled_backtest(
        split, models, horizon, study.season
    )
    filled_results = forecast(
        stages.build_filled_holdout(zones, horizon, study.season), models, horizon
    )
    return summarize_errors(unfilled_results, False).unionByName(
        summarize_errors(filled_results, True)
    )


def _prepare_top_zones(
    spark: SparkSession, data_dir: str, out_dir: str | None, study: Study
) -> tuple[DataFrame, Warehouse]:
    """Write hourly demand and build the top-zone panel from it, so trips are scanned only once."""
    warehouse = Warehouse(spark, out_dir)
    hourly = store_hourly_demand(
        Inputs(spark, data_dir, study).first_month_trips(), warehouse
    )
    return stages.build_top_zone_panel(hourly, study), warehouse
