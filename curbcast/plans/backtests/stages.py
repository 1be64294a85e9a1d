"""The three forecasting stages of a study. Each takes the busiest zones' hourly panel.

The baselines split the unfilled panel by row count, so their holdout may span more hours than
the horizon. The other models fill gaps first. ``gap_fill_sensitivity`` measures the impact of
this difference, and ``four_model_benchmark`` avoids it by using a shared holdout.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from curbcast.functions.numeric import sum_or_zero
from curbcast.models import arima, boosted
from curbcast.models.baselines import seasonal_naive
from curbcast.models.zero_shot import PredictorLoader, ZeroShot
from curbcast.operators import accuracy, histories, panel
from curbcast.operators.histories import Forecaster
from curbcast.operators.panel import KEY
from curbcast.period import DAY_HOURS
from curbcast.session import materialize
from curbcast.sources.results import (
    BASELINE,
    BASELINE_RESULTS,
    FINAL_RESULTS,
    model_columns,
)
from curbcast.sources.warehouse import Warehouse
from curbcast.study import Study

BOOSTED_RESULTS = "boosted_results"


def statistical_models(study: Study) -> dict[str, Forecaster]:
    """Return both baseline forecasters, for histories produced by ``arima.fit_and_record``."""
    return {
        BASELINE: seasonal_naive(study.season),
        "auto_arima": arima.recorded_forecast,
    }


def build_top_zone_panel(hourly_demand: DataFrame, study: Study) -> DataFrame:
    """Build the unfilled panel of the ``top_k`` zones, ranked by trips over the whole table."""
    top_zones = panel.keep_top_series(
        hourly_demand, "pickup_zone_id", "total_trips", study.top_k
    )
    return materialize(panel.zone_panel(top_zones))


def build_filled_holdout(
    zones: DataFrame, horizon: int, min_training: int
) -> DataFrame:
    """Build gap-filled histories over the panel's span, holding out the last ``horizon`` hours."""
    dense = histories.build_dense_histories(zones, panel.observed_span(zones))
    return histories.split_holdout(dense, horizon, min_training)


def build_unfilled_histories(split: DataFrame, min_training: int) -> DataFrame:
    """Build unfilled training histories for series with at least ``min_training`` training rows."""
    training = histories.build_observed_histories(split.filter(~col("is_test")))
    return histories.filter_by_min_length(training, min_training)


def run_unfilled_backtest(
    split: DataFrame,
    models: Mapping[str, Forecaster],
    horizon: int,
    min_training: int = DAY_HOURS,
) -> DataFrame:
    """Forecast the ``horizon`` hours after each series' last training row and join the actuals."""
    return _forecast_with_actuals(
        build_unfilled_histories(split, min_training), split, models, horizon
    )


def run_baseline_stage(
    zones: DataFrame, warehouse: Warehouse, study: Study, with_arima: bool = True
) -> DataFrame:
    """Backtest per-series models without filling gaps, and publish the baseline results."""
    split = materialize(panel.mark_holdout(zones, study.horizon))
    sizes = panel.split_sizes(split)
    warehouse.replace(
        "series_too_short", sizes.filter(col("train_rows") < study.season)
    )
    metrics = panel.summarize_split_sizes(sizes, study.season)

    training = build_unfilled_histories(split, study.season)
    models = {BASELINE: seasonal_naive(study.season)}
    if with_arima:
        training = arima.fit_and_record(training, warehouse, study)
        models = statistical_models(study)
        metrics |= arima.fallback_metrics(training)
    # Materialize first: orderBy samples its input, which would otherwise run the backtest twice.
    unsorted = materialize(
        _forecast_with_actuals(training, split, models, study.horizon)
    )
    results = warehouse.replace_results(BASELINE_RESULTS, unsorted.orderBy(*KEY))
    metrics |= accuracy.compute_overall_metrics(unsorted, list(models))
    warehouse.report("baseline_backtest", **metrics)
    return results


def run_boosted_stage(
    zones: DataFrame, warehouse: Warehouse, study: Study
) -> DataFrame:
    """Train a global boosted model on all zones' training data and forecast the holdout."""
    training = materialize(
        build_filled_holdout(zones, study.horizon, study.min_training_hours)
    )
    model = boosted.train_forecaster(training, warehouse, study)
    forecasts = histories.forecast(training, {"boosted": model}, study.horizon)
    results = warehouse.replace(BOOSTED_RESULTS, forecasts.drop("step"))
    sizes = training.agg(
        sum_or_zero(size("history")).alias("train_rows"),
        sum_or_zero(size("actuals")).alias("test_rows"),
    ).first()
    warehouse.report(
        "boosted_backtest",
        **sizes.asDict(),
        **accuracy.compute_overall_metrics(results, ["boosted"])
    )
    return results


def zero_shot_stage(
    zones: DataFrame,
    previous_results: DataFrame,
    warehouse: Warehouse,
    study: Study,
    load_predictor: PredictorLoader,
) -> DataFrame:
    """Merge the zero-shot median into ``previous_results`` and publish the final comparison."""
    model = ZeroShot(load_predictor, study.n_samples, study.seed)
    training = build_filled_holdout(zones, study.horizon, DAY_HOURS)
    forecasts = histories.forecast(training, {"zero_shot": model.median}, study.horizon)
    merged = materialize(
        accuracy.merge_forecast(previous_results, forecasts, "zero_shot")
    )
    results = warehouse.replace_results(FINAL_RESULTS, merged.orderBy(*KEY))
    warehouse.report(
        "zero_shot_backtest",
        **accuracy.compute_overall_metrics(merged, model_columns(merged))
    )
    return results


def _forecast_with_actuals(
    training: DataFrame,
    split: DataFrame,
    models: Mapping[str, Forecaster],
    horizon: int,
) -> DataFrame:
    forecasts = histories.forecast(training, models, horizon).drop("step")
    return accuracy.attach_actuals(forecasts, split.filter("is_test"))
