"""Fit models to every series in the feed and evaluate them on a trailing holdout window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, raise_error, size, when, zip_with

from curbcast.functions.times import add_hours, wall_clock
from curbcast.models import arima, boosted
from curbcast.models.baselines import SEASONS, seasonal_naive
from curbcast.models.boosted import BoostedModel
from curbcast.models.recursive import LinearLagModel, recursive
from curbcast.models.regression import LinearFit, coefficient_table, least_squares
from curbcast.operators.accuracy import (
    leaderboard,
    compute_overall_metrics,
    rolling_seasonal_backtest,
)
from curbcast.operators.features import build_feature_matrix, feature_names
from curbcast.operators.histories import (
    build_dense_histories,
    forecast,
    explode_forecasts,
    split_holdout,
    keep_last_hours,
)
from curbcast.operators.panel import KEY, observed_span
from curbcast.operators.samples import BAND_TOLERANCE
from curbcast.period import DAY_HOURS, WEEK_HOURS
from curbcast.plans.feed.prepare import training_matrix
from curbcast.plans.feed.series import load_feed_histories, load_feed_reports
from curbcast.session import materialize
from curbcast.sources.results import BASELINE
from curbcast.sources.warehouse import Warehouse
from curbcast.study import DEFAULT_STUDY, Study

# Standard normal z-scores for two-sided 80% and 95% intervals.
_INTERVAL_Z_SCORES = {80: 1.281552, 95: 1.959964}


def auto_arima_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Backtest a seasonal auto-ARIMA per series and write the selected orders to ``arima_orders``.

    Series that cannot be fitted fall back to repeating their last day and are flagged ``fallback``.
    """
    warehouse = Warehouse(spark, out_dir)
    training = split_holdout(
        load_feed_histories(spark, data_dir, study), study.horizon, study.season
    )
    fits = arima.fit_and_record(training, warehouse, study)
    forecasts = explode_forecasts(
        fits, {"auto_arima": col("forecast")}, keep=["fallback"]
    )
    results = warehouse.replace(
        "arima_backtest", forecasts.select(*KEY, "y", "auto_arima", "fallback")
    )
    metrics = compute_overall_metrics(results, ["auto_arima"])
    warehouse.report("arima_backtest", **metrics, **arima.fallback_metrics(fits))
    return results


def arima_prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compute 80% and 95% prediction intervals and their coverage for each series' ARIMA backtest.

    Intervals are derived from the fitted coefficients and assume normal errors, so they are not
    clipped at zero. Each row includes its series' coverage; the report contains pooled coverage.
    """
    warehouse = Warehouse(spark, out_dir)
    training = split_holdout(
        load_feed_histories(spark, data_dir, study), study.horizon, study.season
    )
    fits = arima.fit_and_record(training, warehouse, study)

    def compute_coverage(z_score: float) -> Column:
        abs_errors = zip_with(
            "actuals", "forecast", lambda y, y_pred: F.abs(y - y_pred)
        )
        excess_errors = zip_with(
            abs_errors,
            "std_error",
            lambda error, std_error: error - z_score * std_error,
        )
        return (
            size(F.filter(excess_errors, lambda excess: excess <= BAND_TOLERANCE))
            / study.horizon
        )

    coverage_cols = {
        f"coverage_{level}": compute_coverage(z_score)
        for level, z_score in _INTERVAL_Z_SCORES.items()
    }
    array_cols = {"auto_arima": col("forecast"), "std_error": col("std_error")}
    forecasts = explode_forecasts(
        fits.withColumns(coverage_cols), array_cols, keep=["fallback", *coverage_cols]
    )
    bounds = (
        (col("auto_arima") + sign * z_score * col("std_error")).alias(f"{side}_{level}")
        for level, z_score in _INTERVAL_Z_SCORES.items()
        for side, sign in (("lo", -1), ("hi", 1))
    )
    intervals = forecasts.select(
        *KEY, "y", "auto_arima", "fallback", "std_error", *bounds, *coverage_cols
    )
    results = warehouse.replace("arima_intervals", intervals)
    pooled_coverage = results.agg(
        *(avg(name).alias(name) for name in coverage_cols)
    ).first()
    warehouse.report(
        "arima_intervals", **pooled_coverage.asDict(), **arima.fallback_metrics(fits)
    )
    return results


def arima_order_report(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the selected ARIMA orders, coefficients and AICc for each series' full history.

    See ``models.arima.arima_fit`` for the columns and ``status`` values.
    """
    histories = load_feed_histories(spark, data_dir, study)
    fits = histories.select("unique_id", arima.arima_fit(1, study.season).alias("fit"))
    return fits.select("unique_id", "fit.*").drop("forecast", "std_error")


def boosted_all_series_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Backtest a global boosted-tree model on all series, forecasting the holdout recursively."""
    warehouse = Warehouse(spark, out_dir)
    histories = load_feed_histories(spark, data_dir, study)
    training = materialize(
        split_holdout(histories, study.horizon, study.min_training_hours)
    )
    model = boosted.train_forecaster(training, warehouse, study)
    forecasts = forecast(training, {"boosted": model}, study.horizon)
    results = warehouse.replace(
        "feed_boosted_backtest", forecasts.select(*KEY, "y", "boosted")
    )
    warehouse.report(
        "feed_boosted_backtest", **compute_overall_metrics(results, ["boosted"])
    )
    return results


def boosted_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Train and save the boosted model, then predict each holdout hour from its observed lags.

    Predictions come from the reloaded model. The job fails if they differ from the original model's.
    """
    warehouse = Warehouse(spark, out_dir)
    reports = load_feed_reports(spark, data_dir, study)
    histories = materialize(build_dense_histories(reports, observed_span(reports)))
    training = split_holdout(histories, study.horizon, study.min_training_hours)
    holdout = build_feature_matrix(
        keep_last_hours(histories, max(study.lags) + study.horizon), study.lags
    )
    model = BoostedModel.fit(build_feature_matrix(training, study.lags), study)
    if model is None:
        predictions = holdout.limit(0).withColumn(
            "prediction", lit(None).cast("double")
        )
    else:
        with warehouse.replacing(boosted.MODEL_FOLDER) as staging_path:
            model.save(spark, staging_path)
        model_path = warehouse.path(boosted.MODEL_FOLDER)
        expected = model.predict(holdout, "expected")
        validated_prediction = when(
            col("prediction") == col("expected"), col("prediction")
        ).otherwise(
            raise_error(f"the model reloaded from {model_path} predicts differently")
        )
        predictions = (
            BoostedModel.load(spark, model_path)
            .predict(expected)
            .withColumn("prediction", validated_prediction)
        )
    return warehouse.replace(
        "one_step_predictions", predictions.select(*KEY, "y", "prediction")
    )


def linear_lag_model_fit(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Fit a linear regression on the boosted model's features as an interpretable benchmark."""
    fit = _fit_linear(training_matrix(spark, data_dir, study), study)
    return coefficient_table(spark, fit).select(
        "term", "estimate", "std_error", "n_obs"
    )


def linear_lag_backtest(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank the linear lag model's recursive holdout forecast against both seasonal baselines.

    The model trains in one pass, making it a cheap benchmark for boosted trees, which need hundreds.
    """
    histories = load_feed_histories(spark, data_dir, study)
    training = materialize(
        split_holdout(histories, study.horizon, study.min_training_hours)
    )
    models = {
        BASELINE: seasonal_naive(DAY_HOURS),
        "weekly_naive": seasonal_naive(WEEK_HOURS),
    }
    if fit := _fit_linear(build_feature_matrix(training, study.lags), study):
        models["linear_lags"] = recursive(LinearLagModel(fit.estimates, study.lags))
    metrics = leaderboard(
        forecast(training, models, study.horizon), list(models), BASELINE
    )
    return metrics.select(
        "model", "n_scored", "sum_actual", "wape", "change_pct", "ranking"
    )


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Backtest both seasonal baselines at each daily origin with enough history and a full horizon.

    The variation across origins shows whether a single holdout score is representative.
    """
    period = study.feed_period
    histories = build_dense_histories(load_feed_reports(spark, data_dir, study), period)
    origins = range(max(SEASONS), period.hours - study.horizon + 1, DAY_HOURS)
    return rolling_seasonal_backtest(histories, origins, SEASONS, study.horizon).select(
        add_hours(wall_clock(period.start), col("origin")).alias("origin"),
        "season_length",
        "n_scored",
        "sum_actual",
        "abs_error",
        "wape",
    )


def _fit_linear(feature_matrix: DataFrame, study: Study) -> LinearFit | None:
    terms = {name: col(name) for name in feature_names(study.lags)}
    return least_squares(feature_matrix, col("y"), terms)
