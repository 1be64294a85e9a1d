"""Forecast every series beyond the end of the feed."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from curbcast.models import baselines
from curbcast.models.recursive import LagModel, LinearLagModel, recursive
from curbcast.models.zero_shot import (
    PredictorLoader,
    ZeroShot,
    hourly_samples,
    load_seasonal_draws,
)
from curbcast.operators.histories import (
    Forecaster,
    filter_by_min_length,
    forecast,
    explode_forecasts,
)
from curbcast.period import DAY_HOURS, WEEK_HOURS
from curbcast.plans.feed.series import load_feed_histories
from curbcast.session import materialize
from curbcast.sources.schemas import InputError
from curbcast.sources.warehouse import Warehouse
from curbcast.study import DEFAULT_STUDY, Study

SIMPLE_MODELS: Mapping[str, Forecaster] = MappingProxyType(
    {
        "seasonal_naive": baselines.seasonal_naive(DAY_HOURS),
        "weekly_naive": baselines.seasonal_naive(WEEK_HOURS),
        "hour_median": baselines.from_function(baselines.hour_median),
    }
)
# The weights sum to 1 to preserve the level of each series.
LAG_BLEND = LinearLagModel({"lag_1": 0.2, "lag_24": 0.3, "lag_168": 0.5})


def seasonal_naive_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Forecast by repeating the feed's last season; series that ended earlier are forecast as 0."""
    last_season = filter_by_min_length(
        load_feed_histories(spark, data_dir, study, study.season), study.season
    )
    model = baselines.seasonal_naive(study.season)
    forecasts = forecast(last_season, {"seasonal_naive": model}, study.horizon)
    return Warehouse(spark, out_dir).replace("seasonal_naive_forecast", forecasts)


def multi_model_forecast(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    models: Mapping[str, Forecaster] = SIMPLE_MODELS,
) -> DataFrame:
    """Run several per-series models in a single pass, returning one column per model.

    Requires at least a week of history. Use ``baselines.from_function`` to wrap any
    ``(history, horizon)`` function as a model.
    """
    histories = filter_by_min_length(
        load_feed_histories(spark, data_dir, study), WEEK_HOURS
    )
    return forecast(histories, models, study.horizon).drop("step")


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    model: LagModel = LAG_BLEND,
) -> DataFrame:
    """Forecast recursively with a one-step lag model, feeding its predictions back as lags.

    Returns an empty DataFrame if the feed spans fewer hours than the model's maximum lag.
    """
    max_lag = max(model.lags)
    histories = filter_by_min_length(
        load_feed_histories(spark, data_dir, study, max_lag), max_lag
    )
    return forecast(histories, {"forecast": recursive(model)}, study.horizon)


def best_model_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Forecast each series with the daily or weekly seasonal naive model, selected by backtest error.

    Both candidates' errors on the series' last ``horizon`` hours are written to ``model_choice``.
    """
    warehouse = Warehouse(spark, out_dir)
    histories = filter_by_min_length(
        load_feed_histories(spark, data_dir, study), study.horizon + WEEK_HOURS
    )
    best_models = materialize(baselines.choose_season(histories, study.horizon))
    warehouse.replace("model_choice", best_models.drop("last_ds", "forecast"))
    forecasts = explode_forecasts(
        best_models,
        {"forecast": col("forecast")},
        keep=["season_length", "holdout_error"],
    )
    return warehouse.replace("best_model_forecast", forecasts.drop("step"))


def sample_path_inference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    load_predictor: PredictorLoader = load_seasonal_draws,
) -> DataFrame:
    """Write a predictor's sample paths for every series, one row per path.

    Element ``k`` (1-based) of a path corresponds to ``context_end`` plus ``k`` hours. The table
    can be used directly as input to ``sample_quantile_forecast``.
    """
    sample_paths = _generate_sample_paths(spark, data_dir, study, load_predictor)
    exploded_paths = sample_paths.select(
        "*", posexplode("paths").alias("sample_id", "sample_path")
    ).select(
        "unique_id", "sample_id", col("last_ds").alias("context_end"), "sample_path"
    )
    return Warehouse(spark, out_dir).replace("sample_paths", exploded_paths)


def zero_shot_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    load_predictor: PredictorLoader = load_seasonal_draws,
) -> DataFrame:
    """Write a predictor's ``samples`` per future hour, with their median as the point forecast."""
    sample_paths = _generate_sample_paths(spark, data_dir, study, load_predictor)
    forecasts = hourly_samples(sample_paths, "zero_shot")
    return Warehouse(spark, out_dir).replace("zero_shot_forecast", forecasts)


def pretrained_model_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    load_predictor: PredictorLoader | None = None,
) -> DataFrame:
    """Forecast each series as the median of samples from a caller-supplied pretrained network.

    The library does not include weights. ``cross_market_forecast`` trains a small network instead.
    """
    if load_predictor is None:
        raise InputError(
            "this job needs pretrained weights: pass --network or load_predictor"
        )
    model = ZeroShot(load_predictor, study.n_samples, study.seed)
    histories = filter_by_min_length(
        load_feed_histories(spark, data_dir, study), DAY_HOURS
    )
    forecasts = forecast(histories, {"pretrained": model.median}, study.horizon)
    return Warehouse(spark, out_dir).replace("pretrained_forecast", forecasts)


def _generate_sample_paths(
    spark: SparkSession, data_dir: str, study: Study, load_predictor: PredictorLoader
) -> DataFrame:
    histories = filter_by_min_length(
        load_feed_histories(spark, data_dir, study), DAY_HOURS
    )
    model = ZeroShot(load_predictor, study.n_samples, study.seed)
    return model.sample_paths(histories, study.horizon)
