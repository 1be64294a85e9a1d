"""Zero-shot forecasts for other markets from a small network trained only on the city's zones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zip_with

from curbcast.functions.vectors import drop_last, repeat_last_season
from curbcast.models.token_network import TokenNetwork
from curbcast.models.zero_shot import ZeroShot, hourly_samples
from curbcast.operators.accuracy import compute_overall_metrics
from curbcast.operators.demand import aggregate_hourly_totals
from curbcast.operators.histories import (
    filter_by_min_length,
    build_dense_histories,
    forecast,
    split_holdout,
)
from curbcast.operators.panel import KEY, zone_panel
from curbcast.period import DAY_HOURS, WEEK_HOURS
from curbcast.plans.feed.series import load_feed_histories, load_feed_reports
from curbcast.session import materialize, create_small_dataframe
from curbcast.sources.inputs import Inputs
from curbcast.sources.warehouse import Warehouse
from curbcast.study import DEFAULT_STUDY, Study

_NETWORK = "token_network"


def cross_market_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Train a single network on all zones, freeze it, and backtest it on the feed's last week.

    ``forecast`` is the median of each hour's ``samples``. The network predicts relative to
    ``two_week_mean``, the mean of the same hour over the previous two weeks, so that column is the
    evaluation baseline. Returns an empty DataFrame if there are no trips to train on.
    """
    warehouse = Warehouse(spark, out_dir)
    model = _train_model(Inputs(spark, data_dir, study), warehouse)
    histories = build_dense_histories(
        load_feed_reports(spark, data_dir, study), study.feed_period
    )
    training = split_holdout(histories, study.horizon, 2 * WEEK_HOURS).filter(
        lit(model is not None)
    )

    history_cols = (F.col("history"), drop_last(F.col("history"), WEEK_HOURS))
    naive_forecasts = (
        repeat_last_season(col, WEEK_HOURS, study.horizon) for col in history_cols
    )
    training = training.withColumn(
        "yardstick", zip_with(*naive_forecasts, lambda a, b: (a + b) / 2)
    )
    sample_paths = (model or ZeroShot()).sample_paths(training, study.horizon)
    hourly = hourly_samples(
        sample_paths, "forecast", {"two_week_mean": F.col("yardstick")}
    )
    models = ["forecast", "two_week_mean"]
    results = warehouse.replace(
        "cross_market_results", hourly.select(*KEY, "y", "samples", *models)
    )
    warehouse.report(
        "cross_market_backtest", **compute_overall_metrics(results, models)
    )
    return results


def cross_market_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Forecast the hours after the feed period using the zone-trained network's median path.

    If ``out_dir`` contains a network from an earlier run or backtest, it is reused without
    retraining and no trips are read. Returns an empty DataFrame if there is neither a saved
    network nor trip data.
    """
    warehouse = Warehouse(spark, out_dir)
    model = _load_model(warehouse, study) or _train_model(
        Inputs(spark, data_dir, study), warehouse
    )
    histories = filter_by_min_length(
        load_feed_histories(spark, data_dir, study), DAY_HOURS
    )
    histories = histories.filter(lit(model is not None))
    forecasts = forecast(
        histories, {"forecast": (model or ZeroShot()).median}, study.horizon
    )
    return warehouse.replace("cross_market_forecast", forecasts)


def _train_model(inputs: Inputs, warehouse: Warehouse) -> ZeroShot | None:
    panel = zone_panel(aggregate_hourly_totals(inputs.trips()))
    histories = materialize(build_dense_histories(panel, inputs.study.trip_period))
    if histories.isEmpty():
        return None
    weights = TokenNetwork.pretrain(histories, inputs.study.seed).weights
    warehouse.replace(
        _NETWORK,
        create_small_dataframe(inputs.spark, [(weights,)], "weights array<double>"),
    )
    return _load_model(warehouse, inputs.study)


def _load_model(warehouse: Warehouse, study: Study) -> ZeroShot | None:
    if not warehouse.is_complete(_NETWORK):
        return None
    load_predictor = partial(
        TokenNetwork.from_weights, warehouse.read(_NETWORK).first().weights
    )
    return ZeroShot(load_predictor, study.n_samples, study.seed)
