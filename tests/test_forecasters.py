"""Tests for pluggable models: custom functions, lag models, predictors and pretrained networks."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector

from curbcast import Study
from curbcast.models import baselines
from curbcast.models.onnx_network import onnx_loader
from curbcast.models.recursive import LinearLagModel, recursive
from curbcast.models.token_network import LAYERS, TokenNetwork
from curbcast.models.zero_shot import ZeroShot, seasonal_draws
from curbcast.operators.histories import forecast
from curbcast.plans.feed import evaluation, forecasts, transfer
from curbcast.plans.sql import FEED_PANEL, SEASONAL_NAIVE_BACKTEST, filled
from curbcast.session import create_small_dataframe
from curbcast.sources.schemas import InputError
from tests.awkward import write_tables
from tests.onnx_stub import build_seasonal_naive_model
from tests.support import (
    assert_same_rows,
    make_histories_df,
    hour,
    rows,
    fetch_sql_rows,
)


def test_model_mutating_history_does_not_affect_other_models(spark):
    def mutate_history(history, horizon):
        history[:] = -1
        return np.zeros(horizon)

    models = {
        "vandal": baselines.from_function(mutate_history),
        "mean": baselines.from_function(
            lambda history, horizon: [history.mean()] * horizon
        ),
    }
    forecast_df = forecast(make_histories_df(spark, {"a": [1, 2, 6]}), models, 2)
    assert rows(forecast_df) == [("a", hour(3), 1, 0, 3), ("a", hour(4), 2, 0, 3)]


@pytest.mark.parametrize(
    ("model", "complaint"),
    [
        (baselines.from_function(lambda history, horizon: history), "shape"),
        (
            ZeroShot(lambda: lambda history, h, n, seed: np.zeros((h, n))).median,
            "shape",
        ),
        (
            ZeroShot(
                lambda: lambda history, h, n, seed: np.full((n, h), np.nan)
            ).median,
            "finite",
        ),
    ],
)
def test_rejects_invalid_model_output(spark, model, complaint):
    with pytest.raises(PythonException, match=complaint):
        forecast(
            make_histories_df(spark, {"a": [1, 2, 3]}), {"model": model}, 2
        ).collect()


def test_recursive_forecast_updates_lag_and_calendar_features(spark):
    models = {
        "doubling": recursive(LinearLagModel({"lag_1": 2, "intercept": 1}, lags=(1,))),
        "clock": recursive(
            LinearLagModel({"hour_of_day": 1, "day_of_week": 100}, lags=(1,))
        ),
    }
    sunday_cutoff_df = make_histories_df(spark, {"a": [0] * 142 + [1]})
    forecast_df = forecast(sunday_cutoff_df, models, 3)
    assert rows(forecast_df, "doubling", "clock") == [(3, 623), (7, 0), (15, 1)]


def test_linear_backtest_matches_numpy_reference(spark, sample_data):
    weights = dict(
        rows(evaluation.linear_lag_model_fit(spark, sample_data), "term", "estimate")
    )
    series_sql = f"WITH {filled(FEED_PANEL)} SELECT list(y ORDER BY ds) FROM grid GROUP BY unique_id"
    actual = np.array([values for (values,) in fetch_sql_rows(sample_data, series_sql)])
    predictions = actual.copy()
    for t in range(576, 744):
        features = {f"lag_{lag}": predictions[:, t - lag] for lag in (1, 24, 168)}
        features |= {
            "intercept": 1,
            "hour_of_day": t % 24,
            "day_of_week": hour(t).weekday(),
        }
        predictions[:, t] = sum(
            weights[name] * value for name, value in features.items()
        )
    scores = dict(
        rows(evaluation.linear_lag_backtest(spark, sample_data), "model", "wape")
    )
    wape = 100 * np.abs(predictions - actual).sum() / actual[:, 576:].sum()
    assert scores["linear_lags"] == pytest.approx(wape)


def test_default_predictor_samples_by_hour_of_day_and_returns_median(
    spark, awkward_data
):
    pools_sql = f"WITH {filled(FEED_PANEL)} SELECT unique_id, hour(ds), list(y) FROM grid GROUP BY ALL"
    pools = {
        (name, h): set(values)
        for name, h, values in fetch_sql_rows(awkward_data, pools_sql)
    }
    paths = sorted(rows(forecasts.sample_path_inference(spark, awkward_data)))
    hourly_rows = sorted(rows(forecasts.zero_shot_forecast(spark, awkward_data)))
    assert len(paths) / 20 == len(hourly_rows) / 168 == len(pools) / 24
    assert {context_end for _, _, context_end, _ in paths} == {hour(520)}
    by_series = np.array([path for *_, path in paths]).reshape(-1, 20, 168)
    assert by_series.transpose(0, 2, 1).reshape(-1, 20).tolist() == [
        row[2] for row in hourly_rows
    ]
    for name, ds, samples, median in hourly_rows:
        assert set(samples) <= pools[name, ds.hour]
        assert median == np.median(samples)


def test_samples_depend_on_seed_and_series_but_not_on_partitioning(spark):
    histories_df = make_histories_df(spark, {name: range(100) for name in "abcde"})

    def sample(df, seed):
        return dict(
            rows(ZeroShot(seed=seed).sample_paths(df, 30), "unique_id", "paths")
        )

    paths = sample(histories_df.coalesce(1), 42)
    assert paths == sample(histories_df.repartition(3), 42) != sample(histories_df, 43)
    assert paths["a"] != paths["b"] and paths["a"][0] != paths["a"][1]
    assert set(np.ravel(list(paths.values()))) == set(range(100))


def test_sample_paths_are_deterministic_across_task_retries(spark):
    def load_flaky():
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return seasonal_draws

    histories_df = make_histories_df(spark, {name: range(100) for name in "abc"})
    models = (ZeroShot(), ZeroShot(load_flaky))
    expected, retried = (
        sorted(rows(model.sample_paths(histories_df, 30))) for model in models
    )
    assert expected == retried


def test_token_network_matches_mllib(spark):
    inputs = np.random.default_rng(0).normal(size=(LAYERS[-1], LAYERS[0]))
    records = list(enumerate(inputs.tolist()))
    train_df = create_small_dataframe(
        spark, records, "label int, x array<double>"
    ).withColumn("features", array_to_vector("x"))
    model = MultilayerPerceptronClassifier(layers=list(LAYERS), maxIter=2).fit(train_df)
    expected = [
        row.probability.toArray() for row in model.transform(train_df).collect()
    ]
    network = TokenNetwork.from_weights(model.weights.toArray())
    assert network.probabilities(inputs) == pytest.approx(np.array(expected))
    assert network.weights == list(model.weights)
    one_day = np.arange(24.0)
    assert network(one_day, 48, 2, seed=0) == pytest.approx(np.tile(one_day, (2, 2)))


def test_network_trained_on_trips_transfers_to_feed(
    spark, sample_data, tmp_path, warehouse
):
    result = rows(transfer.cross_market_backtest(spark, sample_data, warehouse.root))
    expected_sql = f"""
        WITH {filled(FEED_PANEL)}
        SELECT unique_id, ds, y, (lag(y, 168) OVER w + lag(y, 336) OVER w) / 2
        FROM grid WINDOW w AS (PARTITION BY unique_id ORDER BY ds) QUALIFY age < 168"""
    assert_same_rows(
        [(*row[:3], row[-1]) for row in result],
        fetch_sql_rows(sample_data, expected_sql),
    )
    assert all(len(row[3]) == 20 and row[4] == np.median(row[3]) for row in result)

    baseline = fetch_sql_rows(
        sample_data,
        f"WITH {filled(FEED_PANEL)} SELECT * FROM {SEASONAL_NAIVE_BACKTEST}",
    )
    abs_error = sum(abs(y - median) for _, _, y, _, median, _ in result)
    assert abs_error < 0.7 * sum(
        abs(y - naive_forecast) for _, _, y, naive_forecast in baseline
    )
    report = warehouse.read_report("cross_market_backtest")
    assert report["forecast_wape"] < 1.15 * report["two_week_mean_wape"]

    history_rows = fetch_sql_rows(
        sample_data, "SELECT * FROM demand_series WHERE ds < '2019-01-25'"
    )
    feed_only_dir = write_tables(tmp_path / "in", {"demand_series": history_rows})
    forecast_df = transfer.cross_market_forecast(spark, feed_only_dir, warehouse.root)
    forecast_rows = set(rows(forecast_df, "unique_id", "ds", "forecast"))
    assert forecast_rows and forecast_rows <= {(*row[:2], row[4]) for row in result}


def test_network_does_not_truncate_short_history():
    n_weights = (LAYERS[0] + 1) * LAYERS[1] + (LAYERS[1] + 1) * LAYERS[2]
    network = TokenNetwork.from_weights(np.zeros(n_weights))
    constant = np.ones(200)
    early_peak = np.append(50.0, np.ones(199))
    assert not np.allclose(
        network(constant, 24, 2, seed=0), network(early_peak, 24, 2, seed=0)
    )


def test_network_bias_toward_low_tokens_does_not_bias_forecast():
    n_inputs, n_hidden, n_tokens = LAYERS
    output_layer = np.zeros((n_hidden + 1, n_tokens))
    output_layer[-1, : n_tokens // 2] = 5
    network = TokenNetwork(np.zeros((n_inputs + 1, n_hidden)), output_layer)
    history = np.repeat([9.0**2, 11.0**2], 168)
    assert np.sqrt(network(history, 1, 1000, seed=0)).mean() == pytest.approx(
        10, abs=0.05
    )


def test_network_requires_training_trips_or_pretrained_weights(spark, tmp_path):
    tables = {"trips_jan": [], "trips_feb": [], "demand_series": [("a", hour(0), 1.0)]}
    data_dir = write_tables(tmp_path, tables)
    assert rows(transfer.cross_market_backtest(spark, data_dir)) == []
    with pytest.raises(InputError, match="pretrained weights"):
        forecasts.pretrained_model_forecast(spark, data_dir)


def test_onnx_model_overrides_default_predictor(spark, awkward_data, tmp_path):
    pytest.importorskip("onnxruntime")
    model_path = tmp_path / "repeat_day.onnx"
    model_path.write_bytes(build_seasonal_naive_model(spread=1.0))
    loader = onnx_loader(spark, str(model_path))
    forecast_df = forecasts.zero_shot_forecast(
        spark, awkward_data, study=Study(horizon=30), load_predictor=loader
    )
    periodic = sorted(
        rows(forecast_df.filter("unique_id = 'periodic'"), "ds", "samples")
    )
    abs_error = np.array(
        [np.abs(np.array(samples) - ds.hour * 7 % 11) for ds, samples in periodic]
    )
    assert abs_error.shape == (30, 20)
    assert 0.5 < abs_error[:24].max() <= 1 + 1e-6 < abs_error[24:].max() <= 2 + 1e-6
    medians_df = forecasts.pretrained_model_forecast(
        spark, awkward_data, study=Study(horizon=30), load_predictor=loader
    )
    assert_same_rows(rows(medians_df.drop("step")), rows(forecast_df.drop("samples")))
