"""Tests for auto ARIMA: the filter vs. a reference recursion, parameter recovery and Spark jobs."""

import numpy as np
import pytest

from curbcast import Study
from curbcast.models.arima import (
    arima_fit,
    auto_arima,
    fallback_metrics,
    fit_and_record,
)
from curbcast.models.arima.arma import Arma, Order, coefficients
from curbcast.models.arima.differencing import difference, integrate, stationary_lags
from curbcast.models.arima.search import search_orders_batch, search_orders
from curbcast.plans.backtests import top_zones
from curbcast.plans.feed import evaluation
from curbcast.plans.sql import FEED_PANEL, SEASONAL_NAIVE_BACKTEST, filled
from tests.awkward import write_tables
from tests.support import (
    assert_same_rows,
    make_histories_df,
    hour,
    rows,
    fetch_sql_rows,
)

HOURS = np.arange(480)
DAILY_SEASONALITY = 30 + 20 * np.sin(2 * np.pi * HOURS / 24) + 15 * (HOURS % 24 == 8)


def generate_noise(n, seed=1):
    return np.random.default_rng(seed).normal(size=n)


def apply_filter(values, numerator, denominator):
    """Filter ``values`` by a ratio of lag polynomials using direct recursion."""
    result = np.convolve(values, numerator)[: len(values)]
    for t in range(len(values)):
        result[t] -= sum(
            c * result[t - lag] for lag, c in enumerate(denominator) if 0 < lag <= t
        )
    return result


def build_lag_polynomial(nonseasonal, seasonal, period):
    seasonal_poly = np.zeros(period * len(seasonal) + 1)
    seasonal_poly[::period] = np.append(1, -np.asarray(seasonal))
    return np.convolve(np.append(1, -np.asarray(nonseasonal)), seasonal_poly)


def test_fit_recovers_simulated_seasonal_model():
    values = 5 + apply_filter(
        generate_noise(2000), build_lag_polynomial([-0.4], [0.6], 24), [1, -0.7]
    )
    model = Arma(values, 24)
    order = Order(1, 1, 0, 1, 1)
    parameters, variance = model.fit(order, model.mean_only)
    estimates = np.concatenate(coefficients(parameters, order))
    assert estimates == pytest.approx([0.7, -0.4, 0.6], abs=0.06)
    assert (parameters[-1], variance) == pytest.approx((5, 1), abs=0.1)


def test_residuals_and_forecast_match_reference_recursion():
    values = 3 + apply_filter(
        generate_noise(300), build_lag_polynomial([0.5], [0.98], 6), [1, -0.9, 0.2]
    )
    model = Arma(values, 6, horizon=50)
    order = Order(2, 2, 1, 1, 1)
    parameters, variance = model.fit(order, model.mean_only)
    ar, ma, seasonal_ar, seasonal_ma = coefficients(parameters, order)
    full_ar = build_lag_polynomial(ar, seasonal_ar, 6)
    full_ma = build_lag_polynomial(ma, seasonal_ma, 6)
    residuals = apply_filter(values - parameters[-1], full_ar, full_ma)
    extended = parameters[-1] + apply_filter(
        np.pad(residuals, (0, 50)), full_ma, full_ar
    )
    assert variance == pytest.approx(np.mean(residuals**2))
    assert model.forecast(parameters) == pytest.approx(extended[-50:], abs=1e-6)


def test_search_fft_cost_per_candidate_is_bounded(monkeypatch):
    fft_sizes, irfft = [], np.fft.irfft

    def irfft_spy(*args):
        series = irfft(*args)
        fft_sizes.append(series.size)
        return series

    monkeypatch.setattr(np.fft, "irfft", irfft_spy)
    values = 5 + apply_filter(
        generate_noise(744), build_lag_polynomial([-0.4], [0.6], 24), [1, -0.7]
    )
    candidates = search_orders(values, 24, allow_mean=True)
    assert sum(fft_sizes) / (len(candidates) * len(values)) < 45


def test_batch_search_matches_individual_searches_with_fewer_fft_calls(monkeypatch):
    calls, irfft = [], np.fft.irfft
    monkeypatch.setattr(np.fft, "irfft", lambda *args: calls.append(1) or irfft(*args))
    series = [
        (apply_filter(generate_noise(60 + (k == 49), k), [1], [1, -0.7]), k > 3)
        for k in range(70)
    ]
    series.insert(5, (1e200 * generate_noise(60), True))
    batch_results = search_orders_batch(series, 24)
    n_batch_calls = len(calls)
    individual_results = [
        search_orders(values, 24, allow_mean) for values, allow_mean in series[::5]
    ]
    assert n_batch_calls < len(calls) - n_batch_calls
    assert [i for i, candidates in enumerate(batch_results) if not candidates] == [5]
    for actual, expected in zip(batch_results[::5], individual_results, strict=True):
        assert [fit.order for fit in actual] == [fit.order for fit in expected]
        assert [fit.aicc for fit in actual] == pytest.approx(
            [fit.aicc for fit in expected]
        )


def test_search_recovers_ar1_impulse_response():
    best = min(
        search_orders(
            apply_filter(generate_noise(2000), [1], [1, -0.7]), 24, allow_mean=True
        )
    )
    ar, ma, *_ = coefficients(best.parameters, best.order)
    response = apply_filter(
        np.eye(5)[0], build_lag_polynomial(ma, [], 24), build_lag_polynomial(ar, [], 24)
    )
    assert response == pytest.approx(0.7 ** np.arange(5), abs=0.1)


@pytest.mark.parametrize(
    ("values", "lags"),
    [
        (generate_noise(480), []),
        (generate_noise(480).cumsum(), [1]),
        (DAILY_SEASONALITY + generate_noise(480), [24]),
    ],
)
def test_selects_expected_differencing_lags(values, lags):
    assert stationary_lags(values, 24) == lags


@pytest.mark.parametrize("lags", [[], [1], [1, 1], [24], [24, 1]])
def test_integration_inverts_differencing(lags):
    values = generate_noise(200)
    future_diffs = difference(values, lags)[-50:]
    assert integrate(values[:150], lags, future_diffs) == pytest.approx(values[150:])


def test_extrapolates_exact_patterns_and_falls_back_on_failed_fit(spark):
    trend = 3 + HOURS / 10
    huge = 1e200 * generate_noise(100)
    cases = {
        "zeros": (np.zeros(100), "exact", np.zeros(48)),
        "flat": (np.full(24, 0.1), "exact", np.full(48, 0.1)),
        "line": (trend[:24], "exact", trend[24:72]),
        "periodic": (DAILY_SEASONALITY[:25], "exact", DAILY_SEASONALITY[25:73]),
        "both": (
            (trend + DAILY_SEASONALITY)[:100],
            "exact",
            (trend + DAILY_SEASONALITY)[100:148],
        ),
        "short": (generate_noise(23), "too_short", []),
        "huge": (huge, "failed", np.resize(huge[-24:], 48)),
    }
    histories_df = make_histories_df(
        spark, {name: case[0] for name, case in cases.items()}
    )
    result_df = histories_df.select(
        "unique_id", arima_fit(48)["status"], auto_arima()(48)
    )
    for name, status, forecast in rows(result_df):
        assert (status, forecast) == (
            cases[name][1],
            pytest.approx(cases[name][2]),
        ), name


def test_backtest_covers_all_series_within_twice_baseline_error(
    spark, data_dir, warehouse
):
    result = sorted(
        rows(evaluation.auto_arima_forecast(spark, data_dir, warehouse.root))
    )
    baseline = fetch_sql_rows(
        data_dir, f"WITH {filled(FEED_PANEL)} SELECT * FROM {SEASONAL_NAIVE_BACKTEST}"
    )
    assert_same_rows([row[:3] for row in result], [row[:3] for row in baseline])
    total_abs_error = sum(abs(y - forecast) for _, _, y, forecast, _ in result)
    assert total_abs_error <= 2 * sum(
        abs(y - forecast) for _, _, y, forecast in baseline
    )
    assert not any(fallback for *_, fallback in result)
    assert warehouse.read("arima_orders").count() == len(result) / 168
    wape = 100 * total_abs_error / sum(row[2] for row in result)
    assert warehouse.read_report("arima_backtest") == {
        "auto_arima_wape": pytest.approx(wape),
        "auto_arima_paired_wape": pytest.approx(wape),
        "auto_arima_n_scored": len(result),
        "arima_fallbacks": 0,
    }


def test_order_report_is_consistent(spark, awkward_data):
    report = evaluation.arima_order_report(spark, awkward_data).collect()
    exact_fit_orders = {
        fit.unique_id: (fit.d, fit.seasonal_d)
        for fit in report
        if fit.status == "exact"
    }
    assert exact_fit_orders == {"flat": (0, 0), "line": (1, 0), "periodic": (0, 1)}
    for fit in report:
        lengths = [
            len(coeffs) for coeffs in (fit.ar, fit.ma, fit.seasonal_ar, fit.seasonal_ma)
        ]
        assert lengths == [fit.p, fit.q, fit.seasonal_p, fit.seasonal_q]
        assert (fit.aicc is None) == (fit.status == "exact")
        assert (np.abs(np.roots([1, *(-c for c in fit.ar)])) < 1).all()
        assert (np.abs(np.roots([1, *fit.ma])) < 1).all()


def test_order_search_runs_for_zones_with_under_three_days_of_history(
    spark, tmp_path, warehouse
):
    counts_by_zone = {
        n: np.random.default_rng(n).integers(1, 9, n + 168) for n in (23, 24, 40, 71)
    }
    trips = [
        (hour(h), zone, 5.0, 1.0)
        for zone, hourly_counts in counts_by_zone.items()
        for h in np.repeat(range(len(hourly_counts)), hourly_counts).tolist()
    ]
    data_dir = write_tables(tmp_path / "in", {"trips_jan": trips})
    results_df = top_zones.baseline_backtest(spark, data_dir, warehouse.root)
    fitted_df = warehouse.read("arima_orders").where(
        "status = 'fitted' AND n_candidates > 4"
    )
    assert sorted(rows(fitted_df, "unique_id")) == [("24",), ("40",), ("71",)]
    assert (
        results_df.where("auto_arima = seasonal_naive").count()
        < 0.1 * results_df.count()
    )
    report = warehouse.read_report("baseline_backtest")
    assert (report["series_too_short"], report["arima_fallbacks"]) == (1, 0)
    assert report["auto_arima_wape"] < report["seasonal_naive_wape"]


def test_forecast_standard_errors_match_recorded_coefficients(spark, warehouse):
    series = {
        "seasonal": DAILY_SEASONALITY
        + apply_filter(generate_noise(480), [1], [1, -0.6]),
        "wandering": generate_noise(480).cumsum(),
        "huge": 1e200 * generate_noise(100),
    }
    fitted_df = fit_and_record(
        make_histories_df(spark, series), warehouse, Study(horizon=60)
    )
    std_errors = dict(rows(fitted_df, "unique_id", "std_error"))
    assert fallback_metrics(fitted_df) == {"arima_fallbacks": 1}
    fallback_sigma = 1e200 * np.sqrt(
        np.mean(difference(generate_noise(100), [24]) ** 2)
    )
    assert std_errors["huge"] == pytest.approx(
        fallback_sigma * np.sqrt(np.arange(60) // 24 + 1)
    )

    for fit in warehouse.read("arima_orders").where("NOT fallback").collect():
        ar = build_lag_polynomial(fit.ar, fit.seasonal_ar, 24)
        for lag in [1] * fit.d + [24] * fit.seasonal_d:
            ar = np.convolve(ar, build_lag_polynomial([], [1], lag))
        ma = build_lag_polynomial(-np.array(fit.ma), -np.array(fit.seasonal_ma), 24)
        variances = fit.sigma2 * np.square(apply_filter(np.eye(60)[0], ma, ar)).cumsum()
        assert std_errors[fit.unique_id] == pytest.approx(np.sqrt(variances), rel=1e-5)


def test_prediction_intervals_widen_and_meet_minimum_coverage(
    spark, sample_data, warehouse
):
    intervals = evaluation.arima_prediction_intervals(
        spark, sample_data, warehouse.root
    )
    intervals = intervals.toArrow().to_pandas().sort_values("ds")
    assert intervals.groupby("unique_id")["std_error"].is_monotonic_increasing.all()
    for level, z_score, min_coverage in ((80, 1.281552, 0.65), (95, 1.959964, 0.8)):
        lower = intervals[f"lo_{level}"]
        forecast = intervals.auto_arima
        upper = intervals[f"hi_{level}"]
        assert np.allclose(
            [upper - forecast, forecast - lower], z_score * intervals.std_error
        )
        is_covered = intervals.y.between(lower - 1e-6, upper + 1e-6)
        series_coverage = is_covered.groupby(intervals.unique_id).transform("mean")
        assert (
            np.allclose(intervals[f"coverage_{level}"], series_coverage)
            and is_covered.mean() >= min_coverage
        )
        reported_coverage = warehouse.read_report("arima_intervals")[
            f"coverage_{level}"
        ]
        assert reported_coverage == pytest.approx(is_covered.mean())
