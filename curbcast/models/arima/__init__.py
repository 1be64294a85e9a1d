"""Automatic seasonal ARIMA, with order selection and fitting per series.

MLlib has no ARIMA. Spark builds the histories and distributes them across tasks. Each order search
runs in the task that holds its series, so values are sent to Python once and never reshuffled.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    get,
    greatest,
    hypot,
    lit,
    pandas_udf,
    sequence,
    size,
    sqrt,
    transform,
)

from curbcast.functions.vectors import evaluate_once, drop_last
from curbcast.models.arima.arma import Arma, Order, coefficients
from curbcast.models.arima.differencing import (
    difference,
    exact_lags,
    integrate,
    stationary_lags,
)
from curbcast.models.arima.search import Candidate, search_orders_batch
from curbcast.models.baselines import seasonal_naive
from curbcast.operators.histories import Forecaster
from curbcast.period import DAY_HOURS
from curbcast.session import materialize
from curbcast.sources.schemas import to_ddl
from curbcast.sources.warehouse import Warehouse
from curbcast.study import Study

_FIT_COLUMNS = {
    "status": "string",
    **dict.fromkeys(("p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q"), "int"),
    **dict.fromkeys(("ar", "ma", "seasonal_ar", "seasonal_ma"), "array<double>"),
    **dict.fromkeys(("constant", "sigma2", "aicc"), "double"),
    "n_candidates": "int",
    **dict.fromkeys(("forecast", "std_error"), "array<double>"),
}
# All candidate models stay in memory until every search in the batch has finished.
_SERIES_PER_SEARCH = 2500


def arima_fit(horizon: int, season: int = DAY_HOURS) -> Column:
    """Return a struct of each history's orders, coefficients, AICc, ``forecast`` and ``status``.

    The status is ``fitted``; ``exact`` for a constant, linear or periodic series, which has no
    noise and therefore no AICc; ``too_short`` if shorter than both a day and a season; or
    ``failed`` on a numerical error. For the last two, all other fields are null. With fewer than
    three seasons, only non-seasonal orders are searched. ``constant`` is the mean of the
    differenced series, and ``std_error`` is the standard error of each forecast step.
    """

    @pandas_udf(to_ddl(_FIT_COLUMNS))
    def fit_series(histories: pd.Series) -> pd.DataFrame:
        fits, values = [], histories.tolist()
        for start in range(0, len(values), _SERIES_PER_SEARCH):
            fits += _fit_all(
                values[start : start + _SERIES_PER_SEARCH], season, horizon
            )
        return pd.DataFrame(
            {name: [fit.get(name) for fit in fits] for name in _FIT_COLUMNS}
        )

    return fit_series("history")


def with_fallback(forecast: Column, horizon: int, season: int = DAY_HOURS) -> Column:
    """Return the :func:`arima_fit` forecast, falling back to seasonal naive where it is null."""
    return coalesce(forecast, seasonal_naive(season)(horizon))


def auto_arima(season: int = DAY_HOURS) -> Forecaster:
    return lambda horizon: with_fallback(
        arima_fit(horizon, season)["forecast"], horizon, season
    )


def fit_and_record(
    histories: DataFrame, warehouse: Warehouse, study: Study
) -> DataFrame:
    """Fit each history once and write the selected model and status to ``arima_orders``.

    Adds ``forecast``, ``std_error`` and ``fallback``. A series that could not be fitted falls back
    to a seasonal random walk, which repeats its last season.
    """
    horizon, season = study.horizon, study.season
    fits = (
        histories.withColumn("fit", arima_fit(horizon, season))
        .select("*", "fit.*")
        .drop("fit")
    )
    forecast_columns = {
        "fallback": col("forecast").isNull(),
        "forecast": with_fallback(col("forecast"), horizon, season),
        "std_error": coalesce("std_error", _random_walk_errors(horizon, season)),
    }
    fitted = materialize(fits.withColumns(forecast_columns))
    model_columns = [name for name in _FIT_COLUMNS if name not in forecast_columns]
    warehouse.replace(
        "arima_orders", fitted.select("unique_id", *model_columns, "fallback")
    )
    return fitted.drop(*model_columns)


def recorded_forecast(horizon: int) -> Column:
    """Return the first ``horizon`` steps of the forecast added by :func:`fit_and_record`."""
    return F.slice("forecast", 1, horizon)


def fallback_metrics(fitted: DataFrame) -> dict[str, int]:
    return {"arima_fallbacks": fitted.where("fallback").count()}


def _random_walk_errors(horizon: int, season: int) -> Column:
    """Compute standard errors as the RMS seasonal difference times sqrt(seasons ahead)."""
    history = col("history")
    diffs = transform(
        drop_last(history, season), lambda y, i: get(history, i + season) - y
    )
    l2_norm = aggregate(diffs, lit(0.0), lambda acc, diff: hypot(acc, diff))
    rms_diff = l2_norm / sqrt(greatest(size(history) - season, lit(1)))
    seasons_ahead = transform(
        sequence(lit(1), lit(horizon)), lambda k: ceil(k / season)
    )
    return evaluate_once(
        rms_diff, lambda sigma: transform(seasons_ahead, lambda n: sigma * sqrt(n))
    )


def _fit_all(histories: Sequence[np.ndarray], season: int, horizon: int) -> list[dict]:
    fits = [{"status": "failed"} for _ in histories]
    lags = {}
    search_inputs = {}
    for i, history in enumerate(histories):
        with _suppress_fit_errors():
            exact_fit_lags = exact_lags(np.asarray_chkfinite(history), season)
            if exact_fit_lags is not None:
                fits[i] = _select_best_fit(history, exact_fit_lags, [], season, horizon)
            elif len(history) < min(season, DAY_HOURS):
                fits[i] = {"status": "too_short"}
            else:
                lags[i] = stationary_lags(history, season)
                # Omit the constant after two differences, as it would imply a quadratic trend.
                search_inputs[i] = difference(history, lags[i]), len(lags[i]) < 2
    for i, candidates in zip(
        search_inputs, search_orders_batch(list(search_inputs.values()), season)
    ):
        if candidates:
            with _suppress_fit_errors():
                fits[i] = _select_best_fit(
                    histories[i], lags[i], candidates, season, horizon
                )
    return fits


@contextmanager
def _suppress_fit_errors() -> Iterator[None]:
    """Suppress numerical errors so one bad series cannot fail a task with thousands of others."""
    with suppress(ArithmeticError, ValueError):
        with np.errstate(over="raise", invalid="raise", divide="raise"):
            yield


def _select_best_fit(
    history: np.ndarray,
    lags: list[int],
    candidates: list[Candidate],
    season: int,
    horizon: int,
) -> dict:
    model = Arma(difference(history, lags), season, horizon)
    best = min(
        candidates,
        default=Candidate(np.nan, Order(0, 0, 0, 0, 1), 0.0, model.mean_only),
    )
    ar, ma, seasonal_ar, seasonal_ma = coefficients(best.parameters, best.order)
    response = integrate(
        np.zeros_like(history), lags, model.impulse_response(best.parameters)
    )
    return {
        **best.order._asdict(),
        "status": "fitted" if candidates else "exact",
        "d": lags.count(1),
        "seasonal_d": lags.count(season),
        "ar": ar,
        "seasonal_ar": seasonal_ar,
        # Report MA coefficients with the standard sign convention: 1 + c1 B + c2 B^2.
        "ma": -ma,
        "seasonal_ma": -seasonal_ma,
        "constant": best.parameters[-1],
        "sigma2": best.variance,
        "aicc": best.aicc,
        "n_candidates": len(candidates),
        "forecast": np.asarray_chkfinite(
            integrate(history, lags, model.forecast(best.parameters))
        ),
        "std_error": np.sqrt(best.variance * np.square(response).cumsum()),
    }
