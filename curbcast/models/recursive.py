"""Recursive multi-step forecasting: a one-step model's predictions are fed back as lag features.

Spark distributes the series across tasks. Within a task, steps run sequentially, each vectorized
over an Arrow batch of series. This takes a single stage, whereas one DataFrame transformation per
hour would take hundreds.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import hour, pandas_udf, weekday

from curbcast.operators.features import feature_names
from curbcast.operators.histories import Forecaster
from curbcast.period import DAY_HOURS, WEEK_HOURS
from curbcast.study import LAGS


class LagModel(Protocol):
    """Predicts an hourly value from lag and calendar features."""

    lags: Sequence[int]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per row; the input columns are ``feature_names(self.lags)``."""


@dataclass(frozen=True)
class LinearLagModel:
    """A linear model with weights keyed by feature name or ``intercept``."""

    weights: Mapping[str, float]
    lags: Sequence[int] = LAGS

    def __post_init__(self) -> None:
        if unknown := self.weights.keys() - {"intercept", *feature_names(self.lags)}:
            raise ValueError(f"no such features: {sorted(unknown)}")

    def predict(self, features: np.ndarray) -> np.ndarray:
        slopes = [self.weights.get(name, 0.0) for name in feature_names(self.lags)]
        return (features * slopes).sum(axis=1) + self.weights.get("intercept", 0.0)


def recursive(model: LagModel) -> Forecaster:
    """Return a forecaster for gap-free histories at least as long as the model's maximum lag."""
    max_lag = max(model.lags)

    def forecaster(horizon: int) -> Column:
        @pandas_udf("array<double>")
        def forecast_batch(histories: pd.Series, hour_of_week: pd.Series) -> pd.Series:
            values = np.hstack(
                [np.stack(histories), np.empty((len(histories), horizon))]
            )
            week_hour = hour_of_week.to_numpy()
            for t in range(max_lag, max_lag + horizon):
                week_hour = (week_hour + 1) % WEEK_HOURS
                lagged = [values[:, t - lag] for lag in model.lags]
                features = np.column_stack(
                    [*lagged, week_hour % DAY_HOURS, week_hour // DAY_HOURS]
                )
                values[:, t] = model.predict(features)
            return pd.Series(list(values[:, max_lag:]))

        last_hour_of_week = weekday("last_ds") * DAY_HOURS + hour("last_ds")
        return forecast_batch(F.slice("history", -max_lag, max_lag), last_hour_of_week)

    return forecaster
