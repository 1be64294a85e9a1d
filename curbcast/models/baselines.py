"""Per-series baseline models that need no fitting, and an adapter for user-defined models."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, lit, pandas_udf, struct

from curbcast.functions.vectors import manhattan_distance, drop_last, repeat_last_season
from curbcast.operators.histories import Forecaster
from curbcast.period import DAY_HOURS, WEEK_HOURS

SEASONS = (DAY_HOURS, WEEK_HOURS)


def seasonal_naive(season: int = DAY_HOURS) -> Forecaster:
    """Return a forecaster that repeats the last ``season`` values."""
    return lambda horizon: repeat_last_season(col("history"), season, horizon)


def from_function(model: Callable[[np.ndarray, int], ArrayLike]) -> Forecaster:
    """Wrap ``model(history, horizon)`` as a forecaster; it must return ``horizon`` values."""

    def forecaster(horizon: int) -> Column:
        def forecast_series(history: np.ndarray) -> np.ndarray:
            # Copy the history because the other models in the job share the same batch.
            values = np.asarray(model(history.copy(), horizon), dtype=float)
            if values.shape != (horizon,):
                raise ValueError(
                    f"model returned shape {values.shape}, expected ({horizon},)"
                )
            return values

        @pandas_udf("array<double>")
        def run_model(histories: pd.Series) -> pd.Series:
            return histories.map(forecast_series)

        return run_model("history")

    return forecaster


def hour_median(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast the historical median for each hour of day. Use with :func:`from_function`."""
    medians = [np.median(history[-lag::-DAY_HOURS]) for lag in range(DAY_HOURS, 0, -1)]
    return np.resize(medians, horizon)


def choose_season(
    histories_df: DataFrame, horizon: int, seasons: tuple[int, ...] = SEASONS
) -> DataFrame:
    """Backtest each season length on a series' last ``horizon`` hours and select the best.

    Returns ``error_<season>`` for every candidate, plus the best candidate's ``season_length``,
    ``holdout_error`` and ``forecast`` from the full history. Ties go to the shorter season.
    """
    history = col("history")
    training = drop_last(history, horizon)
    holdout = F.slice(history, -horizon, horizon)
    error_cols = {
        f"error_{season}": manhattan_distance(
            holdout, repeat_last_season(training, season, horizon)
        )
        for season in seasons
    }
    candidates = (
        struct(
            col(error_col).alias("holdout_error"),
            lit(season).alias("season_length"),
            repeat_last_season(history, season, horizon).alias("forecast"),
        )
        for season, error_col in zip(seasons, error_cols)
    )
    return (
        histories_df.withColumns(error_cols)
        .withColumn("winner", array_min(array(*candidates)))
        .select("unique_id", "last_ds", *error_cols, "winner.*")
    )
