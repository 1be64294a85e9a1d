"""Zero-shot forecasting: a predictor maps each history to sample paths without fitting.

A *predictor* is called as ``predictor(history, horizon, n_samples, seed)`` and returns an array
of shape ``(n_samples, horizon)``. Jobs take a *loader*, a zero-argument function that
returns the predictor. It runs once per task, so a pretrained network's weights are loaded on
the executors and reused for every series in the task.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    pandas_udf,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from curbcast.functions.vectors import evaluate_once, sorted_quantile, transpose
from curbcast.operators.histories import explode_forecasts
from curbcast.period import DAY_HOURS

Predictor = Callable[[np.ndarray, int, int, int], ArrayLike]
PredictorLoader = Callable[[], Predictor]

# Sample paths are several times larger than their history, so workers emit smaller output batches.
_SERIES_PER_OUTPUT_BATCH = 256


def seasonal_draws(
    history: np.ndarray, horizon: int, n_samples: int, seed: int
) -> np.ndarray:
    """Sample each value from the series' history at the same hour of day.

    This is the fallback when no pretrained network is supplied. It needs a full day of history.
    """
    latest_index = len(history) - DAY_HOURS + np.arange(horizon) % DAY_HOURS
    days_back = np.random.default_rng(seed).integers(
        latest_index // DAY_HOURS + 1, size=(n_samples, horizon)
    )
    return history[latest_index - DAY_HOURS * days_back]


def load_seasonal_draws() -> Predictor:
    return seasonal_draws


@dataclass(frozen=True)
class ZeroShot:
    """Distributed inference with a predictor.

    Each series is seeded from ``seed`` and its id alone, so results do not depend on row order,
    partitioning or task retries.
    """

    load_predictor: PredictorLoader = load_seasonal_draws
    n_samples: int = 20
    seed: int = 42

    def median(self, horizon: int) -> Column:
        """Forecast the hourly median of the sample paths. Only the median leaves the worker."""
        predictor = _PredictorWrapper(self.load_predictor, horizon, self.n_samples)

        @pandas_udf("array<double>")
        def predict_median(histories: pd.Series, seeds: pd.Series) -> pd.Series:
            return pd.Series(
                [np.median(paths, axis=0) for paths in map(predictor, histories, seeds)]
            )

        return predict_median("history", self._series_seed())

    def sample_paths(self, histories_df: DataFrame, horizon: int) -> DataFrame:
        """Replace each ``history`` with ``paths``, an array of ``n_samples`` arrays."""
        predictor = _PredictorWrapper(self.load_predictor, horizon, self.n_samples)

        def draw_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), _SERIES_PER_OUTPUT_BATCH):
                    chunk = batch.iloc[start : start + _SERIES_PER_OUTPUT_BATCH]
                    paths = [
                        list(p) for p in map(predictor, chunk["history"], chunk["seed"])
                    ]
                    yield chunk.drop(columns=["history", "seed"]).assign(paths=paths)

        template_df = histories_df.drop("history").withColumn(
            "paths", array(array(lit(0.0)))
        )
        seeded_df = histories_df.withColumn("seed", self._series_seed())
        return seeded_df.mapInPandas(draw_paths, template_df.schema.toNullable())

    def _series_seed(self) -> Column:
        return shiftrightunsigned(xxhash64(lit(self.seed), "unique_id"), 1)


def hourly_samples(
    paths_df: DataFrame,
    median_col: str,
    extra_arrays: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Explode paths to one row per series and hour, with the ``samples`` and their median."""
    hourly_df = explode_forecasts(
        paths_df, {"samples": transpose(col("paths")), **(extra_arrays or {})}
    )
    median = evaluate_once(
        sort_array("samples"), lambda samples: sorted_quantile(samples, 0.5)
    )
    return hourly_df.drop("step").withColumn(median_col, median)


class _PredictorWrapper:
    """Calls a predictor and validates its output. The predictor is loaded lazily, once per task."""

    def __init__(
        self, load_predictor: PredictorLoader, horizon: int, n_samples: int
    ) -> None:
        self._load = load_predictor
        self._shape = (n_samples, horizon)
        self._predictor: Predictor | None = None

    def __call__(self, history: np.ndarray, seed: int) -> np.ndarray:
        if self._predictor is None:
            self._predictor = self._load()
        n_samples, horizon = self._shape
        paths = np.asarray(
            self._predictor(history.copy(), horizon, n_samples, seed), dtype=float
        )
        if paths.shape != self._shape:
            raise ValueError(
                f"predictor returned shape {paths.shape}, expected {self._shape}"
            )
        if not np.isfinite(paths).all():
            raise ValueError("predictor returned values that are not finite")
        return paths
