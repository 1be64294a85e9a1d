"""A zero-shot predictor backed by a pretrained forecasting network in ONNX format.

The network takes ``float32[batch, time]`` histories and returns ``[batch, quantile, step]``:
evenly spaced quantiles, such as the nine deciles, for a block of future steps. No weights ship
with this library, and the executors need ``onnxruntime``.
"""

from functools import partial
from pathlib import PurePosixPath

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from curbcast.models.zero_shot import PredictorLoader


def onnx_loader(spark: SparkSession, path: str) -> PredictorLoader:
    """Distribute the ONNX file to every executor and return a loader for the local copy."""
    spark.sparkContext.addFile(path)
    return partial(QuantileNetwork, PurePosixPath(path).name)


class QuantileNetwork:
    """Draws sample paths block by block, feeding each path back as the next block's context."""

    def __init__(self, file_name: str) -> None:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            SparkFiles.get(file_name), options, providers=["CPUExecutionProvider"]
        )
        (self._context,) = self._session.get_inputs()

    def __call__(
        self, history: np.ndarray, horizon: int, n_samples: int, seed: int
    ) -> np.ndarray:
        rng = np.random.default_rng(seed)
        paths = np.tile(history, (n_samples, 1))
        while paths.shape[1] < len(history) + horizon:
            paths = np.hstack(
                [paths, _sample_from_quantiles(self._quantiles(paths), rng)]
            )
        return paths[:, len(history) : len(history) + horizon]

    def _quantiles(self, contexts: np.ndarray) -> np.ndarray:
        """Predict sorted quantiles, left-truncating or NaN-padding to any fixed input width."""
        width = self._context.shape[1]
        if isinstance(width, int):
            contexts = np.pad(contexts, ((0, 0), (width, 0)), constant_values=np.nan)[
                :, -width:
            ]
        outputs = self._session.run(
            None, {self._context.name: contexts.astype(np.float32)}
        )
        return np.sort(outputs[0], axis=1)


def _sample_from_quantiles(
    quantiles: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample one value per path and step by interpolating the quantiles at a random level."""
    n_paths, n_levels, n_steps = quantiles.shape
    level = rng.random((n_paths, 1, n_steps))
    position = np.clip(level * (n_levels + 1) - 1, 0, n_levels - 1)
    weights = np.clip(1 - np.abs(position - np.arange(n_levels)[:, None]), 0, None)
    return (quantiles * weights).sum(axis=1)
