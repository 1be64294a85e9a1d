"""A small forecasting network, pretrained once and applied to new series with frozen weights.

It is a scaled-down version of the large time-series language models: values are scaled and
quantized to tokens, the network learns the next-token distribution, and paths are sampled
autoregressively. It is trained with MLlib. It is no substitute for a large network (see
``onnx_network``), but it needs no external weights. Its context window is two weeks: each hour
is predicted from the previous 336, in both training and inference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from numpy.typing import ArrayLike
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbcast.operators.histories import filter_by_min_length
from curbcast.period import DAY_HOURS, WEEK_HOURS
from curbcast.session import materialize

_CONTEXT_LENGTH = 2 * WEEK_HOURS
_LAGS = np.array([1, 24, 48, 144, 167, 168, 169, 335])
# Trailing window sizes, in hours, for averaging the week-over-week change.
_CHANGE_WINDOWS = (1, 6, DAY_HOURS, WEEK_HOURS)
# Each token is an offset from the seasonal baseline, in units of the series' noise scale.
_TOKEN_VALUES = np.linspace(-3.2, 3.2, 17)
_TRAINING_ITERATIONS = 40

LAYERS = (len(_LAGS) + len(_CHANGE_WINDOWS), 12, len(_TOKEN_VALUES))


@dataclass(frozen=True)
class TokenNetwork:
    """A zero-shot predictor for demand, which is assumed to be non-negative.

    Each layer has one row of weights per input followed by a bias row, matching MLlib's layout.
    """

    hidden_layer: np.ndarray
    output_layer: np.ndarray

    @classmethod
    def from_weights(cls, weights: ArrayLike) -> TokenNetwork:
        n_inputs, n_hidden, n_tokens = LAYERS
        hidden, output = np.split(np.asarray(weights), [(n_inputs + 1) * n_hidden])
        return cls(hidden.reshape(-1, n_hidden), output.reshape(-1, n_tokens))

    @property
    def weights(self) -> list[float]:
        return np.append(self.hidden_layer, self.output_layer).tolist()

    @classmethod
    def pretrain(cls, dense_df: DataFrame, seed: int) -> TokenNetwork:
        """Train on hours with two weeks of context; with no examples, tokens are equally likely."""
        corpus_df = filter_by_min_length(dense_df, _CONTEXT_LENGTH + 1).select(
            "history"
        )
        train_df = materialize(
            corpus_df.mapInPandas(
                _build_training_examples, "inputs array<double>, label int"
            )
        )
        if train_df.isEmpty():
            n_inputs, n_hidden, n_tokens = LAYERS
            return cls(
                np.zeros((n_inputs + 1, n_hidden)), np.zeros((n_hidden + 1, n_tokens))
            )
        estimator = MultilayerPerceptronClassifier(
            layers=list(LAYERS), maxIter=_TRAINING_ITERATIONS, seed=seed
        )
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector(col("inputs")))
        )
        return cls.from_weights(model.weights.toArray())

    def __call__(
        self, history: np.ndarray, horizon: int, n_samples: int, seed: int
    ) -> np.ndarray:
        # Use stratified sampling across paths at each step to reduce the variance of the median.
        rng = np.random.default_rng(seed)
        strata = rng.permuted(np.tile(np.arange(n_samples), (horizon, 1)), axis=1)
        levels = (strata + rng.random(strata.shape))[:, :, None] / n_samples
        sqrt_paths = np.tile(
            np.pad(_sqrt_transform(_build_context(history)), (0, horizon)),
            (n_samples, 1),
        )
        for step, level in enumerate(levels):
            inputs, baseline, scale = _extract_features(
                sqrt_paths[:, step : step + _CONTEXT_LENGTH]
            )
            tokens = (self._unskewed(inputs).cumsum(axis=1)[:, :-1] < level).sum(axis=1)
            sqrt_paths[:, step + _CONTEXT_LENGTH] = np.maximum(
                baseline + scale * _TOKEN_VALUES[tokens], 0
            )
        return np.square(sqrt_paths[:, _CONTEXT_LENGTH:])

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Compute token probabilities with a sigmoid hidden layer and a softmax output."""
        pre_activation = inputs @ self.hidden_layer[:-1] + self.hidden_layer[-1]
        hidden = (1 + np.tanh(pre_activation / 2)) / 2
        logits = hidden @ self.output_layer[:-1] + self.output_layer[-1]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _unskewed(self, inputs: np.ndarray) -> np.ndarray:
        """Average the token probabilities with the mirrored distribution for the negated inputs.

        Sparse series are mostly below their baseline, so a network trained on them also
        underpredicts high-volume ones. This removes the bias but keeps the response to the inputs.
        """
        return (self.probabilities(inputs) + self.probabilities(-inputs)[:, ::-1]) / 2


def _sqrt_transform(counts: np.ndarray) -> np.ndarray:
    """Take square roots to stabilize variance across low- and high-demand hours."""
    return np.sqrt(np.maximum(counts, 0))


def _build_context(history: np.ndarray) -> np.ndarray:
    """Return the last two weeks, left-padding a shorter history by repeating its first season."""
    season_length = WEEK_HOURS if len(history) >= WEEK_HOURS else DAY_HOURS
    return np.append(np.resize(history[:season_length], _CONTEXT_LENGTH), history)[
        -_CONTEXT_LENGTH:
    ]


def _extract_features(
    contexts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the network inputs, seasonal baseline and noise scale for each two-week context.

    The baseline is the target hour's mean over both weeks; the scale is the mean absolute
    week-over-week change. Both normalize the inputs, so the network never learns series magnitude.
    """
    baseline = contexts[:, ::WEEK_HOURS].mean(axis=1)
    weekly_change = contexts[:, WEEK_HOURS:] - contexts[:, :WEEK_HOURS]
    scale = np.abs(weekly_change).mean(axis=1)
    recent_changes = [
        weekly_change[:, -hours:].mean(axis=1) for hours in _CHANGE_WINDOWS
    ]
    deviations = np.column_stack(
        [contexts[:, -_LAGS] - baseline[:, None], *recent_changes]
    )
    return (
        np.arcsinh(deviations / np.where(scale > 0, scale, 1)[:, None]),
        baseline,
        scale,
    )


def _build_training_examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for history in batch["history"]:
            windows = sliding_window_view(_sqrt_transform(history), _CONTEXT_LENGTH + 1)
            inputs, baseline, scale = _extract_features(windows[:, :-1])
            candidates = baseline[:, None] + scale[:, None] * _TOKEN_VALUES
            tokens = np.abs(candidates - windows[:, -1:]).argmin(axis=1)
            # Drop zero-scale windows: all tokens decode to the same value, so they carry no signal.
            yield pd.DataFrame({"inputs": list(inputs), "label": tokens})[scale > 0]
