"""Seasonal ARMA fitting by conditional least squares, and forecasting."""

from collections.abc import Generator, Iterable, Iterator
from contextlib import suppress
from itertools import islice
from typing import NamedTuple

import numpy as np


class Order(NamedTuple):
    """The orders of the four lag polynomials, and whether the model has a mean."""

    p: int
    q: int
    seasonal_p: int
    seasonal_q: int
    has_mean: int


MAX_ORDER = Order(5, 5, 2, 2, 1)

# All models share one parameter vector layout, sized for the maximum order with unused entries 0:
# the coefficients of four polynomials 1 - c1 B - c2 B^2 - ..., followed by the mean.
_PARAMETER_GROUP = np.repeat(np.arange(len(MAX_ORDER)), MAX_ORDER)
_DEGREE = np.concatenate([np.arange(1, length + 1) for length in MAX_ORDER])
_IN_POLYNOMIAL = _PARAMETER_GROUP == np.arange(4)[:, None]
_FIRST_OF_POLYNOMIAL = _IN_POLYNOMIAL.argmax(axis=1).tolist()
# AR polynomials multiply the series and MA polynomials divide it.
_JACOBIAN_SIGNS = np.array([-1.0, 1.0, -1.0, 1.0, -1.0])

_MAX_ITERATIONS = 40
# A fit has converged when a step improves its information criterion by less than this.
_CONVERGENCE_TOLERANCE = 0.1
_MIN_RIDGE = np.finfo(float).tiny
# Largest partial autocorrelation that still counts as stationary or invertible.
_STABILITY_LIMIT = 0.995
# Batch series to amortise NumPy call overhead, which exceeds the compute time for a single series.
_SERIES_BATCH_SIZE = 64
# Avoid ``lru_cache``: its functions are pickled by name, so every worker would need the library.
_BACKSHIFT_CACHE: dict[tuple[int, int], tuple[float, np.ndarray, np.ndarray]] = {}

# Yields (order, initial parameters) and receives (fitted parameters, residual variance).
FitRequests = Generator[tuple[Order, np.ndarray], tuple[np.ndarray, float], None]


def coefficients(parameters: np.ndarray, order: Order) -> list[np.ndarray]:
    """Return the coefficients of the AR, MA, seasonal AR and seasonal MA polynomials."""
    return [
        parameters[offset : offset + length]
        for offset, length in zip(_FIRST_OF_POLYNOMIAL, order)
    ]


class _SpectralFilter(NamedTuple):
    """Frequency-domain terms used to compute the one-step residuals of a series."""

    polynomials: np.ndarray
    inverse_ma: np.ndarray
    whitening: np.ndarray
    centred: np.ndarray
    errors: np.ndarray


class Arma:
    """ARMA fitting and forecasting for one stationary series.

    Filtering happens in the frequency domain, where the moving-average recursion is a division,
    because NumPy cannot vectorise that recursion over time. The series is damped first to
    prevent FFT wraparound.
    """

    def __init__(self, values: np.ndarray, season: int, horizon: int = 0) -> None:
        self.n = len(values)
        self.mean_only = np.where(
            _PARAMETER_GROUP == _PARAMETER_GROUP[-1], values.mean(), 0.0
        )
        self._size = _next_fft_size(int(1.5 * (self.n + horizon)))
        damping, self._lags, self._shifts = _backshifts(self._size, season)
        self._decay = damping ** np.arange(self.n + horizon)
        self._signed_growth = _JACOBIAN_SIGNS[:, None] / self._decay[: self.n]
        self._data, self._ones = self._transform(values), self._transform(
            np.ones(self.n)
        )

    def fit(self, order: Order, start: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the best stable parameters and their residual variance; see :func:`fit_batch`."""
        results = []

        def request_fit() -> FitRequests:
            results.append((yield order, start))

        fit_batch([(self, request_fit())])
        return results[0]

    def forecast(self, parameters: np.ndarray) -> np.ndarray:
        """Forecast the next ``horizon`` values, assuming future shocks are zero."""
        spectra = self._spectra(parameters, self._data)
        shocks = self._transform(self._invert(spectra.errors)[: self.n])
        return parameters[-1] + self._invert(shocks / spectra.whitening)[self.n :]

    def impulse_response(self, parameters: np.ndarray) -> np.ndarray:
        """Return the response to a unit shock over the horizon, starting at lag 0."""
        return self._invert(1 / self._spectra(parameters, self._data).whitening)[
            : -self.n
        ]

    def _spectra(self, parameters: np.ndarray, data: np.ndarray) -> _SpectralFilter:
        """Filter the spectrum of a series of this length, or a batch with one spectrum per row."""
        # The mean has lag 0, so its position can hold each polynomial's leading 1.
        terms = np.where(
            _IN_POLYNOMIAL,
            -parameters[..., None, :],
            _PARAMETER_GROUP == _PARAMETER_GROUP[-1],
        )
        polynomials = (terms @ self._shifts.view(float)).view(complex).swapaxes(0, -2)
        whitening, inverse_ma = polynomials[:2] * polynomials[2:]
        whitening *= np.reciprocal(inverse_ma, out=inverse_ma)
        centred = data - parameters[..., -1:].astype(complex) * self._ones
        return _SpectralFilter(
            polynomials, inverse_ma, whitening, centred, centred * whitening
        )

    def _responses(
        self, spectra: _SpectralFilter, free_mask: np.ndarray, out: np.ndarray
    ) -> None:
        """Write the base derivative series of each group with a free parameter to ``out``.

        Lagging this series gives the derivatives of the residuals. It equals the residuals divided
        by the group's polynomial, or a whitened constant for the mean. Complex division is slow,
        so this multiplies by the polynomial's seasonal or non-seasonal counterpart instead.
        """
        for group, growth in enumerate(self._signed_growth):
            rows = np.flatnonzero(free_mask[:, _PARAMETER_GROUP == group].any(axis=1))
            if not len(rows):
                continue
            if group == len(spectra.polynomials):
                response = self._ones * spectra.whitening[rows]
            else:
                response = (spectra.errors if group % 2 else spectra.centred)[rows]
                response *= spectra.inverse_ma[rows]
                response *= spectra.polynomials[group - 2, rows]
            out[rows, group] = np.fft.irfft(response, self._size)[:, : self.n] * growth

    def _transform(self, series: np.ndarray) -> np.ndarray:
        return np.fft.rfft(series * self._decay[: self.n], self._size)

    def _invert(self, spectrum: np.ndarray) -> np.ndarray:
        return np.fft.irfft(spectrum, self._size)[..., : len(self._decay)] / self._decay


def fit_batch(series: Iterable[tuple[Arma, FitRequests]]) -> None:
    """Process all fit requests for series with the same length, season and horizon.

    Each step advances a batch of independent fits, and a finished fit frees its slot for the
    next request. The variance is NaN if a fit fails numerically.
    """
    pending = iter(series)
    slots = list(islice(pending, _SERIES_BATCH_SIZE))
    if not slots:
        return
    batch = _FitBatch(slots[0][0], len(slots))
    results = dict.fromkeys(range(len(slots)))
    while results:
        for slot, result in results.items():
            while slots[slot]:
                model, requests = slots[slot]
                with suppress(StopIteration):
                    batch.begin(slot, model, *requests.send(result))
                    break
                slots[slot], result = next(pending, None), None
        results = {}
        while batch.running.any() and not results:
            with np.errstate(all="ignore"):
                results = batch.step()


class _FitBatch:
    """State of a batch of Levenberg-Marquardt fits, with one array row (slot) per fit."""

    def __init__(self, template: Arma, places: int) -> None:
        self._like = template
        shape = (places, len(_PARAMETER_GROUP))
        self.running = np.zeros(places, bool)
        self._free = np.zeros(shape, bool)
        self._data = np.zeros((places, len(template._data)), complex)
        self._best, self._mean_only, self._gradient = np.zeros((3, *shape))
        self._curvature = np.zeros((*shape, len(_PARAMETER_GROUP)))
        self._loss, self._caution, self._steps = np.zeros((3, places))
        # Left-pad with zeros so that each lag is a sliding window with an earlier start.
        padded = np.zeros((places, len(MAX_ORDER), template._lags.max() + template.n))
        self._responses = padded[..., -template.n :]
        self._shifted = np.lib.stride_tricks.sliding_window_view(
            padded, template.n, -1
        )[:, :, ::-1]

    def begin(self, slot: int, model: Arma, order: Order, start: np.ndarray) -> None:
        self.running[slot], self._free[slot] = (
            True,
            _DEGREE <= np.array(order)[_PARAMETER_GROUP],
        )
        self._data[slot], self._mean_only[slot] = model._data, model.mean_only
        self._best[slot], self._curvature[slot] = start * self._free[slot], 0
        self._loss[slot], self._caution[slot], self._steps[slot] = np.inf, 0.001, 0

    def step(self) -> dict[int, tuple[np.ndarray, float]]:
        """Run one iteration of each active fit and return the finished fits, keyed by slot.

        The first iteration of a fit evaluates its initial parameters.
        """
        template = self._like
        trial = self._best.copy()
        is_new = self._steps == 0
        updating = self.running & ~is_new
        failed = np.zeros_like(is_new)
        for slots, free_indices in _group_by_free_count(self._free & updating[:, None]):
            updates, failed[slots] = self._moves(slots, free_indices.shape[1])
            trial[slots[:, None], free_indices] -= updates
        stable = _is_stable(trial)
        trial = np.where(stable[:, None], trial, self._mean_only * self._free)

        trial_slots = np.flatnonzero(self.running & (stable | is_new))
        spectra = template._spectra(trial[trial_slots], self._data[trial_slots])
        residuals = template._invert(spectra.errors)[:, : template.n]
        loss = np.full(len(trial), np.nan)
        loss[trial_slots] = np.vecdot(residuals, residuals)
        failed[trial_slots] |= ~np.isfinite(loss[trial_slots])
        accepted = loss <= self._loss
        converged = (
            updating
            & accepted
            & (template.n * (self._loss - loss) <= _CONVERGENCE_TOLERANCE * self._loss)
        )
        self._best[accepted], self._loss[accepted] = trial[accepted], loss[accepted]
        self._caution[updating & accepted] /= 5
        self._caution[updating & ~accepted] *= 10

        finished = converged | (self._steps == _MAX_ITERATIONS)
        # Derivatives cost several times as much as residuals, so compute them only if needed next.
        self._differentiate(
            trial_slots, (accepted & ~finished)[trial_slots], spectra, residuals
        )
        failed |= ~np.isfinite(self._curvature).all(axis=(1, 2))
        finished = np.flatnonzero(self.running & (finished | failed))
        self.running[finished] = False
        self._steps += 1
        variances = np.where(failed, np.nan, self._loss / template.n)
        return {
            slot: (self._best[slot].copy(), variances[slot])
            for slot in finished.tolist()
        }

    def _moves(
        self, places: np.ndarray, num_free: int
    ) -> tuple[np.ndarray, np.ndarray]:
        damped_hessian = self._curvature[places, :num_free, :num_free]
        diagonal = np.einsum("kii->ki", damped_hessian)
        diagonal += self._caution[places, None] * diagonal + _MIN_RIDGE
        return _solve_linear_systems(damped_hessian, self._gradient[places, :num_free])

    def _differentiate(
        self,
        places: np.ndarray,
        needs_gradient: np.ndarray,
        spectra: _SpectralFilter,
        residuals: np.ndarray,
    ) -> None:
        free_mask = self._free[places] & needs_gradient[:, None]
        self._like._responses(spectra, free_mask, out=self._responses)
        for rows, free_indices in _group_by_free_count(free_mask):
            slots = places[rows]
            num_free = free_indices.shape[1]
            jacobian = self._shifted[
                rows[:, None],
                _PARAMETER_GROUP[free_indices],
                self._like._lags[free_indices],
            ]
            self._curvature[slots, :num_free, :num_free] = jacobian @ jacobian.mT
            self._gradient[slots, :num_free] = (jacobian @ residuals[rows, :, None])[
                ..., 0
            ]


def _group_by_free_count(
    free_mask: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group rows by free parameter count, yielding row indices and free parameter indices."""
    counts = free_mask.sum(axis=1)
    for count in set(counts.tolist()) - {0}:
        (rows,) = (counts == count).nonzero()
        yield rows, free_mask[rows].nonzero()[1].reshape(-1, count)


def _solve_linear_systems(
    matrices: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve a batch of linear systems, returning the solutions and a mask of singular systems."""
    singular = np.zeros(len(vectors), bool)
    with suppress(np.linalg.LinAlgError):
        return np.linalg.solve(matrices, vectors[..., None])[..., 0], singular
    solutions = np.zeros_like(vectors)
    for row, system in enumerate(zip(matrices, vectors)):
        try:
            solutions[row] = np.linalg.solve(*system)
        except np.linalg.LinAlgError:
            singular[row] = True
    return solutions, singular


def _next_fft_size(length: int) -> int:
    """Return a size just above ``length`` with small prime factors, to keep the FFT fast."""
    power = 1 << length.bit_length()
    return min(size for k in (9, 10, 12, 16) if (size := power * k // 16) > length)


def _backshifts(size: int, season: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the damping factor, parameter lags and lag spectra, cached across series."""
    if (size, season) not in _BACKSHIFT_CACHE:
        damping = 1e-9 ** (1 / size)
        lags = _DEGREE * np.array([1, 1, season, season, 0])[_PARAMETER_GROUP]
        backshift = damping * np.exp(-2j * np.pi * np.fft.rfftfreq(size))
        _BACKSHIFT_CACHE[size, season] = damping, lags, backshift ** lags[:, None]
    return _BACKSHIFT_CACHE[size, season]


def _is_stable(parameters: np.ndarray) -> np.ndarray:
    """Check per row that all roots lie outside the unit circle, using Levinson's step-down."""
    coeffs = np.zeros((max(MAX_ORDER), len(_IN_POLYNOMIAL), len(parameters)))
    coeffs[_DEGREE[:-1] - 1, _PARAMETER_GROUP[:-1]] = parameters.T[:-1]
    for degree in reversed(range(1, len(coeffs))):
        lower = coeffs[:degree]
        reflection = coeffs[degree]
        lower[:] = (lower + reflection * lower[::-1]) / (1 - reflection**2)
    return (np.abs(coeffs) < _STABILITY_LIMIT).all(axis=(0, 1))
