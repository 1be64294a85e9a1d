"""Select, apply and invert the differencing that makes a series stationary for ARMA fitting."""

import numpy as np

# Seasonal strength above which a seasonal difference is taken (Wang, Smith and Hyndman 2006).
_SEASONAL_STRENGTH_THRESHOLD = 0.64
# The seasonal pattern is smoothed over this many cycles on either side.
_SEASONAL_SMOOTHING_RADIUS = 5
# The 5% critical value of the KPSS test for level stationarity (Kwiatkowski et al. 1992).
_KPSS_CRITICAL = 0.463
_MAX_DIFFERENCES = 2
# Relative tolerance for deviations caused by rounding in the source data.
_ROUNDING_TOLERANCE = 1e-5


def difference(values: np.ndarray, lags: list[int]) -> np.ndarray:
    for lag in lags:
        values = values[lag:] - values[:-lag]
    return values


def integrate(history: np.ndarray, lags: list[int], forecast: np.ndarray) -> np.ndarray:
    """Convert a forecast of ``difference(history, lags)`` into a forecast of ``history``."""
    for index, lag in reversed(list(enumerate(lags))):
        last_cycle = difference(history, lags[:index])[-lag:]
        cycles = np.pad(forecast, (0, -len(forecast) % lag)).reshape(-1, lag)
        forecast = (last_cycle + cycles.cumsum(axis=0)).ravel()[: len(forecast)]
    return forecast


def exact_lags(history: np.ndarray, season: int) -> list[int] | None:
    """Return differencing lags that make a flat, linear or periodic series constant, else None."""
    tolerance = _ROUNDING_TOLERANCE * np.abs(history).max()
    for lags in ([], [1], [season]):
        diffs = difference(history, lags)
        # A single differenced value is trivially constant, so accept it only if it is zero.
        if len(diffs) and np.ptp(diffs if len(diffs) > 1 else [*diffs, 0]) <= tolerance:
            return lags
    return None


def stationary_lags(history: np.ndarray, season: int) -> list[int]:
    """Select differencing lags: seasonal if seasonality is strong, then 1 until KPSS passes."""
    # At least three cycles are needed to distinguish seasonality from noise.
    has_enough_cycles = len(history) >= 3 * season
    lags = (
        [season]
        if has_enough_cycles
        and _seasonal_strength(history, season) > _SEASONAL_STRENGTH_THRESHOLD
        else []
    )
    while (
        len(lags) < _MAX_DIFFERENCES
        and _kpss(difference(history, lags)) > _KPSS_CRITICAL
    ):
        lags.append(1)
    return lags


def _seasonal_strength(values: np.ndarray, season: int) -> float:
    """Return the fraction of detrended variance explained by slowly varying seasonality."""
    trend = np.convolve(values, np.full(season, 1 / season), "valid")
    detrended = values[season // 2 :][: len(trend)] - trend
    cycles = detrended[len(detrended) % season :].reshape(-1, season)
    distance = (
        np.abs(np.subtract.outer(range(len(cycles)), range(len(cycles))))
        / _SEASONAL_SMOOTHING_RADIUS
    )
    tricube = np.clip(1 - distance**3, 0, None) ** 3
    remainder = cycles - tricube @ cycles / tricube.sum(axis=1, keepdims=True)
    return 1 - remainder.var() / cycles.var() if np.ptp(cycles) else 0.0


def _kpss(values: np.ndarray) -> float:
    n, centred = len(values), values - values.mean()
    window = int(3 * np.sqrt(n) / 13) + 1
    # Squared moving sums give the long-run variance with Bartlett weights.
    long_run_variance = np.square(np.convolve(centred, np.ones(window))).sum() / (
        n * window
    )
    numerator = np.square(centred.cumsum()).sum() / n**2
    return numerator / long_run_variance if long_run_variance else 0.0
