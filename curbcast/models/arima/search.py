"""The stepwise order search of Hyndman and Khandakar (2008)."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice, product
from typing import NamedTuple

import numpy as np

from curbcast.models.arima.arma import MAX_ORDER, Arma, FitRequests, Order, fit_batch

# The paper's starting models, as (p, q, seasonal p, seasonal q, mean).
_INITIAL_ORDERS = ((2, 2, 1, 1, 1), (0, 0, 0, 0, 1), (1, 0, 1, 0, 1), (0, 1, 0, 1, 1))
# The paper's steps: vary one or both seasonal orders by 1, then non-seasonal orders, then the mean.
_STEP_PAIRS = sorted(
    product((-1, 0, 1), repeat=2), key=lambda pair: abs(pair[0]) + abs(pair[1])
)[1:]
_ORDER_STEPS = (
    *((0, 0, *pair, 0) for pair in _STEP_PAIRS),
    *((*pair, 0, 0, 0) for pair in _STEP_PAIRS),
    *((0, 0, 0, 0, step) for step in (-1, 1)),
)
# Observations required per pair of AR and MA lags, which caps the order for short series.
_VALUES_PER_LAG = 8


class Candidate(NamedTuple):
    """A fitted model. Candidates sort by AICc, and then by order."""

    aicc: float
    order: Order
    variance: float
    parameters: np.ndarray


def search_orders(values: np.ndarray, season: int, allow_mean: bool) -> list[Candidate]:
    """Search neighbouring orders until AICc stops improving, and return all fitted candidates.

    Returns an empty list if a fit fails numerically.
    """
    return search_orders_batch([(values, allow_mean)], season)[0]


def search_orders_batch(
    series: Sequence[tuple[np.ndarray, bool]], season: int
) -> list[list[Candidate]]:
    """Run :func:`search_orders` on ``(values, allow_mean)`` pairs, much faster than one by one."""
    results = [[] for _ in series]
    searches_by_length = defaultdict(list)
    with np.errstate(all="ignore"):
        for (values, allow_mean), candidates in zip(series, results):
            model = Arma(values, season)
            searches_by_length[model.n].append(
                (model, _search(model, season, allow_mean, candidates))
            )
    for searches in searches_by_length.values():
        fit_batch(searches)
    return results


def _search(
    model: Arma, season: int, allow_mean: bool, candidates: list[Candidate]
) -> FitRequests:
    max_nonseasonal = min(season - 1, model.n // _VALUES_PER_LAG)
    max_seasonal = model.n // (3 * season)
    max_supported = (
        max_nonseasonal,
        max_nonseasonal,
        max_seasonal,
        max_seasonal,
        int(allow_mean),
    )
    limits = Order(*map(min, MAX_ORDER, max_supported))
    orders = {Order(*map(min, order, limits)) for order in _INITIAL_ORDERS}
    start = model.mean_only
    fitted = {}
    while orders:
        for order in orders:
            parameters, variance = yield order, start
            if not variance > 0:
                return
            fitted[order] = Candidate(
                _aicc(model.n, order, variance), order, variance, parameters
            )
        best = min(fitted.values())
        if best.parameters is not start:
            start, neighbours = best.parameters, _neighbours(best.order, limits)
        orders = list(islice((order for order in neighbours if order not in fitted), 1))
    candidates += fitted.values()


def _neighbours(order: Order, limits: Order) -> Iterator[Order]:
    neighbours = (
        Order(*(value + delta for value, delta in zip(order, step)))
        for step in _ORDER_STEPS
    )
    return (
        o
        for o in neighbours
        if all(0 <= value <= limit for value, limit in zip(o, limits))
    )


def _aicc(n: int, order: Order, variance: float) -> float:
    k = sum(order) + 1
    penalty = 2 * k * n / (n - k - 1) if n > k + 1 else math.inf
    return n * (math.log(2 * math.pi * variance) + 1) + penalty
