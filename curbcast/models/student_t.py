"""Student's t distribution, for the p-values and confidence intervals of a coefficient table."""

import math
from statistics import NormalDist

import numpy as np

# Beyond this many degrees of freedom, t and normal probabilities agree to six decimal places.
_NORMAL_APPROXIMATION_DOF = 1_000_000


def two_sided_p(t: float, dof: int) -> float:
    """Return ``P(|T| > |t|)`` via the finite series of Abramowitz and Stegun 26.7.3 and 26.7.4."""
    if dof > _NORMAL_APPROXIMATION_DOF:
        return 2 * NormalDist().cdf(-abs(t))
    angle = math.atan(abs(t) / math.sqrt(dof))
    sine, cosine = math.sin(angle), math.cos(angle)
    powers = np.arange(2 + dof % 2, dof - 1, 2)
    series = 1 + np.cumprod((powers - 1) / powers * cosine**2).sum()
    if dof % 2 == 0:
        central_prob = sine * series
    else:
        central_prob = (
            2 / math.pi * (angle + (sine * cosine * series if dof > 1 else 0))
        )
    return max(0.0, 1 - float(central_prob))


def critical_value(alpha: float, dof: int) -> float:
    """Return the ``t`` whose two-sided p-value is ``alpha``, found by bisection."""
    low, high = 0.0, 1.0
    while two_sided_p(high, dof) > alpha:
        low, high = high, 2 * high
    while high - low > 1e-13 * high:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if two_sided_p(middle, dof) > alpha else (low, middle)
        )
    return high
