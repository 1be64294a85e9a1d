"""Ordinary least squares over any number of rows, in a single aggregation.

Spark aggregates the rows to means and covariances, and only that small system is solved on the
driver. Unlike MLlib's solver, this needs no second pass for standard errors, and it reports
linearly dependent terms instead of silently falling back to an approximate method.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, covar_pop

from curbcast.models.student_t import critical_value, two_sided_p
from curbcast.session import create_small_dataframe

_COEFFICIENTS_SCHEMA = (
    "term string, estimate double, std_error double, t_value double, p_value double, "
    "ci_low double, ci_high double, n_obs bigint"
)
# Relative thresholds below which variation or an eigenvalue is treated as rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-13
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """Coefficients and their classical standard errors by term, starting with ``intercept``."""

    estimates: dict[str, float]
    std_errors: dict[str, float]
    n_obs: int


def least_squares(
    df: DataFrame, outcome: Column, terms: Mapping[str, Column]
) -> LinearFit | None:
    """Regress ``outcome`` on an intercept and ``terms``, skipping rows with a missing value.

    Returns ``None`` if the terms are linearly dependent or leave no residual degrees of freedom.
    """
    n, means, covariance = _moments(df, [*terms.values(), outcome])
    dof = n - len(terms) - 1
    if dof < 1 or not np.isfinite(covariance).all():
        return None
    x_means = means[:-1]
    x_std = np.sqrt(covariance.diagonal()[:-1])
    if (x_std <= _ZERO_VARIANCE_TOLERANCE * np.abs(x_means)).any():
        return None
    scale = np.outer(x_std, x_std)
    correlation = covariance[:-1, :-1] / scale
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return None

    precision = np.linalg.inv(correlation) / scale
    slopes = precision @ covariance[:-1, -1]
    residual_var = covariance[-1, -1] - slopes @ covariance[:-1, -1]
    if (
        residual_var
        <= _ZERO_VARIANCE_TOLERANCE * covariance[-1, -1]
        + (_ZERO_VARIANCE_TOLERANCE * means[-1]) ** 2
    ):
        residual_var = 0.0
    estimates = np.append(means[-1] - slopes @ x_means, slopes)
    variance_factors = np.append(
        1 + x_means @ precision @ x_means, precision.diagonal()
    )
    names = ["intercept", *terms]
    return LinearFit(
        estimates=dict(zip(names, estimates.tolist())),
        std_errors=dict(
            zip(names, np.sqrt(residual_var / dof * variance_factors).tolist())
        ),
        n_obs=n,
    )


def coefficient_table(
    spark: SparkSession, fit: LinearFit | None, alpha: float = 0.05
) -> DataFrame:
    """Return each term's t-test and ``1 - alpha`` confidence interval; empty if there is no fit."""
    rows = []
    if fit is not None:
        dof = fit.n_obs - len(fit.estimates)
        t_critical = critical_value(alpha, dof)
        for term, estimate in fit.estimates.items():
            std_error = fit.std_errors[term]
            t = estimate / std_error if std_error else None
            p = None if t is None else round(two_sided_p(t, dof), 6)
            ci_bounds = (
                estimate - t_critical * std_error,
                estimate + t_critical * std_error,
            )
            rows.append((term, estimate, std_error, t, p, *ci_bounds, fit.n_obs))
    return create_small_dataframe(spark, rows, _COEFFICIENTS_SCHEMA)


def _moments(
    df: DataFrame, variables: list[Column]
) -> tuple[int, np.ndarray, np.ndarray]:
    names = [f"x{index}" for index in range(len(variables))]
    complete_df = df.select(
        *(v.cast("double").alias(n) for v, n in zip(variables, names))
    ).dropna()
    n, means, upper_triangle = complete_df.agg(
        count("*"),
        array(*map(avg, names)),
        array(*(covar_pop(a, b) for a, b in combinations_with_replacement(names, 2))),
    ).first()
    covariance = np.zeros((len(names), len(names)))
    covariance[np.triu_indices(len(names))] = np.array(upper_triangle, dtype=float)
    return n, np.array(means, dtype=float), covariance + np.triu(covariance, 1).T
