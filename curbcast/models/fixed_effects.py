"""Least squares regression with unit and day fixed effects on an unbalanced panel.

There can be millions of units, so unit effects are never estimated: demeaning within each unit
absorbs them exactly (Frisch-Waugh-Lovell theorem). This leaves one normal equation per day and
one for the treatment. The cross products are aggregated on the executors, and only the resulting
Gram matrix, whose size depends on the number of days, is collected to the driver. The solution
is closed-form, so there is no convergence tolerance to tune.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from curbcast.functions.vectors import collect_dense

# Relative threshold below which variation is treated as floating-point error.
_ZERO_TOLERANCE = 1e-10


@dataclass(frozen=True)
class FixedEffectsFit:
    estimate: float
    residual_ss: float
    n_obs: int
    n_units: int
    n_days: int


def two_way_fixed_effects(
    panel_df: DataFrame,
    unit: str,
    day: Column,
    n_days: int,
    treatment: str,
    outcome: str,
) -> FixedEffectsFit | None:
    """Estimate the coefficient of ``treatment``, controlling for unit and day fixed effects.

    ``panel_df`` must have at most one row per unit and ``day``, an index in ``[0, n_days)``.
    Return ``None`` if the panel is empty or the treatment is collinear with the fixed effects.
    """
    unit_vectors_df = panel_df.groupBy(unit).agg(
        collect_dense(day, lit(1.0), n_days).alias("present"),
        collect_dense(day, col(treatment).cast("double"), n_days).alias("treatment"),
        collect_dense(day, col(outcome).cast("double"), n_days).alias("outcome"),
    )
    gram_entries = (
        unit_vectors_df.drop(unit)
        .mapInPandas(
            _within_unit_products,
            "row int, products array<double>, n_obs bigint, n_units bigint",
        )
        .select(
            "row", "n_obs", "n_units", posexplode("products").alias("column", "product")
        )
        .groupBy("row", "column")
        .agg(*(F.sum(name).alias(name) for name in ("product", "n_obs", "n_units")))
        .toArrow()
        .sort_by([("row", "ascending"), ("column", "ascending")])
    )
    if not gram_entries.num_rows:
        return None
    gram, n_obs, n_units = (
        gram_entries[name].to_numpy().reshape(n_days + 2, -1)
        for name in ("product", "n_obs", "n_units")
    )
    day_gram = gram[:-2, :-2]
    cross = gram[:-2, -2:]
    xy_gram = gram[-2:, -2:]
    # Day effects are only identified up to a constant, so partial them out with the pseudo-inverse.
    resid_gram = (
        xy_gram
        - cross.T
        @ np.linalg.pinv(day_gram, rcond=_ZERO_TOLERANCE, hermitian=True)
        @ cross
    )
    if resid_gram[0, 0] <= _ZERO_TOLERANCE * xy_gram[0, 0]:
        return None
    estimate = resid_gram[0, 1] / resid_gram[0, 0]
    return FixedEffectsFit(
        estimate=float(estimate),
        residual_ss=max(0.0, float(resid_gram[1, 1] - estimate * resid_gram[0, 1])),
        n_obs=int(n_obs[:, 0].sum()),
        n_units=int(n_units[0, 0]),
        n_days=int(np.count_nonzero(n_obs[:, 0])),
    )


def _within_unit_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's Gram matrix of day indicators, treatment and outcome, demeaned by unit."""
    for batch in batches:
        present = np.stack(batch["present"])
        variables = np.stack([np.stack(batch["treatment"]), np.stack(batch["outcome"])])
        days_per_unit = present.sum(axis=1, keepdims=True)
        units_per_day = present.sum(axis=0)
        demeaned = present * (
            variables - variables.sum(axis=2, keepdims=True) / days_per_unit
        )
        cross = demeaned.sum(axis=1)
        flattened = demeaned.reshape(2, -1)
        day_gram = np.diag(units_per_day) - present.T @ (present / days_per_unit)
        gram = np.block([[day_gram, cross.T], [cross, flattened @ flattened.T]])
        yield pd.DataFrame(
            {
                "row": range(len(gram)),
                "products": list(gram),
                "n_obs": np.append(units_per_day, [0, 0]).astype(int),
                "n_units": len(batch),
            }
        )
