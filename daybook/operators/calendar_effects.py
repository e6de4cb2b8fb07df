"""Regression models of daily volume on calendar attributes.

Spark aggregates the days into one cell per combination of attributes. The number of cells is
bounded by the calendar, regardless of the number of fact rows, so the coefficients are solved on
the driver with numpy. A fitted model is a column expression that Spark can evaluate on any days.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARGIN_TOLERANCE = 1e-10
ROUNDING_ERROR = 1e-14
MAX_NEWTON_STEPS = 500


def fit_multiplicative(
    days: DataFrame, volume_col: str, factors: Sequence[Column]
) -> Column:
    """Fit the expected volume as a product of one effect per factor.

    This is a Poisson log-linear model: expected and observed volume have the same total at every
    level of every factor. Levels with no volume get an effect of 0.
    """
    values, day_counts, totals = _aggregate_cells(days, volume_col, factors)
    levels = [np.unique(column[totals > 0]) for column in values.T]
    design = _one_hot_encode(values, levels)
    is_active = design.sum(axis=1) == len(factors)
    if not is_active.any():
        return F.lit(0.0)
    effects = _fit_poisson(design[is_active], day_counts[is_active], totals[is_active])
    return F.exp(_sum_effects(factors, levels, effects, otherwise=-np.inf))


def fit_linear(
    days: DataFrame, volume_col: str, trend: Column, factors: Sequence[Column]
) -> Column:
    """Fit a least-squares model with an intercept, a trend and one effect per factor level.

    Levels not seen in training are treated as the factor's lowest (reference) level.
    """
    values, day_counts, totals = _aggregate_cells(days, volume_col, [trend, *factors])
    levels = [np.unique(column)[1:] for column in values.T[1:]]
    indicators = _one_hot_encode(values[:, 1:], levels)
    design = np.column_stack([np.ones(len(values)), values[:, 0], indicators])
    intercept, slope, *effects = _fit_weighted_least_squares(
        design, totals / day_counts, day_counts
    ).tolist()
    return (
        intercept
        + slope * trend
        + _sum_effects(factors, levels, effects, otherwise=0.0)
    )


def _aggregate_cells(
    days: DataFrame, volume_col: str, attributes: Sequence[Column]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted attribute combinations with their day counts and total volumes."""
    group_cols = [
        attribute.cast("bigint").alias(f"_{i}")
        for i, attribute in enumerate(attributes)
    ]
    rows = days.groupBy(*group_cols).agg(F.count("*"), F.sum(volume_col)).collect()
    cells = np.array(sorted(rows), dtype=np.int64)
    return cells[:, :-2], cells[:, -2], cells[:, -1]


def _one_hot_encode(values: np.ndarray, levels: Sequence[np.ndarray]) -> np.ndarray:
    matches = [
        column[:, None] == factor_levels
        for column, factor_levels in zip(values.T, levels)
    ]
    return np.hstack(matches, dtype=float)


def _fit_weighted_least_squares(
    design: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    sqrt_weights = np.sqrt(weights)
    return np.linalg.lstsq(
        design * sqrt_weights[:, None], target * sqrt_weights, rcond=None
    )[0]


def _fit_poisson(
    design: np.ndarray, exposure: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Fit log effects with Newton steps, damped so no cell grows by more than a factor of e."""
    margins = design.T @ totals
    # Scale each level by its own total so that a high-volume day does not dominate small levels.
    scaled = design / np.sqrt(margins)
    effects = _fit_weighted_least_squares(
        design, np.log((totals + 0.5) / exposure), totals + 0.5
    )
    for _ in range(MAX_NEWTON_STEPS):
        expected = exposure * np.exp(design @ effects)
        residuals = 1 - design.T @ expected / margins
        residuals[np.abs(residuals) < ROUNDING_ERROR] = 0
        if np.abs(residuals).max() <= MARGIN_TOLERANCE:
            return effects
        hessian = scaled.T @ (scaled * expected[:, None])
        step = np.linalg.lstsq(hessian, residuals * np.sqrt(margins), rcond=None)[0]
        effects = effects + step / np.sqrt(margins) / max(1.0, (scaled @ step).max())
    raise ArithmeticError(
        f"calendar effects did not settle in {MAX_NEWTON_STEPS} steps"
    )


def _sum_effects(
    factors: Sequence[Column],
    levels: Sequence[np.ndarray],
    effects: Sequence[float],
    otherwise: float,
) -> Column:
    per_factor = np.split(
        np.asarray(effects),
        np.cumsum([len(factor_levels) for factor_levels in levels])[:-1],
    )
    total = F.lit(0.0)
    for factor, factor_levels, factor_effects in zip(factors, levels, per_factor):
        effect = F.map_from_arrays(F.lit(factor_levels), F.lit(factor_effects))[
            factor.cast("bigint")
        ]
        total = total + F.coalesce(effect, F.lit(otherwise))
    return total
