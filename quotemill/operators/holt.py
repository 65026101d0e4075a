"""Damped-trend exponential smoothing (Gardner and McKenzie, 1985), and automatic model selection built on it.

Each bar is one time step. The level is initialised to the first close and the trend to zero. Every later bar
updates both by a fraction of the one-step-ahead error.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.quality import with_spikes
from quotemill.operators.series import SeriesBlock, reduce_series
from quotemill.schemas import BAR_KEY


class SmoothingParams(NamedTuple):
    """Smoothing factors for the level (``alpha``) and trend (``beta``), and the trend damping factor (``phi``)."""

    alpha: float
    beta: float
    phi: float


DEFAULT_SMOOTHING = SmoothingParams(alpha=0.8, beta=0.1, phi=0.9)
SMOOTHING_GRID = tuple(
    SmoothingParams(*c)
    for c in product((0.2, 0.5, 0.8, 1.0), (0.05, 0.1, 0.3), (0.8, 0.9, 0.98))
)

_TIE_TOLERANCE = 1e-9


def fit_damped_holt(
    bars: DataFrame, candidates: Sequence[SmoothingParams] = (DEFAULT_SMOOTHING,)
) -> DataFrame:
    """Return the candidate with the lowest one-step-ahead ``rmse`` per series, with its final ``level`` and ``trend``.

    All candidates are evaluated in one pass. Ties are broken by the smallest alpha, then beta, then phi.
    """
    kernel = partial(_fit_holt_block, grid=np.array(sorted(candidates)))
    return reduce_series(
        bars.select(*BAR_KEY, "close"),
        kernel,
        ["alpha", "beta", "phi", "rmse", "level", "trend"],
    )


def fit_automatic(bars: DataFrame) -> DataFrame:
    """Select a tuned damped Holt model or a linear trend for each series, by lowest one-step-ahead RMSE.

    Isolated bad ticks are first replaced by the local median, as a single outlier would otherwise dominate the
    selection. The tie tolerance is relative, so selection does not depend on the price level. A linear fit is
    stored as an undamped trend.
    """
    cleaned = with_spikes(bars).select(
        *BAR_KEY, F.coalesce("likely_close", "close").alias("close")
    )
    kernel = partial(_select_best_model, grid=np.array(sorted(SMOOTHING_GRID)))
    fits = reduce_series(cleaned, kernel, ["level", "trend", "phi"])
    return fits.withColumn(
        "method", F.when(F.col("phi") == 1, "linear_trend").otherwise("damped_holt")
    )


def _fit_holt_block(
    block: SeriesBlock, grid: np.ndarray, relative_tie: bool = False
) -> list[np.ndarray]:
    """Grid-search the smoothing parameters for each series. State arrays have shape ``(n_series, n_candidates)``."""
    alpha, beta, phi = grid.T
    close = block.values("close")
    level = np.repeat(close[block.starts, None], len(grid), axis=1)
    trend = np.zeros_like(level)
    sse = np.zeros_like(level)
    for _, active, rows in block.steps():
        damped_trend = phi * trend[active]
        forecast = level[active] + damped_trend
        error = close[rows, None] - forecast
        level[active] = forecast + alpha * error
        trend[active] = damped_trend + alpha * beta * error
        sse[active] += error * error
    rmse = np.sqrt(sse / (block.lengths[:, None] - 1))
    min_rmse = np.fmin.reduce(rmse, axis=1, keepdims=True)
    best = np.argmax(
        rmse <= min_rmse + _TIE_TOLERANCE * (min_rmse if relative_tie else 1), axis=1
    )
    best_index = np.arange(len(best)), best
    return [*grid[best].T, rmse[best_index], level[best_index], trend[best_index]]


def _select_best_model(block: SeriesBlock, grid: np.ndarray) -> list[np.ndarray]:
    _, _, phi, rmse, level, trend = _fit_holt_block(block, grid, relative_tie=True)
    linear_rmse, linear_level, slope = _fit_linear_block(block)
    use_linear = linear_rmse < rmse * (1 - _TIE_TOLERANCE)
    return [
        np.where(use_linear, linear_level, level),
        np.where(use_linear, slope, trend),
        np.where(use_linear, 1.0, phi),
    ]


def _fit_linear_block(block: SeriesBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit a least-squares line per series and return its one-step-ahead RMSE, last fitted value and slope.

    Each close is predicted from a fit on the preceding closes. The initial slope is zero, as in the Holt model.
    """
    day, close = block.days(), block.values("close")
    mean_day = day[block.starts]
    mean_close = close[block.starts]
    slope, sxx, sxy, sse = np.zeros((4, len(block.starts)))
    for n_seen, active, rows in block.steps():
        x = day[rows] - mean_day[active]
        y = close[rows] - mean_close[active]
        sse[active] += (y - slope[active] * x) ** 2
        mean_day[active] += x / (n_seen + 1)
        mean_close[active] += y / (n_seen + 1)
        sxx[active] += x * x * n_seen / (n_seen + 1)
        sxy[active] += x * y * n_seen / (n_seen + 1)
        slope[active] = sxy[active] / sxx[active]
    level = mean_close + slope * (day[block.starts + block.lengths - 1] - mean_day)
    return np.sqrt(sse / (block.lengths - 1)), level, slope
