"""Recursive indicators: each value depends on the whole series before it."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.indicators import RSI_BARS, rsi
from quotemill.operators.indicators import closes, with_indicators
from quotemill.operators.series import SeriesBlock, map_bars
from quotemill.schemas import BAR_KEY


def macd(
    prices: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference ``macd``, and its signal line."""

    def kernel(block: SeriesBlock) -> list[np.ndarray]:
        fast_ema, slow_ema = (
            _exponential_moving_average(block, block.values("close"), length)
            for length in (fast, slow)
        )
        return [
            fast_ema,
            slow_ema,
            fast_ema - slow_ema,
            _exponential_moving_average(block, fast_ema - slow_ema, signal),
        ]

    return map_bars(
        closes(prices), kernel, [f"ema_{fast}", f"ema_{slow}", "macd", "macd_signal"]
    )


def smoothed_rsi(prices: DataFrame, length: int = RSI_BARS) -> DataFrame:
    """Compute ``wilder_rsi``, using Wilder's smoothing (1978), alongside the simple-average ``rsi_14``.

    It is seeded with the simple averages of the first ``length`` changes, and is null before that.
    """
    bars = with_indicators(closes(prices)).select(*BAR_KEY, "gain", "loss", "rsi_14")
    averages = map_bars(
        bars, partial(_wilder_averages, length=length), ["rsi_14", "gain", "loss"]
    )
    return averages.select(
        *BAR_KEY, "rsi_14", rsi(F.col("gain"), F.col("loss")).alias("wilder_rsi")
    )


def _exponential_moving_average(
    block: SeriesBlock, values: np.ndarray, length: int
) -> np.ndarray:
    ema = values.copy()
    for _, _, indices in block.steps():
        previous_ema = ema[indices - 1]
        ema[indices] = previous_ema + 2 / (length + 1) * (
            values[indices] - previous_ema
        )
    return ema


def _wilder_averages(block: SeriesBlock, length: int) -> list[np.ndarray]:
    changes = np.column_stack([block.values("gain"), block.values("loss")])
    averages = np.full(changes.shape, np.nan)
    for position, _, indices in block.steps():
        if position == length:
            averages[indices] = (
                sum(changes[indices - lag] for lag in range(length)) / length
            )
        elif position > length:
            averages[indices] = (
                (length - 1) * averages[indices - 1] + changes[indices]
            ) / length
    return [block.values("rsi_14"), averages[:, 0], averages[:, 1]]
