"""Technical indicators as window expressions, partitioned by symbol and ordered by trade date.

Periods are measured in bars, not days, and the first bars of a series use partial frames. All expressions share
one window, so any combination costs one shuffle and one sort. A symbol has at most one bar per day, so
window partition size is bounded by the date range regardless of table size.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.numbers import sign_with_tolerance

AVERAGE_BARS = 20
MOMENTUM_BARS = 10
RSI_BARS = 14
OVERBOUGHT = 70.0
OVERSOLD = 30.0


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def trailing_window(bars: int) -> WindowSpec:
    """Return a window over the current bar and up to ``bars - 1`` preceding bars."""
    if bars < 1:
        raise ValueError(f"a frame needs at least 1 bar, not {bars}")
    return symbol_window().rowsBetween(1 - bars, Window.currentRow)


def expanding_window() -> WindowSpec:
    """Return a window over the current bar and all preceding bars."""
    return symbol_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def bar_number() -> Column:
    """Return the 1-based row number of each bar within its symbol."""
    return F.row_number().over(symbol_window())


def lag_bars(column: str, bars: int = 1) -> Column:
    """Return the column's value ``bars`` rows earlier, or null if there is no such row."""
    return F.lag(column, bars).over(symbol_window())


def lead_bars(column: str, bars: int = 1) -> Column:
    """Return the column's value ``bars`` rows later, or null if there is no such row."""
    return F.lead(column, bars).over(symbol_window())


def moving_average(column: str = "close", bars: int = AVERAGE_BARS) -> Column:
    """Compute the simple moving average over the trailing window. The column must not contain nulls."""
    return F.sum(column).over(trailing_window(bars)) / F.least(
        bar_number(), F.lit(bars)
    )


def price_momentum(bars: int = MOMENTUM_BARS) -> Column:
    """Compute momentum as the difference (not the ratio) between the close and the close ``bars`` rows earlier."""
    return F.col("close") - lag_bars("close", bars)


def price_change() -> Column:
    """Compute the change from the previous close, which is null for a symbol's first bar."""
    return price_momentum(1)


def gain_loss(change: Column) -> tuple[Column, Column]:
    """Split a price change into a gain and an absolute loss. Both are 0 if the change is null."""
    return F.when(change > 0, change).otherwise(0.0), F.when(
        change < 0, -change
    ).otherwise(0.0)


def rsi(gains: Column, losses: Column) -> Column:
    """Compute the relative strength index from total or mean gains and losses. RSI is 100 when losses are zero."""
    return F.when(losses == 0, 100.0).otherwise(100.0 * (gains / (gains + losses)))


def indicators_from_closes(closes: Column) -> dict[str, Column]:
    """Compute a bar's close and indicators from an array of its current and preceding closes, newest first."""

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

    ma_closes = F.slice(closes, 1, AVERAGE_BARS)
    changes = F.zip_with(
        F.slice(closes, 1, RSI_BARS),
        F.slice(closes, 2, RSI_BARS),
        lambda curr, prev: curr - prev,
    )
    gains = array_sum(F.transform(changes, lambda change: gain_loss(change)[0]))
    losses = array_sum(F.transform(changes, lambda change: gain_loss(change)[1]))
    return {
        "close": closes[0],
        "ma_20": array_sum(ma_closes) / F.size(ma_closes),
        "price_momentum": closes[0] - F.get(closes, MOMENTUM_BARS),
        "rsi_14": rsi(gains, losses),
    }


def rsi_zone(
    strength: Column, high: float = OVERBOUGHT, low: float = OVERSOLD
) -> Column:
    """Classify RSI as ``overbought`` (strictly above ``high``), ``oversold`` (strictly below ``low``) or ``neutral``."""
    is_overbought = sign_with_tolerance(strength - high) > 0
    is_oversold = sign_with_tolerance(strength - low) < 0
    return (
        F.when(is_overbought, "overbought")
        .when(is_oversold, "oversold")
        .otherwise("neutral")
    )
