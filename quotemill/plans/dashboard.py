"""Queries for dashboard charts and stock screeners.

Chart queries read the analytics table when it is up to date. Otherwise they compute the same rows from the price bars.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.indicators import rsi_zone
from quotemill.operators import performance, signals
from quotemill.operators.indicators import (
    INDICATOR_COLUMNS,
    indicator_rows,
    latest_indicator_rows,
)
from quotemill.operators.merging import deduplicate_by_max
from quotemill.operators.watchlists import filter_by_watchlist
from quotemill.schemas import BAR_KEY
from quotemill.settings import PINNED_RUN, RunSettings
from quotemill.sources.inputs import Inputs


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist symbol's closes and 20-bar moving average for the price chart."""
    inputs = Inputs(spark, data_dir)
    return filter_by_watchlist(
        _read_or_compute_indicators(inputs), inputs.watchlist()
    ).select(*BAR_KEY, "close", "ma_20")


def rsi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's RSI and zone (overbought above 70, oversold below 30, or neutral) for the momentum chart."""
    return _read_or_compute_indicators(Inputs(spark, data_dir)).select(
        *BAR_KEY, "rsi_14", rsi_zone(F.col("rsi_14")).alias("zone")
    )


def dashboard_filter(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 7, 1),
    end: date = date(2025, 8, 29),
) -> DataFrame:
    """Return indicators for watchlist symbols within a date range. The range does not affect indicator values."""
    inputs = Inputs(spark, data_dir)
    if table := inputs.current_analytics():
        return filter_by_watchlist(
            table.read(start=start, end=end), inputs.watchlist()
        ).select(*INDICATOR_COLUMNS)
    return signals.filter_symbol_dates(
        inputs.prices(end=end), inputs.watchlist(), start, end
    )


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest close, regardless of age, with its indicators and RSI zone for screening."""
    inputs = Inputs(spark, data_dir)
    if table := inputs.current_analytics():
        latest_df = deduplicate_by_max(
            table.read().select(*INDICATOR_COLUMNS), ["symbol"], "trade_date"
        )
        return latest_df.withColumn("zone", rsi_zone(F.col("rsi_14")))
    return latest_indicator_rows(inputs.prices())


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a close crossed above or below its 20-bar moving average."""
    return signals.crossovers(Inputs(spark, data_dir).prices())


def rsi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive overbought or oversold bars into episodes, for chart shading or listing ongoing episodes."""
    return signals.zone_episodes(Inputs(spark, data_dir).prices())


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of symbols that are advancing, declining, above moving average, overbought or oversold."""
    return signals.compute_market_breadth(Inputs(spark, data_dir).prices())


def momentum_leaders(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each day's top symbols by 10-bar momentum, normalized by price so low-priced symbols are comparable."""
    return signals.get_top_momentum_symbols(Inputs(spark, data_dir).prices(), top)


def resample_bars(
    spark: SparkSession, data_dir: str, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to coarser grains (weekly and monthly by default) for long-range charts."""
    return performance.resample(Inputs(spark, data_dir).prices(), grains)


def lookback_performance(
    spark: SparkSession, data_dir: str, run: RunSettings = PINNED_RUN
) -> DataFrame:
    """Compute each symbol's return, volatility and maximum drawdown from adjusted closes in the lookback window."""
    return performance.return_and_risk(
        Inputs(spark, data_dir).prices(run.start_date), run.start_date
    )


def adjustment_events(
    spark: SparkSession, data_dir: str, smallest: float = 0.002
) -> DataFrame:
    """Infer dividends and splits from adjusted closes to annotate charts, since indicators use unadjusted closes."""
    return performance.find_adjustment_steps(Inputs(spark, data_dir).prices(), smallest)


def rsi_zone_returns(
    spark: SparkSession, data_dir: str, bars_ahead: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Compute forward returns by RSI zone to evaluate the signal's predictive value."""
    return signals.compute_forward_returns_by_zone(
        Inputs(spark, data_dir).prices(), bars_ahead
    )


def rsi_trade_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying when oversold and selling when overbought, listing each trade and its return."""
    return signals.simulate_rsi_trades(Inputs(spark, data_dir).prices())


def approx_rsi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly RSI quantiles across all symbols, to show how rarely RSI reaches 30 or 70."""
    return signals.compute_monthly_rsi_percentiles(
        _read_or_compute_indicators(Inputs(spark, data_dir))
    )


def _read_or_compute_indicators(inputs: Inputs) -> DataFrame:
    table = inputs.current_analytics()
    return table.read() if table else indicator_rows(inputs.prices())
