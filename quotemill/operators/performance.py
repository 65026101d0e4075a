"""Price performance: OHLCV resampling, return and risk metrics per symbol, and watchlist returns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.indicators import lag_bars, lead_bars, expanding_window
from quotemill.functions.numbers import simple_return, is_finite, total_volume
from quotemill.operators.indicators import closes
from quotemill.operators.skew import salted_join
from quotemill.operators.watchlists import explode_symbols
from quotemill.schemas import BAR_KEY
from quotemill.sources.scratch import truncate_lineage


def resample(prices: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Roll up daily bars to each grain (``week``, ``month``, ``quarter`` or ``year``) in one aggregation."""

    def when_finite(check_col: str, value_col: str | None = None) -> Column:
        return F.when(is_finite(F.col(check_col)), F.col(value_col or check_col))

    periods = [
        F.struct(
            F.lit(g).alias("grain"), F.trunc("trade_date", g).alias("period_start")
        )
        for g in grains
    ]
    return (
        prices.filter(is_finite(F.col("close")))
        .select("*", F.inline(F.array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            F.min_by("open", when_finite("open", "trade_date")).alias("open"),
            F.max(when_finite("high")).alias("high"),
            F.min(when_finite("low")).alias("low"),
            F.max_by("close", "trade_date").alias("close"),
            total_volume(F.col("volume")).alias("volume"),
            F.count("*").alias("bars"),
        )
    )


def return_and_risk(prices: DataFrame, start_date: date) -> DataFrame:
    """Compute each symbol's total return, daily volatility and maximum drawdown from its positive adjusted closes."""
    price = F.col("adj_close")
    valid_prices = prices.filter(
        (F.col("trade_date") >= start_date) & (price > 0) & is_finite(price)
    )
    returns = valid_prices.withColumns(
        {
            "move": simple_return(price, lag_bars("adj_close")),
            "drawdown": 1 - price / F.max(price).over(expanding_window()),
        }
    )
    return returns.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        simple_return(
            F.max_by(price, "trade_date"), F.min_by(price, "trade_date")
        ).alias("total_return"),
        F.stddev_samp("move").alias("volatility"),
        F.max("drawdown").alias("max_drawdown"),
    )


def find_adjustment_steps(prices: DataFrame, min_step: float) -> DataFrame:
    """Return the bars where the adjustment factor has a persistent relative change of at least ``min_step``.

    The factor (``adj_close / close``) must be stable over the two bars before and the bar after, which rules out bad ticks.
    """
    close = F.col("close")
    adj_close = F.col("adj_close")
    valid_prices = prices.filter(
        (close > 0) & (adj_close > 0) & is_finite(close) & is_finite(adj_close)
    )
    factors = valid_prices.select(*BAR_KEY, (adj_close / close).alias("factor"))
    steps = factors.withColumn(
        "step", simple_return(F.col("factor"), lag_bars("factor"))
    )
    is_stable = (F.abs(lag_bars("step")) < min_step) & (
        F.abs(lead_bars("step")) < min_step
    )
    return (
        steps.withColumn("steady", is_stable)
        .filter(F.col("steady") & (F.abs("step") >= min_step))
        .drop("steady")
    )


def watchlist_returns(settings: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the equal-weighted return and number of advancing symbols for each watchlist setting and day.

    Returns are computed once per symbol. An index fund can appear on most watchlists, so the join is salted to handle skew.
    """
    returns = closes(prices).select(
        *BAR_KEY, simple_return(F.col("close"), lag_bars("close")).alias("move")
    )
    members = truncate_lineage(explode_symbols(settings).select("setting_id", "symbol"))
    return (
        salted_join(
            members,
            returns.filter(F.col("move").isNotNull()),
            "symbol",
            spread_by="setting_id",
        )
        .groupBy("setting_id", "trade_date")
        .agg(
            F.count("*").alias("members"),
            F.count_if(F.col("move") > 0).alias("advancers"),
            F.avg("move").alias("mean_return"),
        )
    )
