"""Indicator-based signals: moving average crossovers, RSI episodes, market breadth and forward returns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions import indicators as I
from quotemill.functions.dates import lookback_bounds
from quotemill.functions.numbers import simple_return, sign_with_tolerance
from quotemill.operators.indicators import (
    closes,
    closes_since,
    indicator_rows,
    with_indicators,
)
from quotemill.operators.skew import exact_median
from quotemill.operators.watchlists import (
    aggregate_since,
    explode_symbols,
    resolve_settings,
    filter_by_watchlist,
)
from quotemill.schemas import BAR_KEY
from quotemill.sources.scratch import truncate_lineage, staged

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def with_rsi_zones(
    prices: DataFrame, overbought: float = I.OVERBOUGHT, oversold: float = I.OVERSOLD
) -> DataFrame:
    """Return the bars with price changes, indicators and the RSI ``zone`` added."""
    return with_indicators(closes(prices)).withColumn(
        "zone", I.rsi_zone(F.col("rsi_14"), overbought, oversold)
    )


def filter_symbol_dates(
    prices: DataFrame, watchlist: DataFrame, start: date, end: date
) -> DataFrame:
    """Return indicator rows for the watchlist symbols from ``start`` to ``end``, inclusive.

    Other symbols and later bars are filtered at the scan. Earlier bars are shuffled only if a window frame needs them.
    """
    filtered_prices = filter_by_watchlist(
        prices.filter(F.col("trade_date") <= end), watchlist
    )
    return indicator_rows(closes_since(filtered_prices, start)).filter(
        F.col("trade_date") >= start
    )


def crossovers(prices: DataFrame) -> DataFrame:
    """Return bars where the close crosses ``ma_20``. Only touching the average does not count as a crossover."""
    with_side = (
        indicator_rows(prices)
        .withColumn("side", sign_with_tolerance(F.col("close") - F.col("ma_20")))
        .filter(F.col("side") != 0)
    )
    crossings = with_side.withColumn("side_before", I.lag_bars("side")).filter(
        F.col("side") != F.col("side_before")
    )
    direction = F.when(F.col("side") > 0, "up").otherwise("down")
    return crossings.select(*BAR_KEY, direction.alias("direction"), "close", "ma_20")


def zone_episodes(prices: DataFrame) -> DataFrame:
    """Return each run of consecutive overbought or oversold bars, with its length and most extreme RSI."""
    numbered = closes(prices).withColumns(
        {"bar": I.bar_number(), "is_last": I.lead_bars("trade_date").isNull()}
    )
    signals = (
        with_indicators(numbered)
        .withColumn("zone", I.rsi_zone(F.col("rsi_14")))
        .filter(F.col("zone") != "neutral")
    )
    is_same_run = (I.lag_bars("bar") == F.col("bar") - 1) & (
        I.lag_bars("zone") == F.col("zone")
    )
    with_run_starts = signals.withColumn(
        "begins", F.when(is_same_run, None).otherwise(F.col("trade_date"))
    )
    runs = with_run_starts.withColumn(
        "start_date", F.max("begins").over(I.expanding_window())
    )
    episodes = runs.groupBy("symbol", "start_date", "zone").agg(
        F.max("trade_date").alias("end_date"),
        F.count("*").alias("bars"),
        F.when(F.col("zone") == "overbought", F.max("rsi_14"))
        .otherwise(F.min("rsi_14"))
        .alias("extreme_rsi"),
        F.bool_or("is_last").alias("ongoing"),
    )
    return episodes.select(
        "symbol", "start_date", "end_date", "zone", "bars", "extreme_rsi", "ongoing"
    )


def simulate_rsi_trades(prices: DataFrame) -> DataFrame:
    """Backtest buying when oversold and selling when overbought, filling at the next bar's close if it is positive.

    A position is open if and only if the last valid signal was a buy, so trades occur where the signal changes.
    """
    entry_cols = {
        "bar": I.bar_number(),
        "entry_date": I.lead_bars("trade_date"),
        "entry_close": I.lead_bars("close"),
    }
    with_zone = with_indicators(closes(prices).withColumns(entry_cols)).withColumn(
        "zone", I.rsi_zone(F.col("rsi_14"))
    )
    signals = with_zone.filter(
        (F.col("zone") != "neutral") & (F.col("entry_close") > 0)
    )
    transitions = signals.withColumn(
        "before", F.coalesce(I.lag_bars("zone"), F.lit("overbought"))
    ).filter("zone != before")
    exit_cols = {
        "exit_date": I.lead_bars("entry_date"),
        "exit_close": I.lead_bars("entry_close"),
    }
    trades = transitions.withColumns(
        exit_cols | {"bars_held": (I.lead_bars("bar") - F.col("bar")).cast("long")}
    )
    trade_return = (F.col("exit_close") / F.col("entry_close") - 1).alias(
        "trade_return"
    )
    return trades.filter("zone = 'oversold'").select(
        "symbol", "entry_date", "entry_close", *exit_cols, "bars_held", trade_return
    )


def summarize_charts(
    settings: DataFrame, load_analytics: Callable[[date], DataFrame], as_of: date
) -> DataFrame:
    """Summarize chart metrics per setting and symbol. ``load_analytics`` returns stored rows from a date onward."""
    valid_settings = resolve_settings(settings, as_of).filter(
        F.col("lookback_days") >= 1
    )
    start, _ = lookback_bounds(as_of, F.col("lookback_days"))
    metrics = {
        "points": F.count("trade_date"),
        "last_date": F.max("trade_date"),
        "above_ma": F.count_if(
            sign_with_tolerance(F.col("close") - F.col("ma_20")) > 0
        ),
        **{
            name: F.count_if(I.rsi_zone(F.col("rsi_14")) == name)
            for name in ("overbought", "oversold")
        },
    }
    entries = explode_symbols(valid_settings).select(
        "setting_id", "symbol", start.alias("start_date")
    )
    return (
        aggregate_since(entries, load_analytics, metrics)
        .filter("points > 0")
        .select("setting_id", "symbol", *metrics)
    )


def compute_market_breadth(prices: DataFrame) -> DataFrame:
    """Count each day's advancers, decliners, symbols above their moving average, and symbols in each extreme RSI zone."""
    return (
        with_rsi_zones(prices)
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("symbols"),
            F.count_if(F.col("price_change") > 0).alias("advancers"),
            F.count_if(F.col("price_change") < 0).alias("decliners"),
            F.count_if(sign_with_tolerance(F.col("close") - F.col("ma_20")) > 0).alias(
                "above_ma"
            ),
            *[
                F.count_if(F.col("zone") == zone).alias(zone)
                for zone in ("overbought", "oversold")
            ],
        )
    )


def get_top_momentum_symbols(prices: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` symbols per day, ranked by momentum relative to the base price.

    Each task keeps only its local top N per day before the shuffle, so no task has to process a full day's rows.
    """
    with_base = (
        closes(prices)
        .withColumn("base", I.lag_bars("close", I.MOMENTUM_BARS))
        .filter(F.col("base") > 0)
    )
    momentum = F.col("close") - F.col("base")
    with_momentum = with_base.withColumns(
        {"price_momentum": momentum, "momentum_ratio": momentum / F.col("base")}
    )
    rank_window = Window.partitionBy("trade_date").orderBy(
        F.round("momentum_ratio", 9).desc(), "symbol"
    )
    top_symbols = with_momentum.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    return top_symbols.select(
        "trade_date", "place", "symbol", "price_momentum", "momentum_ratio"
    )


def compute_forward_returns_by_zone(
    prices: DataFrame, bars_ahead: Sequence[int]
) -> DataFrame:
    """Compute the mean and exact median forward return, and the share of positive returns, per RSI zone and horizon."""
    with_future_closes = closes(prices).withColumns(
        {f"close_{n}": I.lead_bars("close", n) for n in bars_ahead}
    )
    zone = I.rsi_zone(F.col("rsi_14")).alias("zone")
    returns = [
        simple_return(F.col(f"close_{n}"), F.col("close")).alias(f"return_{n}")
        for n in bars_ahead
    ]
    per_horizon = [
        F.struct(F.lit(n).alias("bars_ahead"), F.col(f"return_{n}").alias("outcome"))
        for n in bars_ahead
    ]
    keys = ["zone", "bars_ahead"]
    with staged(with_indicators(with_future_closes).select(zone, *returns)) as bars:
        samples = bars.select("zone", F.inline(F.array(*per_horizon))).filter(
            F.col("outcome").isNotNull()
        )
        summary = samples.groupBy(*keys).agg(
            F.count("*").alias("cases"),
            F.avg("outcome").alias("mean_return"),
            F.avg((F.col("outcome") > 0).cast("int")).alias("up_share"),
        )
        report = summary.join(
            exact_median(samples, keys, "outcome"), keys
        ).withColumnRenamed("median", "median_return")
        return truncate_lineage(
            report.select(*keys, "cases", "mean_return", "median_return", "up_share")
        )


def compute_monthly_rsi_percentiles(analytics: DataFrame) -> DataFrame:
    """Compute the bar count and approximate 5th, 50th and 95th RSI percentiles per month."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx(
        "rsi_14", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    monthly = analytics.groupBy(
        F.trunc("trade_date", "month").alias("month_start")
    ).agg(F.count("*").alias("bars"), estimates.alias("estimates"))
    return monthly.withColumns(
        {name: F.col("estimates")[i] for i, name in enumerate(quantiles)}
    ).drop("estimates")
