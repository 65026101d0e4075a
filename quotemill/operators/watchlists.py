"""Operators for the daily run's watchlist and for per-user settings (symbols, lookback and horizon)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import lookback_bounds
from quotemill.functions.numbers import parse_day_count
from quotemill.functions.text import (
    json_strings,
    normalize_symbol,
    normalize_symbols,
    split_symbols,
)
from quotemill.operators.skew import broadcast_or_skew_safe_lookup
from quotemill.settings import DEFAULT_HORIZON_DAYS, DEFAULT_LOOKBACK_DAYS
from quotemill.sources.scratch import truncate_lineage


def create_watchlist(spark: SparkSession, symbols: str | Sequence[str]) -> DataFrame:
    """Create a watchlist from a list of tickers, a JSON array string or a comma-separated string."""
    if isinstance(symbols, str):
        symbol_array = split_symbols(F.lit(symbols))
    else:
        symbol_array = normalize_symbols(F.lit(list(symbols)).cast("array<string>"))
    return spark.range(0, 1, 1, 1).select(F.explode(symbol_array).alias("symbol"))


def get_watchlist_symbols(watchlist: DataFrame) -> DataFrame:
    """Return the distinct normalized symbols of a raw watchlist."""
    return _normalize_watchlist(watchlist).distinct()


def filter_by_watchlist(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep the rows whose symbol is on the watchlist. Duplicate watchlist entries do not duplicate rows.

    A watchlist can grow with the market, so Spark decides from its size whether to broadcast it.
    """
    return df.join(_normalize_watchlist(watchlist), "symbol", "left_semi").select(
        df.columns
    )


def filter_quotes_by_watchlist(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep the parsed quotes of watchlist symbols. Unlike its bars, a symbol's quotes may not fit in one task."""
    watchlist_symbols = get_watchlist_symbols(watchlist)
    return broadcast_or_skew_safe_lookup(
        quotes, watchlist_symbols, ["symbol"], "(delivery_id, seq)", "left_semi"
    ).select(quotes.columns)


def explode_symbols(settings: DataFrame) -> DataFrame:
    """Return one row per setting and normalized symbol, with a 1-based ``list_position``."""
    other_cols = [name for name in settings.columns if name != "stock_symbols"]
    entries = settings.select(
        *other_cols,
        F.posexplode(split_symbols(F.col("stock_symbols"))).alias("index", "symbol"),
    )
    return entries.select(
        *other_cols, "symbol", (F.col("index") + 1).alias("list_position")
    )


def resolve_settings(settings: DataFrame, as_of: date) -> DataFrame:
    """Parse each setting's lookback and horizon, apply the defaults, and add the date range for valid settings."""
    parsed = settings.select(
        "setting_id",
        "stock_symbols",
        parse_day_count(F.col("lookback_days"), DEFAULT_LOOKBACK_DAYS).alias(
            "lookback_days"
        ),
        parse_day_count(F.col("forecast_horizon_days"), DEFAULT_HORIZON_DAYS).alias(
            "horizon_days"
        ),
    )
    is_valid = F.coalesce(
        (F.col("lookback_days") >= 1) & (F.col("horizon_days") >= 1), F.lit(False)
    )
    start, end = lookback_bounds(as_of, F.col("lookback_days"))
    return parsed.withColumns(
        {
            "is_valid": is_valid,
            "start_date": F.when(is_valid, start),
            "end_date": F.when(is_valid, end),
        }
    )


def aggregate_since(
    entries: DataFrame,
    read_bars_since: Callable[[date], DataFrame],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """For each ``setting_id`` entry, add aggregates over the bars of its ``symbol`` from its ``start_date`` onward.

    Entries are never joined directly to bars. Each series is scanned once, from its latest bar back to the earliest
    requested date, and each distinct start date takes the running aggregates at that point. However many users watch
    a symbol, its window partition has at most two rows per day. The aggregates must ignore rows of nulls.
    """
    entries = truncate_lineage(entries)
    start_dates = entries.select("symbol", "start_date").distinct()
    earliest_starts = start_dates.groupBy("symbol").agg(
        F.min("start_date").alias("earliest")
    )
    bars = read_bars_since(
        entries.agg(F.min("start_date")).first()[0] or date.max
    ).join(earliest_starts, "symbol")
    timeline = bars.filter("trade_date >= earliest").unionByName(
        start_dates, allowMissingColumns=True
    )
    # A lookback includes its start date, so that day's bar sorts before the start date row.
    reverse_window = (
        Window.partitionBy("symbol")
        .orderBy(
            F.coalesce("trade_date", "start_date").desc(),
            F.col("start_date").asc_nulls_first(),
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_aggregates = [
        value.over(reverse_window).alias(name) for name, value in aggregates.items()
    ]
    aggregated = timeline.select("symbol", "start_date", *running_aggregates).filter(
        F.col("start_date").isNotNull()
    )
    return broadcast_or_skew_safe_lookup(
        entries, aggregated, ["symbol", "start_date"], "setting_id", "inner"
    )


def audit_symbol_lists(settings: DataFrame, prices: DataFrame) -> DataFrame:
    """Count, per setting, the entries that would break a JSON-only reader that does not normalize symbols."""
    symbol_array = json_strings(F.col("stock_symbols"))
    entries = (
        settings.select("setting_id", F.explode(symbol_array).alias("symbol"))
        .groupBy("setting_id", "symbol")
        .count()
    )
    stored_symbols = (
        prices.select("symbol").distinct().withColumn("stored", F.lit(True))
    )
    needs_normalization = ~normalize_symbol(F.col("symbol")).eqNullSafe(F.col("symbol"))
    counts = {
        "entries": F.col("count"),
        "repeated_entries": F.col("count") - 1,
        "unclean_entries": F.when(needs_normalization, F.col("count")),
        "unmatched_entries": F.when(F.col("stored").isNull(), F.col("count")),
    }
    counts_per_setting = (
        broadcast_or_skew_safe_lookup(
            entries, stored_symbols, ["symbol"], spread_by="setting_id"
        )
        .groupBy("setting_id")
        .agg(*[F.sum(count).alias(name) for name, count in counts.items()])
    )
    return (
        settings.select("setting_id", symbol_array.isNotNull().alias("is_json_array"))
        .join(counts_per_setting, "setting_id", "left")
        .withColumns(
            {
                name: F.when(F.col("is_json_array"), F.coalesce(name, F.lit(0)))
                for name in counts
            }
        )
    )


def _normalize_watchlist(watchlist: DataFrame) -> DataFrame:
    return watchlist.select(normalize_symbol(F.col("symbol")).alias("symbol")).filter(
        F.col("symbol").isNotNull()
    )
