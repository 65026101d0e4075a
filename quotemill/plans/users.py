"""Per-user jobs: process all users in one batch, each with their own symbols, lookback and horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import performance, signals, trend, watchlists
from quotemill.plans.transform import ensure_analytics
from quotemill.settings import PINNED_RUN, RunSettings
from quotemill.sources.inputs import Inputs
from quotemill.sources.tables import Warehouse


def parse_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each user's JSON or comma-separated watchlist into normalized symbols with their list positions."""
    return watchlists.explode_symbols(
        Inputs(spark, data_dir).user_settings().select("setting_id", "stock_symbols")
    )


def resolve_run_settings(
    spark: SparkSession, data_dir: str, run: RunSettings = PINNED_RUN
) -> DataFrame:
    """Apply defaults to each user's lookback and horizon, validate them, and derive the date range to fetch."""
    return watchlists.resolve_settings(
        Inputs(spark, data_dir).user_settings(), run.as_of
    ).drop("stock_symbols")


def check_watchlist_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit watchlists for input that a stricter tool would reject, double-count or silently fail to join to prices."""
    inputs = Inputs(spark, data_dir)
    return watchlists.audit_symbol_lists(inputs.user_settings(), inputs.prices())


def watchlist_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equal-weighted daily return of each user's watchlist over the symbols that traded that day."""
    inputs = Inputs(spark, data_dir)
    return performance.watchlist_returns(inputs.user_settings(), inputs.prices())


def serve_dashboards(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Summarize each user's price and momentum charts from the analytics table, rebuilding it if needed."""
    inputs = Inputs(spark, data_dir)
    table = ensure_analytics(inputs, Warehouse(spark, out_dir), run)
    return signals.summarize_charts(
        inputs.user_settings(),
        lambda start_date: table.read(start=start_date),
        run.as_of,
    )


def forecasts_per_setting(
    spark: SparkSession, data_dir: str, run: RunSettings = PINNED_RUN
) -> DataFrame:
    """Compute each user's trend forecast, fitting once per distinct symbol and lookback."""
    inputs = Inputs(spark, data_dir)
    return trend.forecast_per_setting(
        inputs.user_settings(), inputs.prices(), run.as_of
    )


def forecast_run_status(
    spark: SparkSession, data_dir: str, run: RunSettings = PINNED_RUN
) -> DataFrame:
    """Report whether each user's forecast can run, with the reason if it cannot."""
    inputs = Inputs(spark, data_dir)
    return trend.check_readiness_per_setting(
        inputs.user_settings(), inputs.prices(), run.as_of
    )
