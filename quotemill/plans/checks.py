"""Data quality checks and health reports for the stored tables and the feed."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.operators import feed_health, quality, reshaping
from quotemill.operators.cleaning import dedupe_bars, valid_quotes
from quotemill.operators.forecasting import union_actuals_and_forecasts
from quotemill.operators.indicators import INDICATOR_COLUMNS, closes
from quotemill.operators.merging import union_tagged
from quotemill.plans.transform import ensure_analytics
from quotemill.settings import PINNED_RUN, RunSettings
from quotemill.sources.inputs import Inputs
from quotemill.sources.scratch import truncate_lineage
from quotemill.sources.sinks import DataQualityError, DataQualityWarning
from quotemill.sources.tables import Warehouse


def enforce_null_checks(report: DataFrame) -> DataFrame:
    """Return the null count report, or raise if any column failed. The report has one row per column."""
    failed_columns = [
        f"{row.table_name}.{row.column_name}"
        for row in report.filter(~F.col("passed")).collect()
    ]
    if failed_columns:
        raise DataQualityError(
            f"nulls in required columns: {', '.join(failed_columns)}"
        )
    return report


def audit_analytics(analytics: DataFrame, prices: DataFrame) -> DataFrame:
    """Run all data tests on a stored analytics table and return the report, with a warning if any failed."""
    report = truncate_lineage(quality.run_analytics_tests(analytics, prices))
    if failed_tests := [
        row.test_name for row in report.filter(~F.col("passed")).collect()
    ]:
        warnings.warn(
            f"the analytics table failed {', '.join(failed_tests)}",
            DataQualityWarning,
            stacklevel=2,
        )
    return report


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Count nulls per column in the bars and in the stored analytics table, which is built only if missing.

    Nulls in a required column raise an error if ``strict``; otherwise they set ``passed`` to false.
    """
    inputs = Inputs(spark, data_dir)
    analytics = _read_stored_analytics(inputs, run, out_dir).select(*INDICATOR_COLUMNS)
    counts_by_table = {
        "stock_prices": quality.null_counts(inputs.prices(), schemas.PRICES.required),
        "indicators": quality.null_counts(analytics, schemas.INDICATORS.required),
    }
    report = union_tagged(counts_by_table, "table_name")
    return enforce_null_checks(truncate_lineage(report)) if strict else report


def check_stored_analytics(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate the stored analytics table as is: required columns, key uniqueness, and consistency with the bars.

    The table is built only if missing.
    """
    inputs = Inputs(spark, data_dir)
    return audit_analytics(
        _read_stored_analytics(inputs, run, out_dir), inputs.prices()
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the bars, the history's current versions, the forecasts and the published table.

    The published table's key omits the model, as charts do, so a date predicted by several models is reported.
    """
    inputs = Inputs(spark, data_dir)
    prices = inputs.prices()
    forecasts = inputs.forecasts()
    keys_by_table = {
        "stock_prices": prices.select("symbol", "trade_date", F.lit("")),
        "stock_snapshot": inputs.history()
        .filter(F.col("valid_to").isNull())
        .select("symbol", "trade_date", F.lit("")),
        "forecasts": forecasts.select("symbol", "ts", "model_name"),
        "final": union_actuals_and_forecasts(
            prices, forecasts, inputs.watchlist()
        ).select("symbol", "ts", "source"),
    }
    key_cols = ("symbol", "key_date", "detail")
    duplicates = {
        table: quality.find_duplicate_keys(df.toDF(*key_cols), key_cols)
        for table, df in keys_by_table.items()
    }
    return union_tagged(duplicates, "table_name")


def check_bar_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored bars with impossible values, such as a high below the low, before they distort the indicators."""
    return quality.find_invalid_bars(Inputs(spark, data_dir).prices())


def price_spikes(
    spark: SparkSession, data_dir: str, size: float = quality.SPIKE_THRESHOLD
) -> DataFrame:
    """List closes that are outliers among nearby bars, such as a misplaced decimal point, with a likely value."""
    bars = quality.with_spikes(closes(Inputs(spark, data_dir).prices()), size)
    return bars.filter(F.col("likely_close").isNotNull())


def frozen_prices(
    spark: SparkSession, data_dir: str, fewest_bars: int = 5
) -> DataFrame:
    """List runs of unchanged closes. They suggest a trading halt or a stale feed, and register as overbought."""
    return quality.find_stale_price_runs(Inputs(spark, data_dir).prices(), fewest_bars)


def compare_quote_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bars whose latest close differs across the feed and the three download formats."""
    inputs = Inputs(spark, data_dir)
    wide_quotes = inputs.wide_quotes()
    sources = {
        "feed": inputs.quote_feed(),
        "files": reshaping.files_to_long(inputs.quote_files()),
        "wide": reshaping.wide_to_long(
            wide_quotes, reshaping.wide_symbols(wide_quotes.columns)
        ),
        "nested": reshaping.nested_to_long(inputs.nested_quotes()),
    }
    bars_by_source = {
        name: dedupe_bars(valid_quotes(quotes)) for name, quotes in sources.items()
    }
    return quality.find_source_conflicts(union_tagged(bars_by_source, "source"))


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trading days missing within each series. Window frames are row-based, so gaps silently widen them."""
    return quality.find_session_gaps(Inputs(spark, data_dir).prices())


def watchlist_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each watchlist symbol's bars are current, stale or missing, and how many days they lag."""
    inputs = Inputs(spark, data_dir)
    return quality.measure_freshness(inputs.prices(), inputs.watchlist())


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resent, invalid, duplicate and retained rows in each delivery."""
    return feed_health.delivery_counts(Inputs(spark, data_dir).quote_feed())


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct symbols and bars fetched per day, and the cumulative count of distinct bars."""
    return feed_health.daily_coverage(Inputs(spark, data_dir).quote_feed())


def approx_hot_symbols(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Estimate the most frequent symbols in the feed, where reducing repeated downloads would save the most."""
    return feed_health.top_fetched_symbols(Inputs(spark, data_dir).quote_feed(), top)


def _read_stored_analytics(
    inputs: Inputs, run: RunSettings, out_dir: str | None
) -> DataFrame:
    """Read the analytics table, even if stale, from ``out_dir`` or else the input directory. Build it if missing."""
    warehouse = Warehouse(inputs.spark, out_dir)
    tables = (
        location.table(schemas.INDICATORS)
        for location in (warehouse, Warehouse(inputs.spark, inputs.folder))
    )
    stored_table = next((table for table in tables if table.is_split()), None)
    return (stored_table or ensure_analytics(inputs, warehouse, run)).read()
