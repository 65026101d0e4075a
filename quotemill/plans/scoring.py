"""Forecast evaluation and reporting jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import forecasting, scoring
from quotemill.operators.merging import union_tagged
from quotemill.operators.trend import backtest_trends
from quotemill.operators.watchlists import filter_by_watchlist
from quotemill.settings import PINNED_RUN, RunSettings
from quotemill.sources.inputs import Inputs

BACKTEST_ORIGINS = tuple(date(2025, month, 1) for month in range(1, 10))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for stored forecasts against actual closes, by model and lead time."""
    inputs = Inputs(spark, data_dir)
    return scoring.compute_accuracy_by_lead_time(inputs.forecasts(), inputs.prices())


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    origins: Sequence[date] = BACKTEST_ORIGINS,
) -> DataFrame:
    """Backtest the trend forecast at each origin date against a naive last-close baseline."""
    start = min(origins) - timedelta(run.lookback_days)
    end = max(origins) + timedelta(run.horizon_days)
    return backtest_trends(
        Inputs(spark, data_dir).prices(start, end),
        origins,
        run.lookback_days,
        run.horizon_days,
    )


def best_model_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each symbol's most accurate stored model, scoring all models on the same dates for a fair comparison."""
    inputs = Inputs(spark, data_dir)
    return scoring.select_best_models(inputs.forecasts(), inputs.prices())


def forecast_migration_gap(
    spark: SparkSession, data_dir: str, run: RunSettings = PINNED_RUN
) -> DataFrame:
    """Measure how each watchlist symbol's forecast would change if each built-in method replaced the external model.

    A hosted model cannot be reproduced from its output, so the difference is reported explicitly.
    """
    inputs = Inputs(spark, data_dir)
    bars = forecasting.select_training_data(
        inputs.prices(run.start_date), inputs.watchlist(), run.start_date
    )
    forecasts_by_method = {
        method: forecasting.forecast(
            forecasting.fit_forecaster(bars, method, run.as_of), run.horizon_days
        )
        for method in forecasting.METHODS
    }
    external_forecasts = forecasting.label_model_output(
        inputs.model_output(), "outside"
    )
    return scoring.compare_with_external_forecasts(
        union_tagged(forecasts_by_method, "method"), external_forecasts
    )


def forecast_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the furthest-dated forecast with the latest close for each watchlist symbol and model."""
    inputs = Inputs(spark, data_dir)
    return filter_by_watchlist(
        scoring.compute_forecast_outlook(inputs.forecasts(), inputs.prices()),
        inputs.watchlist(),
    )


def continuous_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chart series per watchlist symbol: actual closes, then the latest forecast for each later date."""
    inputs = Inputs(spark, data_dir)
    return filter_by_watchlist(
        scoring.extend_prices_with_forecasts(inputs.prices(), inputs.forecasts()),
        inputs.watchlist(),
    )
