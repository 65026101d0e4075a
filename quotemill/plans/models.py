"""Model training jobs: per-symbol models, and pooled models evaluated on a time-based holdout."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.operators import forecasting, holt, learning, trend
from quotemill.operators.watchlists import get_watchlist_symbols
from quotemill.settings import PINNED_RUN, RunSettings
from quotemill.sources.inputs import Inputs
from quotemill.sources.sinks import materialize_table
from quotemill.sources.tables import Table, Warehouse

# Pooled models are trained on bars before this date and evaluated on the rest.
HOLDOUT_START = date(2025, 7, 1)


def save_weights(weights: learning.Weights, table: Table) -> None:
    """Overwrite a pooled model's saved weights."""
    terms = [
        F.struct(F.lit(term).alias("term"), F.lit(weight).alias("weight"))
        for term, weight in weights.items()
    ]
    materialize_table(
        table.spark.range(0, 1, 1, 1).select(F.inline(F.array(*terms))), table
    )


def load_weights(table: Table) -> learning.Weights:
    """Collect a pooled model's saved weights to the driver. The table is small, with one row per term."""
    return dict(table.read().collect())


def fit_trend_models(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit and save a linear trend for each watchlist symbol, with a status that flags insufficient data."""
    inputs = Inputs(spark, data_dir)
    bars = forecasting.select_training_data(
        inputs.prices(run.start_date), inputs.watchlist(), run.start_date
    )
    fits = trend.fit_linear_trends(bars, run.as_of)
    watchlist_fits = (
        get_watchlist_symbols(inputs.watchlist())
        .join(fits, "symbol", "left")
        .fillna(0, ["bars"])
    )
    models = watchlist_fits.withColumn(
        "status", forecasting.training_status("slope", "intercept")
    )
    return materialize_table(
        models, Warehouse(spark, out_dir).table(schemas.TREND_MODELS)
    )


def linear_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit and save each watchlist symbol's linear trend, then extrapolate it over the forecast horizon."""
    fits = fit_trend_models(spark, data_dir, run, out_dir)
    return forecasting.forecast(
        forecasting.linear_fits_to_models(fits, run.as_of), run.horizon_days
    )


def robust_trend_models(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit and save a least absolute deviations trend for each symbol, which is robust to outlier ticks."""
    bars = forecasting.filter_lookback(
        Inputs(spark, data_dir).prices(run.start_date), run.start_date
    )
    table = Warehouse(spark, out_dir).table(schemas.ROBUST_MODELS)
    return materialize_table(trend.fit_robust_trends(bars, run.as_of), table)


def damped_holt_forecast(
    spark: SparkSession, data_dir: str, run: RunSettings = PINNED_RUN
) -> DataFrame:
    """Forecast each symbol with Holt's damped trend method, which adapts to trend changes a linear fit misses."""
    bars = forecasting.filter_lookback(
        Inputs(spark, data_dir).prices(run.start_date), run.start_date
    )
    return forecasting.forecast(
        forecasting.fit_forecaster(bars, forecasting.DAMPED_HOLT, run.as_of),
        run.horizon_days,
    )


def tune_damped_holt(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Grid-search and save the smoothing parameters that minimize each symbol's one-step-ahead error."""
    bars = forecasting.filter_lookback(
        Inputs(spark, data_dir).prices(run.start_date), run.start_date
    )
    best_params = holt.fit_damped_holt(bars, holt.SMOOTHING_GRID).filter(
        F.col("bars") >= trend.MIN_TRAINING_BARS
    )
    return materialize_table(
        best_params, Warehouse(spark, out_dir).table(schemas.HOLT_PARAMETERS)
    )


def pooled_forecast_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Train and save one next-close model for all symbols, and predict each close on or after ``cutoff``."""
    prices = Inputs(spark, data_dir).prices()
    table = Warehouse(spark, out_dir).table(schemas.NEXT_CLOSE_MODEL)
    save_weights(learning.train_next_close(prices, cutoff), table)
    return learning.predict_next_close(prices, load_weights(table), cutoff)


def indicator_direction_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Model the probability of a higher next close from the indicators, and score each bar on or after ``cutoff``."""
    prices = Inputs(spark, data_dir).prices()
    table = Warehouse(spark, out_dir).table(schemas.DIRECTION_MODEL)
    save_weights(learning.train_direction(prices, cutoff), table)
    return learning.predict_direction(prices, load_weights(table), cutoff)


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    out_dir: str | None = None,
    bars_ahead: int = 10,
    coverage: float = 0.9,
) -> DataFrame:
    """Return volatility-scaled prediction intervals for the close ``bars_ahead`` bars later, from ``cutoff`` onward."""
    prices = Inputs(spark, data_dir).prices()
    table = Warehouse(spark, out_dir).table(schemas.INTERVAL_MODEL)
    save_weights(
        learning.calibrate_intervals(prices, cutoff, bars_ahead, coverage), table
    )
    return learning.predict_intervals(prices, load_weights(table), cutoff, bars_ahead)
