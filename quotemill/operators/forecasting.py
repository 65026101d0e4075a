"""Training data selection, model fitting, prediction and the published union of actuals and forecasts.

Every method produces the same model schema, with one row per symbol: the ``level`` at ``last_date``, a daily
``trend``, and the trend's daily damping factor ``phi``. A single prediction function therefore serves all methods.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import timestamp_ntz_literal
from quotemill.functions.numbers import any_of, is_finite
from quotemill.functions.text import unquote
from quotemill.operators.holt import fit_automatic, fit_damped_holt
from quotemill.operators.indicators import closes
from quotemill.operators.merging import deduplicate_by_max
from quotemill.operators.skew import broadcast_or_skew_safe_lookup
from quotemill.operators.trend import (
    MIN_TRAINING_BARS,
    fit_linear_trends,
    predict_trend,
)
from quotemill.operators.watchlists import filter_by_watchlist
from quotemill.schemas import ACCEPTED_OUTPUT, MODELS
from quotemill.settings import RunSettings

LINEAR_TREND = "linear_trend"
DAMPED_HOLT = "damped_holt"
AUTOMATIC = "auto_ml"
METHODS = (LINEAR_TREND, DAMPED_HOLT, AUTOMATIC)


def filter_lookback(prices: DataFrame, start_date: date) -> DataFrame:
    """Return finite closes on or after ``start_date``, with no upper date bound."""
    return closes(prices).filter(F.col("trade_date") >= start_date)


def select_training_data(
    prices: DataFrame, watchlist: DataFrame, start_date: date
) -> DataFrame:
    """Return the bars in the lookback period for every watchlist symbol."""
    return filter_by_watchlist(filter_lookback(prices, start_date), watchlist)


def cast_series_keys(bars: DataFrame) -> DataFrame:
    """Convert bars to the schema that external forecasters expect: ``series``, ``ts`` and ``close``."""
    return bars.select(
        F.col("symbol").alias("series"),
        F.col("trade_date").cast("timestamp_ntz").alias("ts"),
        "close",
    )


def training_status(*param_cols: str) -> Column:
    """Derive the training status of a series from its ``bars`` count and fitted parameters."""
    has_invalid_params = any_of(
        ~F.coalesce(is_finite(F.col(name)), F.lit(False)) for name in param_cols
    )
    return (
        F.when(F.col("bars") == 0, "no_data")
        .when(F.col("bars") < MIN_TRAINING_BARS, "too_short")
        .when(has_invalid_params, "failed")
        .otherwise("trained")
    )


def linear_fits_to_models(fits: DataFrame, as_of: date) -> DataFrame:
    """Convert linear fits to models with a level and an undamped trend."""
    return fits.withColumns(
        {
            "level": predict_trend(F.col("last_date"), as_of),
            "trend": F.col("slope"),
            "phi": F.lit(1.0),
        }
    )


def fit_forecaster(bars: DataFrame, method: str, as_of: date) -> DataFrame:
    """Fit all series at once. A failed fit is reported in ``status`` and does not affect other series."""
    if method == LINEAR_TREND:
        fits = linear_fits_to_models(fit_linear_trends(bars, as_of), as_of).withColumn(
            "method", F.lit(method)
        )
    elif method == DAMPED_HOLT:
        fits = fit_damped_holt(bars).withColumn("method", F.lit(method))
    elif method == AUTOMATIC:
        fits = fit_automatic(bars)
    else:
        raise ValueError(
            f"unknown forecast method {method!r}; choose from {', '.join(METHODS)}"
        )
    return fits.withColumn("status", training_status("level", "trend")).select(
        MODELS.schema.names
    )


def skip_failed_series(models: DataFrame) -> DataFrame:
    """Return only the successfully trained models."""
    return models.filter(F.col("status") == "trained")


def forecast(models: DataFrame, horizon_days: int) -> DataFrame:
    """Compute ``predicted_close`` for the ``horizon_days`` calendar days after the last bar of each trained series."""
    if horizon_days < 1:
        raise ValueError(f"the horizon must be at least 1 day, not {horizon_days}")
    step, phi = F.col("step"), F.col("phi")
    trend_multiplier = F.when(phi == 1, step).otherwise(
        phi * (1 - F.pow(phi, step)) / (1 - phi)
    )
    predicted = F.col("level") + trend_multiplier * F.col("trend")
    steps = skip_failed_series(models).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
    )
    return steps.filter(is_finite(predicted)).select(
        "symbol",
        F.date_add("last_date", step).alias("ts"),
        "step",
        predicted.alias("predicted_close"),
    )


def label_forecasts(
    predictions: DataFrame, model_name: str, horizon_days: int, trained_at: datetime
) -> DataFrame:
    """Convert predictions to the forecast table schema. ``horizon_d`` is the requested horizon, not the step."""
    metadata = {
        "model_name": F.lit(model_name),
        "trained_at": timestamp_ntz_literal(trained_at),
        "horizon_d": F.lit(horizon_days),
    }
    return predictions.select("symbol", "ts", "predicted_close").withColumns(metadata)


def retrain_forecasts(
    symbol_models: DataFrame, bars: DataFrame, settings: RunSettings
) -> DataFrame:
    """Retrain and forecast each (``symbol``, ``model_name``) pair. Unknown models fall back to the automatic method."""
    model_name, forecast_dfs = F.col("model_name"), []
    for method in METHODS:
        method_pairs = symbol_models.filter(
            F.when(model_name.isin(*METHODS), model_name).otherwise(AUTOMATIC) == method
        )
        models = fit_forecaster(
            bars.join(method_pairs, "symbol", "left_semi"), method, settings.as_of
        )
        forecasts = label_forecasts(
            forecast(models, settings.horizon_days),
            method,
            settings.horizon_days,
            settings.run_ts,
        )
        forecast_dfs.append(forecasts.drop("model_name").join(method_pairs, "symbol"))
    return reduce(DataFrame.unionByName, forecast_dfs)


def drop_incomplete_runs(output: DataFrame) -> DataFrame:
    """Drop every external forecaster run in which any row has a null in a required column."""
    invalid = output.filter(
        any_of(F.col(name).isNull() for name in ACCEPTED_OUTPUT.required)
    )
    return broadcast_or_skew_safe_lookup(
        output,
        invalid.select("run_id").distinct(),
        ["run_id"],
        "(series, ts)",
        "left_anti",
    )


def label_model_output(output: DataFrame, model_name: str) -> DataFrame:
    """Convert complete external runs to the forecast table schema, keeping the latest run per symbol and date."""
    forecasts = drop_incomplete_runs(output).select(
        unquote(F.col("series")).alias("symbol"),
        F.col("ts").cast("date").alias("ts"),
        F.col("forecast").alias("predicted_close"),
        "trained_at",
        "horizon_d",
        "run_id",
    )
    deduped = deduplicate_by_max(
        forecasts,
        ("symbol", "ts"),
        "run_id",
        "trained_at",
        "predicted_close",
        "horizon_d",
    )
    return deduped.drop("run_id").withColumn("model_name", F.lit(model_name))


def tag_actuals(prices: DataFrame) -> DataFrame:
    """Convert prices to the published table schema, tagged as ``ACTUAL``."""
    tags = F.lit("ACTUAL").alias("source"), F.lit(None).cast("string").alias(
        "model_name"
    )
    return prices.select("symbol", F.col("trade_date").alias("ts"), "close", *tags)


def tag_forecasts(forecasts: DataFrame) -> DataFrame:
    """Convert forecasts to the published table schema, tagged as ``FORECAST``."""
    close = F.col("predicted_close").alias("close")
    return forecasts.select(
        "symbol", "ts", close, F.lit("FORECAST").alias("source"), "model_name"
    )


def union_actuals_and_forecasts(
    prices: DataFrame, forecasts: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Union all actual closes and stored forecasts for watchlist symbols. The same date may appear in both."""
    return filter_by_watchlist(
        tag_actuals(prices).unionByName(tag_forecasts(forecasts)), watchlist
    )
