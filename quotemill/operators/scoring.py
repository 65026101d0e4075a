"""Evaluate stored forecasts against actual closes and report the current outlook."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import epoch_micros
from quotemill.functions.numbers import simple_return, is_finite
from quotemill.operators.forecasting import tag_actuals, tag_forecasts
from quotemill.operators.indicators import closes
from quotemill.operators.merging import deduplicate_by_max

_TIE_TOLERANCE = 1e-9


def finite_forecasts(forecasts: DataFrame) -> DataFrame:
    """Filter to forecasts with a finite ``predicted_close``."""
    return forecasts.filter(is_finite(F.col("predicted_close")))


def forecast_errors(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Inner join finite forecasts to the closes, adding ``actual_close`` and ``error`` (predicted minus actual)."""
    actuals = closes(prices).withColumnsRenamed(
        {"trade_date": "ts", "close": "actual_close"}
    )
    joined = finite_forecasts(forecasts).join(actuals, ["symbol", "ts"])
    return joined.withColumn("error", F.col("predicted_close") - F.col("actual_close"))


def compute_accuracy_by_lead_time(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute bias, MAE, RMSE and MAPE per model and lead time (days from training to the target date)."""
    error = F.col("error")
    lead_days = F.datediff("ts", F.col("trained_at").cast("date")).alias("lead_days")
    return (
        forecast_errors(forecasts, prices)
        .groupBy("model_name", lead_days)
        .agg(
            F.count("*").alias("points"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(F.try_divide(error, "actual_close"))).alias("mape"),
        )
    )


def select_best_models(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Select the model with the lowest MAE for each symbol, using only dates that all of its models predicted."""
    actuals = closes(prices).withColumnRenamed("trade_date", "ts")
    joined = (
        finite_forecasts(forecasts)
        .join(actuals, ["symbol", "ts"], "left")
        .repartition("symbol")
    )
    window = Window.partitionBy("symbol")
    ranked = joined.withColumn(
        "number", F.dense_rank().over(window.orderBy("model_name")).cast("long")
    )
    with_counts = ranked.withColumns(
        {
            "models": F.max("number").over(window),
            "scored": F.count("close").over(Window.partitionBy("symbol", "ts")),
        }
    )
    scores = (
        with_counts.filter("scored = models")
        .groupBy("symbol", "models", "model_name")
        .agg(
            F.avg(F.abs(F.col("predicted_close") - F.col("close"))).alias("mae"),
            F.count("*").alias("common_days"),
        )
    )
    candidates = scores.withColumn("least", F.min("mae").over(window)).filter(
        F.col("mae") <= F.col("least") + _TIE_TOLERANCE
    )
    best_model = F.min(F.struct("model_name", "mae", "models", "common_days"))
    return (
        candidates.groupBy("symbol")
        .agg(best_model.alias("best"))
        .select("symbol", "best.*")
    )


def compare_with_external_forecasts(
    internal_forecasts: DataFrame, external_forecasts: DataFrame
) -> DataFrame:
    """Summarize differences from external forecasts for the same dates, per symbol and internal ``method``."""
    benchmark = finite_forecasts(external_forecasts).select(
        "symbol", "ts", F.col("predicted_close").alias("outside")
    )
    difference = F.col("predicted_close") - F.col("outside")
    return (
        internal_forecasts.join(benchmark, ["symbol", "ts"])
        .groupBy("symbol", "method")
        .agg(
            F.count("*").alias("days"),
            F.avg(difference).alias("mean_gap"),
            F.max(F.abs(F.try_divide(difference, "outside"))).alias("max_relative_gap"),
        )
    )


def get_latest_closes(prices: DataFrame) -> DataFrame:
    """Return the ``last_date`` and ``last_close`` for each symbol."""
    return deduplicate_by_max(closes(prices), ["symbol"], "trade_date").toDF(
        "symbol", "last_date", "last_close"
    )


def compute_forecast_outlook(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the longest-horizon forecast after the last close and its implied return, per symbol and model."""
    candidates = finite_forecasts(forecasts).select(
        "symbol", "model_name", "ts", "predicted_close"
    )
    longest_horizon = deduplicate_by_max(candidates, ["symbol", "model_name"], "ts")
    outlook = longest_horizon.join(get_latest_closes(prices), "symbol").filter(
        F.col("ts") > F.col("last_date")
    )
    expected_return = simple_return(
        F.col("predicted_close"), F.col("last_close")
    ).alias("expected_return")
    return outlook.select(
        "symbol",
        "model_name",
        "last_date",
        "last_close",
        "ts",
        "predicted_close",
        expected_return,
    )


def extend_prices_with_forecasts(prices: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return one value per symbol and date: actual closes, then the most recently trained forecast for later dates."""
    is_after_last_close = F.col("last_date").isNull() | (
        F.col("ts") > F.col("last_date")
    )
    candidates = forecasts.join(get_latest_closes(prices), "symbol", "left").filter(
        is_after_last_close
    )
    age = (-epoch_micros(F.col("trained_at"))).alias("age")
    latest = candidates.groupBy("symbol", "ts").agg(
        F.min(F.struct(age, "model_name", "predicted_close")).alias("best")
    )
    return tag_actuals(closes(prices)).unionByName(
        tag_forecasts(latest.select("symbol", "ts", "best.*"))
    )
