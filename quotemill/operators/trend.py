"""Linear trends fitted to closing prices. Time is measured in calendar days from ``as_of``, negative before it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.indicators import closes
from quotemill.operators.series import SeriesBlock, reduce_series
from quotemill.operators.watchlists import (
    aggregate_since,
    explode_symbols,
    resolve_settings,
)

MIN_TRAINING_BARS = 2

_RELATIVE_TOLERANCE = 1e-7
_ABSOLUTE_TOLERANCE = 1e-9


def least_squares_aggregates(as_of: date) -> dict[str, Column]:
    """Return aggregates that fit a linear regression to ``close``. They combine map-side and skip null closes."""
    x = _day_offset(F.col("trade_date"), as_of)
    return {
        "bars": F.count("close"),
        "last_date": F.max("trade_date"),
        "slope": F.regr_slope("close", x),
        "intercept": F.regr_intercept("close", x),
    }


def predict_trend(day: Column, as_of: date) -> Column:
    """Predict the value on ``day`` from the ``slope`` and ``intercept`` columns."""
    return F.col("intercept") + F.col("slope") * _day_offset(day, as_of)


def fit_linear_trends(bars: DataFrame, as_of: date) -> DataFrame:
    """Fit a least-squares line per symbol. The coefficients are null for a series that is too short."""
    aggregates = [
        value.alias(name) for name, value in least_squares_aggregates(as_of).items()
    ]
    fits = bars.groupBy("symbol").agg(
        *aggregates, (F.min("close") == F.max("close")).alias("flat")
    )
    has_enough_bars = F.col("bars") >= MIN_TRAINING_BARS
    coefficients = {
        "slope": F.when(F.col("flat"), 0.0).otherwise(F.col("slope")),
        "intercept": F.col("intercept"),
    }
    return fits.withColumns(
        {name: F.when(has_enough_bars, value) for name, value in coefficients.items()}
    ).drop("flat")


def fit_trends_per_setting(
    settings: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Fit a trend for each symbol of each valid setting, over that setting's lookback."""
    setting_symbols = explode_symbols(
        resolve_settings(settings, as_of).filter("is_valid")
    )
    entries = setting_symbols.select(
        "setting_id", "symbol", "start_date", "horizon_days"
    )
    return aggregate_since(
        entries,
        lambda start_date: closes(prices).filter(F.col("trade_date") >= start_date),
        least_squares_aggregates(as_of),
    )


def forecast_per_setting(
    settings: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Forecast the trend for each valid setting, using its symbols, lookback and horizon."""
    fits = fit_trends_per_setting(settings, prices, as_of).filter(
        F.col("bars") >= MIN_TRAINING_BARS
    )
    # Repartition before exploding the horizon, so a popular symbol or a long symbol list does not cause skew.
    steps = fits.repartition("setting_id", "symbol").withColumn(
        "step", F.explode(F.sequence(F.lit(1), "horizon_days"))
    )
    forecast_date = F.date_add("last_date", "step")
    return steps.select(
        "setting_id",
        "symbol",
        forecast_date.alias("ts"),
        predict_trend(forecast_date, as_of).alias("predicted_close"),
        F.col("horizon_days").alias("horizon_d"),
    )


def check_readiness_per_setting(
    settings: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Report whether each setting's forecast can run, with its counts of training rows and trainable series."""
    training_counts = (
        fit_trends_per_setting(settings, prices, as_of)
        .groupBy("setting_id")
        .agg(
            F.sum("bars").alias("rows"),
            F.count_if(F.col("bars") >= MIN_TRAINING_BARS).alias("series"),
        )
    )
    is_valid = F.col("is_valid")
    row_count, series_count = (
        F.when(is_valid, F.coalesce(name, F.lit(0))) for name in ("rows", "series")
    )
    status = (
        F.when(~is_valid, "invalid")
        .when(row_count == 0, "no_training_data")
        .when(series_count == 0, "no_forecast")
    )
    return (
        resolve_settings(settings, as_of)
        .join(training_counts, "setting_id", "left")
        .select(
            "setting_id",
            status.otherwise("ready").alias("status"),
            row_count.alias("training_rows"),
            series_count.alias("trainable_series"),
        )
    )


def backtest_trends(
    prices: DataFrame, origins: Sequence[date], lookback_days: int, horizon_days: int
) -> DataFrame:
    """Refit the trend before each origin, and score it and a last-close baseline by MAE from the origin onward."""

    def select_bars_by_age(min_age_days: int, max_age_days: int) -> DataFrame:
        in_date_range = F.col("trade_date").between(
            min(origins) - timedelta(max_age_days),
            max(origins) - timedelta(min_age_days),
        )
        bars_by_origin = (
            closes(prices)
            .filter(in_date_range)
            .withColumn("origin", F.explode(F.lit(sorted(set(origins)))))
        )
        return bars_by_origin.filter(
            F.datediff("origin", "trade_date").between(min_age_days, max_age_days)
        )

    aggregates = [
        value.alias(name)
        for name, value in least_squares_aggregates(origins[0]).items()
    ]
    fits = (
        select_bars_by_age(1, lookback_days)
        .groupBy("symbol", "origin")
        .agg(*aggregates, F.max_by("close", "trade_date").alias("last_close"))
        .filter(F.col("bars") >= MIN_TRAINING_BARS)
    )
    test_bars = select_bars_by_age(1 - horizon_days, 0).join(fits, ["symbol", "origin"])
    return test_bars.groupBy("symbol", "origin").agg(
        F.max("bars").alias("training_bars"),
        F.count("*").alias("test_bars"),
        F.avg(
            F.abs(predict_trend(F.col("trade_date"), origins[0]) - F.col("close"))
        ).alias("trend_mae"),
        F.avg(F.abs(F.col("last_close") - F.col("close"))).alias("last_close_mae"),
    )


def fit_robust_trends(bars: DataFrame, as_of: date) -> DataFrame:
    """Fit a least absolute deviations line per symbol, with its mean absolute error as ``mae``."""
    as_of_epoch_day = (as_of - date(1970, 1, 1)).days

    def kernel(block: SeriesBlock) -> np.ndarray:
        days, prices = (
            np.split(values, block.starts[1:])
            for values in (block.days() - as_of_epoch_day, block.values("close"))
        )
        return np.array(
            [
                _fit_least_absolute_deviations(x, y)[:3]
                for x, y in zip(days, prices, strict=True)
            ]
        ).T

    fits = reduce_series(bars, kernel, ["slope", "intercept", "mae"])
    return fits.filter(F.col("bars") >= MIN_TRAINING_BARS).drop("last_date")


class _CandidateFit(NamedTuple):
    """A candidate slope with its optimal intercept, MAE, and the gradient of the MAE with respect to the slope."""

    slope: float
    intercept: float
    mae: float
    gradient: float


def _evaluate_slope(x: np.ndarray, y: np.ndarray, slope: float) -> _CandidateFit:
    residuals, half = y - slope * x, len(x) // 2
    order = np.argpartition(residuals, half)
    median = residuals[order[half]]
    gradient_sum = x[order[:half]].sum() - x[order[len(x) - half :]].sum()
    return _CandidateFit(
        slope, median, np.abs(residuals - median).mean(), gradient_sum / len(x)
    )


def _fit_least_absolute_deviations(x: np.ndarray, y: np.ndarray) -> _CandidateFit:
    """Find the slope with the cutting-plane method (Kelley, 1960).

    The MAE is convex in the slope, so the tangents at the ends of a bracket intersect at a lower bound on it.
    That point is evaluated next, and the search stops once a candidate is within tolerance of the bound.
    """
    if len(x) < MIN_TRAINING_BARS:
        return _evaluate_slope(x, y, 0.0)
    slopes = np.diff(y) / np.diff(x)
    low, high = _evaluate_slope(x, y, slopes.min()), _evaluate_slope(x, y, slopes.max())
    while low.gradient < 0 < high.gradient:
        step = (high.mae - low.mae - high.gradient * (high.slope - low.slope)) / (
            low.gradient - high.gradient
        )
        # With an extreme outlier, floating-point error dominates the bound, so subtract a margin for it.
        lower_bound = low.mae + low.gradient * step - 1e-12 * (low.mae + high.mae)
        if (
            min(low.mae, high.mae)
            <= lower_bound * (1 + _RELATIVE_TOLERANCE) + _ABSOLUTE_TOLERANCE
        ):
            break
        interior_slopes = [
            s
            for s in (low.slope + step, (low.slope + high.slope) / 2)
            if low.slope < s < high.slope
        ]
        if not interior_slopes:
            break
        candidate = _evaluate_slope(x, y, interior_slopes[0])
        low, high = (candidate, high) if candidate.gradient < 0 else (low, candidate)
    return min(low, high, key=lambda fit: fit.mae)


def _day_offset(day: Column, as_of: date) -> Column:
    return F.datediff(day, F.lit(as_of)).cast("double")
