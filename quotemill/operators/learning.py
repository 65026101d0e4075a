"""Models pooled over all symbols. Features are ratios, so symbols at different price levels are comparable.

Each model has a function that builds its samples, one that trains on the samples before a cutoff, and one that
predicts from the trained weights. To avoid look-ahead bias, features never use a close after the prediction time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions import indicators as I
from quotemill.operators.indicators import closes, closes_since, with_indicators
from quotemill.schemas import BAR_KEY
from quotemill.sources.scratch import staged

Weights = Mapping[str, float]

WARM_UP_BARS = 20
NEXT_CLOSE_FEATURES = ("last_move", "week_move", "month_move")
DIRECTION_FEATURES = (
    "gap_to_average",
    "relative_momentum",
    "rsi_lean",
    "standing_still",
)

# Log returns and ratios are clipped to this magnitude so that bad ticks cannot dominate the fit.
_MAX_LOG_RETURN = 0.1
_MIN_SCALE = 1e-4
_RIDGE_PENALTY = 1e-3
# Floating-point sums across partitions vary slightly between runs; rounding the weights keeps predictions reproducible.
_WEIGHT_DECIMALS = 7
_LARGEST_SCORE, _BINS_PER_SCORE = 100, 100


def build_next_close_samples(prices: DataFrame) -> DataFrame:
    """Build samples with each bar's log return as ``label`` and the prior day, week and month returns as features."""
    bars = _with_log_returns(prices)
    features = {
        name: F.sum("move").over(I.symbol_window().rowsBetween(-length, -1))
        for name, length in zip(NEXT_CLOSE_FEATURES, (1, 5, WARM_UP_BARS), strict=True)
    }
    return bars.withColumns({**features, "label": F.col("move")}).filter(
        F.col("bar") > WARM_UP_BARS
    )


def train_next_close(prices: DataFrame, cutoff: date) -> Weights:
    """Fit a ridge regression of the next return on lagged returns, using the bars before ``cutoff``."""
    samples = build_next_close_samples(_filter_before_cutoff(prices, cutoff))
    return _fit_linear_model(
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY * _MAX_LOG_RETURN),
        samples,
        NEXT_CLOSE_FEATURES,
    )


def predict_next_close(prices: DataFrame, weights: Weights, since: date) -> DataFrame:
    """Return each close from ``since`` on, with its one-step-ahead prediction."""
    predicted = F.col("previous_close") * F.exp(
        _linear_score(weights, NEXT_CLOSE_FEATURES)
    )
    # Include one extra bar, because the first warm-up return needs the previous close.
    samples = build_next_close_samples(
        closes_since(prices, since, WARM_UP_BARS + 1)
    ).filter(F.col("trade_date") >= since)
    return samples.select(
        *BAR_KEY, "close", "previous_close", predicted.alias("predicted_close")
    )


def build_direction_samples(prices: DataFrame) -> DataFrame:
    """Build samples with indicator features, labelled by whether the next close ``went_up``.

    Bars without a full indicator window or a next bar are excluded.
    """
    labelled = closes(prices).withColumns(
        {"bar": I.bar_number(), "went_up": I.lead_bars("close") > F.col("close")}
    )
    bars = with_indicators(labelled).filter(
        (F.col("bar") >= I.AVERAGE_BARS) & F.col("went_up").isNotNull()
    )
    # A flat price has an RSI of 100, even though it is the least likely to rise.
    is_flat = (F.col("price_momentum") == 0) & (F.col("rsi_14") == 100)

    def scale_by_ma(delta: Column) -> Column:
        return _clip(
            F.coalesce(F.try_divide(delta, F.abs("ma_20")), F.lit(0.0)), _MAX_LOG_RETURN
        )

    return bars.withColumns(
        {
            "gap_to_average": scale_by_ma(F.col("close") - F.col("ma_20")),
            "relative_momentum": scale_by_ma(F.col("price_momentum")),
            "rsi_lean": F.when(is_flat, 0.0).otherwise(
                _clip(F.col("rsi_14") / 50 - 1, 1.0)
            ),
            "standing_still": is_flat.cast("double"),
            "label": F.col("went_up").cast("double"),
        }
    )


def train_direction(prices: DataFrame, cutoff: date) -> Weights:
    """Fit a logistic regression to the samples whose label was known before ``cutoff``."""
    samples = build_direction_samples(_filter_before_cutoff(prices, cutoff))
    return _fit_linear_model(
        LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-5),
        samples,
        DIRECTION_FEATURES,
    )


def predict_direction(prices: DataFrame, weights: Weights, since: date) -> DataFrame:
    """Return the actual direction and predicted probability of a rise for each sample from ``since`` on."""
    probability = 1 / (1 + F.exp(-_linear_score(weights, DIRECTION_FEATURES)))
    samples = build_direction_samples(closes_since(prices, since)).filter(
        F.col("trade_date") >= since
    )
    return samples.select(*BAR_KEY, "went_up", probability.alias("prob_up"))


def build_interval_samples(prices: DataFrame, bars_ahead: int) -> DataFrame:
    """Return each positive close with its ``future_close`` and ``scale``, based on the rolling mean absolute log return."""
    bars = _with_log_returns(prices).withColumns(
        {
            "scale": F.avg(F.abs("move")).over(I.trailing_window(WARM_UP_BARS))
            + _MIN_SCALE,
            "future_close": I.lead_bars("close", bars_ahead),
        }
    )
    return bars.filter(
        (F.col("bar") > WARM_UP_BARS)
        & (F.col("close") > 0)
        & F.col("future_close").isNotNull()
    )


def calibrate_intervals(
    prices: DataFrame, cutoff: date, bars_ahead: int, coverage: float
) -> Weights:
    """Estimate the ``lower`` and ``upper`` scale multipliers that bound a ``coverage`` fraction of past returns.

    Quantiles come from a fixed-bin histogram, so they do not depend on row order.
    With no samples, the multipliers default to one unit of scale per bar ahead in each direction.
    """
    samples = build_interval_samples(_filter_before_cutoff(prices, cutoff), bars_ahead)
    log_return = F.coalesce(
        F.log(F.col("future_close") / F.col("close")), F.lit(-np.inf)
    )
    bin_id = F.rint(
        _clip(log_return / F.col("scale"), _LARGEST_SCORE) * _BINS_PER_SCORE
    )
    histogram = sorted(samples.groupBy(bin_id).count().collect())
    if not histogram:
        return {"lower": -float(bars_ahead), "upper": float(bars_ahead)}
    bins, counts = np.array(histogram).T
    tail_prob = (1 - coverage) / 2
    lower, upper = bins[
        np.searchsorted(counts.cumsum() / counts.sum(), [tail_prob, 1 - tail_prob])
    ]
    return {
        "lower": float(lower - 0.5) / _BINS_PER_SCORE,
        "upper": float(upper + 0.5) / _BINS_PER_SCORE,
    }


def predict_intervals(
    prices: DataFrame, weights: Weights, since: date, bars_ahead: int
) -> DataFrame:
    """Return each sample from ``since`` on, with the prediction interval for its future close."""
    bounds = {
        f"{side}_bound": F.col("close") * F.exp(weights[side] * F.col("scale"))
        for side in ("lower", "upper")
    }
    samples = build_interval_samples(
        closes_since(prices, since, WARM_UP_BARS), bars_ahead
    ).filter(F.col("trade_date") >= since)
    return samples.withColumns(bounds).select(
        *BAR_KEY, "close", "future_close", *bounds
    )


def _filter_before_cutoff(prices: DataFrame, cutoff: date) -> DataFrame:
    """Keep the prices before ``cutoff``, so that later closes cannot leak into training, even as labels."""
    return prices.filter(F.col("trade_date") < cutoff)


def _with_log_returns(prices: DataFrame) -> DataFrame:
    """Return the bars with their clipped log return as ``move``, which is 0 if either close is missing or not positive."""
    bars = closes(prices).withColumns(
        {"bar": I.bar_number(), "previous_close": I.lag_bars("close")}
    )
    log_return = F.coalesce(F.log("close") - F.log("previous_close"), F.lit(0.0))
    return bars.withColumn("move", _clip(log_return, _MAX_LOG_RETURN))


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


def _fit_linear_model(
    estimator: LinearRegression | LogisticRegression,
    samples: DataFrame,
    feature_cols: Sequence[str],
) -> Weights:
    """Train a linear model on all samples. With no samples, every weight is 0, which predicts no change."""
    terms = ["intercept", *feature_cols]
    with staged(samples.select(*feature_cols, "label")) as training_data:
        if training_data.isEmpty():
            return dict.fromkeys(terms, 0.0)
        model = estimator.fit(
            VectorAssembler(
                inputCols=list(feature_cols), outputCol="features"
            ).transform(training_data)
        )
    weights = [model.intercept, *model.coefficients.toArray()]
    return {
        term: round(float(weight), _WEIGHT_DECIMALS)
        for term, weight in zip(terms, weights, strict=True)
    }


def _linear_score(weights: Weights, feature_cols: Iterable[str]) -> Column:
    return sum(
        (weights[name] * F.col(name) for name in feature_cols),
        F.lit(weights["intercept"]),
    )
