"""DuckDB reference queries for the model job outputs that have an exact expected result."""

from quotemill.plans import common_sql as sql

_LOOKBACK_BARS = f"(SELECT * FROM {sql.bars()} WHERE trade_date >= {sql.START_DATE})"

TREND_LINES = f"""
WITH lines AS (SELECT symbol, {sql.TREND_AGGREGATES} FROM {_LOOKBACK_BARS} GROUP BY symbol)
SELECT symbol, CASE WHEN l.bars IS NULL THEN 'no_data' WHEN l.bars = 1 THEN 'too_short' ELSE 'trained' END AS status,
       coalesce(l.bars, 0) AS bars, last_date, if(l.bars >= 2, l.slope, NULL) AS slope,
       if(l.bars >= 2, l.intercept, NULL) AS intercept
FROM {sql.WATCHLIST_SYMBOLS} LEFT JOIN lines l USING (symbol)"""

TREND_FORECAST = (
    f"SELECT * FROM {sql.trend_forecast(sql.filter_by_watchlist('stock_prices'))}"
)


def _holt_smoothing(alphas: list[float], betas: list[float], phis: list[float]) -> str:
    """Return SQL for the final state and one-step-ahead RMSE of each series and parameter combination."""
    return f"""(
        WITH RECURSIVE numbered AS (
            SELECT *, row_number() OVER ({sql.SERIES_WINDOW}) AS n, count(*) OVER (PARTITION BY symbol) AS bars
            FROM {_LOOKBACK_BARS}),
        with_alpha AS (SELECT *, unnest({alphas}::DOUBLE[]) AS alpha FROM numbered WHERE n = 1),
        with_beta AS (SELECT *, unnest({betas}::DOUBLE[]) AS beta FROM with_alpha),
        with_phi AS (SELECT *, unnest({phis}::DOUBLE[]) AS phi FROM with_beta),
        states AS (
            SELECT symbol, trade_date, n, bars, alpha, beta, phi, close AS level, 0::DOUBLE AS trend,
                   0::DOUBLE AS squares
            FROM with_phi
            UNION ALL
            SELECT b.symbol, b.trade_date, b.n, b.bars, alpha, beta, phi,
                   level + phi * trend + alpha * (close - (level + phi * trend)),
                   phi * trend + alpha * beta * (close - (level + phi * trend)),
                   squares + pow(close - (level + phi * trend), 2)
            FROM states s JOIN numbered b ON b.symbol = s.symbol AND b.n = s.n + 1)
        SELECT *, sqrt(squares / (n - 1)) AS rmse FROM states WHERE n = bars AND n >= 2)"""


DAMPED_FORECAST = f"""
SELECT symbol, trade_date + step AS ts, step,
       level + trend * sum(pow(phi, step)) OVER (PARTITION BY symbol ORDER BY step) AS predicted_close
FROM (SELECT *, unnest(range(1, 15))::INT AS step FROM {_holt_smoothing([0.8], [0.1], [0.9])})"""

TUNED_SMOOTHING = f"""
WITH tied AS (
    SELECT * FROM {_holt_smoothing([0.2, 0.5, 0.8, 1.0], [0.05, 0.1, 0.3], [0.8, 0.9, 0.98])}
    QUALIFY rmse <= min(rmse) OVER (PARTITION BY symbol) + 1e-9)
SELECT symbol, alpha, beta, phi, rmse FROM tied
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY alpha, beta, phi) = 1"""

# Holdout rows for the pooled models. Their predictions are validated by accuracy metrics, not against SQL.
_HOLDOUT_BARS = f"""(
    SELECT *, row_number() OVER w - 1 AS earlier_bars, lag(close) OVER w AS previous_close,
           lead(close) OVER w > close AS went_up, lead(close, 10) OVER w AS future_close
    FROM {sql.bars()} WINDOW w AS ({sql.SERIES_WINDOW}) QUALIFY trade_date >= '2025-07-01')"""

NEXT_CLOSE_HOLDOUT = f"SELECT symbol, trade_date, close, previous_close FROM {_HOLDOUT_BARS} WHERE earlier_bars >= 20"

DIRECTION_HOLDOUT = f"SELECT symbol, trade_date, went_up FROM {_HOLDOUT_BARS} WHERE earlier_bars >= 19 AND went_up NOTNULL"

INTERVAL_HOLDOUT = f"""
SELECT symbol, trade_date, close, future_close FROM {_HOLDOUT_BARS}
WHERE earlier_bars >= 20 AND close > 0 AND future_close IS NOT NULL"""
