"""DuckDB reference queries for the forecast evaluation and reporting jobs."""

from quotemill.plans import common_sql as sql

_FINITE_FORECASTS = "(SELECT * FROM forecasts WHERE isfinite(predicted_close))"
_ERRORS = f"""(
    SELECT f.*, close, predicted_close - close AS miss
    FROM {_FINITE_FORECASTS} f JOIN {sql.bars()} b ON b.symbol = f.symbol AND b.trade_date = f.ts)"""
_LATEST_CLOSES = f"(SELECT symbol, trade_date AS last_date, close AS last_close FROM {sql.latest_per_symbol(sql.bars())})"

ACCURACY_BY_LEAD_TIME = f"""
SELECT model_name, (ts - trained_at::DATE)::INT AS lead_days, count(*) AS points, avg(miss) AS bias,
       avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss / close)) FILTER (close <> 0) AS mape
FROM {_ERRORS} GROUP BY ALL"""

BACKTEST = f"""
WITH dated AS (
    SELECT *, make_date(2025, unnest(range(1, 10)), 1) AS origin FROM {sql.bars()}),
lines AS (
    SELECT symbol, origin, {sql.TREND_AGGREGATES}, arg_max(close, trade_date) AS last_close
    FROM dated WHERE trade_date BETWEEN origin - 365 AND origin - 1 GROUP BY ALL)
SELECT symbol, origin, bars AS training_bars, count(*) AS test_bars,
       avg(abs(intercept + slope * (trade_date - {sql.AS_OF}) - close)) AS trend_mae,
       avg(abs(last_close - close)) AS last_close_mae
FROM lines JOIN dated USING (symbol, origin)
WHERE bars >= 2 AND trade_date BETWEEN origin AND origin + 13 GROUP BY ALL"""

BEST_MODELS = f"""
WITH rivals AS (SELECT symbol, count(DISTINCT model_name) AS models FROM {_FINITE_FORECASTS} GROUP BY symbol),
common AS (
    SELECT * FROM {_ERRORS} JOIN rivals USING (symbol) QUALIFY count(*) OVER (PARTITION BY symbol, ts) = models),
scores AS (SELECT symbol, model_name, avg(abs(miss)) AS mae, models, count(*) AS common_days FROM common GROUP BY ALL),
tied AS (SELECT * FROM scores QUALIFY mae <= min(mae) OVER (PARTITION BY symbol) + 1e-9)
SELECT * FROM tied QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY model_name) = 1"""

FORECAST_OUTLOOK = f"""
SELECT symbol, model_name, last_date, last_close, ts, predicted_close,
       if(last_close > 0, predicted_close / last_close - 1, NULL) AS expected_return
FROM {sql.filter_by_watchlist(_FINITE_FORECASTS)} JOIN {_LATEST_CLOSES} USING (symbol) WHERE ts > last_date
QUALIFY row_number() OVER (PARTITION BY symbol, model_name ORDER BY ts DESC) = 1"""

PRICES_EXTENDED_WITH_FORECASTS = f"""
WITH freshest AS (
    SELECT * FROM forecasts LEFT JOIN {_LATEST_CLOSES} USING (symbol) WHERE last_date IS NULL OR ts > last_date
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY trained_at DESC, model_name) = 1)
SELECT * FROM {sql.published(sql.bars(), "freshest")}"""
