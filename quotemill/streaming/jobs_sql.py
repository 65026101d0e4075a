"""Expected output of each streaming job after it has processed the whole feed, in DuckDB SQL."""

from quotemill.plans import common_sql as sql

_PRICES = sql.upsert(
    "stock_prices", sql.FEED_BARS, f"trade_date, symbol, {sql.MEASURES}"
)

LIVE_PRICES = f"SELECT * FROM {_PRICES}"

LIVE_INDICATORS = f"""
SELECT trade_date, symbol, close, ma_20, price_momentum, rsi_14 FROM {sql.indicators(sql.FEED_BARS)}"""

RSI_ALERTS = f"""
SELECT symbol, trade_date, close, rsi_14, zone FROM {sql.latest_per_symbol(sql.indicators(_PRICES))} WHERE zone <> 'neutral'"""

LIVE_TREND_FORECASTS = (
    f"SELECT symbol, ts, predicted_close FROM {sql.trend_forecast(sql.FEED_BARS)}"
)

FORECAST_ERRORS = f"""
SELECT f.symbol, f.ts, model_name, predicted_close, close AS actual_close, predicted_close - close AS error
FROM forecasts f JOIN {sql.FEED_BARS} b ON b.symbol = f.symbol AND b.trade_date = f.ts
WHERE isfinite(predicted_close)"""

CONFLICTING_CLOSES = f"""
SELECT symbol, trade_date, count(*) AS deliveries, count(DISTINCT close) AS distinct_closes,
       arg_min(close, delivery_id) AS first_close, arg_max(close, delivery_id) AS latest_close
FROM {sql.FEED_BARS_PER_DELIVERY} GROUP BY ALL HAVING distinct_closes > 1"""

HOURLY_COUNTS = f"""
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS rows_received,
       count(DISTINCT (delivery_id, seq)) AS distinct_rows,
       count(DISTINCT (delivery_id, seq)) FILTER (NOT ok) AS invalid_rows,
       count(DISTINCT delivery_id) AS deliveries, count(DISTINCT symbol) FILTER (ok) AS symbols
FROM (SELECT *, {sql.VALID_QUOTE_PREDICATE} AS ok FROM {sql.TYPED_FEED}) GROUP BY 1"""


def _nightly_forecast(days_ago: int) -> str:
    run_ts = f"{sql.RUN_TS} - INTERVAL {days_ago} DAY"
    fetched_quotes = f"(FROM quote_feed WHERE {days_ago} = 0 OR fetched_at <= {run_ts})"
    prices = sql.upsert(
        "stock_prices",
        sql.clean_quotes(sql.parse_quotes(fetched_quotes)),
        "trade_date, symbol, close",
    )
    predictions = sql.trend_forecast(
        sql.filter_by_watchlist(prices), f"{sql.START_DATE} - {days_ago}"
    )
    return f"SELECT *, {run_ts} AS trained_at FROM {predictions}"


NIGHTLY_FORECASTS = f"""
WITH predicted AS (
    SELECT symbol, ts, predicted_close, 'linear_trend' AS model_name, trained_at, 14 AS horizon_d
    FROM ({_nightly_forecast(2)} UNION ALL {_nightly_forecast(1)} UNION ALL {_nightly_forecast(0)})
    QUALIFY trained_at = max(trained_at) OVER (PARTITION BY symbol, ts))
SELECT * EXCLUDE (load_ts) FROM forecasts ANTI JOIN predicted USING (symbol, ts, model_name) UNION ALL FROM predicted"""
