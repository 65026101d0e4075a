"""DuckDB reference queries for the daily pipeline's outputs."""

from quotemill.plans import common_sql as sql
from quotemill.plans.transform_sql import snapshot

_FORECAST_KEY = "symbol, ts, model_name"


def _tables(prices: str) -> str:
    """Return CTEs for the price table after loading (``loaded``) and the forecast table after training (``stored``)."""
    return f"""
        WITH loaded AS {prices},
        predicted AS (SELECT *, 'linear_trend' AS model_name FROM {sql.trend_forecast(sql.filter_by_watchlist("loaded"))}),
        stored AS {sql.upsert("forecasts", "predicted", f"{_FORECAST_KEY}, predicted_close", _FORECAST_KEY)}"""


_PUBLISHED = f"""
SELECT *, {sql.RUN_TS} AS load_ts FROM {sql.published("loaded", "stored")} WHERE EXISTS (FROM predicted)"""

PUBLISHED_TABLE = f"{_tables(sql.LOADED_PRICES)} {_PUBLISHED}"

PUBLISHED_LOOKBACK = f"{_tables(sql.DAILY_BATCH)} {_PUBLISHED}"

TABLE_ROW_COUNTS = f"""{_tables(sql.LOADED_PRICES)}
SELECT 'prices' AS table_name, count(*) AS row_count FROM loaded
UNION ALL SELECT 'history', count(*) FROM {snapshot("loaded")}
UNION ALL SELECT 'indicators', count(*) FROM {sql.bars("loaded")}
UNION ALL SELECT 'forecasts', count(*) FROM stored
UNION ALL SELECT 'final', count(*) FROM ({_PUBLISHED})"""


def _select_catalog_tables(phase: str, prices: str) -> str:
    return f"""
        SELECT '{phase}' AS phase, 'raw.stock_prices' AS table_name, symbol, trade_date AS day, close FROM {prices}
        UNION ALL SELECT '{phase}', 'analytics.stock_analytics', symbol, trade_date, close FROM {sql.bars(prices)}
        UNION ALL SELECT '{phase}', 'model.forecasts', symbol, ts, predicted_close FROM forecasts
        UNION ALL SELECT '{phase}', 'analytics.final_prices_forecast', symbol, ts, close FROM {sql.published(prices)}"""


CATALOG_TABLE_SUMMARY = f"""
WITH loaded AS {sql.LOADED_PRICES}
SELECT phase, table_name, symbol, count(*) AS row_count, max(day) AS last_date,
       avg(close) FILTER (isfinite(close)) AS mean_close
FROM ({_select_catalog_tables("before", "stock_prices")} UNION ALL {_select_catalog_tables("after", "loaded")}) GROUP BY ALL"""
