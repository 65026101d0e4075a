"""DuckDB reference queries for the forecast table jobs."""

from quotemill.plans import common_sql as sql

_COLUMNS = "symbol, ts, predicted_close, model_name, trained_at, horizon_d, load_ts"
_INCOMPLETE = "series IS NULL OR ts IS NULL OR forecast IS NULL"

ACTUALS_AND_FORECASTS = f"SELECT *, {sql.RUN_TS} AS load_ts FROM {sql.published()}"

TRAINING_SET = f"""
SELECT symbol AS series, trade_date::TIMESTAMP AS ts, close
FROM {sql.filter_by_watchlist(sql.bars())} WHERE trade_date >= {sql.START_DATE}"""

_LABELLED_OUTPUT = f"""(
    SELECT symbol, day AS ts, forecast AS predicted_close, 'auto_ml' AS model_name, trained_at, horizon_d,
           {sql.RUN_TS} AS load_ts
    FROM (SELECT *, if(series LIKE '"%"', series[2:-2], series) AS symbol, ts::DATE AS day FROM model_output)
    WHERE run_id NOT IN (SELECT run_id FROM model_output WHERE {_INCOMPLETE})
    QUALIFY row_number() OVER (
        PARTITION BY symbol, day ORDER BY run_id DESC, trained_at DESC, forecast DESC, horizon_d DESC) = 1)"""

MERGED_MODEL_OUTPUT = f"SELECT * FROM {sql.upsert('forecasts', _LABELLED_OUTPUT, _COLUMNS, 'symbol, ts, model_name')}"

RUN_ACCEPTANCE = f"""
SELECT run_id, count(*) AS row_count, count(*) - count(series) AS null_series, count(*) - count(ts) AS null_ts,
       count(*) - count(forecast) AS null_forecast, NOT bool_or({_INCOMPLETE}) AS accepted,
       if(accepted, row_count, 0) AS rows_written
FROM model_output GROUP BY run_id"""
