"""DuckDB reference queries for the per-user jobs."""

from quotemill.plans import common_sql as sql

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so reject those with a regex.
_SYMBOL_LISTS = r"""(
    SELECT *, CASE WHEN is_json_array THEN list_transform(
                  list_filter(json_extract(stock_symbols, '$[*]'), lambda e: json_type(e) = 'VARCHAR'),
                  lambda e: json_extract_string(e, '$')) END AS strings
    FROM (SELECT *, CASE WHEN json_valid(stock_symbols) THEN json_type(stock_symbols) = 'ARRAY'
                              AND NOT regexp_matches(regexp_replace(stock_symbols, '"([^"\\]|\\.)*"', '0', 'g'),
                                                     '(?i),\s*[\]}]|nan|inf')
                         ELSE false END AS is_json_array
          FROM run_settings))"""

_SYMBOL_ENTRIES = f"""(
    WITH listed AS (SELECT setting_id, coalesce(strings, string_split(stock_symbols, ',')) AS items FROM {_SYMBOL_LISTS}),
    entries AS (SELECT setting_id, unnest(items) AS entry, generate_subscripts(items, 1) AS place FROM listed),
    firsts AS (SELECT setting_id, {sql.normalize_symbol("entry")} AS symbol, min(place) AS place FROM entries GROUP BY ALL)
    SELECT setting_id, symbol, (row_number() OVER (PARTITION BY setting_id ORDER BY place))::INT AS list_position
    FROM firsts WHERE symbol IS NOT NULL)"""

_RESOLVED = f"""(
    WITH numbers AS (
        SELECT setting_id,
               CASE WHEN s.lookback_days IS NULL THEN 365
                    WHEN regexp_full_match(s.lookback_days, ' *[+-]?[0-9]{{1,5}} *')
                    THEN s.lookback_days::INT END AS lookback_days,
               CASE WHEN forecast_horizon_days IS NULL THEN 14
                    WHEN regexp_full_match(forecast_horizon_days, ' *[+-]?[0-9]{{1,5}} *')
                    THEN forecast_horizon_days::INT END AS horizon_days
        FROM run_settings s)
    SELECT *, coalesce(lookback_days >= 1 AND horizon_days >= 1, false) AS is_valid,
           if(is_valid, {sql.AS_OF} - lookback_days, NULL) AS start_date, if(is_valid, {sql.AS_OF}, NULL) AS end_date
    FROM numbers)"""

_TREND_LINES = f"""(
    SELECT setting_id, symbol, horizon_days, {sql.TREND_AGGREGATES}
    FROM {_RESOLVED} JOIN {_SYMBOL_ENTRIES} USING (setting_id) JOIN {sql.bars()} USING (symbol)
    WHERE trade_date >= start_date GROUP BY ALL)"""

LISTED_SYMBOLS = f"SELECT * FROM {_SYMBOL_ENTRIES}"

RESOLVED_SETTINGS = f"SELECT * FROM {_RESOLVED}"

SYMBOL_LIST_AUDIT = f"""
SELECT setting_id, is_json_array, len(strings) AS entries,
       len(strings) - len(list_distinct(strings)) AS repeated_entries,
       len(list_filter(strings, lambda e: e IS DISTINCT FROM {sql.normalize_symbol("e")})) AS unclean_entries,
       len(list_filter(strings, lambda e: NOT list_contains(known, e))) AS unmatched_entries
FROM (SELECT *, (SELECT coalesce(list(DISTINCT symbol), []) FROM stock_prices) AS known FROM {_SYMBOL_LISTS})"""

LIST_RETURNS = f"""
SELECT setting_id, trade_date, count(*) AS members, count(*) FILTER (close / base - 1 > 0) AS advancers,
       avg(close / base - 1) AS mean_return
FROM {_SYMBOL_ENTRIES} JOIN (SELECT *, lag(close) OVER ({sql.SERIES_WINDOW}) AS base FROM {sql.bars()}) USING (symbol)
WHERE base > 0 GROUP BY ALL"""

FORECASTS_PER_SETTING = f"""
SELECT setting_id, symbol, last_date + step AS ts,
       intercept + slope * (last_date + step - {sql.AS_OF}) AS predicted_close, horizon_days AS horizon_d
FROM (SELECT *, unnest(range(1, horizon_days + 1))::INT AS step FROM {_TREND_LINES} WHERE bars >= 2)"""

FORECAST_READINESS = f"""
WITH found AS (
    SELECT setting_id, is_valid, coalesce(sum(bars), 0)::BIGINT AS bars_found, count(*) FILTER (bars >= 2) AS usable
    FROM {_RESOLVED} LEFT JOIN {_TREND_LINES} USING (setting_id) GROUP BY ALL)
SELECT setting_id,
       CASE WHEN NOT is_valid THEN 'invalid' WHEN bars_found = 0 THEN 'no_training_data'
            WHEN usable = 0 THEN 'no_forecast' ELSE 'ready' END AS status,
       if(is_valid, bars_found, NULL) AS training_rows, if(is_valid, usable, NULL) AS trainable_series
FROM found"""

CHART_SUMMARIES = f"""
SELECT setting_id, symbol, count(*) AS points, max(trade_date) AS last_date,
       count(*) FILTER (round(close - ma_20, 6) > 0) AS above_ma,
       count(*) FILTER (zone = 'overbought') AS overbought, count(*) FILTER (zone = 'oversold') AS oversold
FROM {_RESOLVED} JOIN {_SYMBOL_ENTRIES} USING (setting_id) JOIN {sql.indicators()} USING (symbol)
WHERE lookback_days >= 1 AND trade_date >= {sql.AS_OF} - lookback_days GROUP BY ALL"""
