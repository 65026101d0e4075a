"""DuckDB reference queries for the data quality checks and health reports."""

from quotemill.plans import common_sql as sql
from quotemill.plans.ingest_sql import FILE_QUOTES, NESTED_QUOTES, WIDE_QUOTES

_TESTED_COLUMNS = {
    "stock_prices": (
        "trade_date",
        "symbol",
        "open",
        "high",
        "low",
        "close",
        "adj_close",
        "volume",
        "load_ts",
    ),
    "indicators": (
        "trade_date",
        "symbol",
        "close",
        "ma_20",
        "price_momentum",
        "rsi_14",
    ),
}
_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}', '{name}', count(*), count(*) - count({name}) FROM {table}"
    for table, names in _TESTED_COLUMNS.items()
    for name in names
)

NULL_COUNTS = f"""
WITH indicators AS {sql.indicators()}, counts (table_name, column_name, total_rows, null_rows) AS ({_COUNTS})
SELECT *, column_name IN ('trade_date', 'symbol', 'ma_20', 'rsi_14') AS required,
       NOT required OR null_rows = 0 AS passed
FROM counts"""

DUPLICATE_KEYS = f"""
WITH keyed (table_name, symbol, key_date, detail) AS (
    SELECT 'stock_prices', symbol, trade_date, '' FROM stock_prices
    UNION ALL SELECT 'stock_snapshot', symbol, trade_date, '' FROM stock_snapshot WHERE valid_to IS NULL
    UNION ALL SELECT 'forecasts', symbol, ts, model_name FROM forecasts
    UNION ALL SELECT 'final', symbol, ts, source FROM {sql.published()})
SELECT *, count(*) AS copies FROM keyed GROUP BY ALL HAVING count(*) > 1"""

INVALID_BARS = """
WITH usable AS (
    SELECT symbol, trade_date, volume, if(isfinite(open), open, NULL) AS o, if(isfinite(high), high, NULL) AS h,
           if(isfinite(low), low, NULL) AS l, if(isfinite(close), close, NULL) AS c,
           if(isfinite(adj_close), adj_close, NULL) AS a
    FROM stock_prices)
SELECT symbol, trade_date, 'missing_close' AS problem FROM usable WHERE c IS NULL
UNION ALL SELECT symbol, trade_date, 'non_positive_price' FROM usable
          WHERE o <= 0 OR h <= 0 OR l <= 0 OR c <= 0 OR a <= 0
UNION ALL SELECT symbol, trade_date, 'high_below_low' FROM usable WHERE h < l
UNION ALL SELECT symbol, trade_date, 'outside_range' FROM usable WHERE l <= h AND (o < l OR o > h OR c < l OR c > h)
UNION ALL SELECT symbol, trade_date, 'negative_volume' FROM usable WHERE volume < 0"""

ANALYTICS_TESTS = f"""
WITH analytics AS {sql.indicators()}, bars AS {sql.bars()} {sql.ANALYTICS_TEST_REPORT}"""

PRICE_SPIKES = f"""
SELECT * EXCLUDE (five), list_sort([five[(len(five) + 1) // 2], close, five[len(five) // 2 + 1]])[2] AS likely_close
FROM (SELECT *, lag(close) OVER w AS previous_close, lead(close) OVER w AS next_close,
             list_sort(list(close) OVER (w ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)) AS five
      FROM {sql.bars()} WINDOW w AS ({sql.SERIES_WINDOW}))
WHERE previous_close IS NOT NULL AND next_close IS NOT NULL AND abs(close - likely_close) > 0.5 * abs(likely_close)"""

STALE_PRICE_RUNS = f"""
WITH runs AS (
    SELECT *, row_number() OVER ({sql.SERIES_WINDOW}) - row_number() OVER (PARTITION BY symbol, close ORDER BY trade_date)
                  AS run,
           trade_date = max(trade_date) OVER (PARTITION BY symbol) AS is_last
    FROM {sql.bars()})
SELECT symbol, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS bars, close,
       bool_or(is_last) AS ongoing
FROM runs GROUP BY symbol, close, run HAVING count(*) >= 5"""

SOURCE_CONFLICTS = f"""
WITH reported AS (
    SELECT 'feed' AS source, symbol, trade_date, close FROM {sql.FEED_BARS}
    UNION ALL SELECT 'files', symbol, trade_date, close FROM {sql.clean_quotes(sql.parse_quotes(FILE_QUOTES))}
    UNION ALL SELECT 'wide', symbol, trade_date, close FROM {sql.clean_quotes(sql.parse_quotes(WIDE_QUOTES))}
    UNION ALL SELECT 'nested', symbol, trade_date, close FROM {sql.clean_quotes(NESTED_QUOTES)})
SELECT symbol, trade_date, count(*) AS sources,
       min(close) AS low_close, first(source ORDER BY close, source) AS low_source,
       max(close) AS high_close, last(source ORDER BY close, source) AS high_source
FROM reported GROUP BY symbol, trade_date HAVING low_close < high_close"""

SESSION_GAPS = f"""
WITH pairs AS (SELECT symbol, lag(trade_date) OVER ({sql.SERIES_WINDOW}) AS since, trade_date FROM {sql.bars()}),
sessions AS (SELECT DISTINCT trade_date AS day FROM pairs)
SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*) AS sessions_missing
FROM pairs JOIN sessions ON day > since AND day < trade_date GROUP BY symbol, trade_date"""

FRESHNESS = f"""
SELECT symbol, count(trade_date) AS bars, min(trade_date) AS first_date, max(trade_date) AS last_date,
       (any_value(newest) - max(trade_date))::INT AS days_behind,
       CASE WHEN bars = 0 THEN 'missing' WHEN days_behind = 0 THEN 'current' ELSE 'stale' END AS status
FROM {sql.WATCHLIST_SYMBOLS} LEFT JOIN (SELECT *, max(trade_date) OVER () AS newest FROM {sql.bars()}) USING (symbol)
GROUP BY symbol"""

DELIVERY_COUNTS = f"""
SELECT delivery_id, count(*) AS rows_received, count(*) - count(DISTINCT seq) AS rows_resent,
       count(DISTINCT seq) FILTER (NOT ok) AS rows_invalid,
       count(DISTINCT seq) FILTER (ok) - count(DISTINCT (symbol, trade_date)) FILTER (ok) AS rows_duplicate,
       count(DISTINCT (symbol, trade_date)) FILTER (ok) AS bars, count(DISTINCT symbol) FILTER (ok) AS symbols,
       min(trade_date) FILTER (ok) AS first_date, max(trade_date) FILTER (ok) AS last_date
FROM (SELECT *, {sql.VALID_QUOTE_PREDICATE} AS ok FROM {sql.TYPED_FEED}) GROUP BY delivery_id"""

# The exact counts, which the job only approximates.
EXACT_FEED_COVERAGE = f"""
WITH fetched AS (SELECT fetched_at::DATE AS fetch_date, symbol, trade_date FROM {sql.TYPED_FEED} WHERE {sql.VALID_QUOTE_PREDICATE})
SELECT fetch_date, count(*) AS valid_rows, count(DISTINCT symbol) AS symbols,
       count(DISTINCT (symbol, trade_date)) AS bars,
       (SELECT count(DISTINCT (e.symbol, e.trade_date)) FROM fetched e WHERE e.fetch_date <= f.fetch_date)
           AS bars_so_far
FROM fetched f GROUP BY fetch_date"""

MOST_FETCHED_SYMBOLS = f"""
SELECT symbol, count(*) AS estimated_rows FROM {sql.TYPED_FEED} WHERE symbol IS NOT NULL
GROUP BY symbol ORDER BY estimated_rows DESC, symbol LIMIT 20"""
