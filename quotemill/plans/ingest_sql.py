"""DuckDB reference queries for the ingestion jobs."""

from quotemill.plans import common_sql as sql

_DELIVERY_BAR_KEY = "delivery_id, symbol, trade_date"

MERGED_PRICES = f"SELECT * FROM {sql.LOADED_PRICES}"

REPLACED_PRICES = f"SELECT * FROM {sql.DAILY_BATCH}"

FILE_QUOTES = f"""(
    WITH split AS (
        SELECT file_id, symbols, string_split_regex(body, '\\r?\\n|\\r$') AS lines FROM quote_files),
    asked AS (
        SELECT DISTINCT file_id, {sql.normalize_symbol("entry")} AS symbol
        FROM (SELECT file_id, unnest(symbols) AS entry FROM split)),
    numbered AS (
        SELECT file_id, string_split(lines[1], ',') AS header, string_split(unnest(lines), ',') AS cells,
               generate_subscripts(lines, 1) AS seq
        FROM split)
    SELECT file_id AS delivery_id, seq, symbol, cells[1] AS ts,
        nullif(cells[coalesce(list_position(header, symbol || '_Open'), list_position(header, 'Open'))], '') AS open,
        nullif(cells[coalesce(list_position(header, symbol || '_High'), list_position(header, 'High'))], '') AS high,
        nullif(cells[coalesce(list_position(header, symbol || '_Low'), list_position(header, 'Low'))], '') AS low,
        nullif(cells[coalesce(list_position(header, symbol || '_Close'), list_position(header, 'Close'))], '') AS close,
        nullif(cells[coalesce(list_position(header, symbol || '_Adj Close'), list_position(header, 'Adj Close'),
                              list_position(header, symbol || '_Adj_Close'), list_position(header, 'Adj_Close'))],
               '') AS adj_close,
        nullif(cells[coalesce(list_position(header, symbol || '_Volume'), list_position(header, 'Volume'))],
               '') AS volume
    FROM numbered JOIN asked USING (file_id) WHERE seq > 1)"""

FILE_BARS = f"""
SELECT delivery_id AS file_id, trade_date, symbol, {sql.MEASURES}
FROM {sql.clean_quotes(sql.parse_quotes(FILE_QUOTES), _DELIVERY_BAR_KEY)}"""

WIDE_QUOTES = """(
    SELECT frame_id AS delivery_id, seq, ts, 'ZUNDEX' AS symbol, zundex_open AS open, zundex_high AS high,
           zundex_low AS low, zundex_close AS close, zundex_adj_close AS adj_close, zundex_volume AS volume
    FROM quotes_wide
    UNION ALL SELECT frame_id, seq, ts, 'QORVAJ', qorvaj_open, qorvaj_high, qorvaj_low, qorvaj_close,
                     qorvaj_adj_close, qorvaj_volume FROM quotes_wide
    UNION ALL SELECT frame_id, seq, ts, 'VELQOZ', velqoz_open, velqoz_high, velqoz_low, velqoz_close,
                     NULL, velqoz_volume FROM quotes_wide
    UNION ALL SELECT frame_id, seq, ts, 'XANTUQ', NULL, NULL, NULL, xantuq_close,
                     xantuq_adj_close, xantuq_volume FROM quotes_wide)"""

WIDE_BARS = f"""
SELECT delivery_id AS frame_id, trade_date, symbol, {sql.MEASURES}
FROM {sql.clean_quotes(sql.parse_quotes(WIDE_QUOTES), _DELIVERY_BAR_KEY)}"""

NESTED_QUOTES = """(
    SELECT frame_id AS delivery_id, seq, ts::DATE AS trade_date, upper(ticker) AS symbol,
           if(isfinite(bar.open), bar.open, NULL) AS open, if(isfinite(bar.high), bar.high, NULL) AS high,
           if(isfinite(bar.low), bar.low, NULL) AS low, if(isfinite(bar.close), bar.close, NULL) AS close,
           if(isfinite(bar.adj_close), bar.adj_close, NULL) AS adj_close,
           if(bar.volume = floor(bar.volume), try_cast(bar.volume AS BIGINT), NULL) AS volume,
           coalesce(isfinite(bar.adj_close), false) AS adj_given
    FROM (UNPIVOT quotes_nested ON COLUMNS(* EXCLUDE (frame_id, seq, ts)) INTO NAME ticker VALUE bar))"""

NESTED_BARS = f"SELECT trade_date, symbol, {sql.MEASURES}, delivery_id AS frame_id FROM {sql.clean_quotes(NESTED_QUOTES)}"

TYPED_QUOTES = f"SELECT delivery_id, seq, trade_date, symbol, {sql.MEASURES} FROM {sql.DAILY_QUOTES}"

REJECTED_QUOTES = f"""
WITH judged AS (
    SELECT *, CASE WHEN symbol IS NULL THEN 'bad_symbol' WHEN trade_date IS NULL THEN 'bad_date'
                   WHEN close IS NULL THEN 'bad_close'
                   WHEN count(close) OVER (PARTITION BY {_DELIVERY_BAR_KEY} ORDER BY seq) > 1 THEN 'duplicate'
              END AS reason
    FROM {sql.parse_quotes("(SELECT DISTINCT * FROM quote_feed)")})
SELECT delivery_id, seq, raw_symbol AS symbol, ts, raw_close AS close, reason FROM judged WHERE reason IS NOT NULL"""

LOAD_METRICS = f"""
SELECT count(*) AS rows_loaded, count(*) - count(p.symbol) AS rows_inserted,
       count(p.symbol) FILTER (b.close IS DISTINCT FROM p.close OR b.volume IS DISTINCT FROM p.volume)
           AS rows_corrected,
       (SELECT count(*) FROM stock_prices) + count(*) - count(p.symbol) AS total_rows, count(*) = 0 AS skipped
FROM {sql.DAILY_BATCH} b LEFT JOIN stock_prices p ON p.symbol = b.symbol AND p.trade_date = b.trade_date"""

MONTHLY_SUMMARY = """
SELECT date_trunc('month', trade_date)::DATE AS month_start, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
       count(*) - count(close) AS null_closes, min(trade_date) AS first_date, max(trade_date) AS last_date,
       try_cast(sum(volume) AS BIGINT) AS total_volume
FROM stock_prices GROUP BY 1"""
