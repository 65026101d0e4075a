"""DuckDB reference queries for the transform jobs."""

from quotemill.plans import common_sql as sql


def snapshot(prices: str) -> str:
    """Return SQL for the history after a snapshot of ``prices``, with each version's change type in ``event``."""
    matches_open_version = (
        "v.symbol = p.symbol AND v.trade_date = p.trade_date AND v.valid_to IS NULL"
    )
    values_match = "v.close IS NOT DISTINCT FROM p.close AND v.volume IS NOT DISTINCT FROM p.volume"
    return f"""(
        WITH current_prices AS (SELECT * FROM {prices}),
        versions AS (
            SELECT DISTINCT *, EXISTS (FROM current_prices p WHERE {matches_open_version} AND NOT ({values_match})) AS ends
            FROM stock_snapshot v)
        SELECT trade_date, symbol, {sql.MEASURES}, load_ts, row_key, version_id, valid_from,
               if(ends, {sql.RUN_TS}, valid_to) AS valid_to, if(ends, 'closed', 'kept') AS event
        FROM versions
        UNION ALL
        SELECT trade_date, symbol, {sql.MEASURES}, load_ts, concat(symbol, '-', trade_date),
               md5(concat(symbol, '-', trade_date, '|', {sql.RUN_TS})), {sql.RUN_TS}, NULL, 'opened'
        FROM current_prices p WHERE NOT EXISTS (FROM versions v WHERE {matches_open_version} AND {values_match}))"""


UPDATED_HISTORY = f"SELECT * EXCLUDE (event) FROM {snapshot('stock_prices')}"

INDICATOR_ROWS = f"""
SELECT trade_date, symbol, close, ma_20, price_momentum, rsi_14, {sql.RUN_TS} AS load_ts FROM {sql.indicators()}"""

STAGE_REPORT = f"""
WITH events AS (
    SELECT symbol, count(*) FILTER (event = 'closed') AS versions_closed,
           count(*) FILTER (event = 'opened') AS versions_opened
    FROM {snapshot("stock_prices")} GROUP BY symbol),
sizes AS (SELECT symbol, count(*) FILTER (isfinite(close)) AS indicator_rows FROM stock_prices GROUP BY symbol)
SELECT symbol, versions_closed, versions_opened, indicator_rows, ma_20, price_momentum, rsi_14
FROM sizes JOIN events USING (symbol) LEFT JOIN {sql.latest_per_symbol(sql.indicators())} USING (symbol)"""

AFFECTED_INDICATOR_ROWS = f"""
WITH winners AS (SELECT symbol, trade_date, close FROM {sql.FEED_BARS}),
changed AS (SELECT *, true AS is_changed FROM (FROM winners EXCEPT SELECT symbol, trade_date, close FROM stock_prices))
SELECT trade_date, symbol, close, ma_20, price_momentum, rsi_14
FROM {sql.indicators(sql.upsert("stock_prices", "winners", "symbol, trade_date, close"))}
LEFT JOIN changed USING (symbol, trade_date, close)
QUALIFY bool_or(is_changed) OVER ({sql.SERIES_WINDOW} ROWS 19 PRECEDING)"""

GAINS_AND_LOSSES = f"SELECT symbol, trade_date, price_change, gain, loss, avg_gain, avg_loss FROM {sql.indicators()}"

INDICATORS_BY_LENGTH = " UNION ALL ".join(
    f"""SELECT symbol, trade_date, {n} AS n, ma_20 AS ma, price_momentum AS momentum, rsi_14 AS rsi
        FROM {sql.indicators("stock_prices", n, n, n)}"""
    for n in (5, 10, 14, 20, 50, 200)
)

SMOOTHED_RSI = f"""
WITH RECURSIVE numbered AS (SELECT *, row_number() OVER ({sql.SERIES_WINDOW}) AS n FROM {sql.indicators()}),
means AS (
    SELECT symbol, n, avg_gain AS up, avg_loss AS down FROM numbered WHERE n = 15
    UNION ALL
    SELECT b.symbol, b.n, (13 * up + gain) / 14, (13 * down + loss) / 14
    FROM means m JOIN numbered b ON b.symbol = m.symbol AND b.n = m.n + 1)
SELECT symbol, trade_date, rsi_14, CASE WHEN down = 0 THEN 100 ELSE 100 * up / (up + down) END AS wilder_rsi
FROM numbered LEFT JOIN means USING (symbol, n)"""

EXPONENTIAL_AVERAGES = f"""
WITH RECURSIVE numbered AS (SELECT *, row_number() OVER ({sql.SERIES_WINDOW}) AS n FROM {sql.bars()}),
averages AS (
    SELECT symbol, trade_date, n, close AS ema_12, close AS ema_26, 0::DOUBLE AS macd_signal FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.trade_date, b.n, ema_12 + 2 / 13 * (close - ema_12) AS fast,
           ema_26 + 2 / 27 * (close - ema_26) AS slow, macd_signal + 2 / 10 * (fast - slow - macd_signal)
    FROM averages a JOIN numbered b ON b.symbol = a.symbol AND b.n = a.n + 1)
SELECT symbol, trade_date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal FROM averages"""
