"""DuckDB reference queries for the price history jobs."""

from quotemill.plans import common_sql as sql

_DISTINCT_VERSIONS = "(SELECT DISTINCT * FROM stock_snapshot)"


def _versions_as_of(*timestamps: str) -> str:
    return f"""(
        SELECT known_at, symbol, trade_date, {sql.MEASURES}, valid_from
        FROM (SELECT *, unnest({list(timestamps)})::TIMESTAMP AS known_at FROM stock_snapshot)
        WHERE valid_from <= known_at AND (valid_to IS NULL OR valid_to > known_at)
        QUALIFY row_number() OVER (PARTITION BY known_at, symbol, trade_date ORDER BY valid_from DESC) = 1)"""


POINT_IN_TIME_BARS = (
    f"SELECT * FROM {_versions_as_of('2025-07-01', '2025-08-01', '2025-09-01')}"
)

REVISIONS = f"""
WITH paired AS (
    SELECT symbol, trade_date, valid_from AS revised_at, (valid_from::DATE - trade_date)::INT AS days_late,
           lag(close) OVER w AS old_close, close AS new_close, lag(volume) OVER w AS old_volume, volume AS new_volume
    FROM {_DISTINCT_VERSIONS} WINDOW w AS ({sql.VERSION_WINDOW}) QUALIFY row_number() OVER w > 1)
SELECT *, CASE WHEN old_close IS DISTINCT FROM new_close AND old_volume IS DISTINCT FROM new_volume THEN 'both'
               WHEN old_close IS DISTINCT FROM new_close THEN 'close'
               WHEN old_volume IS DISTINCT FROM new_volume THEN 'volume' ELSE 'none' END AS changed
FROM paired"""

INVALID_VERSIONS = f"""
SELECT *, CASE WHEN next_valid_from IS NULL THEN 'last_closed' WHEN valid_to IS NULL THEN 'not_closed'
               WHEN valid_to > next_valid_from THEN 'overlap' ELSE 'gap' END AS problem
FROM (SELECT symbol, trade_date, valid_from, valid_to, lead(valid_from) OVER ({sql.VERSION_WINDOW}) AS next_valid_from
      FROM {_DISTINCT_VERSIONS})
WHERE valid_to IS DISTINCT FROM next_valid_from"""

HISTORY_DRIFT = """
WITH open_versions AS (
    SELECT * FROM stock_snapshot WHERE valid_to IS NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY valid_from DESC) = 1),
judged AS (
    SELECT symbol, trade_date,
           CASE WHEN v.symbol IS NULL THEN 'not_in_history' WHEN p.symbol IS NULL THEN 'not_in_prices'
                WHEN v.close IS DISTINCT FROM p.close OR v.volume IS DISTINCT FROM p.volume THEN 'checked_differs'
                WHEN v.open IS DISTINCT FROM p.open OR v.high IS DISTINCT FROM p.high OR v.low IS DISTINCT FROM p.low
                     OR v.adj_close IS DISTINCT FROM p.adj_close THEN 'unchecked_differs' END AS status
    FROM stock_prices p FULL JOIN open_versions v USING (symbol, trade_date))
SELECT * FROM judged WHERE status IS NOT NULL"""

HISTORY_FROM_DELIVERIES = f"""
WITH openings AS (
    SELECT * FROM {sql.FEED_BARS_PER_DELIVERY} WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY delivery_id)
    QUALIFY close IS DISTINCT FROM lag(close) OVER w OR volume IS DISTINCT FROM lag(volume) OVER w)
SELECT symbol, trade_date, (row_number() OVER turn)::INT AS version_no, delivery_id, close, volume,
       fetched_at AS valid_from, lead(fetched_at) OVER turn AS valid_to
FROM openings WINDOW turn AS (PARTITION BY symbol, trade_date ORDER BY delivery_id)"""

RESTATED_INDICATORS = f"""
SELECT symbol, trade_date, o.ma_20 AS old_ma_20, n.ma_20 AS new_ma_20, o.rsi_14 AS old_rsi_14, n.rsi_14 AS new_rsi_14
FROM {sql.indicators(_versions_as_of("2025-09-01"))} o JOIN {sql.indicators()} n USING (symbol, trade_date)
WHERE abs(o.ma_20 - n.ma_20) > 0.000002 OR abs(o.rsi_14 - n.rsi_14) > 0.000002"""

TRAININGS_ON_REVISED_DATA = """
WITH trainings AS (SELECT DISTINCT symbol, model_name, trained_at FROM forecasts),
seen AS (
    SELECT symbol, model_name, trained_at, trade_date, close AS close_then
    FROM trainings JOIN stock_snapshot USING (symbol)
    WHERE trade_date >= trained_at::DATE - 365 AND valid_from <= trained_at
      AND (valid_to IS NULL OR valid_to > trained_at)
    QUALIFY row_number() OVER (PARTITION BY symbol, model_name, trained_at, trade_date ORDER BY valid_from DESC) = 1)
SELECT symbol, model_name, trained_at, count(*) FILTER (isfinite(close_then)) AS training_bars,
       count(*) FILTER (isfinite(close_then) AND close_then IS DISTINCT FROM close) AS revised_bars
FROM trainings LEFT JOIN seen USING (symbol, model_name, trained_at) LEFT JOIN stock_prices USING (symbol, trade_date)
GROUP BY ALL"""

FIRST_KNOWN_INDICATORS = f"""
WITH firsts AS (SELECT symbol, trade_date, min(valid_from) AS known_at FROM stock_snapshot GROUP BY ALL),
readings AS (
    SELECT {{'ticker': symbol, 'moment': known_at}} AS symbol, trade_date, close
    FROM (SELECT symbol, known_at, trade_date, close
          FROM (SELECT DISTINCT symbol, known_at FROM firsts) JOIN stock_snapshot USING (symbol)
          WHERE valid_from <= known_at AND (valid_to IS NULL OR valid_to > known_at)
          QUALIFY row_number() OVER (PARTITION BY symbol, known_at, trade_date ORDER BY valid_from DESC) = 1))
SELECT f.*, close, ma_20, price_momentum, rsi_14
FROM firsts f JOIN {sql.indicators("readings")} i
  ON i.symbol.ticker = f.symbol AND i.symbol.moment = f.known_at AND i.trade_date = f.trade_date"""
