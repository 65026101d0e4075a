"""DuckDB SQL fragments shared by the ``*_sql`` modules, written for clarity rather than performance.

The queries read each input from a view of the same name and use the pinned run settings.
"""

from __future__ import annotations

from quotemill.settings import PINNED_RUN

RUN_TS = f"TIMESTAMP '{PINNED_RUN.run_ts}'"
AS_OF = f"DATE '{PINNED_RUN.as_of}'"
START_DATE = f"DATE '{PINNED_RUN.start_date}'"
MEASURES = "open, high, low, close, adj_close, volume"
SERIES_WINDOW = "PARTITION BY symbol ORDER BY trade_date"
VERSION_WINDOW = "PARTITION BY symbol, trade_date ORDER BY valid_from"

# Matches any Unicode whitespace character.
_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_symbol(expr: str) -> str:
    """Return SQL that trims and uppercases a ticker symbol, yielding null if it is blank."""
    return f"nullif(upper({strip_whitespace(expr)}), '')"


def parse_leading_date(expr: str) -> str:
    """Return SQL that parses a leading YYYY-MM-DD date, yielding null if it is missing or invalid."""
    date_prefix = f"regexp_extract({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"CASE WHEN {expr} NOT LIKE '0000%' THEN try_cast({date_prefix} AS DATE) END"


def parse_price(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite DOUBLE, yielding null if it is invalid."""
    double_expr = f"try_cast({strip_whitespace(expr)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({strip_whitespace(expr)}, '{_DECIMAL_PATTERN}') AND isfinite({double_expr}) THEN {double_expr} END"


def parse_volume(expr: str) -> str:
    """Return SQL that parses a decimal string as a BIGINT, yielding null unless it is a 64-bit integer."""
    decimal_expr = f"try_cast({strip_whitespace(expr)} AS DECIMAL(38, 18))"
    return f"CASE WHEN {parse_price(expr)} IS NOT NULL AND {decimal_expr} = floor({decimal_expr}) THEN try_cast({decimal_expr} AS BIGINT) END"


def parse_quotes(quotes: str) -> str:
    """Return a subquery that parses long-format string quotes into typed columns."""
    price_columns = ", ".join(
        f"{parse_price(f'q.{name}')} AS {name}"
        for name in ("open", "high", "low", "close", "adj_close")
    )
    return f"""(
        SELECT q.* EXCLUDE (symbol, {MEASURES}), {normalize_symbol("q.symbol")} AS symbol,
               {parse_leading_date("q.ts")} AS trade_date, {price_columns}, {parse_volume("q.volume")} AS volume,
               coalesce(q.adj_close <> 'NaN', false) AS adj_given, q.symbol AS raw_symbol, q.close AS raw_close
        FROM {quotes} q)"""


def clean_quotes(typed_quotes: str, key: str = "symbol, trade_date") -> str:
    """Return a subquery that deduplicates valid quotes by key, keeping the first row of the latest delivery.

    ``adj_close`` falls back to ``close`` when a delivery has no adjusted closes at all for a symbol.
    """
    return f"""(
        SELECT * REPLACE (CASE WHEN adjusted THEN adj_close ELSE close END AS adj_close)
        FROM (SELECT *, bool_or(adj_given) OVER (PARTITION BY delivery_id, symbol) AS adjusted
              FROM {typed_quotes} WHERE symbol IS NOT NULL AND trade_date IS NOT NULL)
        WHERE close IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY delivery_id DESC, seq) = 1)"""


def upsert(
    target: str, source: str, columns: str, key: str = "symbol, trade_date"
) -> str:
    """Return a subquery for the result of upserting ``source`` into ``target`` by key."""
    return f"""(
        WITH incoming AS (SELECT {columns} FROM {source})
        SELECT {columns} FROM {target} ANTI JOIN incoming USING ({key}) UNION ALL SELECT * FROM incoming)"""


def bars(prices: str = "stock_prices") -> str:
    """Return a subquery that selects the rows with a finite close."""
    return f"(SELECT symbol, trade_date, close FROM {prices} WHERE isfinite(close))"


def indicators(
    prices: str = "stock_prices",
    ma_period: int = 20,
    momentum_period: int = 10,
    rsi_period: int = 14,
) -> str:
    """Return a subquery that adds the price change, gain, loss, indicators and RSI zone to each bar."""
    return f"""(
        WITH changes AS (SELECT *, close - lag(close) OVER ({SERIES_WINDOW}) AS price_change FROM {bars(prices)}),
        moves AS (SELECT *, greatest(price_change, 0) AS gain, greatest(-price_change, 0) AS loss FROM changes),
        frames AS (
            SELECT *, avg(close) OVER ({SERIES_WINDOW} ROWS {ma_period - 1} PRECEDING) AS ma_20,
                   close - lag(close, {momentum_period}) OVER ({SERIES_WINDOW}) AS price_momentum,
                   avg(gain) OVER ({SERIES_WINDOW} ROWS {rsi_period - 1} PRECEDING) AS avg_gain,
                   avg(loss) OVER ({SERIES_WINDOW} ROWS {rsi_period - 1} PRECEDING) AS avg_loss
            FROM moves),
        rated AS (
            SELECT *, CASE WHEN avg_loss = 0 THEN 100 ELSE 100 * avg_gain / (avg_gain + avg_loss) END AS rsi_14
            FROM frames)
        SELECT *, CASE WHEN round(rsi_14, 6) > 70 THEN 'overbought' WHEN round(rsi_14, 6) < 30 THEN 'oversold'
                       ELSE 'neutral' END AS zone
        FROM rated)"""


def latest_per_symbol(relation: str) -> str:
    """Return a subquery that selects the latest row for each symbol by trade date."""
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) = 1)"


TREND_AGGREGATES = f"""count(*) AS bars, max(trade_date) AS last_date, regr_slope(close, trade_date - {AS_OF}) AS slope,
           regr_intercept(close, trade_date - {AS_OF}) AS intercept"""


def trend_forecast(prices: str, start_date: str = START_DATE) -> str:
    """Return a subquery that fits a least-squares trend per symbol over the lookback and forecasts the horizon."""
    return f"""(
        WITH lines AS (
            SELECT symbol, {TREND_AGGREGATES} FROM {bars(prices)} WHERE trade_date >= {start_date} GROUP BY symbol),
        steps AS (SELECT *, unnest(range(1, {PINNED_RUN.horizon_days + 1}))::INT AS step FROM lines WHERE bars >= 2)
        SELECT symbol, last_date + step AS ts, step, intercept + slope * (last_date + step - {AS_OF}) AS predicted_close
        FROM steps)"""


WATCHLIST_SYMBOLS = f"(SELECT DISTINCT s AS symbol FROM (SELECT {normalize_symbol('symbol')} AS s FROM watchlist) WHERE s NOTNULL)"


def filter_by_watchlist(relation: str) -> str:
    """Return a subquery that filters a relation to watchlist symbols."""
    return f"(SELECT * FROM {relation} WHERE symbol IN {WATCHLIST_SYMBOLS})"


def published(prices: str = "stock_prices", forecasts: str = "forecasts") -> str:
    """Return a subquery that unions actual closes and forecasts for watchlist symbols."""
    return f"""(
        SELECT symbol, trade_date AS ts, close, 'ACTUAL' AS source, NULL::VARCHAR AS model_name FROM {filter_by_watchlist(prices)}
        UNION ALL SELECT symbol, ts, predicted_close, 'FORECAST', model_name FROM {filter_by_watchlist(forecasts)})"""


TYPED_FEED = parse_quotes("quote_feed")
VALID_QUOTE_PREDICATE = (
    "symbol IS NOT NULL AND trade_date IS NOT NULL AND close IS NOT NULL"
)
FEED_BARS = clean_quotes(TYPED_FEED)
FEED_BARS_PER_DELIVERY = clean_quotes(TYPED_FEED, key="delivery_id, symbol, trade_date")
DAILY_QUOTES = f"(SELECT * FROM {filter_by_watchlist(TYPED_FEED)} WHERE trade_date >= {START_DATE} AND trade_date < {AS_OF})"
DAILY_BATCH = f"(SELECT trade_date, symbol, {MEASURES}, {RUN_TS} AS load_ts FROM {clean_quotes(DAILY_QUOTES)})"
LOADED_PRICES = upsert(
    "stock_prices", DAILY_BATCH, f"trade_date, symbol, {MEASURES}, load_ts"
)

# Data quality tests that validate a relation named ``analytics`` against one named ``bars``.
_FAILURES = {
    **{
        f"not_null_{name}": f"analytics WHERE {name} IS NULL"
        for name in ("trade_date", "symbol", "ma_20", "rsi_14")
    },
    "unique_key": "(SELECT symbol FROM analytics GROUP BY symbol, trade_date HAVING count(*) > 1)",
    "complete": "bars ANTI JOIN analytics USING (symbol, trade_date)",
    "current_close": "analytics a JOIN bars b USING (symbol, trade_date) WHERE a.close IS DISTINCT FROM b.close",
}
ANALYTICS_TEST_REPORT = " UNION ALL ".join(
    f"""SELECT '{name}' AS test_name, count(*) AS failures, count(DISTINCT symbol) AS symbols, count(*) = 0 AS passed
        FROM {failures}"""
    for name, failures in _FAILURES.items()
)
