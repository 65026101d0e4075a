"""DuckDB reference queries for the chart and screener jobs."""

from quotemill.plans import common_sql as sql

_INDICATORS = "trade_date, symbol, close, ma_20, price_momentum, rsi_14"

CLOSES_WITH_AVERAGE = f"SELECT symbol, trade_date, close, ma_20 FROM {sql.filter_by_watchlist(sql.indicators())}"

RSI_ZONES = f"SELECT symbol, trade_date, rsi_14, zone FROM {sql.indicators()}"

FILTERED_INDICATORS = f"""
SELECT {_INDICATORS} FROM {sql.filter_by_watchlist(sql.indicators())} WHERE trade_date BETWEEN '2025-07-01' AND '2025-08-29'"""

LATEST_INDICATORS = (
    f"SELECT {_INDICATORS}, zone FROM {sql.latest_per_symbol(sql.indicators())}"
)

CROSSOVERS = f"""
SELECT symbol, trade_date, if(side > 0, 'up', 'down') AS direction, close, ma_20
FROM (SELECT *, sign(round(close - ma_20, 6)) AS side FROM {sql.indicators()})
WHERE side <> 0 QUALIFY side <> lag(side) OVER ({sql.SERIES_WINDOW})"""

ZONE_EPISODES = f"""
WITH runs AS (
    SELECT *, row_number() OVER ({sql.SERIES_WINDOW}) - row_number() OVER (PARTITION BY symbol, zone ORDER BY trade_date)
                  AS run,
           trade_date = max(trade_date) OVER (PARTITION BY symbol) AS is_last
    FROM {sql.indicators()})
SELECT symbol, min(trade_date) AS start_date, max(trade_date) AS end_date, zone, count(*) AS bars,
       if(zone = 'overbought', max(rsi_14), min(rsi_14)) AS extreme_rsi, bool_or(is_last) AS ongoing
FROM runs WHERE zone <> 'neutral' GROUP BY symbol, zone, run"""

MARKET_BREADTH = f"""
SELECT trade_date, count(*) AS symbols, count(*) FILTER (price_change > 0) AS advancers,
       count(*) FILTER (price_change < 0) AS decliners, count(*) FILTER (round(close - ma_20, 6) > 0) AS above_ma,
       count(*) FILTER (zone = 'overbought') AS overbought, count(*) FILTER (zone = 'oversold') AS oversold
FROM {sql.indicators()} GROUP BY trade_date"""

TOP_MOMENTUM_SYMBOLS = f"""
WITH based AS (SELECT *, lag(close, 10) OVER ({sql.SERIES_WINDOW}) AS base FROM {sql.bars()})
SELECT trade_date,
       (row_number() OVER (PARTITION BY trade_date ORDER BY round((close - base) / base, 9) DESC, symbol))::INT
           AS place,
       symbol, close - base AS price_momentum, (close - base) / base AS momentum_ratio
FROM based WHERE base > 0 QUALIFY place <= 10"""

RESAMPLED_BARS = """
SELECT symbol, grain, date_trunc(grain, trade_date)::DATE AS period_start,
       first(open ORDER BY trade_date) FILTER (isfinite(open)) AS open, max(high) FILTER (isfinite(high)) AS high,
       min(low) FILTER (isfinite(low)) AS low, last(close ORDER BY trade_date) AS close,
       try_cast(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM stock_prices WHERE isfinite(close)) GROUP BY 1, 2, 3"""

RETURN_AND_RISK = f"""
WITH moves AS (
    SELECT *, adj_close / lag(adj_close) OVER ({sql.SERIES_WINDOW}) - 1 AS daily_return,
           1 - adj_close / max(adj_close) OVER ({sql.SERIES_WINDOW}) AS drawdown
    FROM stock_prices WHERE trade_date >= {sql.START_DATE} AND isfinite(adj_close) AND adj_close > 0)
SELECT symbol, count(*) AS bars, arg_max(adj_close, trade_date) / arg_min(adj_close, trade_date) - 1 AS total_return,
       stddev_samp(daily_return) AS volatility, max(drawdown) AS max_drawdown
FROM moves GROUP BY symbol"""

ADJUSTMENT_FACTOR_CHANGES = f"""
WITH steps AS (
    SELECT symbol, trade_date, adj_close / close AS factor,
           adj_close / close / lag(adj_close / close) OVER ({sql.SERIES_WINDOW}) - 1 AS step
    FROM stock_prices WHERE close > 0 AND adj_close > 0 AND isfinite(close) AND isfinite(adj_close))
SELECT * FROM steps WINDOW w AS ({sql.SERIES_WINDOW})
QUALIFY abs(step) >= 0.002 AND abs(lag(step) OVER w) < 0.002 AND abs(lead(step) OVER w) < 0.002"""

_FORWARD_CLOSES = " UNION ALL ".join(
    f"SELECT zone, {n} AS bars_ahead, close, lead(close, {n}) OVER ({sql.SERIES_WINDOW}) AS later FROM zoned"
    for n in (1, 5, 10)
)

FORWARD_RETURNS_BY_ZONE = f"""
WITH zoned AS {sql.indicators()}
SELECT zone, bars_ahead, count(*) AS cases, avg(later / close - 1) AS mean_return,
       median(later / close - 1) AS median_return, avg((later > close)::INT) AS up_share
FROM ({_FORWARD_CLOSES}) WHERE close > 0 AND later IS NOT NULL GROUP BY zone, bars_ahead"""

# Return all RSI values for each month, since the job's quantiles are only approximate.
MONTHLY_RSI_VALUES = f"""
SELECT date_trunc('month', trade_date)::DATE AS month_start, list(rsi_14) AS rsi FROM {sql.indicators()} GROUP BY 1"""

RSI_TRADES = f"""
WITH orders AS (
    SELECT symbol, zone, row_number() OVER w AS bar, lead(trade_date) OVER w AS day, lead(close) OVER w AS price
    FROM {sql.indicators()} WINDOW w AS ({sql.SERIES_WINDOW}) QUALIFY price > 0),
buys AS (FROM orders WHERE zone = 'oversold'), sales AS (FROM orders WHERE zone = 'overbought')
SELECT b.symbol, b.day AS entry_date, b.price AS entry_close, s.day AS exit_date, s.price AS exit_close,
       s.bar - b.bar AS bars_held, s.price / b.price - 1 AS trade_return
FROM buys b ASOF LEFT JOIN sales s ON b.symbol = s.symbol AND b.bar < s.bar
QUALIFY row_number() OVER (PARTITION BY b.symbol, s.bar ORDER BY b.bar) = 1"""
