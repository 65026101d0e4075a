"""Parse, validate and deduplicate long-format quotes into bars.

A quote has a ``delivery_id`` (higher is later), a position ``seq`` within that delivery, a ``symbol``, a timestamp
``ts`` and the six measures. Wide and nested downloads are reshaped to this schema, so the same cleaning rules
apply to every source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import parse_trade_date
from quotemill.functions.numbers import (
    coerce_price,
    coerce_volume,
    finite_or_null,
    whole_number,
)
from quotemill.functions.text import normalize_symbol
from quotemill.operators.merging import deduplicate_by_max
from quotemill.operators.skew import broadcast_or_skew_safe_lookup
from quotemill.schemas import BAR_KEY, MEASURES

REPORT_KEY = ("delivery_id", *BAR_KEY)


def parse_measures(quotes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Parse string or numeric measures into finite prices and integer volumes. Invalid values become null."""
    dtypes = dict(quotes.dtypes)
    return quotes.withColumns(
        {name: _parse_measure(name, dtypes[name]) for name in measures}
    )


def parse_quotes(
    quotes: DataFrame, measures: Sequence[str] = MEASURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Normalize each quote's symbol and parse its trade date and measures. Unparseable values become null.

    No rows are dropped. Columns named in ``keep`` pass through unchanged.
    """
    ts = F.col("ts")
    trade_date = (
        parse_trade_date(ts)
        if dict(quotes.dtypes)["ts"] == "string"
        else ts.cast("date")
    )
    keyed = quotes.withColumns(
        {"trade_date": trade_date, "symbol": normalize_symbol(F.col("symbol"))}
    )
    projected = keyed.select(
        "delivery_id", "seq", "trade_date", "symbol", *measures, *keep
    )
    return parse_measures(_add_pushdown_barrier(projected, BAR_KEY), measures)


def filter_date_range(typed: DataFrame, start: date, end: date) -> DataFrame:
    """Return quotes with a trade date from ``start`` (inclusive) to ``end`` (exclusive)."""
    return typed.filter((F.col("trade_date") >= start) & (F.col("trade_date") < end))


def is_valid() -> Column:
    """Return a predicate that checks a parsed quote has the symbol, trade date and close required for a bar."""
    return (
        F.col("symbol").isNotNull()
        & F.col("trade_date").isNotNull()
        & F.col("close").isNotNull()
    )


def drop_bad_dates(typed: DataFrame) -> DataFrame:
    """Drop parsed quotes with a null trade date."""
    return typed.filter(F.col("trade_date").isNotNull())


def drop_invalid_quotes(typed: DataFrame) -> DataFrame:
    """Drop parsed quotes with a null symbol, trade date or close."""
    return _add_pushdown_barrier(typed, ["close"]).filter(is_valid())


def valid_quotes(
    quotes: DataFrame, measures: Sequence[str] = ("close",), keep: Sequence[str] = ()
) -> DataFrame:
    """Parse quotes and return the valid ones. Only the requested measures are parsed."""
    return drop_invalid_quotes(parse_quotes(quotes, measures, keep))


def dedupe_bars(
    valid: DataFrame, per_delivery: bool = False, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to one quote per bar, or per bar and delivery if ``per_delivery`` is set.

    Keeps the first row of the latest delivery. Rows with a null ``delivery_id`` have the lowest priority.
    ``within`` lists additional grouping columns.
    """
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    inverted_seq = F.bitwise_not("seq")
    if per_delivery:
        return deduplicate_by_max(valid, (*within, *REPORT_KEY), inverted_seq)
    return deduplicate_by_max(valid, (*within, *BAR_KEY), "delivery_id", inverted_seq)


def pending_deliveries(quotes: DataFrame) -> DataFrame:
    """Return deliveries with any quote not yet ``absorbed``. All their rows are kept for :func:`fill_adj_close`."""
    completed = (
        quotes.groupBy("delivery_id")
        .agg(F.bool_and("absorbed").alias("done"))
        .filter("done")
        .select("delivery_id")
    )
    return broadcast_or_skew_safe_lookup(
        quotes.drop("absorbed"), completed, ["delivery_id"], "seq", "left_anti"
    )


def fill_adj_close(bars: DataFrame, dated_df: DataFrame) -> DataFrame:
    """Fill ``adj_close`` from ``close`` where a delivery has no adjusted value for the symbol on any dated row.

    The fill is all or nothing: filling individual gaps would mix adjusted and unadjusted prices in one series.
    ``dated_df`` holds the raw values, since even unparseable text shows that the source provides adjusted prices.
    """
    adj = F.col("adj_close")
    join_keys = ["delivery_id", "symbol"]
    provided = (
        F.nullif(adj, F.lit("NaN"))
        if dict(dated_df.dtypes)["adj_close"] == "string"
        else finite_or_null(adj.cast("double"))
    )
    unadjusted = (
        dated_df.groupBy(*join_keys)
        .agg((F.count(provided) == 0).alias("unadjusted"))
        .filter("unadjusted")
    )
    filled = F.when(F.col("unadjusted"), F.col("close")).otherwise(adj)
    return (
        bars.join(unadjusted, join_keys, "left")
        .withColumn("adj_close", filled)
        .select(bars.columns)
    )


def clean_quotes(
    quotes: DataFrame,
    per_delivery: bool = False,
    wanted: Callable[[DataFrame], DataFrame] = drop_bad_dates,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Clean quotes into bars, retaining ``delivery_id``, ``seq`` and the columns named in ``keep``.

    ``wanted`` filters quotes by normalized symbol and trade date. The default keeps every quote with a valid date.
    """
    # Deduplicating across deliveries drops most quotes, so only the close is parsed beforehand.
    eager = MEASURES if per_delivery else ("close",)
    deferred = [name for name in MEASURES if name not in eager]
    deduped = dedupe_bars(
        drop_invalid_quotes(
            wanted(parse_quotes(quotes, eager, keep=[*deferred, *keep]))
        ),
        per_delivery,
    )
    return fill_adj_close(
        parse_measures(deduped, deferred),
        wanted(parse_quotes(quotes, measures=(), keep=["adj_close"])),
    )


def discarded_quotes(quotes: DataFrame) -> DataFrame:
    """Return each distinct quote rejected by cleaning, as raw text, with the first ``reason`` that applies."""
    with_raw = quotes.withColumn("raw", F.struct("symbol", "ts", "close"))
    typed = _add_pushdown_barrier(
        parse_quotes(with_raw, ["close"], keep=["raw"]), ["close"]
    )
    duplicate_keys = (
        valid_quotes(quotes)
        .groupBy(*REPORT_KEY)
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .filter(F.col("first_seq") < F.col("last_seq"))
    )
    reason = (
        F.when(F.col("symbol").isNull(), "bad_symbol")
        .when(F.col("trade_date").isNull(), "bad_date")
        .when(F.col("close").isNull(), "bad_close")
        .when(F.col("seq") > F.col("first_seq"), "duplicate")
    )
    flagged = broadcast_or_skew_safe_lookup(
        typed, duplicate_keys, REPORT_KEY, spread_by="seq"
    ).withColumn("reason", reason)
    return (
        flagged.filter(F.col("reason").isNotNull())
        .select("delivery_id", "seq", "raw.*", "reason")
        .distinct()
    )


def _parse_measure(name: str, data_type: str) -> Column:
    column = F.col(name)
    if data_type == "string":
        return coerce_volume(column) if name == "volume" else coerce_price(column)
    if name != "volume":
        return finite_or_null(column.cast("double"))
    return (
        whole_number(column)
        if data_type in ("double", "float")
        else coerce_volume(column.cast("string"))
    )


def _add_pushdown_barrier(df: DataFrame, barrier_cols: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on the given columns by passing them through a single-row generator.

    Otherwise Spark pushes each filter below the projection and re-evaluates the parsing expressions in the filter.
    """
    other_cols = [name for name in df.columns if name not in barrier_cols]
    return df.select(*other_cols, F.inline(F.array(F.struct(*barrier_cols)))).select(
        df.columns
    )
