"""The moving average, momentum and relative strength index (RSI) of every bar."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions import indicators as I
from quotemill.functions.dates import date_literal
from quotemill.functions.numbers import is_finite
from quotemill.operators.merging import upsert
from quotemill.schemas import BAR_KEY

INDICATOR_COLUMNS = (
    "trade_date",
    "symbol",
    "close",
    "ma_20",
    "price_momentum",
    "rsi_14",
)
# Number of consecutive bars that one indicator row depends on, including the current bar.
MAX_WINDOW_BARS = max(I.AVERAGE_BARS, I.MOMENTUM_BARS + 1, I.RSI_BARS + 1)

_MAX_DIRECT_FRAME_BARS = 20


def closes(prices: DataFrame) -> DataFrame:
    """Select the key and close of every bar with a finite close. Missing days are not filled."""
    return prices.select(*BAR_KEY, "close").filter(is_finite(F.col("close")))


def with_gains(bars: DataFrame) -> DataFrame:
    """Add ``price_change`` and its ``gain`` and ``loss`` components."""
    gain, loss = I.gain_loss(F.col("price_change"))
    return bars.withColumn("price_change", I.price_change()).withColumns(
        {"gain": gain, "loss": loss}
    )


def avg_gain_loss(bars: DataFrame, length: int = I.RSI_BARS) -> DataFrame:
    """Add the price change columns and the simple moving averages ``avg_gain`` and ``avg_loss``."""
    return with_gains(bars).withColumns(
        {f"avg_{name}": I.moving_average(name, length) for name in ("gain", "loss")}
    )


def with_indicators(bars: DataFrame) -> DataFrame:
    """Add the price change columns, ``ma_20``, ``price_momentum`` and ``rsi_14``. Spark prunes any that are unused."""
    rsi_window = I.trailing_window(I.RSI_BARS)
    windowed = with_gains(bars).withColumns(
        {
            "ma_20": I.moving_average(),
            "price_momentum": I.price_momentum(),
            "gains": F.sum("gain").over(rsi_window),
            "losses": F.sum("loss").over(rsi_window),
        }
    )
    return windowed.withColumn("rsi_14", I.rsi(F.col("gains"), F.col("losses"))).drop(
        "gains", "losses"
    )


def indicator_rows(prices: DataFrame) -> DataFrame:
    """Build the analytics table rows, one per bar, with a single shuffle and no join."""
    return with_indicators(closes(prices)).select(*INDICATOR_COLUMNS)


def get_latest_bars(bars: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` bars per symbol, ranked by ``age`` from 1. Tasks drop older bars before the shuffle."""
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    )
    return bars.withColumn("age", recency_rank).filter(F.col("age") <= count)


def closes_since(
    prices: DataFrame, start: date, warm_up: int = MAX_WINDOW_BARS
) -> DataFrame:
    """Return the bars from ``start`` on, plus each symbol's ``warm_up`` preceding bars, however old, to fill the windows."""
    bars = closes(prices)
    is_before_start = F.col("trade_date") < date_literal(start)
    return (
        get_latest_bars(bars.filter(is_before_start), warm_up)
        .drop("age")
        .unionByName(bars.filter(~is_before_start))
    )


def latest_indicator_rows(prices: DataFrame) -> DataFrame:
    """Return the latest indicator row for each symbol, with its RSI ``zone``."""
    latest = with_indicators(get_latest_bars(closes(prices), MAX_WINDOW_BARS)).filter(
        F.col("age") == 1
    )
    return latest.select(*INDICATOR_COLUMNS, I.rsi_zone(F.col("rsi_14")).alias("zone"))


def find_changed_closes(prices: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the bars in ``batch`` that are new or whose close differs from the stored one."""
    return closes(batch).join(prices, [*BAR_KEY, "close"], "left_anti")


def find_mismatched_closes(analytics: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the bars whose close is missing or different in ``analytics``, plus its orphaned keys with a null close."""
    joined = bars.join(
        analytics.select(*BAR_KEY, F.col("close").alias("built")), list(BAR_KEY), "full"
    )
    return joined.filter(~F.col("close").eqNullSafe(F.col("built"))).drop("built")


def affected_indicator_rows(prices: DataFrame, changed: DataFrame) -> DataFrame:
    """Upsert ``changed`` into ``prices`` and recompute indicators for every bar whose window includes a change.

    Unchanged series are filtered out before the sort, and bars too far from a change before the indicator windows.
    """
    stored = closes(prices).join(
        changed.select("symbol").distinct(), "symbol", "left_semi"
    )
    bars = upsert(
        stored.withColumn("changed", F.lit(0)),
        changed.withColumn("changed", F.lit(1)),
        BAR_KEY,
    )
    full_window = I.symbol_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_counts = bars.withColumns(
        {
            "changes": F.sum("changed").over(I.expanding_window()),
            "total": F.sum("changed").over(full_window),
        }
    )
    changes_before_window = F.coalesce(I.lag_bars("changes", MAX_WINDOW_BARS), F.lit(0))
    flagged = with_counts.withColumns(
        {
            "affected": F.col("changes") > changes_before_window,
            "needed": F.coalesce(
                I.lead_bars("changes", MAX_WINDOW_BARS - 1), F.col("total")
            )
            > changes_before_window,
        }
    )
    return (
        with_indicators(flagged.filter("needed"))
        .filter("affected")
        .select(*INDICATOR_COLUMNS)
    )


def sweep_window_lengths(prices: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Compute ``ma``, ``momentum`` and ``rsi`` for each bar and window length ``n``, with one shuffle and one sort."""
    lengths = sorted(set(lengths))
    bars = closes(prices).withColumns(
        {"bar": I.bar_number(), **{f"move_{n}": I.price_momentum(n) for n in lengths}}
    )
    with_sums = _with_trailing_sums(
        with_gains(bars), ("close", "gain", "loss"), lengths
    )
    indicator_structs = [
        F.struct(
            F.lit(n).alias("n"),
            (F.col(f"close_{n}") / F.least("bar", F.lit(n))).alias("ma"),
            F.col(f"move_{n}").alias("momentum"),
            I.rsi(F.col(f"gain_{n}"), F.col(f"loss_{n}")).alias("rsi"),
        )
        for n in lengths
    ]
    return with_sums.select(*BAR_KEY, F.inline(F.array(*indicator_structs)))


def _with_trailing_sums(
    bars: DataFrame, columns: Sequence[str], lengths: Sequence[int]
) -> DataFrame:
    """Add ``<column>_<n>``, the rolling sum over the last n bars. ``lengths`` must be in ascending order.

    Spark recomputes a sliding frame for every row, so long sums are composed from shorter ones where
    possible: a 200-bar sum is four 50-bar sums. Unlike subtracting running totals, this prevents a
    bad tick from degrading the precision of frames that no longer contain it.
    """
    divisors = {
        n: max((m for m in lengths if 1 < m < n and n % m == 0), default=None)
        for n in lengths
    }
    block_sizes = {
        n: size for n, size in divisors.items() if size and n > _MAX_DIRECT_FRAME_BARS
    }
    direct_lengths = [n for n in lengths if n not in block_sizes]
    bars = bars.withColumns(
        {
            f"{name}_{n}": F.sum(name).over(I.trailing_window(n))
            for n in direct_lengths
            for name in columns
        }
    )
    for n, size in block_sizes.items():
        sums = {}
        for name in columns:
            lagged_sums = [
                F.lag(f"{name}_{size}", offset, 0.0).over(I.symbol_window())
                for offset in range(size, n, size)
            ]
            sums[f"{name}_{n}"] = sum(lagged_sums, F.col(f"{name}_{size}"))
        bars = bars.withColumns(sums)
    return bars
