"""Data quality checks. Each returns a DataFrame, so results can be stored, charted or acted on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.indicators import (
    lag_bars,
    lead_bars,
    symbol_window,
    expanding_window,
)
from quotemill.functions.numbers import any_of, is_finite
from quotemill.operators.indicators import closes
from quotemill.operators.watchlists import get_watchlist_symbols
from quotemill.schemas import BAR_KEY, CHECKED_MEASURES, INDICATORS, PRICE_MEASURES

SPIKE_THRESHOLD = 0.5


def null_counts(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return the null count and a ``passed`` flag per column. Only required columns can fail. NaN is not null."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("total_rows"),
            (F.count("*") - F.count(name)).alias("null_rows"),
            F.lit(name in required_columns).alias("required"),
        )
        for name in df.columns
    ]
    counts = df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
    return counts.withColumn("passed", ~F.col("required") | (F.col("null_rows") == 0))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count in ``copies``."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)
    )


def run_analytics_tests(analytics: DataFrame, prices: DataFrame) -> DataFrame:
    """Validate an analytics table, reporting ``failures``, affected ``symbols`` and ``passed`` per ``test_name``.

    Required columns must be non-null, keys must be unique, every bar must have a row (``complete``), and each row's
    close must match its bar (``current_close``). Rows are pre-aggregated by key and close before the join to the bars.
    """
    null_checks = {
        f"not_null_{name}": F.count_if(F.col(name).isNull())
        for name in INDICATORS.required
    }
    count_exprs = [
        expr.alias(name)
        for name, expr in (null_checks | {"rows": F.count("*")}).items()
    ]
    bars = closes(prices).withColumnRenamed("close", "bar_close")
    combined = (
        analytics.groupBy(*BAR_KEY, "close")
        .agg(*count_exprs)
        .join(bars, list(BAR_KEY), "left")
    )
    combined = combined.unionByName(bars.select(*BAR_KEY), allowMissingColumns=True)
    is_outdated = F.col("bar_close").isNotNull() & ~F.col("close").eqNullSafe(
        F.col("bar_close")
    )
    checks = {name: F.sum(name) for name in null_checks} | {
        "unique_key": F.sum("rows") > 1,
        "complete": F.count("rows") == 0,
        "current_close": F.sum(F.when(is_outdated, F.col("rows"))),
    }
    failures_by_key = combined.groupBy(*BAR_KEY).agg(
        *[expr.cast("long").alias(name) for name, expr in checks.items()]
    )
    failures_by_symbol = failures_by_key.groupBy("symbol").agg(
        *[F.sum(name).alias(name) for name in checks]
    )
    test_results = [
        F.struct(
            F.lit(name).alias("test_name"),
            F.coalesce(F.sum(name), F.lit(0)).alias("failures"),
            F.count_if(F.col(name) > 0).alias("symbols"),
        )
        for name in checks
    ]
    report = failures_by_symbol.agg(F.array(*test_results).alias("tests")).select(
        F.inline("tests")
    )
    return report.withColumn("passed", F.col("failures") == 0)


def find_invalid_bars(prices: DataFrame) -> DataFrame:
    """Apply row-level validation rules and return one row per bar and violated rule (``problem``)."""
    finite_prices = {
        name: F.when(is_finite(F.col(name)), F.col(name)) for name in PRICE_MEASURES
    }
    low = finite_prices["low"]
    high = finite_prices["high"]
    checks = {
        "missing_close": finite_prices["close"].isNull(),
        "non_positive_price": F.least(*finite_prices.values()) <= 0,
        "high_below_low": high < low,
        "outside_range": (low <= high)
        & any_of(~finite_prices[name].between(low, high) for name in ("open", "close")),
        "negative_volume": F.col("volume") < 0,
    }
    violations = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return prices.filter(any_of(checks.values())).select(
        *BAR_KEY, F.explode(violations).alias("problem")
    )


def with_spikes(bars: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Add the previous and next close, plus a ``likely_close`` that is set only for isolated price spikes.

    A spike deviates from the centred five-bar rolling median by more than ``threshold``, as a fraction of that median.
    With only four bars in the window, the middle value nearer to the close is used. A persistent level shift, such as
    a split, moves the median with it and is not flagged. Neither are the first and last bars of a series.
    """
    sorted_closes = F.sort_array(
        F.collect_list("close").over(symbol_window().rowsBetween(-2, 2))
    )
    windowed = bars.withColumns(
        {
            "previous_close": lag_bars("close"),
            "next_close": lead_bars("close"),
            "_five": sorted_closes,
        }
    )
    prev_close = F.col("previous_close")
    close = F.col("close")
    next_close = F.col("next_close")
    lower_median, upper_median = (
        F.get("_five", F.shiftright(F.size("_five") - offset, 1)) for offset in (1, 0)
    )
    median = F.greatest(lower_median, F.least(close, upper_median))
    is_spike = (
        prev_close.isNotNull()
        & next_close.isNotNull()
        & (F.abs(close - median) > threshold * F.abs(median))
    )
    return windowed.withColumn("likely_close", F.when(is_spike, median)).drop("_five")


def find_stale_price_runs(prices: DataFrame, min_bars: int) -> DataFrame:
    """Return runs of at least ``min_bars`` consecutive bars with an identical close."""
    bars = closes(prices).withColumns(
        {"before": lag_bars("close"), "is_last": lead_bars("close").isNull()}
    )
    change_date = F.when(
        ~F.col("close").eqNullSafe(F.col("before")), F.col("trade_date")
    )
    runs = bars.withColumn(
        "start_date", F.max(change_date).over(expanding_window())
    ).groupBy("symbol", "start_date")
    return runs.agg(
        F.max("trade_date").alias("end_date"),
        F.count("*").alias("bars"),
        F.max("close").alias("close"),
        F.bool_or("is_last").alias("ongoing"),
    ).filter(F.col("bars") >= min_bars)


def find_source_conflicts(bars: DataFrame) -> DataFrame:
    """Return bars whose close differs between sources. Assumes at most one row per bar and ``source``."""
    low = F.min(F.struct("close", "source"))
    high = F.max(F.struct("close", "source"))
    return (
        bars.groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("sources"),
            low["close"].alias("low_close"),
            low["source"].alias("low_source"),
            high["close"].alias("high_close"),
            high["source"].alias("high_source"),
        )
        .filter(F.col("low_close") < F.col("high_close"))
    )


def find_session_gaps(prices: DataFrame) -> DataFrame:
    """Return ranges of missing sessions between a symbol's bars. A session is a day on which any symbol traded."""
    bars = closes(prices).select(*BAR_KEY)
    # At most one row per calendar day, so this is small enough for an unpartitioned window and a broadcast join.
    calendar_window = Window.orderBy("trade_date")
    sessions = (
        bars.select("trade_date")
        .distinct()
        .select(
            F.col("trade_date").alias("day"),
            F.row_number().over(calendar_window).alias("number"),
            F.lag("trade_date").over(calendar_window).alias("day_before"),
            F.lead("trade_date").over(calendar_window).alias("day_after"),
        )
    )
    candidate_gaps = bars.withColumn("since", lag_bars("trade_date")).filter(
        F.datediff("trade_date", "since") > 1
    )
    missing_count = (F.col("resumed.number") - F.col("stopped.number") - 1).cast(
        "bigint"
    )
    return (
        candidate_gaps.join(
            F.broadcast(sessions.alias("stopped")),
            F.col("since") == F.col("stopped.day"),
        )
        .join(
            F.broadcast(sessions.alias("resumed")),
            F.col("trade_date") == F.col("resumed.day"),
        )
        .filter(missing_count > 0)
        .select(
            "symbol",
            F.col("stopped.day_after").alias("gap_start"),
            F.col("resumed.day_before").alias("gap_end"),
            missing_count.alias("sessions_missing"),
        )
    )


def measure_freshness(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each watchlist symbol's bar count, date range and lag behind the latest bar across all symbols."""
    bars = closes(prices)
    symbol_stats = bars.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    latest_date = bars.select(F.max("trade_date")).scalar()
    lag_days = F.col("days_behind")
    return (
        get_watchlist_symbols(watchlist)
        .join(symbol_stats, "symbol", "left")
        .withColumns(
            {
                "bars": F.coalesce("bars", F.lit(0)),
                "days_behind": F.datediff(latest_date, "last_date"),
            }
        )
        .withColumn(
            "status",
            F.when(lag_days == 0, "current")
            .when(lag_days > 0, "stale")
            .otherwise("missing"),
        )
    )


def preview_merge(batch: DataFrame, prices: DataFrame) -> DataFrame:
    """Return a single-row dry-run summary of upserting a batch of bars into the price table."""
    existing = prices.select(*BAR_KEY, F.struct(*CHECKED_MEASURES).alias("stored"))
    is_matched = F.col("stored").isNotNull()
    has_changed = any_of(
        ~F.col(name).eqNullSafe(F.col(f"stored.{name}")) for name in CHECKED_MEASURES
    )
    counts = batch.join(existing, list(BAR_KEY), "left").agg(
        F.count("*").alias("rows_loaded"),
        F.count_if(~is_matched).alias("rows_inserted"),
        F.count_if(is_matched & has_changed).alias("rows_corrected"),
    )
    total_rows = prices.select(F.count("*")).scalar() + F.col("rows_inserted")
    return counts.withColumns(
        {"total_rows": total_rows, "skipped": F.col("rows_loaded") == 0}
    )
