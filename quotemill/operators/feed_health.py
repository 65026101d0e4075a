"""Data quality metrics for the quote feed: volume, duplicates, invalid rows and coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import bit_mask, bit_word
from quotemill.functions.text import normalize_symbol
from quotemill.operators.cleaning import is_valid, parse_quotes, valid_quotes
from quotemill.schemas import BAR_KEY

# Sketches retain 2^14 hashes. They are exact up to that many distinct values, with a 0.8% standard error above it.
_SKETCH_BITS = 14


def delivery_counts(quotes: DataFrame) -> DataFrame:
    """Count resent, invalid, duplicate and retained rows per delivery, with the retained symbol and date coverage.

    Distinct rows and days are counted with bitmaps, which reduces the data before the first shuffle and
    avoids sending an entire delivery, however large, to a single task.
    """
    typed = parse_quotes(quotes, ["close"])
    keyed = typed.select(
        "delivery_id",
        "seq",
        *[F.when(is_valid(), F.col(name)).alias(name) for name in BAR_KEY],
    )
    epoch_day = F.unix_date("trade_date")
    seq = F.col("seq")
    bitmaps = keyed.groupBy(
        "delivery_id", "symbol", bit_word(epoch_day).alias("day_word"), bit_word(seq)
    ).agg(
        F.count("*").alias("received"),
        F.bit_count(F.bit_or(bit_mask(seq))).alias("distinct"),
        F.bit_or(bit_mask(epoch_day)).alias("days"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    date_range_aggs = F.min("first_date").alias("first_date"), F.max("last_date").alias(
        "last_date"
    )
    partial_counts = bitmaps.groupBy("delivery_id", "symbol", "day_word").agg(
        F.sum("received").alias("received"),
        F.sum("distinct").alias("distinct"),
        F.coalesce(F.bit_count(F.bit_or("days")), F.lit(0)).alias("bars"),
        *date_range_aggs,
    )
    invalid_count = F.sum(
        F.when(F.col("symbol").isNull(), F.col("distinct")).otherwise(0)
    )
    return partial_counts.groupBy("delivery_id").agg(
        F.sum("received").alias("rows_received"),
        (F.sum("received") - F.sum("distinct")).alias("rows_resent"),
        invalid_count.alias("rows_invalid"),
        (F.sum("distinct") - invalid_count - F.sum("bars")).alias("rows_duplicate"),
        F.sum("bars").alias("bars"),
        F.count_distinct("symbol").alias("symbols"),
        *date_range_aggs,
    )


def row_sightings(typed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate parsed quotes into ``seq`` bitmaps per delivery and symbol. Invalid rows get a null symbol."""
    symbol = F.when(is_valid(), F.col("symbol")).alias("symbol")
    seq = F.col("seq")
    return typed.groupBy(
        *by, "delivery_id", symbol, bit_word(seq).alias("seq_word")
    ).agg(F.bit_or(bit_mask(seq)).alias("seq_bits"), F.count("*").alias("received"))


def hourly_counts(sightings: DataFrame) -> DataFrame:
    """Count received, distinct and invalid rows, deliveries and symbols per ``hour_start``."""
    partial_counts = sightings.groupBy(
        "hour_start", "delivery_id", "symbol", "seq_word"
    ).agg(
        F.sum("received").alias("received"),
        F.bit_count(F.bit_or("seq_bits")).alias("distinct"),
    )
    return partial_counts.groupBy("hour_start").agg(
        F.sum("received").alias("rows_received"),
        F.sum("distinct").alias("distinct_rows"),
        F.sum(F.when(F.col("symbol").isNull(), F.col("distinct")).otherwise(0)).alias(
            "invalid_rows"
        ),
        F.count_distinct("delivery_id").alias("deliveries"),
        F.count_distinct("symbol").alias("symbols"),
    )


def disputed_closes(reports: DataFrame) -> DataFrame:
    """Return bars with conflicting closes across deliveries. ``reports`` must have one row per bar and delivery."""
    per_close = reports.groupBy(*BAR_KEY, "close").agg(
        F.count("*").alias("reports"),
        F.min("delivery_id").alias("first"),
        F.max("delivery_id").alias("latest"),
    )
    per_bar = per_close.groupBy(*BAR_KEY).agg(
        F.sum("reports").alias("deliveries"),
        F.count("*").alias("distinct_closes"),
        F.min_by("close", "first").alias("first_close"),
        F.max_by("close", "latest").alias("latest_close"),
    )
    return per_bar.filter(F.col("distinct_closes") > 1)


def daily_coverage(quotes: DataFrame) -> DataFrame:
    """Count valid rows per fetch date, with approximate distinct counts of symbols, bars and cumulative bars.

    Only theta sketches are shuffled. They are merged in two stages so a skewed date does not overload
    a single task, and their estimates do not depend on row order.
    """
    valid = valid_quotes(quotes, keep=["fetched_at"])
    partials = valid.groupBy(
        F.col("fetched_at").cast("date").alias("fetch_date"),
        F.spark_partition_id() % 64,
    ).agg(
        F.count("*").alias("valid_rows"),
        F.theta_sketch_agg(F.xxhash64("symbol"), _SKETCH_BITS).alias("symbols"),
        F.theta_sketch_agg(F.xxhash64(*BAR_KEY), _SKETCH_BITS).alias("bars"),
    )
    daily = partials.groupBy("fetch_date").agg(
        F.sum("valid_rows").alias("valid_rows"),
        *[
            F.theta_union_agg(name, _SKETCH_BITS).alias(name)
            for name in ("symbols", "bars")
        ],
    )
    # An unpartitioned window is safe here because only one row per calendar day remains.
    cumulative_window = Window.orderBy("fetch_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sketches = daily.withColumn(
        "bars_so_far", F.theta_union_agg("bars", _SKETCH_BITS).over(cumulative_window)
    )
    return sketches.withColumns(
        {
            name: F.theta_sketch_estimate(name)
            for name in ("symbols", "bars", "bars_so_far")
        }
    )


def top_fetched_symbols(quotes: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` symbols by row count, including invalid rows.

    Each task pre-aggregates by raw symbol before any normalization or shuffle. This is as cheap as a
    frequent-items sketch, and exact.
    """
    raw_counts = quotes.groupBy("symbol").count()
    normalized = raw_counts.select(
        F.explode(F.array(normalize_symbol(F.col("symbol")))).alias("symbol"), "count"
    )
    counts = (
        normalized.filter(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.sum("count").alias("estimated_rows"))
    )
    return counts.orderBy(F.desc("estimated_rows"), "symbol").limit(top_n)
