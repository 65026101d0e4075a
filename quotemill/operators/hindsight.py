"""Point-in-time (as-of) queries on the bar history, and the impact of later revisions on derived results.

If an inconsistent history has overlapping versions of a bar, the one with the latest ``valid_from`` takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions import indicators as I
from quotemill.functions.dates import timestamp_ntz_literal
from quotemill.functions.numbers import any_of, is_finite
from quotemill.operators.indicators import MAX_WINDOW_BARS, indicator_rows
from quotemill.operators.merging import deduplicate_by_max
from quotemill.operators.skew import (
    SMALL_GROUP_ROWS,
    SkewSafeWindow,
    point_in_time_join,
)
from quotemill.schemas import BAR_KEY, HISTORY, MEASURES
from quotemill.session import shuffle_partitions
from quotemill.sources.scratch import truncate_lineage

RESTATEMENT_TOLERANCE = 0.000002


def known_at(history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return each bar as of each timestamp, with the ``valid_from`` of the matching version."""
    ts_literals = [timestamp_ntz_literal(ts) for ts in timestamps]

    def is_valid_at(ts: Column) -> Column:
        return (F.col("valid_from") <= ts) & (
            F.col("valid_to").isNull() | (F.col("valid_to") > ts)
        )

    def get_latest_versions(df: DataFrame) -> DataFrame:
        valid_versions = df.select(
            F.explode(F.array(*ts_literals)).alias("known_at"), "*"
        ).filter(is_valid_at(F.col("known_at")))
        return deduplicate_by_max(
            valid_versions.drop("valid_to"), ("known_at", *BAR_KEY), "valid_from"
        )

    versions = history.filter(any_of(map(is_valid_at, ts_literals))).select(
        *BAR_KEY, *MEASURES, "valid_from", "valid_to"
    )
    return SkewSafeWindow.of(history, BAR_KEY, "valid_from").reduced(
        versions, get_latest_versions, copies=len(ts_literals)
    )


def restated_indicators(
    history: DataFrame, prices: DataFrame, published_at: datetime
) -> DataFrame:
    """Return the bars whose current moving average or RSI differs from its value as of ``published_at``."""
    indicator_cols = ("ma_20", "rsi_14")
    old, new = (
        indicator_rows(df).select(
            *BAR_KEY,
            *[F.col(name).alias(f"{prefix}_{name}") for name in indicator_cols],
        )
        for prefix, df in (("old", known_at(history, [published_at])), ("new", prices))
    )
    has_changed = any_of(
        F.abs(F.col(f"old_{name}") - F.col(f"new_{name}")) > RESTATEMENT_TOLERANCE
        for name in indicator_cols
    )
    restated = old.join(new, list(BAR_KEY)).filter(has_changed)
    return restated.select(
        *BAR_KEY, "old_ma_20", "new_ma_20", "old_rsi_14", "new_rsi_14"
    )


def first_known_indicators(history: DataFrame, most_versions: int = 64) -> DataFrame:
    """Compute each bar's close and indicators as of ``known_at``, the ``valid_from`` of its first version.

    Each symbol's bars are collected into one array, bounded by the number of trading days, and each bar looks up
    the preceding closes as of its own ``known_at``. Bars with more than ``most_versions`` versions are first pruned
    to the versions in effect at one of those timestamps.
    """
    max_ts = timestamp_ntz_literal(datetime.max)
    versions = history.select(
        *BAR_KEY, "valid_from", F.coalesce("valid_to", max_ts), "close"
    )
    versions = versions.toDF(*BAR_KEY, "since", "until", "close")
    key_stats = truncate_lineage(
        versions.groupBy(*BAR_KEY).agg(
            F.min("since").alias("known_at"), F.count("*").alias("versions")
        )
    )
    hot_keys = key_stats.filter(F.col("versions") > most_versions).select(*BAR_KEY)
    if not hot_keys.isEmpty():
        lookups = hot_keys.join(
            key_stats.select("symbol", F.col("known_at").alias("moment")).distinct(),
            "symbol",
        )
        matches = point_in_time_join(
            lookups, versions.join(hot_keys, list(BAR_KEY), "left_semi"), BAR_KEY
        )
        pruned_versions = matches.select(*BAR_KEY, "span.*").distinct()
        versions = versions.join(hot_keys, list(BAR_KEY), "left_anti").unionByName(
            pruned_versions
        )
    versions_desc = F.sort_array(
        F.collect_list(F.struct("since", "until", "close")), asc=False
    )
    bars = key_stats.join(
        versions.groupBy(*BAR_KEY).agg(versions_desc.alias("spans")), list(BAR_KEY)
    )
    sorted_bars = F.sort_array(
        F.collect_list(F.struct("trade_date", "known_at", "spans"))
    )
    by_symbol = bars.repartition(
        shuffle_partitions(history.sparkSession), "symbol"
    ).groupBy("symbol")

    def build_frame(bar: Column, index: Column) -> Column:
        def get_closes_from(start_index: Column) -> Column:
            window_bars = F.slice("series", start_index + 1, index - start_index + 1)
            return F.reverse(
                F.filter(
                    F.transform(
                        window_bars, lambda other: _close_at(other, bar.known_at)
                    ),
                    is_finite,
                )
            )

        # The most recent bars almost always fill the frame. Scan the full series only when they do not.
        recent_closes = F.array(
            get_closes_from(F.greatest(index - 2 * MAX_WINDOW_BARS, F.lit(0)))
        )
        closes = F.transform(
            recent_closes,
            lambda arr: F.when(
                F.size(arr) < MAX_WINDOW_BARS, get_closes_from(F.lit(0))
            ).otherwise(arr),
        )[0]
        frame = F.when(
            is_finite(_close_at(bar, bar.known_at)), F.slice(closes, 1, MAX_WINDOW_BARS)
        )
        return F.struct(
            bar.trade_date.alias("trade_date"),
            bar.known_at.alias("known_at"),
            frame.alias("frame"),
        )

    frames = by_symbol.agg(sorted_bars.alias("series")).select(
        "symbol", F.inline(F.transform("series", build_frame))
    )
    return (
        frames.filter(F.col("frame").isNotNull())
        .withColumns(I.indicators_from_closes(F.col("frame")))
        .drop("frame")
    )


def trainings_on_revised_data(
    forecasts: DataFrame,
    history: DataFrame,
    prices: DataFrame,
    lookback_days: int,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Count the closes available to each training run per symbol, and how many have since been revised.

    Uses a running total to avoid joining training runs to bars. Each close emits +1 when it becomes known and -1
    when it is superseded or leaves the lookback window. Each run reads its symbol's total as of ``trained_at``.
    """
    spans = _validity_spans(history, lookback_days, small_group_rows).filter(
        is_finite(F.col("close"))
    )
    joined = spans.join(
        prices.select(*BAR_KEY, F.col("close").alias("close_now")),
        list(BAR_KEY),
        "left",
    )
    is_revised = (~F.col("close").eqNullSafe(F.col("close_now"))).cast("int")
    boundary_events = [
        F.struct(
            F.col(ts_col).alias("moment"),
            F.lit(sign).alias("known"),
            (is_revised * sign).alias("revised"),
        )
        for ts_col, sign in (("since", 1), ("until", -1))
    ]
    training_runs = forecasts.select(
        "symbol", "model_name", F.col("trained_at").alias("moment")
    ).distinct()
    training_events = training_runs.select(
        "symbol", "moment", F.lit(0).alias("known"), F.lit(0).alias("revised")
    )
    events = joined.select("symbol", F.inline(F.array(*boundary_events))).unionByName(
        training_events
    )
    deltas = truncate_lineage(
        events.groupBy("symbol", "moment").agg(
            *[F.sum(c).alias(c) for c in ("known", "revised")]
        )
    )
    running_totals = SkewSafeWindow.of(
        deltas, ["symbol"], "moment", small_group_rows
    ).scan(deltas, totals=["known", "revised"])
    return training_runs.join(running_totals, ["symbol", "moment"]).select(
        "symbol",
        "model_name",
        F.col("moment").alias("trained_at"),
        F.col("total_known").alias("training_bars"),
        F.col("total_revised").alias("revised_bars"),
    )


def _close_at(bar: Column, ts: Column) -> Column:
    return F.get(
        F.filter(bar.spans, lambda span: (span.since <= ts) & (span.until > ts)), 0
    ).close


def _validity_spans(
    history: DataFrame, lookback_days: int, small_group_rows: int
) -> DataFrame:
    """Return the disjoint spans ``[since, until)`` in which each close was in effect and within the lookback window."""
    expiry = F.date_add("trade_date", lookback_days + 1).cast("timestamp_ntz")
    clipped = history.select(
        *HISTORY.key, "close", F.least("valid_to", expiry).alias("valid_to")
    )
    window = SkewSafeWindow.of(history, BAR_KEY, "valid_from", small_group_rows)
    valid_versions = window.gathered(
        clipped.filter(F.col("valid_from") < F.col("valid_to"))
    ).distinct()
    with_next = window.scan(valid_versions, following=["valid_from", "valid_to"])
    versions = truncate_lineage(
        with_next.select(
            *valid_versions.columns,
            F.coalesce("following.valid_from", expiry).alias("next_from"),
            (F.col("valid_to") > F.col("following.valid_to")).alias("outlasts_next"),
        )
    )

    def select_spans(df: DataFrame, since: str, until: Column) -> DataFrame:
        return df.select(
            *BAR_KEY, "close", F.col(since).alias("since"), until.alias("until")
        )

    base_spans = select_spans(versions, "valid_from", F.least("valid_to", "next_from"))
    gaps = select_spans(
        versions.filter(F.col("valid_to") < F.col("next_from")),
        "valid_to",
        F.col("next_from"),
    )
    overlapping = select_spans(
        versions.filter("outlasts_next"), "valid_from", F.col("valid_to")
    )
    gap_overlap_keys = truncate_lineage(
        gaps.select(*BAR_KEY)
        .distinct()
        .join(overlapping.select(*BAR_KEY).distinct(), list(BAR_KEY))
    )
    if gap_overlap_keys.isEmpty():
        return base_spans
    gaps, overlapping = (
        df.join(gap_overlap_keys, list(BAR_KEY), "left_semi")
        for df in (gaps, overlapping)
    )
    return base_spans.unionByName(_resumed_spans(gaps, overlapping))


def _resumed_spans(gaps: DataFrame, overlapping: DataFrame) -> DataFrame:
    """Return the spans in which a version that outlasts its successor takes effect again during a later gap.

    Within a gap, the effective version can change only at the start of the gap or when an overlapping version ends.
    """
    gap_starts = gaps.select(
        *BAR_KEY, F.col("since").alias("moment"), F.col("until").alias("gap_end")
    )
    version_ends = point_in_time_join(
        overlapping.select(*BAR_KEY, F.col("until").alias("moment")), gaps, BAR_KEY
    )
    change_points = gap_starts.unionByName(
        version_ends.select(*BAR_KEY, "moment", F.col("span.until").alias("gap_end"))
    )
    resumed = point_in_time_join(change_points, overlapping, BAR_KEY).groupBy(
        *BAR_KEY, "gap_end", "span"
    )
    return resumed.agg(F.min("moment").alias("since")).select(
        *BAR_KEY, "span.close", "since", F.least("span.until", "gap_end").alias("until")
    )
