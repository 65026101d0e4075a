"""The change history of the bars, as a type 2 slowly changing dimension.

A version is valid over ``[valid_from, valid_to)`` and is open while ``valid_to`` is null. A stored history may
contain duplicate rows, overlapping versions or gaps. Duplicates count once, and where versions overlap the one
with the latest ``valid_from`` takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import row_key, timestamp_ntz_literal
from quotemill.functions.numbers import any_of
from quotemill.operators.cleaning import dedupe_bars, valid_quotes
from quotemill.operators.merging import deduplicate_by_max, upsert
from quotemill.operators.skew import SMALL_GROUP_ROWS, SkewSafeWindow
from quotemill.schemas import BAR_KEY, CHECKED_MEASURES, HISTORY, MEASURES


def find_changed_keys(
    history: DataFrame, prices: DataFrame, check_cols: Sequence[str] = CHECKED_MEASURES
) -> DataFrame:
    """Return the keys of :func:`find_changed_prices`, using a single shuffle of only the keys and ``check_cols``.

    The shuffle co-locates each series because adjacent bars compress well.
    """
    open_versions = history.filter(F.col("valid_to").isNull()).select(
        *BAR_KEY, *check_cols, F.lit(False).alias("priced")
    )
    combined = prices.select(
        *BAR_KEY, *check_cols, F.lit(True).alias("priced")
    ).unionByName(open_versions)
    differs = any_of(
        (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in check_cols
    )
    has_changed = F.bool_or("priced") & (F.bool_and("priced") | differs)
    by_key = (
        SkewSafeWindow.of(combined, ["symbol"], "trade_date")
        .gathered(combined)
        .groupBy(*BAR_KEY)
    )
    return (
        by_key.agg(has_changed.alias("unsettled")).filter("unsettled").select(*BAR_KEY)
    )


def find_changed_prices(
    history: DataFrame, prices: DataFrame, check_cols: Sequence[str] = CHECKED_MEASURES
) -> DataFrame:
    """Return the price rows that have no open version or differ from one. Only these can change the history.

    Few rows change on a typical day, so filtering to them first reduces the cost of the wide joins in
    :func:`snapshot_changes`.
    """
    agg_exprs, match_conditions = [], []
    for name in check_cols:
        value, min_value, max_value, has_nulls = (
            F.col(f"{prefix}{name}") for prefix in ("", "low_", "high_", "null_")
        )
        agg_exprs += [
            F.min(value).alias(f"low_{name}"),
            F.max(value).alias(f"high_{name}"),
        ]
        agg_exprs += [F.bool_or(value.isNull()).alias(f"null_{name}")]
        match_conditions += [
            value.eqNullSafe(min_value),
            value.eqNullSafe(max_value),
            value.isNull().eqNullSafe(has_nulls),
        ]
    open_stats = (
        history.filter(F.col("valid_to").isNull()).groupBy(*BAR_KEY).agg(*agg_exprs)
    )
    joined = prices.join(open_stats, list(BAR_KEY), "left")
    return joined.filter(any_of(~condition for condition in match_conditions)).select(
        prices.columns
    )


def snapshot_changes(
    history: DataFrame,
    prices: DataFrame,
    run_ts: datetime,
    check_cols: Sequence[str] = CHECKED_MEASURES,
) -> DataFrame:
    """Return the versions closed or opened by a snapshot at ``run_ts``.

    An open version is closed when any of ``check_cols`` differs from its price row, and a price row that matches
    no open version opens a new one. Versions of keys deleted from the price table stay open.
    """
    snapshot_ts = timestamp_ntz_literal(run_ts)
    open_versions = history.filter(F.col("valid_to").isNull()).alias("old")
    current_prices = prices.alias("new")
    key_conditions = [F.col(f"old.{name}") == F.col(f"new.{name}") for name in BAR_KEY]
    differs = _differs("old", "new", check_cols)
    closed = open_versions.join(
        current_prices, [*key_conditions, differs], "left_semi"
    ).withColumn("valid_to", snapshot_ts)
    unchanged_keys = (
        open_versions.join(current_prices, [*key_conditions, ~differs], "left_semi")
        .select(*BAR_KEY)
        .distinct()
    )
    key = row_key(F.col("symbol"), F.col("trade_date"))
    opened = prices.join(unchanged_keys, list(BAR_KEY), "left_anti").withColumns(
        {
            "row_key": key,
            "version_id": F.md5(F.concat_ws("|", key, snapshot_ts.cast("string"))),
            "valid_from": snapshot_ts,
            "valid_to": F.lit(None).cast("timestamp_ntz"),
        }
    )
    # A version opened and closed at the same timestamp was never valid, so its successor replaces it.
    return deduplicate_by_max(
        closed.unionByName(opened), HISTORY.key, F.col("valid_to").isNull()
    )


def apply_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Deduplicate the history and upsert the closed and opened versions into it."""
    return upsert(history.distinct(), changes, HISTORY.key)


def find_discontinuous_versions(
    history: DataFrame, small_group_rows: int = SMALL_GROUP_ROWS
) -> DataFrame:
    """Return the versions that do not end exactly where the next begins, with the reason in ``problem``."""
    window = SkewSafeWindow.of(history, BAR_KEY, "valid_from", small_group_rows)
    deduplicated = window.gathered(history.select(*HISTORY.key, "valid_to")).distinct()
    versions = window.scan(deduplicated, following=["valid_from"])
    end = F.col("valid_to")
    next_start = F.col("following.valid_from")
    problem = (
        F.when(next_start.isNull(), F.when(end.isNotNull(), "last_closed"))
        .when(end.isNull(), "not_closed")
        .when(end > next_start, "overlap")
        .when(end < next_start, "gap")
    )
    classified = versions.select(
        *HISTORY.key,
        "valid_to",
        next_start.alias("next_valid_from"),
        problem.alias("problem"),
    )
    return classified.filter(F.col("problem").isNotNull())


def find_revisions(
    history: DataFrame, small_group_rows: int = SMALL_GROUP_ROWS
) -> DataFrame:
    """Return every version after a bar's first, with what ``changed`` and the days elapsed since the trade date."""
    window = SkewSafeWindow.of(history, BAR_KEY, "valid_from", small_group_rows)
    deduplicated = window.gathered(
        history.select(*HISTORY.key, *CHECKED_MEASURES)
    ).distinct()
    versions = window.scan(deduplicated, previous=CHECKED_MEASURES)
    close_changed, volume_changed = (
        _differs("previous", "new", [name]) for name in ("close", "volume")
    )
    change_type = (
        F.when(close_changed & volume_changed, "both")
        .when(close_changed, "close")
        .when(volume_changed, "volume")
        .otherwise("none")
    )
    return (
        versions.filter(F.col("previous").isNotNull())
        .alias("new")
        .select(
            *BAR_KEY,
            F.col("valid_from").alias("revised_at"),
            F.datediff(F.col("valid_from").cast("date"), "trade_date").alias(
                "days_late"
            ),
            F.col("previous.close").alias("old_close"),
            F.col("close").alias("new_close"),
            F.col("previous.volume").alias("old_volume"),
            F.col("volume").alias("new_volume"),
            change_type.alias("changed"),
        )
    )


def reconcile(prices: DataFrame, history: DataFrame) -> DataFrame:
    """Return the bars that differ between the price table and the history's current versions, with a ``status``."""
    open_versions = history.filter(F.col("valid_to").isNull()).select(
        *HISTORY.key, *MEASURES
    )
    current = deduplicate_by_max(open_versions, BAR_KEY, "valid_from").select(
        *BAR_KEY, F.struct(*MEASURES).alias("old")
    )
    joined = prices.select(*BAR_KEY, F.struct(*MEASURES).alias("new")).join(
        current, list(BAR_KEY), "full"
    )
    status = (
        F.when(F.col("old").isNull(), "not_in_history")
        .when(F.col("new").isNull(), "not_in_prices")
        .when(_differs("old", "new", CHECKED_MEASURES), "checked_differs")
        .when(_differs("old", "new", MEASURES), "unchecked_differs")
    )
    return joined.select(*BAR_KEY, status.alias("status")).filter(
        F.col("status").isNotNull()
    )


def history_from_deliveries(
    quotes: DataFrame, small_group_rows: int = SMALL_GROUP_ROWS
) -> DataFrame:
    """Build, in one batch, the versions that loading and snapshotting each delivery sequentially would produce."""
    window = SkewSafeWindow.of(
        quotes, BAR_KEY, "delivery_id", small_group_rows, prepare=valid_quotes
    )
    delivered_bars = dedupe_bars(
        valid_quotes(quotes, CHECKED_MEASURES, keep=["fetched_at"]), per_delivery=True
    )
    with_previous = window.scan(
        delivered_bars.drop("seq"), previous=CHECKED_MEASURES
    ).alias("new")
    changes = with_previous.filter(
        F.col("previous").isNull() | _differs("previous", "new", CHECKED_MEASURES)
    )
    versions = changes.drop("previous").withColumn("versions", F.lit(1))
    return window.scan(versions, following=["fetched_at"], totals=["versions"]).select(
        *BAR_KEY,
        F.col("total_versions").cast("int").alias("version_no"),
        "delivery_id",
        *CHECKED_MEASURES,
        F.col("fetched_at").alias("valid_from"),
        F.col("following.fetched_at").alias("valid_to"),
    )


def _differs(left: str, right: str, columns: Sequence[str]) -> Column:
    """Check whether two aliased DataFrames or structs differ in any of ``columns``. Null-safe, and NaN equals NaN."""
    return any_of(
        ~F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
        for name in columns
    )
