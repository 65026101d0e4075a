"""Skew-safe window functions, joins and medians for groups that may be too large for one task.

Bars need no skew handling, as the calendar bounds the size of a series. But one bar can have any number of
deliveries or versions, and one symbol can be watched by any number of users.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import epoch_micros
from quotemill.functions.numbers import any_of
from quotemill.session import shuffle_partitions
from quotemill.sources.scratch import truncate_lineage

# A group up to this size is never worth splitting.
SMALL_GROUP_ROWS = 50_000
LARGEST_BROADCAST_BYTES = 64 * 2**20
# A task can sort or aggregate this many bars in a few hundred megabytes.
ROWS_PER_TASK = 500_000

_OVERHEAD_BYTES_PER_ROW = 64
# With fewer ranges than this, scanning the table is faster than sampling it.
_MIN_RANGES = 8
_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 100
_FEWEST_ROWS_PER_SALT = 100
_BINS_PER_DOUBLING = 64
_BINS_PER_REFINEMENT = 4096
# Two cells of 2^58 microseconds cover the years 1 to 9999.
_MAX_CELL = 58


def fits_broadcast(keys: DataFrame) -> bool:
    """Eagerly estimate the size of ``keys`` and return whether it is small enough to broadcast."""
    row_text = F.concat_ws("", *[F.col(name).cast("string") for name in keys.columns])
    size_bytes = keys.agg(
        F.sum(F.octet_length(row_text) + _OVERHEAD_BYTES_PER_ROW)
    ).first()[0]
    return (size_bytes or 0) <= LARGEST_BROADCAST_BYTES


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that bounds the number of rows per task.

    AQE sizes partitions by compressed bytes, which are low for bars, and never exceeds the shuffle partition count.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / SMALL_GROUP_ROWS)
    )
    return max(math.ceil(rows / ROWS_PER_TASK), parallelism, 1)


@dataclass(frozen=True)
class SkewSafeWindow:
    """Compute ``lag``, ``lead`` and running sums per group, range-partitioning large groups by ``order``.

    Each range is processed by its own task, and the results are combined using one summary row per range.
    Range boundaries affect only performance, never the result. Keys must not be null, and ``order``
    must be unique within a group.
    """

    keys: tuple[str, ...]
    order: str
    cuts: DataFrame | None = None
    most_cuts: int = 0
    total: int = 0

    @classmethod
    def of(
        cls,
        source: DataFrame,
        keys: Sequence[str],
        order_col: str,
        small_group_rows: int = SMALL_GROUP_ROWS,
        prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> SkewSafeWindow:
        """Find the skewed groups in ``source`` and their range boundaries. ``prepare`` derives the keys, if needed.

        As in a range shuffle, boundaries come from a sample. There are at most a few per shuffle partition,
        regardless of data size, so they are safe to broadcast.
        """
        total_rows = source.count()
        unsplit_window = cls(tuple(keys), order_col, total=total_rows)
        if total_rows <= _MIN_RANGES * small_group_rows:
            return unsplit_window
        rows_per_range = max(
            small_group_rows,
            total_rows
            // (_RANGES_PER_PARTITION * shuffle_partitions(source.sparkSession)),
        )
        step = min(_SAMPLES_PER_RANGE, rows_per_range)
        sample = prepare(source.sample(step / rows_per_range, seed=0)).select(
            *keys, order_col
        )
        ranked = sample.withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(order_col))
        )
        boundary_rows = ranked.filter(F.col("_rank") % step == 0)
        boundaries = truncate_lineage(
            boundary_rows.groupBy(*keys).agg(
                F.sort_array(F.collect_set(order_col)).alias("_cuts")
            )
        )
        max_boundaries = boundaries.agg(F.max(F.size("_cuts"))).first()[0]
        return (
            cls(tuple(keys), order_col, boundaries, max_boundaries, total_rows)
            if max_boundaries
            else unsplit_window
        )

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition by key if no group is skewed, so that deduplication and ``scan`` share one shuffle."""
        return self._spread(rows) if self.cuts is None else rows

    def reduced(
        self,
        rows: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        copies: int = 1,
    ) -> DataFrame:
        """Apply a per-group ``aggregate``, which may first explode each row into ``copies`` rows.

        Unskewed groups are shuffled before they are exploded. The few skewed ones are pre-aggregated map-side.
        """
        if self.cuts is None:
            return aggregate(self._spread(rows, copies))
        skewed_groups = F.broadcast(self.cuts)
        keys = list(self.keys)
        unskewed_rows = self._spread(
            rows.join(skewed_groups, keys, "left_anti"), copies
        )
        return aggregate(unskewed_rows).unionByName(
            aggregate(rows.join(skewed_groups, keys, "left_semi"))
        )

    def scan(
        self,
        rows: DataFrame,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
        totals: Sequence[str] = (),
    ) -> DataFrame:
        """Add lag, lead and running sum columns.

        The structs ``previous`` and ``following`` hold the named columns of the adjacent rows, and are
        null at the ends of a group. Each column in ``totals``, which must not contain nulls, gets ``total_<name>``.
        """
        partition_cols = [*self.keys] if self.cuts is None else [*self.keys, "_piece"]
        window = Window.partitionBy(*partition_cols).orderBy(self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_sums = {
            f"total_{name}": F.sum(name).over(running_window) for name in totals
        }
        offset_cols = {}
        if previous:
            offset_cols["previous"] = F.lag(F.struct(*previous)).over(window)
        if following:
            offset_cols["following"] = F.lead(F.struct(*following)).over(window)
        if self.cuts is None:
            return rows.withColumns(running_sums | offset_cols)

        ranged_rows = self._numbered(truncate_lineage(rows))
        summaries = self._edges(
            ranged_rows.filter(F.col("_cuts").isNotNull()), previous, following, totals
        )
        merged_cols = {
            name: value + F.coalesce(f"_{name}", F.lit(0))
            for name, value in running_sums.items()
        }
        merged_cols |= {
            name: F.coalesce(value, f"_{name}") for name, value in offset_cols.items()
        }
        return (
            ranged_rows.drop("_cuts")
            .join(summaries, partition_cols, "left")
            .withColumns(merged_cols)
            .select(*rows.columns, *merged_cols)
        )

    def _spread(self, rows: DataFrame, copies: int = 1) -> DataFrame:
        return rows.repartition(
            estimate_num_partitions(rows.sparkSession, self.total * copies), *self.keys
        )

    def _numbered(self, rows: DataFrame) -> DataFrame:
        """Add the range index ``_piece`` by binary search: the count of the group's boundaries at or before the row."""
        rows = rows.join(F.broadcast(self.cuts), list(self.keys), "left").withColumn(
            "_piece", F.lit(0)
        )
        for power in reversed(range(self.most_cuts.bit_length())):
            candidate_index = F.col("_piece") + 2**power
            reached_boundary = F.try_element_at("_cuts", candidate_index) <= F.col(
                self.order
            )
            rows = rows.withColumn(
                "_piece",
                F.when(reached_boundary, candidate_index).otherwise(F.col("_piece")),
            )
        return rows

    def _edges(
        self,
        ranged_rows: DataFrame,
        previous: Sequence[str],
        following: Sequence[str],
        totals: Sequence[str],
    ) -> DataFrame:
        """Return, per range, the last row before it, the first row after it, and the sums of all earlier ranges."""
        window = Window.partitionBy(*self.keys).orderBy("_piece")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        aggregates = [
            F.sum(F.sum(name)).over(preceding_window).alias(f"_total_{name}")
            for name in totals
        ]
        if previous:
            aggregates.append(
                F.lag(F.max_by(F.struct(*previous), self.order))
                .over(window)
                .alias("_previous")
            )
        if following:
            aggregates.append(
                F.lead(F.min_by(F.struct(*following), self.order))
                .over(window)
                .alias("_following")
            )
        return ranged_rows.groupBy(*self.keys, "_piece").agg(*aggregates)


def skew_safe_lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: str | Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``rows``, whose join keys may be heavily skewed or null, to a lookup table with one row per key.

    A key with more than one partition's share of the rows is salted by ``spread_by``, a column or SQL expression.
    Such hot keys cannot outnumber the shuffle partitions, so they are safe to broadcast. ``how`` must not keep
    unmatched rows of the lookup table. ``rows`` is read three times, so it should be cheap to read.
    """
    keys = [on] if isinstance(on, str) else list(on)
    num_partitions = shuffle_partitions(rows.sparkSession)
    rows_per_salt = max(math.ceil(rows.count() / num_partitions), _FEWEST_ROWS_PER_SALT)
    hot_keys = F.broadcast(
        rows.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    # A null key matches nothing, so its rows may go to any partition.
    salt_modulus = F.when(
        any_of(F.col(key).isNull() for key in keys),
        _RANGES_PER_PARTITION * num_partitions,
    ).otherwise(num_salts)
    salted_rows = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(F.expr(spread_by)), salt_modulus)
    )
    replicated_lookup = lookup_table.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_rows.drop("_salts")
        .join(replicated_lookup.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def broadcast_or_skew_safe_lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Like ``skew_safe_lookup``, but materialize the lookup table and, if small, broadcast it to avoid a shuffle."""
    lookup_table = truncate_lineage(lookup_table)
    if fits_broadcast(lookup_table):
        return rows.join(F.broadcast(lookup_table), list(on), how)
    return skew_safe_lookup(rows, lookup_table.hint("merge"), on, spread_by, how)


def salted_join(
    skewed_rows: DataFrame,
    details: DataFrame,
    key: str,
    spread_by: str,
    per_salt: int = 256,
) -> DataFrame:
    """Inner join on a key that has any number of ``skewed_rows`` and a bounded number of ``details``.

    AQE detects join skew from input size, so it misses keys that are large only in the output.
    Each key's ``skewed_rows`` are split into salt buckets of about ``per_salt`` rows by the hash of
    ``spread_by``, and its details are replicated once per salt. Keys with few rows are not replicated.
    """
    num_partitions = shuffle_partitions(skewed_rows.sparkSession)
    # A few salts per partition already give full parallelism; more would only add replication.
    num_salts = F.least(
        F.ceil(F.count("*") / per_salt), F.lit(_RANGES_PER_PARTITION * num_partitions)
    )
    salt_counts = skewed_rows.groupBy(key).agg(num_salts.alias("_salts"))
    left = skewed_rows.join(salt_counts, key).withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.col("_salts"))
    )
    salted_keys = salt_counts.select(
        key, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt")
    )
    details_by_key = details.groupBy(key).agg(
        F.collect_list(F.struct(*details.drop(key).columns)).alias("_details")
    )
    right = salted_keys.join(details_by_key, key).repartition(
        num_partitions, key, "_salt"
    )
    joined = left.repartition(num_partitions, key, "_salt").join(right, [key, "_salt"])
    return joined.select(*skewed_rows.columns, F.inline("_details"))


def point_in_time_join(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``span`` to each distinct point: the latest-starting interval of its key that contains its ``moment``.

    Intervals are half-open, ``[since, until)``, and may overlap arbitrarily; unmatched points are dropped.
    Joining on the key alone would be quadratic, so time is bucketed into cells of every power-of-two size.
    A point lies in one cell of each size, an interval is covered by its first and last whole cell of each size,
    and each cell keeps only its latest interval. This reduces to an equi-join with at most one match per row.
    """

    def explode_levels(rows: DataFrame, **micros: Column) -> DataFrame:
        repartitioned = rows.withColumns(micros).repartition(
            shuffle_partitions(rows.sparkSession), *keys, *micros
        )
        return repartitioned.withColumn(
            "_level", F.explode(F.sequence(F.lit(0), F.lit(_MAX_CELL)))
        )

    def to_cell_id(micros: Column) -> Column:
        return F.call_function("shiftright", micros, F.col("_level"))

    interval_structs = intervals.select(
        *keys, F.struct(*intervals.drop(*keys).columns).alias("span")
    )
    first_cell = to_cell_id(F.col("_since") - 1) + 1
    last_cell = to_cell_id(F.col("_until")) - 1
    interval_cells = (
        explode_levels(
            interval_structs,
            _since=epoch_micros(F.col("span.since")),
            _until=epoch_micros(F.col("span.until")),
        )
        .filter(first_cell <= last_cell)
        .withColumn("_cell", F.explode(F.array(first_cell, last_cell)))
    )
    point_cells = explode_levels(points, _at=epoch_micros(F.col("moment"))).withColumn(
        "_cell", to_cell_id(F.col("_at"))
    )
    cell_key = [*keys, "_level", "_cell"]
    latest_interval = F.max_by("span", "span.since").alias("span")
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it could wrongly choose a broadcast.
    latest_per_cell = (
        interval_cells.groupBy(*cell_key).agg(latest_interval).hint("merge")
    )
    return (
        point_cells.join(latest_per_cell, cell_key)
        .groupBy(*points.columns)
        .agg(latest_interval)
    )


def exact_median(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Compute each group's exact ``median`` without collecting its values in one task, as Spark's built-in does.

    A histogram locates the bin containing each of the two middle values. Further passes refine that bin
    until it is small enough to count by distinct value. ``rows`` is read at least twice, so it should be
    file-backed. Neither keys nor values may be null.
    """
    value = F.col(value_col)
    # Adding 1100 makes the logarithm of every double positive, so that the sign keeps the bins in order.
    magnitude = F.floor((F.log2(F.abs(value)) + 1100) * _BINS_PER_DOUBLING)
    bins = _build_histogram(
        rows,
        keys,
        value,
        F.when(value == 0, 0.0).otherwise(F.signum(value) * magnitude),
    )
    bins_with_size = bins.withColumn(
        "_size", F.sum("_count").over(Window.partitionBy(*keys))
    )
    middle_ranks = F.array_distinct(
        F.array(F.expr("(_size + 1) div 2"), F.expr("_size div 2 + 1"))
    )
    target_keys = [*keys, "_middle", "_rank"]
    median_bins = _find_bin_for_rank(
        bins_with_size.withColumn("_middle", F.explode(middle_ranks)).withColumn(
            "_rank", F.col("_middle")
        ),
        target_keys,
    )

    low, high = F.col("_low"), F.col("_high")
    needs_refinement = (F.col("_count") > small_group_rows) & (low < high)
    refined_bin_id = F.when(
        needs_refinement, F.floor((value - low) / (high - low) * _BINS_PER_REFINEMENT)
    ).otherwise(value)
    is_last_pass = False
    while not is_last_pass:
        median_bins = truncate_lineage(median_bins)
        is_last_pass = median_bins.filter(needs_refinement).isEmpty()
        candidate_rows = rows.join(median_bins, list(keys)).filter(
            value.between(low, high)
        )
        median_bins = _find_bin_for_rank(
            _build_histogram(candidate_rows, target_keys, value, refined_bin_id),
            target_keys,
        )
    return median_bins.groupBy(*keys).agg(F.avg(low).alias("median"))


def _build_histogram(
    rows: DataFrame, keys: Sequence[str], value: Column, bin_id: Column
) -> DataFrame:
    return rows.groupBy(*keys, bin_id.alias("_bin")).agg(
        F.count("*").alias("_count"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
    )


def _find_bin_for_rank(bins: DataFrame, target_keys: Sequence[str]) -> DataFrame:
    """Return the bin containing each target's ``_rank``, with the rank made relative to the start of that bin."""
    preceding_window = (
        Window.partitionBy(*target_keys)
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = bins.withColumn(
        "_before", F.coalesce(F.sum("_count").over(preceding_window), F.lit(0))
    )
    rebased = with_offsets.withColumn("_rank", F.col("_rank") - F.col("_before"))
    return rebased.filter(F.col("_rank").between(1, F.col("_count"))).select(
        *target_keys, "_count", "_low", "_high"
    )
