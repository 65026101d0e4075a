"""Table writers for full refreshes and merges. Both validate new rows before publishing them."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import bit_mask, bit_word
from quotemill.operators.merging import upsert
from quotemill.operators.skew import estimate_num_partitions
from quotemill.schemas import TableSpec
from quotemill.sources.scratch import staged
from quotemill.sources.tables import CommitMetadata, Table

log = logging.getLogger(__name__)

# Takes the existing rows and an incoming batch, and returns the merged rows to store.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class DataQualityError(ValueError):
    """Raised when rows violate a table's constraints. The table is left unchanged."""


class DataQualityWarning(UserWarning):
    """Issued when a stored table fails a data quality check. The report is still returned."""


@dataclass(frozen=True)
class BatchStats:
    """The row count and affected table partitions of a validated batch."""

    rows: int
    partitions: frozenset[int]


def enforce_required(df: DataFrame, table: Table, unique: bool = True) -> BatchStats:
    """Raise on nulls in required columns or, with ``unique``, on duplicate keys. Runs in a single pass."""
    spec = table.spec
    checks = {
        f"null {name}": F.count_if(F.col(name).isNull()) for name in spec.required
    }
    group_cols = [table.partition().cast("int").alias("partition")]
    if unique and spec.key:
        key_cols, distinct_count = _build_distinct_key_aggregation(spec)
        group_cols += key_cols
        checks["repeated keys"] = F.count("*") - distinct_count
    counts_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("rows"), *[expr.alias(name) for name, expr in checks.items()]
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("rows", *checks)]
    totals = counts_df.agg(
        *sum_exprs, F.collect_set("partition").alias("partitions")
    ).first()
    violations = [f"{totals[name]} {name}" for name in checks if totals[name]]
    if violations:
        raise DataQualityError(f"refused to write {spec.name}: {', '.join(violations)}")
    return BatchStats(totals["rows"] or 0, frozenset(totals["partitions"]))


def _build_distinct_key_aggregation(spec: TableSpec) -> tuple[list[Column], Column]:
    """Return the grouping columns and the aggregate that counts distinct keys in each group.

    Dates in the key are counted with a bitmap, so partial aggregation reduces sorted bars to one row per 64 days
    before the shuffle.
    """
    non_date_keys = [F.col(name) for name in spec.key if name != spec.dated_by]
    if spec.dated_by is None:
        return non_date_keys, F.lit(1)
    epoch_day = F.unix_date(spec.dated_by)
    return [*non_date_keys, bit_word(epoch_day)], F.bit_count(
        F.bit_or(bit_mask(epoch_day))
    )


def stage_batch(batch: DataFrame, table: Table) -> AbstractContextManager[DataFrame]:
    """Stage a batch in scratch space with the table's schema, so it is computed once for validation and merging."""
    return staged(table.conform(batch))


def range_partition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Add a ``_partition`` column and range-partition by it and the table's key.

    The result can be grouped by both and written without another shuffle. Keys must not be skewed.
    """
    num_partitions = estimate_num_partitions(table.spark, df.count())
    return df.withColumn("_partition", table.partition()).repartitionByRange(
        num_partitions, "_partition", *table.spec.key
    )


def cluster_by_partition(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance rows by table partition. Use when the rest of the data being written is already clustered."""
    return (
        df.withColumn("_partition", table.partition())
        .hint("rebalance", "_partition")
        .drop("_partition")
    )


def materialize_table(
    df: DataFrame,
    table: Table,
    unique: bool = False,
    label: CommitMetadata | None = None,
    gather: bool = True,
) -> DataFrame:
    """Overwrite a table, keeping its declared schema, and return its new contents."""
    staged_write = table.draft(df, gather=gather)
    if table.spec.required or unique:
        log.info(
            "%s: rebuilt with %d rows",
            table.spec.name,
            enforce_required(staged_write.rows, table, unique).rows,
        )
    staged_write.publish(label)
    return staged_write.rows


def merge_into(
    table: Table,
    batch: DataFrame,
    combine: MergeFunction | None = None,
    label: CommitMetadata | None = None,
) -> BatchStats:
    """Stage a batch, validate it and merge it into a table.

    The default is an upsert on the table's key, which rejects a batch with duplicate keys. A caller that
    passes a custom ``combine`` is responsible for handling duplicates.
    """
    if table.version().folders:
        with stage_batch(batch, table) as staged_df:
            return merge_staged(table, staged_df, combine, label)
    # The table is empty, so the unpublished write can serve as the staging copy.
    staged_write = table.draft(batch)
    stats = enforce_required(staged_write.rows, table, unique=combine is None)
    if stats.rows:
        staged_write.publish(label)
    return stats


def merge_staged(
    table: Table,
    batch: DataFrame,
    combine: MergeFunction | None = None,
    label: CommitMetadata | None = None,
    unique: bool = False,
    gather: bool = True,
) -> BatchStats:
    """Merge an already materialized batch, rewriting only the affected partitions. An empty batch is a no-op."""
    stats = enforce_required(batch, table, unique=unique or combine is None)
    combine = combine or partial(upsert, keys=table.spec.key)
    if stats.rows and table.is_split():
        table.patch(
            combine(table.read(stats.partitions), batch), stats.partitions, gather
        ).publish(label)
    elif stats.rows:
        table.draft(combine(table.read(), batch), gather=gather).publish(label)
    log.info(
        "%s: merged %d rows into %d partitions",
        table.spec.name,
        stats.rows,
        len(stats.partitions),
    )
    return stats
