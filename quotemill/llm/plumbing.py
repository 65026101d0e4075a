"""Utilities for materialising intermediate tables and summing arrays across partitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.session import shuffle_partitions
from quotemill.sources.scratch import truncate_lineage, staged

_LOW_RESOURCE_CONF = {
    # Delete shuffle files as soon as an action finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches (up to 64 MB by default) are copied off-heap several times when sent to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_BYTES_PER_PARTIAL_SUM = 128 * 2**20
_VALUES_PER_SLICE = 2**15
_FAN_IN = 64


@contextmanager
def frugal_settings(spark: SparkSession) -> Iterator[None]:
    """Apply Spark settings that reduce disk and memory usage, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_RESOURCE_CONF}
    try:
        for key, value in _LOW_RESOURCE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and read it back. The files are kept for lazy reads."""
    with frugal_settings(df.sparkSession):
        return truncate_lineage(df)


class ScratchTables(ExitStack):
    """Manage intermediate tables in the shared checkpoint directory, deleting them when the ``with`` block exits."""

    def table(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to a scratch table and read it back."""
        with frugal_settings(df.sparkSession):
            return self.enter_context(staged(df))


def group_count(df: DataFrame, total_size: int, group_size: int) -> int:
    """Return the number of groups needed for a target ``group_size``, and at least the shuffle partition count."""
    return max(shuffle_partitions(df.sparkSession), math.ceil(total_size / group_size))


def sum_over_tasks(
    df: DataFrame,
    n_bytes: int,
    partial_sum: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-``shape`` arrays that ``partial_sum`` computes per partition. ``n_bytes`` is the total input size.

    The arrays are sliced and tree-aggregated, so neither a task nor the driver receives more than a few of them.
    """
    schema = "slice int, part long, values binary"

    def compute_partial_slices(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = partial_sum(batches).astype(np.float64).ravel()
        partition_id = TaskContext.get().partitionId()
        for slice_id, start in enumerate(range(0, len(values), _VALUES_PER_SLICE)):
            yield _slice_row(
                slice_id, partition_id, values[start : start + _VALUES_PER_SLICE]
            )

    def sum_slices(group: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(values) for values in sorted(group["values"].to_pylist())
        )
        return pa.table(
            _slice_row(group["slice"][0].as_py(), group["part"][0].as_py(), total)
        )

    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / _BYTES_PER_PARTIAL_SUM),
    )
    sums_df = df.coalesce(n_partitions).mapInArrow(compute_partial_slices, schema)
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        sums_df = (
            sums_df.withColumn("part", F.col("part") % n_partitions)
            .groupBy("slice", "part")
            .applyInArrow(sum_slices, schema)
        )
    result = np.zeros(math.prod(shape))
    with frugal_settings(df.sparkSession):
        totals = sums_df.collect()
    for row in totals:
        result[row.slice * _VALUES_PER_SLICE : (row.slice + 1) * _VALUES_PER_SLICE] = (
            np.frombuffer(row["values"])
        )
    return result.reshape(shape)


def _slice_row(slice_id: int, partition_id: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "slice": pa.array([slice_id], pa.int32()),
            "part": [partition_id],
            "values": [values.tobytes()],
        }
    )
