"""Apply NumPy kernels to sorted time series, for recurrences that window functions cannot express.

Spark repartitions by symbol and sorts within partitions. Each task streams its rows in blocks of complete series and
vectorizes across the series in a block, so Python runs once per time step rather than once per row or symbol.
A task holds one block in memory at a time, and the length of a series is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import quotemill
from quotemill.schemas import BAR_KEY

# Pickle the functions that tasks use by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(quotemill)

BLOCK_ROWS = 65_536


class SeriesBlock:
    """Complete series stored contiguously, each sorted by date. ``starts`` and ``lengths`` give their row ranges."""

    def __init__(self, table: pa.Table) -> None:
        self.table = table
        symbols = table["symbol"]
        symbol_changed = pc.not_equal(symbols[1:], symbols[:-1]).to_numpy()
        self.starts = np.concatenate([[0], np.flatnonzero(symbol_changed) + 1])
        self.lengths = np.diff(self.starts, append=table.num_rows)

    def values(self, name: str) -> np.ndarray:
        """Return a column as a NumPy array."""
        return self.table[name].to_numpy()

    def days(self) -> np.ndarray:
        """Return each row's trade date as days since the Unix epoch."""
        return self.table["trade_date"].cast(pa.int32()).to_numpy().astype(float)

    def steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each position after the first, the indices of the series that reach it, and their row indices."""
        active_series = np.arange(len(self.starts))
        for position in range(1, self.lengths.max()):
            active_series = active_series[self.lengths[active_series] > position]
            yield position, active_series, self.starts[active_series] + position


# Maps a block to one array of doubles per output column. NaN is converted to null.
Kernel = Callable[[SeriesBlock], Sequence[np.ndarray]]


def map_bars(
    bars: DataFrame,
    kernel: Kernel,
    output_cols: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply a kernel and return one row per bar with ``symbol``, ``trade_date`` and ``output_cols``."""

    def get_bar_keys(block: SeriesBlock) -> pa.Table:
        return block.table.select(BAR_KEY)

    return _run(
        bars,
        get_bar_keys,
        "symbol string, trade_date date",
        kernel,
        output_cols,
        block_rows,
    )


def reduce_series(
    bars: DataFrame,
    kernel: Kernel,
    output_cols: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply a kernel and return one row per series with ``symbol``, ``last_date``, ``bars`` and ``output_cols``."""

    def get_series_keys(block: SeriesBlock) -> pa.Table:
        last_bars = block.table.select(BAR_KEY).take(block.starts + block.lengths - 1)
        return last_bars.rename_columns(["symbol", "last_date"]).append_column(
            "bars", pa.array(block.lengths, pa.int64())
        )

    return _run(
        bars,
        get_series_keys,
        "symbol string, last_date date, bars bigint",
        kernel,
        output_cols,
        block_rows,
    )


def _run(
    bars: DataFrame,
    keys: Callable[[SeriesBlock], pa.Table],
    key_schema: str,
    kernel: Kernel,
    output_cols: Sequence[str],
    block_rows: int,
) -> DataFrame:
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_series_blocks(batches, block_rows):
            result = keys(block)
            # Ignore floating-point errors: an overflow affects only its own series, which yields nulls or infinities.
            with np.errstate(all="ignore"):
                for name, values in zip(output_cols, kernel(block), strict=True):
                    result = result.append_column(
                        name, pa.array(values, pa.float64(), from_pandas=True)
                    )
            yield from result.to_batches()

    sorted_bars = bars.repartition("symbol").sortWithinPartitions(*BAR_KEY)
    return sorted_bars.mapInArrow(
        process_partition,
        ", ".join([key_schema, *[f"{name} double" for name in output_cols]]),
    )


def _iter_series_blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[SeriesBlock]:
    """Regroup sorted batches into blocks of complete series. All but the last have at least ``block_rows`` rows."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        symbols = batch["symbol"]
        last_series_start = pc.index(symbols, symbols[-1]).as_py()
        has_boundary = last_series_start > 0 or (
            bool(buffer) and buffer[-1]["symbol"][-1] != symbols[0]
        )
        if has_boundary and sum(map(len, buffer)) + last_series_start >= block_rows:
            yield SeriesBlock(
                pa.Table.from_batches(
                    [*buffer, batch[:last_series_start]]
                ).combine_chunks()
            )
            buffer = [batch[last_series_start:]]
        else:
            buffer.append(batch)
    if buffer:
        yield SeriesBlock(pa.Table.from_batches(buffer).combine_chunks())
