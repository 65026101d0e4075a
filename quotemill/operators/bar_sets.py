"""Filter a large table by bar key without shuffling it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import bit_mask, bit_word
from quotemill.operators.skew import fits_broadcast
from quotemill.sources.scratch import truncate_lineage

# Sentinel for null dates, earlier than any real date.
_NULL_DAY_SENTINEL = -(2**31)


@dataclass(frozen=True)
class BarSet:
    """An exact set of (symbol, trade date) keys with null-safe equality.

    Each row stores 64 days of one symbol as a bitmap, so even millions of bars can be broadcast. Sets that are too
    large to broadcast fall back to a shuffle hash join.
    """

    words: DataFrame

    @classmethod
    def of(cls, bars: DataFrame) -> BarSet:
        """Build the set of keys in ``bars``, materializing it once and choosing the join strategy by its size."""
        grouped = bars.groupBy(
            F.col("symbol").alias("_symbol"), bit_word(_epoch_day()).alias("_word")
        )
        bitmaps = truncate_lineage(
            grouped.agg(F.bit_or(bit_mask(_epoch_day())).alias("_days"))
        )
        return cls(
            F.broadcast(bitmaps)
            if fits_broadcast(bitmaps)
            else bitmaps.hint("shuffle_hash")
        )

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose bar key is in the set."""
        return self._join(df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose bar key is not in the set."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keys_match = F.col("symbol").eqNullSafe(F.col("_symbol")) & (
            bit_word(_epoch_day()) == F.col("_word")
        )
        return df.join(
            self.words,
            keys_match & (F.col("_days").bitwiseAND(bit_mask(_epoch_day())) != 0),
            how,
        )


def _epoch_day() -> Column:
    return F.coalesce(F.unix_date("trade_date"), F.lit(_NULL_DAY_SENTINEL))
