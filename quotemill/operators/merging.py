"""Deduplication, upsert and union helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import timestamp_ntz_literal


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` value for each key. Tied rows must be exact duplicates.

    Uses an aggregate rather than a window, so partial aggregation reduces skewed keys before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # Separate fixed-width buffers let Spark use hash aggregation instead of sort aggregation.
        return (
            df.groupBy(*keys)
            .agg(*[F.max_by(name, order_by[0]).alias(name) for name in value_cols])
            .select(df.columns)
        )
    deduplicated = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_best")
    )
    return deduplicated.select(*keys, "_best.*").select(df.columns)


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``stored`` on ``keys``. Matched rows are fully replaced, even with nulls; all others are kept."""
    return (
        stored.join(batch, list(keys), "left_anti")
        .select(stored.columns)
        .unionByName(batch)
    )


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames with the same columns, keeping duplicates, and record each row's source name in ``tag_col``."""
    tagged = [df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()]
    return reduce(lambda acc, df: acc.unionByName(df), tagged)


def stamp_load_ts(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Add a ``load_ts`` audit column set to ``run_ts``."""
    return df.withColumn("load_ts", timestamp_ntz_literal(run_ts))
