"""Scratch space in the cluster's shared checkpoint directory. Data written there survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.files import ManagedDirectory


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotemill-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> ManagedDirectory:
    """Return a uniquely named directory under the shared scratch root."""
    return ManagedDirectory(spark, get_scratch_root(spark), f"quotemill-{purpose}")


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet and read it back. The files are kept, as lazy results may depend on them."""
    return _materialize_to_parquet(rows, new_scratch_dir(rows.sparkSession, "rows"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block, and delete the files on exit."""
    scratch_dir = new_scratch_dir(rows.sparkSession, "stage")
    try:
        yield _materialize_to_parquet(rows, scratch_dir)
    finally:
        scratch_dir.remove()


def _materialize_to_parquet(
    rows: DataFrame, scratch_dir: ManagedDirectory
) -> DataFrame:
    rows.write.parquet(scratch_dir.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.path)
