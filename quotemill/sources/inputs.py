"""Readers for landed input files with explicit schemas."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill import schemas
from quotemill.sources.files import FileSystem
from quotemill.sources.tables import (
    CommitMetadata,
    Table,
    Warehouse,
    compute_digest,
    filter_date_range,
)

_CSV = {
    "format": "csv",
    "mode": "FAILFAST",
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
}
# Reader options for each supported file format. Multiline CSV files are not splittable across tasks.
FORMATS = {
    "parquet": {"format": "parquet"},
    "orc": {"format": "orc"},
    "json": {"format": "json", "mode": "FAILFAST"},
    "csv": _CSV,
    "multiline_csv": {**_CSV, "multiLine": "true"},
}


def scan_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a file or directory, inferring the schema if none is given."""
    return spark.read.load(path, schema=schema, **FORMATS[file_format])


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory that stores each input as a Parquet file or directory named ``<name>.parquet``.

    If the directory is also a warehouse, its price, history and forecast tables take precedence over those inputs,
    so every report can run on the output of the daily run.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named input."""
        return posixpath.join(self.folder, f"{name}.parquet")

    def quote_feed(self) -> DataFrame:
        """Read the raw quotes as strings, one row per delivery, symbol and day."""
        return scan_table(self.spark, self.path("quote_feed"), schemas.QUOTE_FEED)

    def quote_files(self) -> DataFrame:
        """Read the downloads stored as CSV text, each with its own header."""
        return scan_table(self.spark, self.path("quote_files"), schemas.QUOTE_FILES)

    def wide_quotes(self) -> DataFrame:
        """Read the wide-format downloads, with one column per symbol and measure."""
        return scan_table(self.spark, self.path("quotes_wide"))

    def nested_quotes(self) -> DataFrame:
        """Read the nested downloads, with one struct column per symbol."""
        return scan_table(self.spark, self.path("quotes_nested"))

    def model_output(self) -> DataFrame:
        """Read the raw predictions of an external forecasting model."""
        return scan_table(self.spark, self.path("model_output"), schemas.MODEL_OUTPUT)

    def watchlist(self) -> DataFrame:
        """Read the raw, user-entered symbols for the daily run."""
        return scan_table(self.spark, self.path("watchlist"), schemas.WATCHLIST)

    def user_settings(self) -> DataFrame:
        """Read each user's symbols, lookback and horizon as unparsed strings."""
        return scan_table(self.spark, self.path("run_settings"), schemas.USER_SETTINGS)

    def prices(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the stored bars, optionally from ``start`` through ``end``, pruning other monthly partitions."""
        return self._stored(schemas.PRICES, start, end)

    def price_label(self) -> CommitMetadata:
        """Return the commit metadata for a table derived from the current stored bars."""
        return {"prices": self.state(schemas.PRICES)}

    def current_analytics(self, warehouse: Warehouse | None = None) -> Table | None:
        """Return the analytics table of ``warehouse`` (default: this directory) if built from the current bars."""
        table = (warehouse or Warehouse(self.spark, self.folder)).table(
            schemas.INDICATORS
        )
        metadata = table.version().label
        return (
            table
            if metadata and self.price_label().items() <= metadata.items()
            else None
        )

    def history(self) -> DataFrame:
        """Read the stored change history of the bars."""
        return self._stored(schemas.HISTORY)

    def forecasts(
        self, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Read the forecasts of earlier runs, optionally for target dates from ``start`` through ``end``."""
        return self._stored(schemas.FORECASTS, start, end)

    def state(self, spec: schemas.TableSpec) -> str:
        """Return a digest that changes whenever the stored table changes."""
        table = Warehouse(self.spark, self.folder).table(spec)
        if table.version().number:
            return table.state()
        return compute_digest(
            FileSystem(self.spark, path).signature(path)
            for path in self.stored_paths(spec)
        )

    def stored_paths(self, spec: schemas.TableSpec) -> list[str]:
        """Return the data paths of a stored table, or an empty list if it does not exist yet."""
        version = Warehouse(self.spark, self.folder).table(spec).version()
        input_path = self._plain_path(spec)
        if version.number:
            return list(version.folders.values())
        return (
            [input_path]
            if FileSystem(self.spark, input_path).exists(input_path)
            else []
        )

    def continued(self, spec: schemas.TableSpec, warehouse: Warehouse) -> Table:
        """Return a warehouse table, bootstrapped from the stored data if new. Source files are never modified."""
        return warehouse.table(spec).ensure(start_from=self.stored_paths(spec))

    def _stored(
        self,
        spec: schemas.TableSpec,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        table = Warehouse(self.spark, self.folder).table(spec)
        if table.version().number:
            return table.read(start=start, end=end)
        return filter_date_range(
            scan_table(self.spark, self._plain_path(spec), spec.schema),
            spec,
            start,
            end,
        )

    def _plain_path(self, spec: schemas.TableSpec) -> str:
        return self.path(posixpath.basename(spec.name))
