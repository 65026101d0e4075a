"""Versioned Parquet tables with atomic commits, so a failed job cannot corrupt them.

Overwriting Parquet in place deletes the old data before the new data is committed. Instead, every write goes to a
new directory, and a small version file then lists the directories that make up the table::

    <table>/_versions/0000000002.json
    <table>/write=<id>/month=202509/part-....parquet

The directories are Hive-style partitions, which Spark discovers and prunes. Readers see the previous version until
the version file is committed. Nothing is deleted. A table supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.functions.dates import date_literal
from quotemill.schemas import INT, TEXT, PartitionSpec, TableSpec
from quotemill.sources.files import FileSystem
from quotemill.sources.scratch import new_scratch_dir

# Lineage metadata stored with a commit, such as the digests of its inputs.
CommitMetadata = Mapping[str, str]

# Spark treats a path containing any of these characters as a glob pattern.
_GLOB_CHARACTERS = "*?[]{}\\"
# Partition overwrites that skip rebalancing accumulate small files, so force a rebalance every N versions.
_GATHER_EVERY = 13
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class TableVersion:
    """Manifest of a table version: its partition directories, partition spec and commit metadata."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    layout: PartitionSpec | None = None
    label: CommitMetadata = field(default_factory=dict)


class Table:
    """A versioned table at ``path`` with the schema and key of ``spec``."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark, self.spec = spark, spec
        self._files = FileSystem(spark, path)
        self.path = self._files.absolute(path)
        if set(self.path) & set(_GLOB_CHARACTERS):
            raise ValueError(
                f"a table's path must not hold any of {_GLOB_CHARACTERS}: {self.path}"
            )

    def version(self, version_number: int | None = None) -> TableVersion:
        """Load the given version, by default the current one. Its number is 0 if the table does not exist."""
        file_name = (
            _version_file_name(version_number)
            if version_number
            else self._files.last_name(f"{self.path}/_versions/[0-9]*.json")
        )
        if file_name is None:
            return TableVersion()
        manifest = json.loads(
            self._files.read_text(f"{self.path}/_versions/{file_name}")
        )
        # Managed directories are stored as relative paths, so that a copy of the table reads its own files.
        paths = {
            value: path if ":/" in path else f"{self.path}/{path}"
            for value, path in manifest["folders"].items()
        }
        return TableVersion(
            manifest["number"],
            paths,
            manifest["layout"] and PartitionSpec(**manifest["layout"]),
            manifest["label"],
        )

    def state(self) -> str:
        """Return a digest that changes whenever data is written, so derived tables can detect that they are stale."""
        managed_paths, external_paths = self._own_and_adopted()
        return compute_digest(
            [
                *managed_paths,
                *[
                    FileSystem(self.spark, path).signature(path)
                    for path in external_paths
                ],
            ]
        )

    def ensure(self, start_from: Sequence[str] = ()) -> Table:
        """Create the table if it does not exist: empty, or referencing existing Parquet paths without copying them."""
        if self.version().number == 0:
            external_paths = {
                f"adopted-{i}": FileSystem(self.spark, path).absolute(path)
                for i, path in enumerate(start_from)
            }
            self.publish(TableVersion(1, external_paths))
        return self

    def is_split(self) -> bool:
        """Return whether the stored data is partitioned, so partitions can be read and overwritten individually."""
        return self.version().layout is not None

    def layout(self) -> PartitionSpec | None:
        """Return the current partition spec, or the one the first write will use."""
        return self.version().layout or self.spec.layout

    def partition(self) -> Column:
        """Return the expression that computes a row's partition value."""
        layout = self.layout()
        return F.expr(layout.expression) if layout else F.lit(0)

    def scan(self) -> DataFrame:
        """Read the current version with its partition column, e.g. ``month``. Filtering on it prunes partitions."""
        version = self.version()
        return self._scan(version.folders.values(), version.layout)

    def read(
        self,
        partitions: Collection[int] | None = None,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Read the current version, optionally limited to ``partitions`` or to dates from ``start`` through ``end``.

        Pruned partitions are skipped during file listing. The result is a snapshot, unaffected by later writes.
        """
        version = self.version()

        def should_scan(value: int) -> bool:
            return (
                partitions is None or value in partitions
            ) and version.layout.may_hold(value, start, end)

        paths = [
            path
            for value, path in version.folders.items()
            if not version.layout or should_scan(int(value))
        ]
        return filter_date_range(
            self._rows(paths, version.layout), self.spec, start, end
        )

    def changed_since(self, version_number: int) -> set[int] | None:
        """Return the partitions changed since a version, or None if the whole table must be treated as changed."""
        previous = self.version(version_number)
        current = self.version()
        if not (
            version_number and current.layout and previous.layout == current.layout
        ):
            return None
        return {
            int(value)
            for value, _ in previous.folders.items() ^ current.folders.items()
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        types = {
            column.name: column.dataType.simpleString() for column in self.spec.schema
        }
        return df.selectExpr(
            *[
                f"cast(`{name}` as {data_type}) as `{name}`"
                for name, data_type in types.items()
            ]
        )

    def draft(
        self, df: DataFrame, layout: PartitionSpec | None = None, gather: bool = True
    ) -> StagedWrite:
        """Stage a full overwrite, optionally with a new partition spec, without publishing it.

        Set ``gather=False`` to skip the shuffle when the rows are already clustered by partition.
        """
        base = self.version()
        layout = layout or base.layout or self.spec.layout
        new_paths = self._write(df, layout, gather)
        return StagedWrite(
            self,
            TableVersion(base.number + 1, new_paths, layout),
            self._rows(new_paths.values(), layout),
        )

    def patch(
        self, df: DataFrame, partitions: Collection[int], gather: bool = True
    ) -> StagedWrite:
        """Stage an overwrite of the given partitions without publishing it. The table must be partitioned."""
        base = self.version()
        unchanged_paths = {
            value: path
            for value, path in base.folders.items()
            if int(value) not in partitions
        }
        new_paths = self._write(
            df, base.layout, gather or base.number % _GATHER_EVERY == 0
        )
        if unchanged_paths.keys() & new_paths.keys():
            raise ValueError(
                f"rows for {self.spec.name} lie outside the partitions that they replace"
            )
        version = TableVersion(
            base.number + 1, unchanged_paths | new_paths, base.layout
        )
        return StagedWrite(self, version, self._rows(new_paths.values(), base.layout))

    def publish(self, version: TableVersion) -> None:
        """Commit a version and refresh any catalog view. Raises if another writer has committed the same number."""
        paths = {
            value: path.removeprefix(f"{self.path}/")
            for value, path in version.folders.items()
        }
        manifest_json = json.dumps(asdict(replace(version, folders=paths)))
        self._files.create_text(
            f"{self.path}/_versions/{_version_file_name(version.number)}", manifest_json
        )
        if self._files.exists(f"{self.path}/_registered"):
            catalog = self.spark.catalog
            if (
                catalog.tableExists(self.name)
                and catalog.getTable(self.name).description == self.path
            ):
                self.register()

    def restore(self, version_number: int) -> None:
        """Roll back to an earlier version by committing it as a new one."""
        self.publish(
            replace(self.version(version_number), number=self.version().number + 1)
        )

    def relabel(self, label: CommitMetadata) -> None:
        """Make a metadata-only commit, recording that the existing data is also valid for other inputs."""
        current = self.version()
        self.publish(replace(current, number=current.number + 1, label=dict(label)))

    @property
    def name(self) -> str:
        """The table's name in a catalog, such as ``raw.stock_prices``."""
        return self.spec.name.replace("/", ".")

    def register(self) -> None:
        """Register the table as a view in the session catalog. Every later commit refreshes the view."""
        columns = ", ".join(f"`{column}`" for column in self.spec.schema.names)
        nulls = ", ".join(
            f"cast(null as {column.dataType.simpleString()})"
            for column in self.spec.schema
        )
        managed_paths, paths = self._own_and_adopted()
        paths += [f"{self.path}/{{{','.join(managed_paths)}}}"] if managed_paths else []
        selects = [
            f"SELECT {columns} FROM parquet.`{path.replace('`', '``')}`"
            for path in paths
        ]
        query = (
            " UNION ALL ".join(selects)
            or f"SELECT * FROM VALUES ({nulls}) AS none({columns}) WHERE false"
        )
        escaped_path = self.path.replace("'", "\\'")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {posixpath.dirname(self.spec.name)}"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} COMMENT '{escaped_path}' AS {query}"
        )
        if not self._files.exists(f"{self.path}/_registered"):
            self._files.create_text(f"{self.path}/_registered", self.name)

    def unused_folders(self) -> list[str]:
        """List the data directories that the current version does not reference, for a retention job to expire."""
        referenced = set(self.version().folders.values())
        unreferenced = []
        for name in self._files.names(f"{self.path}/write=*"):
            write_dir = f"{self.path}/{name}"
            partition_dirs = {
                f"{write_dir}/{partition}"
                for partition in self._files.names(f"{write_dir}/*=*")
            }
            unreferenced += (
                sorted(partition_dirs - referenced)
                if referenced & {write_dir, *partition_dirs}
                else [write_dir]
            )
        return unreferenced

    def _own_and_adopted(self) -> tuple[list[str], list[str]]:
        """Return the current managed paths, relative to the table root, and the external paths it only references."""
        paths = sorted(self.version().folders.values())
        prefix = f"{self.path}/"
        managed_paths = [
            path.removeprefix(prefix) for path in paths if path.startswith(prefix)
        ]
        return managed_paths, [path for path in paths if not path.startswith(prefix)]

    def _write(
        self, df: DataFrame, layout: PartitionSpec | None, gather: bool
    ) -> dict[str, str]:
        df = self.conform(df)
        key = self.spec.key
        write_dir = f"{self.path}/write={uuid.uuid4().hex}"
        if layout is None:
            (df.sortWithinPartitions(*key) if key else df).write.parquet(
                write_dir, compression=_COMPRESSION
            )
            return {"all": write_dir}
        df = df.withColumn(layout.name, F.expr(layout.expression))
        if gather and layout.gather:
            # The rebalance hint lets AQE split large partitions across tasks and coalesce small ones.
            df = df.hint("rebalance", layout.name)
        df = df.sortWithinPartitions(layout.name, *key)
        df.write.partitionBy(layout.name).parquet(write_dir, compression=_COMPRESSION)
        partition_names = {
            file.split("/")[-2] for file in self._scan([write_dir], layout).inputFiles()
        }
        return {
            name.partition("=")[2]: f"{write_dir}/{name}"
            for name in sorted(partition_names)
        }

    def _scan(self, paths: Collection[str], layout: PartitionSpec | None) -> DataFrame:
        if layout is None:
            return self.spark.read.schema(self.spec.schema).parquet(*paths)
        schema = (
            StructType(list(self.spec.schema)).add("write", TEXT).add(layout.name, INT)
        )
        options = {"basePath": self.path} if paths else {}
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*paths)
            .drop("write")
        )

    def _rows(self, paths: Collection[str], layout: PartitionSpec | None) -> DataFrame:
        df = self._scan(paths, layout)
        return df.drop(layout.name) if layout else df


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write whose ``rows`` can be validated before they become visible to readers."""

    table: Table
    version: TableVersion
    rows: DataFrame

    def publish(self, label: CommitMetadata | None = None) -> None:
        """Commit the staged write. A restarted run uses ``label`` to identify its completed writes."""
        self.table.publish(replace(self.version, label=dict(label or {})))


class Warehouse:
    """A collection of tables stored under ``root``, with per-table path overrides in ``locations``.

    The root defaults to a new directory in the cluster's shared scratch space.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root or new_scratch_dir(spark, "warehouse").path
        self._locations = dict(locations or {})

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``. It reads as empty until the first write."""
        return Table(
            self.spark,
            self._locations.get(spec.name, posixpath.join(self.root, spec.name)),
            spec,
        )


def compute_digest(parts: Iterable[str]) -> str:
    """Return a truncated SHA-256 hex digest of the given strings."""
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:32]


def filter_date_range(
    df: DataFrame, spec: TableSpec, start: date | None, end: date | None
) -> DataFrame:
    """Filter a table's rows to dates from ``start`` through ``end``, inclusive. Either bound may be None."""
    if start:
        df = df.filter(F.col(spec.dated_by) >= date_literal(start))
    return df.filter(F.col(spec.dated_by) <= date_literal(end)) if end else df


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"
