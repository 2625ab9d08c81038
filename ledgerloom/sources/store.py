"""Storage for job tables and reports.

Plain files have no transactions, and overwriting a folder deletes it before the new rows exist.
Each write therefore goes to a new folder, and a single-file commit then lists the folders that make
up the table. An interrupted job leaves either the old version or the new one, and readers of the
old version are unaffected. Data from earlier runs is never deleted; `Table.unused_folders` lists
what can be expired. Output for external tools goes to a `SnapshotFolder` instead, which can be read
without a commit log.
"""

import logging
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession

from ledgerloom.functions.sql import with_columns, to_aliased_columns
from ledgerloom.operators.frames import conform_to_schema, create_empty_df
from ledgerloom.operators.merge import merged, filter_new_or_updated
from ledgerloom.schemas import Columns, to_ddl
from ledgerloom.session import checkpoint, get_shared_folder
from ledgerloom.sources.files import READ_OPTIONS, WRITE_OPTIONS, Journal, Location

log = logging.getLogger(__name__)

MAX_PIECES = 32
_WHOLE_TABLE = "*"


@dataclass(frozen=True)
class TableSpec:
    """Definition of a stored table.

    `slice_by` is a low-cardinality SQL expression to partition by, such as a year. Partitions are
    stored separately, so a change rewrites only the affected ones. In a keyed table, the partition
    value must be determined by the key.
    """

    layer: str
    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    slice_by: str | None = None
    file_format: str = "parquet"


class WriteStats(NamedTuple):
    """Row counts for a table write."""

    rows_before: int
    rows_upserted: int
    rows_after: int


class _Contents(NamedTuple):
    """Commit manifest: the folders of each partition and the total row count."""

    slices: dict[str, list[str]]
    rows: int

    def plus(self, other: "_Contents") -> "_Contents":
        updated = {
            partition: self.slices.get(partition, []) + folders
            for partition, folders in other.slices.items()
        }
        return _Contents(self.slices | updated, self.rows + other.rows)


def _load(
    spark: SparkSession, folders: list[str], spec: TableSpec, **options
) -> DataFrame:
    if not folders:
        return create_empty_df(spark, spec.columns)
    options = READ_OPTIONS.get(spec.file_format, {}) | options
    return spark.read.load(folders, spec.file_format, to_ddl(spec.columns), **options)


def _write_options(spec: TableSpec) -> dict:
    """Return writer options. Amounts and ratios rarely repeat, so they skip Parquet dictionary encoding."""
    options = WRITE_OPTIONS.get(spec.file_format, {})
    if spec.file_format != "parquet":
        return options
    measure_columns = (
        c
        for c, dtype in spec.columns.items()
        if dtype.startswith(("decimal", "double"))
    )
    return options | {
        f"parquet.enable.dictionary#{name}": False for name in measure_columns
    }


def _save(df: DataFrame, target: Location, spec: TableSpec) -> int:
    """Write `df` to a new folder and return the row count."""
    observation = Observation()
    df.observe(observation, *to_aliased_columns(rows="count(*)")).write.save(
        target.path,
        spec.file_format,
        partitionBy="slice" if spec.slice_by else None,
        **_write_options(spec),
    )
    return observation.get["rows"]


class SnapshotFolder:
    """A folder containing a single snapshot of a dataset, so that any tool can read it directly."""

    def __init__(self, root: Location, spec: TableSpec):
        self.folder = root / spec.layer / spec.name
        self.spec = spec
        self._retired = root / "retired" / spec.layer

    def read(self, **options) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if there is none."""
        folders = [self.folder.path] if self.folder.exists() else []
        return _load(self.folder.spark, folders, self.spec, **options)

    def replace(self, df: DataFrame) -> int:
        """Write a new snapshot and return its row count.

        It is swapped in only once the write completes. The previous snapshot moves to `retired`.
        """
        staging_dir, archive_dir = (
            self._retired / f"{self.spec.name}-{uuid.uuid4().hex}" for _ in range(2)
        )
        count = _save(conform_to_schema(df, self.spec.columns), staging_dir, self.spec)
        if self.folder.exists():
            self.folder.move_to(archive_dir)
        staging_dir.move_to(self.folder)
        return count


class Table:
    """A versioned table that supports concurrent readers and a single writer."""

    def __init__(
        self, folder: Location, spec: TableSpec, written_paths: dict | None = None
    ):
        self.spark = folder.spark
        self.folder = folder
        self.spec = spec
        self._written = {} if written_paths is None else written_paths
        self._commits = Journal(folder / "_commits")

    def version(self) -> int:
        """Return the current version, which is the number of commits."""
        return self._commits.length()

    def exists(self) -> bool:
        return self.version() > 0

    def create_if_absent(self) -> None:
        if not self.exists():
            self._commit(_Contents({}, 0), after=0)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the current version's data folders, for readers that don't use this library."""
        return [
            (self.folder / name).path
            for partition, names in self._contents().slices.items()
            if partitions is None or partition in partitions
            for name in names
        ]

    def unused_folders(self) -> list[str]:
        """List folders of superseded versions and uncommitted writes. Do not call during a write."""
        active_paths = [f"{path}/" for path in self.folders()]
        version_paths = [
            (self.folder / name).path for name in self.folder.names() if name[0] == "v"
        ]
        return [
            path
            for path in version_paths
            if not any(active.startswith(f"{path}/") for active in active_paths)
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, isolated from later writes. A missing table reads as empty."""
        return _load(self.spark, self.folders(partitions), self.spec)

    def slices(self) -> list[str]:
        """Return the sorted values of the non-empty partitions."""
        return sorted(self._contents().slices)

    def count(self) -> int:
        """Return the row count from the latest commit, without scanning the data."""
        return self._contents().rows

    def slices_of(self, df: DataFrame) -> list[str] | None:
        """Return the partition values in `df`, or None (the whole table) if it is unpartitioned."""
        if self.spec.slice_by is None:
            return None
        partitions_df = df.selectExpr(f"string({self.spec.slice_by})").distinct()
        return [value for (value,) in partitions_df.collect()]

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        unless_empty: bool = False,
    ) -> int:
        """Overwrite the whole table or the given partitions and return the number of rows written."""
        version = self.version()
        written = self._write(df, version + 1, one_slice=len(partitions or ()) == 1)
        if partitions is not None and not written.slices.keys() <= set(partitions):
            raise ValueError(
                f"{self.spec.name}: rows in {sorted(written.slices)}, not in {partitions}"
            )
        if unless_empty and version and not written.rows:
            return 0
        self._commit(
            written if partitions is None else self._without(partitions).plus(written),
            version,
        )
        return written.rows

    def append(self, df: DataFrame) -> int:
        """Append `df`, compact any fragmented partitions, and return the number of rows appended."""
        version = self.version()
        written = self._write(df, version + 1)
        manifest = self._contents().plus(written)
        self._commit(manifest, after=version)
        fragmented = [
            partition
            for partition in written.slices
            if len(manifest.slices[partition]) > MAX_PIECES
        ]
        if fragmented:
            self.replace(self.read(fragmented), fragmented)
        return written.rows

    def upsert(self, df: DataFrame, version_columns: Sequence[str] = ()) -> WriteStats:
        """Insert or update rows by key; `df` must have one row per key.

        By default, an incoming row always replaces the stored one. If `version_columns` is given,
        it does so only when its version is higher.
        """
        rows_before, key = self.count(), self.spec.key
        if not rows_before:
            count = self.replace(df)
            return WriteStats(0, count, count)
        df = checkpoint(conform_to_schema(df, self.spec.columns))
        if version_columns:
            df = checkpoint(
                filter_new_or_updated(
                    self.read(self.slices_of(df)), df, key, version_columns
                )
            )
        rows_upserted = df.count()
        if rows_upserted:
            affected_partitions = self.slices_of(df)
            self.replace(
                merged(self.read(affected_partitions), df, key), affected_partitions
            )
        return WriteStats(rows_before, rows_upserted, self.count())

    def _contents(self) -> _Contents:
        commit = self._commits.read()
        return _Contents(commit.get("slices", {}), commit.get("rows", 0))

    def _without(self, partitions: Collection[str]) -> _Contents:
        """Return the manifest excluding `partitions`. Scans the retained or removed ones, whichever are fewer."""
        manifest = self._contents()
        retained = {
            partition: names
            for partition, names in manifest.slices.items()
            if partition not in partitions
        }
        if 2 * len(retained) < len(manifest.slices):
            return _Contents(retained, self.read(retained).count() if retained else 0)
        removed_count = (
            self.read(partitions).count() if retained != manifest.slices else 0
        )
        return _Contents(retained, manifest.rows - removed_count)

    def _write(self, df: DataFrame, version: int, one_slice: bool = False) -> _Contents:
        """Write `df` to a new version folder, which is invisible to readers until committed."""
        name = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
        target = self.folder / name
        partition_expr = self.spec.slice_by
        df = conform_to_schema(df, self.spec.columns)
        if partition_expr:
            df = with_columns(df, slice=partition_expr)
        if partition_expr and not one_slice:
            # Rebalancing avoids small files while still splitting skewed partitions.
            df = df.hint("rebalance", "slice")
        count = _save(df, target, self.spec)
        self._written[target.path] = self
        if not partition_expr:
            return _Contents({_WHOLE_TABLE: [name]}, count)
        partition_dirs = [
            subdir for subdir in target.names() if subdir.startswith("slice=")
        ]
        folders = {
            unquote(subdir.removeprefix("slice=")): [f"{name}/{subdir}"]
            for subdir in partition_dirs
        }
        return _Contents(folders, count)

    def _commit(self, manifest: _Contents, after: int) -> None:
        self._commits.add(
            {"schema": to_ddl(self.spec.columns), **manifest._asdict()}, after
        )


class Store:
    """Root folder for all layers: `raw`, `clean`, `warehouse`, `published`, `reports` and so on.

    If no path is given, a new, empty folder under the cluster's shared folder is used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = Location(
            spark, path or f"{get_shared_folder(spark)}/store-{uuid.uuid4().hex}"
        )
        self._written: dict[str, Table] = {}

    def in_session(self, spark: SparkSession) -> "Store":
        """Return this store bound to another Spark session, such as that of a micro-batch."""
        session_store = Store(spark, self.root.path)
        session_store._written = self._written
        return session_store

    def table(self, spec: TableSpec) -> Table:
        return Table(self.root / spec.layer / spec.name, spec, self._written)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def plain_folder(self, spec: TableSpec) -> SnapshotFolder:
        return SnapshotFolder(self.root, spec)

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> SnapshotFolder:
        """Publish `df` for downstream consumers, replacing the previous snapshot."""
        spec = TableSpec("published", name, dict(df.dtypes), file_format=file_format)
        self.plain_folder(spec).replace(df)
        return self.plain_folder(spec)

    def remove_own_superseded(self) -> None:
        """Delete table versions that were both written and superseded through this instance."""
        for table in {
            table.folder.path: table for table in self._written.values()
        }.values():
            for path in self._written.keys() & table.unused_folders():
                Location(self.spark, path).remove()
                del self._written[path]

    def report(self, name: str, /, **metrics) -> None:
        """Log a job's metrics and append them to its run history under `reports/<name>`."""
        log.info("%s: %s", name, metrics)
        Journal(self.root / "reports" / name).add(metrics)

    def last_report(self, name: str) -> dict:
        """Return the metrics most recently reported by a job."""
        return Journal(self.root / "reports" / name).read()
