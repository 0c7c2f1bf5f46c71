"""An output folder of Parquet tables with atomic multi-table commits.

Spark writes the rows of each change to a new folder, ``<table>/<random name>``. Once all writes have
succeeded, a small manifest under ``_releases`` commits a release: a snapshot of the folders that make up
each table. Readers use the latest release, so they never see the partial writes of a failed job.

A table's initial write is unpartitioned. Later appends, upserts and deletes are copy-on-write: they
rewrite the affected partitions (days or id ranges) in full and leave the others unchanged.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.operators.joins import (
    as_lookup,
    min_max_predicate,
    join_on_groups,
    filter_by_keys,
)
from platewise.session import apply_defaults, fresh_folder, run_concurrently, spool
from platewise.sources.chain import Chain
from platewise.sources.files import HadoopDirectory
from platewise.sources.partitioning import (
    DEFAULT_IDS_PER_PARTITION,
    IDS_PER_PARTITION,
    get_partition_column,
    compute_partition_number,
)
from platewise.sources.schema import ORDER_ARCHIVE, TABLES

_PARTITION_NUMBER_COLUMN = "partition_number"


@dataclass(frozen=True)
class StagedData:
    """Rows that have been written but not yet committed to a release."""

    folders: list[str]
    schema: StructType

    def select(self, columns: Sequence[str]) -> StagedData:
        """Project the staged data onto ``columns`` without rewriting its files."""
        return StagedData(
            self.folders, StructType([self.schema[name] for name in columns])
        )


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with these rows."""

    table: str
    rows: DataFrame | StagedData


@dataclass(frozen=True)
class Append:
    """Append rows, which must not already be in the table."""

    table: str
    rows: DataFrame | StagedData


@dataclass(frozen=True)
class Upsert:
    """Insert or replace rows by key. Expects one row per key.

    If the upsert can change the partition column, pass the previous versions of the rows as ``formerly``.
    """

    table: str
    rows: DataFrame | StagedData
    key: Sequence[str]
    formerly: DataFrame | None = None


@dataclass(frozen=True)
class Delete:
    """Delete these rows from the table, along with any others that have the same keys."""

    table: str
    rows: DataFrame | StagedData
    key: Sequence[str]


@dataclass(frozen=True)
class SetCounter:
    """Set a counter, such as a stream's last batch id, atomically with the table changes."""

    name: str
    value: int


Change = Replace | Append | Upsert | Delete | SetCounter
Step = Callable[[], Sequence[Change]]


@dataclass(frozen=True)
class _TableManifest:
    """A table's metadata in a release: one folder per partition, plus unpartitioned ``loose`` folders.

    The base is read-only. Once ``key`` is set, base rows are masked on read by warehouse rows with the
    same key and by the tombstones in the ``deleted`` folders.
    """

    schema: dict
    ids_per_partition: int
    partitions: dict[str, str] = field(default_factory=dict)
    loose: list[str] = field(default_factory=list)
    extends_base: bool = False
    key: list[str] = field(default_factory=list)
    deleted: list[str] = field(default_factory=list)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def folders(self) -> list[str]:
        return [*self.partitions.values(), *self.loose]

    def number(self, table: str) -> Column:
        return compute_partition_number(
            get_partition_column(table, self.columns), self.ids_per_partition
        )

    def around(self, table: str, df: DataFrame) -> _TableManifest:
        """Return the manifest pruned to the partitions that the rows of ``df`` map to."""
        if not self.partitions:
            return self
        target_partitions = {
            str(number)
            for (number,) in df.select(self.number(table)).distinct().collect()
        }
        return replace(
            self,
            partitions={
                name: self.partitions[name]
                for name in target_partitions & self.partitions.keys()
            },
        )


class Warehouse:
    """The tables published in ``folder``, overlaid on the read-only tables of ``base``.

    An instance sees the latest release at the time it was opened, plus its own later commits. Only one
    writer is supported at a time: a stale writer fails instead of overwriting another job's commit.
    """

    def __init__(self, spark: SparkSession, folder: str, base: Chain | None = None):
        self.spark = apply_defaults(spark)
        self.folder = str(folder).rstrip("/")
        self.base = base
        self._releases = HadoopDirectory(spark, f"{self.folder}/_releases")
        self.release = _find_latest_release(self._releases)
        self._layouts, self.marks = self._recorded(self.release)
        self._hidden_counts: dict[str, tuple[list[str], int]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str | None = None) -> Warehouse:
        """Create an empty warehouse in the cluster's shared folder, with the tables in ``data_dir`` as its base."""
        return cls(
            spark,
            fresh_folder(spark, "warehouse"),
            Chain.open(spark, data_dir) if data_dir else None,
        )

    @property
    def tables(self) -> list[str]:
        """The names of the tables with published changes."""
        return sorted(self._layouts)

    def has(self, table: str) -> bool:
        return table in self._layouts or _base_has_table(self.base, table)

    def read(self, table: str) -> DataFrame:
        return self._read(table, self._layouts.get(table), self.base)

    def read_or_empty(self, table: str, template_df: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of ``template_df`` if it does not exist."""
        return (
            self.read(table) if self.has(table) else self._scan([], template_df.schema)
        )

    def look_up(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching the keys in ``keys_df``, pruning partitions where possible."""
        return filter_by_keys(self._read_around(table, keys_df), keys_df)

    def missing_from(self, table: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table yet. This makes reruns idempotent."""
        if not self.has(table):
            return df
        keys_df = df.select(*key)
        return df.join(
            self._read_around(table, keys_df)
            .where(min_max_predicate(keys_df))
            .select(*key),
            [*key],
            "left_anti",
        )

    def chain(self) -> Chain:
        """Return a snapshot of the chain at the current release. Later releases do not affect it."""
        manifests, base = self._layouts, self.base
        return Chain(
            self.spark,
            lambda table: self._read(table, manifests.get(table), base),
            self.has(ORDER_ARCHIVE),
            reopen=lambda: Warehouse(
                self.spark, self.folder, base and base.reopened()
            ).chain(),
        )

    def refresh_base(self) -> None:
        """Reopen the base so that later reads include rows added since it was opened."""
        self.base = self.base and self.base.reopened()

    def stage(self, table: str, df: DataFrame) -> StagedData:
        folder = f"{table}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/{folder}")
        return StagedData([folder], df.schema)

    def stage_split(
        self, table: str, df: DataFrame, flag_column: str
    ) -> tuple[StagedData, StagedData]:
        """Stage ``df`` in one pass as two datasets: rows where ``flag_column`` is true, and rows where it is false."""
        folders = self._write_by(table, df, flag_column)
        schema = df.drop(flag_column).schema
        return tuple(
            StagedData([folders[value]] if value in folders else [], schema)
            for value in ("true", "false")
        )

    def read_staged(self, staged: StagedData) -> DataFrame:
        return self._scan(staged.folders, staged.schema)

    def publish(self, *changes: Change | Step) -> None:
        """Write the changes, at most one per table, and commit them atomically as a new release.

        An argument may also be a callable that returns changes. It runs concurrently with the other writes.
        """
        results = self._write_all(changes)
        table_updates = [
            result for result in results if not isinstance(result, SetCounter)
        ]
        if len(dict(table_updates)) < len(table_updates):
            raise ValueError("a release takes at most one change per table")
        manifests = self._layouts | dict(table_updates)
        counters = self.marks | {
            result.name: result.value
            for result in results
            if isinstance(result, SetCounter)
        }
        metadata = {
            "tables": {name: asdict(manifest) for name, manifest in manifests.items()},
            "marks": counters,
        }
        self._releases.create_text(
            _release_file_name(self.release + 1), json.dumps(metadata)
        )
        self.release, self._layouts, self.marks = self.release + 1, manifests, counters

    def compact(self, *tables: str) -> None:
        """Rewrite each table as a single folder of unpartitioned Parquet files."""
        self.publish(*(Replace(table, self.read(table)) for table in tables))

    def paths(self, table: str) -> list[str]:
        """Return the table's data folders in the current release, excluding the base."""
        return [f"{self.folder}/{folder}" for folder in self._layouts[table].folders]

    def obsolete_paths(self, keep: int = 2) -> list[str]:
        """List folders unreferenced by the last ``keep`` releases. They are safe to delete while no job is writing."""
        releases = range(max(self.release - max(keep, 1), 0) + 1, self.release + 1)
        manifests = [
            manifest
            for release in releases
            for manifest in self._recorded(release)[0].values()
        ]
        referenced = {
            folder
            for manifest in manifests
            for folder in (*manifest.folders, *manifest.deleted)
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}

        def find_unreferenced(parent: str) -> list[str]:
            names = HadoopDirectory(self.spark, f"{self.folder}/{parent}").subfolders()
            candidates = {f"{parent}/{name}" for name in names} - referenced
            return [
                path
                for folder in candidates
                for path in (
                    find_unreferenced(folder)
                    if folder in referenced_parents
                    else [folder]
                )
            ]

        return sorted(
            f"{self.folder}/{folder}"
            for table in self.tables
            for folder in find_unreferenced(table)
        )

    def _recorded(
        self, release: int
    ) -> tuple[dict[str, _TableManifest], dict[str, int]]:
        metadata = (
            json.loads(self._releases.read_text(_release_file_name(release)))
            if release
            else {}
        )
        return {
            name: _TableManifest(**manifest)
            for name, manifest in metadata.get("tables", {}).items()
        }, metadata.get("marks", {})

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [f"{self.folder}/{folder}" for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema).where(F.lit(False))
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )

    def _read(
        self, table: str, manifest: _TableManifest | None, base: Chain | None
    ) -> DataFrame:
        if (manifest is None or manifest.extends_base) and not _base_has_table(
            base, table
        ):
            raise KeyError(
                f"{self.folder} does not hold all of table {table!r}, and has no base that does"
            )
        if manifest is None:
            return base.table(table)
        published_df = self._scan(manifest.folders, manifest.columns)
        if not manifest.extends_base:
            return published_df
        if not manifest.key:
            return base.table(table).unionByName(published_df)
        return join_on_groups(
            base.table(table), self._hidden(table, manifest), manifest.key, "left_anti"
        ).unionByName(published_df)

    def _hidden(self, table: str, manifest: _TableManifest) -> DataFrame:
        """Return the keys that mask base rows. Their count is cached until the folders change."""
        folders = [*manifest.folders, *manifest.deleted]
        keys_df = self._scan(folders, manifest.columns).select(*manifest.key)
        cached_folders, count = self._hidden_counts.get(table, ([], 0))
        if cached_folders != folders:
            count = keys_df.count()
            self._hidden_counts[table] = folders, count
        return as_lookup(keys_df, count)

    def _read_around(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows matching ``keys_df``, pruning partitions where possible."""
        manifest = self._layouts.get(table)
        partition_column = (
            manifest and get_partition_column(table, manifest.columns).name
        )
        # A row can mask a base row in another partition, unless the partition column is part of the key.
        if partition_column in keys_df.columns and (
            not manifest.extends_base or partition_column in manifest.key
        ):
            manifest = manifest.around(table, keys_df)
        return self._read(table, manifest, self.base)

    def _write_all(
        self, changes: Sequence[Change | Step]
    ) -> list[tuple[str, _TableManifest] | SetCounter]:
        def write_change(change: Change | Step) -> list:
            if callable(change):
                return self._write_all(change())
            return [
                (
                    change
                    if isinstance(change, SetCounter)
                    else (change.table, self._write(change))
                )
            ]

        return [
            result
            for results in run_concurrently(self.spark, write_change, changes)
            for result in results
        ]

    def _write(self, change: Replace | Append | Upsert | Delete) -> _TableManifest:
        """Write a change and return the table's updated manifest."""
        table = change.table
        manifest = self._layout_for(change)
        if isinstance(change, Replace | Append):
            updated_manifest = replace(
                manifest, loose=[*manifest.loose, *self._staged(change).folders]
            )
            return (
                self._rewritten(table, updated_manifest)
                if manifest.folders
                else updated_manifest
            )

        manifest = replace(manifest, key=list(change.key))
        if isinstance(change, Delete) and manifest.extends_base:
            change = replace(change, rows=self._staged(change))
            manifest = replace(
                manifest, deleted=[*manifest.deleted, *change.rows.folders]
            )
        if not manifest.folders:
            return (
                manifest
                if isinstance(change, Delete)
                else replace(manifest, loose=self._staged(change).folders)
            )

        df = (
            self.read_staged(change.rows)
            if isinstance(change.rows, StagedData)
            else spool(change.rows)
        )
        if isinstance(change, Delete):
            return self._rewritten(table, manifest, going=df)
        deletes_df = df if change.formerly is None else df.unionByName(change.formerly)
        return self._rewritten(table, manifest, deletes_df, coming=df)

    def _staged(self, change: Replace | Append | Upsert | Delete) -> StagedData:
        return (
            change.rows
            if isinstance(change.rows, StagedData)
            else self.stage(change.table, change.rows)
        )

    def _layout_for(self, change: Replace | Append | Upsert | Delete) -> _TableManifest:
        """Return the manifest that a change is applied to."""
        ids_per_partition = int(
            self.spark.conf.get(IDS_PER_PARTITION, str(DEFAULT_IDS_PER_PARTITION))
        )
        if isinstance(change, Replace) or not self.has(change.table):
            return _TableManifest(change.rows.schema.jsonValue(), ids_per_partition)
        manifest = self._layouts.get(change.table)
        if manifest is None:
            manifest = _TableManifest(
                self.base.table(change.table).schema.jsonValue(),
                ids_per_partition,
                extends_base=True,
            )
        if _get_column_types(manifest.columns) != _get_column_types(change.rows.schema):
            raise ValueError(
                f"rows for {change.table!r} do not have the table's columns and types"
            )
        return manifest

    def _rewritten(
        self,
        table: str,
        manifest: _TableManifest,
        going: DataFrame | None = None,
        coming: DataFrame | None = None,
    ) -> _TableManifest:
        """Rewrite affected partitions: merge in unpartitioned rows, delete ``going`` by key and insert ``coming``."""
        unpartitioned_df = self._scan(manifest.loose, manifest.columns)
        affected = manifest.around(
            table,
            unpartitioned_df if going is None else unpartitioned_df.unionByName(going),
        )
        df = self._scan(affected.folders, manifest.columns)
        if going is not None:
            df = join_on_groups(
                df,
                as_lookup(going.select(*manifest.key), going.count()),
                manifest.key,
                "left_anti",
            )
        df = (df if coming is None else df.unionByName(coming)).withColumn(
            _PARTITION_NUMBER_COLUMN, manifest.number(table)
        )
        rewritten = self._write_by(
            table,
            df.hint("rebalance", _PARTITION_NUMBER_COLUMN),
            _PARTITION_NUMBER_COLUMN,
        )
        unchanged = {
            name: folder
            for name, folder in manifest.partitions.items()
            if name not in affected.partitions
        }
        return replace(manifest, partitions=unchanged | rewritten, loose=[])

    def _write_by(self, table: str, df: DataFrame, column: str) -> dict[str, str]:
        """Write ``df`` partitioned by ``column`` and return a mapping from partition value to folder."""
        folder = f"{table}/{uuid.uuid4().hex}"
        df.write.partitionBy(column).parquet(f"{self.folder}/{folder}")
        names = HadoopDirectory(self.spark, f"{self.folder}/{folder}").subfolders()
        return {
            name.removeprefix(f"{column}="): f"{folder}/{name}"
            for name in names
            if name.startswith(f"{column}=")
        }


def _base_has_table(base: Chain | None, table: str) -> bool:
    return base is not None and (
        table in TABLES or table == ORDER_ARCHIVE and base.has_archive
    )


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


def _release_file_name(release: int) -> str:
    return f"{release:010d}.json"


def _find_latest_release(releases_dir: HadoopDirectory) -> int:
    """Find the latest release by exponential search, avoiding a listing. Releases are numbered from 1 without gaps."""
    latest, step = 0, 1
    while releases_dir.contains(_release_file_name(latest + step)):
        latest, step = latest + step, step * 2
    while step > 1:
        step //= 2
        if releases_dir.contains(_release_file_name(latest + step)):
            latest += step
    return latest
