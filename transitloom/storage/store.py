"""Publish multiple Parquet tables in one atomic commit.

A run writes each table to a new folder under ``runs/``, then commits by creating a small manifest,
``versions/<n>.json``, that lists the folders of every table. Readers use the latest version, so
they never see an interrupted run or a mix of two. Published files are never modified or deleted.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from operator import itemgetter
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from transitloom.storage.files import Folder
from transitloom.storage.scratch import output_folder

log = logging.getLogger(__name__)

_CONCURRENT_WRITES = 6
_MOST_FOLDERS = 32


class ConcurrentRunError(RuntimeError):
    """Another run committed to the same store first. None of this run's writes were published."""


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: the schema and the row count per folder, with paths relative to the store."""

    folders: dict[str, int]
    schema: dict

    @property
    def n_rows(self) -> int:
        """The total row count across all folders."""
        return sum(self.folders.values())


class Store:
    """A folder of versioned tables, supporting a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at a version, by default the latest. Version 0 is empty."""
        version = self.latest_version() if version is None else version
        manifest = (
            json.loads(self.folder.read_text(_version_file(version))) if version else {}
        )
        return Snapshot(
            self,
            version,
            {name: StoredTable(**entry) for name, entry in manifest.items()},
        )

    def begin(self, resume_key: str | None = None) -> Run:
        """Begin a write transaction based on the latest version.

        Args:
            resume_key: Identifies the run's input. If a run with this key was interrupted before
                it committed, its completed tables are reused.
        """
        return Run(self.snapshot(), resume_key)

    def latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list the many that a streaming job creates.
        """
        version, step = 0, 1
        while step:
            if self.folder.has(_version_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def unused_runs(self) -> list[str]:
        """List run folders that the latest version does not reference and that cannot be resumed.

        They can be deleted, or left to a retention policy, once readers of older versions finish.
        """
        latest = self.snapshot()
        used_runs = {
            path.split("/")[1]
            for table in latest.tables.values()
            for path in table.folders
        }
        return [
            self.folder.child(f"runs/{name}")
            for name in self.folder.names_in("runs")
            if name not in used_runs and int(name.partition("-")[0]) <= latest.version
        ]

    def read(self, table: StoredTable) -> DataFrame:
        """Read a table with its recorded schema, so IDs stay strings and empty tables stay typed."""
        paths = [self.folder.child(path) for path in table.folders]
        return self.spark.read.schema(StructType.fromJson(table.schema)).parquet(*paths)


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of the tables at one version, unaffected by later commits."""

    store: Store
    version: int
    tables: Mapping[str, StoredTable]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table as of this version."""
        if name not in self:
            raise LookupError(
                f"{self.store.folder.path} has no published table {name!r}"
            )
        return self.store.read(self.tables[name])

    def n_rows(self, name: str) -> int:
        """Return a table's recorded row count, or 0 if the table does not exist."""
        return self.tables[name].n_rows if name in self else 0


class Run:
    """A set of staged table writes that are not visible to readers until ``commit``."""

    def __init__(self, base_snapshot: Snapshot, resume_key: str | None = None):
        self.base = base_snapshot
        self._store = base_snapshot.store
        self._resumable = resume_key is not None
        self._path = (
            f"runs/{base_snapshot.version + 1:010d}-{resume_key or uuid4().hex}"
        )
        self._written: dict[str, StoredTable] = {}

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write a table, unless an interrupted run with the same resume key completed it."""
        if self.resume(name):
            return
        table = self._write_folder(name, df, partition_by)
        if self._resumable:
            self._store.folder.create_text(
                self._receipt(name), json.dumps(asdict(table))
            )
        self._written[name] = table
        log.info("Wrote %d rows to %s", table.n_rows, name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write tables concurrently, so that small ones use the cores large ones leave idle."""
        write_fn = inheritable_thread_target(self._store.spark)(self.write)
        with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
            list(pool.map(write_fn, tables, tables.values()))

    def resume(self, name: str) -> bool:
        """Reuse a table completed by the interrupted run, and return whether one was found."""
        if not (self._resumable and self._store.folder.has(self._receipt(name))):
            return False
        metadata = json.loads(self._store.folder.read_text(self._receipt(name)))
        self._written[name] = StoredTable(**metadata)
        log.info("Kept %s from the stopped run", name)
        return True

    def read(self, name: str) -> DataFrame:
        """Read back a table written in this transaction."""
        return self._store.read(self._written[name])

    def path_for(self, name: str) -> str:
        """Return a path in this run's folder for a non-table artifact, such as a model."""
        return self._store.folder.child(f"{self._path}/{name}")

    def commit(
        self, append: Collection[str] = (), drop: Collection[str] = ()
    ) -> Snapshot:
        """Publish all written tables atomically. Tables that were not written are unchanged.

        Args:
            append: Tables to append to. All other written tables are overwritten.
            drop: Published tables to omit from the new version.
        """
        retained = {
            name: table for name, table in self.base.tables.items() if name not in drop
        }
        tables = retained | self._written
        for name in self._written.keys() & retained.keys() & set(append):
            tables[name] = self._appended(name, retained[name], self._written[name])
        version = self.base.version + 1
        manifest_json = json.dumps(
            {name: asdict(table) for name, table in sorted(tables.items())}
        )
        try:
            self._store.folder.create_text(_version_file(version), manifest_json)
        except FileExistsError as error:
            raise ConcurrentRunError(f"Another run has published {error}") from error
        log.info("Published version %d of %s", version, self._store.folder.path)
        return Snapshot(self._store, version, tables)

    def _write_folder(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> StoredTable:
        # Each attempt gets its own folder, so partial output from a failed attempt is never read.
        path = f"{self._path}/{name}-{uuid4().hex[:12]}"
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("n_rows"))
        observed_df.write.partitionBy(*partition_by).parquet(
            self._store.folder.child(path)
        )
        return StoredTable({path: observation.get["n_rows"]}, df.schema.jsonValue())

    def _appended(self, name: str, old: StoredTable, new: StoredTable) -> StoredTable:
        """Append ``new`` to ``old``, compacting the smaller half of the folders if over the limit."""
        folders = old.folders | new.folders if new.n_rows else old.folders
        if len(folders) <= _MOST_FOLDERS:
            return replace(new, folders=folders)
        by_size = sorted(folders.items(), key=itemgetter(1))
        half = len(folders) // 2
        small_folders_df = self._store.read(replace(new, folders=dict(by_size[:-half])))
        compacted = self._write_folder(name, small_folders_df)
        return replace(new, folders=dict(by_size[-half:]) | compacted.folders)

    def _receipt(self, name: str) -> str:
        return f"{self._path}/{name}.json"


def open_output(spark: SparkSession, output: str | None, job_name: str) -> Store:
    """Open the store at ``output`` if given, otherwise a new store under the shared folder."""
    return Store(spark, output_folder(spark, output, job_name))


def publish(store: Store, **tables: DataFrame) -> Snapshot:
    """Write and commit tables atomically, overwriting existing tables with the same names."""
    transaction = store.begin()
    transaction.write_all(tables)
    return transaction.commit()


def publish_table(df: DataFrame, name: str, output: str | None) -> DataFrame:
    """Publish one table, overwriting any previous version, and read it back."""
    return publish(open_output(df.sparkSession, output, name), **{name: df}).read(name)


def _version_file(version: int) -> str:
    return f"versions/{version:010d}.json"
