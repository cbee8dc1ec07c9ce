"""Scratch storage for intermediate results, under the cluster's configured shared folder."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, reduce
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from transitloom.session import default_settings, is_local
from transitloom.storage.files import Folder, OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A materialized table's shuffle files are never reused, so clean them up without waiting for GC.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()
_scratch_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can read and write.

    Raises:
        ValueError: The session runs on a cluster and no shared folder is configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="transitloom-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    return (
        str(output)
        if output
        else f"{shared_folder(spark)}/transitloom/{job_name}-{uuid4().hex}"
    )


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_scratch_folder(spark)}/{uuid4().hex}"


@contextmanager
def short_lived_scratch(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete a ``with`` block's intermediate results on exit, as long-running jobs require.

    Yields:
        A variant of ``materialize`` for results that must outlive the block.
    """
    materialize_outer = partial(_store, parent=_scratch_folder(spark))
    folder = OwnedFolder(Folder(spark, f"{shared_folder(spark)}/transitloom"))
    token = _block_folder.set(folder.path)
    try:
        yield materialize_outer
    finally:
        _block_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The result survives executor loss.

    Uses Parquet instead of ``checkpoint()`` so that downstream steps can prune columns and the
    planner has accurate size statistics when it chooses a join strategy.
    """
    return _store(rows, _scratch_folder(rows.sparkSession))


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames no longer needed, as iterative jobs require."""
    for df in dfs:
        _materialized_folders.pop(df).remove()


def materialize_together(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames in one query, so that a shared shuffle runs only once.

    Columns with the same name must have the same type.
    """
    tagged_dfs = (df.withColumn("frame_no", lit(index)) for index, df in enumerate(dfs))
    union_df = materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
    )
    return [
        union_df.filter(f"frame_no = {index}").select(*df.columns)
        for index, df in enumerate(dfs)
    ]


def _scratch_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc not in _scratch_folders:
        folder = OwnedFolder(Folder(spark, f"{shared_folder(spark)}/transitloom"))
        folder.remove_at_exit()
        _scratch_folders[sc] = folder.path
    return _block_folder.get() or _scratch_folders[sc]


def _store(rows: DataFrame, parent: str) -> DataFrame:
    spark = rows.sparkSession
    folder = OwnedFolder(Folder(spark, parent))
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df
