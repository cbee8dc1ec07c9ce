"""Helpers to read an inbox as a stream, start streaming queries and replay stored tables."""

from __future__ import annotations

import json
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from transitloom.model import TABLES
from transitloom.operators.cleaning import clean_table
from transitloom.session import default_settings, num_shuffle_partitions
from transitloom.sources.raw import REGISTER, REGISTER_SCHEMA, landing_path
from transitloom.storage.files import Folder
from transitloom.storage.scratch import short_lived_scratch
from transitloom.storage.store import Store

# Limits how much data is reprocessed when a micro-batch fails.
_BYTES_PER_BATCH = 16 * 2**30
_N_REPLAYED_BATCHES = 3
_SPLIT_MARKER_FILE = "cut.json"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# A stop_times row takes a few bytes in Parquet but about 20x that in a task's sort buffer.
_BYTES_PER_TASK = 8 * 2**20
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": _BYTES_PER_TASK}


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files arriving at a path or glob pattern as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", _BYTES_PER_BATCH
    )
    return reader.option("recursiveFileLookup", True).parquet(path)


def read_delivery_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Read the delivery register as a stream."""
    return _read_stream(spark, inbox, REGISTER)


def read_cleaned_stream(spark: SparkSession, inbox: str, table_name: str) -> DataFrame:
    """Read an input table as a stream of cleaned rows."""
    return clean_table(_read_stream(spark, inbox, table_name), TABLES[table_name])


def start_query(
    stream_df: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame], object],
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``write_batch``, resuming from checkpoint.

    Args:
        write_batch: Writes a micro-batch to the store. Must be idempotent, since a batch may be
            retried after a failure.
        interval: Trigger interval, such as ``1 minute``. If None, the query processes all
            available data and stops.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with short_lived_scratch(store.spark):
            write_batch(batch_df)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", store.folder.child("progress"))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    # A streaming query copies the session config when it starts.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": num_shuffle_partitions(store.spark)
    }
    with default_settings(store.spark, _STATE_SETTINGS | shuffle_settings):
        return writer.start()


def replay(
    store: Store,
    source: str,
    table_names: list[str],
    start_fn: Callable[[str], StreamingQuery],
) -> None:
    """Replay tables from a landing folder through a query, in batches that span all feeds.

    The query stops after each batch and restarts from its checkpoint. The input is split into
    batches once and staged in the store next to the checkpoint. Rerunning an interrupted replay
    therefore resumes with the pending batches, and rerunning a completed one is a no-op.

    Args:
        start_fn: Starts the query on an inbox. The query must stop once it has caught up.

    Raises:
        ValueError: The store already contains a replay of a different source.
    """
    folder = Folder(store.spark, store.folder.child("replay"))
    staging_dir = _write_replay_batches(
        folder, Folder(store.spark, source).path, table_names
    )
    for batch_id in range(_N_REPLAYED_BATCHES):
        for table_name in table_names:
            staged_path = f"{staging_dir}/{table_name}/batch={batch_id}"
            if folder.has(staged_path):
                folder.move(
                    staged_path, f"{landing_path('inbox', table_name)}/{batch_id}"
                )
        # File splits are sized from the live session config, not from the query's copy of it.
        with default_settings(store.spark, _SMALL_SPLIT_SETTINGS):
            start_fn(folder.child("inbox")).awaitTermination()


def _write_replay_batches(folder: Folder, source: str, table_names: list[str]) -> str:
    """Stage all replay batches if not already staged, and return the staging subfolder.

    Each batch uses a separate scan, because a partitioned write would sort all rows in each task.
    """
    if not folder.has(_SPLIT_MARKER_FILE):
        staging_dir = f"batches-{uuid4().hex}"
        batch_expr = f"pmod(xxhash64(_metadata.file_name, _metadata.row_index), {_N_REPLAYED_BATCHES})"
        for table_name in table_names:
            df = folder.spark.read.schema(_input_schema(table_name)).parquet(
                landing_path(source, table_name)
            )
            with_batch_id = df.selectExpr("*", f"{batch_expr} AS batch")
            for batch_id in range(_N_REPLAYED_BATCHES):
                batch_df = with_batch_id.filter(f"batch = {batch_id}").drop("batch")
                if batch_id == 0 or not batch_df.isEmpty():
                    writer = batch_df.write.option(
                        "parquet.block.size", _BYTES_PER_TASK
                    )
                    writer.parquet(
                        folder.child(f"{staging_dir}/{table_name}/batch={batch_id}")
                    )
        folder.create_text(
            _SPLIT_MARKER_FILE, json.dumps({"source": source, "cut": staging_dir})
        )
    marker = json.loads(folder.read_text(_SPLIT_MARKER_FILE))
    if marker["source"] != source:
        raise ValueError(f"{folder.path} holds a replay of {marker['source']}")
    return marker["cut"]


def _read_stream(spark: SparkSession, inbox: str, table_name: str) -> DataFrame:
    return read_file_stream(
        spark, landing_path(inbox, table_name), _input_schema(table_name)
    )


def _input_schema(table_name: str) -> StructType | str:
    return REGISTER_SCHEMA if table_name == REGISTER else TABLES[table_name].raw_schema
