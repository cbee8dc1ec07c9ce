"""Read corpus tables, build row keys, and filter documents by keep/drop decisions."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, struct, xxhash64

from transitloom.operators.joins import broadcast_if_small
from transitloom.session import default_settings
from transitloom.storage.scratch import materialize

ASCII_WHITESPACE = "\x20\x09\x0a\x0b\x0c\x0d"

# Just under a multiple of the block size that tasks split batches into, to avoid a tiny last block.
_BYTES_PER_BATCH = 4_000_000

SMALL_READ_CONF = {
    # A vectored read of a local file copies a whole column chunk through an off-heap buffer,
    # and each thread of an unbounded pool retains its largest buffer.
    "parquet.hadoop.vectored.io.enabled": "false",
    "spark.sql.parquet.columnarReaderBatchSize": 256,
}
SMALL_BATCH_CONF = SMALL_READ_CONF | {
    "spark.sql.execution.arrow.maxBytesPerBatch": _BYTES_PER_BATCH
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a file or a directory, from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Parquet read and Arrow batches to a few megabytes.

    Otherwise a batch holds thousands of full documents, with copies in both the JVM and Python.
    Settings already configured on the session take precedence.
    """
    return default_settings(spark, SMALL_BATCH_CONF)


def row_key() -> Column:
    """Return a key of ``doc_id`` and text hash that works even with null or duplicate ids.

    Rows with the same key are duplicates of one document. The key is never null, so it is safe to
    use as a join key.
    """
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def keyed(docs: DataFrame, key: Column) -> DataFrame:
    """Nest each row in a ``row`` struct next to its ``key``, to avoid column name collisions."""
    return docs.select(key.alias("key"), struct("*").alias("row"))


def select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the kept documents with all their columns, deduplicated by row key.

    Only the keys of dropped or duplicate rows are joined, so the corpus text is not shuffled as
    long as those keys are few enough to broadcast.

    Args:
        decisions: The ``row_key`` and ``kept`` flag of every row.
    """
    dropped_or_duplicate = materialize(
        decisions.groupBy(col("row_key").alias("key"))
        .agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1")
    )
    keyed_docs = keyed(docs, row_key())
    kept_docs = keyed_docs.join(
        broadcast_if_small(dropped_or_duplicate.select("key")), "key", "anti"
    )
    duplicate_keys = dropped_or_duplicate.filter("kept").select("key")
    if not duplicate_keys.isEmpty():
        duplicate_docs = keyed_docs.join(
            broadcast_if_small(duplicate_keys), "key", "semi"
        )
        kept_docs = kept_docs.unionByName(duplicate_docs.dropDuplicates(["key"]))
    return kept_docs.select("row.*")
