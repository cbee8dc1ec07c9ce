"""Export published feeds as ZIP archives that round-trip to the same tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, explode, lit, regexp_replace, url_encode

from transitloom.functions.records import join_record
from transitloom.model import TABLES
from transitloom.operators.joins import union_all
from transitloom.plans.loading.etl import load_feeds
from transitloom.sources.archives import Archives
from transitloom.sources.opening import open_raw, read_stored_feeds
from transitloom.sources.warehouse import read_active_table
from transitloom.storage.files import Folder
from transitloom.storage.scratch import materialize, output_folder, scratch_path
from transitloom.storage.store import Snapshot, Store
from transitloom.tasks.zipping import deflate_records, write_archives

log = logging.getLogger(__name__)

_CHUNK_SCHEMA = (
    "feed_id string, table_name string, checksum long, n_bytes long, packed binary"
)


def feed_archive_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each published feed to ``<feed_id>.zip`` and list the members of the written archives.

    Each archive contains a CSV file for every required table and every non-empty optional table.
    An existing archive with the same name is replaced atomically. Other files in the output
    directory are left untouched.

    Args:
        source: Path to a store. Any other source is validated first, and its accepted feeds are
            loaded into a temporary store.
    """
    snapshot = Store(spark, source).snapshot()
    if not snapshot.version:
        snapshot = load_feeds(
            Store(spark, scratch_path(spark)).begin(), open_raw(spark, source)
        )
    archives = export_archives(snapshot, output_folder(spark, output, "archives"))
    return archives.members().select(
        "feed_id", "table_name", "member_name", "header", "row_count"
    )


def export_archives(snapshot: Snapshot, folder: str) -> Archives:
    """Write one archive per feed, compressing rows within each partition before the shuffle."""
    spark = snapshot.store.spark
    output_path = Folder(spark, folder).path
    records = union_all(
        read_active_table(snapshot, name).select(
            "feed_id",
            lit(name).alias("table_name"),
            join_record(*table.columns).alias("record"),
        )
        for name, table in TABLES.items()
    )
    files = read_stored_feeds(snapshot).deliveries.select("*", _encoded_file_name())
    required_tables = lit([name for name, table in TABLES.items() if table.required])
    empty_tables = files.select(
        "file_name", explode(required_tables).alias("table_name")
    )
    headers = {name: ",".join(table.columns) + "\n" for name, table in TABLES.items()}
    write_partition = partial(write_archives, folder=output_path, headers=headers)
    written_files = (
        records.mapInArrow(deflate_records, _CHUNK_SCHEMA)
        .select(_encoded_file_name(), "table_name", "checksum", "n_bytes", "packed")
        .unionByName(empty_tables, allowMissingColumns=True)
        .repartition("file_name")
        .sortWithinPartitions("file_name", "table_name")
        .mapInArrow(write_partition, "file_name string, n_bytes long")
    )
    manifest = materialize(
        files.join(written_files, "file_name").withColumn("is_folder", lit(False))
    )
    log.info("Wrote the archives to %s", output_path)
    return Archives(manifest, output_path)


def _encoded_file_name() -> Column:
    """URL-encode ``feed_id`` as a portable file name that is never treated as a hidden file."""
    name = url_encode("feed_id")
    for pattern, replacement in (
        (r"\+", "%20"),
        (r"\*", "%2A"),
        (r"\A\.", "%2E"),
        (r"\A_", "%5F"),
    ):
        name = regexp_replace(name, pattern, replacement)
    return concat(name, lit(".zip")).alias("file_name")
