"""Read feeds from ZIP files, or folders of CSV files, into raw tables.

Tasks decompress archive members into blocks of records. The blocks are shuffled so that even one
very large member is parsed across the whole cluster, and each record's fields are mapped to columns
using its own file's header. The parsed data is staged once, as validation and cleaning both read it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    explode_outer,
    expr,
    floor,
    least,
    length,
    lit,
    log2,
    pmod,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from transitloom.functions.fingerprints import set_fingerprint
from transitloom.functions.layouts import column_names_by_table
from transitloom.functions.records import split_record
from transitloom.model import TABLES
from transitloom.policy import ValidationPolicy
from transitloom.session import num_shuffle_partitions
from transitloom.sources.raw import (
    RawFeeds,
    is_landing_folder,
    read_register,
    snapshot_time,
)
from transitloom.storage.files import Folder
from transitloom.storage.scratch import materialize, scratch_path
from transitloom.tasks import feed_files, unzip

# Small archives are packed into tasks up to this size; larger ones get one task per table.
_ARCHIVE_BYTES_PER_TASK = 32 * 2**20
_OPEN_COST_BYTES = 2**12
_MAX_RAW_COLUMNS = max(len(table.raw_columns) for table in TABLES.values())
_LARGE_BLOCK_THRESHOLD = 500
_MEMBERS = "members"
_DELIVERY_METADATA_COLUMNS = ["feed_id", "publisher_id", "snapshot_at", "received_at"]


@dataclass(frozen=True)
class Archives:
    """Feed archives in a folder that have not been extracted yet.

    Attributes:
        manifest: One row per feed, with the ``RawFeeds`` delivery metadata plus ``file_name``,
            ``is_folder`` and ``n_bytes``. Cheap to re-read.
        origin: Source identifier that distinguishes archives with identical manifests.
    """

    manifest: DataFrame
    folder: str
    origin: str = ""

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Archives:
        """Discover all ZIP files, regardless of name, and all non-hidden subfolders in a folder.

        The feed ID is the percent-decoded name without ``.zip``, or ``./<name>`` if IDs collide.
        The files have no publisher metadata, so each feed is treated as its own publisher. Spark's
        ``binaryFile`` source is not used because it loads whole files into memory, fails above
        2 GB and skips the empty files left by failed downloads.
        """
        folder_path = Folder(spark, folder).path
        if not Folder(spark, folder_path).has("."):
            raise FileNotFoundError(folder_path)
        schema = from_arrow_schema(feed_files.ENTRY_SCHEMA, prefer_timestamp_ntz=True)
        entries_df = materialize(
            spark.range(1, numPartitions=1)
            .mapInArrow(partial(feed_files.list_entries, folder=folder_path), schema)
            .repartition(num_shuffle_partitions(spark))
            .mapInArrow(partial(feed_files.keep_feeds, folder=folder_path), schema)
        )
        manifest_df = (
            entries_df.join(entries_df.groupBy("feed_id").count(), "feed_id")
            .withColumn("feed_id", expr("if(count > 1, './' || file_name, feed_id)"))
            .withColumn("publisher_id", xxhash64("feed_id"))
            .withColumn("snapshot_at", col("received_at"))
        )
        return cls(
            materialize(manifest_df.drop("count")), folder_path, origin=folder_path
        )

    @classmethod
    def in_register(cls, register_df: DataFrame) -> Archives:
        """Load the zipped feeds in a register, keeping the earliest received per feed ID.

        The archive bytes are written to files named by content hash, so that several tasks can
        read a large archive and no archive is ever shuffled.
        """
        spark = register_df.sparkSession
        folder_path = Folder(spark, scratch_path(spark)).path
        files_df = register_df.where("archive IS NOT NULL").select(
            "feed_id",
            "received_at",
            snapshot_time().alias("snapshot_at"),
            "publisher_id",
            sha2("archive", 256).alias("file_name"),
            lit(False).alias("is_folder"),
            length("archive").cast("long").alias("n_bytes"),
            col("archive").alias("content"),
        )
        write_fn = partial(feed_files.write_files, folder=folder_path)
        written_df = files_df.mapInArrow(write_fn, files_df.drop("content").schema)
        earliest = F.min(struct(*written_df.drop("feed_id").columns)).alias("first")
        manifest_df = (
            written_df.groupBy("feed_id").agg(earliest).select("feed_id", "first.*")
        )
        return cls(materialize(manifest_df), folder_path)

    def without(self, feeds: DataFrame) -> Archives:
        """Return a copy that excludes the given feed IDs."""
        return replace(
            self, manifest=materialize(self.manifest.join(feeds, "feed_id", "anti"))
        )

    @property
    def deliveries(self) -> DataFrame:
        """Delivery metadata with one row per feed, as in ``RawFeeds``."""
        return self.manifest.select(*_DELIVERY_METADATA_COLUMNS)

    @cached_property
    def fingerprint(self) -> str:
        """A hash that changes when a feed is added, removed or replaced, or the policy changes."""
        context = lit(
            repr((self.origin, ValidationPolicy.of(self.manifest.sparkSession)))
        )
        df = self.manifest.withColumn("context", context)
        return df.agg(
            set_fingerprint(
                "context", *_DELIVERY_METADATA_COLUMNS, "file_name", "n_bytes"
            )
        ).first()[0]

    @cached_property
    def requests(self) -> DataFrame:
        """Extraction requests for ``unzip.unpack``, partitioned into tasks."""
        all_tables = lit(list(TABLES))
        table_sets = when(
            col("n_bytes") > _ARCHIVE_BYTES_PER_TASK,
            transform(all_tables, lambda name: array(name)),
        ).otherwise(array(all_tables))
        cost = least("n_bytes", lit(_ARCHIVE_BYTES_PER_TASK)) + _OPEN_COST_BYTES
        requests_df = self.manifest.select(
            "feed_id",
            "file_name",
            "is_folder",
            explode(table_sets).alias("tables"),
            cost.alias("cost"),
        )
        return _partition_by_cost(requests_df)

    def members(self) -> DataFrame:
        """Scan every table without parsing its records and return one summary row per table.

        Columns: ``feed_id``, ``table_name``, ``member_name``, ``header``, ``row_count`` and
        ``error``. If an archive cannot be opened, only ``feed_id`` and ``error`` are set.
        """
        return self._blocks(with_records=False).drop("first_record", "records")

    def unpack(self) -> RawFeeds:
        """Extract and parse all feeds. Feeds listed in ``failures`` may be partially loaded."""
        spark = self.manifest.sparkSession
        blocks_df = self._blocks(with_records=True)
        # Salt large blocks to avoid skew; co-locate small ones by table to avoid many small files.
        salt = f"if(size(records) >= {_LARGE_BLOCK_THRESHOLD}, xxhash64(feed_id, first_record), 0)"
        salted_df = blocks_df.withColumn("lane", expr(salt)).hint(
            "rebalance", "table_name", "lane"
        )
        parsed_df = _parse_blocks(salted_df)
        staging_path = scratch_path(spark)
        parsed_df.write.partitionBy("section").parquet(staging_path)
        staged_df = spark.read.schema(parsed_df.schema).parquet(staging_path)
        members_df = staged_df.where(col("section") == _MEMBERS).select(
            "feed_id", "member.*"
        )

        def read_table(name: str) -> DataFrame:
            if name == "deliveries":
                return self.deliveries
            if name == "headers":
                return members_df.where("error IS NULL").select(
                    "feed_id", "table_name", "header"
                )
            columns = enumerate(TABLES[name].raw_columns)
            alias_exprs = (f"field_{index} AS {column}" for index, column in columns)
            return staged_df.where(f"section = '{name}'").selectExpr(
                "feed_id", *alias_exprs
            )

        failures_df = members_df.where("error IS NOT NULL").select(
            "feed_id", "table_name", "error"
        )
        return RawFeeds(spark, read_table, failures_df.distinct())

    def _blocks(self, with_records: bool) -> DataFrame:
        unpack_fn = partial(unzip.unpack, folder=self.folder, with_records=with_records)
        blocks_df = self.requests.mapInArrow(
            unpack_fn, from_arrow_schema(unzip.BLOCK_SCHEMA)
        )
        return blocks_df.withColumn("header", split_record("header"))


def open_archives(spark: SparkSession, folder: str) -> Archives:
    """Open the feeds in a folder of ZIP files, or the zipped feeds in a landing folder."""
    if is_landing_folder(spark, folder):
        return Archives.in_register(read_register(spark, folder))
    return Archives.in_folder(spark, folder)


def _partition_by_cost(requests_df: DataFrame) -> DataFrame:
    """Repartition requests so that each partition has roughly the same total ``cost``.

    Requests are grouped into a few buckets by log2 of their cost. Each bucket gets a share of the
    partitions proportional to its total cost, and its requests are hashed across that share.
    """
    bucketed_df = requests_df.withColumn("class", floor(log2("cost")))
    bucket_costs = sorted(bucketed_df.groupBy("class").sum("cost").collect())
    total_cost = sum(cost for _, cost in bucket_costs)
    n_cores = requests_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        math.ceil(total_cost / (_ARCHIVE_BYTES_PER_TASK + _OPEN_COST_BYTES)), n_cores
    )
    position, offset = lit(0), 0
    for bucket, cost in bucket_costs:
        hashed_pos = offset + pmod(xxhash64("feed_id", "tables"), cost)
        position = when(col("class") == bucket, hashed_pos).otherwise(position)
        offset = offset + cost
    partition_id = (position / max(total_cost, 1) * n_tasks).cast("int")
    return bucketed_df.repartitionById(n_tasks, partition_id).drop("class", "cost")


def _parse_blocks(blocks_df: DataFrame) -> DataFrame:
    """Parse blocks into one row per record, plus one metadata row per archive member.

    Fields follow the raw table's column order. All tables share the columns ``field_0``,
    ``field_1`` and so on, and are distinguished by ``section``, so that a single pass over the
    archives writes them all.
    """
    records_df = (
        blocks_df.withColumn(
            "wanted", column_names_by_table(lambda table: table.raw_columns)
        )
        .selectExpr(
            "feed_id",
            f"if(records IS NULL, '{_MEMBERS}', table_name) AS section",
            "if(records IS NULL, struct(table_name, member_name, header, error), NULL) AS member",
            "transform(wanted, name -> int(array_position(header, name)) - 1) AS places",
            "records",
        )
        .withColumn("record", explode_outer("records"))
    )
    field_exprs = (
        f"nullif(get(fields, get(places, {index})), '') AS field_{index}"
        for index in range(_MAX_RAW_COLUMNS)
    )
    return records_df.withColumn("fields", split_record("record")).selectExpr(
        "feed_id", *field_exprs, "member", "section"
    )
