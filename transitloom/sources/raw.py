"""Delivered feeds as raw string tables, before any cleaning.

A landing folder contains ``feeds.parquet``, the register of deliveries, and one
``raw_<table>.parquet`` per input table. A zipped feed is stored as bytes in the register. A folder
feed arrives already extracted: its file headers are in the register and its records are in the raw
tables.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, explode, expr, lit

from transitloom.functions.layouts import column_names_by_table
from transitloom.model import TABLES
from transitloom.operators.cleaning import align_columns, clean_table, reconcile_aliases
from transitloom.operators.joins import SkewAwareLookup
from transitloom.policy import ValidationPolicy
from transitloom.storage.files import Folder
from transitloom.storage.scratch import materialize

REGISTER = "feeds"
REGISTER_SCHEMA = """
    feed_id string, publisher_id bigint, source_url string,
    published_at timestamp_ntz, received_at timestamp_ntz,
    files array<struct<name: string, header: array<string>>>, archive binary
"""

_PARTNER_REGISTER = "partner_feeds.parquet"


class RawFeeds:
    """The raw string tables of a set of feeds, with their delivery metadata.

    Args:
        read_table: Returns a DataFrame by name. Called lazily, only for the names a job needs:
            an input table, with ``feed_id`` and any subset of the table's columns;
            ``deliveries``, with ``feed_id``, ``publisher_id``, ``snapshot_at`` and ``received_at``;
            ``headers``, with ``feed_id``, ``table_name`` and ``header`` for each table present.
        failures_df: ``feed_id``, ``table_name`` and ``error`` of unreadable deliveries.
        policy: Parsing and validation rules. Defaults to the session's policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        failures_df: DataFrame | None = None,
        policy: ValidationPolicy | None = None,
    ):
        self._spark = spark
        self._read = cache(read_table)
        self._reconciled: dict[str, DataFrame] = {}
        self.failures = failures_df
        self.policy = policy or ValidationPolicy.of(spark)

    @property
    def deliveries(self) -> DataFrame:
        """One row per delivered feed, including feeds with no records."""
        return self._read("deliveries")

    @property
    def headers(self) -> DataFrame:
        """The column names of each table in each delivered feed."""
        return self._read("headers")

    def table(self, name: str) -> DataFrame:
        """Return a raw table aligned to its declared schema."""
        return align_columns(self._read(name), TABLES[name].raw_schema)

    def reconciled(self, name: str) -> DataFrame:
        """Return a raw table with column aliases resolved to their canonical names."""
        if name not in self._reconciled:
            df, table = self.table(name), TABLES[name]
            has_alias = any(field.alias for field in table.fields)
            self._reconciled[name] = (
                reconcile_aliases(df, table, self.headers) if has_alias else df
            )
        return self._reconciled[name]

    def cleaned(self, name: str) -> DataFrame:
        """Return all rows of a table, cleaned as they would be for storage."""
        return clean_table(self.reconciled(name), TABLES[name], self.policy)

    def only(self, feed_ids_df: DataFrame) -> RawFeeds:
        """Return a copy filtered to the given feed IDs."""
        feed_lookup = SkewAwareLookup(feed_ids_df, "feed_id")

        def read_table(name: str) -> DataFrame:
            return feed_lookup.join(self._read(name), "semi")

        failures_df = (
            None if self.failures is None else feed_lookup.join(self.failures, "semi")
        )
        return RawFeeds(self._spark, read_table, failures_df, self.policy)


def read_landing_feeds(spark: SparkSession, source: str) -> RawFeeds:
    """Read the folder (already extracted) feeds from a landing folder."""

    @cache
    def get_folder_feeds() -> DataFrame:
        # Filtering out zipped feeds scans every archive's bytes, so materialize the result once.
        return materialize(
            read_register(spark, source).filter("archive IS NULL").drop("archive")
        )

    def read_table(name: str) -> DataFrame:
        if name in TABLES:
            return spark.read.schema(TABLES[name].raw_schema).parquet(
                landing_path(source, name)
            )
        return (
            _present_headers(get_folder_feeds())
            if name == "headers"
            else delivery_metadata(get_folder_feeds())
        )

    return RawFeeds(spark, read_table)


def landing_path(folder: str, name: str) -> str:
    """Return the path of the register or of a raw input table in a landing folder."""
    return (
        f"{folder}/{name}.parquet"
        if name == REGISTER
        else f"{folder}/raw_{name}.parquet"
    )


def read_register(spark: SparkSession, folder: str) -> DataFrame:
    """Read all deliveries in a landing folder's register, zipped or not."""
    return spark.read.schema(REGISTER_SCHEMA).parquet(landing_path(folder, REGISTER))


def read_partner_feeds(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read a landing folder's optional register of zipped partner feeds, or None if absent."""
    if not Folder(spark, folder).has(_PARTNER_REGISTER):
        return None
    return spark.read.schema(REGISTER_SCHEMA).parquet(f"{folder}/{_PARTNER_REGISTER}")


def is_landing_folder(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains a register or any raw table."""
    return any(
        Folder(spark, folder).has(landing_path(".", name))
        for name in (REGISTER, *TABLES)
    )


def snapshot_time() -> Column:
    """Return a delivery's snapshot time: ``published_at``, falling back to ``received_at``."""
    return coalesce("published_at", "received_at")


def received_before(cutoff: datetime) -> Column:
    """Return a predicate for deliveries received before a UTC cutoff, in any session time zone."""
    return expr(f"received_at < TIMESTAMP_NTZ '{cutoff:%Y-%m-%d %H:%M:%S.%f}'")


def delivery_metadata(register_df: DataFrame) -> DataFrame:
    """Select the publisher and delivery timestamps of each feed in the register."""
    return register_df.select(
        "feed_id", "publisher_id", snapshot_time().alias("snapshot_at"), "received_at"
    )


def complete_headers(deliveries_df: DataFrame) -> DataFrame:
    """Build ``headers`` for feeds that have every table, each with exactly its stored columns."""
    tables_df = deliveries_df.select(
        "feed_id", explode(lit(list(TABLES))).alias("table_name")
    )
    return tables_df.withColumn(
        "header", column_names_by_table(lambda table: table.columns)
    )


def _present_headers(register_df: DataFrame) -> DataFrame:
    """Return the header of the last file matching each table name, dropping empty headers."""
    last_file = (
        "try_element_at(filter(files, file -> file.name = table_name || '.txt'), -1)"
    )
    return (
        register_df.select(
            "feed_id", "files", explode(lit(list(TABLES))).alias("table_name")
        )
        .selectExpr("feed_id", "table_name", f"{last_file}.header AS header")
        .filter("size(header) > 0")
    )
