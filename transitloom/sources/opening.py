"""Open feeds from any supported source as raw string tables."""

from __future__ import annotations

from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from transitloom.model import TABLES
from transitloom.operators.joins import union_all
from transitloom.policy import ValidationPolicy
from transitloom.sources.archives import Archives
from transitloom.sources.raw import (
    RawFeeds,
    complete_headers,
    is_landing_folder,
    read_landing_feeds,
)
from transitloom.sources.warehouse import (
    FEED_STATUS,
    read_active_table,
    published_feeds,
)
from transitloom.storage.scratch import materialize
from transitloom.storage.store import Snapshot, Store

RawSource = str | RawFeeds


def open_raw(spark: SparkSession, source: RawSource) -> RawFeeds:
    """Open raw feeds from a landing folder (folder feeds only), a store or a folder of archives.

    A ``RawFeeds`` instance is returned unchanged.
    """
    if isinstance(source, RawFeeds):
        return source
    if is_landing_folder(spark, source):
        return read_landing_feeds(spark, source)
    snapshot = Store(spark, source).snapshot()
    if snapshot.version:
        return read_stored_feeds(snapshot)
    return Archives.in_folder(spark, source).unpack()


def read_stored_feeds(snapshot: Snapshot) -> RawFeeds:
    """Read stored tables as raw feeds for revalidation. Cleaning them yields the same values."""
    spark = snapshot.store.spark

    @cache
    def get_deliveries() -> DataFrame:
        return (
            published_feeds(snapshot)
            if FEED_STATUS in snapshot
            else stored_feed_ids(snapshot)
        )

    def read_table(name: str) -> DataFrame:
        if name in TABLES:
            return _table_or_empty(snapshot, name)
        return (
            complete_headers(get_deliveries())
            if name == "headers"
            else get_deliveries()
        )

    return RawFeeds(
        spark, read_table, policy=replace(ValidationPolicy.of(spark), null_tokens=("",))
    )


def stored_feed_ids(snapshot: Snapshot) -> DataFrame:
    """Return each distinct ``feed_id`` in the stored tables, regardless of ``feed_status``."""
    feed_ids_df = union_all(
        _table_or_empty(snapshot, name).select("feed_id") for name in TABLES
    )
    return materialize(feed_ids_df.distinct())


def _table_or_empty(snapshot: Snapshot, name: str) -> DataFrame:
    if name in snapshot:
        return read_active_table(snapshot, name)
    return snapshot.store.spark.createDataFrame([], TABLES[name].schema)
