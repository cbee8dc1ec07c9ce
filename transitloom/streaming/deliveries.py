"""Streaming queries over the delivery register."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct, trunc
from pyspark.sql.streaming import StreamingQuery

from transitloom.model import TABLES
from transitloom.plans.loading.refresh import append_archives, stored_counts
from transitloom.sources.raw import REGISTER, snapshot_time
from transitloom.sources.warehouse import FEED_STATUS
from transitloom.storage.store import Store, open_output
from transitloom.streaming.runner import read_delivery_stream, replay, start_query
from transitloom.streaming.upserts import UpsertTable

CURRENT_FEEDS = UpsertTable("current_feeds", ["publisher_id"])
WEEKLY_DELIVERIES = UpsertTable("weekly_deliveries", ["week_start"])

_LATENESS_THRESHOLD = "INTERVAL 168 HOURS"


def start_feed_etl(
    store: Store, inbox: str, interval: str | None = None
) -> StreamingQuery:
    """Extract, validate and append zipped feeds to the store as they arrive.

    A feed's tables and status are committed atomically, and feeds that already have a status are
    skipped. Each feed is therefore stored exactly once, even if a micro-batch is retried.
    """
    zipped_feeds = read_delivery_stream(store.spark, inbox).filter(
        "archive IS NOT NULL"
    )
    return start_query(zipped_feeds, store, partial(append_archives, store), interval)


def stream_feed_etl(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replay deliveries through ``start_feed_etl`` and return each feed's status and row counts."""
    store = open_output(spark, output, "feeds")
    replay(store, source, [REGISTER], partial(start_feed_etl, store))
    snapshot = store.snapshot()
    total_rows_expr = " + ".join(f"n_{name}" for name in TABLES)
    return (
        snapshot.read(FEED_STATUS)
        .join(stored_counts(snapshot, tuple(TABLES)), "feed_id", "left")
        .fillna(0)
        .selectExpr(
            "feed_id",
            "status",
            "n_trips",
            "n_stop_times",
            f"{total_rows_expr} AS n_rows",
        )
    )


def start_current_feeds(
    store: Store, inbox: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``CURRENT_FEEDS``, the latest snapshot for each publisher.

    An older snapshot that arrives out of order is counted but never replaces a newer one.
    """
    delivery = struct(snapshot_time().alias("issued_at"), "feed_id", "source_url")
    latest_feeds = (
        read_delivery_stream(store.spark, inbox)
        .groupBy("publisher_id")
        .agg(F.max(delivery).alias("newest"), count("*").alias("n_deliveries"))
        .selectExpr(
            "publisher_id",
            "newest.feed_id",
            "date(newest.issued_at) AS snapshot_date",
            "newest.source_url",
            "n_deliveries",
        )
    )
    return start_query(
        latest_feeds, store, partial(CURRENT_FEEDS.upsert, store), interval
    )


def stream_current_feeds(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replay deliveries through ``start_current_feeds`` and return the final table."""
    store = open_output(spark, output, CURRENT_FEEDS.name)
    replay(store, source, [REGISTER], partial(start_current_feeds, store))
    return CURRENT_FEEDS.read(store)


def start_weekly_deliveries(
    store: Store, inbox: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``WEEKLY_DELIVERIES``, counts per publication week. Late data updates past weeks."""
    snapshot_date = snapshot_time().cast("date")
    weekly_counts = (
        read_delivery_stream(store.spark, inbox)
        .groupBy(trunc(snapshot_date, "week").alias("week_start"))
        .agg(
            count("*").alias("n_deliveries"),
            expr("count_if(published_at IS NULL) AS n_undated"),
            expr(
                f"count_if(received_at > published_at + {_LATENESS_THRESHOLD}) AS n_late"
            ),
            expr("coalesce(sum(length(archive)), 0) AS archive_bytes"),
        )
    )
    return start_query(
        weekly_counts, store, partial(WEEKLY_DELIVERIES.upsert, store), interval
    )


def stream_weekly_deliveries(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replay deliveries through ``start_weekly_deliveries`` and return the final counts."""
    store = open_output(spark, output, WEEKLY_DELIVERIES.name)
    replay(store, source, [REGISTER], partial(start_weekly_deliveries, store))
    return WEEKLY_DELIVERIES.read(store)
