"""Export reports for downstream consumers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from transitloom.operators.joins import union_all
from transitloom.operators.locality import copartitioned_joins
from transitloom.plans.loading.etl import load_archives
from transitloom.plans.reports import standard
from transitloom.sources.archives import open_archives
from transitloom.sources.lookups import describe_code
from transitloom.storage.scratch import output_folder
from transitloom.storage.store import Snapshot, Store, open_output, publish
from transitloom.timetable.tables import (
    ROUTE_KEY,
    STOP_KEY,
    TRIP_KEY,
    TimetableSource,
    Timetable,
    open_timetable,
)

_ROUTE_REPORTS = (
    standard.trips_per_route,
    standard.stops_per_route,
    standard.route_service_span,
    standard.route_avg_headway,
)
_FLAT_TABLE = "route_calls"
_N_BUCKETS = 64
_FLAT_COLUMNS = (
    "feed_id",
    "trip_id",
    "stop_sequence",
    "stop_id",
    "stop_name",
    "stop_lat",
    "stop_lon",
    "arrival_time",
    "departure_time",
    "service_id",
    "route_id",
    "route_long_name",
    "route_type",
    "agency_name",
)


def feed_reports(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load zipped feeds, publish the five standard reports and return one summary row per route.

    The tables are published under ``<output>/tables`` and the reports under ``<output>/reports``.
    If a route is missing from a report, that report's columns are null.
    """
    output = output_folder(spark, output, "reports")
    snapshot = load_archives(
        Store(spark, f"{output}/tables"), open_archives(spark, source)
    )
    timetable = Timetable.from_store(snapshot)
    reports = publish_reports(Store(spark, f"{output}/reports"), timetable)
    summary_df = timetable.keyed("routes", "route_long_name")
    for report in _ROUTE_REPORTS:
        summary_df = summary_df.join(
            reports.read(report.__name__).drop("route_long_name"), ROUTE_KEY, "left"
        )
    return summary_df


def publish_reports(store: Store, timetable: Timetable) -> Snapshot:
    """Publish the five reports together. Reading a report's files in name order keeps row order."""
    reports = (*_ROUTE_REPORTS, standard.busiest_stops)
    return publish(
        store, **{report.__name__: report(store.spark, timetable) for report in reports}
    )


def route_calls_export(
    spark: SparkSession, source: TimetableSource, output: str | None = None
) -> DataFrame:
    """Write a denormalized timetable: each stop time with its trip, route, mode, agency and stop.

    The ``route_calls`` table is hash-partitioned by feed ID into a fixed number of buckets, and its
    files are sorted by feed, so ``read_exported_calls`` reads one feed without scanning the others.
    """
    timetable = open_timetable(spark, source)
    parts = timetable.parts("stop_times", "stops", "trips", "routes", "agency")
    denormalized_df = union_all(map(_flat_calls, parts))
    transaction = open_output(spark, output, _FLAT_TABLE).begin()
    with copartitioned_joins(spark):
        transaction.write(
            _FLAT_TABLE,
            denormalized_df.sortWithinPartitions("bucket", "feed_id"),
            ["bucket"],
        )
    return transaction.commit().read(_FLAT_TABLE).drop("bucket")


def read_exported_calls(store: Store, feed_id: str) -> DataFrame:
    """Read one feed's rows from the table written by ``route_calls_export``."""
    bucket_df = (
        store.snapshot()
        .read(_FLAT_TABLE)
        .filter(col("bucket") == _bucket_id(lit(feed_id)))
    )
    return bucket_df.filter(col("feed_id") == feed_id).drop("bucket")


def _flat_calls(timetable: Timetable) -> DataFrame:
    """Build the denormalized rows with a ``bucket`` column, keeping few buckets per partition."""
    routes = (
        timetable.keyed("routes", "agency_id", "route_long_name", "route_type")
        .withColumn("route_type", describe_code("route_type"))
        .join(
            timetable.keyed("agency", "agency_name"), ["feed_id", "agency_id"], "left"
        )
    )
    trips = timetable.keyed("trips", "route_id", "service_id").join(routes, ROUTE_KEY)
    denormalized_df = (
        timetable.calls("arrival_time", "departure_time")
        .join(trips, TRIP_KEY)
        .join(timetable.keyed("stops", "stop_name", "stop_lat", "stop_lon"), STOP_KEY)
        .select(*_FLAT_COLUMNS, _bucket_id(col("feed_id")).alias("bucket"))
    )
    # Rebalancing coalesces a small bucket into one file and splits a large one across many tasks.
    return (
        denormalized_df
        if timetable.is_gathered
        else denormalized_df.hint("rebalance", "bucket")
    )


def _bucket_id(feed_id: Column) -> Column:
    return pmod(F.hash(feed_id), _N_BUCKETS)
