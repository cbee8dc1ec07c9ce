"""Reusable joins and aggregations behind the standard reports.

These views operate on cleaned rows from both valid and invalid feeds. Trips and routes are
deduplicated before they are joined, so duplicate rows never cause join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from transitloom.functions.clocks import seconds_to_minutes
from transitloom.sources.lookups import describe_code
from transitloom.timetable.tables import (
    ROUTE_KEY,
    STOP_KEY,
    TRIP_KEY,
    TimetableSource,
    Timetable,
    open_timetable,
)


def routes_with_modes(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Return routes with a known mode, replacing the ``route_type`` code with its label."""
    routes = open_timetable(spark, source).cleaned("routes")
    labeled_routes = routes.select(
        *ROUTE_KEY, "route_long_name", describe_code("route_type").alias("route_type")
    )
    return labeled_routes.filter("route_type IS NOT NULL").distinct()


def routes_with_trips(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Left join route IDs to their trips. Routes without trips get a null ``trip_id``."""
    timetable = open_timetable(spark, source)
    route_ids = timetable.cleaned("routes").select(*ROUTE_KEY).distinct()
    return route_ids.join(trip_routes(timetable), ROUTE_KEY, "left")


def stop_times_with_routes(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Join ``stop_times`` rows to the ID and name of each matching route."""
    timetable = open_timetable(spark, source)
    return _with_route_names(timetable.cleaned("stop_times"), timetable)


def periods_with_routes(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Join ``frequencies`` rows to the ID and name of each matching route."""
    timetable = open_timetable(spark, source)
    return _with_route_names(timetable.cleaned("frequencies"), timetable)


def periods_in_minutes(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Return each route's headway periods with an added ``headway_minutes`` column."""
    headway_minutes = seconds_to_minutes("headway_secs")
    return periods_with_routes(spark, source).withColumn(
        "headway_minutes", headway_minutes
    )


def visit_counts(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Count ``stop_times`` rows per stop ID as ``scheduled_stops``."""
    visits = (
        open_timetable(spark, source)
        .cleaned("stop_times")
        .filter("stop_id IS NOT NULL")
    )
    return visits.groupBy(*STOP_KEY).agg(count("*").alias("scheduled_stops"))


def stop_times_with_stops(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Join ``stop_times`` rows to their stop names, dropping rows with no matching stop."""
    timetable = open_timetable(spark, source)
    return timetable.cleaned("stop_times").join(stop_names(timetable), STOP_KEY)


def trip_counts(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Count trips per route ID as ``num_trips``, which is 0 for routes without trips."""
    route_trips = routes_with_trips(spark, source)
    return route_trips.groupBy(*ROUTE_KEY).agg(count("trip_id").alias("num_trips"))


def stop_counts(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Return the exact count of distinct stops per route ID as ``stops_served``."""
    visits = route_visits(open_timetable(spark, source))
    return visits.groupBy(*ROUTE_KEY).agg(
        count_distinct("stop_id").alias("stops_served")
    )


def clock_ranges(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Return the earliest departure and latest arrival per route ID, compared as strings."""
    timetable = open_timetable(spark, source)
    return route_service_spans(timetable.cleaned("stop_times"), trip_routes(timetable))


def mean_headways(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Return the mean headway per route ID in minutes, weighting all periods equally."""
    timetable = open_timetable(spark, source)
    trip_totals = (
        timetable.cleaned("frequencies")
        .groupBy(*TRIP_KEY)
        .agg(
            expr("sum(CAST(headway_secs AS DECIMAL(27, 0))) AS total_secs"),
            count("headway_secs").alias("n_periods"),
        )
    )
    avg_minutes = seconds_to_minutes("sum(total_secs)", "sum(n_periods)")
    totals_with_routes = trip_totals.join(trip_routes(timetable), TRIP_KEY)
    return totals_with_routes.groupBy(*ROUTE_KEY).agg(
        avg_minutes.alias("avg_headway_minutes")
    )


def route_names(timetable: Timetable) -> DataFrame:
    """Return the distinct pairs of route ID and ``route_long_name``."""
    return timetable.cleaned("routes").select(*ROUTE_KEY, "route_long_name").distinct()


def stop_names(timetable: Timetable) -> DataFrame:
    """Return one ``stop_name`` per stop ID, taking the minimum if there are several."""
    return (
        timetable.cleaned("stops")
        .groupBy(*STOP_KEY)
        .agg(F.min("stop_name").alias("stop_name"))
    )


def trip_routes(timetable: Timetable) -> DataFrame:
    """Return the distinct pairs of trip ID and route ID."""
    pairs = timetable.cleaned("trips").select(*TRIP_KEY, "route_id")
    pairs = pairs.filter("trip_id IS NOT NULL AND route_id IS NOT NULL")
    return pairs if timetable.is_checked else pairs.distinct()


def route_visits(timetable: Timetable) -> DataFrame:
    """Join each stop time's ``stop_id`` to its routes. Duplicates may or may not be removed."""
    visits = timetable.cleaned("stop_times").select(*TRIP_KEY, "stop_id")
    if timetable.trip_order.oversized is not None:
        # Deduplicate first, or every row of a placeholder trip ID fans out to each of its routes.
        visits = visits.distinct()
    return visits.join(trip_routes(timetable), TRIP_KEY)


def route_service_spans(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each route's ``first_departure`` and ``last_arrival``.

    Stop times are pre-aggregated per trip before the join.
    """
    span_aggs = (
        F.min("first_departure").alias("first_departure"),
        F.max("last_arrival").alias("last_arrival"),
    )
    column_renames = {
        "departure_time": "first_departure",
        "arrival_time": "last_arrival",
    }
    trip_spans = (
        stop_times.withColumnsRenamed(column_renames).groupBy(*TRIP_KEY).agg(*span_aggs)
    )
    return trip_spans.join(trips, TRIP_KEY).groupBy(*ROUTE_KEY).agg(*span_aggs)


def _with_route_names(df: DataFrame, timetable: Timetable) -> DataFrame:
    return df.join(
        trip_routes(timetable).join(route_names(timetable), ROUTE_KEY), TRIP_KEY
    )
