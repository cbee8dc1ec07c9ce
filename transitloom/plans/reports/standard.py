"""Standard timetable reports, each sorted within its feed.

The reports ignore service calendars and do not expand frequency-based trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, desc

from transitloom.operators.ranking import sort_report, top_k
from transitloom.plans.reports import views
from transitloom.timetable.tables import (
    ROUTE_KEY,
    STOP_KEY,
    TimetableSource,
    open_timetable,
)


def trips_per_route(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Count trips per route, in descending order. Routes with an unknown mode are excluded."""
    return sort_report(
        _routes_with_trip_counts(spark, source), desc("num_trips"), "route_id"
    )


def busiest_routes(
    spark: SparkSession, source: TimetableSource, k: int = 5
) -> DataFrame:
    """Return the top ``k`` routes in each feed by trip count."""
    tiebreakers = ("route_id", "route_long_name", "route_type")
    return top_k(
        _routes_with_trip_counts(spark, source), k, desc("num_trips"), *tiebreakers
    )


def visits_per_stop(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Count scheduled visits per stop, in descending order. Stops with no visits are excluded."""
    return sort_report(
        _stops_with_visit_counts(spark, source), desc("scheduled_stops"), "stop_id"
    )


def busiest_stops(
    spark: SparkSession, source: TimetableSource, k: int = 5
) -> DataFrame:
    """Return each feed's top ``k`` stops by scheduled visits, including untimed and final ones."""
    return top_k(
        _stops_with_visit_counts(spark, source), k, desc("scheduled_stops"), "stop_id"
    )


def stops_per_route(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Count the distinct stops served by each route, in descending order."""
    timetable = open_timetable(spark, source)
    stop_counts = views.route_names(timetable).join(
        views.stop_counts(spark, timetable), ROUTE_KEY
    )
    return sort_report(stop_counts, desc("stops_served"), "route_id")


def route_service_span(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Return each route's first departure and last arrival of the service day, earliest first."""
    timetable = open_timetable(spark, source)
    spans = views.route_names(timetable).join(
        views.clock_ranges(spark, timetable), ROUTE_KEY
    )
    return sort_report(spans, asc_nulls_first("first_departure"), "route_id")


def route_avg_headway(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Return the mean headway in minutes for each frequency-based route, in ascending order."""
    timetable = open_timetable(spark, source)
    headways = views.route_names(timetable).join(
        views.mean_headways(spark, timetable), ROUTE_KEY
    )
    return sort_report(headways, asc_nulls_first("avg_headway_minutes"), "route_id")


def _routes_with_trip_counts(spark: SparkSession, source: TimetableSource) -> DataFrame:
    timetable = open_timetable(spark, source)
    return (
        views.routes_with_modes(spark, timetable)
        .join(views.trip_counts(spark, timetable), ROUTE_KEY, "left")
        .fillna({"num_trips": 0})
    )


def _stops_with_visit_counts(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Join stop names to visit counts, aggregating first to keep the join small."""
    timetable = open_timetable(spark, source)
    return views.stop_names(timetable).join(
        views.visit_counts(spark, timetable), STOP_KEY
    )
