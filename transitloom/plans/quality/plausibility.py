"""Checks for misleading data that violates no constraint and therefore never rejects a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, when

from transitloom.functions.clocks import time_to_seconds
from transitloom.functions.fingerprints import set_fingerprint
from transitloom.model import RAIL
from transitloom.operators.joins import union_all
from transitloom.operators.ordering import next_non_null, position, previous_non_null
from transitloom.timetable.runs import usable_periods
from transitloom.timetable.tables import (
    TRIP_KEY,
    TimetableSource,
    Timetable,
    open_timetable,
)

# Maps each table to its ID column and the table that references it.
_REFERENCED_BY = {
    "agency": ("agency_id", "routes"),
    "routes": ("route_id", "trips"),
    "calendar": ("service_id", "trips"),
    "shapes": ("shape_id", "trips"),
    "trips": ("trip_id", "stop_times"),
    "stops": ("stop_id", "stop_times"),
}
# Timetables are often rounded to whole minutes, so shorter run times give unreliable speeds.
_MIN_RUN_SECS = 60


def check_time_order(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Find malformed times, out-of-order times and untimed first or last stops, one row each."""
    timetable = open_timetable(spark, source)
    time_columns = ("arrival_time", "departure_time")
    bad_arrival, bad_departure = (
        col(column).isNotNull() & time_to_seconds(column).isNull()
        for column in time_columns
    )
    stop_times = timetable.trip_order.scan(
        timetable.calls(*time_columns).withColumn(
            "is_malformed", bad_arrival | bad_departure
        ),
        left_before=previous_non_null("departure_secs"),
        call_before=previous_non_null("stop_sequence"),
        call_after=next_non_null("stop_sequence"),
    )
    conditions = {
        "malformed_clock": "is_malformed",
        "departs_before_arrival": "departure_secs < arrival_secs",
        "goes_backwards": "arrival_secs < left_before",
        "untimed_end": "arrival_secs IS NULL AND (call_before IS NULL OR call_after IS NULL)",
    }
    problems_sql = ", ".join(
        f"if({condition}, '{problem}', NULL)"
        for problem, condition in conditions.items()
    )
    return stop_times.selectExpr(
        *TRIP_KEY,
        "stop_sequence",
        f"explode(array({problems_sql})) AS problem",
        "stop_id",
    ).filter("problem IS NOT NULL")


def check_travel_speed(
    spark: SparkSession,
    source: TimetableSource,
    limit_kmh: float = 150.0,
    rail_limit_kmh: float = 500.0,
) -> DataFrame:
    """Find implausibly fast hops, which indicate incorrect times or stop coordinates."""
    speed = expr(f"3.6D * distance_m / greatest(run_secs, {_MIN_RUN_SECS})")
    speed_limit = when(col("route_type") == RAIL, rail_limit_kmh).otherwise(limit_kmh)
    hop_columns = [*TRIP_KEY, "stop_sequence", "from_stop_id", "to_stop_id"]

    def find_speed_outliers(timetable: Timetable) -> DataFrame:
        candidates = (
            timetable.measured_hops(timetable.calls(stops=timetable.located_stops()))
            .filter("run_secs >= 0")
            .withColumn("speed_kmh", speed)
            .filter(col("speed_kmh") > min(limit_kmh, rail_limit_kmh))
        )
        return (
            candidates.join(timetable.trip_modes(), TRIP_KEY, "left")
            .filter(col("speed_kmh") > speed_limit)
            .select(*hop_columns, "distance_m", "run_secs", "speed_kmh")
        )

    timetable = open_timetable(spark, source)
    return timetable.per_feed(
        find_speed_outliers, "stop_times", "stops", "trips", "routes"
    )


def unused_entities(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """List unreferenced agencies, routes, services, shapes, trips and stops.

    The check is not transitive: a reference counts even if the referencing row is itself unused.
    """
    timetable = open_timetable(spark, source)
    id_occurrences = union_all(
        timetable.cleaned(table).selectExpr(
            "feed_id",
            f"'{parent_table}' AS table_name",
            f"{id_column} AS entity_id",
            f"{table == child_table} AS is_use",
        )
        for parent_table, (id_column, child_table) in _REFERENCED_BY.items()
        for table in (parent_table, child_table)
    )
    return (
        id_occurrences.filter("entity_id IS NOT NULL")
        .groupBy("feed_id", "table_name", "entity_id")
        .agg(bool_or("is_use").alias("is_used"))
        .filter("NOT is_used")
        .drop("is_used")
    )


def duplicate_trips(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Find duplicate trips: those with the same route, service, stops and times.

    Trips are grouped by fingerprint, which avoids pairwise comparison.
    Frequency-based trips and trips with fewer than two timed stops are excluded.
    """
    timetable = open_timetable(spark, source)
    time_columns = ("arrival_time", "departure_time")
    schedules = (
        timetable.trip_order.scan(timetable.calls(*time_columns), place=position())
        .groupBy(*TRIP_KEY)
        .agg(
            set_fingerprint("place", "stop_id", *time_columns).alias("schedule"),
            count("departure_secs").alias("n_timed"),
        )
        .filter("n_timed >= 2")
    )
    trip_signatures = (
        schedules.join(timetable.keyed("trips", "route_id", "service_id"), TRIP_KEY)
        .join(usable_periods(timetable), TRIP_KEY, "anti")
        .selectExpr(*TRIP_KEY, "struct(route_id, service_id, schedule) AS journey")
    )
    duplicate_groups = (
        trip_signatures.groupBy("feed_id", "journey")
        .agg(F.min("trip_id").alias("kept_trip_id"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return trip_signatures.join(duplicate_groups, ["feed_id", "journey"]).drop(
        "journey"
    )
