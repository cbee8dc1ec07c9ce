"""Fleet requirements: peak vehicle counts, layovers and vehicle kilometres."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trunc

from transitloom.operators.joins import shuffle_if_large
from transitloom.operators.ordering import (
    GroupOrdering,
    next_non_null,
    find_oversized_groups,
)
from transitloom.plans.geometry.shapes import shape_lengths
from transitloom.storage.scratch import materialize
from transitloom.timetable.calendars import DEFAULT_DAY, on_each_date, running_dates
from transitloom.timetable.runs import in_all_runs, run_totals, usable_periods
from transitloom.timetable.tables import (
    ROUTE_KEY,
    SERVICE_KEY,
    SHAPE_KEY,
    TRIP_KEY,
    TimetableSource,
    open_timetable,
    compute_trip_spans,
)


def peak_vehicles(
    spark: SparkSession, source: TimetableSource, day: date = DEFAULT_DAY
) -> DataFrame:
    """Find the maximum number of concurrent runs on a service date, per feed and mode.

    A run is active from its first departure (inclusive) to its last arrival (exclusive).
    """
    timetable = open_timetable(spark, source)
    mode_key = ["feed_id", "route_type"]
    trips = timetable.trip_modes("service_id").join(
        running_dates(timetable, day, day), SERVICE_KEY
    )
    trips = shuffle_if_large(materialize(trips.select(*TRIP_KEY, "route_type")))
    trip_spans = (
        compute_trip_spans(timetable.calls(of_trips=trips))
        .filter("end_secs > start_secs")
        .join(trips, TRIP_KEY)
        .selectExpr(
            *TRIP_KEY,
            "route_type",
            "start_secs AS trip_start_secs",
            "start_secs AS departure_secs",
            "end_secs AS arrival_secs",
        )
    )
    # Aggregate start and end events per second, so the size of a window partition is bounded by
    # the length of the service day rather than the size of the feed.
    deltas = (
        in_all_runs(timetable, trip_spans)
        .selectExpr(
            *mode_key, "stack(2, departure_secs, 1, arrival_secs, -1) AS (secs, change)"
        )
        .groupBy(*mode_key, "secs")
        .agg(F.sum("change").alias("change"), expr("count_if(change > 0) AS n_starts"))
    )
    active_count = F.sum("change").over(Window.partitionBy(*mode_key).orderBy("secs"))
    return (
        deltas.withColumn("n_active", active_count)
        .groupBy(*mode_key)
        .agg(
            F.sum("n_starts").alias("n_runs"),
            F.max("n_active").alias("peak_vehicles"),
            expr("min_by(secs, struct(-n_active, secs)) AS peak_secs"),
        )
    )


def block_layovers(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Compute the layover between consecutive trips in a vehicle block, and flag overlapping trips.

    Frequency-based trips are excluded because each one represents multiple vehicles.
    """
    timetable = open_timetable(spark, source)
    block_key = [*SERVICE_KEY, "block_id"]
    has_block = "service_id IS NOT NULL AND block_id IS NOT NULL"
    block_trips = (
        compute_trip_spans(timetable.calls())
        .filter("n_timed > 0")
        .join(
            timetable.keyed("trips", "service_id", "block_id").filter(has_block),
            TRIP_KEY,
        )
        .join(usable_periods(timetable), TRIP_KEY, "anti")
    )
    oversized_blocks = find_oversized_groups(
        timetable.cleaned("trips").filter(has_block), *block_key
    )
    with_next_trip = GroupOrdering(
        block_key, ["start_secs", "trip_id"], oversized_blocks
    ).scan(
        block_trips,
        successor=next_non_null("struct(trip_id, start_secs, first_stop_id)"),
    )
    return with_next_trip.filter("successor IS NOT NULL").selectExpr(
        *TRIP_KEY,
        "service_id",
        "block_id",
        "successor.trip_id AS next_trip_id",
        "successor.start_secs - end_secs AS layover_secs",
        "successor.start_secs < end_secs AS is_overlap",
        "successor.first_stop_id = last_stop_id AS same_stop",
    )


def route_vehicle_km(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Sum the scheduled vehicle kilometres per route and month.

    Runs of trips without a shape are counted in ``n_unmeasured`` and add no distance. Each
    service's daily totals are multiplied by its number of service days in the month, which avoids
    exploding trips by date.
    """
    timetable = open_timetable(spark, source)
    daily_totals = (
        timetable.keyed("trips", "route_id", "service_id", "shape_id")
        .filter("route_id IS NOT NULL")
        .join(run_totals(timetable), TRIP_KEY, "left")
        .fillna({"n_runs": 1})
        .join(shape_lengths(spark, timetable), SHAPE_KEY, "left")
        .groupBy(*ROUTE_KEY, "service_id")
        .agg(
            expr("sum(n_runs) AS n_journeys"),
            expr("sum(if(length_m IS NULL, n_runs, 0)) AS n_unmeasured"),
            expr("sum(n_runs * coalesce(length_m, 0)) / 1000 AS vehicle_km"),
        )
    )
    days_per_month = (
        running_dates(timetable)
        .groupBy(*SERVICE_KEY, trunc("service_date", "month").alias("month_start"))
        .agg(count("*").alias("n_days"))
    )
    metric_cols = ("n_journeys", "n_unmeasured", "vehicle_km")
    return (
        on_each_date(timetable, days_per_month, daily_totals)
        .groupBy(*ROUTE_KEY, "month_start")
        .agg(*(expr(f"sum(n_days * {metric}) AS {metric}") for metric in metric_cols))
    )
