"""Trip summaries, stop time interpolation and frequency expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from transitloom.operators.joins import shuffle_if_large
from transitloom.operators.ordering import (
    running_first,
    next_non_null,
    position,
    previous_non_null,
)
from transitloom.timetable.runs import shift_to_run, usable_periods, with_run_starts
from transitloom.timetable.tables import (
    TRIP_KEY,
    TimetableSource,
    open_timetable,
    compute_trip_spans,
)


def trip_summary(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Summarise each row of ``trips``: first and last stop, start and end time, and stop count."""
    timetable = open_timetable(spark, source)
    return (
        timetable.keyed("trips", "route_id", "service_id")
        .join(compute_trip_spans(timetable.calls()), TRIP_KEY, "left")
        .fillna(0, ["n_calls", "n_timed"])
        .selectExpr(
            "*",
            "end_secs - start_secs AS duration_secs",
            "n_calls >= 2 AND first_stop_id = last_stop_id AS is_loop",
        )
    )


def interpolate_stop_times(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Interpolate missing times, spacing untimed stops evenly between the surrounding timed stops.

    Interpolated times are rounded down. Missing times stay null at the start or end of a trip,
    and where the next arrival is earlier than the previous departure.
    """
    timetable = open_timetable(spark, source)
    trip_order = timetable.trip_order
    timepoint = (
        "if(departure_secs IS NULL, NULL, struct(place, arrival_secs, departure_secs))"
    )
    stop_times = trip_order.scan(timetable.calls(), place=position())
    with_bounds = trip_order.scan(
        stop_times, earlier=previous_non_null(timepoint), later=next_non_null(timepoint)
    )
    interpolated_secs = expr("""
        CASE WHEN departure_secs IS NULL AND later.arrival_secs >= earlier.departure_secs
             THEN earlier.departure_secs + div(
                 (place - earlier.place) * (later.arrival_secs - earlier.departure_secs),
                 later.place - earlier.place)
        END
    """)
    return with_bounds.withColumn("filled_secs", interpolated_secs).selectExpr(
        *TRIP_KEY,
        "stop_sequence",
        "stop_id",
        "coalesce(arrival_secs, filled_secs) AS arrival_secs",
        "coalesce(departure_secs, filled_secs) AS departure_secs",
        "filled_secs IS NOT NULL AS is_interpolated",
    )


def expand_frequencies(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Expand frequency-based trips into explicit stop times for every run.

    Untimed stops appear in each run with null times. Trips with no timed stops produce no runs.
    """
    timetable = open_timetable(spark, source)
    stop_times = timetable.trip_order.scan(
        timetable.calls(
            of_trips=shuffle_if_large(usable_periods(timetable).select(*TRIP_KEY))
        ),
        trip_start_secs=running_first("departure_secs"),
        timed_later=next_non_null("departure_secs"),
    ).filter("coalesce(trip_start_secs, timed_later) IS NOT NULL")
    return shift_to_run(with_run_starts(timetable, stop_times)).select(
        *TRIP_KEY,
        "run_start_secs",
        "stop_sequence",
        "stop_id",
        "arrival_secs",
        "departure_secs",
    )
