"""Service metrics by calendar date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_diff, expr, lag

from transitloom.operators.joins import force_shuffle_join
from transitloom.timetable.calendars import on_each_date, running_dates
from transitloom.timetable.runs import run_totals
from transitloom.timetable.tables import (
    ROUTE_KEY,
    SERVICE_KEY,
    TRIP_KEY,
    TimetableSource,
    open_timetable,
    compute_trip_spans,
)


def service_dates(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Expand weekly patterns and their exceptions into the dates on which each service runs.

    Invalid or reversed date ranges produce no dates. Long ranges are not truncated.
    """
    return running_dates(open_timetable(spark, source))


def feed_service_window(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Return each feed's service date range, longest service gap and busiest date."""
    timetable = open_timetable(spark, source)
    trip_counts = timetable.keyed("trips", "service_id").groupBy(*SERVICE_KEY).count()
    daily_trip_counts = (
        force_shuffle_join(running_dates(timetable))
        .join(trip_counts, SERVICE_KEY)
        .groupBy("feed_id", "service_date")
        .agg(F.sum("count").alias("n_trips"))
    )
    # Each window partition has only one row per date, regardless of feed size.
    prev_date = lag("service_date").over(
        Window.partitionBy("feed_id").orderBy("service_date")
    )
    return (
        daily_trip_counts.withColumn(
            "gap_days", date_diff("service_date", prev_date) - 1
        )
        .groupBy("feed_id")
        .agg(
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
            count("*").alias("n_service_days"),
            expr("coalesce(max(gap_days), 0L) AS longest_gap_days"),
            expr(
                "min_by(service_date, struct(-n_trips, service_date)) AS busiest_date"
            ),
            F.max("n_trips").alias("busiest_trips"),
        )
    )


def route_daily_service(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Compute the run count, vehicle time and service span per route and date.

    Trips are pre-aggregated by route and service, so only the aggregates are replicated per date.
    """
    timetable = open_timetable(spark, source)
    trips = timetable.keyed("trips", "route_id", "service_id").filter(
        "route_id IS NOT NULL"
    )
    trip_metrics = (
        compute_trip_spans(timetable.calls())
        .filter("n_timed > 0")
        .join(trips, TRIP_KEY)
        .join(run_totals(timetable), TRIP_KEY, "left")
        .selectExpr(
            *ROUTE_KEY,
            "service_id",
            "coalesce(n_runs, 1) AS n_runs",
            "coalesce(n_runs, 1) * greatest(end_secs - start_secs, 0) AS vehicle_secs",
            "coalesce(first_run_secs, start_secs) AS first_start_secs",
            "coalesce(last_run_secs, start_secs) + end_secs - start_secs AS last_end_secs",
        )
    )
    metric_aggs = (
        F.sum("n_runs").alias("n_runs"),
        F.sum("vehicle_secs").alias("vehicle_secs"),
        F.min("first_start_secs").alias("first_start_secs"),
        F.max("last_end_secs").alias("last_end_secs"),
    )
    service_metrics = trip_metrics.groupBy(*ROUTE_KEY, "service_id").agg(*metric_aggs)
    daily_metrics = on_each_date(timetable, running_dates(timetable), service_metrics)
    return daily_metrics.groupBy(*ROUTE_KEY, "service_date").agg(*metric_aggs)
