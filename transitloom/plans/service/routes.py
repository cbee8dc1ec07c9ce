"""Route analytics: stop patterns, running times, headways and overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from transitloom.functions.fingerprints import set_fingerprint
from transitloom.operators.ordering import (
    GroupOrdering,
    find_oversized_groups,
    position,
)
from transitloom.operators.similarity import find_similar_sets
from transitloom.timetable.runs import usable_periods
from transitloom.timetable.tables import (
    ROUTE_KEY,
    TRIP_KEY,
    TimetableSource,
    Timetable,
    open_timetable,
)


def route_patterns(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Find each route's distinct stop sequences, ranked by trip count within each direction."""
    timetable = open_timetable(spark, source)
    direction_key = [*ROUTE_KEY, "direction_id"]
    stop_times = timetable.trip_order.scan(timetable.calls(), place=position())
    representative_trips = (
        stop_times.groupBy(*TRIP_KEY)
        .agg(set_fingerprint("place", "stop_id").alias("pattern"))
        .join(_trips_with_routes(timetable, "direction_id"), TRIP_KEY)
        .groupBy(*direction_key, "pattern")
        .agg(count("*").alias("n_trips"), F.min("trip_id").alias("trip_id"))
    )
    # The result needs one stop list per pattern, so collect stops only for its representative trip.
    patterns = (
        stop_times.join(representative_trips, TRIP_KEY)
        .groupBy(*direction_key, "n_trips", col("trip_id").alias("first_trip_id"))
        .agg(
            expr("sort_array(collect_list(struct(place, stop_id))).stop_id AS stop_ids")
        )
        .withColumn("rarity", -col("n_trips"))
    )
    oversized_routes = find_oversized_groups(timetable.cleaned("trips"), *ROUTE_KEY)
    pattern_order = GroupOrdering(
        direction_key, ["rarity", "first_trip_id"], oversized_routes
    )
    return pattern_order.scan(patterns, pattern_rank=position()).select(
        *direction_key, "pattern_rank", "stop_ids", "n_trips", "first_trip_id"
    )


def segment_run_times(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Compute the min, median and max running time between consecutive timed stops of a route.

    The median is exact. It is computed from a histogram of running times, so the individual hops
    of a busy segment are never collected into a single task.
    """
    timetable = open_timetable(spark, source)
    segment_key = [*ROUTE_KEY, "from_stop_id", "to_stop_id"]
    hops = timetable.hops(timetable.calls()).filter("run_secs >= 0")
    running_window = Window.partitionBy(*segment_key).orderBy("run_secs")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        hops.join(_trips_with_routes(timetable), TRIP_KEY)
        .groupBy(*segment_key, "run_secs")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(running_window),
                "total": F.sum("count").over(full_window),
            }
        )
    )
    lower_median = "min(run_secs) FILTER (WHERE 2 * up_to >= total)"
    upper_median = "min(run_secs) FILTER (WHERE 2 * up_to > total)"
    return histogram.groupBy(*segment_key).agg(
        F.sum("count").alias("n_hops"),
        F.min("run_secs").alias("min_secs"),
        expr(f"({lower_median} + {upper_median}) / 2 AS median_secs"),
        F.max("run_secs").alias("max_secs"),
    )


def route_weighted_headway(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Compute the mean headway per route and service, weighted by period duration."""
    timetable = open_timetable(spark, source)
    trips = _trips_with_routes(timetable, "service_id").filter("service_id IS NOT NULL")
    mean_secs = "sum((end_secs - start_secs) * double(headway_secs)) / sum(end_secs - start_secs)"
    return (
        usable_periods(timetable)
        .join(trips, TRIP_KEY)
        .groupBy(*ROUTE_KEY, "service_id")
        .agg(
            count("*").alias("n_periods"),
            F.min("headway_secs").alias("min_headway_secs"),
            F.max("headway_secs").alias("max_headway_secs"),
            expr(f"{mean_secs} / 60 AS weighted_headway_minutes"),
        )
    )


def route_overlap(
    spark: SparkSession, source: TimetableSource, min_similarity: float = 0.25
) -> DataFrame:
    """Find pairs of routes within a feed whose stop sets have a high Jaccard similarity."""
    timetable = open_timetable(spark, source)
    route_stops = timetable.calls().join(_trips_with_routes(timetable), TRIP_KEY)
    set_members = route_stops.selectExpr(
        "feed_id", "route_id AS set_id", "stop_id AS item"
    )
    pairs = find_similar_sets(set_members, min_similarity)
    return pairs.withColumnsRenamed({"set_a": "route_id_a", "set_b": "route_id_b"})


def _trips_with_routes(timetable: Timetable, *columns: str) -> DataFrame:
    return timetable.keyed("trips", "route_id", *columns).filter("route_id IS NOT NULL")
