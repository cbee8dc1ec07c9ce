"""Reachability within a feed, by number of rides, scheduled arrival time and in-vehicle time.

Each job builds a weighted edge list and delegates the search to ``shortest_paths``.
A feed's hub is the stop with the most stop times.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from transitloom.functions.clocks import SECONDS_PER_HOUR
from transitloom.functions.fingerprints import set_fingerprint
from transitloom.functions.geo import z_order
from transitloom.model import PICKUP_DROP_OFF_UNAVAILABLE
from transitloom.operators.joins import force_shuffle_join
from transitloom.operators.ordering import next_non_null, position
from transitloom.operators.paths import shortest_paths
from transitloom.storage.scratch import materialize, materialize_together
from transitloom.timetable.calendars import DEFAULT_DAY, trips_on
from transitloom.timetable.runs import in_all_runs, with_trip_start
from transitloom.timetable.tables import (
    STOP_KEY,
    TRIP_KEY,
    TimetableSource,
    Timetable,
    open_timetable,
)

# Co-locate consecutive stop times so that the search can follow a trip without crossing shards.
_TRIP_SEGMENT_ID = "xxhash64(trip_id, stop_sequence DIV 32768)"
_STOP_NODE_PREFIX = "stop "


def fewest_rides(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Find the minimum number of rides from the hub to each stop, or null if it is unreachable.

    Pickup and drop-off restrictions apply; times and calendars are ignored. Each trip is modelled
    as a chain of nodes where boarding costs 1 and riding or alighting costs 0, so the edge count
    is linear rather than quadratic in the number of stop times.
    """
    timetable = open_timetable(spark, source, use_headers=True)
    trip_stops = materialize(_stops_of_distinct_trips(timetable))
    access_points = trip_stops.selectExpr(
        *TRIP_KEY,
        "stop_id",
        "first_boarding",
        "last_exit",
        "explode(array_distinct(array_compact(array(first_boarding, last_exit)))) AS stop_sequence",
    )
    stop_times = timetable.trip_order.scan(
        access_points, next_sequence=next_non_null("stop_sequence")
    )
    stop_node = f"'{_STOP_NODE_PREFIX}' || stop_id"
    current_node, next_node = (
        f"{column} || ' on ' || trip_id"
        for column in ("stop_sequence", "next_sequence")
    )
    edges_sql = f"""stack(3,
        if(stop_sequence = first_boarding, {stop_node}, NULL), {next_node}, 1L,
        {current_node}, {next_node}, 0L,
        {current_node}, if(stop_sequence = last_exit, {stop_node}, NULL), 0L
    ) AS (from_node, to_node, cost)"""
    edges = stop_times.selectExpr(
        "feed_id",
        edges_sql,
        "bigint(NULL) AS departs",
        f"{_TRIP_SEGMENT_ID} AS stretch",
    )

    visit_counts = trip_stops.groupBy(*STOP_KEY).agg(F.sum("n_calls").alias("count"))
    edges, hubs = materialize_together(
        edges.dropna(subset=["from_node", "to_node"]), _busiest_stops(visit_counts)
    )
    origins = hubs.selectExpr("feed_id", f"'{_STOP_NODE_PREFIX}' || origin AS origin")
    path_costs = shortest_paths(
        edges, origins, areas=partial(_node_areas, timetable, stop_node)
    )
    rides_per_stop = path_costs.filter(
        col("node").startswith(_STOP_NODE_PREFIX)
    ).selectExpr(
        "feed_id",
        f"substr(node, {len(_STOP_NODE_PREFIX) + 1}) AS stop_id",
        "cost AS n_rides",
    )
    return (
        visit_counts.join(hubs, "feed_id")
        .join(force_shuffle_join(rides_per_stop), STOP_KEY, "left")
        .selectExpr(*STOP_KEY, "origin AS origin_stop_id", "n_rides")
    )


def earliest_arrival(
    spark: SparkSession,
    source: TimetableSource,
    day: date = DEFAULT_DAY,
    start_secs: int = 8 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Find the earliest time at which each stop can be reached from the hub on a service date.

    Transfers are unlimited and instantaneous. Walking is not modelled, and pickup and drop-off
    restrictions are ignored.
    """
    timetable = open_timetable(spark, source)
    stop_times = timetable.calls()
    active_trips = force_shuffle_join(trips_on(timetable, day))
    active_stop_times = with_trip_start(
        timetable, stop_times.join(active_trips, TRIP_KEY)
    )
    connections = (
        in_all_runs(
            timetable, timetable.hops(active_stop_times).filter("run_secs >= 0")
        )
        .filter(col("departure_secs") >= start_secs)
        .selectExpr(
            "feed_id",
            "from_stop_id AS from_node",
            "to_stop_id AS to_node",
            "run_secs AS cost",
            "departure_secs AS departs",
            f"xxhash64({_TRIP_SEGMENT_ID}, run_start_secs) AS stretch",
        )
    )
    edges, hubs = materialize_together(
        connections, _busiest_stops(stop_times.groupBy(*STOP_KEY).count())
    )
    return shortest_paths(
        edges, hubs, start_secs, areas=partial(_node_areas, timetable)
    ).selectExpr(
        "feed_id", "node AS stop_id", "origin AS origin_stop_id", "cost AS arrival_secs"
    )


def stop_accessibility(
    spark: SparkSession, source: TimetableSource, max_ride_secs: int = 900
) -> DataFrame:
    """Score each stop by the other stops reachable within ``max_ride_secs``, excluding waits."""
    timetable = open_timetable(spark, source)
    stop_times = timetable.calls()
    fastest_hops = (
        timetable.hops(stop_times)
        .filter("run_secs >= 0")
        .groupBy(
            "feed_id", expr("from_stop_id AS from_node"), expr("to_stop_id AS to_node")
        )
        .agg(
            F.min("run_secs").alias("cost"), expr(f"min({_TRIP_SEGMENT_ID}) AS stretch")
        )
        .selectExpr("*", "bigint(NULL) AS departs")
    )
    timed_stops = (
        stop_times.filter("departure_secs IS NOT NULL").select(*STOP_KEY).distinct()
    )
    edges, origins = materialize_together(
        fastest_hops, timed_stops.toDF("feed_id", "origin")
    )
    return (
        shortest_paths(
            edges, origins, limit=max_ride_secs, areas=partial(_node_areas, timetable)
        )
        .selectExpr(
            "feed_id", "origin AS stop_id", "if(node = origin, NULL, cost) AS ride_secs"
        )
        .groupBy(*STOP_KEY)
        .agg(
            count("ride_secs").alias("n_reachable"),
            avg("ride_secs").alias("mean_ride_secs"),
        )
    )


def _node_areas(timetable: Timetable, node: str = "stop_id") -> DataFrame:
    area = z_order("stop_lat", "stop_lon").alias("area")
    return timetable.located_stops().select(
        "feed_id", expr(node).alias("from_node"), area
    )


def _busiest_stops(visit_counts: DataFrame) -> DataFrame:
    """Return each feed's stop with the highest ``count`` as ``origin``; the lowest ID wins ties."""
    busiest_stop = expr("min_by(stop_id, struct(-count, stop_id)) AS origin")
    return visit_counts.groupBy("feed_id").agg(busiest_stop)


def _stops_of_distinct_trips(timetable: Timetable) -> DataFrame:
    """Deduplicate trips by stop pattern and pickup/drop-off restrictions, and return their stops.

    If a trip visits a stop more than once, only ``first_boarding`` and ``last_exit`` matter.
    """
    stop_times = timetable.calls("pickup_type", "drop_off_type").selectExpr(
        *TRIP_KEY,
        "stop_sequence",
        "stop_id",
        f"NOT pickup_type <=> {PICKUP_DROP_OFF_UNAVAILABLE} AS can_board",
        f"NOT drop_off_type <=> {PICKUP_DROP_OFF_UNAVAILABLE} AS can_leave",
    )
    representative_trips = (
        timetable.trip_order.scan(stop_times, place=position())
        .groupBy(*TRIP_KEY)
        .agg(
            set_fingerprint("place", "stop_id", "can_board", "can_leave").alias(
                "pattern"
            )
        )
        .groupBy("feed_id", "pattern")
        .agg(F.min("trip_id").alias("trip_id"), count("*").alias("n_trips"))
        .drop("pattern")
    )
    return (
        stop_times.join(force_shuffle_join(representative_trips), TRIP_KEY)
        .groupBy(*TRIP_KEY, "stop_id")
        .agg(
            expr("min(stop_sequence) FILTER (WHERE can_board) AS first_boarding"),
            expr("max(stop_sequence) FILTER (WHERE can_leave) AS last_exit"),
            F.sum("n_trips").alias("n_calls"),
        )
    )
