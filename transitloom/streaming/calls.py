"""Streaming queries over stop times."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from transitloom.functions.clocks import SECONDS_PER_HOUR, time_to_seconds
from transitloom.operators.joins import SkewAwareLookup, fits_broadcast
from transitloom.plans.reports.views import (
    route_names,
    route_service_spans,
    trip_routes,
)
from transitloom.storage.scratch import materialize_together
from transitloom.storage.store import Store, open_output
from transitloom.streaming.runner import read_cleaned_stream, replay, start_query
from transitloom.streaming.upserts import DistinctCounts, UpsertTable
from transitloom.timetable.tables import (
    ROUTE_KEY,
    STOP_KEY,
    TRIP_KEY,
    Timetable,
    open_timetable,
)

STOP_HOURLY_CALLS = DistinctCounts(
    "stop_hourly_calls", [*STOP_KEY, "service_hour"], "n_calls"
)
ROUTE_SERVICE_SPAN = UpsertTable(
    "route_service_span",
    [*ROUTE_KEY, "route_long_name"],
    merge={"first_departure": F.min, "last_arrival": F.max},
)
ORPHAN_CALLS = UpsertTable("orphan_calls", TRIP_KEY, visible="n_rows > 0")


def start_stop_hourly_calls(
    store: Store, inbox: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``STOP_HOURLY_CALLS``, the scheduled departure count per stop and service hour.

    Duplicate rows are counted once, no matter how late they arrive. Each micro-batch is
    deduplicated in bulk against a stored table of previously seen rows, because the streaming
    state store would need a lookup and a write per row.
    """
    departures = (
        read_cleaned_stream(store.spark, inbox, "stop_times")
        .select(
            *TRIP_KEY,
            "stop_sequence",
            "stop_id",
            time_to_seconds("departure_time").alias("secs"),
        )
        .withColumn("service_hour", expr(f"secs DIV {SECONDS_PER_HOUR}"))
    )
    return start_query(
        departures, store, partial(STOP_HOURLY_CALLS.add, store), interval
    )


def stream_stop_hourly_calls(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replay stop times through ``start_stop_hourly_calls`` and return the final counts."""
    store = open_output(spark, output, STOP_HOURLY_CALLS.name)
    replay(store, source, ["stop_times"], partial(start_stop_hourly_calls, store))
    return STOP_HOURLY_CALLS.read(store)


def start_route_service_span(
    store: Store, timetable: Timetable, inbox: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``ROUTE_SERVICE_SPAN`` for the trips and routes known when the query starts."""
    trips, routes = materialize_together(trip_routes(timetable), route_names(timetable))
    can_broadcast = fits_broadcast(trips)

    def upsert_batch(stop_times: DataFrame) -> None:
        feed_ids = stop_times.select("feed_id").distinct()
        batch_trips = (
            trips
            if can_broadcast
            else SkewAwareLookup(feed_ids, "feed_id").join(trips, "semi")
        )
        ROUTE_SERVICE_SPAN.upsert(
            store, route_service_spans(stop_times, batch_trips).join(routes, ROUTE_KEY)
        )

    return start_query(
        read_cleaned_stream(store.spark, inbox, "stop_times"),
        store,
        upsert_batch,
        interval,
    )


def stream_route_service_span(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replay stop times through ``start_route_service_span`` and return the final report."""
    store = open_output(spark, output, ROUTE_SERVICE_SPAN.name)
    start_fn = partial(start_route_service_span, store, open_timetable(spark, source))
    replay(store, source, ["stop_times"], start_fn)
    return ROUTE_SERVICE_SPAN.read(store)


def start_orphan_calls(
    store: Store, inbox: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``ORPHAN_CALLS``, the trip IDs in stop times that have no matching trip yet.

    Both streams are unioned into one aggregation, so the state is two values per trip, whereas a
    stream-stream join would buffer every row. A matching trip resolves the orphan no matter how
    late it arrives.
    """
    stop_times = read_cleaned_stream(store.spark, inbox, "stop_times").selectExpr(
        *TRIP_KEY, "false AS is_trip"
    )
    trips = read_cleaned_stream(store.spark, inbox, "trips").selectExpr(
        *TRIP_KEY, "true AS is_trip"
    )
    orphan_counts = (
        stop_times.union(trips)
        .filter("trip_id IS NOT NULL")
        .groupBy(*TRIP_KEY)
        .agg(expr("if(bool_or(is_trip), 0, count(*)) AS n_rows"))
    )
    return start_query(
        orphan_counts, store, partial(ORPHAN_CALLS.upsert, store), interval
    )


def stream_orphan_calls(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replay trips and stop times through ``start_orphan_calls`` and return unresolved orphans."""
    store = open_output(spark, output, ORPHAN_CALLS.name)
    replay(store, source, ["stop_times", "trips"], partial(start_orphan_calls, store))
    return ORPHAN_CALLS.read(store)
