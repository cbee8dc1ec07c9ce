"""Network size metrics, rolled up by mode, agency and feed to a grand total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from transitloom.timetable.tables import (
    ROUTE_KEY,
    TRIP_KEY,
    TimetableSource,
    open_timetable,
)

_LEVELS = ["feed_id", "agency_id", "route_type"]
_LEVEL_NAME = """
    CASE grouping_id() WHEN 0 THEN 'mode' WHEN 1 THEN 'agency' WHEN 3 THEN 'feed' ELSE 'all' END
"""


def network_rollup(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Count routes, trips, stop times and distinct stops by mode, agency, feed and overall.

    Stop times are pre-aggregated to one row per route and stop, so the rollup only replicates
    those rows for each grouping level.
    """
    timetable = open_timetable(spark, source)
    routes = timetable.keyed("routes", "agency_id", "route_type")
    trips = timetable.keyed("trips", "route_id")
    trip_counts = trips.groupBy(*ROUTE_KEY).agg(count("*").alias("n_trips"))
    stop_time_counts = (
        timetable.calls()
        .join(trips, TRIP_KEY)
        .groupBy(*ROUTE_KEY, "stop_id")
        .agg(count("*").alias("n_calls"))
        .selectExpr(*ROUTE_KEY, "n_calls", "struct(feed_id, stop_id) AS stop")
    )
    facts = (
        routes.selectExpr(*ROUTE_KEY, "1 AS n_routes")
        .unionByName(trip_counts, allowMissingColumns=True)
        .unionByName(stop_time_counts, allowMissingColumns=True)
    )
    metric_cols = ("n_routes", "n_trips", "n_calls")
    return (
        facts.join(routes, ROUTE_KEY)
        .rollup(*_LEVELS)
        .agg(
            expr(f"{_LEVEL_NAME} AS level_name"),
            *(
                expr(f"coalesce(sum({metric}), 0) AS {metric}")
                for metric in metric_cols
            ),
            count_distinct("stop").alias("n_stops"),
        )
        .select("level_name", *_LEVELS, *metric_cols, "n_stops")
    )
