"""Topology of each feed's stop graph, in which edges connect consecutive stops of a trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from transitloom.functions.identifiers import qualified_id
from transitloom.operators.components import connected_components
from transitloom.operators.ordering import next_non_null
from transitloom.operators.pagerank import page_rank
from transitloom.storage.scratch import materialize
from transitloom.timetable.tables import (
    STOP_KEY,
    TimetableSource,
    Timetable,
    open_timetable,
)


def network_components(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Split each feed's network into connected components to find disconnected stops.

    A component is identified by its lowest stop ID. ``is_main`` marks each feed's largest one.
    """
    edges = _stop_links(open_timetable(spark, source))
    components = connected_components(
        edges.select(
            col("feed_id").alias("area"),
            qualified_id("stop_id").alias("from_node"),
            qualified_id("coalesce(next_stop_id, stop_id)").alias("to_node"),
        )
    )
    stops = edges.select(*STOP_KEY, qualified_id("stop_id").alias("node")).distinct()
    members = materialize(stops.join(components, "node").drop("node"))
    component_sizes = members.groupBy("feed_id", "component").agg(
        F.min("stop_id").alias("component_id"), count("*").alias("component_size")
    )
    main_components = component_sizes.groupBy("feed_id").agg(
        expr("min_by(component_id, struct(-component_size, component_id)) AS main_id")
    )
    return members.join(
        component_sizes.join(main_components, "feed_id"), ["feed_id", "component"]
    ).selectExpr(
        *STOP_KEY, "component_id", "component_size", "component_id = main_id AS is_main"
    )


def stop_centrality(
    spark: SparkSession,
    source: TimetableSource,
    damping: float = 0.85,
    n_steps: int = 20,
) -> DataFrame:
    """Compute each stop's PageRank, with edges weighted by the number of scheduled trips."""
    edges = _stop_links(open_timetable(spark, source))
    scores = page_rank(
        edges.toDF("feed_id", "from_node", "to_node", "weight"), damping, n_steps
    )
    return scores.withColumnRenamed("node", "stop_id")


def _stop_links(timetable: Timetable) -> DataFrame:
    """Count transitions from each stop to each ``next_stop_id``, which is null at a trip's end."""
    stop_times = timetable.trip_order.scan(
        timetable.called_stops(), next_stop_id=next_non_null("stop_id")
    )
    return materialize(stop_times.groupBy(*STOP_KEY, "next_stop_id").count())
