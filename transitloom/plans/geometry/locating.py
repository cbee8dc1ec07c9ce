"""Locate calls along their trip's shape (linear referencing).

Snapping to the nearest point is not enough: a loop or an out-and-back branch passes a stop twice.
Instead, all candidate projections of each stop are found, and those that preserve the call order
are selected. Trips with the same shape and stop sequence are computed only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lag, lead

from transitloom.functions.fingerprints import set_fingerprint
from transitloom.operators.joins import force_shuffle_join
from transitloom.operators.ordering import (
    GroupOrdering,
    next_non_null,
    find_oversized_groups,
    position,
    previous_non_null,
)
from transitloom.storage.scratch import materialize
from transitloom.tasks.polylines import choose_passes
from transitloom.timetable.lines import find_nearest_segments, shape_segments
from transitloom.timetable.tables import (
    SHAPE_KEY,
    STOP_KEY,
    TRIP_KEY,
    TimetableSource,
    Timetable,
    open_timetable,
)


def locate_calls_on_shapes(
    spark: SparkSession, source: TimetableSource, slack_m: float = 75.0
) -> DataFrame:
    """Compute each call's non-decreasing distance ``along_m`` the shape, for trips that have one.

    ``offset_m`` is the distance from the stop to its projected point, and ``to_next_m`` the distance
    along the shape to the next call. A call whose stop has no coordinates or is out of order is
    flagged ``is_estimated``: it is interpolated evenly between its neighbours, or placed at the
    start or end of the shape if it is the trip's first or last call.

    Args:
        slack_m: Maximum amount by which a candidate's offset may exceed the smallest offset.
    """
    timetable = open_timetable(spark, source)
    segments = materialize(shape_segments(timetable))
    shape_lengths = segments.groupBy(*SHAPE_KEY).agg(F.max("end_m").alias("shape_m"))
    calls = (
        timetable.trip_order.scan(timetable.calls(), place=position())
        .select(*TRIP_KEY, "place", "stop_sequence", "stop_id")
        .join(
            timetable.keyed("trips", "shape_id").join(shape_lengths, SHAPE_KEY),
            TRIP_KEY,
        )
    )
    trips = calls.groupBy(*TRIP_KEY).agg(
        set_fingerprint(*SHAPE_KEY, "place", "stop_id").alias("pattern")
    )
    representative_trips = trips.groupBy("feed_id", "pattern").agg(
        F.min("trip_id").alias("example_id")
    )
    trips = trips.join(representative_trips, ["feed_id", "pattern"])
    trips = trips.selectExpr(*TRIP_KEY, "pattern", "trip_id = example_id AS is_example")
    calls = materialize(calls.join(force_shuffle_join(trips), TRIP_KEY))
    patterns = calls.filter("is_example").select(
        *SHAPE_KEY, "shape_m", "pattern", "place", "stop_id"
    )
    projections = (
        patterns.join(
            _find_closest_approaches(timetable, patterns, segments, slack_m),
            [*SHAPE_KEY, "stop_id"],
        )
        .select("pattern", "place", "passes")
        .repartition("pattern")
        .sortWithinPartitions("pattern", "place")
        .mapInArrow(
            choose_passes, "pattern string, place long, offset_m double, along_m double"
        )
    )
    projected_calls = patterns.join(
        materialize(projections), ["pattern", "place"], "left"
    )
    pattern_order = GroupOrdering(
        ["pattern"], ["place"], find_oversized_groups(patterns, "pattern")
    )
    positions = _interpolate_positions(projected_calls, pattern_order)
    return calls.join(positions, ["pattern", "place"]).select(
        *TRIP_KEY,
        "stop_sequence",
        "stop_id",
        "shape_id",
        *positions.drop("pattern", "place").columns,
    )


def _find_closest_approaches(
    timetable: Timetable, patterns: DataFrame, segments: DataFrame, slack_m: float
) -> DataFrame:
    """Collect ``passes`` per stop and shape: the local minima of the distance between the two."""
    stops = (
        patterns.select(*SHAPE_KEY, "stop_id")
        .distinct()
        .join(timetable.located_stops(), STOP_KEY)
    )
    stop_window = Window.partitionBy(*SHAPE_KEY, "stop_id")
    segment_window = stop_window.orderBy("end_m")
    # A vertex can be the nearest point of both adjacent segments; assign it to the earlier one.
    is_approaching = (col("share") > 0) | lag("share").over(segment_window).isNull()
    is_receding = (col("share") < 1) | (
        lead("share", default=0).over(segment_window) == 0
    )
    within_tolerance = col("offset_m") <= F.min("offset_m").over(stop_window) + slack_m
    return (
        find_nearest_segments(timetable, stops, segments, slack_m)
        .filter("length_m > 0 OR end_m = 0")
        .withColumn("share", expr("if(length_m = 0, 1, share)"))
        .withColumn("is_pass", is_approaching & is_receding & within_tolerance)
        .filter("is_pass")
        .groupBy(*SHAPE_KEY, "stop_id")
        .agg(expr("sort_array(collect_list(struct(offset_m, along_m))) AS passes"))
    )


def _interpolate_positions(calls: DataFrame, order: GroupOrdering) -> DataFrame:
    flagged = order.scan(calls, call_after=next_non_null("place"))
    flagged = flagged.withColumn("is_estimated", isnull("along_m"))
    anchor_m = """
        CASE WHEN NOT is_estimated THEN along_m WHEN place = 1 THEN 0
             WHEN call_after IS NULL THEN shape_m END
    """
    anchor = "if(fixed_m IS NULL, NULL, struct(place, fixed_m))"
    with_anchors = order.scan(
        flagged.withColumn("fixed_m", expr(anchor_m)),
        earlier=previous_non_null(anchor),
        later=next_non_null(anchor),
    )
    fraction = "(place - earlier.place) / (later.place - earlier.place)"
    interpolated_m = f"earlier.fixed_m + (later.fixed_m - earlier.fixed_m) * {fraction}"
    located = with_anchors.withColumn(
        "along_m", expr(f"coalesce(fixed_m, {interpolated_m})")
    )
    return order.scan(located, next_m=next_non_null("along_m")).selectExpr(
        "pattern",
        "place",
        "along_m",
        "if(is_estimated, NULL, offset_m) AS offset_m",
        "next_m - along_m AS to_next_m",
        "is_estimated",
    )
