"""Shape segmentation and nearest-segment search for stops.

Comparing every stop with every segment would be quadratic in the length of a shape. Instead, nearby
segments are grouped into a bounding box hierarchy. The search descends one level per join and prunes
boxes that cannot contain a segment closer than the best distance found so far.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    hypot,
    least,
    lit,
    min_by,
    struct,
    when,
)

from transitloom.functions.geo import (
    EARTH_RADIUS_M,
    distance_m,
    wrap_longitude_delta,
    z_order,
)
from transitloom.operators.ordering import (
    GroupOrdering,
    next_non_null,
    position,
    running_sum,
)
from transitloom.storage.scratch import materialize
from transitloom.timetable.tables import SHAPE_KEY, Timetable

_FAN_OUT = 16
_METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180
_ROUNDING_TOLERANCE_M = 1e-6


def shape_segments(timetable: Timetable) -> DataFrame:
    """Return one segment from each shape point to the next. The last point gets a zero-length segment.

    Columns: the point's key, ``lat``, ``lon``, ``end_lat``, ``end_lon``, ``length_m``, and
    ``end_m``, the cumulative distance along the shape at the end of the segment.
    """
    points = timetable.shape_points()
    ordering = timetable.shape_order
    points_with_next = ordering.scan(points, to=next_non_null("struct(lat, lon)"))
    segments = points_with_next.selectExpr(
        "* EXCEPT (to)",
        "coalesce(to.lat, lat) AS end_lat",
        "coalesce(to.lon, lon) AS end_lon",
    ).withColumn("length_m", distance_m("lat", "lon", "end_lat", "end_lon"))
    return ordering.scan(segments, end_m=running_sum("length_m"))


def find_nearest_segments(
    timetable: Timetable,
    stops: DataFrame,
    segments: DataFrame,
    tolerance_m: float = 0.0,
) -> DataFrame:
    """Find the nearest candidate segments for each stop and shape.

    The result includes every segment within ``tolerance_m`` of the minimum distance, and may include
    others. Distances are computed in a local planar projection centred on the stop.

    Args:
        stops: Distinct rows of the shape key, ``stop_id``, ``stop_lat`` and ``stop_lon``.
        segments: The output of ``shape_segments``.

    Returns:
        The shape key, ``stop_id``, each segment's ``length_m`` and ``end_m``, and its closest point
        to the stop: ``share`` (fraction along the segment), ``offset_m`` (distance from the stop)
        and ``along_m`` (distance along the shape).
    """
    stop_window = Window.partitionBy(*SHAPE_KEY, "stop_id")
    candidate_boxes = stops.withColumn("box", lit(0))
    levels = _build_bounding_box_levels(_index_segments_spatially(timetable, segments))
    for level in levels:
        parent_boxes = candidate_boxes.selectExpr(*stops.columns, "box AS parent")
        child_boxes = parent_boxes.join(level, [*SHAPE_KEY, "parent"]).select(
            *stops.columns,
            "box",
            hypot(*_to_local_xy("lat", "lon")).alias("point_m"),
            _min_distance_to_box().alias("box_m"),
        )
        candidate_boxes = child_boxes.withColumn(
            "seen_m", F.min("point_m").over(stop_window)
        ).filter(col("box_m") <= col("seen_m") + tolerance_m + _ROUNDING_TOLERANCE_M)
    # Join the segment arrays last to avoid shuffling a copy of them for every nearby stop.
    leaf_boxes = candidate_boxes.join(
        levels[-1].select(*SHAPE_KEY, "box", "segments"), [*SHAPE_KEY, "box"]
    )
    projections = _project_stops_onto_segments(
        leaf_boxes.selectExpr(*stops.columns, "seen_m", "inline(segments)")
    )
    return projections.filter(
        col("offset_m") <= col("seen_m") + tolerance_m + _ROUNDING_TOLERANCE_M
    ).drop("seen_m")


def _index_segments_spatially(timetable: Timetable, segments: DataFrame) -> DataFrame:
    """Number the segments in Z-order, grouping long ones separately to keep bounding boxes small."""
    sort_columns = {
        "length_class": expr("floor(log(8, 1 + length_m / 128))"),
        "area": z_order("lat", "lon"),
    }
    ordering = GroupOrdering(
        SHAPE_KEY, [*sort_columns, "shape_pt_sequence"], timetable.shape_order.oversized
    )
    return ordering.scan(segments.withColumns(sort_columns), place=position())


def _build_bounding_box_levels(segments: DataFrame) -> list[DataFrame]:
    """Build the hierarchy levels, coarsest first. Each box has its bounds and a representative point."""
    segment_struct = struct("lat", "lon", "end_lat", "end_lon", "length_m", "end_m")
    segment_boxes = segments.withColumns(
        {
            "parent": expr(f"(place - 1) DIV {_FAN_OUT}"),
            "south": least("lat", "end_lat"),
            "north": greatest("lat", "end_lat"),
            "west": least("lon", "end_lon"),
            "east": greatest("lon", "end_lon"),
        }
    )

    def build_parent_level(boxes: DataFrame, *extra_aggs: Column) -> DataFrame:
        parent_boxes = boxes.groupBy(*SHAPE_KEY, col("parent").alias("box")).agg(
            *(F.min(column).alias(column) for column in ("south", "west", "place")),
            *(F.max(column).alias(column) for column in ("north", "east")),
            *(min_by(axis, "place").alias(axis) for axis in ("lat", "lon")),
            *extra_aggs,
        )
        return parent_boxes.withColumn("parent", expr(f"box DIV {_FAN_OUT}"))

    levels = [
        materialize(
            build_parent_level(
                segment_boxes, collect_list(segment_struct).alias("segments")
            )
        )
    ]
    max_parent_id = levels[0].agg(F.max("parent")).first()[0]
    while max_parent_id:
        levels.insert(0, build_parent_level(levels[0]))
        max_parent_id //= _FAN_OUT
    return levels


def _project_stops_onto_segments(stop_segment_pairs: DataFrame) -> DataFrame:
    (x, y), (end_x, end_y) = _to_local_xy("lat", "lon"), _to_local_xy(
        "end_lat", "end_lon"
    )
    fraction_sql = (
        "least(1, greatest(0, try_divide(-(x * dx + y * dy), dx * dx + dy * dy)))"
    )
    return (
        stop_segment_pairs.withColumns(
            {"x": x, "y": y, "dx": end_x - x, "dy": end_y - y}
        )
        .withColumn("share", expr(fraction_sql))
        .selectExpr(
            *SHAPE_KEY,
            "stop_id",
            "seen_m",
            "length_m",
            "end_m",
            "share",
            "hypot(x + share * dx, y + share * dy) AS offset_m",
            "greatest(0, end_m - (1 - share) * length_m) AS along_m",
        )
    )


def _to_local_xy(lat_col: str, lon_col: str) -> tuple[Column, Column]:
    """Convert coordinates to metres east and north of the stop."""
    return _degrees_to_metres(
        wrap_longitude_delta(col(lon_col) - col("stop_lon")),
        col(lat_col) - col("stop_lat"),
    )


def _degrees_to_metres(
    lon_degrees: Column, lat_degrees: Column
) -> tuple[Column, Column]:
    lon_scale = expr("cos(radians(stop_lat))")
    return (
        lon_degrees * lon_scale * _METRES_PER_DEGREE,
        lat_degrees * _METRES_PER_DEGREE,
    )


def _min_distance_to_box() -> Column:
    """Return a lower bound on the distance from the stop to any segment in the bounding box."""
    west = wrap_longitude_delta(expr("west - stop_lon"))
    east = west + expr("east - west")
    # A box that crosses the meridian opposite the stop wraps around the projection, so use a gap of 0.
    lon_gap = when(
        (west > -180) & (east < 180), greatest(west, -east, lit(0))
    ).otherwise(0)
    return hypot(
        *_degrees_to_metres(
            lon_gap, expr("greatest(south - stop_lat, stop_lat - north, 0)")
        )
    )
