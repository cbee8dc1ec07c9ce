"""Test geometry results against brute-force calculations and expected invariants."""

from __future__ import annotations

import math
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support.comparison import query
from tests.support.landing import Feed, write_landing
from tests.support.sphere import RADIUS_M, great_circle_distances_m, to_unit_vectors
from transitloom.plans.geometry import locating
from transitloom.timetable.lines import find_nearest_segments, shape_segments
from transitloom.timetable.tables import open_timetable

DEGREES_PER_KM = math.degrees(1_000 / RADIUS_M)


def scattered_points(spark):
    """Return a DataFrame of edge-case points and their pairwise distances in metres.

    Covers the poles, the antimeridian, and dense clusters just under and just over 100 m apart.
    """
    rng = Random(0)
    positions = [(90.0, 0.0), (90.0, 120.0), (-90.0, 5.0), (3.0, 180.0), (3.0, -180.0)]
    positions += [
        (90 - rng.random() * DEGREES_PER_KM, rng.uniform(-180, 180)) for _ in range(200)
    ]
    for lat, lon, side_km, count in [
        (3, 180 - DEGREES_PER_KM, 2, 500),
        (0, 20, 0.01, 700),
        (0, 20 + 0.1099 * DEGREES_PER_KM, 0.01, 700),
        (0.1101 * DEGREES_PER_KM, 20, 0.01, 50),
    ]:
        for _ in range(count):
            point_lon = lon + rng.random() * side_km * DEGREES_PER_KM
            positions.append(
                (
                    lat + rng.random() * side_km * DEGREES_PER_KM,
                    (point_lon + 180) % 360 - 180,
                )
            )
    rows = [(point_id, *position) for point_id, position in enumerate(positions)]
    vectors = to_unit_vectors(positions)
    distances = great_circle_distances_m(vectors[:, None], vectors)
    return spark.createDataFrame(rows, "id long, lat double, lon double"), distances


def test_bounding_boxes_prune_segments_of_shape_with_outliers(spark, tmp_path):
    line = [(i * 0.02, 0) if i % 8 else (0, 50) for i in range(4_000)]
    stops = {str(i): (i * 0.8, 0.01) for i in range(1, 100)}
    timetable = open_timetable(
        spark, write_landing(tmp_path, [make_feed_along_shape(line, stops, [])])
    )
    stops_df = timetable.located_stops().withColumn("shape_id", lit("s"))
    candidates_df = find_nearest_segments(
        timetable, stops_df, shape_segments(timetable)
    )
    assert candidates_df.where("length_m < 100").count() < 60 * len(stops)


def make_feed_along_shape(
    line: list[tuple], stops: dict[str, tuple], calls: list[str]
) -> Feed:
    """Build a feed with one trip on one shape.

    Coordinates are kilometres east and north of an origin just west of the antimeridian.
    """

    def to_lat_lon(east_km: float, north_km: float) -> tuple[str, str]:
        return str(north_km * DEGREES_PER_KM), str(
            (east_km - 0.5) * DEGREES_PER_KM % 360 - 180
        )

    def make_rows(columns: str, values) -> list[dict]:
        return [dict(zip(columns.split(), row)) for row in values]

    shape_points = (
        ("s", str(sequence), *to_lat_lon(*point)) for sequence, point in enumerate(line)
    )
    stop_times = (
        ("t", str(sequence), stop_id) for sequence, stop_id in enumerate(calls)
    )
    tables = {
        "shapes": make_rows(
            "shape_id shape_pt_sequence shape_pt_lat shape_pt_lon", shape_points
        ),
        "stops": make_rows(
            "stop_id stop_lat stop_lon",
            ((stop_id, *to_lat_lon(*point)) for stop_id, point in stops.items()),
        ),
        "trips": make_rows("trip_id shape_id", [("t", "s")]),
        "stop_times": make_rows("trip_id stop_sequence stop_id", stop_times),
    }
    return Feed("f", tables=tables)


def test_calls_on_out_and_back_shape_are_located_in_stop_order(spark, tmp_path):
    out_and_back = [(0, 0), (3, 0), (3, 0.02), (0, 0.02)]
    stops = {"home": (0, 0), "mid": (1, 0.015), "turn": (3, 0.01), "astray": (0.5, 2)}
    calls = ["home", "mid", "unlocated", "turn", "astray", "mid", "home"]
    folder = write_landing(
        tmp_path, [make_feed_along_shape(out_and_back, stops, calls)]
    )
    located_df = locating.locate_calls_on_shapes(spark, folder).orderBy("stop_sequence")
    located = located_df.toArrow().to_pydict()
    assert located["along_m"] == pytest.approx(
        [0, 1_000, 2_005, 3_010, 4_015, 5_020, 6_020], abs=0.1
    )
    assert located["offset_m"] == pytest.approx([0, 15, None, 0, None, 5, 20], abs=0.1)
    assert located["is_estimated"] == [False, False, True, False, True, False, False]
    assert sum(located["to_next_m"][:-1]) == pytest.approx(6_020, abs=0.1)


def test_locates_calls_on_loops_and_spurs_with_small_arrow_batches(spark, tmp_path):
    angles = np.linspace(0, 2 * math.pi, 101)[:-1]
    ring = list(zip((3 * np.cos(angles)).tolist(), (3 * np.sin(angles)).tolist()))
    stop_ids = list(map(str, range(100)))
    loop_feed = make_feed_along_shape(
        ring * 15, dict(zip(stop_ids, ring)), stop_ids * 15
    )
    stops = {"start": (0, 0), "gate": (100, 0.14), "tip": (100, 0.3), "end": (300, 0)}
    line = [(0, 0), (100, 0), (100, 0.3), (100, 0), (300, 0)]
    spur_feed = replace(
        make_feed_along_shape(line, stops, ["start", "gate", "tip", "gate", "end"]),
        feed_id="spur",
    )

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    located_df = locating.locate_calls_on_shapes(
        session, write_landing(tmp_path, [loop_feed, spur_feed])
    )
    located = located_df.orderBy("feed_id", "stop_sequence").toArrow().to_pydict()
    assert not any(located["is_estimated"])
    loop_along_m = np.arange(1_500) * 1_000 * math.dist(*ring[:2])
    assert located["along_m"] == pytest.approx(
        [*loop_along_m, 0, 100_140, 100_300, 100_460, 300_600], abs=1
    )


@pytest.mark.parametrize(
    ("session", "source"), [("spark", "medium_sample"), ("cramped", "awkward")]
)
def test_every_call_is_located_with_non_decreasing_distance(request, session, source):
    session = request.getfixturevalue(session)
    folder = request.getfixturevalue(source)
    located = locating.locate_calls_on_shapes(session, folder).toPandas()
    shape_lengths = query(
        folder,
        """SELECT feed_id, trip_id, stop_sequence, length_m FROM calls
           JOIN keyed_trips USING (feed_id, trip_id) JOIN measured_shapes USING (feed_id, shape_id)
           ORDER BY ALL""",
    )
    located = located.set_index(["feed_id", "trip_id", "stop_sequence"]).sort_index()
    assert located.index.tolist() == [row[:3] for row in shape_lengths]
    assert located.along_m.between(0, [row[3] + 1e-3 for row in shape_lengths]).all()
    assert (located.to_next_m.dropna() >= 0).all()
    if source == "medium_sample":
        assert (located.offset_m < 100).mean() > 0.9
