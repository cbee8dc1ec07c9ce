"""Generate small synthetic feeds with edge cases and deliberately corrupted rows."""

from __future__ import annotations

import copy
import math
from datetime import datetime, timedelta
from random import Random

from tests.support.landing import Feed
from transitloom.model import TABLES, WEEKDAYS, Kind

# The last two IDs sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_STOP_IDS = [
    "7",
    "007",
    "a",
    "A",
    "a ",
    "b:c",
    "stop 1",
    "1 on t0",
    "é",
    "e\u0301",
    "～",
    "\U0001f68f",
]
_TOWN_COORDINATES = [
    (48.2, 16.3),
    (48.2005, 16.3005),
    (-17.8, 179.9995),
    (89.9985, 10.0),
    (-0.002, -0.002),
]
_EDGE_CASE_FEED_IDS = [
    "21",
    "021",
    "a/b",
    "",
    " x ",
    "ü:1",
    "a",
    "a:b",
    "_hidden",
    "100%",
    "N/A",
    "k=v",
]
_DATE_RANGES = [
    ("20250601", "20250630"),
    ("20250420", "20250611"),
    ("20250611", "20250611"),
    ("20240201", "20260131"),
    ("20250630", "20250601"),
    ("20250231", "20250630"),
    ("2025-06-01", "20250630"),
    ("00010101", "00010120"),
    ("15821001", "15821020"),
    ("99991201", "99991231"),
]
_DIRTY_VALUES = {
    Kind.TEXT: [None, "", "NA", "null", "na", " ", "7", "t0", "r0", "unknown"],
    Kind.INTEGER: [
        *(None, "N/A", "1", "2", "1.0", "+1", " 0 ", "1e1", "2.5", "-3", "1d", "1e30"),
        *(str(2**63 - 1), str(-(2**63))),
    ],
    Kind.REAL: [
        *(
            None,
            "nan",
            "0",
            "-0.0",
            "1,5",
            "999",
            "inf",
            "1e999",
            " 12.5 ",
            "-179.9999",
        ),
        *("1e308", "90", "-90", "180", "-180"),
    ],
    Kind.CLOCK: [
        *(
            None,
            "",
            "NULL",
            "8:00",
            "8:5:3",
            "08:75:00",
            "8h:00:00",
            ":00:00",
            "1:2:3:4",
        ),
        *(
            "008:10:00",
            "+8:10:00",
            "-1:00:00",
            "-0:30:00",
            "104:00:00",
            "1000:00:00",
            "08:10:00 ",
        ),
    ],
}


def generate_edge_case_feeds(seed: int) -> list[Feed]:
    """Generate several snapshots for each of five publishers, corrupting every other feed."""
    rng = Random(seed)
    networks = [
        _generate_network(rng, *coordinates) for coordinates in _TOWN_COORDINATES
    ]
    feeds = []
    for index, feed_id in enumerate(_EDGE_CASE_FEED_IDS):
        tables = copy.deepcopy(networks[index % len(networks)])
        rng.choice(tables["stops"])["stop_name"] = f"Renamed {index}"
        files = [
            {"name": f"{name}.txt", "header": table.raw_columns}
            for name, table in TABLES.items()
        ]
        if index % 3 == 0:
            files[list(TABLES).index("stop_times")]["header"].remove("drop_off_type")
        if index % 2:
            _corrupt_feed(rng, tables, files)
        received_at = datetime(2025, 4, 1) + timedelta(
            hours=rng.choice([-500, -1, 0, 1, 168, 300])
        )
        delay = rng.choice(
            [None, timedelta(0), timedelta(hours=168), timedelta(days=30)]
        )
        published_at = None if delay is None else received_at - delay
        publisher_id = index % len(networks) - 1
        feeds.append(
            Feed(feed_id, publisher_id, received_at, published_at, None, tables, files)
        )
    return [*feeds, Feed("no-files", 2, datetime(2025, 3, 20))]


def _generate_network(rng: Random, lat: float, lon: float) -> dict[str, list[dict]]:
    """Generate the tables of a valid feed centred on the given coordinates."""
    stop_ids = [*_EDGE_CASE_STOP_IDS, *(f"s{index}" for index in range(10))]
    stop_positions = {
        stop_id: _random_nearby_position(rng, lat, lon, metres=450)
        for stop_id in stop_ids
    }
    stop_positions["s0"] = stop_positions["s1"] = stop_positions["a"]
    tables = {name: [] for name in TABLES}
    tables["agency"] = [
        {"agency_id": "op", "agency_name": "Town"},
        {"agency_name": "No id"},
    ]
    for stop_id, (stop_lat, stop_lon) in stop_positions.items():
        zone = rng.choice(["z1", "z2", "z3", None])
        _add_row(
            tables, "stops", stop_id, f"Stop {stop_id}", None, stop_lat, stop_lon, zone
        )
    for index, date_range in enumerate(_DATE_RANGES):
        weekday_flags = [int(index < 2 or rng.random() < 0.6) for _ in WEEKDAYS]
        _add_row(tables, "calendar", f"c{index}", *weekday_flags, *date_range)
        for day in rng.sample(
            ["20250610", "20250611", "20250612", "20270101", "2025-06-11"], 2
        ):
            exception_type = rng.choice([1, 1, 2]) if index else 1
            _add_row(tables, "calendar_dates", f"c{index}", day, exception_type)
    for index in range(7):
        _add_route(
            rng,
            tables,
            f"r{index}",
            stop_positions,
            stop_ids[:-3] if index else stop_ids[-3:],
        )
    _add_row(tables, "trips", "untimed", "r1", "c0")
    _add_row(tables, "stop_times", "untimed", "a", 1)
    _add_row(tables, "frequencies", "untimed", "8:00:00", "9:00:00", 600)
    for index in range(6):
        price = rng.choice([0, 1.5, 1.5, 3, -1, None])
        currency = rng.choice(["EUR", "CHF", None])
        _add_row(tables, "fare_attributes", f"f{index}", price, currency, 1)
        for route_id in rng.sample(["r1", "r2", "r3", None, None], index % 4):
            zones = (rng.choice(["z1", "z2", None, None]) for _ in range(3))
            _add_row(tables, "fare_rules", f"f{index}", route_id, *zones)
    return tables


def _add_route(
    rng: Random,
    tables: dict,
    route_id: str,
    stop_positions: dict,
    candidate_stop_ids: list[str],
) -> None:
    route_type = rng.choice([0, 2, 3, "3.0", None])
    agency_id = rng.choice(["op", None])
    _add_row(
        tables,
        "routes",
        route_id,
        agency_id,
        route_id,
        f"Line {route_id}",
        None,
        route_type,
    )
    stop_ids = rng.choices(candidate_stop_ids, k=rng.choice([1, 2, 4, 6, 9, 30]))
    shape_points = [
        _random_nearby_position(rng, *stop_positions[stop_id], metres=15)
        for stop_id in stop_ids
        for _ in range(10)
    ]
    for sequence, point in enumerate(shape_points[: rng.choice([1, 999, 999, 999])]):
        _add_row(tables, "shapes", route_id, *point, 3 * sequence - 5)
    for _ in range(rng.choice([0, 5, 8])):
        trip_id = f"t{len(tables['trips'])}"
        service_id = f"c{rng.choice([0, 0, 0, 1, rng.randrange(len(_DATE_RANGES))])}"
        direction_id = rng.choice([0, 1, None])
        block_id = rng.choice(["b1", "b2", None])
        _add_row(
            tables,
            "trips",
            trip_id,
            route_id,
            service_id,
            "Centre",
            direction_id,
            block_id,
            route_id,
        )
        time_secs = rng.choice([28_800, 28_800, 29_100, 30_000, 86_000, 200_000])
        timing_rng = Random(time_secs)
        sequence = rng.choice([0, -2, 2**40])
        for stop_index, stop_id in enumerate(
            stop_ids[::-1] if direction_id else stop_ids
        ):
            sequence += rng.choice([1, 1, 9])
            time_secs += timing_rng.choice([0, 60, 120, 300]) if stop_index else 0
            offsets = timing_rng.choice(
                [(0, 0), (0, 0), (-20, 0), (None, 0), (0, None), (None, None)]
            )
            times = (
                None if offset is None else _format_time(time_secs + offset)
                for offset in offsets
            )
            stop_flags = (rng.choice([None, 0, 0, 0, 1]) for _ in range(3))
            _add_row(
                tables,
                "stop_times",
                trip_id,
                stop_id,
                sequence,
                *times,
                None,
                *stop_flags,
            )
        for start_secs in rng.sample([0, 28_200, 29_400], rng.choice([0, 0, 0, 1, 2])):
            headway = rng.choice([300, 600, 609, 615, 0, -615, None, 2**40])
            _add_row(
                tables,
                "frequencies",
                trip_id,
                _format_time(start_secs),
                _format_time(start_secs + 2_400),
                headway,
            )


def _corrupt_feed(
    rng: Random, tables: dict[str, list[dict]], files: list[dict]
) -> None:
    for name, rows in tables.items():
        for _ in range(2 + len(rows) // 5 if rows else 0):
            row = rng.choice(rows)
            field = rng.choice(TABLES[name].fields)
            if rng.random() < 0.4:
                row = dict(row)
                rows.append(row)
            if rng.random() < 0.8:
                row[field.name] = rng.choice(_DIRTY_VALUES[field.kind])
        rows.append({})
        rng.shuffle(rows)
    for file in rng.sample(files, 5):
        file["header"] = [*rng.sample(file["header"], 2), None, "Remarks", "Remarks"]
    rng.choice(files)["name"] = "stops.TXT"
    files.append({"name": rng.choice(files)["name"], "header": rng.choice([[], None])})
    files.append(None)


def _add_row(tables: dict[str, list[dict]], table_name: str, *values: object) -> None:
    raw_values = (None if value is None else str(value) for value in values)
    tables[table_name].append(dict(zip(TABLES[table_name].raw_columns, raw_values)))


def _random_nearby_position(
    rng: Random, lat: float, lon: float, metres: float
) -> tuple[float, float]:
    degrees = metres / 111_000
    lat = min(90.0, lat + rng.uniform(-degrees, degrees))
    lon += rng.uniform(-degrees, degrees) / max(math.cos(math.radians(lat)), 1e-5)
    return round(lat, 6), round((lon + 180) % 360 - 180, 6)


def _format_time(secs: int) -> str:
    return f"{secs // 3600}:{secs // 60 % 60:02d}:{secs % 60:02d}"
