"""The stored timetable model: eleven tables read from feeds and two constant lookups.

Each table is declared once. Parsing, cleaning, checking and storing are all derived from it.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# The GTFS codes for transport modes and for calendar exceptions, with their labels.
LOOKUPS = {
    "route_type": {
        0: "Tram / Light rail",
        1: "Subway / Metro",
        2: "Rail",
        3: "Bus",
        4: "Ferry",
        5: "Cable tram",
        6: "Aerial lift",
        7: "Funicular",
        11: "Trolleybus",
        12: "Monorail",
    },
    "exception_type": {1: "Service added", 2: "Service removed"},
}
RAIL = 2
SERVICE_ADDED = 1
SERVICE_REMOVED = 2
# The value of pickup_type or drop_off_type that forbids boarding or leaving.
PICKUP_DROP_OFF_UNAVAILABLE = 1


class Kind(Enum):
    """How a column's text is cleaned."""

    TEXT = "text"
    INTEGER = "integer"
    REAL = "real"
    CLOCK = "clock"

    @property
    def data_type(self) -> DataType:
        """The stored type. Clocks stay text because their hour may pass 23."""
        return {Kind.INTEGER: LongType(), Kind.REAL: DoubleType()}.get(
            self, StringType()
        )


@dataclass(frozen=True)
class Field:
    """A stored column and the rules that its values must keep.

    Attributes:
        mandatory: The cleaned value may not be null.
        allowed: If given, the only values that may appear besides null.
        parent: The table or lookup whose key the value must name.
        alias: A wrong header name that is read when the right one is missing.
    """

    name: str
    kind: Kind = Kind.TEXT
    mandatory: bool = False
    allowed: tuple[int, ...] = ()
    parent: str | None = None
    alias: str | None = None


@dataclass(frozen=True)
class Table:
    """A table that feeds deliver as ``<name>.txt``.

    Attributes:
        key: The columns that identify a row within one feed.
        required: A feed without this file is rejected.
        unstored: Columns that are parsed into the raw table but not stored.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    required: bool = False
    unstored: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The stored columns, without ``feed_id``."""
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        """The stored columns outside the key."""
        return [name for name in self.columns if name not in self.key]

    @property
    def raw_columns(self) -> list[str]:
        """The columns of the raw text table, without ``feed_id``."""
        return [*self.columns, *self.unstored]

    @property
    def schema(self) -> StructType:
        """The stored schema, led by ``feed_id``."""
        typed = [StructField(field.name, field.kind.data_type) for field in self.fields]
        return StructType([StructField("feed_id", StringType()), *typed])

    @property
    def raw_schema(self) -> StructType:
        """The schema of the raw text table, led by ``feed_id``."""
        names = ["feed_id", *self.raw_columns]
        return StructType([StructField(name, StringType()) for name in names])

    def fields_of(self, *kinds: Kind) -> list[Field]:
        """The stored columns of the given kinds."""
        return [field for field in self.fields if field.kind in kinds]


_FEED_TABLES = (
    Table(
        "agency",
        key=("agency_id",),
        required=True,
        fields=(
            Field("agency_id"),
            Field("agency_name", mandatory=True),
            Field("agency_url"),
            Field("agency_timezone"),
            Field("agency_lang"),
            Field("agency_phone"),
        ),
    ),
    Table(
        "routes",
        key=("route_id",),
        required=True,
        fields=(
            Field("route_id"),
            Field("agency_id", parent="agency"),
            Field("route_short_name"),
            Field("route_long_name"),
            Field("route_desc"),
            Field("route_type", Kind.INTEGER, parent="route_type"),
            Field("route_url"),
            Field("route_color"),
            Field("route_text_color"),
        ),
    ),
    Table(
        "stops",
        key=("stop_id",),
        required=True,
        fields=(
            Field("stop_id"),
            Field("stop_name", mandatory=True),
            Field("stop_desc"),
            Field("stop_lat", Kind.REAL),
            Field("stop_lon", Kind.REAL),
            Field("zone_id"),
            Field("stop_url"),
        ),
        unstored=("wheelchair_boarding",),
    ),
    Table(
        "shapes",
        key=("shape_id", "shape_pt_sequence"),
        fields=(
            Field("shape_id", mandatory=True),
            Field("shape_pt_lat", Kind.REAL),
            Field("shape_pt_lon", Kind.REAL),
            Field("shape_pt_sequence", Kind.INTEGER, mandatory=True),
            Field("shape_dist_traveled", Kind.REAL),
        ),
    ),
    Table(
        "calendar",
        key=("service_id",),
        required=True,
        fields=(
            Field("service_id"),
            *(
                Field(day, Kind.INTEGER, mandatory=True, allowed=(0, 1))
                for day in WEEKDAYS
            ),
            Field("start_date"),
            Field("end_date"),
        ),
    ),
    Table(
        "calendar_dates",
        key=("service_id", "date"),
        fields=(
            Field("service_id", mandatory=True, parent="calendar"),
            Field("date", mandatory=True),
            Field("exception_type", Kind.INTEGER, parent="exception_type"),
        ),
    ),
    Table(
        "trips",
        key=("trip_id",),
        required=True,
        fields=(
            Field("trip_id"),
            Field("route_id", mandatory=True, parent="routes"),
            Field("service_id", mandatory=True, parent="calendar"),
            Field("trip_headsign"),
            Field("direction_id", Kind.INTEGER, allowed=(0, 1)),
            Field("block_id"),
            Field("shape_id"),
        ),
    ),
    Table(
        "stop_times",
        key=("trip_id", "stop_sequence"),
        required=True,
        fields=(
            Field("trip_id", mandatory=True, parent="trips"),
            Field("stop_id", mandatory=True, parent="stops"),
            Field("stop_sequence", Kind.INTEGER, mandatory=True),
            Field("arrival_time", Kind.CLOCK),
            Field("departure_time", Kind.CLOCK),
            Field("stop_headsign"),
            Field("pickup_type", Kind.INTEGER),
            Field("drop_off_type", Kind.INTEGER, alias="drop_off_time"),
        ),
        unstored=("drop_off_time", "timepoint"),
    ),
    Table(
        "frequencies",
        key=("trip_id", "start_time"),
        fields=(
            Field("trip_id", mandatory=True, parent="trips"),
            Field("start_time", Kind.CLOCK, mandatory=True),
            Field("end_time", Kind.CLOCK),
            Field("headway_secs", Kind.INTEGER),
        ),
    ),
    Table(
        "fare_attributes",
        key=("fare_id",),
        fields=(
            Field("fare_id"),
            Field("price", Kind.REAL),
            Field("currency_type"),
            Field("payment_method", Kind.INTEGER),
            Field("transfers", Kind.INTEGER),
            Field("transfer_duration", Kind.INTEGER),
        ),
    ),
    Table(
        "fare_rules",
        key=("fare_id", "route_id"),
        fields=(
            Field("fare_id", mandatory=True, parent="fare_attributes"),
            Field("route_id", parent="routes"),
            Field("origin_id"),
            Field("destination_id"),
            Field("contains_id"),
        ),
    ),
)

TABLES = {table.name: table for table in _FEED_TABLES}
STORED_TABLES = (*LOOKUPS, *TABLES)
