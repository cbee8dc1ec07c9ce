"""Typed tables for multiple feeds, and the derived views shared by the analyses.

Feeds may contain invalid data. These terms are used throughout the library:

* **Cleaned** rows are cast to their column types, with no rows dropped.
* **Keyed** rows are cleaned rows after deduplication: exact duplicates are collapsed, and rows with a
  null key column or conflicting values for a key are dropped. An id is **listed** if it has a keyed row.
* A **call** is a keyed ``stop_times`` row with a non-null ``stop_id``. It is **timed** if its arrival
  or departure time is valid; if only one is, it is used for both.
* A **hop** connects a timed call to the trip's next timed call.

Ids are unique only within a feed, so every primary, join and grouping key starts with ``feed_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from transitloom.functions.clocks import time_to_seconds
from transitloom.functions.geo import distance_m, is_valid_position
from transitloom.model import TABLES
from transitloom.operators.cleaning import clean_table, deduplicate_by_key
from transitloom.operators.joins import SkewAwareLookup, union_all
from transitloom.operators.locality import FeedLayout, copartitioned_joins
from transitloom.operators.ordering import (
    GroupOrdering,
    next_non_null,
    find_oversized_groups,
)
from transitloom.sources.opening import open_raw
from transitloom.sources.raw import RawFeeds
from transitloom.sources.warehouse import (
    FEED_STATUS,
    read_active_table,
    published_feeds,
)
from transitloom.storage.scratch import materialize
from transitloom.storage.store import Snapshot, Store

TRIP_KEY = ["feed_id", "trip_id"]
ROUTE_KEY = ["feed_id", "route_id"]
STOP_KEY = ["feed_id", "stop_id"]
SERVICE_KEY = ["feed_id", "service_id"]
SHAPE_KEY = ["feed_id", "shape_id"]


class Timetable:
    """Lazily loaded, typed feed tables.

    Args:
        read_table: Returns a table's cleaned rows by name, or ``deliveries`` as in ``RawFeeds``.
        is_checked: Whether the feeds passed the integrity checks and so need no deduplication.
        is_gathered: Whether every feed fits in one task and is in a single partition of each table.
    """

    def __init__(
        self,
        read_table: Callable[[str], DataFrame],
        is_checked: bool = False,
        is_gathered: bool = False,
    ):
        self._read = cache(read_table)
        self.is_checked = is_checked
        self.is_gathered = is_gathered

    @classmethod
    def from_raw(cls, raw_feeds: RawFeeds, use_headers: bool = True) -> Timetable:
        """Create a timetable that cleans raw feeds on read.

        Args:
            use_headers: Repair mislabelled columns, which requires a join with the feeds' headers.
        """

        def read_table(table_name: str) -> DataFrame:
            if table_name == "deliveries":
                return raw_feeds.deliveries
            return (
                raw_feeds.cleaned(table_name)
                if use_headers
                else clean_table(raw_feeds.table(table_name), TABLES[table_name])
            )

        return cls(read_table)

    @classmethod
    def from_store(cls, snapshot: Snapshot) -> Timetable:
        """Create a timetable from the published feeds in a store snapshot."""

        def read_table(table_name: str) -> DataFrame:
            return (
                published_feeds(snapshot)
                if table_name == "deliveries"
                else read_active_table(snapshot, table_name)
            )

        return cls(read_table, is_checked=FEED_STATUS in snapshot)

    @property
    def deliveries(self) -> DataFrame:
        """Each feed's ``publisher_id`` and ``snapshot_at``."""
        return self._read("deliveries")

    def newest(self) -> Timetable:
        """Return a timetable filtered to each publisher's latest feed."""
        latest_feed_ids = SkewAwareLookup(
            get_latest_deliveries(self.deliveries).select("feed_id"), "feed_id"
        )
        return Timetable(
            lambda name: latest_feed_ids.join(self._read(name), "semi"), self.is_checked
        )

    def parts(self, *table_names: str) -> list[Timetable]:
        """Split the given tables into timetables by feed size.

        The first holds the feeds that fit in one task, partitioned by feed. A second holds the
        oversized feeds, if there are any.
        """
        tables = {name: self._read(name) for name in table_names}
        layout = FeedLayout(*tables.values())
        small_feeds = Timetable(
            lambda name: layout.gathered(tables[name]), self.is_checked, True
        )
        if not layout.large:
            return [small_feeds]
        return [
            small_feeds,
            Timetable(lambda name: layout.set_apart(tables[name]), self.is_checked),
        ]

    def per_feed(
        self, analysis_fn: Callable[[Timetable], DataFrame], *table_names: str
    ) -> DataFrame:
        """Run a per-feed analysis on the given tables and materialize the result.

        Feeds that fit in one task are shuffled only once, regardless of the number of analysis steps.
        """
        result_df = union_all(map(analysis_fn, self.parts(*table_names)))
        with copartitioned_joins(result_df.sparkSession):
            return materialize(result_df)

    def cleaned(self, table_name: str) -> DataFrame:
        """Return all cleaned rows of a table."""
        return self._read(table_name)

    def keyed(self, table_name: str, *columns: str) -> DataFrame:
        """Return a table's deduplicated rows with ``feed_id``, its key and the given columns."""
        return self._keyed(self.cleaned(table_name), table_name, columns)

    @cached_property
    def trip_order(self) -> GroupOrdering:
        """The ordering of each trip's calls by ``stop_sequence``."""
        stop_times = self.cleaned("stop_times").filter("trip_id IS NOT NULL")
        oversized_trips = (
            None if self.is_gathered else find_oversized_groups(stop_times, *TRIP_KEY)
        )
        return GroupOrdering(TRIP_KEY, ["stop_sequence"], oversized_trips)

    @cached_property
    def shape_order(self) -> GroupOrdering:
        """The ordering of each shape's points by ``shape_pt_sequence``."""
        points = self.cleaned("shapes").filter("shape_id IS NOT NULL")
        return GroupOrdering(
            SHAPE_KEY, ["shape_pt_sequence"], find_oversized_groups(points, *SHAPE_KEY)
        )

    def calls(
        self,
        *columns: str,
        of_trips: DataFrame | None = None,
        stops: DataFrame | None = None,
    ) -> DataFrame:
        """Return the calls: key, ``stop_id``, ``arrival_secs``, ``departure_secs`` and the given columns.

        Args:
            of_trips: Filter to these trips before the expensive deduplication.
            stops: Additional columns for each stop. They are joined first so that the result stays
                partitioned by trip.
        """
        stop_times = self.cleaned("stop_times")
        if stops is not None:
            stop_times = stop_times.join(
                stops.hint("shuffle_hash") if self.is_gathered else stops,
                STOP_KEY,
                "left",
            )
            columns += tuple(name for name in stops.columns if name not in STOP_KEY)
        if of_trips is not None:
            stop_times = stop_times.join(of_trips.select(*TRIP_KEY), TRIP_KEY, "semi")
        time_columns = {
            "arrival_secs": time_to_seconds("arrival_time"),
            "departure_secs": time_to_seconds("departure_time"),
        }
        output_columns = ["stop_id", *time_columns, *columns]
        ordering = None if self.is_checked else self.trip_order
        deduplicated_df = self._keyed(
            stop_times.withColumns(time_columns), "stop_times", output_columns, ordering
        )
        return deduplicated_df.filter("stop_id IS NOT NULL").withColumns(
            {
                "arrival_secs": coalesce("arrival_secs", "departure_secs"),
                "departure_secs": coalesce("departure_secs", "arrival_secs"),
            }
        )

    def called_stops(self) -> DataFrame:
        """Return the key and ``stop_id`` of each call, for analyses that do not need times."""
        ordering = None if self.is_checked else self.trip_order
        deduplicated_df = self._keyed(
            self.cleaned("stop_times"), "stop_times", ["stop_id"], ordering
        )
        return deduplicated_df.filter("stop_id IS NOT NULL")

    def hops(self, calls: DataFrame, *next_call_columns: str) -> DataFrame:
        """Return the hops between consecutive timed calls, with the earlier call's key and columns.

        Columns: ``from_stop_id``, ``departure_secs``, ``to_stop_id``, ``arrival_secs`` and
        ``run_secs``, which is negative if the arrival precedes the departure.

        Args:
            next_call_columns: Columns of the next call to add as ``to_<column>``.
        """
        next_call = next_non_null(
            f"struct({', '.join(['stop_id', 'arrival_secs', *next_call_columns])})"
        )
        calls_with_next = self.trip_order.scan(
            calls.filter("departure_secs IS NOT NULL"), later=next_call
        )
        return calls_with_next.filter("later IS NOT NULL").selectExpr(
            "* EXCEPT (stop_id, arrival_secs, later)",
            "stop_id AS from_stop_id",
            *(f"later.{name} AS to_{name}" for name in ("stop_id", *next_call_columns)),
            "later.arrival_secs AS arrival_secs",
            "later.arrival_secs - departure_secs AS run_secs",
        )

    def measured_hops(self, calls: DataFrame, *next_call_columns: str) -> DataFrame:
        """Return hops with ``distance_m``. The calls must already be joined with ``located_stops``."""
        distance = distance_m("stop_lat", "stop_lon", "to_stop_lat", "to_stop_lon")
        hops = self.hops(calls, "stop_lat", "stop_lon", *next_call_columns)
        return hops.dropna(subset=["stop_lat", "to_stop_lat"]).withColumn(
            "distance_m", distance
        )

    def trip_modes(self, *columns: str) -> DataFrame:
        """Return deduplicated trips with the given columns and ``route_type`` (null if no route matches)."""
        trips = self.keyed("trips", "route_id", *columns)
        return trips.join(self.keyed("routes", "route_type"), ROUTE_KEY, "left")

    def located_stops(self, *columns: str) -> DataFrame:
        """Return deduplicated stops with valid coordinates.

        Columns: the stop key, ``stop_lat``, ``stop_lon`` and the given columns.
        """
        stops = self.keyed("stops", "stop_lat", "stop_lon", *columns)
        return stops.filter(is_valid_position("stop_lat", "stop_lon"))

    def shape_points(self) -> DataFrame:
        """Return deduplicated shape points with valid coordinates: key, ``lat`` and ``lon``."""
        column_mapping = {"shape_pt_lat": "lat", "shape_pt_lon": "lon"}
        points = self._keyed(
            self.cleaned("shapes"), "shapes", list(column_mapping), self.shape_order
        )
        return points.withColumnsRenamed(column_mapping).filter(
            is_valid_position("lat", "lon")
        )

    def _keyed(
        self,
        df: DataFrame,
        table_name: str,
        columns: Sequence[str],
        order: GroupOrdering | None = None,
    ) -> DataFrame:
        key_columns = ["feed_id", *TABLES[table_name].key]
        non_null_key_df = df.filter(
            " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
        )
        if self.is_checked:
            return non_null_key_df.select(*key_columns, *columns)
        partition_by_group = (
            order is not None and order.oversized is None and not self.is_gathered
        )
        return deduplicate_by_key(
            non_null_key_df,
            TABLES[table_name],
            columns,
            order.keys if partition_by_group else (),
        )


TimetableSource = str | RawFeeds | Timetable


def open_timetable(
    spark: SparkSession, source: TimetableSource, use_headers: bool = False
) -> Timetable:
    """Open a timetable from a landing folder, a store, archives, or already loaded feeds.

    Args:
        use_headers: See ``Timetable.from_raw``. If false, a job reads only the tables it requests.
            Jobs that already read the deliveries table enable it.
    """
    if isinstance(source, Timetable):
        return source
    if not isinstance(source, RawFeeds):
        snapshot = Store(spark, source).snapshot()
        if snapshot.version:
            return Timetable.from_store(snapshot)
    return Timetable.from_raw(open_raw(spark, source), use_headers)


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each publisher's latest feed by ``snapshot_at``, breaking ties by greatest ``feed_id``."""
    latest_delivery = expr("max(struct(snapshot_at, feed_id)) AS newest")
    return (
        deliveries.groupBy("publisher_id")
        .agg(latest_delivery)
        .select("publisher_id", "newest.*")
    )


def compute_trip_spans(calls: DataFrame) -> DataFrame:
    """Aggregate calls to one row per trip: call counts, first and last stop, and start and end time.

    Start and end are determined by ``stop_sequence``, not by the minimum and maximum time.
    """
    timed_sequence_sql = "if(departure_secs IS NULL, NULL, stop_sequence)"
    return calls.groupBy(*TRIP_KEY).agg(
        expr("count(*) AS n_calls"),
        expr("count(departure_secs) AS n_timed"),
        expr("min_by(stop_id, stop_sequence) AS first_stop_id"),
        expr("max_by(stop_id, stop_sequence) AS last_stop_id"),
        expr(f"min_by(departure_secs, {timed_sequence_sql}) AS start_secs"),
        expr(f"max_by(arrival_secs, {timed_sequence_sql}) AS end_secs"),
    )
