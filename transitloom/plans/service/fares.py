"""Route and trip fares. Prices in different currencies are never compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by

from transitloom.storage.scratch import materialize
from transitloom.timetable.fares import CONDITIONS, FARE, priced_fares, with_offers
from transitloom.timetable.tables import (
    ROUTE_KEY,
    TRIP_KEY,
    TimetableSource,
    Timetable,
    open_timetable,
)


def route_fares(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Return the fare range per route and currency, including routes with no fares.

    A fare applies if any of its rules references the route, regardless of zones, or if it has
    no rules.
    """
    timetable = open_timetable(spark, source)
    routes = timetable.keyed("routes")
    rules = timetable.cleaned("fare_rules")
    fares = priced_fares(timetable).selectExpr(
        *FARE, "currency_type", "1L AS n_fares", "offer", "price AS max_price"
    )

    def aggregate_fares(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys, "currency_type").agg(
            F.sum("n_fares").alias("n_fares"),
            F.min("offer").alias("offer"),
            F.max("max_price").alias("max_price"),
        )

    rule_fares = fares.join(rules.select(*FARE, "route_id").distinct(), FARE).drop(
        "fare_id"
    )
    # Pre-aggregate feed-wide fares to one row per currency before joining them to routes.
    feed_fares = aggregate_fares(fares.join(rules, FARE, "anti"), "feed_id").join(
        routes, "feed_id"
    )
    return routes.join(
        aggregate_fares(rule_fares.unionByName(feed_fares), *ROUTE_KEY),
        ROUTE_KEY,
        "left",
    ).selectExpr(
        *ROUTE_KEY,
        "currency_type",
        "coalesce(n_fares, 0) AS n_fares",
        "offer.price AS min_price",
        "max_price",
        "offer.fare_id AS cheapest_fare_id",
    )


def trip_fares(spark: SparkSession, source: TimetableSource) -> DataFrame:
    """Return the cheapest applicable fare per currency for an end-to-end ride on each trip."""
    timetable = open_timetable(spark, source)
    rides = timetable.per_feed(_trips_with_zones, "stop_times", "stops", "trips")
    return (
        with_offers(timetable, rides)
        .groupBy(*TRIP_KEY, "currency_type")
        .agg(F.min("offer").alias("offer"))
        .select(*TRIP_KEY, "currency_type", "offer.fare_id", "offer.price")
    )


def _trips_with_zones(timetable: Timetable) -> DataFrame:
    """Return one row per trip and visited zone, with the route, origin zone and destination zone.

    Trips with fewer than two stop times are excluded.
    """
    trip_zones = (
        timetable.calls(stops=timetable.keyed("stops", "zone_id"))
        .groupBy(*TRIP_KEY, col("zone_id").alias("contains_id"))
        .agg(
            F.min("stop_sequence").alias("entered"),
            F.max("stop_sequence").alias("left_at"),
        )
    )
    endpoint_aggs = {
        "origin_id": min_by("contains_id", "entered"),
        "destination_id": max_by("contains_id", "left_at"),
        "first_call": F.min("entered"),
        "last_call": F.max("left_at"),
    }
    if timetable.trip_order.oversized is None:
        trip_window = Window.partitionBy(*TRIP_KEY)
        rides = trip_zones.withColumns(
            {name: agg.over(trip_window) for name, agg in endpoint_aggs.items()}
        )
    else:
        trip_zones = materialize(trip_zones)
        endpoints = trip_zones.groupBy(*TRIP_KEY).agg(
            *(agg.alias(name) for name, agg in endpoint_aggs.items())
        )
        rides = trip_zones.join(endpoints, TRIP_KEY)
    rides_with_routes = rides.filter("first_call < last_call").join(
        timetable.keyed("trips", "route_id"), TRIP_KEY
    )
    return rides_with_routes.select(*TRIP_KEY, *CONDITIONS)
