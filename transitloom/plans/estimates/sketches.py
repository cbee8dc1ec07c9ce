"""Approximate distinct counts and quantiles, using sketches built per task and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    percentile_approx,
)

from transitloom.functions.clocks import hour_of_day
from transitloom.functions.identifiers import qualified_id
from transitloom.operators.joins import union_all
from transitloom.plans.reports.views import route_visits
from transitloom.storage.store import publish_table
from transitloom.timetable.tables import (
    ROUTE_KEY,
    TRIP_KEY,
    TimetableSource,
    open_timetable,
)

# A sketch of 2**14 registers takes at most 16 kB and has a standard error below one percent.
_LOG_REGISTERS = 14
# The relative rank error of an estimated quantile is about 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
_QUANTILES = {"p50_secs": 0.5, "p90_secs": 0.9, "p99_secs": 0.99}


def approx_network_coverage(
    spark: SparkSession, source: TimetableSource, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct stops served per route, per feed and overall.

    One HyperLogLog sketch per route is published as ``route_stop_sketches``. The higher levels are
    unions of these sketches; any other rollup of routes can reuse them without rescanning the calls.
    """
    visits = route_visits(open_timetable(spark, source)).filter("stop_id IS NOT NULL")
    sketch_agg = hll_sketch_agg(qualified_id("stop_id"), _LOG_REGISTERS).alias("sketch")
    routes = publish_table(
        visits.groupBy(*ROUTE_KEY).agg(sketch_agg), "route_stop_sketches", output
    )

    union_agg = hll_union_agg("sketch").alias("sketch")
    feeds = routes.groupBy("feed_id").agg(union_agg)
    overall = routes.groupBy(expr("string(NULL) AS feed_id")).agg(union_agg)
    levels = {
        "route": (routes, "route_id"),
        "feed": (feeds, "NULL"),
        "all": (overall, "NULL"),
    }
    return union_all(
        sketches.selectExpr(
            f"'{level}' AS level_name",
            "feed_id",
            f"string({route_expr}) AS route_id",
            "hll_sketch_estimate(sketch) AS approx_stops",
        )
        for level, (sketches, route_expr) in levels.items()
    )


def approx_run_time_quantiles(
    spark: SparkSession, source: TimetableSource
) -> DataFrame:
    """Estimate p50, p90 and p99 run times by mode and hour of day, across all feeds."""
    timetable = open_timetable(spark, source)
    quantiles = percentile_approx(
        "run_secs", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        timetable.hops(timetable.calls())
        .filter("run_secs >= 0")
        .join(timetable.trip_modes().filter("route_type IS NOT NULL"), TRIP_KEY)
        .groupBy("route_type", hour_of_day("departure_secs").alias("hour_of_day"))
        .agg(count("*").alias("n_hops"), quantiles.alias("quantiles"))
        .withColumns({name: col("quantiles")[i] for i, name in enumerate(_QUANTILES)})
        .drop("quantiles")
    )
