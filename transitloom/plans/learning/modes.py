"""Classify a route's transport mode from its service characteristics."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from transitloom.model import LOOKUPS
from transitloom.plans.learning.evaluation import SEED, publish_report, train_test_split
from transitloom.storage.scratch import materialize
from transitloom.timetable.tables import (
    ROUTE_KEY,
    TRIP_KEY,
    TimetableSource,
    Timetable,
    open_timetable,
)

_MODES = list(LOOKUPS["route_type"])
# Use percentiles, because a single outlier (a misplaced stop or mistyped time) would skew a mean.
_HOP_FEATURES = {
    "spacing_m": "percentile_approx(distance_m, 0.5, 200)",
    "run_secs": "percentile_approx(run_secs, 0.5, 200)",
    "slow_speed": "percentile_approx(speed, array(0.2, 0.5, 0.8), 200)[0]",
    "usual_speed": "percentile_approx(speed, array(0.2, 0.5, 0.8), 200)[1]",
    "fast_speed": "percentile_approx(speed, array(0.2, 0.5, 0.8), 200)[2]",
}
_TRIP_FEATURES = {
    "n_trips": "count(*)",
    "mean_calls": "avg(n_calls)",
    "most_calls": "max(n_calls)",
    "timed_share": "sum(n_timed) / sum(n_calls)",
    "dwell_secs": "percentile_approx(dwell_secs, 0.5, 200)",
    "first_secs": "percentile_approx(start_secs, array(0.05, 0.95), 200)[0]",
    "last_secs": "percentile_approx(start_secs, array(0.05, 0.95), 200)[1]",
}
_FEATURES = [*_HOP_FEATURES, *_TRIP_FEATURES]
# Sentinel below every valid value, so that a tree can split off routes without times or coordinates.
_MISSING_VALUE = -1


def predict_route_mode(
    spark: SparkSession, source: TimetableSource, output: str | None = None
) -> DataFrame:
    """Train a classifier on stop spacing, speed and schedule, and predict each route's mode.

    Routes with a missing or unknown ``route_type`` get the split ``unlabelled``. IDs and names are
    not used as features. The accuracy per split is published as ``route_mode_accuracy``, together
    with the model.
    """
    timetable = open_timetable(spark, source, use_headers=True)
    split_expr = when(col("route_type").isin(_MODES), col("split")).otherwise(
        "unlabelled"
    )
    features = timetable.per_feed(
        _route_features, "stop_times", "stops", "trips", "routes"
    )
    # Random forest sampling depends on row order, so sort the routes for reproducibility.
    routes = train_test_split(timetable).join(features).withColumn("split", split_expr)
    routes = materialize(routes.orderBy(*ROUTE_KEY))
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(_MODES) + 1}}
    train_df = routes.filter("split = 'train'").select(
        *_FEATURES,
        col("route_type").cast("double").alias("label", metadata=label_metadata),
    )
    if train_df.isEmpty():
        model = None
        predictions = routes.withColumn("prediction", lit(None))
    else:
        classifier = RandomForestClassifier(
            numTrees=50, maxDepth=8, maxBins=64, seed=SEED
        )
        assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
        model = Pipeline(stages=[assembler, classifier]).fit(train_df)
        predictions = model.transform(routes)
    result = materialize(
        predictions.selectExpr(
            *ROUTE_KEY,
            "split",
            "route_type",
            "bigint(prediction) AS predicted_route_type",
        )
    )
    accuracy = result.groupBy("split").agg(
        count("*").alias("n_routes"),
        F.expr("avg(int(route_type = predicted_route_type)) AS accuracy"),
    )
    publish_report(
        accuracy.filter("split != 'unlabelled'"), "route_mode_accuracy", model, output
    )
    return result


def _route_features(timetable: Timetable) -> DataFrame:
    calls = timetable.calls(stops=timetable.located_stops())
    trips = timetable.keyed("trips", "route_id")

    def aggregate_by_route(df: DataFrame, feature_exprs: dict[str, str]) -> DataFrame:
        aggregates = (
            F.expr(f"double({expr}) AS {name}") for name, expr in feature_exprs.items()
        )
        return df.groupBy(*ROUTE_KEY).agg(*aggregates)

    trip_stats = calls.groupBy(*TRIP_KEY).agg(
        count("*").alias("n_calls"),
        count("departure_secs").alias("n_timed"),
        F.min("departure_secs").alias("start_secs"),
        F.expr("avg(departure_secs - arrival_secs) AS dwell_secs"),
    )
    hops = timetable.measured_hops(calls).filter("run_secs >= 0").join(trips, TRIP_KEY)
    speeds = hops.withColumn("speed", try_divide("distance_m", "run_secs"))
    return (
        aggregate_by_route(trip_stats.join(trips, TRIP_KEY), _TRIP_FEATURES)
        .join(aggregate_by_route(speeds, _HOP_FEATURES), ROUTE_KEY, "left")
        .fillna(_MISSING_VALUE, _FEATURES)
        .join(timetable.keyed("routes", "route_type"), ROUTE_KEY)
    )
