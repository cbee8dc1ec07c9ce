"""Predict run times between consecutive stops."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    lit,
    percentile_approx,
)

from transitloom.functions.clocks import hour_of_day
from transitloom.model import LOOKUPS
from transitloom.operators.joins import SkewAwareLookup
from transitloom.operators.ordering import position
from transitloom.plans.learning.evaluation import SEED, publish_report, train_test_split
from transitloom.storage.scratch import materialize
from transitloom.timetable.tables import (
    TRIP_KEY,
    TimetableSource,
    Timetable,
    open_timetable,
)

_MODES = list(LOOKUPS["route_type"])
_FEATURES = ["mode", "distance_class", "spacing_class", "hour", "untimed_class"]


def predict_run_times(
    spark: SparkSession,
    source: TimetableSource,
    output: str | None = None,
    max_run_secs: int = 7_200,
) -> DataFrame:
    """Predict each hop's run time from its distance, mode, hour and number of untimed stops.

    The trip's typical stop spacing lets the model distinguish a long hop from a misplaced stop.
    The features are binned, so the training hops aggregate into a bounded number of weighted bins,
    and the cost of fitting the random forest is independent of the input size. The label is each
    bin's median, which is robust to mistyped times. The mean absolute error per split is published
    as ``run_time_errors``, together with the model.

    Args:
        max_run_secs: Longer run times are treated as errors and excluded, as are negative ones.
    """
    timetable = open_timetable(spark, source, use_headers=True)
    features = timetable.per_feed(
        lambda subset: _hop_features(subset, max_run_secs),
        "stop_times",
        "stops",
        "trips",
        "routes",
    )
    hops = train_test_split(timetable).join(features)
    train_bins = materialize(
        hops.filter("split = 'train'")
        .groupBy(*_FEATURES)
        .agg(
            expr("log1p(percentile_approx(run_secs, 0.5, 200)) AS label"),
            count("*").alias("weight"),
        )
    )
    if train_bins.isEmpty():
        model = None
        predictions = hops.withColumn("prediction", lit(None))
    else:
        regressor = RandomForestRegressor(
            weightCol="weight",
            numTrees=8,
            maxDepth=10,
            maxBins=128,
            featureSubsetStrategy="all",
            seed=SEED,
        )
        mode_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(_MODES) + 1}}
        assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
        model = Pipeline(stages=[assembler, regressor]).fit(
            train_bins.withMetadata("mode", mode_metadata)
        )
        # All hops in a bin get the same prediction, so score each bin only once.
        bin_predictions = model.transform(features.select(*_FEATURES).distinct())
        bin_predictions = materialize(bin_predictions.select(*_FEATURES, "prediction"))
        predictions = SkewAwareLookup(bin_predictions, *_FEATURES).join(hops, "left")
    result = materialize(
        predictions.selectExpr(
            *TRIP_KEY,
            "stop_sequence",
            "split",
            "run_secs",
            "expm1(prediction) AS predicted_secs",
        )
    )
    errors = result.groupBy("split").agg(
        count("*").alias("n_hops"),
        expr("avg(abs(predicted_secs - run_secs)) AS mean_error_secs"),
    )
    publish_report(errors, "run_time_errors", model, output)
    return result


def _hop_features(timetable: Timetable, max_run_secs: int) -> DataFrame:
    calls = timetable.calls(stops=timetable.located_stops())
    measured_hops = timetable.measured_hops(
        timetable.trip_order.scan(calls, place=position()), "place"
    )
    spacing = percentile_approx("distance_m", 0.25, 20)
    if timetable.trip_order.oversized is None:
        with_spacing = measured_hops.withColumn(
            "spacing_m", spacing.over(Window.partitionBy(*TRIP_KEY))
        )
    else:
        with_spacing = measured_hops.join(
            measured_hops.groupBy(*TRIP_KEY).agg(spacing.alias("spacing_m")), TRIP_KEY
        )
    hops = (
        with_spacing.withColumn("spacing_class", expr("floor(2 * log1p(spacing_m))"))
        .filter(col("run_secs").between(0, max_run_secs))
        .join(timetable.trip_modes(), TRIP_KEY, "left")
    )
    return hops.select(
        *TRIP_KEY,
        "stop_sequence",
        "run_secs",
        coalesce(array_position(lit(_MODES), col("route_type")), lit(0)).alias("mode"),
        expr("floor(16 * log1p(distance_m)) AS distance_class"),
        "spacing_class",
        hour_of_day("departure_secs").alias("hour"),
        expr("floor(4 * log(to_place - place)) AS untimed_class"),
    )
