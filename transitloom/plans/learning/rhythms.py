"""Cluster stops by their hourly departure profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from transitloom.functions.clocks import hour_of_day
from transitloom.plans.learning.evaluation import SEED, publish_report
from transitloom.storage.scratch import materialize
from transitloom.timetable.tables import STOP_KEY, TimetableSource, open_timetable

_HOURS = range(24)
_MAX_FIT_ATTEMPTS = 20


def stop_service_clusters(
    spark: SparkSession,
    source: TimetableSource,
    output: str | None = None,
    n_clusters: int = 5,
) -> DataFrame:
    """Cluster the stops of all feeds by the fraction of their departures in each hour of the day.

    This separates commuter, all-day and night stops regardless of departure volume. Each cluster's
    size and mean profile are published as ``cluster_profiles``, together with the model.
    """
    hourly_fractions = ", ".join(
        f"count_if(hour = {hour}) / count(*)" for hour in _HOURS
    )
    stops = materialize(
        open_timetable(spark, source)
        .calls()
        .filter("departure_secs IS NOT NULL")
        .withColumn("hour", hour_of_day("departure_secs"))
        .groupBy(*STOP_KEY)
        .agg(count("*").alias("n_calls"), expr(f"array({hourly_fractions}) AS profile"))
    )
    features = array_to_vector(col("profile"))
    profile_counts = materialize(stops.groupBy("profile").count())
    model = _fit_kmeans(profile_counts.withColumn("features", features), n_clusters)
    if model is None:
        clustered = stops.withColumn("prediction", lit(0))
    else:
        clustered = model.transform(stops.withColumn("features", features))
    clustered = clustered.withColumn("cluster_id", col("prediction").cast("long"))

    hourly_means = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    cluster_profiles = clustered.groupBy("cluster_id").agg(
        count("*").alias("n_stops"), expr(f"array({hourly_means}) AS mean_profile")
    )
    publish_report(cluster_profiles, "cluster_profiles", model, output)
    return clustered.select(*STOP_KEY, "n_calls", "cluster_id")


def _fit_kmeans(profiles: DataFrame, n_clusters: int) -> KMeansModel | None:
    """Fit k-means to distinct, weighted profiles, or return None if k would be less than 2."""
    k = min(n_clusters, profiles.count())
    if k < 2:
        return None
    kmeans = KMeans(weightCol="count", k=k, maxIter=60, tol=1e-3)
    for attempt in range(_MAX_FIT_ATTEMPTS):
        # With few profiles, k-means|| may pick fewer than k centres; random initialization cannot.
        init_mode = "random" if attempt else "k-means||"
        model = kmeans.setInitMode(init_mode).setSeed(SEED + attempt).fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_FIT_ATTEMPTS} attempts"
    )
