"""Test the ML jobs, evaluating predictions on held-out publishers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel

from tests.support.comparison import query
from tests.support.landing import HARBOUR_FEED, make_folder_feed, write_landing
from transitloom.plans.learning.evaluation import model_path
from transitloom.plans.learning.modes import predict_route_mode
from transitloom.plans.learning.rhythms import stop_service_clusters
from transitloom.plans.learning.run_times import predict_run_times
from transitloom.storage.store import Store


def read_store_table(spark, folder, table_name: str):
    return Store(spark, str(folder)).snapshot().read(table_name)


def test_route_mode_model_beats_majority_baseline_on_test_set(
    spark, large_sample, tmp_path
):
    routes = predict_route_mode(spark, large_sample, str(tmp_path)).toPandas()
    train, test = (routes[routes.split == split] for split in ("train", "test"))
    is_misclassified = test.predicted_route_type != test.route_type
    assert len(test) >= 200
    assert (
        is_misclassified.sum()
        <= 0.5 * (test.route_type != train.route_type.mode()[0]).sum()
    )
    assert routes.predicted_route_type.isin(train.route_type).all()
    report = (
        read_store_table(spark, tmp_path, "route_mode_accuracy")
        .where("split = 'test'")
        .first()
    )
    assert report.accuracy == pytest.approx(1 - is_misclassified.mean())


def test_run_time_model_beats_median_baseline_on_test_set(
    spark, medium_sample, tmp_path
):
    hops = predict_run_times(spark, medium_sample, str(tmp_path)).toPandas()
    train, test = (hops[hops.split == split] for split in ("train", "test"))
    mae = (test.predicted_secs - test.run_secs).abs().mean()
    assert mae <= 0.7 * (test.run_secs - train.run_secs.median()).abs().mean()
    report = (
        read_store_table(spark, tmp_path, "run_time_errors")
        .where("split = 'test'")
        .first()
    )
    assert report.mean_error_secs == pytest.approx(mae)


def test_edge_case_routes_and_hops_all_get_predictions(spark, awkward):
    split_expr = "if((publisher_id % 5 + 5) % 5 = 1, 'test', 'train')"
    routes = predict_route_mode(spark, awkward).collect()
    assert sorted(tuple(row[:3]) for row in routes) == query(
        awkward,
        f"""-- Uses the headers to repair mislabelled columns.
            SELECT DISTINCT feed_id, route_id, if(code IS NULL, 'unlabelled', {split_expr})
            FROM keyed_routes JOIN keyed_trips USING (feed_id, route_id)
            JOIN calls USING (feed_id, trip_id) JOIN folder_feeds USING (feed_id)
            LEFT JOIN route_type_lookup ON code = route_type ORDER BY ALL""",
    )
    assert {row.predicted_route_type for row in routes} <= {
        row.route_type for row in routes if row.split == "train"
    }

    hops = predict_run_times(spark, awkward).collect()
    assert sorted(tuple(row[:5]) for row in hops) == query(
        awkward,
        f"""-- Uses the headers to repair mislabelled columns.
            SELECT feed_id, trip_id, stop_sequence, {split_expr}, run_secs
            FROM hops JOIN folder_feeds USING (feed_id)
            WHERE run_secs BETWEEN 0 AND 7200
              AND [feed_id, from_stop_id] IN (SELECT [feed_id, stop_id] FROM located_stops)
              AND [feed_id, to_stop_id] IN (SELECT [feed_id, stop_id] FROM located_stops)
            ORDER BY ALL""",
    )
    assert all(0 <= row.predicted_secs <= 7_200 for row in hops)


@pytest.mark.parametrize("job", [predict_route_mode, predict_run_times])
@pytest.mark.parametrize("publisher_id", [1, 2])
def test_training_excludes_held_out_publishers(spark, tmp_path, job, publisher_id):
    folder = write_landing(
        tmp_path, [make_folder_feed("only", HARBOUR_FEED, publisher_id=publisher_id)]
    )
    assert {row[-1] is None for row in job(spark, folder).collect()} == {
        publisher_id == 1
    }


def test_kmeans_converges_to_compact_clusters(spark, medium_sample, tmp_path):
    rows = query(
        medium_sample,
        """SELECT feed_id, stop_id, list(departure_secs // 3600 % 24) FROM calls
           WHERE departure_secs IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    assignments = sorted(
        stop_service_clusters(spark, medium_sample, str(tmp_path)).collect()
    )
    assert [tuple(row[:3]) for row in assignments] == [
        (*row[:2], len(row[2])) for row in rows
    ]

    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for _, _, hours in rows]
    )
    labels = np.array([row.cluster_id for row in assignments])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [profiles[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        sq_distances.min(axis=1).sum()
        <= 0.9 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    report = (
        read_store_table(spark, tmp_path, "cluster_profiles")
        .orderBy("cluster_id")
        .collect()
    )
    np.testing.assert_allclose(
        [row.mean_profile for row in report], centroids, atol=1e-9
    )
    saved_model = KMeansModel.load(
        model_path(Store(spark, str(tmp_path)).snapshot(), "cluster_profiles")
    )
    np.testing.assert_allclose(saved_model.clusterCenters(), centroids, atol=0.01)


@pytest.mark.parametrize("n_profiles", [1, 3, 5])
def test_one_cluster_per_profile_when_at_most_k_profiles(spark, tmp_path, n_profiles):
    calls = "".join(f"t,{i},{i},{min(i, n_profiles - 1)}:00:00\n" for i in range(40))
    files = {"stop_times.txt": f"trip_id,stop_sequence,stop_id,departure_time\n{calls}"}
    folder = write_landing(tmp_path, [make_folder_feed("f", files)])
    assignments = stop_service_clusters(spark, folder).collect()
    assert {row.cluster_id for row in assignments} == set(range(n_profiles))
    assert (
        len(
            {
                row.cluster_id
                for row in assignments
                if int(row.stop_id) >= n_profiles - 1
            }
        )
        == 1
    )
