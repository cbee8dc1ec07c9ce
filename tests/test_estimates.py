"""Test that approximate results stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from itertools import combinations

import pytest

from tests.support.comparison import query, to_tuples
from tests.support.landing import Feed, write_landing
from transitloom.plans.estimates.copies import (
    candidate_pairs,
    similar_feeds,
    with_lsh_buckets,
)
from transitloom.plans.estimates.sketches import (
    approx_network_coverage,
    approx_run_time_quantiles,
)


@pytest.fixture(params=["large_sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_stops_within_tolerance_at_every_rollup_level(spark, folder):
    exact = query(
        folder,
        """SELECT feed_id, route_id, count(DISTINCT [feed_id, stop_id])
           FROM trips_of_route_ids JOIN clean_stop_times USING (feed_id, trip_id)
           WHERE stop_id IS NOT NULL GROUP BY ROLLUP (feed_id, route_id)""",
    )
    rows = approx_network_coverage(spark, folder).collect()
    estimates = {(row.feed_id, row.route_id): row for row in rows}
    assert len(rows) == len(exact)
    for feed_id, route_id, count in exact:
        row = estimates[feed_id, route_id]
        assert (
            row.level_name == ["route", "feed", "all"][[feed_id, route_id].count(None)]
        )
        assert row.approx_stops == pytest.approx(count, rel=0.03, abs=1)


def test_approx_quantiles_within_rank_error(spark, folder):
    exact = query(
        folder,
        """SELECT route_type, departure_secs // 3600 % 24, list(run_secs ORDER BY run_secs)
           FROM hops JOIN keyed_trips USING (feed_id, trip_id)
           JOIN keyed_routes USING (feed_id, route_id)
           WHERE run_secs >= 0 AND route_type IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    estimates = sorted(to_tuples(approx_run_time_quantiles(spark, folder)))
    assert [row[:3] for row in estimates] == [
        (mode, hour, len(run_times)) for mode, hour, run_times in exact
    ]
    for row, (_, _, run_times) in zip(estimates, exact):
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            min_rank = max(1, math.floor((quantile - 0.002) * len(run_times)))
            assert (
                run_times[min_rank - 1]
                <= estimate
                <= run_times[math.ceil((quantile + 0.002) * len(run_times)) - 1]
            )


def assert_similar_feeds_found(spark, folder: str) -> None:
    rows = query(
        folder,
        """SELECT feed_id, list(DISTINCT hash([stop_id, departure_time])) FROM clean_stop_times
           WHERE stop_id IS NOT NULL AND departure_time IS NOT NULL GROUP BY ALL ORDER BY 1""",
    )
    pairs = to_tuples(similar_feeds(spark, folder))
    similarity_by_pair = {(id_a, id_b): similarity for id_a, id_b, similarity in pairs}
    assert len(similarity_by_pair) == len(pairs) > 0
    for (id_a, set_a), (id_b, set_b) in combinations(
        [(feed_id, set(items)) for feed_id, items in rows], 2
    ):
        n_shared = len(set_a & set_b)
        jaccard = n_shared / (len(set_a) + len(set_b) - n_shared)
        estimate = similarity_by_pair.pop((id_a, id_b), None)
        if estimate is None:
            assert jaccard < 0.7
        else:
            assert jaccard > 0.55 and estimate == pytest.approx(jaccard, abs=0.05)
    assert not similarity_by_pair


def test_similar_feeds_approximates_exact_jaccard(spark, folder):
    assert_similar_feeds_found(spark, folder)


def test_similarity_is_accurate_across_feed_sizes(spark, tmp_path):
    def make_feed(size: int, shift: int, index: int) -> Feed:
        stops = range(shift * size // 10, shift * size // 10 + size)
        calls = [
            {"stop_id": f"{size}-{stop}", "departure_time": "8:00:00"} for stop in stops
        ]
        return Feed(f"{size}-{shift}-{index}", tables={"stop_times": calls})

    shifts = [0, 0, 0, 1, 2, 4, 9]
    feeds = [
        make_feed(size, shift, i)
        for size in (1, 3, 10, 300, 20_000)
        for i, shift in enumerate(shifts)
    ]
    assert_similar_feeds_found(spark, write_landing(tmp_path, feeds))


def test_single_shared_item_yields_few_lsh_candidates(spark):
    item_expr = "xxhash64(if(id % 50 = 0, -1, id)) AS item"
    items_df = spark.range(50_000).selectExpr("string(id DIV 50) AS set_id", item_expr)
    assert candidate_pairs(with_lsh_buckets(items_df)).count() < 1_000


def test_similarity_is_computed_for_feeds_with_identical_signatures(spark, tmp_path):
    calls = [{"stop_id": str(i), "departure_time": "8:00:00"} for i in range(2_000)]
    feeds = [
        Feed(str(i), tables={"stop_times": calls[:i] + calls[i + 1 :]})
        for i in range(8)
    ]
    pairs = similar_feeds(spark, write_landing(tmp_path, feeds)).collect()
    assert [row.similarity for row in pairs] == pytest.approx([1_998 / 2_000] * 28)
