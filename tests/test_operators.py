"""Test skew-handling operators against naive implementations that do not split large groups."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit

from tests.support.comparison import to_tuples
from transitloom.operators import joins, ordering, paths
from transitloom.operators.components import connected_components
from transitloom.operators.paths import shortest_paths
from transitloom.operators.shards import assign_shards
from transitloom.operators.similarity import find_similar_sets


def test_range_partitioned_scan_matches_single_window(cramped):
    rng = Random(0)
    groups = {
        "hot": (300, 0.5),
        None: (200, 0.5),
        "sparse": (150, 0.01),
        "small": (3, 0.5),
    }
    values_by_group = {
        group: [
            rng.randrange(99) if rng.random() < fill_rate else None for _ in range(size)
        ]
        for group, (size, fill_rate) in groups.items()
    }
    expected = set()
    for group, values in values_by_group.items():
        for i in range(len(values)):
            frames = (values[:i], values[: i + 1], values[i + 1 :])
            preceding, running, following = (
                [value for value in frame if value is not None] or [None]
                for frame in frames
            )
            expected.add(
                (group, i, preceding[-1], following[0], running[0], max(running), i + 1)
            )

    rows = [
        (group, *pair)
        for group, values in values_by_group.items()
        for pair in enumerate(values)
    ]
    df = cramped.createDataFrame(rows, "key string, place long, value long")
    oversized_df = ordering.find_oversized_groups(df, "key")
    assert {row.key for row in oversized_df.collect()} == {"hot", None, "sparse"}
    scanned_df = ordering.GroupOrdering(["key"], ["place"], oversized_df).scan(
        df,
        before=ordering.previous_non_null("value"),
        after=ordering.next_non_null("value"),
        first=ordering.running_first("value"),
        greatest=ordering.running_max("value"),
        number=ordering.position(),
    )
    result_columns = ["before", "after", "first", "greatest", "number"]
    assert (
        set(to_tuples(scanned_df.select("key", "place", *result_columns))) == expected
    )


def test_chained_scan_does_not_recompute_input(cramped):
    n_computed = cramped.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(batch.num_rows)
            yield batch

    df = cramped.range(100).selectExpr("if(id < 90, 0, id) AS key", "id")
    group_ordering = ordering.GroupOrdering(
        ["key"], ["id"], ordering.find_oversized_groups(df, "key")
    )
    first_df = group_ordering.scan(
        df.mapInArrow(count_rows, df.schema), place=ordering.position()
    )
    n_after_first_scan = n_computed.value
    second_df = group_ordering.scan(
        first_df, next_place=ordering.next_non_null("place")
    )
    assert n_computed.value == n_after_first_scan
    assert second_df.filter("next_place = place + 1").count() == 89


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, how):
    left_df = spark.range(6_000).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key", "id AS a"
    )
    right_df = spark.range(300).selectExpr("id % 70 AS key", "id AS b")
    condition = expr("(a + b) % 11 = 0")
    assert [
        row.key for row in joins.find_skewed_keys(left_df, ["key"], 512).collect()
    ] == [0]
    plain_df = left_df.join(
        right_df.toDF("other", "b"), expr("key = other") & condition, how
    )
    salted_df = joins.salted_join(left_df, right_df, ["key"], condition, how)
    assert sorted(to_tuples(salted_df)) == sorted(to_tuples(plain_df.drop("other")))


def test_broadcasts_only_below_size_threshold(cramped, monkeypatch, capsys):
    monkeypatch.setattr(joins, "_BROADCAST_BYTES", 1_000)
    for n_rows, is_broadcast in ((5, True), (500, False)):
        cramped.range(9).join(
            joins.broadcast_if_small(cramped.range(n_rows)), "id"
        ).explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_large_graph_is_split_into_bounded_shards(cramped):
    edges_df = cramped.range(400).selectExpr(
        "if(id < 5, 'small', 'large') AS graph", "id"
    )
    single_shard_df, multi_shard_df = assign_shards(edges_df, "graph", "id")
    assert to_tuples(single_shard_df.select("graph", "shard").distinct()) == [
        ("small", 0)
    ]
    assert multi_shard_df.count() == 395
    assert multi_shard_df.groupBy("shard").count().agg(F.max("count")).first()[0] <= 24


def test_connected_components_of_chain_and_star_across_shards(cramped):
    nodes = Random(0).sample(range(1_000), 402)
    chain = nodes[:250]
    star = nodes[250:400]
    pair = nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        tuple(pair),
        (-1, -1),
    ]
    edges_df = cramped.createDataFrame(edges, "from_node long, to_node long")
    edges_df = edges_df.withColumn("area", lit(0))
    components_df = (
        connected_components(edges_df).groupBy("component").agg(collect_list("node"))
    )
    assert sorted(sorted(row[1]) for row in components_df.collect()) == sorted(
        map(sorted, [chain, star, pair, [-1]])
    )


def test_shortest_paths_wait_for_future_departures_and_skip_past_ones(spark):
    edges = [
        ("a", "b", 5, 12),
        ("a", "c", 1, 9),
        ("b", "c", 0, 17),
        ("c", "d", 3, None),
        ("d", "e", 1, None),
    ]
    edges_df = spark.createDataFrame(
        edges, "from_node string, to_node string, cost long, departs long"
    )
    origins_df = spark.sql("SELECT 'f' AS feed_id, 'a' AS origin")
    costs_df = shortest_paths(
        edges_df.selectExpr("*", "'f' AS feed_id", "0 AS stretch"), origins_df, 10, 20
    )
    assert dict(to_tuples(costs_df.select("node", "cost"))) == {
        "a": 10,
        "b": 17,
        "c": 17,
        "d": 20,
    }


def test_sharding_by_area_reduces_search_iterations(cramped, monkeypatch):
    chain_df = cramped.range(24).selectExpr(
        "'f' AS feed_id",
        "string(id) AS from_node",
        "string(id + 1) AS to_node",
        "1L AS cost",
        "bigint(NULL) AS departs",
        "id AS stretch",
    )
    origins_df = cramped.sql("SELECT 'f' AS feed_id, '0' AS origin")
    original_search = paths._search
    search_calls = []

    def spy_search(*args):
        search_calls.append(args)
        return original_search(*args)

    monkeypatch.setattr(paths, "_search", spy_search)
    areas_df = chain_df.selectExpr("feed_id", "from_node", "stretch AS area")
    costs_df = shortest_paths(chain_df, origins_df, areas=lambda: areas_df).select(
        "node", "cost"
    )
    assert dict(to_tuples(costs_df)) == {str(i): i for i in range(25)}
    assert len(search_calls) == 4


@pytest.mark.parametrize("threshold", [0.1, 0.25, 0.6, 1.0])
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng = Random(0)
    sets = [{0, *rng.sample(range(30), rng.randint(0, 9))} for _ in range(70)]
    sets += sets[:5] * 2
    expected = [
        (
            "f",
            a,
            b,
            len(set_a & set_b),
            len(set_a | set_b),
            len(set_a & set_b) / len(set_a | set_b),
        )
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if len(set_a & set_b) / len(set_a | set_b) >= threshold
    ]
    members = [
        ("f", set_id, item) for set_id, items in enumerate(sets) for item in items
    ]
    members_df = spark.createDataFrame(
        members * 2, "feed_id string, set_id long, item long"
    )
    assert sorted(to_tuples(find_similar_sets(members_df, threshold))) == expected
