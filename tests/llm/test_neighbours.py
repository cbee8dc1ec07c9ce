"""Test graph-based approximate nearest neighbour search against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.comparison import to_tuples
from transitloom.llm.neighbour_graph import build_graph
from transitloom.llm.neighbours import nearest_neighbours
from transitloom.llm.queries import similar_vectors
from transitloom.llm.tasks.descent import QUANTISED_NORM
from transitloom.session import ROWS_PER_TASK

SCHEMA = "vec_id long, embedding array<float>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_search_has_high_recall_and_exact_scores(spark, large_sample):
    table = pq.read_table(f"{large_sample}/embeddings.parquet").sort_by("vec_id")
    unit_vectors = unit(np.array(table["embedding"].to_pylist()))
    similarities = unit_vectors @ unit_vectors.T - 9 * np.eye(len(table))
    results = sorted(to_tuples(similar_vectors(spark, large_sample)))
    query_ids = range(0, len(table), 50)
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    exact_scores = [similarities[row[0], row[2]] for row in results]
    assert [row[3] for row in results] == pytest.approx(exact_scores, rel=1e-12)
    ground_truth = {
        (query_id, neighbour_id)
        for query_id in query_ids
        for neighbour_id in np.argsort(-similarities[query_id])[:5]
    }
    assert len(ground_truth & {(row[0], row[2]) for row in results}) >= 0.95 * len(
        ground_truth
    )


def test_nn_descent_finds_true_neighbours_and_both_search_modes_agree(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, 10_000)
    codes = np.rint(
        unit(np.random.default_rng(0).normal(size=(600, 6))) * QUANTISED_NORM
    ).astype(int)
    points_df = session.createDataFrame(
        [*enumerate(codes.tolist())], "node long, code array<short>"
    )
    graph = build_graph(points_df, degree=8, min_change=0.005)
    true_neighbours = (
        ((codes[:, None] - codes) ** 2).sum(axis=2).argsort(axis=1)[:, 1:9]
    )
    n_found = sum(
        len(set(row.links) & set(true_neighbours[row.node]))
        for row in graph.nodes.collect()
    )
    assert n_found >= 0.97 * true_neighbours.size

    queries_df = points_df.filter("node < 30").selectExpr(
        "-1 - node AS query", "reverse(code) AS code"
    )
    single_pass_results = dict(to_tuples(graph.search(queries_df, width=20)))
    session.conf.set(ROWS_PER_TASK, 2_000)
    assert dict(to_tuples(graph.search(queries_df, width=20))) == single_pass_results
    expected_nearest = [
        ((codes - codes[i][::-1]) ** 2).sum(axis=1).argmin() for i in range(30)
    ]
    assert [single_pass_results[-1 - i][0] for i in range(30)] == expected_nearest


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [(vec_id, [1.0, 0.0]) for vec_id in range(10, 400)]
    rows += [(500, [0.0, 2.0])] * 2 + [
        (501, [3.0, 4.0]),
        (501, [4.0, 3.0]),
        (None, [0.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows + list(enumerate(invalid_vectors)), SCHEMA)
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 11 OR vec_id IN (399, 500)"), k=2
    )
    assert sorted(to_tuples(result_df)) == [
        (10, 1, 11, 1.0),
        (10, 2, 12, 1.0),
        (399, 1, 10, 1.0),
        (399, 2, 11, 1.0),
        (500, 1, 501, 0.8),
        (500, 2, 10, 0.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_query_without_candidates_returns_no_rows(spark, rows):
    vectors_df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    assert nearest_neighbours(vectors_df, vectors_df).isEmpty()


def test_sharded_graph_is_searched_in_single_pass(spark, capsys):
    codes = np.rint(
        unit(np.random.default_rng(1).normal(size=(900, 6))) * QUANTISED_NORM
    ).astype(int)
    points_df = spark.createDataFrame(
        [*enumerate(codes.tolist())], "node long, code array<short>"
    )
    graph = build_graph(points_df, degree=8, shard_size=250)
    assert (graph.n_shards, graph.nodes.count()) == (4, 900)

    result_df = graph.search(
        points_df.filter("node < 30").toDF("query", "code"), width=20, limit=5
    )
    distances = ((codes[:30, None] - codes) ** 2).sum(axis=2)
    assert dict(to_tuples(result_df)) == dict(
        enumerate(distances.argsort(kind="stable")[:, :5].tolist())
    )
    result_df.select("nodes").explain()
    assert capsys.readouterr().out.count("FlatMapCoGroupsInArrow") == 1
