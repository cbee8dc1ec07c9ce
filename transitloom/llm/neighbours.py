"""Approximate nearest neighbour search by cosine similarity, with a recall check."""

from __future__ import annotations

import logging
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    lit,
    rint,
    row_number,
    size,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from transitloom.llm.neighbour_graph import NeighbourGraph, build_graph
from transitloom.llm.tasks.descent import QUANTISED_NORM, exact_scores
from transitloom.storage.scratch import materialize, short_lived_scratch

log = logging.getLogger(__name__)

_RECALL_SAMPLE_SIZE = 256
_MAX_BEAM_EXPANSIONS = 4
# Quantisation is lossy, so fetch extra candidates and rerank them by exact score.
_RERANK_FACTOR = 4
_TIE_TOLERANCE = 1e-12


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    width: int = 256,
    min_recall: float = 0.95,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top k.

    The score is the cosine similarity of the original vectors in double precision. Ties are broken
    by the smaller id, and a query never matches its own id. All vectors are indexed, with identical
    vectors sharing one node.

    Recall is measured against a brute-force search on a sample of the queries. While it is below
    ``min_recall``, the sample is retried with double the beam width, up to four times. The final
    recall is logged, and all queries are then searched once with that beam width.

    Rows are dropped if the id or vector is null, or if the vector is zero, contains a null or
    non-finite value, or differs from the most common dimension. Rows are deduplicated. If an id has
    several vectors, its highest score is used. Other columns are ignored.

    Args:
        vectors: A long ``vec_id`` and an ``embedding``.
        queries: The same columns as ``vectors``. The rows need not be present in ``vectors``.
    """
    length_counts = (
        vectors.groupBy(size("embedding").alias("length")).count().filter("length > 0")
    )
    dimension, _ = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
    with short_lived_scratch(vectors.sparkSession) as keep_result:
        # Only the first k ids of identical vectors can rank. Keep one more in case it is the query.
        vector_df = materialize(
            _top_n_per_group(
                _prepare_vectors(vectors, dimension), k + 1, "node", "vec_id"
            )
        )
        query_df = materialize(_prepare_vectors(queries, dimension))
        graph = build_graph(
            vector_df.filter("rank = 1").select("node", _quantise_vector())
        )
        ground_truth = _compute_exact_top_scores(vector_df, query_df, k)
        sample_df = query_df.filter(col("vec_id").isin(list(ground_truth)))
        for attempt in range(_MAX_BEAM_EXPANSIONS + 1):
            beam_width = max(width, k + 1) << attempt
            results = materialize(
                _search_and_rerank(graph, vector_df, sample_df, k, beam_width)
            )
            if (recall := _compute_recall(results, ground_truth)) >= min_recall:
                break
        level = logging.INFO if recall >= min_recall else logging.WARNING
        log.log(
            level, "The recall of %d audited queries is %.3f", len(ground_truth), recall
        )
        return keep_result(
            results
            if query_df.count() <= _RECALL_SAMPLE_SIZE
            else _search_and_rerank(graph, vector_df, query_df, k, beam_width)
        )


def _prepare_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    """Return ``vec_id``, ``vector``, ``norm`` and ``node`` for the valid, deduplicated rows."""
    vector = col("embedding").cast("array<double>")
    return (
        vectors.filter(size("embedding") == dimension)
        .select(col("vec_id").cast("long"), vector.alias("vector"))
        .distinct()
        .withColumns(
            {"norm": sqrt(_dot_product("vector", "vector")), "node": xxhash64("vector")}
        )
        .filter("vec_id IS NOT NULL AND norm > 0 AND norm < double('infinity')")
    )


def _search_and_rerank(
    graph: NeighbourGraph, vector_df: DataFrame, query_df: DataFrame, k: int, width: int
) -> DataFrame:
    """Search once per distinct query vector, then rerank the candidates by exact score."""
    distinct_queries = query_df.dropDuplicates(["node"]).select(
        col("node").alias("query"), _quantise_vector()
    )
    nearest = graph.search(distinct_queries, width, _RERANK_FACTOR * k)
    candidates = nearest.selectExpr("query", "explode(nodes) AS node")
    renamed_queries = query_df.withColumnsRenamed(
        {"vec_id": "query_id", "node": "query", "vector": "aim", "norm": "size"}
    )
    scores = (
        renamed_queries.join(candidates, "query")
        .join(vector_df, "node")
        .filter("vec_id != query_id")
        .groupBy("query_id", "vec_id")
        .agg(
            F.max(_dot_product("aim", "vector") / (col("size") * col("norm"))).alias(
                "score"
            )
        )
    )
    ranked = _top_n_per_group(scores, k, "query_id", desc("score"), "vec_id")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _compute_exact_top_scores(
    vector_df: DataFrame, query_df: DataFrame, k: int
) -> dict[int, list[float]]:
    """Compute the exact top-k scores for a bounded sample of queries in one full scan."""
    sample = query_df.orderBy(xxhash64("vec_id")).take(_RECALL_SAMPLE_SIZE)
    query_ids = np.array([row.vec_id for row in sample], np.int64)
    unit_vectors = np.array([np.divide(row.vector, row.norm) for row in sample])
    scores = vector_df.select("vec_id", "vector", "norm").mapInArrow(
        partial(exact_scores, query_ids=query_ids, directions=unit_vectors, k=k),
        "query_id long, score double",
    )
    top_scores = _top_n_per_group(scores, k, "query_id", desc("score"))
    return (
        dict(top_scores.groupBy("query_id").agg(collect_list("score")).collect())
        if sample
        else {}
    )


def _compute_recall(results: DataFrame, ground_truth: dict[int, list[float]]) -> float:
    sample_rows = results.filter(col("query_id").isin(list(ground_truth))).collect()
    n_hits = sum(
        row.score >= min(ground_truth[row.query_id]) - _TIE_TOLERANCE
        for row in sample_rows
    )
    return n_hits / sum(map(len, ground_truth.values())) if ground_truth else 1.0


def _top_n_per_group(
    df: DataFrame, limit: int, group_col: str, *order: Column | str
) -> DataFrame:
    """Return the top rows per group with their ``rank``. Tasks apply the limit before shuffling."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def _quantise_vector() -> Column:
    scaled = transform("vector", lambda x: rint(x / col("norm") * QUANTISED_NORM))
    return scaled.cast("array<short>").alias("code")


def _dot_product(left: str, right: str) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
