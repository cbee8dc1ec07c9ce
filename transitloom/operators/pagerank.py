"""Weighted PageRank within each feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from transitloom.operators.joins import broadcast_if_small, force_shuffle_join
from transitloom.operators.shards import assign_shards
from transitloom.storage.scratch import materialize, release
from transitloom.tasks.graphs import compute_page_rank

_NODE_KEY = ["feed_id", "node"]


def page_rank(edges: DataFrame, damping: float, n_iterations: int) -> DataFrame:
    """Return the ``score`` of every ``node`` after a fixed number of iterations.

    Each feed's scores sum to 1. A dangling node distributes its score evenly across its feed.

    Args:
        edges: ``feed_id``, ``from_node``, ``to_node`` and ``weight``. Must be cheap to recompute.
            Every node must appear as a ``from_node``, with a null ``to_node`` if necessary.
    """
    single_shard, multi_shard = assign_shards(edges, "feed_id", "from_node", "to_node")
    scores = single_shard.groupBy("feed_id").applyInArrow(
        lambda feed_edges: compute_page_rank(feed_edges, damping, n_iterations),
        "feed_id string, node string, score double",
    )
    return (
        scores
        if multi_shard is None
        else scores.unionByName(
            _page_rank_with_joins(multi_shard, damping, n_iterations)
        )
    )


def _page_rank_with_joins(
    edges: DataFrame, damping: float, n_iterations: int
) -> DataFrame:
    edges = edges.withColumnRenamed("from_node", "node")
    out_weights = edges.groupBy(*_NODE_KEY).agg(
        expr("sum(if(to_node IS NULL, 0, weight)) AS total")
    )
    node_counts = out_weights.groupBy("feed_id").agg(count("*").alias("n_nodes"))
    nodes = materialize(
        out_weights.join(broadcast_if_small(node_counts), "feed_id").drop("total")
    )
    # A dangling node sends its entire score to the null node, which represents the whole feed.
    transition_probs = materialize(
        edges.join(force_shuffle_join(out_weights), _NODE_KEY)
        .filter("to_node IS NOT NULL OR total = 0")
        .selectExpr(
            *_NODE_KEY, "to_node", "coalesce(try_divide(weight, total), 1) AS share"
        )
    )
    teleport_score = (1 - damping) / col("n_nodes")
    propagated_score = damping * expr(
        "coalesce(received, 0) + coalesce(spread, 0) / n_nodes"
    )

    scores = nodes.selectExpr(*_NODE_KEY, "1 / n_nodes AS score")
    to_release: list[DataFrame] = []
    for _ in range(n_iterations):
        contributions = materialize(
            scores.join(force_shuffle_join(transition_probs), _NODE_KEY)
            .groupBy("feed_id", col("to_node").alias("node"))
            .agg(expr("sum(score * share) AS received"))
        )
        release(*to_release)
        to_release = [contributions]
        dangling_mass = contributions.filter("node IS NULL").selectExpr(
            "feed_id", "received AS spread"
        )
        scores = (
            nodes.join(dangling_mass, "feed_id", "left")
            .join(force_shuffle_join(contributions), _NODE_KEY, "left")
            .select(*_NODE_KEY, (teleport_score + propagated_score).alias("score"))
        )
    return scores
