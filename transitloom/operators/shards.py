"""Partition a collection of graphs into shards that each fit in one task.

Most feeds have a small network that one task can process in memory in a single pass, whereas
iterative joins would shuffle it dozens of times. Networks with too many edges are split across
several shards, and only those use the iterative algorithms.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, expr, pmod, xxhash64

from transitloom.operators.joins import broadcast_if_small
from transitloom.session import rows_per_task


class ShardedGraphs(NamedTuple):
    """Graph edges with a ``shard`` column.

    Attributes:
        whole: The edges of graphs that fit in a single shard.
        split: The edges of graphs that span multiple shards, or None if there are none.
    """

    whole: DataFrame
    split: DataFrame | None


def assign_shards(edges: DataFrame, graph_key: str, *shard_by: str) -> ShardedGraphs:
    """Count each graph's edges and hash-partition large graphs into as many shards as they need.

    Args:
        edges: The edges to shard. Must be cheap to recompute.
        graph_key: The column that identifies the graph an edge belongs to.
        shard_by: Edges with equal values in these columns share a shard. Each such group must be
            small.
    """
    n_shards = ceil(count("*") / rows_per_task(edges.sparkSession))
    large_graphs = (
        edges.groupBy(graph_key).agg(n_shards.alias("n_shards")).filter("n_shards > 1")
    )
    default_shard = expr("0L")
    if large_graphs.isEmpty():
        return ShardedGraphs(edges.withColumn("shard", default_shard), None)
    large_graphs = broadcast_if_small(large_graphs)
    multi_shard = edges.join(large_graphs, graph_key).withColumn(
        "shard", pmod(xxhash64(*shard_by), "n_shards")
    )
    single_shard = edges.join(large_graphs, graph_key, "anti").withColumn(
        "shard", default_shard
    )
    return ShardedGraphs(single_shard, multi_shard.drop("n_shards"))
