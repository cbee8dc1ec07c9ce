"""Connected components for graphs of any size and diameter.

Each shard first computes its local components. The remaining edges connect components in
different shards. These are merged with the randomised contraction of Bögeholz, Brand and Todor,
"In-database Connected Component Analysis" (2020), which takes a logarithmic number of steps and
uses only aggregations and joins, so it is safe for high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, expr, least

from transitloom.operators.shards import assign_shards
from transitloom.storage.scratch import materialize, release
from transitloom.tasks.graphs import merge_linked


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, an arbitrary member's ID.

    Args:
        edges: Distinct rows of ``from_node``, ``to_node`` and ``area``. Must be cheap to recompute.
            The area is only a locality hint about which edges are likely to share a node.
    """
    single_shard, multi_shard = assign_shards(edges, "area", "from_node", "to_node")
    shards = (
        single_shard if multi_shard is None else single_shard.unionByName(multi_shard)
    )
    schema = edges.selectExpr("from_node AS node", "from_node AS root").schema
    local_roots = materialize(
        shards.groupBy("area", "shard").applyInArrow(merge_linked, schema)
    )
    labels = local_roots.groupBy("node").agg(F.min("root").alias("component"))
    cross_shard_edges = local_roots.join(labels, "node").selectExpr(
        "root AS from_node", "component AS to_node"
    )
    return _merge_components(labels, _stored(cross_shard_edges), step=0)


def _merge_components(labels: DataFrame, edges: DataFrame, step: int) -> DataFrame:
    """Recursively merge the components in ``labels`` that the materialized edges connect."""
    if edges.isEmpty():
        return labels
    # Each node's representative is the node with the lowest hash among itself and its neighbours.
    priority_sql = "struct(xxhash64({end}, {step}) AS number, {end} AS node)"
    min_endpoint = least(
        *(expr(priority_sql.format(end=end, step=step)) for end in edges.columns)
    )
    representatives = materialize(
        edges.select(
            explode(array(*edges.columns)).alias("node"), min_endpoint.alias("winner")
        )
        .groupBy("node")
        .agg(F.min("winner")["node"].alias("component"))
    )
    contracted = _stored(
        _relabel_nodes(
            _relabel_nodes(edges, "from_node", representatives),
            "to_node",
            representatives,
        )
    )
    release(edges)
    return _relabel_nodes(
        labels, "component", _merge_components(representatives, contracted, step + 1)
    )


def _stored(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("from_node != to_node").distinct())


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.selectExpr(f"node AS {column}", "component AS new_name")
    relabelled = df.join(mapping, column, "left").withColumn(
        column, coalesce("new_name", column)
    )
    return relabelled.select(*df.columns)
