"""An approximate k-nearest-neighbour graph, built with NN-descent and queried by beam search.

Based on Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic
Similarity Measures" (2011): a neighbour of a neighbour is likely to be a neighbour. In each
iteration every node acts as a *pivot* whose members (its forward and reverse neighbours) are
compared pairwise. Pivots are grouped into blocks, so a vector is shuffled to each block only once.

Nodes are hash-partitioned into *shards* of bounded size, and edges never cross shards. One task can
therefore run a search to completion, whereas a single global graph would need a shuffle per hop.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from transitloom.llm.tasks.descent import (
    MAX_DISTANCE,
    accept,
    deal_links,
    local_join,
    search_shard,
    build_pivot_members,
)
from transitloom.session import rows_per_task
from transitloom.storage.scratch import materialize, release

_NEIGHBOUR_LISTS_SCHEMA = "neighbours array<long>, distances array<int>"
_GRAPH_SCHEMA = (
    f"node long, code array<short>, {_NEIGHBOUR_LISTS_SCHEMA}, fresh array<boolean>"
)
_PARTITIONED_LINKS_SCHEMA = "shard long, block long, parcel binary"
_SEARCH_RESULTS_SCHEMA = "query long, distances array<int>, nodes array<long>"
_N_RANDOM_PIVOTS = 4
_BLOCKS_PER_SHARD = 8
# Searching one shard for one query costs about as much as processing this many rows.
_ROWS_PER_SEARCH = 2_000
_TASKS_PER_CORE = 3


@dataclass(frozen=True)
class NeighbourGraph:
    """A sharded graph index for approximate nearest neighbour search.

    Attributes:
        nodes: One row per ``node``, with its quantised vector (``code``) and adjacency list
            (``links``): its ``degree`` nearest neighbours within the shard, plus up to ``degree``
            reverse neighbours.
    """

    nodes: DataFrame
    n_shards: int
    degree: int

    def search(
        self, queries: DataFrame, width: int, limit: int | None = None
    ) -> DataFrame:
        """Return the approximate nearest ``nodes`` for each ``query``, sorted by distance.

        Every shard is searched, starting from a few fixed entry points and from the query's own
        node if present. Queries are grouped into blocks, and each shard is replicated per block.

        Args:
            queries: A unique ``query`` and its ``code``.
            width: Beam width within each shard.
            limit: Maximum number of nodes returned per query. Defaults to ``width``.
        """
        spark = queries.sparkSession
        limit = min(limit or width, width)
        queries = materialize(queries)
        n_full_tasks = queries.count() / rows_per_task(spark)
        blocks_for_cores = (
            _TASKS_PER_CORE * spark.sparkContext.defaultParallelism / self.n_shards
        )
        blocks_for_speed = min(n_full_tasks * _ROWS_PER_SEARCH, blocks_for_cores)
        n_blocks = math.ceil(max(blocks_for_speed, n_full_tasks * limit)) or 1
        query_replicas = queries.select(
            "*", _explode_replicas("shard", self.n_shards), _block("query", n_blocks)
        )
        shard_replicas = self.nodes.select(
            "*", _shard_id(self.n_shards), _explode_replicas("block", n_blocks)
        )
        cogrouped = query_replicas.groupBy("shard", "block").cogroup(
            shard_replicas.groupBy("shard", "block")
        )
        sorted_candidates = (
            "sort_array(flatten(collect_list(arrays_zip(distances, nodes))))"
        )
        return (
            cogrouped.applyInArrow(
                partial(search_shard, width=width, limit=limit), _SEARCH_RESULTS_SCHEMA
            )
            .groupBy("query")
            .agg(expr(f"slice({sorted_candidates}.nodes, 1, {limit}) AS nodes"))
        )


def build_graph(
    points: DataFrame,
    degree: int = 24,
    min_change: float = 0.2,
    shard_size: int = 125_000,
) -> NeighbourGraph:
    """Build the index, initialising it with the nearest neighbours within random groups.

    Args:
        points: A unique ``node`` and its ``code``.
        min_change: Convergence threshold. NN-descent stops once an iteration replaces at most this
            fraction of the edges, since search only needs approximate neighbours.
        shard_size: Approximate maximum number of nodes whose codes and edges one task holds.
    """
    array_types = {
        "neighbours": "array<long>",
        "distances": "array<int>",
        "fresh": "array<boolean>",
    }
    graph = materialize(
        points.withColumns(
            {name: array().cast(array_types[name]) for name in array_types}
        )
    )
    n_nodes = graph.count()
    n_shards = math.ceil(n_nodes / shard_size) or 1
    graph = _merge_proposals(
        graph,
        _propose_random_candidates(graph, n_nodes, degree, n_shards),
        degree,
        n_shards,
    )
    n_new_edges = expr("coalesce(sum(size(array_remove(fresh, false))), 0)")
    while graph.agg(n_new_edges).first()[0] > min_change * n_nodes * degree:
        graph = _merge_proposals(
            graph,
            _propose_neighbour_candidates(graph, degree, n_shards),
            degree,
            n_shards,
        )
    adjacency = (
        _build_pivot_memberships(graph, degree)
        .groupBy(col("pivot").alias("owner"))
        .agg(collect_set("node").alias("links"))
    )
    nodes = graph.join(adjacency, expr("node = owner"), "left")
    nodes = materialize(
        nodes.selectExpr("node", "code", "coalesce(links, array()) AS links")
    )
    release(graph)
    return NeighbourGraph(nodes, n_shards, degree)


def _build_pivot_memberships(graph: DataFrame, degree: int) -> DataFrame:
    """Pair each ``pivot`` with its member nodes, keeping only the nearest reverse neighbours."""
    edges = graph.select("node", inline(arrays_zip("neighbours", "distances")))
    distance_window = Window.partitionBy("neighbours").orderBy("distances", "node")
    incoming = edges.withColumn("rank", row_number().over(distance_window)).filter(
        f"rank <= {degree}"
    )
    outgoing = edges.selectExpr("neighbours AS node", "node AS pivot")
    return incoming.selectExpr("node", "neighbours AS pivot").unionByName(outgoing)


def _propose_random_candidates(
    graph: DataFrame, n_nodes: int, degree: int, n_shards: int
) -> DataFrame:
    """Return each node's nearest candidates from a few random groups within its shard."""
    n_groups = math.ceil(n_nodes / n_shards / (2 * degree)) or 1
    group_offset = _shard_id(n_shards) * n_groups
    group_ids = (
        (group_offset + pmod(xxhash64("node", lit(seed)), n_groups)) * _N_RANDOM_PIVOTS
        + seed
        for seed in range(_N_RANDOM_PIVOTS)
    )
    return (
        graph.select("node", explode(array(*group_ids)).alias("pivot"))
        .groupBy("node", _block("pivot", n_shards * _BLOCKS_PER_SHARD))
        .agg(collect_list("pivot").alias("pivots"), expr("collect_list(true) AS fresh"))
        .join(graph.selectExpr("node", "code", f"{MAX_DISTANCE} AS bound"), "node")
        .groupBy("block")
        .applyInArrow(
            lambda members: local_join(members, degree),
            f"node long, {_NEIGHBOUR_LISTS_SCHEMA}",
        )
    )


def _propose_neighbour_candidates(
    graph: DataFrame, degree: int, n_shards: int
) -> DataFrame:
    """Return each node's nearest candidates among the nodes that share a pivot with it."""

    def propose_candidates(block: pa.Table) -> pa.Table:
        return local_join(build_pivot_members(block, degree, _BLOCKS_PER_SHARD), degree)

    return (
        graph.selectExpr(
            "*", f"coalesce(get(distances, {degree - 1}), {MAX_DISTANCE}) AS bound"
        )
        .withColumn("shard", _shard_id(n_shards))
        .mapInArrow(
            partial(deal_links, n_blocks=_BLOCKS_PER_SHARD), _PARTITIONED_LINKS_SCHEMA
        )
        .groupBy("shard", "block")
        .applyInArrow(propose_candidates, f"node long, {_NEIGHBOUR_LISTS_SCHEMA}")
    )


def _merge_proposals(
    graph: DataFrame, proposals: DataFrame, degree: int, n_shards: int
) -> DataFrame:
    """Merge the nearest candidates into each node's neighbour list and release the old graph."""
    block = _block("node", n_shards * _BLOCKS_PER_SHARD)
    current, proposed = (
        df.select("*", block).groupBy("block") for df in (graph, proposals)
    )
    merged = materialize(
        current.cogroup(proposed).applyInArrow(
            partial(accept, degree=degree), _GRAPH_SCHEMA
        )
    )
    release(graph)
    return merged


def _shard_id(n_shards: int) -> Column:
    return pmod(xxhash64("node"), n_shards).alias("shard")


def _block(column: str, n_blocks: int) -> Column:
    return pmod(xxhash64(column), n_blocks).alias("block")


def _explode_replicas(name: str, n_replicas: int) -> Column:
    return expr(f"explode(sequence(0L, {n_replicas - 1}L)) AS {name}")
