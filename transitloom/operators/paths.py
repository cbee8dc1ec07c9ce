"""Shortest paths within each feed, over static or timetabled edges.

Each task runs a complete search of one shard for a batch of origins. For a single-shard feed, that
is the final result. Larger feeds are partitioned by area, so that most transfers stay within a
shard. The shards then exchange results and search again until no cost improves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile_approx

from transitloom.operators.joins import (
    broadcast_if_small,
    force_shuffle_join,
    union_all,
)
from transitloom.operators.ordering import (
    GroupOrdering,
    find_oversized_groups,
    running_sum,
)
from transitloom.operators.shards import assign_shards
from transitloom.session import num_shuffle_partitions, rows_per_task
from transitloom.storage.scratch import materialize, release
from transitloom.tasks.graphs import search_shortest_paths

_SHARD_KEY = ["feed_id", "shard"]
_PATH_KEY = ["feed_id", "origin", "node"]
# Replicate a shard once per this many starts, up to _TYPICAL_REPLICAS unless memory requires more.
_ORIGINS_PER_TASK = 250
_TYPICAL_REPLICAS = 16
_MAX_DELTA_TABLES = 8


def shortest_paths(
    links: DataFrame,
    origins: DataFrame,
    start_cost: int = 0,
    limit: float = math.inf,
    areas: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Return the minimum ``cost`` from each ``origin`` to each reachable ``node``, including itself.

    Args:
        links: Edges with ``feed_id``, ``from_node``, ``to_node``, a non-negative integer ``cost``,
            ``departs`` and ``stretch``. Must be cheap to recompute. An edge with a non-null
            ``departs`` can only be taken at that cumulative cost, so earlier arrivals wait for it.
            Edges with the same ``stretch`` stay in one shard.
        origins: Distinct rows of ``feed_id`` and ``origin``.
        limit: The maximum cost. Nodes beyond it are treated as unreachable.
        areas: Returns ``feed_id``, ``from_node`` and a numeric ``area`` that is similar for nearby
            nodes. Called only if a feed is large, and affects performance but not the result.
    """
    starts = origins.selectExpr(
        "feed_id", "origin", "origin AS node", f"{start_cost}L AS cost"
    )
    single_shard, multi_shard = assign_shards(links, "feed_id", "stretch")
    results = [_search(single_shard, starts.withColumn("shard", expr("0L")), limit)]
    if multi_shard is not None:
        multi_shard = (
            multi_shard if areas is None else _shard_by_area(multi_shard, areas())
        )
        results.append(_search_across_shards(materialize(multi_shard), starts, limit))
    return starts.unionByName(union_all(results).filter("node != origin"))


def _shard_by_area(links: DataFrame, areas: DataFrame) -> DataFrame:
    """Reassign edges to shards in ``area`` order, keeping each ``stretch`` in a single shard."""
    stretch_key = ["feed_id", "stretch"]
    stretch_stats = materialize(
        links.join(force_shuffle_join(areas), ["feed_id", "from_node"], "left")
        .groupBy(*stretch_key)
        .agg(
            count("*").alias("n_links"),
            percentile_approx("area", 0.5, 10).alias("area"),
        )
    )
    area_ordering = GroupOrdering(
        ["feed_id"],
        ["area", "stretch"],
        find_oversized_groups(stretch_stats, "feed_id"),
    )
    shard_assignments = area_ordering.scan(
        stretch_stats, n_so_far=running_sum("n_links")
    ).selectExpr(
        *stretch_key,
        f"(n_so_far - n_links) DIV {rows_per_task(links.sparkSession)} AS shard",
    )
    return links.drop("shard").join(force_shuffle_join(shard_assignments), stretch_key)


def _search_across_shards(
    links: DataFrame, starts: DataFrame, limit: float
) -> DataFrame:
    """Search until convergence, storing only improved costs and compacting them periodically."""
    shard_nodes = materialize(
        links.selectExpr(*_SHARD_KEY, "from_node AS node").distinct()
    )
    deltas = [
        materialize(
            starts.join(force_shuffle_join(shard_nodes), ["feed_id", "node"], "semi")
        )
    ]
    is_dominated = " AND ".join(
        [*(f"{key} = known_{key}" for key in _PATH_KEY), "known_cost <= cost"]
    )
    while not deltas[-1].isEmpty():
        if len(deltas) > _MAX_DELTA_TABLES:
            compacted = materialize(_min_cost_per_node(union_all(deltas[:-1])))
            release(*deltas[:-1])
            deltas = [compacted, deltas[-1]]
        frontier = materialize(
            deltas[-1].join(force_shuffle_join(shard_nodes), ["feed_id", "node"])
        )
        active_links = links.join(
            broadcast_if_small(frontier.select(*_SHARD_KEY).distinct()), _SHARD_KEY
        )
        known_costs = union_all(deltas).selectExpr(
            *(f"{name} AS known_{name}" for name in starts.columns)
        )
        candidates = _min_cost_per_node(_search(active_links, frontier, limit))
        deltas.append(
            materialize(
                candidates.join(
                    force_shuffle_join(known_costs), expr(is_dominated), "anti"
                )
            )
        )
        release(frontier)
    release(links, shard_nodes)
    return _min_cost_per_node(union_all(deltas))


def _min_cost_per_node(costs: DataFrame) -> DataFrame:
    return costs.groupBy(*_PATH_KEY).agg(F.min("cost").alias("cost"))


def _search(links: DataFrame, starts: DataFrame, limit: float) -> DataFrame:
    """Search each shard that has start nodes, replicating shards with many of them across tasks."""
    spark = links.sparkSession
    tasks_for_speed = f"least(count(*) / {_ORIGINS_PER_TASK}, {_TYPICAL_REPLICAS})"
    tasks_for_memory = f"count(*) / {rows_per_task(spark)}"
    task_counts = starts.groupBy(*_SHARD_KEY).agg(
        expr(f"ceil(greatest({tasks_for_speed}, {tasks_for_memory})) AS n_tasks")
    )
    assigned_starts = starts.join(task_counts, _SHARD_KEY).selectExpr(
        *_SHARD_KEY,
        "pmod(xxhash64(origin), n_tasks) AS task",
        "origin",
        "node AS from_node",
        "cost",
    )
    tasks = assigned_starts.select(*_SHARD_KEY, "task").distinct()
    task_inputs = (
        links.drop("stretch")
        .join(tasks, _SHARD_KEY)
        .unionByName(assigned_starts, allowMissingColumns=True)
    )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from search_shortest_paths(pa.Table.from_batches(batches), limit)

    # The search is expensive relative to its input size, so partition explicitly to avoid adaptive
    # coalescing and to place the replicas of a shard in different partitions.
    n_partitions = num_shuffle_partitions(spark)
    partition_id = expr(
        f"int(pmod(hash(feed_id) + shard * {_TYPICAL_REPLICAS + 1} + task, {n_partitions}))"
    )
    return (
        task_inputs.withColumn("lane", partition_id)
        .repartitionById(n_partitions, "lane")
        .groupBy("lane", *_SHARD_KEY, "task")
        .applyInArrow(
            search_shard, "feed_id string, origin string, node string, cost bigint"
        )
    )
