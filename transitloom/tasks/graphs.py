"""Graph algorithms for a single shard. Edges (links) are rows with ``from_node``, ``to_node``."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Origins are searched in batches, sized so that batch size * shard rows stays within this limit.
_CELLS_PER_SEARCH = 2**21


class _AdjacencyList(NamedTuple):
    """Edges sorted by source node (CSR layout). A node's out-edges start at ``first[node]``."""

    first: np.ndarray
    head: np.ndarray
    departs: np.ndarray
    cost: np.ndarray


def merge_linked(links: pa.Table) -> pa.Table:
    """Label each ``node`` with the smallest node in its connected component, as ``root``."""
    nodes, src, dst = _index_nodes(links)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        endpoint_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"node": nodes, "root": nodes.take(root)})


def compute_page_rank(links: pa.Table, damping: float, n_iterations: int) -> pa.Table:
    """Compute the PageRank ``score`` of each ``node`` in one complete feed, by edge ``weight``."""
    nodes, src, dst = _index_nodes(links)
    is_edge = dst >= 0
    src = src[is_edge]
    dst = dst[is_edge]
    weight = links["weight"].to_numpy()[is_edge]
    n_nodes = len(nodes)
    out_weight = np.bincount(src, weight, n_nodes)
    transition_prob = weight / out_weight[src]
    score = np.full(n_nodes, 1 / n_nodes)
    for _ in range(n_iterations):
        incoming_score = np.bincount(dst, score[src] * transition_prob, n_nodes)
        dangling_score = score[out_weight == 0].sum() / n_nodes
        score = (1 - damping) / n_nodes + damping * (incoming_score + dangling_score)
    feed_ids = pa.repeat(links["feed_id"][0], n_nodes)
    return pa.table({"feed_id": feed_ids, "node": nodes, "score": score})


def search_shortest_paths(shard: pa.Table, limit: float) -> Iterator[pa.RecordBatch]:
    """Yield the minimum ``cost`` from each ``origin`` to each reachable ``node`` in the shard.

    A row with an ``origin`` seeds the search: that origin has reached ``from_node`` at ``cost``.
    All other rows are edges. An edge with a ``departs`` time is usable only if its source node is
    reached by then, and is traversed at that time.
    """
    nodes, src, dst = _index_nodes(shard)
    n_nodes, is_seed = len(nodes), dst < 0
    departs, cost = (
        shard[name].to_numpy().astype(float) for name in ("departs", "cost")
    )
    edge_idx = np.flatnonzero(~is_seed)[np.argsort(src[~is_seed])]
    offsets = np.searchsorted(src[edge_idx], np.arange(n_nodes + 1))
    adjacency = _AdjacencyList(
        offsets, dst[edge_idx], departs[edge_idx], cost[edge_idx]
    )

    origins = shard["origin"].filter(is_seed).combine_chunks().dictionary_encode()
    batch_size = min(
        len(origins.dictionary), max(1, _CELLS_PER_SEARCH // shard.num_rows)
    )
    batch_ids, index_in_batch = np.divmod(
        origins.indices.to_numpy().astype(np.int64), batch_size
    )
    seed_cells = index_in_batch * n_nodes + src[is_seed]
    seed_costs = cost[is_seed]
    min_cost = np.full(batch_size * n_nodes, limit + 1.0)
    for batch_id in np.unique(batch_ids):
        min_cost[seed_cells[batch_ids == batch_id]] = seed_costs[batch_ids == batch_id]
        cells = _relax_edges(min_cost, seed_cells[batch_ids == batch_id], adjacency)
        yield pa.record_batch(
            {
                "feed_id": pa.repeat(shard["feed_id"][0], len(cells)),
                "origin": origins.dictionary.take(
                    batch_id * batch_size + cells // n_nodes
                ),
                "node": nodes.take(cells % n_nodes),
                "cost": min_cost[cells].astype(np.int64),
            }
        )
        min_cost[cells] = limit + 1


def _relax_edges(
    min_cost: np.ndarray, frontier: np.ndarray, adjacency: _AdjacencyList
) -> np.ndarray:
    """Relax the frontier's out-edges until convergence and return all cells reached.

    Each cell of ``min_cost`` holds the lowest known cost for one (origin, node) pair and is
    updated in place.
    """
    reached = [frontier]
    while len(frontier):
        node = frontier % (len(adjacency.first) - 1)
        out_degree = adjacency.first[node + 1] - adjacency.first[node]
        edge_offset = adjacency.first[node + 1] - np.cumsum(out_degree)
        edge_idx = np.arange(out_degree.sum()) + np.repeat(edge_offset, out_degree)
        target = np.repeat(frontier - node, out_degree) + adjacency.head[edge_idx]
        src_cost = np.repeat(min_cost[frontier], out_degree)
        departure = np.where(
            np.isnan(adjacency.departs[edge_idx]), src_cost, adjacency.departs[edge_idx]
        )
        new_cost = departure + adjacency.cost[edge_idx]
        is_better = (departure >= src_cost) & (new_cost < min_cost[target])
        np.minimum.at(min_cost, target[is_better], new_cost[is_better])
        frontier = _sorted_unique(target[is_better])
        reached.append(frontier)
    return _sorted_unique(np.concatenate(reached))


def _sorted_unique(cells: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is much faster here than the hash table in ``np.unique``."""
    cells = np.sort(cells)
    return cells[np.diff(cells, prepend=-1) > 0]


def _index_nodes(links: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted nodes and each edge's source and destination indices (-1 for null)."""
    endpoints = links["from_node"], links["to_node"]
    nodes = (
        pa.chunked_array([*endpoints[0].chunks, *endpoints[1].chunks])
        .unique()
        .drop_null()
        .sort()
    )
    src, dst = (
        pc.index_in(endpoint, nodes).fill_null(-1).to_numpy() for endpoint in endpoints
    )
    return nodes, src, dst
