"""NumPy kernels for NN-descent and greedy graph search, applied to one graph block at a time.

A vector's *code* is its direction quantised to 16-bit integers. Squared distances between codes
rank pairs like cosine distance, and are exact integers, so they are deterministic across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from transitloom.llm.tasks.arrays import (
    flatten,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    scale_to_range,
    iter_sorted_groups,
    spans,
)

# Dot products of codes with this norm stay below 2**24, so they are exact in float32.
QUANTISED_NORM = 4000
MAX_DISTANCE = 2**27

_PAIRS_PER_STEP = 2**19
_MAX_PENDING_PAIRS = 2**22
_N_ENTRY_POINTS = 32


def deal_links(
    batches: Iterable[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Replicate each node to every ``block`` of its ``shard``, with its edges incident to that block.

    Nodes are serialised in bulk into a binary ``parcel`` to avoid per-element shuffle overhead.
    """
    for rows in (
        group for batch in batches for group in iter_sorted_groups([batch], "shard")
    ):
        neighbours, offsets = flatten(rows["neighbours"])
        edges = {
            name: flatten(rows[name])[0]
            for name in ("neighbours", "distances", "fresh")
        }
        owner = offsets_to_segment_ids(offsets)
        shard = rows["shard"][0].as_py()
        endpoint_blocks = _assign_blocks(rows["node"].to_numpy(), n_blocks)[
            owner
        ], _assign_blocks(neighbours, n_blocks)
        for block in range(n_blocks):
            is_incident = (endpoint_blocks[0] == block) | (endpoint_blocks[1] == block)
            offsets = lengths_to_offsets(
                np.bincount(owner[is_incident], minlength=len(rows))
            )
            columns = {name: rows[name] for name in ("node", "code", "bound")}
            columns |= {
                name: to_list_array(values[is_incident], offsets)
                for name, values in edges.items()
            }
            payload = _serialise_rows(pa.table(columns))
            yield pa.record_batch(
                {"shard": [shard], "block": [block], "parcel": [payload]}
            )


def build_pivot_members(payloads: pa.Table, degree: int, n_blocks: int) -> pa.Table:
    """Convert one block of ``deal_links`` output into the members table for ``local_join``.

    A pivot's members are its neighbours and its nearest ``degree`` reverse neighbours.
    """
    tables = (
        pa.ipc.open_stream(payload.as_py()).read_all() for payload in payloads["parcel"]
    )
    block = pa.concat_tables(tables).sort_by("node")
    nodes = block["node"].to_numpy()
    neighbours, offsets = flatten(block["neighbours"])
    distances, fresh = (flatten(block[name])[0] for name in ("distances", "fresh"))
    src = offsets_to_segment_ids(offsets)
    dst = np.searchsorted(nodes, neighbours)
    is_pivot = _assign_blocks(nodes, n_blocks) == payloads["block"][0].as_py()
    out_edges = np.flatnonzero(is_pivot[src])
    in_edges = np.flatnonzero(is_pivot[dst])
    in_edges = in_edges[
        _top_k_per_owner(dst[in_edges], src[in_edges], distances[in_edges], degree)
    ]
    member, pivot = np.hstack(
        [(dst[out_edges], src[out_edges]), (src[in_edges], dst[in_edges])]
    )
    sort_idx = member.argsort()
    offsets = lengths_to_offsets(np.bincount(member, minlength=len(block)))
    return (
        block.select(["node", "code", "bound"])
        .append_column("pivots", to_list_array(pivot[sort_idx], offsets))
        .append_column(
            "fresh",
            to_list_array(
                fresh[np.concatenate([out_edges, in_edges])[sort_idx]], offsets
            ),
        )
    )


def local_join(members: pa.Table, degree: int) -> pa.Table:
    """Compare the members of each pivot pairwise and propose closer neighbours.

    Args:
        members: One row per ``node``, with its ``code``, the distance ``bound`` a new neighbour
            must be below, the ``pivots`` it belongs to, and a ``fresh`` flag for each pivot.

    Returns:
        Nodes with their nearest candidate ``neighbours`` and the corresponding ``distances``.
    """
    members = members.sort_by("node")
    nodes = members["node"].to_numpy()
    bounds = members["bound"].to_numpy()
    codes, sq_norms = _codes(members)
    member_matrix, is_fresh = _build_member_matrix(members)
    candidates = [np.zeros((3, 0), np.int32)]
    step = max(_PAIRS_PER_STEP // member_matrix.shape[1] ** 2, 1)
    for start in range(0, len(member_matrix), step):
        chunk = member_matrix[start : start + step]
        fresh = is_fresh[start : start + step]
        vectors = codes[chunk]
        distances = (vectors @ vectors.transpose(0, 2, 1).copy()).astype(np.int32) * -2
        distances += sq_norms[chunk][:, :, None] + sq_norms[chunk][:, None, :]
        is_closer = distances < np.where(chunk >= 0, bounds[chunk], 0)[:, :, None]
        is_closer &= (fresh[:, :, None] | fresh[:, None, :]) & (chunk >= 0)[:, None, :]
        pair_idx = np.flatnonzero(is_closer)
        member_idx, column = np.divmod(pair_idx, chunk.shape[1])
        owner = chunk.ravel()[member_idx]
        neighbour = chunk[member_idx // chunk.shape[1], column]
        candidates.append(
            np.stack([owner, neighbour, distances.ravel()[pair_idx]])[
                :, owner != neighbour
            ]
        )
        if sum(pairs.shape[1] for pairs in candidates[1:]) > _MAX_PENDING_PAIRS:
            candidates = [_select_nearest_pairs(candidates, degree)]
    owner, neighbour, distances = _select_nearest_pairs(candidates, degree)
    offsets = run_offsets(owner)
    return pa.table(
        {
            "node": nodes[owner[offsets[:-1]]],
            "neighbours": to_list_array(nodes[neighbour], offsets),
            "distances": to_list_array(distances, offsets),
        }
    )


def accept(graph: pa.Table, proposals: pa.Table, *, degree: int) -> pa.Table:
    """Keep each node's nearest existing or proposed neighbours, flagging new ones as ``fresh``."""
    graph = graph.sort_by("node")
    candidates = pa.concat_tables([graph, proposals], promote_options="permissive")
    neighbours, offsets = flatten(candidates["neighbours"])
    distances, _ = flatten(candidates["distances"])
    owner = np.searchsorted(graph["node"].to_numpy(), candidates["node"].to_numpy())[
        offsets_to_segment_ids(offsets)
    ]
    top_idx = _top_k_per_owner(
        owner, np.unique(neighbours, return_inverse=True)[1], distances, degree
    )
    is_fresh = top_idx >= offsets[len(graph)]
    offsets = lengths_to_offsets(np.bincount(owner[top_idx], minlength=len(graph)))
    return pa.table(
        {
            "node": graph["node"],
            "code": graph["code"],
            "neighbours": to_list_array(neighbours[top_idx], offsets),
            "distances": to_list_array(distances[top_idx], offsets),
            "fresh": to_list_array(is_fresh, offsets),
        }
    )


def search_shard(
    queries: pa.Table, nodes: pa.Table, *, width: int, limit: int
) -> pa.Table:
    """Return the nearest ``nodes`` and ``distances`` found by beam search for each ``query``."""
    shard = _GraphShard(nodes.sort_by("node"))
    query_rows = zip(queries["query"].to_numpy(), *_codes(queries), strict=True)
    beams = [shard.search(*query, width)[:limit].copy() for query in query_rows]
    offsets = lengths_to_offsets(np.fromiter(map(len, beams), np.int64))
    distances, node_indices = np.divmod(
        np.concatenate([np.zeros(0, np.int64), *beams]), 2**32
    )
    return pa.table(
        {
            "query": queries["query"],
            "distances": to_list_array(distances.astype(np.int32), offsets),
            "nodes": to_list_array(shard.ids[node_indices], offsets),
        }
    )


def exact_scores(
    batches: Iterable[pa.RecordBatch],
    query_ids: np.ndarray,
    directions: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the brute-force top-k cosine similarities per query and batch, for a small query set."""
    for batch in filter(len, batches):
        vectors = flatten(batch["vector"])[0].reshape(len(batch), -1)
        scores = directions @ vectors.T / batch["norm"].to_numpy()
        scores[query_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
        top_scores = np.sort(scores, axis=1)[:, -k:]
        rows, columns = np.nonzero(np.isfinite(top_scores))
        yield pa.record_batch(
            {"query_id": query_ids[rows], "score": top_scores[rows, columns]}
        )


class _GraphShard:
    """A subgraph with no edges to other shards, whose nodes are sorted by id."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["node"].to_numpy()
        self._codes, self._norms = _codes(rows)
        links, self._offsets = flatten(rows["links"])
        self._links = pc.index_in(links, pa.array(self.ids)).to_numpy()
        self._degrees = np.diff(self._offsets)

    def search(
        self, query_id: int, code: np.ndarray, sq_norm: int, width: int
    ) -> np.ndarray:
        """Return the final sorted beam, with each node encoded as ``distance * 2**32 + index``.

        Each step scores the unvisited neighbours of the frontier and keeps the ``width`` nearest
        nodes so far as the beam. Nodes that just entered the beam form the next frontier.
        """
        query_idx = np.arange(
            *(np.searchsorted(self.ids, query_id, side) for side in ("left", "right"))
        )
        frontier = np.union1d(np.arange(min(_N_ENTRY_POINTS, len(self.ids))), query_idx)
        is_unvisited = np.ones(len(self.ids), bool)
        is_unvisited[frontier] = False
        beam = self._measure(frontier, code, sq_norm)
        while len(frontier):
            neighbours = self._links[
                spans(self._offsets[frontier], self._degrees[frontier])
            ]
            candidates = np.sort(neighbours[is_unvisited[neighbours]])
            candidates = candidates[run_offsets(candidates)[:-1]]
            is_unvisited[candidates] = False
            scored = self._measure(candidates, code, sq_norm)
            beam = np.sort(np.concatenate([beam, scored]))[:width]
            frontier = candidates[scored <= beam[-1]]
        return beam

    def _measure(
        self, node_indices: np.ndarray, code: np.ndarray, sq_norm: int
    ) -> np.ndarray:
        dot_products = (self._codes.take(node_indices, axis=0) @ code).astype(np.int64)
        return (
            sq_norm + self._norms[node_indices] - 2 * dot_products
        ) << 32 | node_indices


def _serialise_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _assign_blocks(nodes: np.ndarray, n_blocks: int) -> np.ndarray:
    return scale_to_range(mix64(nodes.view(np.uint64)), n_blocks)


def _codes(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes as a matrix, along with their squared norms."""
    values, _ = flatten(rows["code"])
    codes = values.reshape(len(rows), len(values) // max(len(rows), 1)).astype(
        np.float32
    )
    return codes, np.einsum("ij,ij->i", codes, codes).astype(np.int32)


def _build_member_matrix(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of member indices, padded with -1, and a mask of the fresh members.

    There is one row for each pivot with at least one fresh member.
    """
    pivots, offsets = flatten(members["pivots"])
    sort_idx = pivots.argsort()
    pivot_offsets = run_offsets(pivots[sort_idx])
    coords = offsets_to_segment_ids(pivot_offsets), spans(0, np.diff(pivot_offsets))
    matrix = np.full(
        (len(pivot_offsets) - 1, np.diff(pivot_offsets).max()), -1, np.int32
    )
    is_fresh = np.zeros(matrix.shape, bool)
    matrix[coords], is_fresh[coords] = (
        offsets_to_segment_ids(offsets)[sort_idx],
        flatten(members["fresh"])[0][sort_idx],
    )
    is_active = is_fresh.any(axis=1)
    return matrix[is_active], is_fresh[is_active]


def _select_nearest_pairs(candidates: list[np.ndarray], degree: int) -> np.ndarray:
    """Concatenate (owner, neighbour, distance) arrays and keep each owner's nearest pairs."""
    pairs = np.concatenate(candidates, axis=1)
    return pairs[:, _top_k_per_owner(*pairs, degree)]


def _top_k_per_owner(
    owner: np.ndarray, neighbour: np.ndarray, distances: np.ndarray, degree: int
) -> np.ndarray:
    """Return the indices of each owner's ``degree`` nearest neighbours, by owner and then distance.

    Duplicate pairs are dropped, keeping the first occurrence.
    """
    owner = owner.astype(np.int64) << 32
    _, indices = np.unique(owner | neighbour, return_index=True)
    indices = indices[np.argsort(owner[indices] | distances[indices], kind="stable")]
    return indices[spans(0, np.diff(run_offsets(owner[indices]))) < degree]
