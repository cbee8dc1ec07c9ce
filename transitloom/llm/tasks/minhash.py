"""Build and compare shingle sets and their b-bit MinHash signatures."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from transitloom.llm.tasks.arrays import (
    mix64,
    lengths_to_offsets,
    pack_segments,
    pack_rows,
    run_offsets,
    iter_sorted_groups,
    spans,
    unpack,
)
from transitloom.llm.tasks.memory import releases_memory
from transitloom.llm.tasks.questions import pack_by_shard
from transitloom.llm.tasks.words import split_batches, extend, shingles, split_words

ENTRIES_SCHEMA = "shard int, keys binary, nodes binary, shared binary"

_CHUNK_BITS = 8
_SIGNATURES_PER_STEP = 4096
# A packed entry takes 17 bytes, and the JVM buffers a whole batch of them off-heap.
_ENTRIES_PER_BATCH = 200_000
# A cell holds the shingle sets of at most two groups, each of which may overflow by one set.
_SHINGLES_PER_GROUP = 2**20
_RESULTS_PER_BATCH = 512


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and index parameters for near-duplicate detection.

    A signature has ``n_chunks`` chunks of ``chunk_length`` symbols, each the lowest ``bits`` of one
    MinHash. By the pigeonhole principle, two signatures that differ in at most ``max_distance``
    symbols have a chunk with at most ``chunk_errors`` mismatches. Every chunk is indexed once per
    combination of that many omitted symbols, so such signatures are guaranteed to share a key.

    With the defaults, sets exactly at the threshold differ in 50 of 200 symbols on average, and in
    more than 79 for about two pairs in a million.

    Attributes:
        percent: The minimum Jaccard similarity, in percent, for two sets to be linked.
    """

    shingle_words: int = 5
    percent: int = 75
    bits: int = 16
    n_chunks: int = 40
    chunk_length: int = 5
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not (1 <= self.bits <= 16 and 1 <= self.n_chunks <= 2**_CHUNK_BITS):
            raise ValueError(
                "A signature has 1 to 256 chunks, and a symbol 1 to 16 bits."
            )
        if not (0 <= self.chunk_errors < self.chunk_length and 0 < self.percent <= 100):
            raise ValueError(
                "A chunk needs more symbols than errors, and percent is 1 to 100."
            )

    @property
    def n_symbols(self) -> int:
        """The number of symbols per signature."""
        return self.n_chunks * self.chunk_length

    @property
    def n_keys(self) -> int:
        """The number of index keys per signature."""
        return self.n_chunks * math.comb(self.chunk_length, self.chunk_errors)

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance, in symbols, at which a pair is guaranteed to be found."""
        return self.n_chunks * (self.chunk_errors + 1) - 1


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated shingle hashes of each text, with per-text offsets."""
    hashes, offsets = shingles(split_words(texts), size)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    first_indices = np.flatnonzero(is_first)
    return hashes[first_indices[:-1]], np.searchsorted(first_indices, offsets)


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, scheme: MinHashConfig
) -> np.ndarray:
    """Return one signature row per shingle set. Empty sets get an all-zero signature."""
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    values = hashes.astype(np.uint32)
    permuted = np.empty_like(values)
    minima = np.empty((scheme.n_symbols, len(starts)), np.uint32)
    multipliers = (
        mix64(np.arange(1, scheme.n_symbols + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    for multiplier, min_row in zip(multipliers, minima, strict=True):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=min_row
        )
    signatures = np.zeros((len(is_nonempty), scheme.n_symbols), np.uint16)
    signatures[is_nonempty] = minima.T & (2**scheme.bits - 1)
    return signatures


def compute_index_keys(signatures: np.ndarray, scheme: MinHashConfig) -> np.ndarray:
    """Return one row of index keys per signature. The low bits of a key hold its chunk index."""
    positions = np.arange(1, scheme.n_symbols + 1, dtype=np.uint64)
    terms = extend(positions, signatures).reshape(
        -1, scheme.n_chunks, scheme.chunk_length
    )
    totals = terms.sum(axis=2)
    omissions = combinations(range(scheme.chunk_length), scheme.chunk_errors)
    keys = np.stack(
        [totals - terms[:, :, list(omitted)].sum(axis=2) for omitted in omissions], 1
    )
    keys = keys << np.uint64(_CHUNK_BITS) | np.arange(scheme.n_chunks, dtype=np.uint64)
    return keys.reshape(len(signatures), -1)


@releases_memory
def sketch_texts(
    batches: Iterable[pa.RecordBatch], scheme: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with the size, 128-bit ``fingerprint`` and signature of its shingle set."""
    for block in split_batches(batches):
        hashes, offsets = build_shingle_sets(block["text"], scheme.shingle_words)
        sums = [
            np.diff(lengths_to_offsets(h.view(np.int64))[offsets])
            for h in (hashes, mix64(hashes))
        ]
        yield (
            block.drop_columns("text")
            .append_column("n_shingles", pa.array(np.diff(offsets)))
            .append_column("fingerprint", pack_rows(np.column_stack(sums)))
            .append_column(
                "signature", pack_rows(compute_signatures(hashes, offsets, scheme))
            )
        )


@releases_memory
def shingle_texts(
    batches: Iterable[pa.RecordBatch], scheme: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its packed set of ``shingles``."""
    for block in split_batches(batches):
        packed = pack_segments(*build_shingle_sets(block["text"], scheme.shingle_words))
        yield block.drop_columns("text").append_column("shingles", packed)


def deal_index_keys(
    batches: Iterable[pa.RecordBatch], scheme: MinHashConfig, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition the index keys of each ``node``'s signature into shards to find shared keys."""
    block_size = math.ceil(_ENTRIES_PER_BATCH / scheme.n_keys)
    for batch in batches:
        for start in range(0, len(batch), block_size):
            block = batch.slice(start, block_size)
            keys = compute_index_keys(_unpack_signatures(block), scheme)
            yield from _partition_entries(
                keys.ravel(), block["node"].to_numpy().repeat(keys.shape[1]), n_shards
            )


@releases_memory
def deal_shingles(
    batches: Iterable[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition the ``shingles`` of each ``node`` into shards to find shared shingles."""
    for block in split_batches(batches, column="shingles"):
        sizes = pc.binary_length(block["shingles"]).to_numpy() // 8
        keys = unpack(block["shingles"], np.uint64)
        yield from _partition_entries(
            keys, block["node"].to_numpy().repeat(sizes), n_shards
        )


def shared_entries(dealt: pa.Table) -> pa.Table:
    """Return the ``key`` and ``node`` of each entry in a shard whose key is not unique."""
    keys = unpack(dealt["keys"], np.int64)
    order = keys.argsort()
    shared_idx = order[
        _duplicate_key_mask(keys[order]) | unpack(dealt["shared"], bool)[order]
    ]
    return pa.table(
        {"key": keys[shared_idx], "node": unpack(dealt["nodes"], np.int64)[shared_idx]}
    )


def count_shared(dealt: pa.Table) -> pa.Table:
    """Return the ``count`` of ``shared_entries`` per ``node``."""
    nodes, counts = np.unique(
        shared_entries(dealt)["node"].to_numpy(), return_counts=True
    )
    return pa.table({"node": nodes, "count": counts})


def compare_signatures(
    batches: Iterable[pa.RecordBatch], scheme: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Find each tile's candidate pairs and assign each ``node`` to a ``cell`` for verification.

    A cell represents all pairs among its nodes, so the output is linear in the tile size.
    """
    cells = (
        cell
        for tile in iter_sorted_groups(batches, "tile")
        for cell in _iter_cell_nodes(tile, scheme)
    )
    for cell_batch in batched(cells, _RESULTS_PER_BATCH):
        cell_ids = b"".join(
            hashlib.blake2b(c.tobytes(), digest_size=8).digest() for c in cell_batch
        )
        cell_ids = np.repeat(
            np.frombuffer(cell_ids, np.int64), [len(c) for c in cell_batch]
        )
        yield pa.record_batch({"cell": cell_ids, "node": np.concatenate(cell_batch)})


@releases_memory
def confirm_links(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Compute exact Jaccard similarity within each cell and emit edges between connected nodes."""
    edges = (
        edge
        for cell in iter_sorted_groups(batches, "cell")
        for edge in _links(cell, percent)
    )
    for edge_batch in batched(edges, _RESULTS_PER_BATCH):
        yield pa.record_batch(
            list(np.array(edge_batch, np.int64).T.copy()), ["from_node", "to_node"]
        )


def _partition_entries(
    keys: np.ndarray, nodes: np.ndarray, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition entries into shards, salting duplicate keys to avoid skew.

    A key that repeats within a block is already known to be ``shared``, so only one of its entries
    goes to the key's own shard. The rest are salted by node, which spreads hot keys evenly.
    """
    order = keys.argsort()
    keys, nodes = keys[order], nodes[order]
    columns = {"keys": keys, "nodes": nodes, "shared": _duplicate_key_mask(keys)}
    first_idx = run_offsets(keys)[:-1]
    duplicate_idx = np.delete(np.arange(len(keys)), first_idx)
    salted_keys = np.sort(
        extend(keys[duplicate_idx], nodes[duplicate_idx].view(np.uint64))
    )
    for indices, partition_keys in (
        (first_idx, keys[first_idx]),
        (duplicate_idx, salted_keys),
    ):
        entries = {name: values[indices] for name, values in columns.items()}
        yield pa.record_batch(pack_by_shard(partition_keys, n_shards, **entries))


def _iter_cell_nodes(tile: pa.Table, scheme: MinHashConfig) -> Iterator[np.ndarray]:
    nodes = tile["node"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    left, right = _find_candidate_pairs(tile, scheme)
    if not len(left):
        return
    groups = np.cumsum(sizes) // _SHINGLES_PER_GROUP
    cells = groups[left] * (groups[-1] + 1) + groups[right]
    for cell in np.unique(cells):
        yield np.union1d(nodes[left[cells == cell]], nodes[right[cells == cell]])


def _find_candidate_pairs(
    tile: pa.Table, scheme: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose Hamming distance is at most ``max_distance``.

    Pairs that are already connected or are handled by another tile are skipped.
    """
    signatures = _unpack_signatures(tile)
    sizes, components, parts = (
        tile[col].to_numpy() for col in ("n_shingles", "component", "part")
    )
    is_eligible = np.triu(components[:, None] != components)
    is_large_enough = 100 * sizes[:, None] >= scheme.percent * sizes
    is_eligible &= is_large_enough & is_large_enough.T
    if parts.min() != parts.max():
        is_eligible &= parts[:, None] != parts
    tile_chunk = tile["key"][0].as_py() % 2**_CHUNK_BITS
    left, right = np.nonzero(is_eligible)
    is_candidate = np.zeros(len(left), bool)
    for start in range(0, len(left), _SIGNATURES_PER_STEP):
        pair_slice = slice(start, start + _SIGNATURES_PER_STEP)
        mismatches = signatures[left[pair_slice]] != signatures[right[pair_slice]]
        distances = np.bitwise_count(np.packbits(mismatches, axis=1)).sum(axis=1)
        close_idx = np.flatnonzero(distances <= scheme.max_distance)
        errors = (
            mismatches[close_idx]
            .reshape(-1, scheme.n_chunks, scheme.chunk_length)
            .sum(axis=2)
        )
        is_candidate[start + close_idx] = (errors <= scheme.chunk_errors).argmax(
            axis=1
        ) == tile_chunk
    return left[is_candidate], right[is_candidate]


def _links(cell: pa.Table, percent: int) -> Iterator[tuple[int, int]]:
    """Yield edges from the smallest node of each connected component to its other nodes.

    Uses breadth-first search, so each set is only compared with unvisited sets.
    """
    sets = cell["shingles"].to_pylist()
    nodes = cell["node"].to_numpy()
    sizes = np.fromiter(map(len, sets), np.int64) // 8
    shared, offsets, n_distinct = _find_shared_shingles(
        np.frombuffer(b"".join(sets), np.uint64), sizes
    )
    n_shared = np.diff(offsets)
    unvisited = np.flatnonzero(100 * n_shared >= percent * sizes)
    is_member = np.zeros(n_distinct, np.int32)
    while len(unvisited) > 1:
        component = [unvisited[0]]
        unvisited = unvisited[1:]
        for current in component:
            if not len(unvisited):
                break
            current_shingles = shared[offsets[current] : offsets[current + 1]]
            is_member[current_shingles] = 1
            hits = is_member[shared[spans(offsets[unvisited], n_shared[unvisited])]]
            is_member[current_shingles] = 0
            n_common = np.add.reduceat(
                hits, lengths_to_offsets(n_shared[unvisited])[:-1], dtype=np.int64
            )
            is_similar = 100 * n_common >= percent * (
                sizes[current] + sizes[unvisited] - n_common
            )
            component.extend(unvisited[is_similar])
            unvisited = unvisited[~is_similar]
        root, *members = sorted(nodes[component].tolist())
        yield from ((root, member) for member in members)


def _find_shared_shingles(
    hashes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the dense ids of shared shingles, per-set offsets and the distinct shingle count.

    Shingles that occur in only one set are dropped, since they cannot be part of an intersection.
    """
    _, shingle_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    shared_idx = np.flatnonzero(counts[shingle_ids] > 1)
    return (
        shingle_ids[shared_idx],
        np.searchsorted(shared_idx, lengths_to_offsets(sizes)),
        len(counts),
    )


def _unpack_signatures(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return unpack(rows["signature"], np.uint16).reshape(len(rows), -1)


def _duplicate_key_mask(sorted_keys: np.ndarray) -> np.ndarray:
    equals_previous = np.zeros(len(sorted_keys) + 1, bool)
    equals_previous[1:-1] = sorted_keys[1:] == sorted_keys[:-1]
    return equals_previous[:-1] | equals_previous[1:]
