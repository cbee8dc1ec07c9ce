"""Packed requests and responses for looking up the keys of text blocks in a sharded table.

The 64-bit key space is range-partitioned into equal shards, so sorted keys form one run per shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext

from transitloom.llm.tasks.arrays import (
    flatten,
    lengths_to_offsets,
    pack_segments,
    run_offsets,
    scale_to_range,
    unpack,
)
from transitloom.llm.tasks.memory import release_memory, releases_memory
from transitloom.llm.tasks.words import split_batches

REQUEST_SCHEMA = (
    "shard int, keys binary, rows binary, block long, n_parts int, header binary"
)
RESPONSE_SCHEMA = "shard int, block long, n_parts int, header binary, answers binary"
CACHE_BITS = 19
BLOOM_FILTER_BITS = 20
BLOOM_FILTER_SHIFTS = (20, 26, 32)


class BlockKeys(NamedTuple):
    """The lookup keys of a block of texts, the row index of each key, and each row's token count."""

    keys: np.ndarray
    rows: np.ndarray
    n_tokens: np.ndarray


KeyExtractor = Callable[[pa.RecordBatch], BlockKeys]


def pack_by_shard(
    routes: np.ndarray, n_shards: int, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Pack columns into one row per ``shard``, using the sorted partition keys in ``routes``."""
    shards = scale_to_range(routes, n_shards)
    offsets = run_offsets(shards)
    packed = {name: pack_segments(values, offsets) for name, values in columns.items()}
    return {"shard": pa.array(shards[offsets[:-1]], pa.int32()), **packed}


def build_requests(
    sharded: dict[str, pa.Array], header: pa.RecordBatch, number: int
) -> pa.RecordBatch:
    """Build the per-shard requests for block ``number`` of the current partition.

    Exactly one of the requests carries the serialized header.
    """
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, header.schema) as writer:
        writer.write_batch(header)
    header_bytes = sink.getvalue().to_pybytes()
    hash_key = f"{TaskContext.get().partitionId()}/{number}".encode()
    block_id = int.from_bytes(
        hashlib.blake2b(header_bytes, digest_size=7, key=hash_key).digest()
    )
    if not len(sharded["shard"]):
        sharded = {name: pa.array([b""]) for name in sharded} | {
            "shard": pa.array([0], pa.int32())
        }
    n_parts = len(sharded["shard"])
    headers = [
        header_bytes if part == block_id % n_parts else None for part in range(n_parts)
    ]
    return pa.record_batch(
        {
            "shard": sharded["shard"],
            "keys": sharded["keys"],
            "rows": sharded.get("rows", pa.nulls(n_parts, pa.binary())),
            "block": np.full(n_parts, block_id),
            "n_parts": np.full(n_parts, n_parts, np.int32),
            "header": pa.array(headers, pa.binary()),
        }
    )


def build_responses(asked: pa.Table, results: pa.Array) -> pa.Table:
    """Build one response per request from its metadata and packed result."""
    return asked.select(["shard", "block", "n_parts", "header"]).append_column(
        "answers", results
    )


def merge_responses(
    responses: pa.Table, dtype: np.dtype | type
) -> tuple[pa.Table, np.ndarray]:
    """Return a block's header and its results, concatenated in shard order."""
    if len(responses) != responses["n_parts"][0].as_py():
        raise RuntimeError(
            "A repeated task read its texts in another order. Store them first."
        )
    header = pa.ipc.open_stream(responses["header"].drop_null()[0].as_py()).read_all()
    return header, unpack(responses.sort_by("shard")["answers"], dtype)


def request_offsets(asked: pa.Table) -> np.ndarray:
    """Return the offset of each request in the concatenated keys."""
    return lengths_to_offsets(pc.binary_length(asked["keys"]).to_numpy() // 8)


def pack_weights(
    batches: Iterable[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition rows of ``key`` and ``weights`` by key and pack them per shard."""
    for batch in filter(len, batches):
        keys = batch["key"].to_numpy().view(np.uint64)
        weights = flatten(batch["weights"])[0].reshape(len(keys), -1)
        order = keys.argsort()
        yield pa.record_batch(
            pack_by_shard(
                keys[order], n_shards, keys=keys[order], weights=weights[order]
            )
        )


@releases_memory
def ask_weights(
    batches: Iterable[pa.RecordBatch],
    keys_of: KeyExtractor,
    summaries: Broadcast,
    n_shards: int,
) -> Iterator[pa.RecordBatch]:
    """Sum the cached weights of each text and emit shard requests for the cache misses."""
    cached_keys, cached_weights, bloom_filter = summaries.value
    for block_index, block in enumerate(split_batches(batches)):
        keys, rows, n_tokens = keys_of(block)
        if bloom_filter is not None:
            candidates = np.flatnonzero(_might_contain(bloom_filter, keys))
            keys, rows = keys[candidates], rows[candidates]
        slots = keys.view(np.int64) & (len(cached_keys) - 1)
        is_cached = cached_keys[slots] == keys
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)
        header = block.drop_columns("text").append_column(
            "n_tokens", pa.array(n_tokens)
        )
        for column, weights in enumerate(cached_weights.T):
            sums = np.bincount(rows[hits], weights[slots[hits]], len(block)).astype(
                float
            )
            header = header.append_column(f"sum_{column}", pa.array(sums))
        misses = misses[keys[misses].argsort()]
        keys = keys[misses]
        rows = rows[misses].astype(np.uint16)
        yield build_requests(
            pack_by_shard(keys, n_shards, keys=keys, rows=rows), header, block_index
        )


def answer_weights(asked: pa.Table, shard: pa.Table, *, n_weights: int) -> pa.Table:
    """Join the requested keys against the shard and sum the weights per block and row."""
    results = _lookup_weights(asked, shard, n_weights)
    release_memory()
    return build_responses(asked, results)


def merge_weights(responses: pa.Table, names: Sequence[str]) -> pa.Table:
    """Add the partial sums from the shards to the block's sums of cached weights."""
    header, results = merge_responses(responses, float)
    rows, *sums = results.reshape(-1, len(names) + 1).T
    for column, name in enumerate(names):
        total = header[f"sum_{column}"].to_numpy()
        total = total + np.bincount(rows.astype(np.int64), sums[column], len(header))
        header = header.drop_columns(f"sum_{column}").append_column(
            name, pa.array(total)
        )
    # Memory held by the requests this worker served earlier can only be released now.
    release_memory()
    return header


def _lookup_weights(asked: pa.Table, shard: pa.Table, n_weights: int) -> pa.Array:
    shard_keys = unpack(shard["keys"], np.uint64)
    order = shard_keys.argsort()
    shard_keys = shard_keys[order]
    weights = unpack(shard["weights"], float).reshape(-1, n_weights)[order]
    results = []
    for packed_keys, packed_rows in zip(asked["keys"], asked["rows"], strict=True):
        keys = np.frombuffer(packed_keys.as_py(), np.uint64)
        idx = np.searchsorted(shard_keys, keys)
        matches = np.flatnonzero(
            shard_keys[idx[idx < len(shard_keys)]] == keys[idx < len(shard_keys)]
        )
        rows = np.frombuffer(packed_rows.as_py(), np.uint16)[matches]
        distinct_rows = np.flatnonzero(np.bincount(rows))
        sums = [
            np.bincount(rows, column)[distinct_rows]
            for column in weights[idx[matches]].T
        ]
        results.append(np.column_stack([distinct_rows, *sums]).astype(float).tobytes())
    return pa.array(results, pa.binary())


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    words = bloom_filter[keys.view(np.int64) & (len(bloom_filter) - 1)]
    all_bits_set = np.ones_like(keys)
    for shift in BLOOM_FILTER_SHIFTS:
        all_bits_set &= words >> (keys >> np.uint64(shift) & np.uint64(63))
    return all_bits_set.astype(bool)
