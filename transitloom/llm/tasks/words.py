"""Vectorized word splitting and hashing of words and n-grams over blocks of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from transitloom.llm.tasks.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    run_offsets,
    spans,
)

_BLOCK_BYTES = 2 * 2**20
# Fixed per-row overhead, so that blocks of empty texts are also bounded in size.
_ROW_BYTES = 64
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of a block of texts, in order. Each text's words start at ``offsets[text]``.

    Attributes:
        starts: The start byte offset of each word in the concatenated texts.
        ends: The exclusive end byte offset of each word.
        bounds: The start byte offset of each text.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = _BLOCK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks in which ``column`` exceeds ``n_bytes`` by at most one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // n_bytes)
        ):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def is_not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def split_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_blank
) -> Words:
    """Lowercase ASCII letters and split texts into maximal runs of bytes matching the predicate."""
    data, bounds = text_bytes(pc.ascii_lower(texts))
    in_word = is_word_byte(data)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[:-1] & in_word[1:]
    is_continuation[bounds] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    hashes = _hash_ranges(data, starts, ends - starts)
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, bounds)


def extend(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Combine n-gram keys with the hashes of the next words to get (n+1)-gram keys."""
    return mix64(keys * GOLDEN_RATIO_64 + hashes)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every window of ``size`` consecutive words, with per-text offsets.

    A shorter text produces a single shingle of all its words. A text without words produces none.
    """
    n_words = np.diff(words.offsets)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], size - 1), 0)
    keys = padded
    for shift in range(1, size):
        keys = extend(keys[:-1], padded[shift:])
    text_starts = words.offsets[:-1] + np.arange(len(n_words)) * (size - 1)
    return keys[spans(text_starts, n_shingles)], lengths_to_offsets(n_shingles)


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash variable-length byte ranges in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        return mix64(windows[positions] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)])

    hashes = hash_chunks(starts, lengths) + lengths.view(np.uint64)
    long_ranges = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_ranges] - 1) // 8
    range_idx = np.repeat(long_ranges, n_tail_chunks)
    chunk_idx = spans(1, n_tail_chunks)
    tail_hashes = hash_chunks(
        starts[range_idx] + 8 * chunk_idx, lengths[range_idx] - 8 * chunk_idx
    )
    hashes[long_ranges] += np.add.reduceat(
        extend(chunk_idx.view(np.uint64), tail_hashes),
        lengths_to_offsets(n_tail_chunks)[:-1],
    )
    return mix64(hashes)
