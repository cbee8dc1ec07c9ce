"""A log-frequency Bloom filter of n-gram counts, and a language model backed by it.

Based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007): each count is quantised
to a *level* on a logarithmic scale, and the n-gram is inserted once for every level up to its own.
A lookup probes successive levels until the first miss. A level is never underestimated, and the
probability of overestimating it by ``d`` decays exponentially in ``d``.

The filter is partitioned into *pages*, one per key shard, each sized for its shard. All bits of a
probe fall in the same 64-bit word, so each probe costs a single memory access.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from transitloom.llm.tasks import questions
from transitloom.llm.tasks.arrays import (
    flatten,
    to_list_array,
    pack_segments,
    run_offsets,
    scale_to_range,
    unpack,
)
from transitloom.llm.tasks.ngrams import Tokens, tokenize_texts
from transitloom.llm.tasks.words import split_batches, extend

COUNTS_SCHEMA = "shard int, keys binary, counts binary, n int"
PAGES_SCHEMA = (
    "shard int, n_words long, bits binary, unigrams array<long>, counts array<long>"
)

_BITS_PER_PROBE = 5
# Probing needs about 60x the block size in memory, in a process that also holds the filter.
_SCORING_BLOCK_BYTES = 2**19


@dataclass(frozen=True)
class BloomConfig:
    """Hyperparameters of the Bloom filter language model.

    Attributes:
        order: Maximum n-gram length.
        base: Base of the logarithmic scale used to quantise counts.
        bits_per_entry: Filter bits per entry. A value of 10 gives a false positive rate of about 2%.
        trust: Maximum interpolation weight of a context relative to its lower-order context.
        evidence: Context count at which the interpolation weight reaches half of ``trust``.
    """

    order: int = 2
    base: float = 1.5
    bits_per_entry: int = 10
    trust: float = 0.3
    evidence: float = 10.0

    def __post_init__(self) -> None:
        if self.order < 1 or self.base < 1.2 or self.bits_per_entry < 2:
            raise ValueError(
                "The order must be at least 1, the base 1.2, and the bits 2."
            )
        if not 0 <= self.trust < 1 or self.evidence <= 0:
            raise ValueError(
                "The trust must be a fraction below 1, and the evidence positive."
            )

    @property
    def steps(self) -> np.ndarray:
        """The minimum count of each level, starting at level 1."""
        n_levels = int(62 / np.log2(self.base))
        return np.unique(np.ceil(self.base ** np.arange(n_levels)).astype(np.int64))

    @property
    def estimates(self) -> np.ndarray:
        """The estimated count of each level, starting at 0: the geometric mean of its bounds."""
        thresholds = self.steps.astype(float)
        return np.concatenate(
            [[0], np.sqrt(thresholds[:-1] * (thresholds[1:] - 1)), thresholds[-1:]]
        )


def count_grams(
    batches: Iterable[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate and shard n-gram counts so a frequent n-gram is shuffled once per block."""
    for block in split_batches(batches):
        tokens = tokenize_texts(block["text"])
        for n, grams in enumerate(tokens.grams(order), 1):
            # Start markers are contexts rather than words, so they are counted under order 0.
            for gram_order, positions in (
                (n, tokens.predicted),
                (0, tokens.offsets[:-1]),
            ):
                keys, counts = np.unique(grams[positions], return_counts=True)
                sharded = questions.pack_by_shard(
                    keys, n_shards, keys=keys, counts=counts.astype(np.uint32)
                )
                yield pa.record_batch(
                    {
                        **sharded,
                        "n": np.full(len(sharded["shard"]), gram_order, np.int32),
                    }
                )


def build_filter_page(partial_counts: pa.Table, settings: BloomConfig) -> pa.Table:
    """Aggregate one shard's partial counts into a filter page and exact unigram counts."""
    keys, counts = _sum_counts(partial_counts)
    levels = np.searchsorted(settings.steps, counts, "right")
    page = np.zeros(int(levels.sum()) * settings.bits_per_entry // 64 + 1, np.uint64)
    for level in range(levels.max()):
        keys = keys[levels > level]
        levels = levels[levels > level]
        hashes, masks = _compute_probes(keys, level)
        np.bitwise_or.at(page, scale_to_range(hashes, len(page)), masks)
    unigrams, counts = _sum_counts(
        partial_counts.filter(partial_counts["n"].to_numpy() == 1)
    )
    return pa.table(
        {
            "shard": partial_counts["shard"][:1],
            "n_words": [len(page)],
            "bits": [page.tobytes()],
            "unigrams": to_list_array(unigrams.view(np.int64), [0, len(unigrams)]),
            "counts": to_list_array(counts, [0, len(counts)]),
        }
    )


def read_levels(
    keys: np.ndarray, bits: np.ndarray, pages: np.ndarray, most: int
) -> np.ndarray:
    """Look up each key's level, capped at ``most``. ``pages`` holds page offsets into ``bits``."""
    shards = scale_to_range(keys, len(pages) - 1)
    page_starts = pages[shards]
    page_sizes = np.diff(pages)[shards]
    levels = np.zeros(len(keys), np.uint8)
    active = np.flatnonzero(page_sizes)
    for level in range(most):
        hashes, masks = _compute_probes(keys[active], level)
        active = active[
            bits[page_starts[active] + scale_to_range(hashes, page_sizes[active])]
            & masks
            == masks
        ]
        if not len(active):
            break
        levels[active] = level + 1
    return levels


def score_texts(
    batches: Iterable[pa.RecordBatch],
    volumes: Mapping[int, Broadcast],
    n_shards: int,
    settings: BloomConfig,
    mass: int,
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with a ``score`` column, using a broadcast of the full filter.

    Args:
        volumes: Broadcast chunks of consecutive pages, in shard order, keyed by their first shard.
    """
    lookup = partial(read_levels, most=len(settings.steps))
    for block in split_batches(batches, _SCORING_BLOCK_BYTES):
        tokens, keys, key_indices = _distinct_ngrams(block, settings.order)
        key_chunks = np.split(
            keys, np.searchsorted(scale_to_range(keys, n_shards), list(volumes))[1:]
        )
        levels = np.concatenate(
            [
                lookup(chunk, *bc.value)
                for chunk, bc in zip(key_chunks, volumes.values())
            ]
        )
        scores = _log10_probabilities(
            levels[key_indices], tokens.offsets, settings, mass
        )
        yield block.drop_columns("text").append_column("score", pa.array(scores))


def ask_levels(
    batches: Iterable[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Build per-shard lookup requests for the distinct n-grams of each block.

    The header records where each n-gram occurs.
    """
    for block_id, block in enumerate(split_batches(batches)):
        tokens, keys, key_indices = _distinct_ngrams(block, order)
        index_lists = to_list_array(
            key_indices.ravel().astype(np.int32), tokens.offsets * order
        )
        header = block.drop_columns("text").append_column("slots", index_lists)
        yield questions.build_requests(
            questions.pack_by_shard(keys, n_shards, keys=keys), header, block_id
        )


def answer_levels(
    asked: pa.Table, page: pa.Table, *, settings: BloomConfig
) -> pa.Table:
    """Look up the requested keys in one filter page and return their levels as responses."""
    keys = unpack(asked["keys"], np.uint64)
    bits = unpack(page["bits"], np.uint64)
    levels = read_levels(keys, bits, np.array([0, len(bits)]), len(settings.steps))
    return questions.build_responses(
        asked, pack_segments(levels, questions.request_offsets(asked))
    )


def score_responses(responses: pa.Table, settings: BloomConfig, mass: int) -> pa.Table:
    """Compute the ``score`` of each text in a block from the levels returned by the shards."""
    header, levels = questions.merge_responses(responses, np.uint8)
    key_indices, offsets = flatten(header["slots"])
    levels = levels[key_indices].reshape(-1, settings.order)
    scores = _log10_probabilities(levels, offsets // settings.order, settings, mass)
    return header.drop_columns("slots").append_column("score", pa.array(scores))


def _distinct_ngrams(
    block: pa.RecordBatch, order: int
) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Return the tokens, sorted distinct n-gram keys, and key index per position and order."""
    tokens = tokenize_texts(block["text"])
    keys, key_indices = np.unique(
        np.column_stack(tokens.grams(order)).ravel(), return_inverse=True
    )
    return tokens, keys, key_indices.reshape(-1, order)


def _log10_probabilities(
    levels: np.ndarray, offsets: np.ndarray, settings: BloomConfig, mass: int
) -> np.ndarray:
    """Return the log10 probability of each text.

    Interpolates upwards from add-one smoothed unigrams, giving frequent contexts more weight.
    """
    counts = settings.estimates[levels.T]
    probabilities = np.minimum((counts[0] + 1) / mass, 1)
    for n in range(1, settings.order):
        context_counts = np.roll(counts[n - 1], 1)
        # An n-gram cannot outnumber its prefix or suffix, so clipping corrects most false positives.
        clipped = np.minimum(counts[n], np.minimum(context_counts, counts[n - 1]))
        clipped[offsets[:-1]] = counts[n][offsets[:-1]]
        counts[n] = clipped
        weights = settings.trust / (context_counts + settings.evidence)
        probabilities = (
            weights * clipped + (1 - weights * context_counts) * probabilities
        )
    probabilities[offsets[:-1]] = 1
    return np.add.reduceat(np.log10(probabilities), offsets[:-1])


def _sum_counts(partial_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = unpack(partial_counts["keys"], np.uint64)
    sort_idx = keys.argsort()
    keys = keys[sort_idx]
    counts = unpack(partial_counts["counts"], np.uint32)[sort_idx]
    run_starts = run_offsets(keys)[:-1]
    return keys[run_starts], np.add.reduceat(counts, run_starts, dtype=np.int64)


def _compute_probes(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each key at a level, the hash that selects its 64-bit word and its bit mask."""
    hashes = extend(keys, np.uint64(level))
    masks = np.zeros_like(hashes)
    for bit in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * bit) & np.uint64(63))
    return hashes, masks
