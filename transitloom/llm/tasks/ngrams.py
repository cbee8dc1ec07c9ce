"""Hash the n-grams in blocks of texts to 64-bit keys.

Each text is tokenized as a start token, its words and an end token. N-grams are left-padded with
the start token as needed, so every position has one n-gram of each order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from transitloom.llm.tasks.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    spans,
)
from transitloom.llm.tasks.memory import releases_memory
from transitloom.llm.tasks.questions import BlockKeys
from transitloom.llm.tasks.words import split_batches, extend, split_words

_START, _END = 1, 2
# Training keys take roughly ten times as many bytes as their source text.
_TRAINING_BLOCK_BYTES = 2**18


class Tokens(NamedTuple):
    """Token hashes for a block of texts. Each text's start token is at ``offsets[text]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def n_predicted(self) -> np.ndarray:
        """The number of predicted tokens per text: its words plus the end token."""
        return np.diff(self.offsets) - 1

    @property
    def predicted(self) -> np.ndarray:
        """The positions of all tokens except the start tokens."""
        return spans(self.offsets[:-1] + 1, self.n_predicted)

    def grams(self, order: int, seeds: np.ndarray | None = None) -> list[np.ndarray]:
        """Return the key of the n-gram ending at each position, for n from 1 to ``order``.

        Args:
            seeds: The key of the empty n-gram at each position, used to namespace keys by model.
        """
        starts = self.offsets[:-1]
        keys_by_order = [np.zeros_like(self.hashes) if seeds is None else seeds]
        for _ in range(order):
            contexts = np.roll(keys_by_order[-1], 1)
            contexts[starts] = keys_by_order[-1][starts]
            keys_by_order.append(extend(contexts, self.hashes))
        return keys_by_order[1:]


def tokenize_texts(texts: pa.Array) -> Tokens:
    """Split texts into words and wrap each text in start and end tokens."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    offsets = lengths_to_offsets(n_words + 2)
    hashes = np.full(offsets[-1], _END, np.uint64)
    hashes[offsets[:-1]] = _START
    hashes[spans(offsets[:-1] + 1, n_words)] = words.hashes
    return Tokens(hashes, offsets)


def unigram_keys(block: pa.RecordBatch) -> BlockKeys:
    """Return the unigram keys for each text's words and end token."""
    tokens = tokenize_texts(block["text"])
    rows = np.repeat(np.arange(len(block)), tokens.n_predicted)
    return BlockKeys(tokens.grams(1)[0][tokens.predicted], rows, tokens.n_predicted)


def model_keys(block: pa.RecordBatch, order: int) -> BlockKeys:
    """Return each text's n-gram keys up to ``order``, namespaced by its scoring ``model``.

    An n-gram model assigns high probability to long runs of a frequent word, so a word is treated
    as out-of-vocabulary from its third consecutive occurrence onward.
    """
    tokens = tokenize_texts(block["text"])
    hashes = tokens.hashes
    rows = offsets_to_segment_ids(tokens.offsets)
    is_repeat = (hashes[2:] == hashes[1:-1]) & (hashes[2:] == hashes[:-2])
    hashes[2:][is_repeat] = 0
    keys_by_order = tokens.grams(order, block["model"].to_numpy().view(np.uint64)[rows])
    return BlockKeys(
        np.concatenate(keys_by_order), np.tile(rows, order), tokens.n_predicted
    )


@releases_memory
def training_grams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Emit each predicted token's ``model``, plus ``gram_n`` and ``context_n`` for each order n."""
    for block in split_batches(batches, _TRAINING_BLOCK_BYTES):
        tokens = tokenize_texts(block["text"])
        seeds = (
            block["model"]
            .to_numpy()
            .view(np.uint64)[offsets_to_segment_ids(tokens.offsets)]
        )
        keys_by_order = [seeds, *tokens.grams(order, seeds)]
        positions = tokens.predicted
        columns = {"model": seeds[positions]}
        for n in range(1, order + 1):
            columns |= {
                f"gram_{n}": keys_by_order[n][positions],
                f"context_{n}": keys_by_order[n - 1][positions - 1],
            }
        yield pa.record_batch(
            {name: keys.view(np.int64) for name, keys in columns.items()}
        )
