"""Encode and decode blocks of texts with a rebuilt SentencePiece model."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from transitloom.llm.tasks.arrays import (
    flatten,
    to_list_array,
    lengths_to_offsets,
    pack_segments,
)
from transitloom.llm.tasks.memory import release_memory, releases_memory
from transitloom.llm.tasks.words import split_batches, text_bytes

SPACE_MARKER = "▁"

_WORDS_PER_LINE = 32
# The tokenizers allocate a few hundred bytes per token in each call.
_WORDS_PER_CALL = 2**13
_WORDS_TO_REMEMBER = 2**19
_ROWS_PER_DECODE_BATCH = 256
_BLOCK_BYTES = 4 * 2**20


class Codec(NamedTuple):
    """The model data that a task needs for encoding and decoding.

    Attributes:
        original: The serialized model, with its prefix disabled if words are encoded individually.
        rebuilt: The tokenizer built from the original model, as JSON.
        surfaces: The bytes that each token id decodes to.
        has_prefix: Whether each token starts with a space that is stripped at the start of a text.
        prefix: The string prepended to each text.
        separator: A single-byte character that occurs in no piece, used to delimit words that are
            encoded together. None if the model must encode whole texts.
    """

    original: bytes
    rebuilt: str
    surfaces: list[bytes]
    has_prefix: np.ndarray
    prefix: str
    separator: str | None


class TextEncoder:
    """Encodes whole texts and validates the token ids against the original model."""

    def __init__(self, codec: Codec):
        self._original = SentencePieceProcessor(model_proto=codec.original)
        self._tokenizer = Tokenizer.from_str(codec.rebuilt)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's token ids and whether they match the original model's."""
        return self._encode_all(texts.to_pylist())

    def _encode_all(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        ids = [
            enc.ids
            for enc in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        parity = map(eq, ids, self._original.encode(texts, num_threads=1))
        return pa.array(ids, pa.list_(pa.int32())), np.fromiter(parity, bool)


class CachingWordEncoder(TextEncoder):
    """Produces the same ids as ``TextEncoder``, but only encodes and validates uncached words."""

    def __init__(self, codec: Codec):
        super().__init__(codec)
        self._tokenizer.normalizer = self._tokenizer.pre_tokenizer = None
        self._prefix = codec.prefix
        self._separator = codec.separator
        self._n_bytes = np.fromiter(map(len, codec.surfaces), np.int64)
        self._words = pa.array([], pa.string())
        self._ids, self._agrees = self._encode_all([])

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's token ids and whether they match the original model's."""
        words, text_offsets = self._split(texts)
        cache_indices = self._remember(words)
        values, offsets = flatten(self._ids.take(cache_indices))
        mismatches = np.flatnonzero(~self._agrees[cache_indices])
        return (
            to_list_array(values, offsets[text_offsets]),
            np.diff(np.searchsorted(mismatches, text_offsets)) == 0,
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts, including leading spaces, with per-text offsets."""
        normalized = pc.replace_substring(texts, SPACE_MARKER, " ")
        prefixed = pc.binary_join_element_wise(self._prefix, normalized, "")
        data, bounds = text_bytes(pc.if_else(pc.equal(texts, ""), "", prefixed))
        is_space = data == 0x20
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        return pack_segments(data, word_offsets).view(pa.string()), np.searchsorted(
            word_offsets, bounds
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return the cache index of each input word."""
        n_cached = min(len(self._words), _WORDS_TO_REMEMBER)
        dict_array = pa.concat_arrays(
            [self._words[:n_cached], words]
        ).dictionary_encode()
        self._words = dict_array.dictionary
        release_memory()
        starts = range(n_cached, len(self._words), _WORDS_PER_CALL)
        chunks = [
            self._encode_words(self._words.slice(start, _WORDS_PER_CALL))
            for start in starts
        ]
        self._ids = pa.concat_arrays(
            [self._ids[:n_cached], *(ids for ids, _ in chunks)]
        )
        self._agrees = np.concatenate(
            [self._agrees[:n_cached], *(parity for _, parity in chunks)]
        )
        return dict_array.indices.to_numpy()[n_cached:]

    def _encode_words(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Join words into lines to amortize call overhead, then split the ids by byte offset."""
        escaped = pc.replace_substring(words, " ", SPACE_MARKER).to_pylist()
        lines = [
            self._separator.join([*line, ""])
            for line in batched(escaped, _WORDS_PER_LINE)
        ]
        ids, parity = self._encode_all(lines)
        if not parity.all():
            return self._encode_all(escaped)
        values, _ = flatten(ids)
        byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._n_bytes[values]), byte_offsets
        )
        ids = to_list_array(
            np.delete(values, id_offsets[1:] - 1),
            id_offsets - np.arange(len(id_offsets)),
        )
        return ids, np.ones(len(words), bool)


class Decoder:
    """Decodes token ids with one vectorized byte lookup per block."""

    def __init__(self, codec: Codec):
        self._surfaces = pa.array(codec.surfaces, pa.binary())
        self._has_prefix = codec.has_prefix

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        starts = range(0, len(ids), _ROWS_PER_DECODE_BATCH)
        chunks = (
            self._decode_rows(ids[start : start + _ROWS_PER_DECODE_BATCH])
            for start in starts
        )
        return pa.array(chain.from_iterable(chunks), pa.string(), size=len(ids))

    def _decode_rows(self, ids: pa.Array) -> Iterator[str]:
        values, offsets = flatten(ids)
        data, bounds = text_bytes(self._surfaces.take(values))
        starts = bounds[offsets[:-1]]
        ends = bounds[offsets[1:]]
        is_nonempty = starts < ends
        first_nonempty_token = np.searchsorted(bounds, starts[is_nonempty], "right") - 1
        starts[is_nonempty] += self._has_prefix[values[first_nonempty_token]]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            yield str(data[start:end], "utf-8", "replace")


@releases_memory
def encode_texts(
    batches: Iterable[pa.RecordBatch], codec: Codec, n_threads: int
) -> Iterator[pa.RecordBatch]:
    """Encode each text to token ``ids`` and validate the result.

    ``parity`` is true if the ids match the original model's, and ``round_trip`` is true if they
    decode back to the input text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
    os.environ.setdefault("RAYON_NUM_THREADS", str(n_threads))
    encoder = CachingWordEncoder(codec) if codec.separator else TextEncoder(codec)
    decoder = Decoder(codec)
    for block in split_batches(batches, _BLOCK_BYTES):
        texts = block["text"].fill_null("").cast(pa.string())
        ids, parity = encoder.encode(texts)
        round_trip = pc.equal(decoder.decode(ids), texts)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "ids": ids,
                "parity": parity,
                "round_trip": round_trip,
            }
        )


def decode_ids(
    batches: Iterable[pa.RecordBatch], codec: Codec
) -> Iterator[pa.RecordBatch]:
    """Decode each list of token ``ids`` to ``text``."""
    decoder = Decoder(codec)
    for batch in batches:
        yield batch.select(["doc_id"]).append_column(
            "text", decoder.decode(batch["ids"])
        )
