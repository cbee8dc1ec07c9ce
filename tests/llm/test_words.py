"""Test batched word and shingle hashing against splitting each text in plain Python."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import words_of
from transitloom.llm.tasks.words import split_batches, shingles, split_words

TEXTS = st.lists(st.none() | st.text("aAbÉé🙂\x00 \n\x0b\x1c", max_size=40), max_size=8)


def assert_one_to_one(expected: list[list], hashes, offsets) -> None:
    actual = [hashes[start:end].tolist() for start, end in pairwise(offsets)]
    assert list(map(len, actual)) == list(map(len, expected))
    pairs = {pair for row in zip(expected, actual) for pair in zip(*row)}
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


@settings(database=None, deadline=None)
@given(TEXTS)
def test_words_and_shingles_map_one_to_one_to_hashes(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected_words = list(map(words_of, texts))
    assert_one_to_one(expected_words, words.hashes, words.offsets)
    expected_shingles = [
        [(*tokens[i : i + 3],) for i in range(max(len(tokens) - 2, bool(tokens)))]
        for tokens in expected_words
    ]
    assert_one_to_one(expected_shingles, *shingles(words, 3))


def test_split_batches_preserves_rows_and_limits_text_size():
    texts = ["x" * 900, None, "", "y" * 5_000, *["z" * 100] * 50]
    chunks = [
        batch["text"].to_pylist()
        for batch in split_batches([pa.record_batch({"text": texts})], 1_000)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[:-1]) <= 1_000 for chunk in chunks)
