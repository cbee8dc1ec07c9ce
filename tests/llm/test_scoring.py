"""Test the Bloom filter language model against exact counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_zipf_text, words_of
from transitloom.llm import scoring
from transitloom.llm.queries import language_model_scores
from transitloom.llm.tasks.bloom import BloomConfig, build_filter_page, read_levels
from transitloom.session import ROWS_PER_TASK


def reference_tokenize(text: str | None) -> list[str]:
    return [*words_of(text), "<E>"]


def test_levels_are_never_underestimated_and_rarely_overestimated():
    rng = np.random.default_rng(0)
    config = BloomConfig()
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = np.minimum(rng.zipf(2, len(keys)), 10**9).astype(np.uint32)
    shard_data = {
        "shard": [0],
        "keys": [keys.tobytes()],
        "counts": [counts.tobytes()],
        "n": [2],
    }
    bits = np.frombuffer(
        build_filter_page(pa.table(shard_data), config)["bits"][0].as_py(), np.uint64
    )
    levels, absent_levels = (
        read_levels(lookup_keys, bits, np.array([0, len(bits)]), 99)
        for lookup_keys in (keys, absent_keys)
    )
    level_errors = levels - np.searchsorted(config.steps, counts, "right")
    assert (
        level_errors.min() == 0
        and (level_errors > 0).mean() < 0.025
        and (absent_levels > 0).mean() < 0.025
    )
    assert np.abs(np.log(config.estimates[levels] / counts))[
        level_errors == 0
    ].max() < math.log(1.25)


def test_scores_match_quantized_counts_with_and_without_broadcast(spark, monkeypatch):
    session, rng = spark.newSession(), Random(0)
    session.conf.set(ROWS_PER_TASK, 200)
    config = BloomConfig(order=3, bits_per_entry=2_000)
    training_texts = [generate_zipf_text(rng, 60) for _ in range(50)] + [
        None,
        "w1 w1 w1",
    ]
    texts = [*training_texts[-5:], *(generate_zipf_text(rng, 30) for _ in range(9))]

    def trigrams(text: str | None) -> list[tuple]:
        padded = ["<S>"] * 3 + reference_tokenize(text)
        return [tuple(padded[i : i + 3]) for i in range(len(padded) - 2)]

    exact_counts = Counter(
        gram[start:]
        for text in training_texts
        for gram in trigrams(text)
        for start in range(3)
    )
    token_counts = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    )

    def quantized_count(gram: tuple) -> float:
        return config.estimates[
            np.searchsorted(config.steps, exact_counts[gram], "right")
        ]

    def probability(gram: tuple) -> float:
        if len(gram) == 1:
            return (quantized_count(gram) + 1) / (
                token_counts.total() + len(token_counts) + 1
            )
        context_count = quantized_count(gram[:-1])
        weight = config.trust * context_count / (context_count + config.evidence)
        return weight * quantized_count(gram) / (context_count or 1) + (
            1 - weight
        ) * probability(gram[1:])

    model = scoring.train(documents(session, enumerate(training_texts)), config)
    assert model.n_shards > 3
    docs_df = documents(session, enumerate(texts))
    broadcast_scores, join_scores = (
        [
            row.score
            for row in model.score(docs_df, broadcast_limit).orderBy("doc_id").collect()
        ]
        for broadcast_limit in (model.n_bytes, 0)
    )
    assert join_scores == broadcast_scores
    expected = [
        sum(math.log10(probability(gram)) for gram in trigrams(text)[1:])
        for text in texts
    ]
    assert broadcast_scores == pytest.approx(expected)
    monkeypatch.setattr(scoring, "_VOLUME_BYTES", model.n_bytes // 3)
    assert [
        row.score for row in model.score(docs_df).orderBy("doc_id").collect()
    ] == broadcast_scores


@pytest.mark.parametrize("n_rows", [0, 200])
def test_baseline_matches_exact_counts_including_edge_cases(spark, tmp_path, n_rows):
    rng = Random(1)
    rows = [
        *EDGE_CASE_TEXTS,
        *((doc_id, generate_zipf_text(rng, 50)) for doc_id in range(188)),
    ][:n_rows]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    training_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    counts = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = Counter(
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens := reference_tokenize(text)),
            sum(token in counts for token in tokens),
            counts.total(),
            round(
                sum(
                    math.log10((counts[token] + 1) / smoothed_total) for token in tokens
                ),
                3,
            ),
        )
        for doc_id, text in rows
    )
    actual = language_model_scores(spark, str(tmp_path)).collect()
    assert Counter((*row[:5], round(row.base_score, 3)) for row in actual) == expected
    assert all(-math.inf < row.score < 0 for row in actual)


def test_ngram_model_outperforms_baseline_on_held_out_documents(spark, medium_sample):
    held_out = language_model_scores(spark, medium_sample).filter("held_out").collect()
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
